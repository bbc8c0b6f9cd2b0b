"""Small file-system helpers over the Hadoop FileSystem of a path, so they
work the same on local disks, HDFS and object stores."""

from __future__ import annotations

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """``(Path, FileSystem)`` for ``path``."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = hadoop_path(spark, path)
    return bool(fs.exists(p))


def join_files(spark: SparkSession, parts: list[str], target: str) -> None:
    """Write the content of ``parts``, in this order, as the new file ``target``."""
    jvm = spark.sparkContext._jvm
    final, fs = hadoop_path(spark, target)
    out = fs.create(final, False)
    try:
        for part in parts:
            path, own = hadoop_path(spark, part)
            source = own.open(path)
            try:
                jvm.org.apache.hadoop.io.IOUtils.copyBytes(source, out, 1 << 20, False)
            finally:
                source.close()
    finally:
        out.close()


def replace_file(spark: SparkSession, new: str, target: str, backup: str) -> None:
    """Put the file ``new`` in the place of the file ``target`` in one step,
    after copying the old content to ``backup``.

    Readers see the old file or the new one. That needs a file system that
    renames atomically, such as HDFS or a local disk.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    source, _ = hadoop_path(spark, new)
    final, fs = hadoop_path(spark, target)
    kept, _ = hadoop_path(spark, backup)
    if not jvm.org.apache.hadoop.fs.FileUtil.copy(fs, final, fs, kept, False, conf):
        raise RuntimeError(f"could not copy {target} to {backup}")
    rename = getattr(jvm, "org.apache.hadoop.fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), conf).rename(
        fs.makeQualified(source), fs.makeQualified(final), options)
