"""Jobs that chain the operators, and one entry point per named query.

Every entry point takes ``(spark, tables_dir)``: the folder holding the
Parquet tables ``steps``, ``cases``, ``statuses``, ``reasons``, ``history``
and ``extract_files``. Jobs that write keep their output in a new folder
under ``spark.checkpoint.dir``.
"""
