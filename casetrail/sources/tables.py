"""Loading the source tables with their declared schemas.

Tables are read with ``spark.read.schema(...)``, never with inferred types,
so a column whose type drifts fails loudly instead of changing the result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from casetrail.schema import TABLE_SCHEMAS


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<tables_dir>/<name>.parquet`` with its declared schema."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


@dataclass
class Tables:
    """The tables of one folder, read on first use."""

    spark: SparkSession
    tables_dir: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            df = read_table(self.spark, self.tables_dir, name)
            object.__setattr__(self, name, df)
            return df
        raise AttributeError(name)
