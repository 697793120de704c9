"""Reading source tables: one Parquet file or folder per table name under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The table ``name`` under ``base``. Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(base, name))
