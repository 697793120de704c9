"""Integrity checks that return the offending rows (or a one-row status) as DataFrames.

A check can also fail the job: the failure is a ``raise_error`` inside a returned
column, so it fires when any column of the result is computed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """``table_name, column_name, null_count`` for every column, from one aggregate pass.
    For floating columns NaN is a value, not a NULL."""
    aggs = [F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"c{i}") for i, f in enumerate(df.schema.fields)]
    wide = df.agg(*aggs)
    stacked = wide.unpivot([], [f"c{i}" for i in range(len(df.columns))], "_pos", "null_count")
    names = F.create_map(*[x for i, f in enumerate(df.schema.fields) for x in (F.lit(f"c{i}"), F.lit(f.name))])
    return stacked.select(F.lit(table_name).alias("table_name"), names[F.col("_pos")].alias("column_name"),
                          F.col("null_count").cast("bigint").alias("null_count"))


def fail_if(df: DataFrame, condition: Column, message: str) -> DataFrame:
    """Rows of ``df``; computing any of their columns fails the job when ``condition`` holds for any row."""
    failed = F.when(condition, F.raise_error(F.lit(message)))
    return df.select(*[failed.otherwise(F.col(f"`{f.name}`")).cast(f.dataType).alias(f.name) for f in df.schema.fields])


def duplicate_keys(df: DataFrame, table_name: str, keys: list[str], id_col: str) -> DataFrame:
    """Key values held by two or more rows, compared exactly: ``table_name, key_text, rows, ids``."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), F.sort_array(F.collect_list(id_col)).alias("ids"))
            .where(F.col("rows") > 1)
            .select(F.lit(table_name).alias("table_name"),
                    F.concat_ws("|", *[F.col(k).cast("string") for k in keys]).alias("key_text"), "rows", "ids"))


def orphans(child: DataFrame, table_name: str, column: str, id_col: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Rows whose non-NULL foreign key has no parent: ``table_name, column_name, row_id, bad_value``."""
    keys = parent.select(F.col(parent_key).alias("_pk")).where(F.col("_pk").isNotNull())
    bad = child.where(F.col(column).isNotNull()).join(keys, F.col(column) == F.col("_pk"), "left_anti")
    return bad.select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
                      F.col(id_col).cast("bigint").alias("row_id"), F.col(column).cast("bigint").alias("bad_value"))


def outside_domain(df: DataFrame, table_name: str, column: str, id_col: str, domain: list[str]) -> DataFrame:
    """Non-NULL values outside ``domain`` (exact): ``table_name, column_name, row_id, value``."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(domain))
            .select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
                    F.col(id_col).cast("bigint").alias("row_id"), F.col(column).alias("value")))


def spec_problems(spark, target_schema, mapped: list[str], key_col: str, defaults: set[str] = frozenset()) -> DataFrame:
    """Problems of a mapping spec against a target schema, found on the driver from metadata:
    mapped columns the target lacks, and target columns neither mapped nor defaulted
    (except the integer key, which the warehouse assigns)."""
    target = [f.name for f in target_schema.fields]
    rows = [("unknown column", c) for c in mapped if c not in target]
    rows += [("unmapped required", c) for c in target if c not in mapped and c != key_col and c not in defaults]
    return spark.createDataFrame(rows, "kind string, column_name string")
