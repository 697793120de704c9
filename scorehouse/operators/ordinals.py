"""Consecutive positions (1, 2, 3, ...) in a total order, computed without a single-partition window.

A global ``row_number()`` pulls every row into one task. Instead the rows are
range-partitioned on the order columns and sorted within each partition; each row's
local index comes from ``monotonically_increasing_id`` (partition index in the upper
bits, position in the lower 33). That layout is frozen with a reliable checkpoint, the
rows of each partition are counted, and the running offsets (one row per partition, so
their size is bounded by the partition count) are broadcast back and added.

The order columns should form a total order; rows that tie keep an arbitrary but
fixed relative order, since the checkpoint freezes it. With no order columns the rows are
numbered in their current partitioning, with no shuffle at all: the cheap way to give
fact rows unique consecutive ids when their order does not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorehouse.session import shared_dir

_LOCAL_BITS = 33


def with_ordinal(df: DataFrame, order: list | None, name: str = "ordinal", start: int = 1,
                 partitions: int | None = None) -> DataFrame:
    """``df`` with column ``name`` = position in ``order`` (ascending unless a Column says
    otherwise), from ``start``; with no ``order``, positions follow the current layout."""
    spark = df.sparkSession
    shared_dir(spark)
    if order:
        n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
        order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
        laid_out = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    else:
        laid_out = df
    ranged = laid_out.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    counts = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.shiftright(F.col("_mid"), _LOCAL_BITS), _LOCAL_BITS)
    return (ranged.join(F.broadcast(offsets), part == F.col("_part"), "inner")
            .withColumn(name, (F.col("_offset") + local + F.lit(start)).cast("bigint"))
            .drop("_mid", "_part", "_offset"))


def max_id(table: DataFrame, id_col: str) -> Column:
    """The largest id of ``table`` (0 when empty) as a scalar subquery, computed once."""
    return table.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("bigint")).scalar()


def assign_ids_above(new_rows: DataFrame, table: DataFrame, id_col: str, order: list | None,
                     name: str | None = None) -> DataFrame:
    """Give ``new_rows`` consecutive ids above ``max(table.id_col)`` in ``order`` (any order if None)."""
    name = name or id_col
    with_pos = with_ordinal(new_rows, order, name="_pos")
    return with_pos.withColumn(name, (max_id(table, id_col) + F.col("_pos")).cast("bigint")).drop("_pos")
