"""Melt wide rows into long measures and pivot long measures back into wide reports.

Pivots are written as conditional aggregates over a fixed column list
(``max(when(metric = x, value))``) rather than ``groupBy().pivot()``, so there is no
extra job to discover pivot values and the aggregation combines map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def melt(df: DataFrame, ids: list[str], columns: list[str], name: str = "metric_name",
         value: str = "value", cast: str | None = None) -> DataFrame:
    """One row per input row and listed column: the id columns, the column name, and its value.

    Columns of mixed types need ``cast`` (for example ``'string'``); NULL cells are kept.
    """
    if not columns:
        raise ValueError("nothing to melt")
    src = df.select(*ids, *[(F.col(f"`{c}`").cast(cast) if cast else F.col(f"`{c}`")).alias(c) for c in columns])
    return src.unpivot(ids, columns, name, value)


def conditional_aggregate(df: DataFrame, keys: list[str], value: Column, columns: dict[str, tuple]) -> DataFrame:
    """Pivot by conditional aggregation.

    ``columns`` maps an output column to ``(aggregate function, condition)``; the value
    enters the aggregate only where the condition holds, else the column is NULL.
    """
    return df.groupBy(*keys).agg(*[
        fn(F.when(cond, value)).alias(out) for out, (fn, cond) in columns.items()
    ])
