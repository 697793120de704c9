"""Where the columns of result files fit into the warehouse, judged by the values they share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorehouse.functions.text import strip_ws
from scorehouse.plans.common import job_warehouse, write_report
from scorehouse.schema import ELEMENT, MEASURE, METRIC, OBSERVATION, TOOL
from scorehouse.sources.tables import read_table

RESULT_TABLES = ["leaderboard_rows", "bias_evaluations", "bias_responses", "run_configs", "rag_results", "long_results"]
WAREHOUSE_TABLES = [METRIC, ELEMENT, TOOL, OBSERVATION, MEASURE]


def text_columns(tables: dict[str, DataFrame]) -> list[tuple[str, str]]:
    return [(name, column) for name, df in tables.items() for column, kind in df.dtypes if kind == "string"]


def column_values(tables: dict[str, DataFrame], columns: list[tuple[str, str]]) -> DataFrame:
    """``place`` (of the column in ``columns``) and ``digest`` of each distinct value, without null and empty ones.

    Values are compared by digest, so long texts are hashed where they are read and never shuffled.
    """
    found = None
    for name, df in tables.items():
        cells = [F.struct(F.lit(i).alias("place"), F.lower(strip_ws(f"`{c}`")).alias("value")) for i, (t, c) in enumerate(columns) if t == name]
        if cells:
            rows = df.select(F.explode(F.array(*cells)).alias("cell")).where("cell.value != ''")
            rows = rows.select("cell.place", F.unhex(F.sha2("cell.value", 256)).alias("digest")).distinct()
            found = rows if found is None else found.union(rows)
    return found


def shared_values(sources: dict[str, DataFrame], targets: dict[str, DataFrame]) -> DataFrame:
    """For each text column of ``sources`` and of ``targets``: how many distinct values the source has, and how many of
    them the target has too. Values are trimmed and compared without regard to case.

    Each value meets itself once, with the lists of columns that hold it. The lists are at most as long as the tables are
    wide, and values with equal lists are counted together before any pair of columns is formed.
    """
    left, right = text_columns(sources), text_columns(targets)
    held = (column_values(sources, left).select("digest", F.col("place").alias("source"), F.lit(None).cast("int").alias("target"))
            .unionByName(column_values(targets, right).select("digest", F.lit(None).cast("int").alias("source"), F.col("place").alias("target"))))
    lists = held.groupBy("digest").agg(F.sort_array(F.collect_set("source")).alias("sources"), F.sort_array(F.collect_set("target")).alias("targets"))
    kinds = lists.where(F.size("sources") > 0).groupBy("sources", "targets").agg(F.count("*").alias("n")).checkpoint()
    each = kinds.select(F.explode("sources").alias("source"), "targets", "n")
    sizes = each.groupBy("source").agg(F.sum("n").alias("source_values"))
    shared = each.select("source", F.explode("targets").alias("target"), "n").groupBy("source", "target").agg(F.sum("n").alias("shared_values"))
    spark = held.sparkSession
    grid = spark.createDataFrame([(i, j, *s, *t) for i, s in enumerate(left) for j, t in enumerate(right)],
                                 "source int, target int, source_table string, source_column string, target_table string, target_column string")
    return grid.join(sizes, "source", "left").join(shared, ["source", "target"], "left").select(
        "source_table", "source_column", "target_table", "target_column",
        F.coalesce("source_values", F.lit(0)).alias("source_values"), F.coalesce("shared_values", F.lit(0)).alias("shared_values"))


def match_source_columns(spark: SparkSession, base: str) -> DataFrame:
    """The values that each text column of the result files shares with each of the warehouse; columns that fit nowhere are reported."""
    wh = job_warehouse(spark, base, "match_source_columns")
    read = lambda names: {name: read_table(spark, base, name) for name in names}
    matches = wh.overwrite("column_matches", shared_values(read(RESULT_TABLES), read(WAREHOUSE_TABLES)))
    unmatched = matches.groupBy("source_table", "source_column").agg(F.max("shared_values").alias("most")).where("most = 0")
    write_report(wh, "columns_without_match", unmatched.drop("most"))
    return matches
