"""File round trips: measure details exported as CSV and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorehouse.schema import MEASURE, METRIC, OBSERVATION
from scorehouse.session import run_dir
from scorehouse.sources.csv import read_csv_back, write_csv
from scorehouse.sources.tables import read_table

EXPORT_MEASURES_SQL = """
SELECT m.measure_id, mc.name AS metric_name, o.name AS observation_name, m.value, m.unit
FROM measure_rows m JOIN metric_catalog mc ON m.metric_id = mc.metric_id JOIN observation_rows o ON m.observation_id = o.obs_id
"""


def measure_export_rows(measures: DataFrame, metrics: DataFrame, observations: DataFrame) -> DataFrame:
    return (measures.join(metrics.select("metric_id", F.col("name").alias("metric_name")), "metric_id")
            .join(observations.select(F.col("obs_id").alias("observation_id"), F.col("name").alias("observation_name")),
                  "observation_id")
            .select("measure_id", "metric_name", "observation_name", "value", "unit"))


def export_and_read_back(df: DataFrame, path: str, style: str = "plain") -> DataFrame:
    """Write ``df`` as a CSV folder and return it read back, ids parsed to numbers."""
    write_csv(df, path, style)
    back = read_csv_back(df.sparkSession, path, style)
    return back.select(F.col("measure_id").cast("bigint").alias("measure_id"),
                       *[F.col(c) for c in back.columns if c != "measure_id"])


def export_measures_csv(spark: SparkSession, base: str, style: str = "plain") -> DataFrame:
    """Measure details written as a CSV folder with a header and read back."""
    rows = measure_export_rows(read_table(spark, base, MEASURE), read_table(spark, base, METRIC),
                               read_table(spark, base, OBSERVATION))
    return export_and_read_back(rows, f"{run_dir(spark, 'export_measures_csv')}/measures_csv", style)
