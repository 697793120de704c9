"""Shared plumbing for jobs: the per-run warehouse, single-row parents, and reports."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorehouse.schema import schemas
from scorehouse.session import run_dir
from scorehouse.sources.warehouse import Warehouse


def job_warehouse(spark: SparkSession, base: str, label: str) -> Warehouse:
    """A warehouse seeded from the source tables in ``base`` that writes under a fresh run folder."""
    return Warehouse(spark, run_dir(spark, label), seed_dir=base, schemas=schemas())


def ensure_parent(wh: Warehouse, table: str, key: dict, defaults: dict | None = None, id_col: str = "id") -> int:
    """Id of the row of ``table`` whose columns equal ``key`` (the smallest if several),
    inserting one with the next id when there is none. Only one-row aggregates reach the driver."""
    df = wh.read(table)
    cond = F.lit(True)
    for k, v in key.items():
        cond = cond & (F.col(k) == F.lit(v))
    found, top = df.agg(F.min(F.when(cond, F.col(id_col))), F.coalesce(F.max(id_col), F.lit(0))).collect()[0]
    if found is not None:
        return int(found)
    new_id = int(top) + 1
    row = {id_col: new_id, **key, **(defaults or {})}
    schema = wh.schema(table)
    values = [row.get(f.name) for f in schema.fields]
    wh.append(table, wh.spark.createDataFrame([tuple(values)], schema))
    return new_id


def write_report(wh: Warehouse, name: str, df: DataFrame) -> DataFrame:
    """Save a report (rows skipped, unmatched or rejected) beside the run's tables."""
    return wh.overwrite(f"report_{name}", df)


def utc_now_text() -> str:
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")


def ensure_datashape(wh: Warehouse, descriptor_json: str) -> int:
    """Id of the data shape whose descriptor is this JSON (compared in canonical form, so
    spacing and key order do not matter), creating it when absent."""
    from scorehouse.functions.json import canonical_json

    shapes = wh.read("datashape")
    canonical = wh.spark.range(1).select(canonical_json(F.lit(descriptor_json)).alias("k")).collect()[0]["k"]
    if canonical is None:
        raise ValueError("data shape descriptor is not valid JSON")
    found = (shapes.where(canonical_json("accepted_target_values") == F.lit(canonical))
             .agg(F.min("id").alias("id"), F.coalesce(F.max("id"), F.lit(0)).alias("_")).collect()[0]["id"])
    if found is not None:
        return int(found)
    return ensure_parent(wh, "datashape", {"accepted_target_values": canonical})
