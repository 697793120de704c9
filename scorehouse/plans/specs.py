"""Loads described by a spec document: a JSON or YAML file that maps the columns of delimited files onto one table.

A spec names its ``table``, a ``mode`` (``insert`` or ``upsert``), the upsert ``key`` and the ``columns``, each with one rule (see
``scorehouse.operators.mapping``). It is checked as a whole against the files' header and the warehouse before any
row is read.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorehouse.functions.text import strip_ws
from scorehouse.operators.keys import get_or_create
from scorehouse.operators.mapping import CASTS, TRANSFORMS
from scorehouse.operators.merge import keep_last
from scorehouse.plans.common import ensure_datashape, ensure_parent, write_report
from scorehouse.plans.leaderboard import SCORE_COLUMNS
from scorehouse.plans.loading import apply_spec, load_spec
from scorehouse.schema import ELEMENT
from scorehouse.sources.csv import scan_csv_in_order
from scorehouse.sources.warehouse import Warehouse

SOURCES = {"from", "const", "expr", "lookup"}
LEADERBOARD_SHAPE = json.dumps({"scores": SCORE_COLUMNS, "range": [0, 100]})


def read_spec(spark: SparkSession, path: str) -> dict:
    """The spec document at ``path``; names that end in .yml or .yaml are read as YAML."""
    text = spark.read.text(path, wholetext=True).first().value.removeprefix("\ufeff")
    if path.endswith((".yml", ".yaml")):
        import yaml

        return yaml.safe_load(text)
    return json.loads(text)


def _rule_problems(place: str, rule, rows: DataFrame, wh: Warehouse) -> list[str]:
    if not isinstance(rule, dict) or len(SOURCES & set(rule)) != 1:
        return [f"{place}: a rule has one of {', '.join(sorted(SOURCES))}"]
    problems = [f"{place}: unknown field {k!r}" for k in sorted(set(rule) - SOURCES - {"transform", "as_type"})]
    if "from" in rule and rule["from"] not in rows.columns:
        problems.append(f"{place}: the files have no column {rule['from']!r}")
    if "expr" in rule:
        try:
            rows.select(F.expr(rule["expr"])).schema
        except (AnalysisException, ParseException) as error:
            problems.append(f"{place}: {str(error).strip().splitlines()[0]}")
    problems += [f"{place}: unknown transform {t.strip()!r}" for t in (rule.get("transform") or "").split("|") if t.strip() and t.strip() not in TRANSFORMS]
    if rule.get("as_type") and rule["as_type"] not in CASTS:
        problems.append(f"{place}: unknown type {rule['as_type']!r}")
    if "lookup" in rule:
        lookup = rule["lookup"]
        table = _table_columns(wh, lookup.get("table"))
        if table is None or not lookup.get("match"):
            return [*problems, f"{place}: a lookup needs a known table and columns to match"]
        used = [lookup.get("get"), *lookup["match"], *lookup.get("defaults", {})]
        problems += [f"{place}: table {lookup['table']!r} has no column {c!r}" for c in used if c not in table]
        for column, part in [*lookup["match"].items(), *lookup.get("defaults", {}).items()]:
            nested = [f"{place}.{column}: a lookup can't hold another"] if "lookup" in part else _rule_problems(f"{place}.{column}", part, rows, wh)
            problems += nested
    return problems


def _table_columns(wh: Warehouse, table: str | None) -> list[str] | None:
    try:
        return wh.schema(table).names if table else None
    except KeyError:
        return None


def spec_problems(spec: dict, rows: DataFrame, wh: Warehouse) -> list[str]:
    """Everything that is wrong with a spec for these rows and this warehouse. No row is read for it."""
    columns = spec.get("columns") or {}
    target = _table_columns(wh, spec.get("table"))
    problems = [] if columns else ["no columns are mapped"]
    if target is None:
        problems.append(f"unknown table {spec.get('table')!r}")
    if spec.get("mode", "insert") not in ("insert", "upsert"):
        problems.append(f"unknown mode {spec['mode']!r}")
    if spec.get("mode") == "upsert" and not spec.get("key"):
        problems.append("an upsert needs a key")
    for field in ("key", "pre_dedupe_on"):
        problems += [f"{field}: column {c!r} is not mapped" for c in spec.get(field) or [] if c not in columns]
    for column, rule in columns.items():
        if target is not None and column not in target:
            problems.append(f"{column}: table {spec['table']!r} has no such column")
        problems += _rule_problems(column, rule, rows, wh)
    return problems


def checked_rows(wh: Warehouse, path: str, spec: dict, sep: str = ",") -> DataFrame:
    """The rows of the files under ``path`` in order, once the spec is found to fit them."""
    rows = scan_csv_in_order(wh.spark, path, sep)
    problems = spec_problems(spec, rows, wh)
    if problems:
        raise ValueError("the spec can't be used:\n" + "\n".join(problems))
    return rows


def load_files(wh: Warehouse, path: str, spec: dict, id_col: str, sep: str = ",") -> DataFrame:
    """Load the delimited files under ``path`` into the spec's table and return that table."""
    return load_spec(wh, checked_rows(wh, path, spec, sep), spec, id_col)


def load_model_files(wh: Warehouse, path: str, spec: dict, dataset: str = "language-exam leaderboard", project_id: int = 1) -> DataFrame:
    """Upsert models from the files under ``path``, after the data shape and the dataset they belong to.

    A model shares its id with the element of type 'model' that has its name; missing elements are created. The last
    row of a model counts, and rows without a name are reported. New elements and the model table change in one
    commit; an identical load changes nothing. Returns the models of these files: ``model_id, source, data, licensing``.
    """
    if spec.get("table") != "model" or spec.get("key") != ["source"]:
        raise ValueError("the spec must upsert the model table on its source")
    mapped = apply_spec(wh, checked_rows(wh, path, spec), spec)
    named = F.coalesce(strip_ws("source") != "", F.lit(False))
    write_report(wh, "models_without_name", mapped.where(~named).drop("_ord"))
    last = keep_last(mapped.where(named), ["source"], ["_ord"]).drop("_ord").checkpoint()
    shape_id = ensure_datashape(wh, LEADERBOARD_SHAPE)
    dataset_id = ensure_parent(wh, ELEMENT, {"name": dataset, "type_spec": "dataset", "project_id": project_id},
                               {"description": "exam scores of language models"}, "element_id")
    ensure_parent(wh, "dataset", {"id": dataset_id}, {"source": dataset, "dataset_type": "Test", "datashape_id": shape_id})
    ids = get_or_create(last, "source", wh.read(ELEMENT), F.when(F.lower("type_spec") == "model", strip_ws("name")), "element_id")
    models = wh.read("model")
    own = [c for c in models.columns if c not in last.columns and c not in ("id", "dataset_id")]
    loaded = last.join(ids, "source").withColumnRenamed("element_id", "id").withColumn("dataset_id", F.lit(dataset_id))
    loaded = wh.conform("model", loaded.join(models.select("id", *own), "id", "left")).checkpoint()
    if not loaded.exceptAll(models).isEmpty():
        created = ids.where("created").select("element_id", F.col("source").alias("name"), F.lit("leaderboard model").alias("description"),
                                              F.lit("model").alias("type_spec"), F.lit(project_id).alias("project_id"))
        wh.commit(rewrites={"model": models.join(loaded, "id", "left_anti").unionByName(loaded)}, appends={ELEMENT: created})
    return loaded.select(F.col("id").alias("model_id"), "source", F.col("data").try_cast("double").alias("data"), "licensing")
