"""Derived metrics, published measures, expanded prompts and column matches, on made-up rows and against plain Python."""

from __future__ import annotations

import itertools
import json
import os
import re

import pyarrow.parquet as pq
import pytest

from scorehouse.plans import derived, matching, prompts, publish
from scorehouse.plans.common import job_warehouse
from scorehouse.schema import MEASURE, METRIC, TABLE_SCHEMAS


def test_formulas_are_checked_before_use(spark):
    catalog = spark.createDataFrame([(1, "a", "", "direct", ""), (2, "b", "", "direct", ""), (0, "b", "", "direct", "")], TABLE_SCHEMAS[METRIC])
    order, ids = derived.base_metrics({"z": "y + a", "y": "x * 2", "x": "b"}, catalog)
    assert (order, ids) == (["x", "y", "z"], {"a": 1, "b": 0})
    for bad, reason in (({"x": "a + nothing"}, "unknown"), ({"x": "y + 1", "y": "x"}, "themselves"), ({"x": "max(a)"}, "not allowed"), ({"x": "a ** b"}, "not allowed")):
        with pytest.raises(ValueError, match=reason):
            derived.base_metrics(bad, catalog)


def test_newest_value_counts_even_if_it_is_no_number(spark):
    rows = [(1, 1, 10, "4"), (2, 2, 10, " 2 "), (3, 1, 11, "4"), (4, 1, 11, "n/a"), (5, 2, 11, "2"), (6, 1, 12, "1"), (7, 2, 12, "0"), (8, 1, 99, "1"), (9, 2, 99, "1")]
    measures = spark.createDataFrame(rows, "measure_id long, metric_id long, observation_id long, value string")
    seen = spark.createDataFrame([(10,), (11,), (12,), (13,)], "obs_id long")
    got = derived.derive(measures, seen, {"q": "a / b", "d": "-q + a"}, ["q", "d"], {"a": 1, "b": 2}).collect()
    assert sorted(map(tuple, got)) == [(10, "d", 2.0), (10, "q", 2.0)]


def test_derived_measures_are_added_once(spark, small):
    wh = job_warehouse(spark, small, "derived")
    before = wh.read(MEASURE).count()
    added = derived.load_derived(wh, derived.FORMULAS).count()
    assert added and wh.read(MEASURE).count() == before + added
    derived.load_derived(wh, derived.FORMULAS)
    assert wh.read(MEASURE).count() == before + added
    names = {r.metric_id: r.name for r in wh.read(METRIC).collect()}
    links = {(names[r.derived_by], names[r.base_metric]) for r in wh.read("derived_metric").collect()}
    assert links == {(name, used) for name, formula in derived.FORMULAS.items() for used in derived.names_in(formula)}
    assert {names[r.id]: r.expression for r in wh.read("derived").collect()} == derived.FORMULAS


def test_published_and_quarantined_are_all_measures(spark, odd):
    wh = job_warehouse(spark, odd, "publish")
    published, held = publish.publish(wh), wh.read("report_quarantined_measures")
    ids = sorted(r.measure_id for r in published.select("measure_id").union(held.select("measure_id")).collect())
    assert ids == sorted(r.measure_id for r in wh.read(MEASURE).collect())
    assert held.where("reason is null").count() == 0 and set(wh.read(MEASURE).columns) < set(held.columns)


def expanded(evaluations: list[dict], configs: list[dict]) -> set[tuple]:
    """All prompts by plain loops."""
    listed: dict[tuple, dict[str, set]] = {}
    for row in configs:
        folder = (row["run_id"], row["lang_folder"], row["model_folder"])
        try:
            config = json.loads((row["config_json"] or "").removeprefix("\ufeff"))
        except ValueError:
            continue
        for need in config["config"]["requirements"]:
            listed.setdefault(folder, {}).setdefault(need["markup"], set()).update(need["communities"].get(folder[1]) or [])
    found = set()
    for folder, template in {((r["run_id"], r["lang_folder"], r["model_folder"]), r["template"]) for r in evaluations if r["template"] is not None}:
        marks = sorted(set(re.findall(r"\{[A-Z_]+[0-9]+\}", template)))
        kinds = [re.sub(r"[0-9]+\}$", "", m)[1:] for m in marks]
        for names in itertools.product(*(listed.get(folder, {}).get(kind, ()) for kind in kinds)):
            if len(set(zip(kinds, names))) == len(marks):
                chosen = dict(zip(marks, names))
                found.add((*folder, template, re.sub(r"\{[A-Z_]+[0-9]+\}", lambda m: chosen[m[0]], template)))
    return found


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_prompts_against_plain_loops(spark, data_dir, tables):
    base = os.path.join(data_dir, tables)
    rows = lambda name, columns: pq.read_table(os.path.join(base, f"{name}.parquet"), columns=columns).to_pylist()
    folder = ["run_id", "lang_folder", "model_folder"]
    got = [tuple(r) for r in prompts.expand_bias_prompts(spark, base).collect()]
    assert len(got) == len(set(got))
    complete = lambda found: {r for r in found if None not in r}
    assert complete(got) == complete(expanded(rows("bias_evaluations", [*folder, "template"]), rows("run_configs", [*folder, "config_json"])))


def test_prompts_of_made_up_templates(spark):
    config = {"config": {"requirements": [
        {"markup": "AGE", "communities": {"en": ["young", "old", "{AGE1}"]}}, {"markup": "SKIN_COLOR", "communities": {"en": ["$1"]}}]}}
    texts = ["{AGE1} and {AGE2}, {AGE1}!", "plain {age1}", "{SKIN_COLOR1}{AGE7}", "{SKIN_COLOR1} {SKIN_COLOR2}", "{OTHER1}", "", None]
    evaluations = [dict(run_id="r", lang_folder="en", model_folder="m", template=t) for t in [*texts, texts[0]]]
    configs = [dict(run_id="r", lang_folder="en", model_folder="m", config_json="\ufeff" + json.dumps(config))] * 2
    schema = "run_id string, lang_folder string, model_folder string"
    filled, unfilled = prompts.expand_templates(spark.createDataFrame(evaluations, f"{schema}, template string"), spark.createDataFrame(configs, f"{schema}, config_json string"))
    assert {tuple(r) for r in filled.collect()} == expanded(evaluations, configs) and filled.count() == 6 + 1 + 3 + 1
    assert {r.template for r in unfilled.collect()} == {"{SKIN_COLOR1} {SKIN_COLOR2}", "{OTHER1}"}


def test_shared_values_of_columns(spark):
    source = {"s": spark.createDataFrame([(" A ", 1, "x"), ("a", 2, None), ("b b", 3, " "), ("é", 4, "")], "`odd name` string, n int, other string")}
    target = {"t": spark.createDataFrame([("a", "E"), ("B b", "X")], "one string, two string")}
    got = {(r.source_column, r.target_column): (r.source_values, r.shared_values) for r in matching.shared_values(source, target).collect()}
    assert got == {("odd name", "one"): (3, 2), ("odd name", "two"): (3, 0), ("other", "one"): (1, 0), ("other", "two"): (1, 1)}


def test_column_matches_against_plain_sets(spark, small):
    def values(names):
        found = {}
        for name in names:
            table = pq.read_table(os.path.join(small, f"{name}.parquet"))
            for column in table.schema:
                if str(column.type) in ("string", "large_string"):
                    found[name, column.name] = {v.strip().lower() for v in table[column.name].to_pylist() if v and v.strip()}
        return found

    sources, targets = values(matching.RESULT_TABLES), values(matching.WAREHOUSE_TABLES)
    got = {tuple(r)[:4]: tuple(r)[4:] for r in matching.match_source_columns(spark, small).collect()}
    assert got == {(*s, *t): (len(a), len(a & b)) for s, a in sources.items() for t, b in targets.items()}
