"""Loads of entities and their links: reruns add nothing, and a stop halfway leaves the tables as they were."""

from __future__ import annotations

import json
import os

import pytest
from scorehouse.plans import bias, entities, evaluations, observations, specs
from scorehouse.plans.common import job_warehouse
from scorehouse.schema import ELEMENT, MEASURE, OBSERVATION, TOOL
from scorehouse.sources import fs
from scorehouse.sources.tables import read_table

ENTITY_TABLES = (TOOL, ELEMENT, OBSERVATION, MEASURE)


def counts(wh, tables):
    return {t: wh.read(t).count() for t in tables}


def test_merging_again_finds_nothing(spark, small):
    wh = job_warehouse(spark, small, "merge")
    before = counts(wh, ENTITY_TABLES)
    merged = entities.merge_duplicates(wh).collect()
    assert merged and entities.merge_duplicates(wh).count() == 0
    after = counts(wh, ENTITY_TABLES)
    assert (after[OBSERVATION], after[MEASURE]) == (before[OBSERVATION], before[MEASURE])
    assert before[TOOL] - after[TOOL] == len([r for r in merged if r.table_name == TOOL])
    gone = spark.createDataFrame([(r.old_id,) for r in merged if r.table_name == ELEMENT], "measurand_id long")
    assert wh.read(MEASURE).join(gone, "measurand_id").count() == 0


def test_a_stop_before_the_commit_changes_nothing(spark, small, monkeypatch):
    wh = job_warehouse(spark, small, "stopped")
    before = {t: sorted(map(tuple, wh.read(t).collect()), key=str) for t in (TOOL, ELEMENT)}

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(fs, "create_empty", stop)
        with pytest.raises(KeyboardInterrupt):
            entities.merge_duplicates(wh)
    assert {t: sorted(map(tuple, wh.read(t).collect()), key=str) for t in (TOOL, ELEMENT)} == before
    assert entities.merge_duplicates(wh).count() > 0 and entities.merge_duplicates(wh).count() == 0


def test_observation_measures_are_added_once(spark, small):
    wh = job_warehouse(spark, small, "scores")
    rows, before = read_table(spark, small, "leaderboard_rows"), wh.read(MEASURE).count()
    measures = observations.load_scores(wh, rows)
    once = wh.read(MEASURE).count()
    assert before < once <= before + measures.count()
    observations.load_scores(wh, rows)
    assert wh.read(MEASURE).count() == once
    ids = wh.read(MEASURE).select("measure_id")
    assert ids.distinct().count() == once
    with_scores = measures.select("observation_id").distinct().count()
    assert with_scores + wh.read("report_observations_without_result").count() == wh.read(OBSERVATION).count()


def test_tools_without_a_name_take_rows_in_order(spark):
    # Made-up exports: tool 1 is named in both, tools 2 and 9 aren't named, and only the first two observations have a row.
    rows = spark.createDataFrame([("a", 0, " A", "1"), ("b", 0, "A ", "2"), ("b", 0, "A ", "2")], "export_id string, row_no long, llm string, a1_total string")
    tools = spark.createDataFrame([(1, "A"), (2, "B")], "tool_id long, name string")
    seen = spark.createDataFrame([(10, 2), (11, 1), (12, 9), (13, None), (14, 2)], "obs_id long, tool_id long")
    catalog = spark.createDataFrame([(5, "a1_total", "percent", "leaderboard"), (6, "gone", "percent", "leaderboard")], "metric_id long, name string, description string, family string")
    measures, without, missing = observations.observation_measures(rows, tools, seen, catalog)
    assert sorted(tuple(r) for r in measures.collect()) == [(10, 5, "by_order", "b", 0, "2", "percent"), (11, 5, "by_name", "b", 0, "2", "percent"),
                                                            (14, 5, "by_order", "b", 0, "2", "percent")]
    assert sorted(r.obs_id for r in without.collect()) == [12, 13]
    assert [r.name for r in missing.collect()] == ["gone"]


def test_evaluations_are_added_once(spark, small):
    wh = job_warehouse(spark, small, "evaluations")
    parts = {s: read_table(spark, small, t).selectExpr(f"{run} as run", f"{model} as model") for s, (t, run, model) in evaluations.SOURCES.items()}
    first = sorted(tuple(r) for r in evaluations.register_evaluations(wh, {"bias": parts["bias"]}).collect())
    tables = ("evaluation", "evaluation_source", "evaluation_element", "project", "dataset", "datashape")
    everything = sorted(tuple(r) for r in evaluations.register_evaluations(wh, parts).collect())
    once = counts(wh, tables)
    assert set(first) < set(everything)  # known evaluations keep their ids
    assert sorted(tuple(r) for r in evaluations.register_evaluations(wh, parts).collect()) == everything
    assert counts(wh, tables) == once and once["evaluation"] == len(everything) == len({r[0] for r in everything})
    assert (once["project"], once["dataset"], once["datashape"]) == (1, 1, 1)


def test_bias_results_are_stored_once(spark, small):
    wh = job_warehouse(spark, small, "bias")
    tables, configs = (OBSERVATION, MEASURE, "configuration", "parameter"), read_table(spark, small, "run_configs")
    before = counts(wh, tables)
    load = lambda: [sorted(map(tuple, df.collect()), key=str) for df in (bias.store_summary(wh, bias.pass_rate_summary(spark, small)), bias.store_parameters(wh, configs))]
    first, once = load(), counts(wh, tables)
    assert once[MEASURE] - before[MEASURE] == len(first[0]) == 8 * (once[OBSERVATION] - before[OBSERVATION])
    assert once["parameter"] == len(first[1]) > 0
    assert load() == first and counts(wh, tables) == once


@pytest.fixture()
def exports(scratch):
    # Made-up files: blanks in names, a name given twice, and a row without one.
    for name, lines in {"2025-01": ["llm,size,closed_open", '" B ",7,Open', "A,x,Closed"], "2025-02": ["llm,size,closed_open", '"A",NA,', ",3,Open"]}.items():
        with open(os.path.join(scratch, f"{name}.csv"), "w") as f:
            f.write("\n".join(lines) + "\n")
    return scratch


def test_all_problems_of_a_spec_are_reported(spark, small, exports):
    spec = {"table": "model", "mode": "upsert", "key": ["pid"], "columns": {
        "source": {"from": "name"}, "colour": {"const": 1}, "data": {"expr": "size +"}, "licensing": {"from": "llm", "transform": "strip|shout", "as_type": "date"},
        "dataset_id": {"lookup": {"table": ELEMENT, "get": "id", "match": {"name": {"const": 1, "from": "llm"}}}}}}
    with pytest.raises(ValueError) as error:
        specs.load_model_files(job_warehouse(spark, small, "bad"), exports, {**spec, "key": ["source"], "pre_dedupe_on": ["pid"]})
    for text in ("no column 'name'", "colour", "data:", "'shout'", "'date'", "no column 'id'", "dataset_id.name", "'pid' is not mapped"):
        assert text in str(error.value)


def test_models_load_once_from_a_spec_document(spark, small, exports, scratch):
    spec = {"table": "model", "mode": "upsert", "key": ["source"], "columns": {
        "source": {"from": "llm", "transform": "strip"}, "data": {"from": "size", "as_type": "float"}, "licensing": {"from": "closed_open"}}}
    with open(os.path.join(scratch, "models.json"), "w") as f:
        json.dump(spec, f)
    wh = job_warehouse(spark, small, "models")
    load = lambda: sorted(tuple(r) for r in specs.load_model_files(wh, exports, specs.read_spec(spark, f"{scratch}/models.json")).collect())
    top = wh.read(ELEMENT).agg({"element_id": "max"}).first()[0]
    assert load() == [(top + 2, "A", None, None), (top + 3, "B", 7.0, "Open")]
    versions = {t: wh.paths(t) for t in (ELEMENT, "model", "dataset", "datashape")}
    assert load() == [(top + 2, "A", None, None), (top + 3, "B", 7.0, "Open")]
    assert {t: wh.paths(t) for t in versions} == versions
    assert wh.read("report_models_without_name").count() == 1


def test_every_kind_of_rule_loads_from_files(spark, small, exports):
    spec = {"table": OBSERVATION, "columns": {
        "name": {"from": "llm", "transform": "strip|upper"}, "description": {"const": "exam"}, "observer": {"expr": "concat('size ', size)"},
        "eval_id": {"from": "size", "as_type": "int"},
        "tool_id": {"lookup": {"table": TOOL, "get": "tool_id", "match": {"name": {"from": "llm"}}, "create_if_missing": True, "defaults": {"source": {"const": "file"}}}}}}
    wh = job_warehouse(spark, small, "rules")
    before = wh.read(OBSERVATION).count()
    loaded = specs.load_files(wh, exports, spec, "obs_id")
    assert loaded.count() == before + 4
    rows = {(r.name, r.observer, r.eval_id) for r in loaded.where("description = 'exam'").collect()}
    assert rows == {("A", "size x", None), ("A", None, None), ("B", "size 7", 7), (None, "size 3", 3)}
    assert wh.read(TOOL).where("source = 'file'").count() == 2
