"""Small built inputs for the cases the loaders and reports must get right."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from scorehouse.plans import bias, leaderboard, reports
from scorehouse.plans.common import job_warehouse


def test_53_models_by_30_metrics_give_1590_measures(spark):
    # Made-up leaderboard: 53 models, every score present, plus one model without a tool.
    cols = leaderboard.SCORE_COLUMNS
    rows = [("2025-10-30T14-35_all", i, f"Model-{i}B ", *[f"{(i * 7 + j) % 100}.5" for j in range(30)]) for i in range(53)]
    rows.append(("2025-10-30T14-35_all", 53, "No-Tool", *["1"] * 30))
    lb = spark.createDataFrame(rows, ", ".join(["export_id string", "row_no long", "llm string"] + [f"{c} string" for c in cols]))
    tools = spark.createDataFrame([(i + 1, f"Model-{i}B") for i in range(53)], "tool_id long, name string")
    catalog = spark.createDataFrame([(i + 1, c, "percent", "direct", "leaderboard") for i, c in enumerate(cols)]
                                    + [(99, "a1_writing", "percent", "direct", "leaderboard")],
                                    "metric_id long, name string, description string, type_spec string, family string")
    measures, unpaired, missing = leaderboard.melt_paired(lb, tools, catalog)
    assert measures.count() == 1590
    assert [r.llm_key for r in unpaired.collect()] == ["No-Tool"]
    assert [r.name for r in missing.collect()] == ["a1_writing"]


# Made-up exports: model A is in both, B only in the first; "c2_writing" is a new score column.
EXPORTS = [("first", 0, " A", "1", "2"), ("first", 1, "B", "3", None), ("second", 0, "A ", "5", "6")]
EXPORT_DDL = "export_id string, row_no long, llm string, a1_total string, c2_writing string"


def test_second_load_adds_only_new_exports_and_new_columns_count(spark, scratch):
    rows = spark.createDataFrame(EXPORTS, EXPORT_DDL)
    tools = spark.createDataFrame([(1, "A"), (2, "B")], "tool_id long, name string")
    catalog = spark.createDataFrame([(7, "a1_total", "percent", "leaderboard"), (8, "c2_writing", "percent", "leaderboard")],
                                    "metric_id long, name string, description string, family string")
    wh = job_warehouse(spark, scratch, "test_resume")
    first = [("first", 1, 7, "1"), ("first", 1, 8, "2"), ("first", 2, 7, "3"), ("first", 2, 8, "Not Available")]
    load = lambda df: sorted(tuple(r)[:4] for r in leaderboard.load_paired_measures(wh, df, tools, catalog).collect())
    assert load(rows.where("export_id = 'first'")) == first
    for _ in range(2):
        assert load(rows) == [*first, ("second", 1, 7, "5"), ("second", 1, 8, "6")]


def test_tools_without_a_name_match_take_a_position_or_are_reported(spark):
    rows = spark.createDataFrame(EXPORTS, EXPORT_DDL)
    tools = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], "tool_id long, name string")
    obs = spark.createDataFrame([(10, 1), (11, 3), (12, 2)], "obs_id long, tool_id long")
    paired, unmatched = leaderboard.pair_or_place(rows, tools, obs)
    assert sorted(map(tuple, paired.collect())) == [
        ("first", 1, 0, "by_name"), ("first", 2, 1, "by_name"), ("first", 3, 1, "by_position"), ("second", 1, 0, "by_name")]
    assert {r.obs_id: r.exports_without_row for r in unmatched.collect()} == {11: 1, 12: 1}


def _mini_tables(spark, folder, tables):
    for name, (rows, ddl) in tables.items():
        spark.createDataFrame(rows, ddl).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_threshold_compares_numbers_not_text(spark, scratch):
    measure_ddl = ("measure_id long, metric_id long, observation_id long, measurand_id long, value string, "
                   "unit string, error string, uncertainty double")
    values = ["100", "95.5", "90", "Not Available", " 91 ", "9e1", "1e2", "", "90.0001", "88"]
    _mini_tables(spark, scratch, {
        "measure_rows": ([(i + 1, 1, 1, 1, v, "percent", "", 0.0) for i, v in enumerate(values)]
                         + [(99, 7, 1, 1, "100", "percent", "", 0.0)], measure_ddl),
        "metric_catalog": ([(1, "a1_total", "percent", "direct", "leaderboard")],
                           "metric_id long, name string, description string, type_spec string, family string"),
    })
    got = sorted((r.value, r.value_num) for r in reports.filter_threshold(spark, scratch).collect())
    assert got == sorted([("100", 100.0), ("95.5", 95.5), (" 91 ", 91.0), ("1e2", 100.0), ("90.0001", 90.0001)])


def test_all_errors_is_not_evaluated(spark):
    cols = bias.SLICE
    evals = spark.createDataFrame([("r", "en_us", "M", "p", "m", " Racism", "en", "open", "hyp", e)
                                   for e in ("Error", " error ", "ERROR", "Skipped", None)],
                                  ", ".join(f"{c} string" for c in cols) + ", evaluation string")
    tol = spark.createDataFrame([("r", "en_us", "M", "racism", 0.9)],
                                "run_id string, lang_folder string, model_folder string, concern string, tolerance double")
    row = bias.apply_tolerance(bias.verdict_counts(evals), tol).collect()[0]
    assert (row.passed_nr, row.failed_nr, row.error_nr, row.total) == (0, 0, 3, 0)
    assert (row.passed_pct, row.failed_pct, row.tolerance, row.tolerance_evaluation) == (0.0, 0.0, 0.9, "Not evaluated")
    assert row.concern == "racism"
