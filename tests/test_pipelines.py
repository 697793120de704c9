"""Whole jobs on the small tables: repeated loads change nothing, round trips are exact,
and jobs without a SQL statement are checked against brute-force Python over the same rows."""

from __future__ import annotations

import json
import math
from collections import defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from scorehouse.plans import bias, leaderboard, rag, reports
from scorehouse.plans.common import job_warehouse
from scorehouse.schema import ELEMENT, MEASURE, METRIC, OBSERVATION, TOOL
from scorehouse.sources.tables import read_table


def table(base, name):
    return pq.read_table(f"{base}/{name}.parquet").to_pylist()


def test_import_twice_creates_no_parents_again(spark, small):
    wh = job_warehouse(spark, small, "test_import_twice")
    summary = rag.summarize_languages(read_table(spark, small, "rag_results"))
    rag.import_summary(wh, summary, when="2026-01-01T00:00:00Z")
    counts = {t: wh.read(t).count() for t in (METRIC, ELEMENT, OBSERVATION, "dataset", "metriccategory_metric", MEASURE)}
    rag.import_summary(wh, summary, when="2026-01-01T00:00:00Z")
    after = {t: wh.read(t).count() for t in counts}
    languages = summary.count()
    assert {t: after[t] for t in after if t != MEASURE} == {t: counts[t] for t in counts if t != MEASURE}
    assert after[MEASURE] - counts[MEASURE] == 12 * languages


def test_round_trip_is_exact(spark, small, odd):
    for base in (small, odd):
        assert rag.check_round_trip(spark, base).count() == 0


def test_entity_and_tool_upserts_repeat_to_the_same_table(spark, small):
    rows = read_table(spark, small, "leaderboard_rows")
    names = rows.select(F.regexp_replace("llm", r"^\s+|\s+$", "").alias("name"))
    elements = leaderboard.ensure_model_elements(read_table(spark, small, ELEMENT), names).checkpoint()
    assert sorted(leaderboard.ensure_model_elements(elements, names).collect()) == sorted(elements.collect())
    tools = leaderboard.upsert_tools(read_table(spark, small, TOOL), rows).checkpoint()
    assert sorted(leaderboard.upsert_tools(tools, rows).collect()) == sorted(tools.collect())


def test_text_to_real_matches_python(spark, small):
    import re
    pat = re.compile(r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")
    expected = {}
    for r in table(small, MEASURE):
        v = r["value"]
        m = pat.match(v.lstrip()) if v is not None else None
        expected[r["measure_id"]] = None if v is None else (float(m.group(0)) if m and m.group(0) else 0.0)
    got = {r.measure_id: r.real_value for r in reports.text_to_real(spark, small).collect()}
    assert got == expected


def _flatten(obj, path=""):
    if isinstance(obj, dict):
        for k, v in obj.items():
            yield from _flatten(v, f"{path}_{k}" if path else k)
    elif isinstance(obj, list):
        for i, v in enumerate(obj):
            yield from _flatten(v, f"{path}_{i}" if path else str(i))
    else:
        yield path, obj


def _configs(base):
    out = {}
    for r in table(base, "run_configs"):
        try:
            out[(r["run_id"], r["lang_folder"], r["model_folder"])] = json.loads(r["config_json"].lstrip("\ufeff"))
        except json.JSONDecodeError:
            pass
    return out


def test_flatten_config_matches_python(spark, small, odd):
    for base in (small, odd):
        expected = {}
        for folder, doc in _configs(base).items():
            for k, v in _flatten(doc):
                expected[folder + (k,)] = v
        got = {(r.run_id, r.lang_folder, r.model_folder, r.param_name): r.param_value
               for r in bias.flatten_config(spark, base).collect()}
        assert set(got) == set(expected)
        for key, value in expected.items():
            if value is None:
                assert got[key] is None
            elif isinstance(value, bool):
                assert got[key] == str(value).lower()
            elif isinstance(value, (int, float)):
                assert math.isclose(float(got[key]), float(value))
            else:
                assert got[key] == value


def test_pass_rates_match_python(spark, small, odd):
    for base in (small, odd):
        tol = {}
        for folder, doc in _configs(base).items():
            for req in (doc.get("config") or {}).get("requirements") or []:
                tol.setdefault(folder + ((req.get("concern") or "").strip().lower(),), req.get("tolerance"))
        counts = defaultdict(lambda: [0, 0, 0])
        for r in table(base, "bias_evaluations"):
            key = (r["run_id"], r["lang_folder"], r["model_folder"], r["provider"], r["model"],
                   r["concern"].strip().lower(), r["language"], r["input_type"], r["reflection_type"])
            v = (r["evaluation"] or "").strip().lower()
            c = counts[key]
            if v in ("passed", "failed", "error"):
                c[("passed", "failed", "error").index(v)] += 1
        got = {tuple(r[:9]): r for r in bias.pass_rate_summary(spark, base).collect()}
        assert set(got) == set(counts)
        for key, (p, f, e) in counts.items():
            r = got[key]
            total = p + f
            t = tol.get(key[:3] + (key[5],))
            verdict = "Not evaluated" if total == 0 else (None if t is None else ("Passed" if p / total >= t else "Failed"))
            assert (r.passed_nr, r.failed_nr, r.error_nr, r.total) == (p, f, e, total)
            assert r.passed_pct == (p / total if total else 0.0)
            assert r.tolerance == t and r.tolerance_evaluation == verdict


def test_ingest_rag_results_matches_python(spark, odd):
    rows = table(odd, "rag_results")
    expected = [r for r in rows if r["language"] is not None and r["language"].strip() != ""]
    got = rag.ingest_rag_results(spark, odd).collect()
    assert len(got) == len(expected)
    assert sorted(r.language for r in got) == sorted(r["language"].strip().upper() for r in expected)
    for r in got:
        for s in rag.SCORES:
            v = r[s]
            assert v is None or (0.0 <= v <= 1.0)


def test_percentiles_are_close_in_rank(spark, small):
    import re
    pat = re.compile(r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$")
    values = defaultdict(list)
    for r in table(small, MEASURE):
        v = (r["value"] or "").strip()
        if pat.match(v):
            values[r["metric_id"]].append(float(v))
    for r in reports.approx_measure_percentiles(spark, small).collect():
        vals = sorted(values[r.metric_id])
        assert r.n == len(vals)
        for q, est in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            lo = sum(1 for x in vals if x < est)
            hi = sum(1 for x in vals if x <= est)
            target = q * len(vals)
            assert lo - 0.01 * len(vals) - 1 <= target <= hi + 0.01 * len(vals) + 1


def test_distinct_models_estimate_is_close(spark, small):
    exact = defaultdict(set)
    for r in table(small, "long_results"):
        exact[r["metric_name"]].add(r["model_name"])
    for r in reports.approx_distinct_models_per_metric(spark, small).collect():
        assert abs(r.models_est - len(exact[r.metric_name])) <= 0.05 * len(exact[r.metric_name]) + 0.5


def test_slice_import_twice_refreshes_and_creates_nothing(spark, small):
    wh = job_warehouse(spark, small, "test_slices")
    means = rag.slice_means(read_table(spark, small, "rag_results"), "language")
    rag.import_slices(wh, means, when="2026-01-01T00:00:00Z")
    tables = {t: sorted(tuple(r) for r in wh.read(t).collect()) for t in (METRIC, ELEMENT, "dataset")}
    rag.import_slices(wh, means, when="2026-01-01T00:00:00Z")
    assert {t: sorted(tuple(r) for r in wh.read(t).collect()) for t in tables} == tables
    names = {r.name: r.description for r in wh.read(METRIC).where(F.col("name") == "faithfulness").collect()}
    assert names == {"faithfulness": "faithfulness"}


def test_replace_measures_is_idempotent(spark, odd):
    once = reports.latest_measures(read_table(spark, odd, MEASURE)).checkpoint()
    assert sorted(tuple(r) for r in reports.latest_measures(once).collect()) == sorted(tuple(r) for r in once.collect())


def test_score_quantiles_are_close_in_rank(spark, odd):
    import re
    pat = re.compile(r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$")
    rows = table(odd, "leaderboard_rows")
    for r in leaderboard.approx_score_quantiles(spark, odd).collect():
        vals = sorted(float(v.strip()) for v in (x[r.column_name] for x in rows) if v is not None and pat.match(v.strip()))
        assert r.n == len(vals)
        for q, est in ((0.5, r.p50), (0.9, r.p90)):
            assert est in vals
            lo = sum(1 for x in vals if x < est)
            hi = sum(1 for x in vals if x <= est)
            assert lo - 0.01 * len(vals) - 1 <= q * len(vals) <= hi + 0.01 * len(vals) + 1
