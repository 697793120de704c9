"""Jobs without a SQL statement, checked row by row against plain Python on the odd tables
(nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import datetime as dt
import re

import pyarrow.parquet as pq

from scorehouse.plans import bias, leaderboard, reports
from scorehouse.streaming import jobs as streams

UTC = dt.timezone.utc


def table(base, name):
    return pq.read_table(f"{base}/{name}.parquet").to_pylist()


def parse_time(text):
    if text is None:
        return None, None
    for pattern, form, fmt in ((r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$", "Z", "%Y-%m-%dT%H:%M:%SZ"),
                               (r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{4}$", "offset", "%Y-%m-%dT%H:%M:%S%z"),
                               (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "naive", "%Y-%m-%d %H:%M:%S")):
        if re.match(pattern, text):
            try:
                t = dt.datetime.strptime(text, fmt)
            except ValueError:
                return None, None
            return (t.replace(tzinfo=UTC) if t.tzinfo is None else t.astimezone(UTC)), form
    return None, None


def test_parse_observed_at(spark, odd):
    expected = {r["obs_id"]: parse_time(r["when_observed"]) for r in table(odd, "observation_rows")}
    got = {r.obs_id: (None if r.observed_at is None else r.observed_at.replace(tzinfo=UTC), r.form)
           for r in reports.parse_observed_at(spark, odd).collect()}
    assert got == expected


def test_title_case_names(spark, odd):
    expected = {r["tool_id"]: r["name"].strip().title() for r in table(odd, "tool_rows")}
    got = {r.tool_id: r.clean for r in leaderboard.title_case_names(spark, odd).collect()}
    assert got == expected


def test_late_results(spark, odd):
    first = {}
    for r in table(odd, "long_results"):
        if r["result_id"] not in first or r["received_at"] < first[r["result_id"]]["received_at"]:
            first[r["result_id"]] = r
    expected = {k: int((r["received_at"] - r["observed_at"]).total_seconds() // 1)
                for k, r in first.items() if (r["received_at"] - r["observed_at"]).total_seconds() > 3600}
    got = {r.result_id: r.lag_seconds for r in streams.stream_late_results(spark, odd).collect()}
    assert got == expected


def test_dedupe_stream_keeps_the_earliest_copy(spark, odd):
    first = {}
    for r in table(odd, "long_results"):
        if r["result_id"] not in first or r["received_at"] < first[r["result_id"]]["received_at"]:
            first[r["result_id"]] = r
    got = {r.result_id: r.received_at.replace(tzinfo=UTC) for r in streams.stream_long_results_dedupe(spark, odd).collect()}
    assert got == {k: v["received_at"].astimezone(UTC) for k, v in first.items()}


def test_ingest_bias_run_tree(spark, odd):
    accepted = set()
    for r in table(odd, "bias_evaluations"):
        v = (r["evaluation"] or "").strip().lower()
        if v in ("passed", "failed", "error"):
            row = dict(r, concern=r["concern"].strip().lower(), evaluation=v.capitalize())
            accepted.add(tuple(row[c] for c in bias.EVALUATION_COLUMNS))
    got = [tuple(r) for r in bias.ingest_bias_run_tree(spark, odd).collect()]
    assert len(got) == len(set(got)) and set(got) == accepted


def test_config_requirements(spark, odd):
    import json

    expected = set()
    for r in table(odd, "run_configs"):
        try:
            doc = json.loads(r["config_json"].lstrip("\ufeff"))
        except json.JSONDecodeError:
            continue
        for i, req in enumerate(doc["config"]["requirements"]):
            expected.add((r["run_id"], r["lang_folder"], r["model_folder"], i, req["concern"].strip().lower(),
                          float(req["tolerance"]), len(req["communities"]), tuple(req["languages"])))
    got = {(r.run_id, r.lang_folder, r.model_folder, r.req_pos, r.concern, r.tolerance, r.communities, tuple(r.languages))
           for r in bias.config_requirements(spark, odd).collect()}
    assert got == expected


def test_map_columns_spec(spark, odd):
    pat = re.compile(r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$")

    def num(v):
        return float(v.strip()) if v is not None and pat.match(v.strip()) else None

    expected = list(
        (None if r["llm"] is None else r["llm"].strip().title(),
         None if r["family"] is None else r["family"].lower(),
         num(r["size"]),
         None if r["closed_open"] is None else r["closed_open"].strip(),
         "leaderboard",
         None if r["family"] is None or r["llm"] is None else f"{r['family']}/{r['llm'].strip()}")
        for r in table(odd, "leaderboard_rows"))
    got = [tuple(r) for r in leaderboard.map_columns(spark, odd).collect()]
    key = lambda t: tuple((x is None, str(x)) for x in t)
    assert sorted(got, key=key) == sorted(expected, key=key)
