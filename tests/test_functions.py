"""Column expressions on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from scorehouse.functions.numbers import decimal_or_null, int_or_null, real_prefix
from scorehouse.functions.text import strip_ws, title_case
from scorehouse.functions.times import observed_at, observed_at_form, utc_month
from scorehouse.plans.reports import like_ascii_ci


def one_col(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_strip_removes_tabs_newlines_and_unicode_spaces(spark):
    got = one_col(spark, [" a ", "\tb\n", " c　", "d", "", None, "  "], strip_ws)
    assert got == ["a", "b", "c", "d", "", None, ""]


def test_title_case_capitalises_after_every_non_letter(spark):
    values = ["corvid-13b-chat", "Nimbic3-405B-Turbo", "  x", "élan-vital", "ABC def", None, ""]
    got = one_col(spark, values, title_case)
    assert got == [None if v is None else v.title() for v in values]


def test_decimal_parse_is_strict(spark):
    values = ["87.5", " 100 ", "1e+16", "-0.5", "+3", ".5", "5.", "87,5", "Not Available", "", None, "1d", "Infinity",
              "NaN", "12abc"]
    got = one_col(spark, values, decimal_or_null)
    assert got == [87.5, 100.0, 1e16, -0.5, 3.0, 0.5, 5.0, None, None, None, None, None, None, None, None]


def test_integer_cast_rejects_decimals(spark):
    got = one_col(spark, ["13", " 7 ", "1.5", "unknown", "", None, "-2"], int_or_null)
    assert got == [13, 7, None, None, None, None, -2]


def test_real_prefix_reads_like_a_store_cast(spark):
    values = ["87.5", " 42", "1e+16", "12abc", "Not Available", "", "Passed", "-3.5e2x", "1e", None]
    got = one_col(spark, values, real_prefix)
    assert got == [87.5, 42.0, 1e16, 12.0, 0.0, 0.0, 0.0, -350.0, 1.0, None]


def test_observed_at_three_forms_are_the_same_instant(spark):
    values = ["2025-06-17T07:05:05Z", "2025-06-17T07:05:05+0000", "2025-06-17 07:05:05", "2025-06-17T09:05:05+0200",
              "17/06/2025", "2025-02-30 00:00:00", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(F.unix_micros(observed_at("v")).alias("t"), observed_at_form("v").alias("f"),
                     utc_month("v").alias("m")).collect()
    instant = int(dt.datetime(2025, 6, 17, 7, 5, 5, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    assert [r.t for r in rows] == [instant, instant, instant, None, None, None, None]
    assert [r.f for r in rows] == ["Z", "offset", "naive", None, None, None, None]
    assert [r.m for r in rows][:3] == ["2025-06"] * 3


def test_like_ignores_ascii_case_only(spark):
    names = ["Corvid-13B-Chat", "CORVID-7B_CHAT", "corvid-13b-chat ", "Corvid-13B-chat-x", "Çorvid-1b-chat", "corvidbXchat"]
    got = one_col(spark, names, lambda c: like_ascii_ci(c, "corvid%b_chat"))
    assert got == [True, True, False, False, False, True]


def test_fill_missing(spark):
    from scorehouse.functions.text import fill_missing

    assert one_col(spark, ["87.5", " 9 ", "", "  ", None], fill_missing) == ["87.5", "9", "Not Available", "Not Available",
                                                                           "Not Available"]


def test_json_keys_ignore_spacing_and_key_order(spark):
    from scorehouse.functions.json import canonical_json, json_key

    texts = ['{"b": 1, "a": [1, 2]}', '{"a":[1,2],"b":1}', '{ "a" : [ 1 , 2 ] , "b" : 1 }', "{bad"]
    got = one_col(spark, texts, canonical_json)
    assert got[0] == got[1] == got[2] and got[3] is None
    df = spark.createDataFrame([("x", 1), ("x", 1)], "t string, n long")
    keys = [r[0] for r in df.select(json_key("n", "t")).collect()]
    assert keys[0] == keys[1] and keys[0] == one_col(spark, ['{"t": "x", "n": 1}'], canonical_json)[0]
