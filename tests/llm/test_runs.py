"""Runs of repeated words against a search over all periods."""

from __future__ import annotations

import random

import numpy as np
import pytest

from scorehouse.llm.runs import collapse_runs, find_runs

SCHEMA = "doc_id long, text string, runs string, words string"


def all_runs(words, repeats, min_words):
    found = {}
    for period in range(1, len(words)):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end > start and end - start + period >= max(min_words, repeats * period):
                found.setdefault((start, end - start + period), period)
            start = max(end, start + 1)
    return sorted((s, n, p) for (s, n), p in found.items())


def test_runs_of_several_texts_fed_in_pieces():
    rng = random.Random(5)
    for _ in range(400):
        texts = []
        for _ in range(rng.randint(1, 4)):
            text = [rng.randrange(rng.choice([1, 2, 4])) for _ in range(rng.randint(0, 60))]
            start, period = rng.randint(0, len(text)), rng.randint(1, 12)
            text[start:] = (text[start:start + period] * 9)[:period * 5 + rng.randint(0, 4)]
            texts.append(text)
        starts = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        codes = np.array([w for t in texts for w in t], dtype=np.int64)
        repeats, min_words = rng.choice([(2, 2), (3, 6), (4, 6)])
        expected = [(s + a, n, p) for a, t in zip(starts.tolist(), texts) for s, n, p in all_runs(t, repeats, min_words)]
        got = find_runs(codes, starts, repeats, min_words, piece=rng.choice([1, 7, 1000]))
        assert sorted(map(tuple, got.tolist())) == sorted(expected)


def test_long_texts_of_one_word_or_two():
    for words in (np.zeros(500_000, dtype=np.int64), np.arange(500_000) % 2):
        assert find_runs(words, np.array([0, 500_000])).tolist() == [[0, 500_000, words[1] + 1]]


def test_texts_are_collapsed(spark):
    # Made-up texts; ids may be missing or repeated.
    texts = [(1, "x " + "a b\tc\n" * 5 + "d"), (None, "la " * 9), (1, "plain text"), (2, None), (3, " \n"), (4, "no " * 5), (None, None)]
    got = collapse_runs(spark.createDataFrame([(*t, "r", "w") for t in texts], SCHEMA)).collect()
    expected = [(1, [(1, 15, 3)], "x a b c d"), (None, [(0, 9, 1)], "la"), (1, [], "plain text"), (2, [], ""), (3, [], ""),
                (4, [], "no no no no no"), (None, [], "")]
    assert sorted(map(repr, ((r.doc_id, [tuple(x) for x in r.runs], r.text) for r in got))) == sorted(map(repr, expected))
    assert collapse_runs(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_run_has_at_least_two_periods():
    with pytest.raises(ValueError):
        find_runs(np.zeros(3, dtype=np.int64), np.array([0, 3]), repeats=1)
