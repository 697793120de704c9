"""Mined phrases against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from scorehouse.llm.phrases import mine_phrases

SCHEMA = "doc_id long, text string, lang string, phrase string, n string"


def expected_phrases(rows, max_words, min_count, covered, limit):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i:i + k]) for k in range(1, max_words + 1) for i in range(len(words) - k + 1))
    out = []
    for lang in totals:
        frequent = {p[1:]: n for p, n in counts.items() if p[0] == lang and len(p) > 2 and n >= min_count}
        found = []
        for phrase, a in frequent.items():
            inside = [n for q, n in frequent.items() if len(q) > len(phrase) and any(q[i:i + len(phrase)] == phrase for i in range(len(q)))]
            if any(100 * n >= covered * a for n in inside):
                continue
            cuts = [(counts[lang, *phrase[:k]], counts[lang, *phrase[k:]]) for k in range(1, len(phrase))]
            score, _, left, right = min((1_000_000 * a * a // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
            found.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:limit], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("max_words, min_count, covered, limit", [(3, 3, 50, 2000), (4, 2, 70, 40), (2, 4, 50, 5)])
def test_phrases_of_made_up_texts(spark, max_words, min_count, covered, limit):
    rng = random.Random(max_words)
    text = lambda: "".join(rng.choice(["the", "The", "new", "york", "Ünï", "é", "x"]) + rng.choice([" ", " ", "\t", "  ", ". ", "\n", ","]) for _ in range(rng.randint(0, 40)))
    rows = [(text(), rng.choice(["en", "de", None])) for _ in range(150)] + [(None, "en"), ("", None), (None, None), ("rare words", "fr"), ("the new york " * 500, "en")]
    docs = spark.createDataFrame([(i % 9 or None, *r, "p", "n") for i, r in enumerate(rows)], SCHEMA).repartition(5)
    got = sorted(tuple(r) for r in mine_phrases(docs, max_words, min_count, covered, limit).collect())
    assert got == expected_phrases(rows, max_words, min_count, covered, limit)
    assert got


def test_no_documents(spark):
    assert mine_phrases(spark.createDataFrame([], SCHEMA)).count() == 0
