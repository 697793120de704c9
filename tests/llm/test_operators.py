"""The text operators on small made-up documents, against brute force where a result can be stated."""

from __future__ import annotations

import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from scorehouse.llm import decontamination, html, language, packing, quality, repeats, secrets, simhash, substrings, suffixes

SCHEMA = "doc_id long, text string, lang string, source string, `key` string, places string, line string"
WORD = re.compile("[^\x20\x09-\x0D]+")
VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def made_up_texts() -> list[str | None]:
    rng = random.Random(4)
    prose = lambda n: " ".join("".join(rng.choices("abcdeéß", k=rng.randint(1, 6))) for _ in range(n))
    shared = prose(60)
    texts = [None, "", " \n\t", "a", "Same line here, again and again.\n" * 4, prose(300), shared, f"{prose(20)} {shared}\n{prose(9)}"]
    texts += [texts[5], shared + " x", "ab " * 200, "\x00" * 150, prose(5000)]
    return texts


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 3 else "en", None if i % 4 else "web", "k", "p", "l") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_text_measures(docs, texts):
    got = {r.doc_id: r for r in quality.text_measures(docs).collect()}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        runs = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        counts, covered = Counter(runs), set()
        for k, run in enumerate(runs):
            if counts[run] > 1:
                covered.update(range(k, k + 8))
        filled = [x for x in (text or "").split("\n") if WORD.search(x)]
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert got[i].n_dup_lines == len(filled) - len(set(filled))


def test_template_lines_go_and_copies_are_no_template(spark):
    body = lambda i: " ".join(f"word{i}x{k}" for k in range(40))
    rows = [(i, f"Subscribe to our newsletter\n{body(i)}", "en", "site", "", "", "") for i in range(12)]
    rows += [(100 + i, f"{body(99)}\nsecond line of it", "en", "site", "", "", "") for i in range(12)]
    kept = {r.doc_id: r.text for r in quality.apply_quality_rules(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert kept[3] == body(3)
    assert kept[105].endswith("second line of it")


def test_a_longest_line_in_common_does_not_make_copies(spark):
    notice = "We use cookies to make this site work and to see how it is used. " * 3
    rows = [(i, f"{notice}\n" + " ".join(f"w{i}x{k}" for k in range(25)), "en", "site", "", "", "") for i in range(12)]
    found = quality.frequent_lines(spark.createDataFrame(rows, SCHEMA))
    assert found.count() == 1
    assert quality.apply_quality_rules(spark.createDataFrame(rows, SCHEMA)).where(F.col("text").contains("cookies")).count() == 0


def test_rows_without_or_with_equal_ids_stay(spark):
    body = lambda i: " ".join(f"word{i}x{k}" for k in range(40))
    rows = [(i, body(n), "en", "site", "", "", "") for n, i in enumerate([None, None, 5, 5, 5, 6])]
    table = spark.createDataFrame([*rows, rows[-1]], SCHEMA)
    got = quality.apply_quality_rules(table).collect()
    assert sorted(r.text for r in got) == sorted([*(body(n) for n in range(6)), body(5)])
    assert quality.judge_documents(table).count() == 7


def test_passages(docs, texts):
    got = {r.doc_id: r for r in substrings.remove_repeated_passages(docs, window=12).collect()}
    words = [WORD.findall(t or "") for t in texts]
    counts = Counter(tuple(w[k:k + 12]) for w in words for k in range(len(w) - 11))
    for i, w in enumerate(words):
        gone = {p for k in range(len(w) - 11) if counts[tuple(w[k:k + 12])] > 1 for p in range(k, k + 12)}
        assert (got[i].text, got[i].n_removed) == (" ".join(x for k, x in enumerate(w) if k not in gone), len(gone))


def test_passages_of_rows_without_or_with_equal_ids(spark):
    own = lambda k: " ".join(f"own{k}x{i}" for i in range(20))
    shared = " ".join(f"shared{i}" for i in range(15))
    rows = [(None, f"{own(0)} {shared}"), (None, own(1)), (5, own(2)), (5, f"{shared} {own(3)}"), (6, own(4)), (6, own(4)), (None, None)]
    got = substrings.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), window=12).collect()
    assert sorted((r.doc_id or 0, r.text, r.n_removed) for r in got) == sorted(
        [(0, own(0), 15), (0, own(1), 0), (5, own(2), 0), (5, own(3), 15), (6, "", 20), (6, "", 20), (0, "", 0)])


def test_a_passage_found_in_every_block_spreads_over_the_buckets():
    keys = np.repeat(np.arange(100, dtype=np.uint64), 2)
    known = []
    for block in range(200):
        docs = np.full(len(keys), 1000 + block)
        rows = repeats.pack_keys(keys, docs, np.arange(len(keys)), 50).to_pylist()
        known += [r["bucket"] for r in rows if not r["keys"]]
    assert len(known) == 200 and max(Counter(known).values()) < 20


def test_byte_strings(docs, texts):
    got = {r.doc_id: r for r in suffixes.remove_repeated_strings(docs, window=50, size=16).collect()}
    seen = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 49):
            if data[k:k + 50] in seen:
                gone[k:k + 50] = b"\x01" * 50
            seen.add(data[k:k + 50])
        assert bytes(got[i].rest) == bytes(b for b, g in zip(data, gone) if not g)
        assert (got[i].n_removed, got[i].n_spans) == (sum(gone), (b"\0" + bytes(gone)).count(b"\0\x01"))


def test_near_duplicates(docs, texts):
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = [simhash.fingerprint(t) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        root = [min(root[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    assert [got[i].component_id for i in range(len(texts))] == root
    assert [got[i].fingerprint % 2**64 for i in range(len(texts))] == prints


def test_opened_subtrees_find_the_same_groups(spark):
    rng = random.Random(8)
    centres = [rng.getrandbits(64) for _ in range(30)]
    prints = sorted({c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))) for c in centres for _ in range(12)})
    table = spark.createDataFrame([(i, p - 2**64 if p >= 2**63 else p) for i, p in enumerate(prints)], "id long, fingerprint long")
    groups = lambda subtree: sorted(map(tuple, simhash.connected_components(simhash.hamming_links(table, 3, subtree)).collect()))
    assert groups(50_000) == groups(2)


@pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="needs a tokenizer file")
def test_packing_round_trip(docs, texts):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(VOCABULARY)
    pieces = packing.pack_documents(docs, VOCABULARY, length=256).collect()
    for i, text in enumerate(texts):
        own = b"".join(bytes(p.tokens) for p in sorted(pieces, key=lambda p: p.start) if p.doc_id == i)
        ids = [int.from_bytes(own[k:k + 4], "little") for k in range(0, len(own), 4)]
        assert ids == [*whole.encode(text or "", add_special_tokens=False).ids, 1]
    places = sorted((p.sequence_id * 256 + p.offset, p.length) for p in pieces)
    assert all(a + n == b for (a, n), (b, _) in zip(places, places[1:])) and places[0][0] == 0


@pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="needs a tokenizer file")
def test_names_of_special_tokens_are_read_as_the_tokenizer_does():
    import pyarrow as pa
    from tokenizers import Tokenizer

    words = ["<|endoftext|>", "word<|startoftext|>s", "<|EndOfText|>", "<|", "end", "of-text|>"]
    ids, starts = packing.WordTokenizer(VOCABULARY).encode(pa.array(words))
    whole = Tokenizer.from_file(VOCABULARY)
    assert ids.tolist() == whole.encode(" ".join(words), add_special_tokens=False).ids
    assert starts[1] == 1


def test_leaks_with_edits(spark, docs):
    item = "which of these made up answers is the right one for this long question here"
    changed = item.replace("right", "best").replace("long ", "").upper()
    rows = [(1, f"before it {changed} and after", *[""] * 5), (2, "which of these is clean text " * 9, *[""] * 5), (3, None, *[""] * 5)]
    items = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(rows, SCHEMA), items).collect()
    assert [(r.doc_id, r.item_id, r.first_word, r.edits) for r in found] == [(1, 7, 2, 2)]


def test_secrets_follow_constants():
    # Made-up credentials.
    text = 'raw = "x9Kq-77fPz"\nlabel = "plain words"\ndb_pwd = raw + "Zt1"\npassword: hunter22\nAKIA' + "A1" * 8
    found = [(text[a:b], kind) for a, b, kind in secrets.find_secrets(text)]
    assert found == [("x9Kq-77fPz", "literal"), ("Zt1", "literal"), ("password: hunter22", "assign"), ("AKIA" + "A1" * 8, "access")]


def test_secrets_in_keys_and_typed_code():
    # Made-up credentials.
    literals = lambda text: [text[a:b] for a, b, kind in secrets.find_secrets(text) if kind == "literal"]
    for name in ("private_key", "accessKey", "ENCRYPTION_KEY", "signing_key"):
        assert literals(f'{name} = "x9Kq77fPz"') == ["x9Kq77fPz"]
    for kind in ("str", "Optional[str]", "str | None", "&'static str", "string"):
        assert literals(f'password: {kind} = "x9Kq77fPz"') == ["x9Kq77fPz"]
    assert literals('public_key = "x9Kq77fPz"\ngreeting: str = "x9Kq77fPz"\ndef login(password: str): ...') == []


def test_secrets_behind_long_types_and_in_long_values():
    # Made-up credentials.
    literals = lambda text: [text[a:b] for a, b, kind in secrets.find_secrets(text) if kind == "literal"]
    kind = "Mapping[str, " * 20 + "str" + "]" * 20 + " | None" * 12
    assert literals(f'password: {kind} = "x9Kq77fPz"') == ["x9Kq77fPz"]
    assert literals("--db-pwd=x7=kQ9fTz3\nmode=db_pwd=x9Kq77fPz") == ["x7=kQ9fTz3", "x9Kq77fPz"]
    assert literals("first = 'x9Kq77fPz'\n" + "first = first + first\n" * 60 + "db_pwd = first") == ["x9Kq77fPz"]
    assert literals("note: see the docs, db = 'x9Kq77fPz'") == []


HOSTILE = {"a-": "a-" * 500_000, "a=": "a=" * 400_000, "pwd=": "pwd=" * 250_000, "a: b[": "a: b[" * 200_000, "sum": "a=b + " * 150_000,
           "growing": "token = 'a1'\n" + "token = token + 'b2'\n" * 40_000, "spans": "secret: 'k'\n" * 80_000}


@pytest.mark.parametrize("text", HOSTILE.values(), ids=HOSTILE.keys())
def test_secret_search_takes_linear_time(text):
    start = time.process_time()
    secrets.find_secrets(text)
    assert time.process_time() - start < 20


def test_html_layout():
    page = "<head><title>t</title></head><h1>Hi</h1><p>a<br>b<ul><li>x<ol><li>y</ol></ul><table><tr><th>n<th>c<tr><td>long<td>1</table><p hidden>no"
    assert html.render(html.parse(page)) == "Hi\n\na\nb\n\n- x\n  1. y\n\nn     c\nlong  1"


def test_html_hides_by_attribute_names_not_values():
    shown = lambda page: html.render(html.parse(page))
    assert shown('<p title="The hidden cost of moving">a<p class="nav hidden md:block">b<p data-style="display:none">c') == "a\n\nb\n\nc"
    assert shown('<p a="1"hidden>a<p HIDDEN="">b<p style="color:red; Display : none">c<p style=visibility:hidden>d') == ""
    assert shown('<ol title="start=7" start="3"><li>x</ol>') == "3. x"


def test_html_head_and_blocks_left_open():
    shown = lambda page: html.render(html.parse(page))
    assert shown("<head><title>T</title><p>Text") == "Text"
    assert shown("<html><head><meta a=b><script>x</script>\n Text <b>more</b>") == "Text more"
    assert shown("<div hidden>" + "<i>" * 600 + "no</div>yes") == "yes"


def test_html_tables():
    shown = lambda page: html.render(html.parse(page))
    assert shown("<div><table><tr><td>a</div>b<td>c<tr><td>d<td>e</table></div>f") == "ab  c\nd   e\n\nf"
    assert shown("<table><tr><td colspan=2>both<td>x<tr><td>long<td>b<td>c</table>") == "both     x\nlong  b  c"
    long_ = "many words " * 10
    assert shown(f"<table><tr><td>{long_}<p>more<td>b<tr><td>c<td>d</table>") == f"{long_.strip()}\n\nmore\nb\nc  d"


def test_html_shows_what_a_reader_sees():
    shown = lambda page: html.render(html.parse(page))
    assert shown("<textarea>x <b>\n y</textarea><select><option>one<option>two</select>z") == "x <b>\n y\none\ntwo\nz"
    assert shown("<div style='visibility:hidden'>a<b style='visibility:visible'>b</b>c</div>") == "b"
    assert shown("a<b>b</b> c<!-- never closed") == "ab c"
    assert shown("it's <a title=it's>here</a> 5 < 6") == "it's here 5 < 6"
    assert shown("<ul><li hidden>a<li></ul><p>b") == "b"


HOSTILE_PAGES = {
    "one long cell": "<table><tr><td>" + "w " * 500_000 + "<tr><td>a<td>b" * 20_000 + "</table>", "open quote": "<a" * 400_000 + '"' + ">",
    "breaks": "<p><table><tr><td>" + "<b>" * 100_000 + "<hr>" * 100_000, "stray ends": "<div><table><td>" + "<b>" * 100_000 + "</div>" * 100_000,
    "wide spans": "<table>" + "<tr><td colspan=1000>a<td>b" * 20_000 + "<tr>" + "<td>x" * 1_000 + "</table>"}


@pytest.mark.parametrize("page", HOSTILE_PAGES.values(), ids=HOSTILE_PAGES.keys())
def test_large_pages_stay_small_and_fast(page):
    start = time.process_time()
    assert len(html.render(html.parse(page))) < 3 * len(page)
    assert time.process_time() - start < 20


def test_language_of_held_out_texts(spark):
    rng = random.Random(1)
    words = {"aa": ["the", "thing", "with"], "bb": ["der", "nicht", "und"]}
    rows = [(i, " ".join(rng.choices(words[lang], k=12)), lang) for i, lang in enumerate(["aa", "bb"] * 30)]
    table = spark.createDataFrame([*rows, (99, None, "aa"), (100, "12 34", "bb"), (101, "nichts under", None)], "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in language.identify_language(table, language.fit_language_model(table.where("doc_id < 40"))).collect()}
    assert all(got[i] == lang for i, _, lang in rows)
    assert (got[99], got[100], got[101]) == ("und", "und", "bb")
