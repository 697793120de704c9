"""Find credentials in text.

Two kinds of evidence are combined. Fixed patterns find assignments to well-known names, cloud
access keys and long hexadecimal strings. Assignment-aware lexing reads source code and
configuration as (name, value) pairs, follows constants from one name to the next, and reports
the literals that end up in a variable whose name says that it holds a secret.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorehouse.sources.tables import read_table

# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "literal")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

# One assignment: an optionally quoted name, an operator of source code, JSON, YAML or shell, and
# the start of the value. ``==``, ``::`` and ``://`` are no assignments. A name is read from its first
# character only, so that long runs of name characters are passed once.
PAIR = re.compile(r"""(?<![\w$.-])[\d.-]*+([A-Za-z_$][\w$.-]*+)["']?[ \t]*+(?::=|=>|[:=](?![=/:]))[ \t]*+""", re.ASCII)
# One operand of a value: a quoted literal, or a bare word that is a name or an unquoted literal.
QUOTED = re.compile(r"""[rbuf]?(?:"((?:[^"\\\n]|\\.)*+)"|'((?:[^'\\\n]|\\.)*+)')""")
BARE = re.compile(r"[A-Za-z0-9+/_.=$-]++")
# A type between a name and its ``=``, as in ``name: Optional[str] = value``, up to the value. What its
# brackets hold doesn't matter; the rest must read as names, joined by ``|``.
ANNOTATION = re.compile(r"""((?:[^=:\n"]|::)++)=(?![=>~])[ \t]*+""")
BRACKET = re.compile(r"([\[\]<>])")
_TYPE = r"[&*]?(?:'\w+[ \t]+)?[A-Za-z_][\w.:]*+[?!]?"
TYPE = re.compile(rf"{_TYPE}(?:[ \t]*+\|[ \t]*+{_TYPE})*+[ \t]*+", re.ASCII)
# Names of types, which keep no value when an annotation reads like an assignment to them.
TYPES = {"str", "string", "String", "bytes", "Bytes", "text", "Text", "char", "any", "Any", "AnyStr", "object", "Final", "None", "null", "undefined", "SecretStr"}
PLUS = re.compile(r"[ \t]*+(?:\+|\.\.)[ \t]*+")
NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|\d+")

# How strongly a part of a name says that the value is secret, or that it is not.
NAME_WEIGHTS = {
    "password": 3, "passwd": 3, "passphrase": 3, "pwd": 3, "pass": 2, "secret": 3, "token": 2, "credential": 3,
    "credentials": 3, "apikey": 3, "key": 1, "api": 1, "private": 1, "auth": 2, "access": 1, "bearer": 2, "signing": 1,
    "encryption": 1, "client": 1,
    "privatekey": 3, "accesskey": 3, "encryptionkey": 3, "signingkey": 3,
    "public": -3, "id": -1, "name": -2, "length": -3, "count": -3, "size": -3, "max": -2, "min": -2, "type": -2,
    "path": -2, "file": -2, "url": -2, "expiry": -3, "hint": -3, "label": -3, "field": -2, "prompt": -3,
}
# Before ``key`` these say more than by themselves.
KEY_KINDS = {"private", "access", "encryption", "signing", "api"}
PLACEHOLDER = re.compile(r"(?i)example|change.?me|placeholder|your[_-]|dummy|x{4,}|\*{3,}|\.{3}")
PIECES = 16  # a value is judged by its last literals, so one that grows in a loop stays small


def name_score(name: str) -> int:
    """Sum of the weights of a name's parts; ``dbPassword`` and ``DB_PASSWORD`` have the same parts."""
    parts = [part.lower() for part in NAME_PART.findall(name)]
    return sum(NAME_WEIGHTS.get(part, 0) for part in parts) + sum(a in KEY_KINDS and b == "key" for a, b in zip(parts, parts[1:]))


def looks_random(characters: Counter[str]) -> bool:
    """Whether a literal of these characters could be a credential: long enough, no prose, and varied."""
    length = characters.total()
    if length < 8 or " " in characters:
        return False
    entropy = -sum(n / length * math.log2(n / length) for n in characters.values())
    kinds = sum(bool(re.search(kind, "".join(characters))) for kind in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    return entropy >= 2.5 and kinds >= 2


def annotation_end(text: str, at: int) -> int | None:
    """Where the value starts if a type and ``=`` stand at ``at``."""
    found = ANNOTATION.match(text, at)
    if not found:
        return None
    depth, outside = 0, []
    for part in BRACKET.split(found[1]):
        if part in ("[", "<"):
            depth += 1
        elif part in ("]", ">"):
            depth -= 1
        elif depth == 0:
            outside.append(part)
    return found.end() if depth == 0 and TYPE.fullmatch("".join(outside)) else None


def assigned_literals(text: str, min_score: int = 3) -> list[tuple[int, int]]:
    """Spans of the literals that reach a variable with a sensitive name.

    Values are literals, earlier names, or sums of both. A name keeps the places of the literals of
    its last value, so a secret is found where it is written even if it is assigned to a harmless
    name first and passed on later. The time taken grows with the length of the text, whatever it holds.
    """
    constants: dict[str, tuple[tuple[int, int], ...]] = {}
    characters: dict[tuple[int, int], Counter[str]] = {}
    found: set[tuple[int, int]] = set()
    run_end = judged_end = 0  # of the last unquoted value, and of the last one that a sensitive name had

    def value_at(at: int) -> tuple[tuple[int, int], ...]:
        nonlocal run_end
        spans: tuple[tuple[int, int], ...] = ()
        while True:
            if operand := QUOTED.match(text, at):
                spans += (operand.span(operand.lastindex),)
            elif operand := BARE.match(text, at):
                run_end = operand.end()
                spans += constants.get(operand[0], (operand.span(),))
                if "=" in operand[0].rstrip("="):
                    return spans[-PIECES:]  # the next assignment has begun
            else:
                return spans[-PIECES:]
            spans = spans[-PIECES:]
            more = PLUS.match(text, operand.end())
            if not more:
                return spans
            at = more.end()

    def is_secret(spans: tuple[tuple[int, int], ...]) -> bool:
        total: Counter[str] = Counter()
        for a, b in spans:
            if (a, b) not in characters:
                literal = text[a:b]
                characters[a, b] = Counter(" " if PLACEHOLDER.search(literal) else literal)
            total.update(characters[a, b])
        return looks_random(total)

    for pair in PAIR.finditer(text):
        name, at = pair[1], pair.end()
        if at < run_end:  # within an unquoted value, as ``b`` in ``a=b=c``: read once for the first sensitive name
            if judged_end < run_end and name_score(name) >= min_score:
                judged_end = run_end
                if is_secret(((at, run_end),)):
                    found.add((at, run_end))
            continue
        starts = [at]
        # What follows a colon may be a value or a type, so both readings are tried.
        if text[pair.end(1):at].strip(" \t\"'") == ":" and (value := annotation_end(text, at)):
            starts.append(value)
        for spans in map(value_at, starts):
            if not spans:
                continue
            if name not in TYPES:
                constants[name] = constants[name.rpartition(".")[2]] = spans
            if name_score(name) >= min_score:
                judged_end = run_end
                if is_secret(spans):
                    found.update(spans)
    return sorted(found)


def outside_of(spans: list[tuple[int, int]], covers: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans that lie in none of ``covers``; ``spans`` are sorted."""
    covers, left, k, reach = sorted(covers), [], 0, 0
    for start, end in spans:
        while k < len(covers) and covers[k][0] <= start:
            reach, k = max(reach, covers[k][1]), k + 1
        if end > reach:
            left.append((start, end))
    return left


def find_secrets(text: str | None) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of every secret, in code points, by start and then kind."""
    if not text:
        return []
    found = [(*m.span(), "access") for m in ACCESS.finditer(text)]
    found += [(*m.span(), "hex") for m in HEX.finditer(text)]
    if "=" in text or ":" in text:  # no assignment without one of them
        found += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
        covered = [(start, end) for start, end, _ in found]
        found += [(start, end, "literal") for start, end in outside_of(assigned_literals(text), covered)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id`` and ``secrets``, an array of (start, end, kind).

    A null or empty text has an empty array. Other columns are not read. Documents are scanned
    whole and independently, so there is no shuffle.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("secrets", pa.list_(pa.struct(
        [("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])))])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[{"start": a, "end": b, "kind": k} for a, b, k in find_secrets(t)] for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, schema.field(1).type)], schema=schema)

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        scan, "doc_id long, secrets array<struct<start: long, end: long, kind: string>>")


def secret_report(spark: SparkSession, base: str) -> DataFrame:
    """Per document: how many secrets the fixed patterns find, a digest of their places, and the
    places of all secrets as ``kind:start:end``, joined by commas."""
    found = scan_secrets(read_table(spark, base, "documents"))
    place = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    fixed = F.filter("secrets", lambda s: s["kind"] != "literal")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(F.array_join(F.transform(fixed, place), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("secrets", place), ",").alias("spans"))
