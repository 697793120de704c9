"""CSV readers and writers for result files.

Result files are UTF-8, may start with a byte-order mark, quote fields with doubled inner
quotes, hold line breaks inside quoted fields, and may contain blank lines. Every file is
read with ``multiLine`` (so a quoted line break never splits a row and each file is read
whole by one task, in order) and every column as text; typing is a later, explicit step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F

from scorehouse.session import brief_listings
from scorehouse.sources import fs

MISSING_TOKENS = ["", "NA", "N/A", "null", "NULL", "NaN", "nan"]

# Marks an unquoted empty field so that it reads as NULL while a quoted empty field ("")
# reads as the empty string.
_NULL_MARK = "\u0001"

# Characters read at a time. Each file gets its own buffer, which by default is a million characters.
_BUFFER = 1 << 15


def _reader(spark: SparkSession, sep: str = ",", keep_empty: bool = True):
    r = (spark.read.option("header", True).option("multiLine", True).option("escape", '"').option("quote", '"')
         .option("sep", sep).option("inferSchema", False).option("mode", "PERMISSIVE")
         .option("inputBufferSize", _BUFFER))
    if keep_empty:
        r = r.option("nullValue", _NULL_MARK)
    return r


def _load(reader: DataFrameReader, path: str) -> DataFrame:
    with brief_listings(SparkSession.active()):
        df = reader.load(path, format="csv")
    return df.toDF(*[c.lstrip("\ufeff").strip('"') for c in df.columns])


def with_file_order(df: DataFrame, name: str = "ord") -> DataFrame:
    """Add each row's position within its file, from 0, in file order.

    Files are read whole by one task each (``multiLine``), so a row's
    ``monotonically_increasing_id`` minus the smallest one of its file is its position.
    """
    tagged = df.withColumn("_file", F.col("_metadata.file_path")).withColumn("_mid", F.monotonically_increasing_id())
    w = Window.partitionBy("_file")
    return tagged.withColumn(name, (F.col("_mid") - F.min("_mid").over(w)).cast("bigint")).drop("_mid", "_file")


def scan_csv(spark: SparkSession, path: str, sep: str = ",", tokens: list[str] = MISSING_TOKENS,
             glob: str = "*.csv") -> DataFrame:
    """Comma CSV files under ``path`` (searched recursively) as text with an ``ord`` column.

    Cells that are empty or a missing-value token become NULL; everything else, quotes and
    delimiters inside fields included, comes back unchanged.
    """
    raw = _load(_reader(spark, sep).option("recursiveFileLookup", True).option("pathGlobFilter", glob), path)
    cols = raw.columns
    ordered = with_file_order(raw.select("*", "_metadata"))
    return ordered.select(*[F.when(F.col(f"`{c}`").isin(tokens), F.lit(None)).otherwise(F.col(f"`{c}`")).alias(c)
                            for c in cols], "ord")


def scan_csv_in_order(spark: SparkSession, path: str, sep: str = ",", tokens: list[str] = MISSING_TOKENS,
                      glob: str = "*.csv", name: str = "_ord") -> DataFrame:
    """The files ``scan_csv`` reads, which must share one header, with a column by which their rows sort: files by
    name, then rows as they stand in the file.

    Each file is read by one task, in which row ids ascend, so no row is moved to find its place."""
    raw = _load(_reader(spark, sep).option("enforceSchema", False).option("recursiveFileLookup", True).option("pathGlobFilter", glob), path)
    stem = F.regexp_replace(F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))), r"\.[^./]*$", "")
    return raw.select(*[F.when(~F.col(f"`{c}`").isin(tokens), F.col(f"`{c}`")).alias(c) for c in raw.columns],
                      F.struct(stem.alias("file"), F.monotonically_increasing_id().alias("row")).alias(name))


def scan_csv_delimited(spark: SparkSession, path: str, sep: str = ";", glob: str = "*.csv") -> DataFrame:
    """Delimited files whose quoted fields hold delimiters, doubled quotes and line breaks
    (carriage returns included), as text; empty fields read as NULL."""
    raw = _load(_reader(spark, sep, keep_empty=False).option("recursiveFileLookup", True).option("pathGlobFilter", glob), path)
    return raw


def scan_run_tree(spark: SparkSession, root: str, kind: str = "evaluations", delimiters: dict[str, str] | None = None,
                  default_sep: str = ";") -> DataFrame:
    """Files of one kind (``<timestamp>_<kind>.csv``) from ``<root>/<run>/<language>/<model>/``
    folders, with ``path_run``, ``path_lang``, ``path_model`` and ``path_file`` from the path.

    Language folders use different delimiters (``delimiters`` maps a language folder to its
    separator; others use ``default_sep``), so each delimiter group is read with its own
    path glob and the groups are unioned by column name. Folder names come from a metadata
    listing on the driver; no data passes through it.
    """
    delimiters = {"en_us": ","} if delimiters is None else delimiters
    folders = fs.glob_names(spark, f"{root.rstrip('/')}/*/*")
    langs = sorted({p.rstrip("/").split("/")[-1] for p in folders})
    groups: dict[str, list[str]] = {}
    for lang in langs:
        groups.setdefault(delimiters.get(lang, default_sep), []).append(lang)
    parts = []
    for sep, members in groups.items():
        pattern = f"{root.rstrip('/')}/*/{{{','.join(members)}}}/*/*_{kind}.csv"
        found = (fs.glob_names(spark, f"{fs.as_pattern(p)}/*/*_{kind}.csv") for p in folders if p.rstrip("/").split("/")[-1] in members)
        first = next(filter(None, found), None)
        if not first:
            continue
        # Spark would open a list of all files to read the header of one.
        reader = _reader(spark, sep, keep_empty=False)
        df = _load(reader.schema(reader.load(fs.as_pattern(first[0]), format="csv").schema), pattern)
        cols = df.columns
        path = F.split(F.substring_index("_metadata.file_path", "/", -4), "/")
        name = lambda i: F.url_decode(F.replace(path[i], F.lit("+"), F.lit("%2B")))
        parts.append(df.select(
            *[name(i).alias(f"path_{part}") for i, part in enumerate(("run", "lang", "model", "file"))],
            *[F.col(f"`{c}`") for c in cols]))
    if not parts:
        raise FileNotFoundError(f"no {kind} files under {root}")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def header_names(columns: list[str], style: str = "plain") -> list[str]:
    """Header texts: the names as they are (``plain``) or each as ``<name>`` (``bracketed``)."""
    if style == "plain":
        return list(columns)
    if style == "bracketed":
        return [f"<{c}>" for c in columns]
    raise ValueError(f"unknown header style {style!r}")


def write_csv(df: DataFrame, path: str, style: str = "plain") -> None:
    """Write a UTF-8 CSV folder with a header. Fields with delimiters, quotes or line breaks are
    quoted with doubled quotes; leading and trailing blanks are kept; empty strings are
    written as ``""`` and NULL as an empty field."""
    (df.toDF(*header_names(df.columns, style)).write.mode("errorifexists")
     .option("header", True).option("quote", '"').option("escape", '"').option("escapeQuotes", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("encoding", "UTF-8").csv(path))


def read_csv_back(spark: SparkSession, path: str, style: str = "plain") -> DataFrame:
    """A folder written by ``write_csv`` read as text, header names restored."""
    df = _load(_reader(spark, ","), path)
    if style == "bracketed":
        df = df.toDF(*[c[1:-1] if c.startswith("<") and c.endswith(">") else c for c in df.columns])
    return df
