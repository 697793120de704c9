"""A warehouse of named Parquet tables that are changed by writing new versions.

Plain Parquet has no MERGE or UPDATE, so every table is a folder of versions::

    <root>/<table>/00001-rewrite/   a full new copy (upsert, update, de-duplication)
    <root>/<table>/00002-append/    rows added on top of the copy before it

The current table is the newest rewrite plus every append after it. A version counts
only once its write has committed (``_SUCCESS`` is present), so a job that dies while
writing leaves the table as it was and can simply be run again. A table with no rewrite
yet starts from its seed: the Parquet table of the same name in ``seed_dir``, if any,
else an empty table of the declared schema.

Changes of several tables that belong together are written with ``commit``. Their versions carry the name of the
commit and count only once its marker is there::

    <root>/<table>/00003-rewrite-<commit>/
    <root>/_commits/<commit>

Appends never rewrite existing data, which keeps fact-table loads proportional to the
new rows. Readers see a consistent table as long as there is one writer per table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scorehouse.sources import fs
from scorehouse.sources.tables import table_path


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, seed_dir: str | None = None,
                 schemas: dict[str, StructType] | None = None):
        from scorehouse.session import shared_dir

        shared_dir(spark)  # checkpoints taken while loading go to the shared folder
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed_dir = seed_dir
        self.schemas = dict(schemas or {})
        self.last_written = 0
        self.appended: dict[str, int] = {}  # rows appended per table through this object

    # -- versions ---------------------------------------------------------------
    def _versions(self, name: str) -> list[str]:
        base = f"{self.root}/{name}"
        committed = []
        for entry in fs.list_names(self.spark, base, dirs_only=True):
            number, *rest = entry.split("-")
            marker = f"{self.root}/_commits/{rest[1]}" if len(rest) > 1 else f"{base}/{entry}/_SUCCESS"
            if number.isdigit() and fs.exists(self.spark, marker):
                committed.append((int(number), entry))
        return [entry for _, entry in sorted(committed)]

    def _next_version(self, name: str, kind: str) -> str:
        entries = fs.list_names(self.spark, f"{self.root}/{name}", dirs_only=True)
        numbers = [int(e.split("-")[0]) for e in entries if e.split("-")[0].isdigit()]
        return f"{self.root}/{name}/{(max(numbers) + 1 if numbers else 1):05d}-{kind}"

    def paths(self, name: str) -> list[str]:
        versions = self._versions(name)
        rewrites = [i for i, v in enumerate(versions) if v.split("-")[1] == "rewrite"]
        start = rewrites[-1] if rewrites else 0
        paths = [f"{self.root}/{name}/{v}" for v in versions[start:]]
        if not rewrites and self.seed_dir and fs.exists(self.spark, table_path(self.seed_dir, name)):
            paths.insert(0, table_path(self.seed_dir, name))
        return paths

    def schema(self, name: str) -> StructType:
        if name in self.schemas:
            return self.schemas[name]
        paths = self.paths(name)
        if not paths:
            raise KeyError(f"table {name!r} has no data and no declared schema")
        return self.spark.read.parquet(paths[0]).schema

    # -- reads and writes -------------------------------------------------------
    def read(self, name: str) -> DataFrame:
        paths = self.paths(name)
        if not paths:
            return self.spark.createDataFrame([], self.schema(name))
        schema = self.schema(name)
        return self.spark.read.schema(schema).parquet(*paths)

    def conform(self, name: str, df: DataFrame) -> DataFrame:
        """Columns of the table's schema in its order and types; missing ones NULL."""
        try:
            schema = self.schema(name)
        except KeyError:
            return df
        have = set(df.columns)
        return df.select(*[
            (F.col(f"`{f.name}`") if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ])

    def overwrite(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the table with ``df`` as a new version and return the table read back.
        The number of rows written is kept in ``last_written``."""
        from pyspark.sql import Observation

        if name not in self.schemas:
            self.schemas[name] = df.schema
        path = self._next_version(name, "rewrite")
        obs = Observation(f"rewrite_{name}")
        self.conform(name, df).observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
        self.last_written = int(obs.get.get("rows", 0) or 0)
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> int:
        """Add the rows of ``df`` as a new version and return how many were added.

        The count comes from the write itself (an observed metric), so the batch is
        computed once. An empty batch adds an empty version and returns 0.
        """
        from pyspark.sql import Observation

        if name not in self.schemas:
            try:
                self.schemas[name] = self.schema(name)
            except KeyError:
                self.schemas[name] = df.schema
        path = self._next_version(name, "append")
        obs = Observation(f"append_{name}")
        self.conform(name, df).observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
        self.last_written = int(obs.get.get("rows", 0) or 0)
        self.appended[name] = self.appended.get(name, 0) + self.last_written
        return self.last_written

    def commit(self, rewrites: dict[str, DataFrame] | None = None, appends: dict[str, DataFrame] | None = None) -> None:
        """Change several tables at once: replace those in ``rewrites`` and add the rows in ``appends``.

        Readers see all changes or none, wherever a job stops. The frames may read the tables as they were.
        """
        name = uuid.uuid4().hex
        for kind, frames in (("rewrite", rewrites or {}), ("append", appends or {})):
            for table, df in frames.items():
                if table not in self.schemas:
                    self.schemas[table] = self.schema(table) if self.paths(table) else df.schema
                self.conform(table, df).write.mode("errorifexists").parquet(f"{self._next_version(table, kind)}-{name}")
        fs.create_empty(self.spark, f"{self.root}/_commits/{name}")

    def compact(self, name: str, files: int | None = None) -> DataFrame:
        """Rewrite the current table (base plus appends) as one new version, optionally into
        ``files`` files, so reads stop listing many small append folders."""
        current = self.read(name)
        if files:
            current = current.repartition(files)
        return self.overwrite(name, current)
