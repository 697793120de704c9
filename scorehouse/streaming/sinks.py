"""Idempotent micro-batch sinks on plain Parquet folders.

``first_copies`` keeps, in the streaming state store, the earliest copy of every key (by an
order column) together with the micro-batch times at which the key was first and last seen.
A key whose first and last sightings fall in the current batch is new; ``FirstSeenSink``
writes exactly those rows to the batch's own folder ``_batch=<id>`` in overwrite mode, so a
batch replayed after a crash rewrites the same rows and nothing is compared with earlier
output. The state lives with the stream (use the RocksDB state store for large key counts).
The batch time comes from the stream's offset log, so a replayed batch sees the same time;
consecutive batches have distinct times because each takes far longer than a millisecond.

``VersionSink`` keeps one row per key of an aggregate that only grows, such as a count or a latest row.
Batches add files and never change any, so a stop at any moment loses nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorehouse.session import shared_dir
from scorehouse.sources import fs


def first_copies(stream: DataFrame, key: str, order: list) -> DataFrame:
    """Streaming aggregate (update mode): per key, the lowest row by the columns in ``order`` plus the
    micro-batch times it was first and last seen (``current_timestamp()`` is the batch time)."""
    rest = [c for c in stream.columns if c != key]
    return (stream.withColumn("_seen", F.current_timestamp()).groupBy(key)
            .agg(F.min_by(F.struct(*[F.col(c) for c in rest]), F.struct(*order)).alias("_row"),
                 F.min("_seen").alias("_first_seen"), F.max("_seen").alias("_last_seen")))


class FirstSeenSink:
    def __init__(self, spark: SparkSession, path: str, key: str, columns: list[str], transform=None):
        self.spark, self.path, self.key, self.columns, self.transform = spark, path.rstrip("/"), key, columns, transform

    def read(self) -> DataFrame | None:
        if not fs.list_names(self.spark, self.path, dirs_only=True):
            return None
        return self.spark.read.parquet(self.path)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        new = (batch.where(F.col("_first_seen") == F.col("_last_seen"))
               .select(*[F.col(self.key) if c == self.key else F.col(f"_row.{c}").alias(c) for c in self.columns]))
        if self.transform is not None:
            new = self.transform(new)
        new.write.mode("overwrite").parquet(f"{self.path}/_batch={batch_id}")

    def result(self) -> DataFrame:
        existing = self.read()
        if existing is None:
            raise RuntimeError("the stream has written nothing yet")
        return existing.drop("_batch")


class VersionSink:
    """Rows per key whose ``version`` column only ever grows. Every batch writes its rows to a folder of its own, which a
    replayed batch writes again, and the highest version of a key counts, so no written file is ever changed."""

    def __init__(self, spark: SparkSession, path: str, keys: list[str], version: str, finish=None):
        self.spark, self.path, self.keys, self.version, self.finish = spark, path.rstrip("/"), keys, version, finish

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/_batch={batch_id}")

    def result(self) -> DataFrame:
        """The keys with the fields of their highest version, passed through ``finish``."""
        rows = self.spark.read.parquet(self.path).groupBy(*self.keys).agg(F.max(self.version).alias("_v")).select(*self.keys, "_v.*")
        return rows if self.finish is None else self.finish(rows)


def run_to_end(stream_df: DataFrame, sink, checkpoint: str, output_mode: str = "append") -> None:
    """Process everything available now through ``sink`` and stop (restartable from ``checkpoint``)."""
    query = (stream_df.writeStream.outputMode(output_mode).foreachBatch(sink)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
