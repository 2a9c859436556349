"""Tables that jobs rewrite safely: versioned tables and idempotent delta stores.

File systems give no atomic overwrite of a folder, so a table that is
replaced (the term registry) is kept as numbered version folders and readers
take the newest complete one. Counts written by a stream go to a delta store
with one folder per micro-batch, overwritten when the batch is replayed. From
there they are merged into totals that are partitioned by key.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echotrack.operators import totals as TO

WRITES_SCHEMA = "run_id STRING, batch_id BIGINT, target STRING, word STRING, key STRING, delta BIGINT, batch_ts TIMESTAMP"
TOTALS_SCHEMA = "target STRING, word STRING, key STRING, count BIGINT, last_write TIMESTAMP"
_VERSION = re.compile(r"^v(\d{8})$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder on any Hadoop file system; [] if absent."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def write_small_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a short text file in one call of the file system, replacing it."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_small_text(spark: SparkSession, path: str) -> str | None:
    """The content of a short text file, or None if it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def move(spark: SparkSession, path: str, to: str) -> None:
    """Move a folder to a path that does not exist yet."""
    fs, p = _fs(spark, path)
    _, target = _fs(spark, to)
    fs.mkdirs(target.getParent())
    if not fs.rename(p, target):
        raise OSError(f"could not move {path} to {to}")


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _newest_complete(spark: SparkSession, path: str, marker: str) -> int | None:
    numbers = sorted((int(m.group(1)) for m in map(_VERSION.match, list_children(spark, path)) if m), reverse=True)
    for v in numbers:
        if exists(spark, f"{path}/v{v:08d}/{marker}"):
            return v
    return None


class VersionedTable:
    """A Parquet table replaced by writing a new numbered version folder.

    A version counts once its ``_SUCCESS`` marker exists, so a reader never
    sees a half-written version, and a failed writer leaves the previous one
    in place.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def latest(self) -> int | None:
        """The newest complete version; checks markers from the newest down."""
        return _newest_complete(self.spark, self.path, "_SUCCESS")

    def read(self, schema: str | None = None) -> DataFrame | None:
        v = self.latest()
        if v is None:
            return None if schema is None else self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(f"{self.path}/v{v:08d}")

    def version(self, number: int, schema: str) -> DataFrame:
        """One version of the table; 0 is the empty table before the first."""
        return self.spark.read.parquet(f"{self.path}/v{number:08d}") if number else self.spark.createDataFrame([], schema)

    def write(self, df: DataFrame) -> int:
        """Write ``df`` as the next version and return its number."""
        v = (self.latest() or 0) + 1
        df.write.mode("overwrite").parquet(f"{self.path}/v{v:08d}")
        return v


class DeltaStore:
    """Per-batch count deltas of a streaming job, one folder per batch id.

    ``write_batch`` overwrites only the folder of its batch id, so a batch
    replayed after a failure replaces its earlier output instead of adding
    to it. ``deltas`` reads every batch written so far.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Replace the folder of one batch; other batches are untouched."""
        df.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def batch(self, batch_id: int, schema: str) -> DataFrame:
        """The rows of one batch."""
        return self.spark.read.schema(schema).parquet(f"{self.path}/batch_id={batch_id}")

    def deltas(self, schema: str) -> DataFrame:
        if not exists(self.spark, self.path) or not any(n.startswith("batch_id=") for n in list_children(self.spark, self.path)):
            return self.spark.createDataFrame([], schema + ", batch_id BIGINT")
        return self.spark.read.schema(schema + ", batch_id BIGINT").parquet(self.path)


class TotalsSnapshot:
    """Compacted totals of a log of count writes, upserted with new writes.

    Two tables are partitioned by a hash of the key: ``writes``, the log with
    one row per batch and key, and ``totals`` (target, word, key, count,
    last_write), one row per key. A merge rewrites only the buckets that the new
    writes fall into. Writes are compared by their full key, so a merge may be
    repeated after a failure, and a write may come again later, even with a
    larger count.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark = spark
        self.path = path.rstrip("/")
        self.buckets = buckets

    def _table(self, name: str, schema: str) -> DataFrame:
        schema += ", bucket INT"
        path = f"{self.path}/{name}"
        return self.spark.read.schema(schema).parquet(path) if exists(self.spark, path) else self.spark.createDataFrame([], schema)

    def writes(self) -> DataFrame:
        """The compacted log: one row per batch and key."""
        return self._table("writes", WRITES_SCHEMA).drop("bucket")

    def totals(self, writes: DataFrame | None = None) -> DataFrame:
        """Current totals; with ``writes`` that are not compacted yet, folded anew from the log."""
        if writes is not None:
            return TO.totals(self.writes().unionByName(writes.select(*TO.BATCH_KEY, "delta", "batch_ts")))
        return self._table("totals", TOTALS_SCHEMA).drop("bucket")

    def compact(self, writes: DataFrame) -> None:
        """Merge ``writes`` into the buckets of their keys."""
        bucket = F.pmod(F.xxhash64(*TO.TOTAL_KEY), F.lit(self.buckets)).cast("int")
        step = f"{self.path}/merges/{uuid.uuid4().hex}"
        new = TO.fold_batches(writes.select(*TO.BATCH_KEY, "delta", "batch_ts")).withColumn("bucket", bucket)
        new.write.partitionBy("bucket").parquet(step + "/new")
        touched = [int(n.removeprefix("bucket=")) for n in list_children(self.spark, step + "/new") if n.startswith("bucket=")]
        new = self.spark.read.schema(WRITES_SCHEMA + ", bucket INT").parquet(step + "/new")
        merged = TO.fold_batches(new.unionByName(self._table("writes", WRITES_SCHEMA).where(F.col("bucket").isin(touched))))
        # Written aside first, as a table can't be read while it is overwritten.
        merged.withColumn("bucket", bucket).repartition("bucket").write.partitionBy("bucket").parquet(step + "/merged")
        merged = self.spark.read.schema(WRITES_SCHEMA + ", bucket INT").parquet(step + "/merged")
        self._replace("writes", merged)
        self._replace("totals", TO.sum_folded(merged).withColumn("bucket", bucket))
        fs, p = _fs(self.spark, step)
        fs.delete(p, True)

    def _replace(self, name: str, rows: DataFrame) -> None:
        writer = rows.repartition("bucket").write.partitionBy("bucket").mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").parquet(f"{self.path}/{name}")
