"""Latest-version reduction and merging into a lasting table with one row per key.

For each key the current row is the one with the greatest version time; among rows tied on
key and time, the one that sorts first over all columns in table order (ascending, nulls
first, text by code point). The choice is associative, commutative and idempotent, so merging
batches in any order, or replaying one, gives the same table.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlens.operators.shared_keys import split_shared
from orderlens.storage import exists

MERGE_BUCKETS = 32
_CHANGE = "__change struct<in_batch:boolean,old_version:{version},changed_columns:array<string>>"
_COMMITS = "_commits"
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def _open_files(spark: SparkSession, number: int) -> Iterator[None]:
    """Let each task write ``number`` folders at once.

    Otherwise Spark sorts all rows of a task by folder first, and holds or spills them whole.
    """
    before = spark.conf.get(_OPEN_FILES)
    spark.conf.set(_OPEN_FILES, str(number))
    try:
        yield
    finally:
        spark.conf.set(_OPEN_FILES, before)


def _order_key(row: dict[str, Column], version: Column, version_type) -> Column:
    """What the current row of a key has the least of: the negated version, then all columns."""
    # Zone-less times are compared as they stand, whatever the session's time zone.
    epoch = F.lit("1970-01-01").cast(version_type)
    return F.struct((epoch - version).alias("__neg_version"), *[c.alias(name) for name, c in row.items()])


def latest_per_key(df: DataFrame, key: str | Sequence[str], version_col: str) -> DataFrame:
    """One row per ``key``: its latest version, ties broken by the whole row ascending.

    Rows with a key of their own stay where they are. For the others, the minimum of ``(-version
    time, all columns)`` per key is a partial and a final aggregate, so heavily re-exported keys
    are combined before the shuffle.
    """
    cols, keys = df.columns, [key] if isinstance(key, str) else [*key]
    order_key = _order_key({c: F.col(c) for c in cols}, F.col(version_col), df.schema[version_col].dataType)
    alone, shared = split_shared(df, keys)
    picked = shared.groupBy(*keys).agg(F.min(order_key).alias("__row"))
    return alone.union(picked.select(*[F.col(f"__row.{c}").alias(c) for c in cols]))


class MergeTarget:
    """A table with the current row of every key, kept under ``root`` from merge to merge.

    Rows are dealt to ``buckets`` by a hash of their key. A merge rewrites only the buckets that
    its batch touches, in a new folder, and then appends a line for each to ``_commits``. Readers
    take the last committed folder of each bucket, so a merge that stopped half-way is never seen
    and can be run again. Folders that no bucket refers to any more hold the change feeds of
    earlier merges; they can be deleted when those are no longer needed. One merge runs at a time.

    All merges into a table need the same number of buckets.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: StructType, key: str, version_col: str, buckets: int = MERGE_BUCKETS
    ):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self.key, self.version_col, self.buckets = key, version_col, buckets
        version_type = schema[version_col].dataType
        self._version_type = version_type
        change = StructType.fromDDL(_CHANGE.format(version=version_type.simpleString()))
        self._stored = StructType([*schema.fields, *change.fields])

    def _folders(self) -> dict[int, str]:
        """The current folder of each bucket that has rows."""
        log = os.path.join(self.root, _COMMITS)
        if not exists(self.spark, log):  # nothing merged yet
            return {}
        lines = self.spark.read.schema("merge string, bucket int").csv(log)
        rows = lines.groupBy("bucket").agg(F.max("merge").alias("merge")).collect()
        return {r["bucket"]: os.path.join(self.root, r["merge"], f"bucket={r['bucket']}") for r in rows}

    def _read(self, folders: list[str], schema: StructType) -> DataFrame:
        reader = self.spark.read.schema(schema)
        return reader.parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def read(self) -> DataFrame:
        """The current row of every key."""
        return self._read(list(self._folders().values()), self.schema)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def merge(self, batch: DataFrame) -> DataFrame:
        """Merge ``batch`` into the table; returns what changed.

        One row per key of the batch: the key, ``change_type`` (insert or update),
        ``old_version`` and ``new_version`` (of the row before and of the row now current) and
        ``changed_columns``, the other columns whose values differ between the two.
        """
        columns = self.schema.fieldNames()
        batch = batch.select(*columns)
        touched = [r[0] for r in batch.select(self._bucket()).distinct().collect()]  # at most one per bucket
        current = self._folders()
        old = self._read([current[b] for b in touched if b in current], self.schema)

        in_batch = F.col("__in_batch")
        rows = old.withColumn("__in_batch", F.lit(False)).union(batch.withColumn("__in_batch", F.lit(True)))
        # A row with a key of its own is new, or not touched by the batch; there is nothing to compare.
        alone, shared = split_shared(rows, [self.key])
        order_key = _order_key({c: F.col(c) for c in columns}, F.col(self.version_col), self._version_type)
        by_key = (
            shared.groupBy(F.col(self.key).alias("key"))
            .agg(F.min(F.when(~in_batch, order_key)).alias("old"), F.min(F.when(in_batch, order_key)).alias("new"))
            .withColumn("row", F.least("old", "new"))
        )
        others = [c for c in columns if c not in (self.key, self.version_col)]
        changed = [F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"row.{c}")), F.lit(c)) for c in others]
        change = F.struct(
            F.col("new").isNotNull().alias("in_batch"),
            F.col(f"old.{self.version_col}").alias("old_version"),
            F.when(F.col("old").isNotNull(), F.array_compact(F.array(*changed))).alias("changed_columns"),
        )
        merge_id = f"m{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        unchanged = F.struct(
            in_batch.alias("in_batch"),
            F.lit(None).cast(self._version_type).alias("old_version"),
            F.lit(None).cast("array<string>").alias("changed_columns"),
        )
        written = (
            alone.select(*columns, unchanged.alias("__change"))
            .union(by_key.select(*[F.col(f"row.{c}").alias(c) for c in columns], change.alias("__change")))
            .withColumn("bucket", self._bucket())
        )
        folder = os.path.join(self.root, merge_id)
        with _open_files(self.spark, self.buckets):
            written.write.mode("errorifexists").option("compression", "zstd").partitionBy("bucket").parquet(folder)
        if touched:
            lines = self.spark.createDataFrame([(merge_id, b) for b in touched], "merge string, bucket int")
            lines.coalesce(1).write.mode("append").csv(os.path.join(self.root, _COMMITS))
        return self._changes([os.path.join(folder, f"bucket={b}") for b in touched])

    def _changes(self, folders: list[str]) -> DataFrame:
        # Rows without a former row have no changed_columns in the files.
        inserted = F.col("__change.changed_columns").isNull()
        return self._read(folders, self._stored).where("__change.in_batch").select(
            self.key,
            F.when(inserted, "insert").otherwise("update").alias("change_type"),
            F.col("__change.old_version").alias("old_version"),
            F.col(self.version_col).alias("new_version"),
            F.coalesce("__change.changed_columns", F.array().cast("array<string>")).alias("changed_columns"),
        )


def upsert_into(spark: SparkSession, root: str, batch: DataFrame, key: str, version_col: str) -> DataFrame:
    """Merge ``batch`` into the table at ``root`` and return the table."""
    target = MergeTarget(spark, root, batch.schema, key, version_col)
    target.merge(batch)
    return target.read()
