"""Ingestion of landed CSV files: all at once, or incrementally with a durable ledger.

The incremental ingester keeps its state under one folder:

- ``records/batch=<id>``: typed records of the files a batch accepted;
- ``ledger/batch=<id>``: every file the batch processed (file_id, file_name, landed_at,
  accepted), accepted or skipped as a redelivery;
- ``_commits``: a text table of committed batch ids, appended after both folders are written.

A batch counts only once its id is in ``_commits``. Records and ledger of a batch that stopped
before its commit are never read, and its files are processed again by the next run under a
new id, so a stop loses nothing and repeats nothing, and every file's records appear all or
none. A run takes all new files in one pass, or only the oldest landing days of a large backlog.
Of files with the same name the first to arrive (landed_at, ties by file_id) is accepted, now or
by an earlier batch; the others are recorded as skipped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.operators.joins import broadcast_if_small
from orderlens.sinks import publish_table
from orderlens.sources import landed as landed_source
from orderlens.storage import exists

LEDGER_SCHEMA = "file_id bigint, file_name string, landed_at timestamp_ntz, accepted boolean"


def ingest_landed_csv(landed: DataFrame, output_root: str) -> DataFrame:
    """Parse every file and publish the typed records table under ``output_root``."""
    return publish_table(landed_source.typed_records(landed_source.parse_files(landed)), output_root)


class IncrementalIngester:
    """Exactly-once ingestion of landed files into the records table under ``state_root``."""

    def __init__(self, spark: SparkSession, state_root: str):
        self.spark = spark
        self.root = state_root.rstrip("/")

    def _path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def committed_batches(self) -> list[str]:
        """Ids of the committed batches, one for each run that found new files."""
        if not exists(self.spark, self._path("_commits")):  # nothing committed yet
            return []
        rows = self.spark.read.text(self._path("_commits")).distinct().collect()
        return sorted(r.value for r in rows)

    def _read(self, kind: str, schema: str | None = None) -> DataFrame | None:
        batches = self.committed_batches()
        if not batches:
            return None
        paths = [self._path(kind, f"batch={b}") for b in batches]
        reader = self.spark.read
        if schema:
            reader = reader.schema(schema)
        return reader.parquet(*paths)

    def ledger(self) -> DataFrame:
        """Files processed by committed batches."""
        found = self._read("ledger", LEDGER_SCHEMA)
        return found if found is not None else self.spark.createDataFrame([], LEDGER_SCHEMA)

    def records(self) -> DataFrame:
        """Typed records of all accepted files of committed batches."""
        found = self._read("records", landed_source.RECORDS_SCHEMA)
        return found if found is not None else self.spark.createDataFrame([], landed_source.RECORDS_SCHEMA)

    def _plan(self, landed: DataFrame) -> DataFrame:
        """New files with their landing day and whether they are accepted."""
        done = self.ledger()
        meta = landed.select("file_id", "file_name", F.col("landed_at").cast("timestamp_ntz").alias("landed_at"))
        new = meta.join(done.select("file_id"), "file_id", "left_anti")
        seen = done.where("accepted").select("file_name").distinct()
        first = Window.partitionBy("file_name").orderBy("landed_at", "file_id")
        fresh = new.join(seen.withColumn("seen", F.lit(True)), "file_name", "left")
        return fresh.select(
            "file_id",
            "file_name",
            "landed_at",
            ((F.row_number().over(first) == 1) & F.col("seen").isNull()).alias("accepted"),
            F.to_date("landed_at").alias("landed_day"),
        )

    def run(self, landed: DataFrame, max_days: int | None = None) -> DataFrame:
        """Ingest the new files of ``landed``; returns the records table after the run.

        ``max_days`` bounds the landing days processed in this run (the rest waits for the
        next run). A rerun with no new file commits nothing.
        """
        plan_path = self._path("_plans", uuid.uuid4().hex)
        self._plan(landed).write.mode("errorifexists").parquet(plan_path)
        plan = self.spark.read.parquet(plan_path)
        days = plan.select("landed_day").distinct().orderBy("landed_day")
        last = (days if max_days is None else days.limit(max_days)).agg(F.max("landed_day")).first()[0]
        if last is not None:
            self._commit(landed, plan.where(F.col("landed_day") <= F.lit(last)).drop("landed_day"))
        return self.records()

    def _commit(self, landed: DataFrame, files: DataFrame) -> None:
        """Write the records and the ledger of one batch of files, then its id."""
        batch_id = uuid.uuid4().hex
        accepted = broadcast_if_small(files.where("accepted").select("file_id"))
        contents = landed.select("file_id", "content").join(accepted, "file_id", "left_semi")
        records = landed_source.typed_records(landed_source.parse_files(contents))
        records.write.mode("errorifexists").parquet(self._path("records", f"batch={batch_id}"))
        files.write.mode("errorifexists").parquet(self._path("ledger", f"batch={batch_id}"))
        commit = self.spark.createDataFrame([(batch_id,)], "value string").coalesce(1)
        commit.write.mode("append").text(self._path("_commits"))
