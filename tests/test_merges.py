"""The lasting merge target: its table, its change feed and what a merge rewrites."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.operators.upsert import MergeTarget
from orderlens.plans import versions
from orderlens.session import new_path
from orderlens.sources import tables

from comparing import assert_same_rows

SCHEMA = "value string, id bigint, amount double, at timestamp_ntz"


def _day(number: int) -> dt.datetime:
    return dt.datetime(2024, 1, number)


def _changes(target, spark, rows):
    feed = target.merge(spark.createDataFrame(rows, SCHEMA)).collect()
    return {r.id: (r.change_type, r.old_version, r.new_version, r.changed_columns) for r in feed}


def test_changes_of_made_up_batches(spark):
    schema = spark.createDataFrame([], SCHEMA).schema
    target = MergeTarget(spark, new_path(spark, "merged"), schema, "id", "at", buckets=4)
    assert target.read().collect() == []
    nan = float("nan")
    first = [("a", 1, nan, _day(5)), ("b", 2, None, _day(5)), ("b", 2, None, _day(5)), ("a", 2, 1.0, _day(4))]
    assert _changes(target, spark, first) == {
        1: ("insert", None, _day(5), []),
        2: ("insert", None, _day(5), []),
    }
    second = [("a", 1, nan, _day(6)), ("c", 2, 0.5, _day(7)), ("x", 3, 1.0, _day(1)), ("y", None, 1.0, _day(1))]
    expected = {
        1: ("update", _day(5), _day(6), []),
        2: ("update", _day(5), _day(7), ["value", "amount"]),
        3: ("insert", None, _day(1), []),
        None: ("insert", None, _day(1), []),
    }
    assert _changes(target, spark, second) == expected
    table = sorted(map(str, target.read().collect()))
    # Merging a batch again, or an older one, changes nothing.
    again = _changes(target, spark, second)
    assert all(old == new and not changed for _, old, new, changed in again.values())
    assert _changes(target, spark, first)[2] == ("update", _day(7), _day(7), [])
    assert sorted(map(str, target.read().collect())) == table
    assert target.merge(spark.createDataFrame([], SCHEMA)).collect() == []


def test_a_merge_rewrites_only_the_buckets_it_touches(spark):
    rows = [("a", i, 1.0, _day(1)) for i in range(200)]
    batch = spark.createDataFrame(rows, SCHEMA)
    target = MergeTarget(spark, new_path(spark, "merged"), batch.schema, "id", "at", buckets=16)
    target.merge(batch)
    before = target._folders()
    target.merge(batch.where("id = 7").withColumn("at", F.lit(_day(2)).cast("timestamp_ntz")))
    after = target._folders()
    assert len(before) == 16
    assert sum(before[bucket] != after[bucket] for bucket in before) == 1
    assert target.read().count() == 200


def test_a_merge_writes_its_buckets_without_sorting_rows(spark, monkeypatch):
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before, during = spark.conf.get(setting), []
    write = DataFrameWriter.parquet

    def watched(writer, *args, **kwargs):
        during.append(int(spark.conf.get(setting)))
        return write(writer, *args, **kwargs)

    batch = spark.createDataFrame([("a", i, 1.0, _day(1)) for i in range(50)], SCHEMA)
    monkeypatch.setattr(DataFrameWriter, "parquet", watched)
    target = MergeTarget(spark, new_path(spark, "merged"), batch.schema, "id", "at", buckets=16)
    target.merge(batch)
    assert during == [16]
    assert spark.conf.get(setting) == before
    assert target.read().count() == 50


def test_yearly_batches_end_in_the_current_lines(spark, small_dir):
    lines = tables.supply_lines(spark, small_dir)
    root = new_path(spark, "merged")
    feed = versions.merge_yearly_batches(lines, root)
    inserts = feed.where("change_type = 'insert'").groupBy("line_id").count()
    assert inserts.where("count = 1").count() == lines.select("line_id").distinct().count()
    batches = lines.select(F.year("exported_at"), "line_id").distinct().count()
    assert feed.count() == batches
    target = MergeTarget(spark, root, lines.schema, "line_id", "exported_at")
    expected = jobs.upsert_line_exports(spark, small_dir)
    assert_same_rows([tuple(r) for r in target.read().collect()], [tuple(r) for r in expected.collect()])
