"""Rows with a key of their own stay where they are read; only the others are brought together."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlens.operators import upsert
from orderlens.operators.shared_keys import count_copies, split_shared
from orderlens.session import new_path

FIRST, SECOND = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)


@pytest.fixture(scope="module")
def versions(spark):
    """Made-up rows: 5,000 keys, every hundredth in three versions, of which two are equal."""
    once = spark.range(5000).select("id", F.lit(FIRST).alias("at"), F.concat(F.lit("text "), "id").alias("text"))
    again = once.where("id % 100 = 0").withColumn("at", F.lit(SECOND))
    return once.union(again).union(again)


def test_parts_hold_all_rows(versions):
    alone, shared = split_shared(versions, ["id"])
    assert alone.count() + shared.count() == 5100
    assert shared.count() < 500  # only these rows are shuffled
    assert alone.where("id % 100 = 0").count() == 0
    assert shared.where("id % 100 = 0").count() == 150


def test_copies_are_counted_exactly(spark, versions):
    counts = {(r["id"], r["at"]): r["k"] for r in count_copies(versions, "k").collect()}
    assert counts == {(i, FIRST): 1 for i in range(5000)} | {(i, SECOND): 2 for i in range(0, 5000, 100)}
    odd = [(0.0, None), (-0.0, None), (float("nan"), "a"), (float("nan"), "a"), (None, "a"), (None, None)]
    found = count_copies(spark.createDataFrame(odd, "x double, y string"), "k").collect()
    assert sorted(r["k"] for r in found) == [1, 1, 2, 2]
    single = count_copies(spark.createDataFrame([(-0.0,), (1.5,)], "x double"), "k").collect()
    assert sorted(str(r["x"]) for r in single) == ["0.0", "1.5"]


def test_latest_version_of_each_key(versions):
    latest = {r["id"]: r["at"] for r in upsert.latest_per_key(versions, "id", "at").collect()}
    assert latest == {i: SECOND if i % 100 == 0 else FIRST for i in range(5000)}


def test_merge_keeps_rows_that_the_batch_does_not_touch(spark, versions):
    target = upsert.MergeTarget(spark, new_path(spark, "touched"), versions.schema, "id", "at", buckets=4)
    target.merge(versions.where(F.col("at") == FIRST))
    changes = target.merge(versions.where(F.col("at") == SECOND)).collect()
    found = sorted((r["id"], r["change_type"], r["old_version"]) for r in changes)
    assert found == [(i, "update", FIRST) for i in range(0, 5000, 100)]
    current = sorted((r["id"], r["at"]) for r in target.read().collect())
    assert current == [(i, SECOND if i % 100 == 0 else FIRST) for i in range(5000)]
