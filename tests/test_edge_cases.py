"""Cases at the edges of sources and merges: odd file names, read errors, time zones, odd dates."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlens.functions.dates import parse_export_timestamp
from orderlens.operators.upsert import latest_per_key, upsert_into
from orderlens.session import new_path
from orderlens.sinks import current_version
from orderlens.sources.landed import land_files, read_landed

VERSIONED = "id bigint, value string, at timestamp_ntz"


def test_landed_files_come_back_whatever_their_name(spark):
    # Made-up deliveries.
    names = ["a.csv", "B.CSV", "c.txt", "_d.csv", ".e.csv"]
    rows = [(i, name, name.encode()) for i, name in enumerate(names)]
    root = new_path(spark, "landing")
    land_files(spark.createDataFrame(rows, "file_id bigint, file_name string, content binary"), root)
    got = {r.file_id: (r.file_name, bytes(r.content)) for r in read_landed(spark, root).collect()}
    assert got == {i: (name, name.encode()) for i, name in enumerate(names)}


def test_only_a_missing_version_log_counts_as_an_empty_table(spark):
    assert current_version(spark, new_path(spark, "table")) is None
    with pytest.raises(Exception, match="nosuchstore"):
        current_version(spark, "nosuchstore://host/table")


def test_versions_compare_by_wall_clock_in_any_session_zone(spark):
    # Clocks in New York jump from 2:00 to 3:00 on this day.
    rows = [(1, "early", dt.datetime(2024, 3, 10, 2, 45)), (1, "late", dt.datetime(2024, 3, 10, 3, 15))]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert latest_per_key(spark.createDataFrame(rows, VERSIONED), "id", "at").first().value == "late"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_merges_keep_the_newest_row_over_batches_and_replays(spark):
    root = new_path(spark, "merged")

    def batch(*rows):
        return spark.createDataFrame([(i, v, dt.datetime(2024, 1, day)) for i, v, day in rows], VERSIONED)

    first, second = batch((1, "a", 5), (2, "b", 5)), batch((1, "older", 4), (2, "newer", 6), (3, "c", 1))
    for rows in (first, second, second):
        merged = upsert_into(spark, root, rows, "id", "at")
    assert {r.id: r.value for r in merged.collect()} == {1: "a", 2: "newer", 3: "c"}


def test_a_date_ends_where_its_text_ends(spark):
    rows = spark.createDataFrame([("1/2/2023 10:05",), ("1/2/2023 10:05\n",)], "t string")
    assert [r[0] for r in rows.select(parse_export_timestamp(F.col("t"))).collect()] == [
        dt.datetime(2023, 1, 2, 10, 5),
        None,
    ]
