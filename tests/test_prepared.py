"""Lines cleaned once for all reports, exact quantiles of repeated values, and late stream rows."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.operators.profiling import write_raw_profile
from orderlens.operators.quality import QualityCheckError
from orderlens.operators.quantiles import exact_quantiles
from orderlens.plans import pipeline, prepared
from orderlens.plans.exports import sample_rows
from orderlens.session import new_path, work_dir
from orderlens.sources.tables import supply_lines
from orderlens.storage import complete_folders, exists


def test_quantiles_with_one_value_on_half_the_rows(spark):
    rng = np.random.default_rng(5)
    a = np.where(rng.random(4001) < 0.5, 59.99, rng.normal(60, 20, 4001).round(2))
    rows = [(float(x), 7.0) for x in a] + [(None, float("nan"))]
    df = spark.createDataFrame(rows, "a double, b double").withColumn("c", F.lit(None).cast("double"))
    probs = [0.0, 0.25, 0.5, 0.95, 1.0]
    got = {(r.column_name, r.q): r.value for r in exact_quantiles(df, ["a", "b", "c"], probs)}
    for q in probs:
        assert got["a", q] == pytest.approx(np.quantile(a, q), abs=1e-9)
        assert got["b", q] == 7.0
        assert got["c", q] is None


def test_changed_rules_give_another_state(tmp_path):
    for name in prepared.RULES:
        path = tmp_path / name if name.endswith(".py") else tmp_path / name / "one.py"
        path.parent.mkdir(exist_ok=True)
        path.write_text("LIMIT = 1\n")
    states = {prepared.rules_state(tmp_path)}
    for path in tmp_path.rglob("*.py"):
        path.write_text("LIMIT = 2\n")
        states.add(prepared.rules_state(tmp_path))
    (tmp_path / "functions" / "notes.txt").write_text("no rule")
    assert prepared.rules_state(tmp_path) in states and len(states) == 5


def test_an_export_is_cleaned_once_until_it_changes(spark, small_dir):
    export = new_path(spark, "export")
    raw = supply_lines(spark, small_dir)
    raw.where("order_id % 2 = 0").write.parquet(export)
    before = set(complete_folders(spark, os.path.join(work_dir(spark), "prepared_lines", "*", "lines")))

    def written():
        return set(complete_folders(spark, os.path.join(work_dir(spark), "prepared_lines", "*", "lines"))) - before

    first = prepared.cleaned_lines(spark, export).count()
    once = written()
    assert prepared.cleaned_lines(spark, export).count() == first
    assert written() == once
    raw.where("order_id % 2 = 1").write.mode("append").parquet(export)
    assert prepared.cleaned_lines(spark, export).count() > first
    assert written() > once


def test_a_failed_rule_publishes_nothing(spark):
    root = new_path(spark, "cleaned")
    bad = spark.createDataFrame([(1.0, 5.0, 4.0)], "product_price double, item_total double, sales double")
    with pytest.raises(QualityCheckError, match="sales_cover_total: 1"):
        pipeline.publish_cleaned(bad, root)
    assert not exists(spark, root)


def test_equal_rows_are_drawn_separately(spark):
    df = spark.range(200).select(F.lit("same").alias("label"), F.col("id").alias("row_key"))
    df = df.unionByName(spark.range(200, 400).select(F.lit("other").alias("label"), F.col("id").alias("row_key")))
    drawn = sample_rows(df, 100, key="row_key")
    counts = {r["label"]: r["count"] for r in drawn.groupBy("label").count().collect()}
    assert drawn.columns == ["label"]
    assert sum(counts.values()) == 100 and min(counts.values()) > 20


def test_the_raw_profile_writes_all_its_tables(spark):
    rows = [(1.0, 2.0, 2.0, "a"), (1.0, 2.0, 2.0, "a"), (None, 3.0, 4.0, "n/a")]
    raw = spark.createDataFrame(rows, "product_price double, item_total double, sales double, city string")
    folder = new_path(spark, "profile")
    columns = {r.column_name: (r.non_missing, r.missing) for r in write_raw_profile(raw, folder).collect()}
    assert columns == {"product_price": (2, 1), "item_total": (3, 0), "sales": (3, 0), "city": (2, 1)}
    read = {n: spark.read.parquet(f"{folder}/{n}").collect() for n in ("nulls", "shape", "duplicates", "costs")}
    assert {tuple(r) for r in read["nulls"]} == {("product_price", 1), ("city", 1)}
    assert tuple(read["shape"][0]) == (3, 4)
    assert tuple(read["duplicates"][0]) == (1,)
    assert {r.column_name: r.p50 for r in read["costs"]} == {"product_price": 1.0, "item_total": 2.0, "sales": 2.0}
