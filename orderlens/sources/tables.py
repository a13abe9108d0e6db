"""Readers of the Parquet tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Where a data folder holds a table."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def supply_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw order-line export."""
    return read_table(spark, data_dir, "supply_lines")


def shipping_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freight bills per order, with repeats and corrections."""
    return read_table(spark, data_dir, "shipping_charges")


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product catalog."""
    return read_table(spark, data_dir, "product_catalog")


def landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed CSV files, one row per delivery with the whole file as bytes."""
    return read_table(spark, data_dir, "landed_files")
