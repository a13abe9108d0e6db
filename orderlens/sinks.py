"""Versioned table publishing without deleting anything.

``publish_table`` writes the rows to a new version folder under a table root, then appends the
version's name to the root's version log. Readers take the greatest logged version, so a
half-written version is never visible and a rerun replaces the current rows. Old versions stay
until the operator's retention removes them.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.storage import exists

_LOG = "_versions"


def _new_version() -> str:
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def publish_table(
    df: DataFrame, root: str, fmt: str = "parquet", version_suffix: str = "", **options: str
) -> DataFrame:
    """Write ``df`` as a new version of the table at ``root`` and return the written rows."""
    spark = df.sparkSession
    version = _new_version() + version_suffix
    path = os.path.join(root, version)
    df.write.format(fmt).options(**options).mode("errorifexists").save(path)
    spark.createDataFrame([(version,)], "version string").coalesce(1).write.mode("append").text(
        os.path.join(root, _LOG)
    )
    return spark.read.format(fmt).options(**options).schema(df.schema).load(path) if fmt != "parquet" else spark.read.parquet(path)


def current_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the latest published version of the table at ``root``, or None."""
    if not exists(spark, os.path.join(root, _LOG)):  # no version published yet
        return None
    row = spark.read.text(os.path.join(root, _LOG)).agg(F.max("value")).first()
    return None if row[0] is None else os.path.join(root, row[0])


def read_current(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Read the current version of a published table."""
    path = current_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no version of {root} has been published")
    return spark.read.format(fmt).load(path)
