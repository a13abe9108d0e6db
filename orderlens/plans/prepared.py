"""Order lines cleaned once for each state of the export and read by every report.

The first job that needs cleaned lines de-duplicates the export, derives all columns and writes
them to the work folder with the caps; later jobs, in any session that shares the folder, read
the columns they need from there. A table is found by the state of the export's files (names,
lengths, change times) and by the code that cleans them, so a changed export is cleaned again, and
so is every export after a change of the rules. These tables can be deleted while
no job reads them: the next job writes a new one.
"""

from __future__ import annotations

import hashlib
import os
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.plans import pipeline
from orderlens.session import work_dir
from orderlens.sinks import current_version, publish_table
from orderlens.storage import qualified

# The files of the package that decide what a cleaned line is.
RULES = ("columns.py", "functions", "operators", "plans/pipeline.py")
CAPS_SCHEMA = "cap_total double, cap_sales double, high_cost_threshold double"


def files_state(spark: SparkSession, path: str) -> str:
    """A short text that changes whenever a file under ``path`` is added, removed or rewritten."""
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    row = listed.select("path", "length", "modificationTime").agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("length"), F.lit(0)).alias("bytes"),
        F.coalesce(F.bit_xor(F.xxhash64("path", "length", "modificationTime")), F.lit(0)).alias("mix"),
    ).first()
    return f"{row['files']}-{row['bytes']}-{row['mix'] & (2**64 - 1):016x}"


def rules_state(package: Traversable) -> str:
    """A short text that changes with the source of the cleaning rules in ``package``."""
    digest = hashlib.sha256()
    for name in RULES:
        part = package.joinpath(*name.split("/"))
        files = [part] if part.is_file() else sorted(part.iterdir(), key=lambda f: f.name)
        for file in files:
            if file.name.endswith(".py"):
                digest.update(file.name.encode() + b"\0" + file.read_bytes() + b"\0")
    return digest.hexdigest()[:16]


def _root(spark: SparkSession, export: str) -> str:
    state = files_state(spark, qualified(spark, export))
    return os.path.join(work_dir(spark), "prepared_lines", f"{rules_state(resources.files('orderlens'))}-{state}")


def _lines(spark: SparkSession, export: str, root: str) -> DataFrame:
    written = current_version(spark, os.path.join(root, "lines"))
    if written is not None:
        return spark.read.parquet(written)
    return publish_table(pipeline.keyed_lines(spark.read.parquet(export)), os.path.join(root, "lines"))


def prepared_lines(spark: SparkSession, export: str) -> DataFrame:
    """Uncapped lines of the export at ``export``, with all derived columns and a row key."""
    return _lines(spark, export, _root(spark, export))


def keyed_cleaned_lines(spark: SparkSession, export: str) -> DataFrame:
    """The cleaned table, capped and flagged while reading, with its row key."""
    root = _root(spark, export)
    lines = _lines(spark, export, root)
    caps_root = os.path.join(root, "caps")
    written = current_version(spark, caps_root)
    if written is None:
        caps = pipeline.cap_thresholds(lines)
        values = tuple(caps[f.split(" ")[0]] for f in CAPS_SCHEMA.split(", "))
        publish_table(spark.createDataFrame([values], CAPS_SCHEMA), caps_root)
    else:
        caps = spark.read.schema(CAPS_SCHEMA).parquet(written).first().asDict()
    return pipeline.cap_and_flag(lines, caps)


def cleaned_lines(spark: SparkSession, export: str) -> DataFrame:
    """The cleaned table: all cleaning steps, caps and flags (not validated)."""
    return keyed_cleaned_lines(spark, export).drop(pipeline.ROW_KEY)
