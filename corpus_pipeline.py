"""Turn a table of documents into packed training sequences, stage by stage.

``STAGES`` lists the stages in order. Each takes a session, the documents that the stage before
it kept, and the data folder (for the benchmark items), and returns a DataFrame; all but the
last return the columns of ``documents``. ``run`` applies them, writing each stage's result to
the session's work folder, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.decontamination import drop_contaminated
from orderlens.llm.language_id import drop_unidentified
from orderlens.llm.line_dedup import drop_repeated_lines
from orderlens.llm.near_duplicates import drop_near_duplicates
from orderlens.llm.packing import pack_documents
from orderlens.session import materialize
from orderlens.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are mostly in one language that the labels teach."""
    return drop_unidentified(docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that repeat across documents, and count the characters left."""
    counts = max(docs.columns, key=len) + "_"  # the last column, under a name that no other has
    kept = drop_repeated_lines(docs).toDF(*docs.columns, counts).drop(counts)
    if "n_chars" not in docs.columns:
        return kept
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark items."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; returns the training sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
