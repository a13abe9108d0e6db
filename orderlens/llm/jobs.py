"""The text operators applied to the tables of a data folder.

Every job takes a session and a folder that holds ``documents``, ``pages``, ``benchmark``,
``labels`` and ``conversations`` as Parquet, and covers its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import (
    alignment,
    decontamination,
    html_text,
    language_id,
    line_dedup,
    near_duplicates,
    packing,
    pieces,
    quality_rules,
    secret_scan,
    warc,
    whitening,
)
from orderlens.sources.tables import read_table


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, those dropped as repeats, and a digest of the rest."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    kept = line_dedup.drop_repeated_lines(documents)
    return kept.select(
        "doc_id",
        "line_counts.*",
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"),
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how much of it repeats benchmark items, and whether that is too much."""
    return decontamination.match_summary(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its leading language, the language's share, and all languages found."""
    return language_id.language_table(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: text statistics and whether base limits and learned rules keep it."""
    return quality_rules.quality_verdicts(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and list their records as read back."""
    pages = read_table(spark, data_dir, "pages")
    records = pages.select(
        F.col("page_id").alias("id"), F.col("url").alias("uri"), F.col("html").cast("binary").alias("payload")
    )
    read = warc.read_archives(warc.write_archives(records), with_payload=False)
    return read.select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: its main text without menus, adverts, footers and markup."""
    return html_text.extract_main_text(read_table(spark, data_dir, "pages"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 512 to 4096 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the secrets found by pattern and by the learned model."""
    return secret_scan.secret_summary(read_table(spark, data_dir, "documents"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the group of near duplicates it belongs to, and whether it is the one kept."""
    return near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per embedding and leading component: the whitened value, with figures to check it by."""
    return whitening.whiten(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")


def document_pieces(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Per document: digests of its SentencePiece ids and of the text that they decode to.

    ``model_path`` defaults to the model of 32,000 pieces in the folder ``TOKENIZER_DIR``.
    """
    model = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = read_table(spark, data_dir, "documents").select("doc_id", "text")
    coded = texts.select("doc_id", pieces.encoded_and_decoded(spark, "text", model).alias("coded"))
    return coded.select(
        "doc_id",
        F.size("coded.ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("coded.text", 256).alias("decoded_sha256"),
    )


def aligned_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: how the tokens of a byte-level BPE and of a SentencePiece model match.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json`` and ``piece_bpe_32k.model``; it defaults to the
    folder ``TOKENIZER_DIR``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return alignment.align_tokens(
        read_table(spark, data_dir, "documents"),
        os.path.join(folder, "byte_bpe_50k.json"),
        os.path.join(folder, "piece_bpe_32k.model"),
    )
