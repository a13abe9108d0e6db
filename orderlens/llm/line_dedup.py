"""Drop lines that repeat across documents.

A line's key is the line without white space at its ends, ASCII letters lower-cased. A key of
at least ``min_chars`` characters found in at least ``min_docs`` documents stays only in the
document with the largest id that holds it; every other document loses its lines of that key.

The 128-bit hashes of the keys are range-partitioned and sorted by key, then document (largest
first), then position, so that one pass over each partition meets the document that keeps a
line first and streams past the others. The document id is part of the sort key, so a line
that a third of all documents share spreads over many partitions; for the few keys that cross
a partition's edge (two per partition at most) the document count and the keeper are taken
beforehand. The pass returns only the numbers of dropped lines, which become one compressed
bitmap per document; text is read again only where a bitmap is applied.

Null text counts as one empty line and stays null. A null id counts as the smallest one. Rows
that repeat id and text are one document; rows that repeat only the id are one document for
counting, and each has its own bitmap.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.texts import map_partitions, rows_of, struct_udf, utf8
from orderlens.session import fixed_partitions, materialize

_WHITE = b" \t\n\v\f\r"
_SMALLEST = -(2**63)
_LINES = "key_hi bigint, key_lo bigint, doc bigint, text_id bigint, line int"


def _documents(documents: DataFrame) -> DataFrame:
    """The key columns of each document beside its text."""
    return documents.select(
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_SMALLEST)).alias("doc"),
        F.xxhash64("text").alias("text_id"),
        "text",
    )


def _long_lines(min_chars: int):
    def lines(batches) -> Iterator[tuple]:
        for batch in batches:
            digests, docs, ids, numbers = [], [], [], []
            for doc, text_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                for number, line in enumerate((text or b"").split(b"\n")):
                    if len(line) < min_chars:
                        continue
                    key = line.strip(_WHITE).lower()
                    if len(key) < min_chars or len(key.decode("utf-8", "replace")) < min_chars:
                        continue
                    digests.append(hashlib.blake2b(key, digest_size=16).digest())
                    docs.append(doc)
                    ids.append(text_id)
                    numbers.append(number)
            halves = np.frombuffer(b"".join(digests), dtype=np.int64).reshape(-1, 2)
            yield halves[:, 0], halves[:, 1], docs, ids, numbers

    return lines


def _edge_keys(ordered: DataFrame, min_docs: int) -> dict[tuple[int, int], tuple[int, int]]:
    """For the first and last key of each partition: its number of documents and its keeper."""
    key = F.struct("key_hi", "key_lo")
    ends = (
        ordered.groupBy(F.spark_partition_id().alias("partition"))
        .agg(F.array(F.min(key), F.max(key)).alias("ends"))
        .select(F.explode("ends").alias("end"))
        .select("end.*")
        .distinct()
    )
    found = (
        ordered.join(F.broadcast(ends), ["key_hi", "key_lo"])
        .groupBy("key_hi", "key_lo")
        .agg(F.count_distinct("doc").alias("docs"), F.max("doc").alias("keeper"))
    )
    return {(r.key_hi, r.key_lo): (r.docs, r.keeper) for r in found.collect()}


def _stream_repeats(edges: dict, min_docs: int):
    """Lines to drop, from rows in order of key, document (largest first) and line."""

    def dropped(rows) -> Iterator[tuple]:
        current, keeper, last, n_docs, held = None, None, None, 0, []
        for hi, lo, doc, text_id, line in rows:
            if (hi, lo) != current:
                current = (hi, lo)
                n_docs, keeper = edges.get(current, (1, doc))
                counted = current in edges
                last, held = doc, []
            if doc != last:
                last = doc
                n_docs += not counted
            if doc == keeper:
                continue
            if n_docs >= min_docs:
                yield from held
                held = []
                yield doc, text_id, line
            elif not counted:  # at most min_docs - 2 documents wait here
                held.append((doc, text_id, line))

    def stream(batches) -> Iterator[tuple]:
        chunk: list[tuple] = []
        for row in dropped(rows_of(batches)):
            chunk.append(row)
            if len(chunk) == 50_000:
                yield zip(*chunk)
                chunk = []
        if chunk:
            yield zip(*chunk)

    return stream


def _bitmaps(n_lines: list, dropped: list) -> tuple[list, list]:
    """Per document the number of dropped lines and the packed, compressed keep bits."""
    counts, packed = [], []
    for total, lines in zip(n_lines, dropped):
        keep = np.ones(total, dtype=bool)
        keep[np.asarray(lines or [], dtype=np.int64)] = False
        counts.append(len(lines or []))
        packed.append(zlib.compress(np.packbits(keep).tobytes(), 1))
    return counts, packed


def keep_bitmaps(documents: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """One row per document: doc, text_id, n_lines, n_dropped and the compressed keep bits."""
    docs = _documents(documents)
    lines = materialize(
        map_partitions(docs.select("doc", "text_id", utf8("text")), _long_lines(min_chars), _LINES),
        "line-keys",
    )
    order = ["key_hi", "key_lo", F.desc("doc"), "text_id", "line"]
    # Rows that repeat a document whole give each of its lines once.
    ordered = fixed_partitions(lines.repartitionByRange(*order).sortWithinPartitions(*order))
    dropped = map_partitions(
        ordered,
        _stream_repeats(_edge_keys(ordered, min_docs), min_docs),
        "doc bigint, text_id bigint, line int",
    )
    by_document = dropped.groupBy("doc", "text_id").agg(F.collect_set("line").alias("lines"))
    text = F.coalesce("text", F.lit(""))
    totals = docs.select(
        "doc",
        "text_id",
        (F.length(text) - F.length(F.replace(text, F.lit("\n"))) + 1).alias("n_lines"),
    ).distinct()
    bits = struct_udf(_bitmaps, "n_dropped bigint, keep binary")
    return (
        totals.join(by_document, ["doc", "text_id"], "left")
        .withColumn("bits", bits("n_lines", "lines"))
        .select("doc", "text_id", F.col("n_lines").cast("bigint").alias("n_lines"), "bits.*")
    )


def kept_lines(text: bytes | None, keep: bytes) -> bytes | None:
    """The lines of ``text`` whose bit is set, joined by line breaks."""
    if text is None:
        return None
    lines = text.split(b"\n")
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), dtype=np.uint8), count=len(lines))
    if bits.all():
        return text
    return b"\n".join(line for line, bit in zip(lines, bits) if bit)


def _kept_texts(texts: list, keeps: list) -> tuple[list]:
    kept = (kept_lines(t, k) for t, k in zip(texts, keeps))
    return ([None if k is None else k.decode() for k in kept],)


def drop_repeated_lines(documents: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """The documents with ``text`` reduced to its kept lines, and struct ``line_counts``.

    The other columns stay as they are; ``line_counts`` holds n_lines and n_dropped.
    """
    bitmaps = keep_bitmaps(documents, min_chars, min_docs)
    kept = struct_udf(_kept_texts, "text string")
    rows = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"),
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_SMALLEST)).alias("doc"),
        F.xxhash64("text").alias("text_id"),
    )
    joined = rows.join(bitmaps, ["doc", "text_id"])
    return joined.select(
        *[
            kept(F.col("row.text").cast("binary"), "keep")["text"].alias(c)
            if c == "text"
            else F.col(f"row.`{c}`")
            for c in documents.columns
        ],
        F.struct("n_lines", "n_dropped").alias("line_counts"),
    )
