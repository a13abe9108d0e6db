"""Group near-duplicate documents by circulant MinHash.

A document is the set of its runs of five words. Two random permutations make the whole
signature: the first spreads the set over the places of the second, and the second, shifted by
one place for each coordinate, gives every coordinate its minimum. Bands of coordinates put
similar sets into common buckets; the number of bands follows from the similarity asked for, so
that a pair at the threshold is missed less than once in ten million.

Documents with equal sets are one class from the start. Buckets with the same classes are
compared once, on their full sets, in blocks of about ``BLOCK`` classes; the first class of a
bucket joins each of its blocks and ties them together, so the work grows with the number of
classes. What that leaves apart in a bucket of several blocks is then compared with all of the
bucket: no two classes of a bucket stay unlinked without a comparison. Groups are the connected
components of the links, found by contraction over tables in the work folder.

Words are separated by ASCII white space, ASCII letters lower-cased. A text of fewer than five
words is one run; a text without words, or a null one, has an empty set and is linked with
nothing. Rows that repeat an id are compared text by text. Null ids count as smaller than all
others, and different texts without an id are different documents.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import cache
from itertools import groupby

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.texts import map_partitions, rows_of, struct_udf
from orderlens.session import materialize

SHINGLE_WORDS = 5
BAND_SIZE = 5
BLOCK = 512
_FILTER_WORDS = 1 << 20
_MISSED = 1e-7
_PLACES = 1 << 20
_WITHOUT_ID = 2**60  # texts without an id are numbered from -2**63 on, one number for each text
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = np.array([pow(6364136223846793005, k, 1 << 64) for k in range(SHINGLE_WORDS)], dtype=np.uint64)
_COLUMNS = 4096


def shingles(text: bytes | None) -> np.ndarray:
    """The sorted 64-bit hashes of a text's distinct runs of five words."""
    words = (text or b"").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    if len(words) < SHINGLE_WORDS:
        short = (hashes * _FACTORS[: len(words)]).sum(dtype=np.uint64) + np.uint64(len(words))
        return np.array([short] if words else [], dtype=np.uint64)
    runs = np.zeros(len(words) - SHINGLE_WORDS + 1, dtype=np.uint64)
    for k, factor in enumerate(_FACTORS):
        runs += hashes[k : k + len(runs)] * factor
    return np.unique(runs)


def band_count(min_percent: int) -> int:
    """Bands that a pair with the given similarity shares at least one of, but for ``_MISSED``."""
    return math.ceil(math.log(_MISSED) / math.log(1 - (min_percent / 100) ** BAND_SIZE))


@cache
def _shifts(length: int) -> np.ndarray:
    """Row p: the second permutation's values for place p under each shift."""
    permutation = np.random.default_rng(20).permutation(_PLACES).astype(np.uint32)
    circle = np.concatenate([permutation, permutation[:length]])
    return np.lib.stride_tricks.sliding_window_view(circle, length)


def signature(hashes: np.ndarray, length: int) -> np.ndarray:
    """The circulant MinHash signature of a set."""
    places = (hashes * _SPREAD >> np.uint64(44)).astype(np.int64)
    found = np.full(length, _PLACES, dtype=np.uint32)
    for start in range(0, len(places), _COLUMNS):
        np.minimum(found, _shifts(length)[places[start : start + _COLUMNS]].min(axis=0), out=found)
    return found


def _sketch(bands: int):
    factors = np.array([pow(6364136223846793005, k + 1, 1 << 64) for k in range(BAND_SIZE)], dtype=np.uint64)
    numbers = np.arange(bands, dtype=np.uint64) * _SPREAD

    def sketch(texts: list) -> tuple[list, list, list]:
        sizes, ids, buckets = [], [], []
        for text in texts:
            found = shingles(text)
            sizes.append(len(found))
            if not len(found):
                ids.append(None)
                buckets.append(None)
                continue
            ids.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
            rows = signature(found, bands * BAND_SIZE).reshape(bands, BAND_SIZE).astype(np.uint64)
            mixed = ((rows + np.uint64(1)) * factors).sum(axis=1, dtype=np.uint64) + numbers
            mixed = (mixed ^ mixed >> np.uint64(29)) * _SPREAD
            buckets.append((mixed ^ mixed >> np.uint64(32)).view(np.int64))
        return sizes, ids, buckets

    return sketch


def linked_groups(sets: list[np.ndarray], min_percent: int) -> np.ndarray:
    """For each set, the first set that it reaches by links among the given ones."""
    sizes = np.array([len(s) for s in sets])
    values, places, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owners = np.repeat(np.arange(len(sets)), sizes)
    common = counts > 1  # what only one set has is in no intersection
    column = np.cumsum(common) - 1
    held = common[places]
    owners, columns = owners[held], column[places[held]]
    shared = np.zeros((len(sets), len(sets)), dtype=np.float64)
    for start in range(0, int(common.sum()), _COLUMNS):
        inside = (columns >= start) & (columns < start + _COLUMNS)
        part = np.zeros((len(sets), min(_COLUMNS, int(common.sum()) - start)), dtype=np.float32)
        part[owners[inside], columns[inside] - start] = 1
        shared += part @ part.T
    links = 100 * shared >= min_percent * (sizes[:, None] + sizes[None, :] - shared)
    np.fill_diagonal(links, True)
    first = np.arange(len(sets))
    while True:
        reached = np.where(links, first[None, :], len(sets)).min(axis=1)
        if (reached == first).all():
            return first
        first = reached


def _links(min_percent: int):
    def links(batches) -> Iterator[tuple]:
        for _, rows in groupby(rows_of(batches), key=lambda row: row[:3]):
            members = sorted({row[3:5]: row[5] for row in rows}.items())
            first = linked_groups([np.frombuffer(s, dtype=np.uint64) for _, s in members], min_percent)
            edges = [(members[i][0][0], members[f][0][0]) for i, f in enumerate(first) if f != i]
            if edges:
                yield zip(*edges)

    return links


def _bucket_members(classes: DataFrame) -> DataFrame:
    """(bucket, blocks, lead, doc, text_id): the classes of each bucket that is to be compared."""
    members = classes.select("doc", "text_id", F.explode("buckets").alias("bucket"))
    member = F.xxhash64("doc", "text_id")
    # Buckets that hold the same classes have the same count and checksums; one of them is kept.
    chosen = (
        members.groupBy("bucket")
        .agg(
            F.count("*").alias("n"),
            F.bit_xor(member).alias("check_a"),
            F.bit_xor(F.xxhash64(member, F.lit(1))).alias("check_b"),
            F.min(F.struct("doc", "text_id")).alias("lead"),
        )
        .where("n > 1")
        .groupBy("n", "check_a", "check_b")
        .agg(F.min("bucket").alias("bucket"), F.first("lead").alias("lead"))
        .select("bucket", _blocks(F.col("n")).alias("blocks"), "lead")
    )
    return members.join(chosen, "bucket").select("bucket", "blocks", "lead", "doc", "text_id")


def _blocks(n: Column) -> Column:
    return F.ceil(n / BLOCK).cast("int")


def _block_of(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("doc", "text_id"), blocks).cast("int")


def _led_blocks(members: DataFrame) -> DataFrame:
    """(bucket, part_a, part_b, doc, text_id): each bucket in blocks that share its first class."""
    is_lead = F.struct("doc", "text_id") == F.col("lead")
    own = F.array(_block_of(F.col("blocks")))
    parts = F.when(is_lead, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(own)
    placed = members.select("bucket", F.explode(parts).alias("part_a"), "doc", "text_id")
    return placed.select("bucket", "part_a", F.col("part_a").alias("part_b"), "doc", "text_id")


def _left_apart(members: DataFrame, components: DataFrame) -> DataFrame:
    """Pairs of blocks of the buckets whose classes are not all in one component yet.

    The classes outside a bucket's largest component meet all classes of the bucket; those
    inside it need not meet each other.
    """
    known = members.where("blocks > 1").join(components, "doc", "left")
    known = known.select("bucket", "doc", "text_id", F.coalesce("component", "doc").alias("component"))
    mixed = (
        known.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(F.max(F.struct("count", "component")).alias("largest"), F.sum("count").alias("n"))
        .where("n > largest.count")
        .select(
            "bucket",
            F.col("largest.component").alias("main"),
            _blocks(F.col("n") - F.col("largest.count")).alias("outside"),
            _blocks(F.col("largest.count")).alias("inside"),
        )
    )
    apart = F.col("component") != F.col("main")
    outside, inside = F.col("outside"), F.col("inside")
    own = F.when(apart, _block_of(outside)).otherwise(outside + _block_of(inside))
    last = F.when(apart, outside + inside - 1).otherwise(outside - 1)
    met = known.join(mixed, "bucket").select(
        "bucket", own.alias("own"), F.explode(F.sequence(F.lit(0), last)).alias("other"), "doc", "text_id"
    )
    return met.select(
        "bucket", F.least("own", "other").alias("part_a"), F.greatest("own", "other").alias("part_b"), "doc", "text_id"
    )


def _probably_in(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows whose (doc, text_id) is in ``wanted``, and few others.

    A Bloom filter of ``_FILTER_WORDS`` words of 64 bits is broadcast, so its size is fixed
    however many rows are wanted; three bits of one word stand for a row.
    """
    word = F.pmod(F.xxhash64("doc", "text_id"), F.lit(_FILTER_WORDS)).alias("word")
    mask = F.expr(
        "shiftleft(1L, cast(shiftrightunsigned(xxhash64(doc, text_id), 20) & 63 as int))"
        " | shiftleft(1L, cast(shiftrightunsigned(xxhash64(doc, text_id), 26) & 63 as int))"
        " | shiftleft(1L, cast(shiftrightunsigned(xxhash64(doc, text_id), 32) & 63 as int))"
    )
    words = wanted.select(word, mask.alias("mask")).groupBy("word").agg(F.bit_or("mask").alias("bits"))
    marked = rows.select("*", word, mask.alias("mask")).join(F.broadcast(words), "word")
    return marked.where(F.col("bits").bitwiseAND(F.col("mask")) == F.col("mask")).drop("word", "bits", "mask")


def connected_components(edges: DataFrame) -> DataFrame:
    """(doc, component) for every document of ``edges`` (a, b) but the smallest of each component.

    Each round points every document and its larger neighbours at the smallest one it knows,
    until all documents of a component point at the same one.
    """
    edges = materialize(edges.where("a != b").distinct(), "links")
    known = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        around = both.join(least, "a")
        star = around.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least"))
        edges = materialize(star.where("a > b").distinct(), "links")
        state = edges.agg(
            F.count("*"), F.count_distinct("a"), F.bit_xor(F.xxhash64("a", "b"))
        ).first()
        if state == known and state[0] == state[1]:
            return edges.select(F.col("a").alias("doc"), F.col("b").alias("component"))
        known = state


def _document() -> Column:
    """A row's document as a number: its id, or one made from its text."""
    return F.coalesce(
        F.col("doc_id").cast("bigint"), F.lit(-(2**63)) + F.pmod(F.xxhash64("text"), F.lit(_WITHOUT_ID))
    )


def _id_of(document: str) -> Column:
    return F.when(F.col(document) >= -(2**63) + _WITHOUT_ID, F.col(document))


def near_duplicate_groups(documents: DataFrame, min_percent: int = 85) -> DataFrame:
    """Per row of ``documents``: doc_id, n_shingles, component_id and whether it is the one kept.

    Documents are linked if their sets share at least ``min_percent`` percent of their union.
    """
    return _grouped(documents, min_percent).select(
        _id_of("doc").alias("doc_id"),
        "n_shingles",
        _id_of("component").alias("component_id"),
        (F.col("doc") == F.col("component")).alias("kept"),
    )


def _grouped(documents: DataFrame, min_percent: int) -> DataFrame:
    """(doc, text_id, n_shingles, component) per row of ``documents``."""
    rows = documents.select(
        _document().alias("doc"),
        F.xxhash64("text").alias("text_id"),
        F.col("text").cast("binary").alias("text"),
    )
    sketch = struct_udf(
        _sketch(band_count(min_percent)), "n_shingles bigint, class binary, buckets array<bigint>"
    )
    sketches = materialize(
        rows.withColumn("sketch", sketch("text")).select("doc", "text_id", "sketch.*"), "sketches"
    )
    classes = (
        sketches.where("class is not null")
        .groupBy("class")
        .agg(F.min_by(F.struct("doc", "text_id", "buckets"), F.struct("doc", "text_id")).alias("first"))
        .select("class", "first.*")
    )
    classes = materialize(classes, "classes")
    members = materialize(_bucket_members(classes), "bucket-members")
    full = struct_udf(lambda texts: ([shingles(t).tobytes() for t in texts],), "shingles binary")
    compared = _probably_in(rows, members.select("doc", "text_id"))
    sets = materialize(compared.select("doc", "text_id", full("text")["shingles"].alias("shingles")), "shingle-sets")

    def links(blocks: DataFrame) -> DataFrame:
        group = ["bucket", "part_a", "part_b"]
        rows = blocks.join(sets, ["doc", "text_id"]).select(*group, "doc", "text_id", "shingles")
        grouped = rows.repartition(*group).sortWithinPartitions(*group)
        return map_partitions(grouped, _links(min_percent), "a bigint, b bigint")

    components = connected_components(links(_led_blocks(members)))
    apart = materialize(_left_apart(members, components), "left-apart")
    if not apart.isEmpty():
        components = connected_components(components.toDF("a", "b").union(links(apart)))
    # What is not its own component: linked classes, and the copies within a class.
    moved = classes.join(components, "doc", "left").select(
        "class", F.coalesce("component", "doc").alias("component")
    )
    found = sketches.join(moved, "class", "left")
    return found.select("doc", "text_id", "n_shingles", F.coalesce("component", "doc").alias("component"))


def drop_near_duplicates(documents: DataFrame, min_percent: int = 80) -> DataFrame:
    """The documents without all but the smallest id of each group of near duplicates.

    Of rows with the same id and text one stays; rows without words all stay.
    """
    groups = materialize(_grouped(documents, min_percent), "near-duplicate-groups")
    dropped = groups.where("doc != component").select("doc").distinct()
    kept = documents.join(dropped, _document() == dropped["doc"], "left_anti")
    repeated = groups.where("doc = component and n_shingles > 0").groupBy("doc", "text_id").count().where("count > 1")
    repeated = materialize(repeated, "repeated-documents")
    if repeated.isEmpty():
        return kept
    same = (_document() == repeated["doc"]) & (F.xxhash64("text") == repeated["text_id"])
    one_each = kept.join(repeated, same, "left_semi").groupBy(_document(), F.xxhash64("text"))
    return kept.join(repeated, same, "left_anti").union(
        one_each.agg(F.first(F.struct("*")).alias("row")).select("row.*")
    )
