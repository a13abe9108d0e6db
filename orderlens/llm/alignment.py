"""Align the tokens of two tokenizers over the same texts.

Tokenizer A is a byte-level BPE, tokenizer B a SentencePiece model. A group is a stretch of text
between two neighbouring places where tokens of both end; every A token of a group is linked with
every B token of it. Over all documents, the number of documents that hold a linked pair of ids
tells how firmly the two stand for each other.

What a stretch of bytes contributes is a fragment: tokens before its first common end, which
belong to a group that began earlier; the groups that lie inside; and tokens after the last common
end. Two neighbouring fragments make one, in any order of joining. A text longer than
``chunk_bytes`` is cut into stretches that Spark spreads over tasks, and their fragments are joined
as a tree, ``_FAN`` at a time.

Null and empty texts have no tokens, nor have texts that one tokenizer does not give back exactly
(such as those with U+2581, which B turns into a space). Rows that share an id, and rows without
one, are documents of their own.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache, reduce
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.pieces import PieceCoder
from orderlens.llm.texts import map_partitions, rows_of
from orderlens.session import materialize

CHUNK_BYTES = 1 << 15
# Pairs that are sent to every executor; documents look up the rarer ones by a join.
COMMON_PAIRS = 500_000
_FAN = 8
_BITS = 20  # of a pair's number that hold B's id
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LONG_SPACE = re.compile(r"\s{5000}")

_GROUPS = "text string, number bigint, pairs array<bigint>, times array<bigint>"
_FRAGMENT = f"{_GROUPS}, head_a array<int>, head_b array<int>, tail_a array<int>, tail_b array<int>"
_READ = (
    "row bigint, doc_id bigint, part bigint, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, "
    "pairs array<bigint>, times array<bigint>, a array<int>, a_ends array<bigint>, b array<int>, b_ends array<bigint>"
)


def _no_tokens() -> np.ndarray:
    return np.zeros(0, dtype=np.int32)


@dataclass(frozen=True)
class Groups:
    """Closed groups in order: as text, their number, and how often each pair of ids is linked."""

    text: str
    number: int
    pairs: np.ndarray
    times: np.ndarray

    def __add__(self, other: Groups) -> Groups:
        if not self.number or not other.number:
            return self if self.number else other
        pairs, places = np.unique(np.concatenate([self.pairs, other.pairs]), return_inverse=True)
        times = np.zeros(len(pairs), dtype=np.int64)
        np.add.at(times, places, np.concatenate([self.times, other.times]))
        return Groups(f"{self.text};{other.text}", self.number + other.number, pairs, times)


NO_GROUPS = Groups("", 0, np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))


@lru_cache(1)
def _written(bits: int) -> np.ndarray:
    """Ids below 2**bits as text with the mark that follows them.

    Row 0 is for ids followed by one of their own side, row 1 for the last of A's side, row 2 for
    the last of a group.
    """
    return np.array([[f"{number}{mark}" for number in range(1 << bits)] for mark in ",|;"], dtype=object)


def _counted(ids: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different ids of each group in order of the groups: groups, ids and how often they occur."""
    keys, times = np.unique(groups.astype(np.int64) << 32 | ids, return_counts=True)
    return keys >> 32, keys & 0xFFFFFFFF, times


def closed_groups(a: np.ndarray, a_groups: np.ndarray, b: np.ndarray, b_groups: np.ndarray) -> Groups:
    """Groups 0, 1, … of tokens, given the group of each token of A and of B."""
    if not len(a):
        return NO_GROUPS
    number = int(a_groups[-1]) + 1
    ids = np.concatenate([a, b])
    sides = np.concatenate([a_groups * 2, b_groups * 2 + 1])
    order = np.argsort(sides, kind="stable")
    sides = sides[order]
    marks = np.where(np.diff(sides, append=number * 2) > 0, 1 + (sides & 1), 0)
    written = _written(max(16, int(ids.max()).bit_length()))
    text = "".join(written[marks, ids[order]].tolist())[:-1]
    group, left, left_times = _counted(a, a_groups)
    other, right, right_times = _counted(b, b_groups)
    starts = np.searchsorted(other, np.arange(number + 1))
    partners = np.diff(starts)[group]
    link = np.repeat(np.arange(len(group)), partners)
    place = np.arange(len(link)) - np.repeat(np.cumsum(partners) - partners, partners) + starts[group][link]
    pairs, places = np.unique(left[link] << _BITS | right[place], return_inverse=True)
    times = np.bincount(places, left_times[link] * right_times[place]).astype(np.int64)
    return Groups(text, number, pairs, times)


@dataclass(frozen=True)
class Fragment:
    """What a stretch of bytes knows of its groups; ``inner`` is None if no common end lies in it."""

    head: tuple[np.ndarray, np.ndarray]
    inner: Groups | None
    tail: tuple[np.ndarray, np.ndarray]

    def __add__(self, other: Fragment) -> Fragment:
        open_a, open_b = self.head if self.inner is None else self.tail
        middle = np.concatenate([open_a, other.head[0]]), np.concatenate([open_b, other.head[1]])
        if self.inner is None:
            return Fragment(middle, other.inner, other.tail)
        if other.inner is None:
            return replace(self, tail=middle)
        return Fragment(self.head, self.inner + _one_group(*middle) + other.inner, other.tail)

    def groups(self) -> Groups:
        """All groups of a whole text, which begins and ends with a common end."""
        return _one_group(*self.head) + (self.inner or NO_GROUPS)


def _one_group(a: np.ndarray, b: np.ndarray) -> Groups:
    return closed_groups(a, np.zeros(len(a), dtype=np.int64), b, np.zeros(len(b), dtype=np.int64))


def fragment(
    a: np.ndarray, a_ends: np.ndarray, b: np.ndarray, b_ends: np.ndarray, begins_text: bool = False
) -> Fragment:
    """The fragment of the tokens that end in one stretch of bytes.

    In the first stretch of a text no group began earlier, so its first group is an inner one too.
    """
    common = np.intersect1d(a_ends, b_ends, assume_unique=True)
    if not len(common):
        return Fragment((a, b), None, (_no_tokens(), _no_tokens()))
    a_groups, b_groups = np.searchsorted(common, a_ends), np.searchsorted(common, b_ends)
    first = 0 if begins_text else 1
    i, j = np.searchsorted(a_groups, (first, len(common)))
    k, m = np.searchsorted(b_groups, (first, len(common)))
    inner = closed_groups(a[i:j], a_groups[i:j] - first, b[k:m], b_groups[k:m] - first)
    return Fragment((a[:i], b[:k]), inner, (a[j:], b[m:]))


class TokenReader:
    """Ids of both tokenizers and the byte lengths of their tokens."""

    def __init__(self, byte_model: str, piece_model: bytes):
        import sentencepiece
        import tiktoken
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self._library = Tokenizer.from_str(byte_model)
        self._library.encode_special_tokens = True
        special = {t.content for t in self._library.get_added_tokens_decoder().values()}
        # Byte-level vocabularies write each byte as one character: those that print as they are,
        # the others in order from U+0100 on.
        printed = {ord(c) for c in ByteLevel.alphabet() if ord(c) < 256}
        others = [byte for byte in range(256) if byte not in printed]
        byte_of = {chr(b): b for b in printed} | {chr(256 + n): b for n, b in enumerate(others)}
        ranks = {
            bytes(byte_of[c] for c in token): number
            for token, number in self._library.get_vocab(with_added_tokens=True).items()
            if token not in special
        }
        self._fast = tiktoken.Encoding("byte-level", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._a_lengths = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        for token, number in ranks.items():
            self._a_lengths[number] = len(token)
        # The library encodes faster than PieceCoder, to the same ids, and keeps no words in memory.
        self._piece_library = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self._pieces = PieceCoder(piece_model)
        self._b_lengths = np.array([len(t) for t in self._pieces.bytes_of])

    def read(self, text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
        """Ids and ends of A's tokens and of B's, or None if the text has no tokens.

        A has a token for every byte and changes none. B spells out its normal form of the text.
        """
        spaced = f" {text}"
        if not text or not self._pieces.keeps(text):
            return None
        if _LONG_SPACE.search(spaced):  # too deep for the fast library
            a = self._library.encode(spaced, add_special_tokens=False).ids
        else:
            a = self._fast.encode_to_numpy(spaced)
        ids = np.array(a, dtype=np.int32), np.array(self._piece_library.encode(text), dtype=np.int32)
        ends = self._a_lengths[ids[0]].cumsum(), self._b_lengths[ids[1]].cumsum()
        size = len(spaced.encode())
        if ends[0][-1] != size or ends[1][-1] != size:
            return None
        return ids[0], ends[0], ids[1], ends[1]


@lru_cache(2)
def _shared_reader(byte_model: str, piece_model: bytes) -> TokenReader:
    return TokenReader(byte_model, piece_model)


def _digest(groups: Groups) -> str:
    return hashlib.sha256(groups.text.encode()).hexdigest() if groups.number else ""


def _read_texts(models, chunk_bytes: int):
    """Finished groups of the texts of up to ``chunk_bytes``, and the stretches of longer ones."""

    def rows(reader: TokenReader, row: int, doc_id: int | None, text: str | None) -> Iterator[tuple]:
        tokens = reader.read(text)
        if tokens is None:
            yield row, doc_id, None, 0, 0, 0, "", [], [], None, None, None, None
            return
        a, a_ends, b, b_ends = tokens
        if a_ends[-1] <= chunk_bytes:
            found = fragment(*tokens, begins_text=True).groups()
            figures = len(a), len(b), found.number, _digest(found), found.pairs, found.times
            yield row, doc_id, None, *figures, None, None, None, None
            return
        for part, start in enumerate(range(0, int(a_ends[-1]), chunk_bytes)):
            ends = np.array([start, start + chunk_bytes])
            (i, j), (k, m) = (np.searchsorted(e, ends, side="right") for e in (a_ends, b_ends))
            yield row, doc_id, part, j - i, m - k, None, None, None, None, a[i:j], a_ends[i:j], b[k:m], b_ends[k:m]

    def read(batches) -> Iterator[tuple]:
        reader = _shared_reader(*models.value)
        for batch in batches:
            found = [r for row in rows_of([batch]) for r in rows(reader, *row)]
            if found:
                yield zip(*found)

    return read


def _as_row(found: Fragment) -> tuple:
    inner = found.inner
    groups = (None,) * 4 if inner is None else (inner.text, inner.number, inner.pairs, inner.times)
    return *groups, *found.head, *found.tail


def _as_fragment(row: tuple) -> Fragment:
    text, number, pairs, times, *ends = row
    a, b, c, d = (np.array(ids, dtype=np.int32) for ids in ends)
    inner = None if text is None else Groups(text, number, np.array(pairs, dtype=np.int64), np.array(times, dtype=np.int64))
    return Fragment((a, b), inner, (c, d))


def _stretches(batches) -> Iterator[tuple]:
    for row, part, n_a, n_b, a, a_ends, b, b_ends in rows_of(batches):
        ids = np.array(a, dtype=np.int32), np.array(b, dtype=np.int32)
        found = fragment(ids[0], np.array(a_ends, dtype=np.int64), ids[1], np.array(b_ends, dtype=np.int64), part == 0)
        yield [[value] for value in (row, part, n_a, n_b, *_as_row(found))]


def _joined(batches) -> Iterator[tuple]:
    """Fragments of one text that follow each other, joined; rows come in order."""
    for (row, part), group in groupby(rows_of(batches), key=lambda r: (r[0], r[1] // _FAN)):
        parts = [(r[2], r[3], _as_fragment(r[4:])) for r in group]
        whole = reduce(lambda x, y: x + y, (p[2] for p in parts))
        yield [[value] for value in (row, part, sum(p[0] for p in parts), sum(p[1] for p in parts), *_as_row(whole))]


def _finished(batches) -> Iterator[tuple]:
    for row, _, n_a, n_b, *rest in rows_of(batches):
        found = _as_fragment(tuple(rest)).groups()
        yield [[v] for v in (row, n_a, n_b, found.number, _digest(found), found.pairs, found.times)]


def _long_texts(stretches: DataFrame) -> DataFrame:
    """Groups of the texts that were cut, from their stretches."""
    schema = f"row bigint, part bigint, n_a bigint, n_b bigint, {_FRAGMENT}"
    last = stretches.agg(F.max("part")).first()[0] or 0
    fragments = map_partitions(stretches.repartition("row", "part"), _stretches, schema)
    while last:
        group = F.floor(F.col("part") / _FAN)
        fragments = fragments.repartition("row", group).sortWithinPartitions("row", "part")
        fragments = map_partitions(fragments, _joined, schema)
        last //= _FAN
    return map_partitions(fragments, _finished, _ALIGNED)


_ALIGNED = (
    "row bigint, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, "
    "pairs array<bigint>, times array<bigint>"
)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Linked pairs of ids: documents that hold each, and whether none of its A id has more."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n_docs"))
    counts = materialize(counts, "token-pairs")
    own = F.shiftright("pair", _BITS).alias("a")
    most = counts.groupBy(own).agg(F.max("n_docs").alias("most"))
    return counts.withColumn("a", own).join(most, "a").select("pair", "n_docs", (F.col("n_docs") == F.col("most")).alias("best"))


def _sums_over_links(aligned: DataFrame, counts: DataFrame, common_pairs: int) -> DataFrame:
    """Per row: links whose pair is the best of its A id, and the sum of the links' counts.

    Of the pairs, those in the most documents (``common_pairs`` at most) are sent to every task.
    Only links of rarer pairs are shuffled to find their counts.
    """
    by_size = counts.groupBy(F.floor(F.log2("n_docs")).cast("int").alias("size")).count().collect()
    least, known = 64, 0
    for size, count in sorted(((r["size"], r["count"]) for r in by_size), reverse=True):
        known += count
        if known > common_pairs:
            break
        least = size
    is_common = F.col("n_docs") >= F.lit(2**least if least < 63 else 2**62)
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
    links = links.select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    sums = [
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("n_docs")).alias("count_sum"),
    ]
    looked_up = links.join(F.broadcast(counts.where(is_common)), "pair", "left")
    common = looked_up.where("n_docs is not null").groupBy("row").agg(*sums)
    rest = looked_up.where("n_docs is null").select("row", "pair", "times")
    rare = rest.join(counts.where(~is_common), "pair").groupBy("row").agg(*sums)
    return common.union(rare).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def align_tokens(
    documents: DataFrame,
    byte_model_path: str,
    piece_model_path: str,
    chunk_bytes: int = CHUNK_BYTES,
    common_pairs: int = COMMON_PAIRS,
) -> DataFrame:
    """Per document: its tokens, groups and links, and how common its links are in all documents.

    The models are read where this is called; executors get them from there.
    """
    spark = documents.sparkSession
    with open(byte_model_path, encoding="utf-8") as byte_file, open(piece_model_path, "rb") as piece_file:
        models = spark.sparkContext.broadcast((byte_file.read(), piece_file.read()))
    rows = documents.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"), "text"
    )
    read = materialize(map_partitions(rows, _read_texts(models, chunk_bytes), _READ), "tokens")
    stretches = read.where("part is not null").select("row", "part", "n_a", "n_b", "a", "a_ends", "b", "b_ends")
    cut = read.where("part = 0").select("row", "doc_id")
    long_texts = materialize(_long_texts(stretches).join(cut, "row"), "long-texts")
    aligned = read.where("part is null").select(long_texts.columns).union(long_texts)
    counts = materialize(pair_counts(aligned), "pair-counts")
    n_links = F.aggregate("times", F.lit(0).cast("bigint"), lambda total, t: total + t)
    return (
        aligned.withColumn("n_links", n_links)
        .join(_sums_over_links(aligned, counts, common_pairs), "row", "left")
        .select(
            "doc_id",
            "n_a",
            "n_b",
            "n_groups",
            "n_links",
            F.coalesce("n_best", F.lit(0)).alias("n_best"),
            F.coalesce("count_sum", F.lit(0)).alias("count_sum"),
            "groups_sha256",
        )
    )
