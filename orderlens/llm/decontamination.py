"""Find benchmark passages inside training documents.

Words are runs of digits, letters and non-ASCII characters, ASCII letters lower-cased. Each
benchmark item gives its windows of ``window`` consecutive words (a shorter item is one window
of its own), and every occurrence of a window in a document marks its words.

The search is Wu and Manber's, over words: a table of short word blocks tells how far the
search may jump without missing a window, the block that ends a window selects the few
windows to test, and those are compared word by word. Windows of different lengths have
tables of their own, so a short item does not shorten the jumps for long ones.

The tables are broadcast. A benchmark whose windows exceed ``table_bytes`` is searched in
blocks of at most about that size, with one pass over the documents for each.

Null or word-less texts have no words and are never contaminated; null or word-less items
match nothing. A null item id is written as an empty text. Repeated items count once by id.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlens.llm.texts import map_partitions, rows_of, struct_udf
from orderlens.session import materialize

WINDOW_WORDS = 13
TABLE_BYTES = 32 << 20
_BLOCK_WORDS = 3
# ASCII bytes that are no digit or letter become spaces, capitals become small letters.
_FOLD = bytes(
    b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower()
)
_MATCHES = "n_words bigint, hit_words array<int>, items array<string>"


def words_of(text: bytes | None) -> tuple[bytes, ...]:
    """The folded words of a UTF-8 text."""
    return tuple((text or b"").translate(_FOLD).split())


class ShiftTables:
    """Windows of one length, with the jump of each word block and the windows it ends."""

    def __init__(self, length: int, windows: dict[tuple, set[str]]):
        self.length = length
        self.block = min(_BLOCK_WORDS, length)
        self.farthest = length - self.block + 1
        self.jump: dict[tuple, int] = {}
        self.ending: dict[tuple, dict[tuple, set[str]]] = defaultdict(dict)
        for window, items in windows.items():
            for end in range(self.block, length + 1):
                block = window[end - self.block : end]
                self.jump[block] = min(self.jump.get(block, self.farthest), length - end)
            self.ending[window[-self.block :]][window] = items

    def occurrences(self, words: tuple) -> Iterator[tuple[int, set[str]]]:
        """Start and items of every occurrence of a window in ``words``."""
        end = self.length
        while end <= len(words):
            block = words[end - self.block : end]
            jump = self.jump.get(block, self.farthest)
            if jump == 0:
                items = self.ending[block].get(words[end - self.length : end])
                if items is not None:
                    yield end - self.length, items
            end += jump or 1


def build_tables(windows: list[tuple[bytes, str]]) -> list[ShiftTables]:
    """Tables by window length from (window as words joined by spaces, item id) pairs."""
    by_length: dict[int, dict[tuple, set[str]]] = defaultdict(lambda: defaultdict(set))
    for window, item in windows:
        words = tuple(window.split(b" "))
        by_length[len(words)][words].add(item)
    return [ShiftTables(n, found) for n, found in sorted(by_length.items())]


def _windows_of(length: int):
    def windows(batches) -> Iterator[tuple]:
        for item, text in rows_of(batches):
            words = words_of(text)
            starts = range(max(1, len(words) - length + 1)) if words else []
            found = [b" ".join(words[s : s + length]) for s in starts]
            yield found, [item] * len(found)

    return windows


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The distinct windows of each benchmark item, as (window, item)."""
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")), F.col("text").cast("binary")
    )
    return map_partitions(items, _windows_of(window), "window binary, item string").distinct()


def _search(shared):
    """Marks of one block of windows, added to those of earlier blocks."""
    tables: list[ShiftTables] = []

    def search(texts: list, earlier: list) -> tuple[list, list, list]:
        if not tables:
            tables.extend(build_tables(shared.value))
        counts, hits, names = [], [], []
        for text, before in zip(texts, earlier):
            words = words_of(text)
            marked = set(before["hit_words"]) if before else set()
            items = set(before["items"]) if before else set()
            for table in tables:
                for start, found in table.occurrences(words):
                    marked.update(range(start, start + table.length))
                    items.update(found)
            counts.append(len(words))
            hits.append(sorted(marked))
            names.append(sorted(items))
        return counts, hits, names

    return search


def with_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    name: str,
    window: int = WINDOW_WORDS,
    table_bytes: int = TABLE_BYTES,
) -> DataFrame:
    """The documents with a struct column ``name``: n_words, hit_words and items.

    ``hit_words`` holds the numbers of the words inside any occurrence, ``items`` the sorted
    ids of the benchmark items with an occurring window.
    """
    spark = documents.sparkSession
    windows = materialize(benchmark_windows(benchmark, window), "benchmark-windows")
    total = windows.agg(F.coalesce(F.sum(F.octet_length("window")), F.lit(0))).first()[0]
    blocks = max(1, math.ceil(total / table_bytes))
    found = documents.withColumn(name, F.lit(None).cast(StructType.fromDDL(_MATCHES)))
    for number in range(blocks):
        part = windows.where(F.pmod(F.xxhash64("window", "item"), F.lit(blocks)) == number)
        shared = spark.sparkContext.broadcast([(bytes(r[0]), r[1]) for r in part.collect()])
        search = struct_udf(_search(shared), _MATCHES)
        found = found.withColumn(name, search(F.col("text").cast("binary"), name))
        if number + 1 < blocks:
            found = materialize(found, "benchmark-matches")
    return found


def is_contaminated(n_words, n_hit, one_in: int = 20):
    """Whether at least one word in ``one_in`` is part of a benchmark window."""
    return (n_hit > 0) & (one_in * n_hit >= n_words)


def match_summary(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document its counts of words, hit words and items, a digest of the items and the verdict."""
    found = with_matches(documents.select("doc_id", "text"), benchmark, "found")
    n_hit = F.size("found.hit_words").cast("bigint")
    return found.select(
        "doc_id",
        "found.n_words",
        n_hit.alias("n_hit"),
        F.size("found.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        is_contaminated(F.col("found.n_words"), n_hit).alias("contaminated"),
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with the columns they came with."""
    name = "__benchmark_matches"
    found = with_matches(documents, benchmark, name)
    n_hit = F.size(f"{name}.hit_words")
    return found.where(~is_contaminated(F.col(f"{name}.n_words"), n_hit)).drop(name)
