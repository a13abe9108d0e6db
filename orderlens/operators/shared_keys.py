"""Tell rows that have a key of their own from rows that share it.

Few rows of an export repeat another one, or another version of a line. Only these have to be
brought together to be compared; all others can stay where they are read, so that whole rows are
neither shuffled nor held in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FILTER_WORDS = 1 << 20


def split_shared(df: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """``df`` in two parts: rows whose values of ``columns`` no other row has, and the rest.

    Null equals null. All rows with equal values are in the second part, with a few others.
    Hashes of the values are counted, and those found twice or more make a Bloom filter of at most
    ``_FILTER_WORDS`` words of 64 bits, which is broadcast: its size is fixed, and the more rows
    share their values, the more others go with them.
    """
    key = F.xxhash64(*columns)
    hashes = df.select(key.alias("__key"))
    repeated = hashes.groupBy("__key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    word = f"__key & {_FILTER_WORDS - 1}L"
    mask = " | ".join(f"shiftleft(1L, cast(shiftrightunsigned(__key, {k}) & 63 as int))" for k in (20, 26, 32))
    words = (
        repeated.select(F.expr(word).alias("__word"), F.expr(mask).alias("mask"))
        .groupBy("__word")
        .agg(F.bit_or("mask").alias("__bits"))
    )
    marked = df.withColumn("__key", key).withColumn("__word", F.expr(word)).join(F.broadcast(words), "__word", "left")
    # Both parts join the same way, so the filter is made once for the two.
    shared = F.expr(f"(coalesce(__bits, 0L) & ({mask})) = ({mask})")
    return tuple(marked.where(part).select(*df.columns) for part in (~shared, shared))


def count_copies(df: DataFrame, name: str) -> DataFrame:
    """The distinct rows of ``df`` (null equals null), with the number of copies of each."""
    alone, shared = split_shared(df, df.columns)
    # Grouping makes -0.0 and 0.0 one value, 0.0; rows that are not grouped get it too.
    zeros = {
        f.name: F.when(F.col(f.name) == 0, F.lit(0).cast(f.dataType)).otherwise(F.col(f.name))
        for f in df.schema.fields
        if f.dataType.typeName() in ("double", "float")
    }
    return alone.withColumns({**zeros, name: F.lit(1).cast("bigint")}).union(
        shared.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name))
    )
