"""Shared helpers of the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlens.session import ship_package


# Texts go to Python in small batches: Spark's cost of sending one grows faster than its size.
BATCH_ROWS = 1000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def _prepare(spark: SparkSession) -> None:
    """Let the session's executors run this package on small batches of rows."""
    ship_package(spark)
    if not 0 < int(spark.conf.get(_BATCH_SETTING)) <= BATCH_ROWS:
        spark.conf.set(_BATCH_SETTING, str(BATCH_ROWS))


def utf8(column: str) -> Column:
    """The column's text as UTF-8 bytes; Python's bytes methods treat only ASCII specially."""
    return F.col(column).cast("binary")


def struct_udf(function: Callable, schema: str):
    """A Spark function returning a struct of ``schema``, computed per Arrow batch.

    ``function`` gets one Python list per argument and returns one list per field, of the
    same length.
    """
    _prepare(SparkSession.active())
    fields = _arrow_schema(schema)

    def apply(*arguments: pa.Array) -> pa.Array:
        columns = function(*map(_python_values, arguments))
        arrays = [pa.array(c, type=f.type) for c, f in zip(columns, fields)]
        return pa.StructArray.from_arrays(arrays, fields=list(fields))

    # Spark reads the argument count of the wrapped function from its signature.
    return F.arrow_udf(_with_arity(apply, function), StructType.fromDDL(schema))


def _python_values(column: pa.Array) -> list:
    """The column's rows as Python values; lists of numbers are converted all at once."""
    if not pa.types.is_list(column.type) or not pa.types.is_integer(column.type.value_type):
        return column.to_pylist()
    flat = column.flatten()
    if flat.null_count:
        return column.to_pylist()
    numbers, rows, start = flat.to_numpy(), [], 0
    for length in column.value_lengths().to_pylist():
        rows.append(None if length is None else numbers[start : start + length].tolist())
        start += length or 0
    return rows


def _with_arity(apply: Callable, function: Callable) -> Callable:
    return (lambda a: apply(a)) if function.__code__.co_argcount == 1 else (lambda a, b: apply(a, b))


def map_partitions(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``function`` applied once per partition to an iterator over its Arrow batches.

    It yields one list per column of ``schema`` for each batch of rows that it makes.
    """
    _prepare(df.sparkSession)
    fields = _arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in function(batches):
            arrays = [pa.array(c, type=f.type) for c, f in zip(columns, fields)]
            yield pa.RecordBatch.from_arrays(arrays, schema=fields)

    return df.mapInArrow(apply, schema)


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches as tuples."""
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _arrow_schema(schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(StructType.fromDDL(schema))
