"""Whiten embeddings: rotate and scale them so that their leading components are uncorrelated.

Entries are put on a grid of 64 steps per unit, which makes every sum exact. The covariance is
taken over the distinct vectors, so copies do not weigh more. Its leading eigenvalues are isolated
by spectrum slicing: the signs of the pivots of an LDLᵀ factorisation of the shifted covariance
count the eigenvalues above the shift. Rayleigh quotient iteration then finds each eigenvector,
and two more counts prove that the eigenvalue found has the number it should have.

Rows are left out if their vector is null, holds a null, an infinite entry, NaN or an entry beyond
±``LARGEST_ENTRY``, or has another length than most distinct vectors (the longer one if several
lengths are equally frequent). Components without variance do not exist in the result, so equal
vectors alone, or an empty table, give no rows. Repeated rows each get their own result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.texts import map_partitions
from orderlens.session import materialize

COMPONENTS = 16
LARGEST_ENTRY = 2.0**24
_STEPS, _OFFSET = 64, 1_000_000
_EPS = np.finfo(float).eps
_PIVOT_GROWTH = (1 + sqrt(17)) / 8  # the choice of pivots that bounds the growth of entries best


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix lie above ``shift``.

    The pivots of LDLᵀ have the signs of the eigenvalues of ``matrix - shift * I``; pivots are
    single entries or blocks of two, chosen so that entries cannot grow.
    """
    rest = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(rest):
        column = np.abs(rest[:, 0])
        own, column[0] = column[0], 0.0
        other = int(column.argmax())
        most, pivot = column[other], [0]
        if own < _PIVOT_GROWTH * most:
            row = np.abs(rest[other])
            own_other, row[other] = row[other], 0.0
            if own * row.max() < _PIVOT_GROWTH * most**2:
                pivot = [other] if own_other >= _PIVOT_GROWTH * row.max() else [0, other]
        block = rest[np.ix_(pivot, pivot)]
        others = np.delete(np.arange(len(rest)), pivot)
        if len(pivot) == 2:
            above += 1  # such a block has one eigenvalue on each side
        else:
            above += bool(block[0, 0] > 0)
        beside = rest[np.ix_(others, pivot)]
        rest = rest[np.ix_(others, others)]
        if beside.any():
            rest = rest - beside @ np.linalg.solve(block, beside.T)
    return above


def _iterate(matrix: np.ndarray, shift: float, found: np.ndarray, scale: float) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from ``shift``, kept at right angles to the vectors found before."""
    vector = np.random.default_rng(len(found)).normal(size=len(matrix))
    value, best = shift, (np.inf, shift, vector)
    for step in range(50):
        try:
            vector = np.linalg.solve(matrix - value * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last digit
            value += _EPS * scale
            continue
        for _ in range(2):
            vector = vector / np.linalg.norm(vector)
            vector = vector - found.T @ (found @ vector)
        vector /= np.linalg.norm(vector)
        if step:  # the first solve only turns the random start towards the shift
            value = float(vector @ matrix @ vector)
        error = float(np.linalg.norm(matrix @ vector - value * vector))
        if step and error >= best[0]:
            break
        best = (error, value, vector) if step else best
    return best[1], best[2]


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance, falling, and their unit eigenvectors as rows.

    At most ``count``, and none that rounding errors cannot tell from zero. Eigenvalues that are
    equal to the last digits get vectors at right angles to each other. The largest entry of a
    vector is positive.
    """
    scale = float(np.abs(matrix).sum(axis=1).max(initial=0.0))  # no eigenvalue is larger
    blur = 8 * len(matrix) * _EPS * scale
    values, vectors = np.zeros(0), np.zeros((0, len(matrix)))
    for number in range(1, min(count, len(matrix)) + 1):
        low, high, above_low, above_high = 0.0, 2 * scale, len(matrix), 0
        while True:
            middle = (low + high) / 2
            above = eigenvalues_above(matrix, middle)
            if above >= number:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
            alone = above_low == number and above_high == number - 1
            if not alone and high - low > blur:
                continue
            value, vector = _iterate(matrix, (low + high) / 2, vectors, scale)
            certain = (
                eigenvalues_above(matrix, value + blur) < number <= eigenvalues_above(matrix, value - blur)
            )
            if certain or high - low <= blur:
                break
        if value <= blur:
            break
        vector = vector * np.sign(vector[np.abs(vector).argmax()])
        values, vectors = np.append(values, value), np.vstack([vectors, vector])
    return values, vectors


@dataclass(frozen=True)
class Whitening:
    """What whitening needs to know of the distinct vectors: number, sums and components."""

    n: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray
    trace: float

    def centred(self, grid: np.ndarray) -> np.ndarray:
        """Grid numbers less their means; whole parts are taken off first, without rounding."""
        whole = np.array([s // self.n for s in self.sums])
        part = np.array([s % self.n / self.n for s in self.sums])
        return (grid - whole) - part

    def whitened(self, grid: np.ndarray) -> np.ndarray:
        return self.centred(grid) @ self.vectors.T / np.sqrt(self.values)

    def deviations(self, grid: np.ndarray) -> list[int | None]:
        """Exact sums of squares of ``n * x - S``; None where they exceed 64 bits."""
        sizes = (self.n * self.centred(grid)) ** 2
        # Integers wrap around, so a difference that fits is right whatever its terms are.
        wrapped = np.array([s & (2**64 - 1) for s in self.sums], dtype=np.uint64)
        apart = (grid.astype(np.uint64) * np.uint64(self.n) - wrapped).view(np.int64)
        exact = (apart * apart).sum(axis=1)
        return [int(e) if s < 2.0**62 else None for e, s in zip(exact, sizes.sum(axis=1))]


def _grid(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors of a batch, in its last column, as a matrix of whole numbers."""
    column = batch.column(batch.num_columns - 1)
    return np.asarray(column.flatten(), dtype=np.int64).reshape(len(column), -1)


def _sums(batches) -> Iterator[tuple]:
    total = sum(_grid(batch).sum(axis=0) for batch in batches)
    if np.ndim(total):
        yield np.arange(len(total), dtype=np.int32), total


def _products(whitening: Whitening, project: bool):
    """Sums of products of every two dimensions of the centred, or whitened, vectors."""

    def products(batches) -> Iterator[tuple]:
        total = 0.0
        for batch in batches:
            rows = whitening.whitened(_grid(batch)) if project else whitening.centred(_grid(batch))
            total = total + rows.T @ rows
        if np.ndim(total):
            yield *(np.ravel(i).astype(np.int32) for i in np.indices(total.shape)), np.ravel(total)

    return products


def _covariance(fit: DataFrame, whitening: Whitening, project: bool = False) -> np.ndarray:
    """Covariance of the distinct vectors; the result's size depends on their length alone."""
    parts = map_partitions(fit, _products(whitening, project), "i int, j int, product double")
    entries = parts.groupBy("i", "j").agg(F.sum("product").alias("product")).toArrow()
    i, j, product = (np.asarray(entries[name]) for name in ("i", "j", "product"))
    covariance = np.zeros((i.max(initial=-1) + 1,) * 2)
    covariance[i, j] = product / whitening.n
    return (covariance + covariance.T) / 2


def on_grid(embeddings: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Ids and grid numbers ``x`` of the vectors that can be used."""
    vector = F.col(vector_column).cast("array<double>")
    usable = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) <= LARGEST_ENTRY))
    rows = embeddings.select(F.col(id_column).alias("id"), F.when(usable, vector).alias("vector"))
    grid = F.transform("vector", lambda c: F.floor(c * F.lit(float(_STEPS))) + F.lit(_OFFSET))
    return rows.where("vector is not null").select("id", grid.cast("array<bigint>").alias("x"))


def fit_whitening(distinct: DataFrame, length: int, count: int) -> Whitening:
    """Learn means and components from distinct grid vectors ``x`` of one length."""
    parts = map_partitions(distinct, _sums, "place int, total bigint")
    totals = parts.groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    by_place = {r["place"]: int(r["total"]) for r in totals}
    sums = [by_place[place] for place in range(length)]
    known = Whitening(distinct.count(), sums, np.zeros(0), np.zeros((0, length)), 0.0)
    covariance = _covariance(distinct, known)
    values, vectors = leading_components(covariance, count)
    return Whitening(known.n, sums, values, vectors, float(np.trace(covariance)))


def _components(whitening: Whitening, identity_error: float):
    count = len(whitening.values)
    explained = whitening.values / whitening.trace

    def rows(batches) -> Iterator[tuple]:
        for batch in batches:
            grid, n = _grid(batch), batch.num_rows
            yield (
                batch.column(0).take(pa.array(np.repeat(np.arange(n), count))),
                np.tile(np.arange(1, count + 1, dtype=np.int32), n),
                np.full(n * count, whitening.n),
                [d for d in whitening.deviations(grid) for _ in range(count)],
                whitening.whitened(grid).ravel(),
                np.tile(explained, n),
                np.full(n * count, identity_error),
            )

    return rows


def whiten(
    embeddings: DataFrame, id_column: str, vector_column: str, count: int = COMPONENTS
) -> DataFrame:
    """Per row and component: its whitened value, with figures of the row and of the component.

    ``n`` is the number of distinct vectors, ``deviation`` the row's exact squared distance from
    their mean times n² (null beyond 64 bits), ``explained`` the component's share of the variance
    and ``identity_error`` how far the whitened covariance is from the identity at most.
    """
    id_type = embeddings.schema[id_column].dataType.simpleString()
    schema = (
        f"`{id_column}` {id_type}, component int, n bigint, deviation bigint, whitened double, "
        "explained double, identity_error double"
    )
    spark = embeddings.sparkSession
    grid = on_grid(embeddings, id_column, vector_column)
    distinct = materialize(grid.select("x").distinct(), "distinct-vectors")
    lengths = distinct.groupBy(F.size("x").alias("length")).count()
    longest = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    if longest is None or not longest["length"]:
        return spark.createDataFrame([], schema)
    same_length = F.size("x") == longest["length"]
    fit = distinct.where(same_length)
    whitening = fit_whitening(fit, longest["length"], count)
    if not len(whitening.values):
        return spark.createDataFrame([], schema)
    error = np.abs(_covariance(fit, whitening, project=True) - np.eye(len(whitening.values))).max()
    return map_partitions(grid.where(same_length), _components(whitening, float(error)), schema)
