"""Whiten embeddings: rotate them to their leading components and scale each to variance one.

The covariance matrix is never built.  The eigenvector solver only asks for
its products with a few vectors, and each product is one pass over the centred
embeddings, summed where they lie.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfare.llm.common import read, stage
from skyfare.llm.eigen import leading_eigenpairs
from skyfare.sources.tables import spread

COMPONENTS = 16
STEPS = 64                   # entries are rounded down to whole steps of 1/64, so that sums over them are exact
LARGEST = 2.0 ** 40          # entries from here on count as not finite
BLOCK_ENTRIES = 1 << 18      # of 8 bytes each
LEAST_SHARE = 1e-12          # a component with less variance, against the first, is rounding error


@dataclass(frozen=True)
class Whitening:
    """What was learned from ``count`` different vectors, whose entries add up to ``sums``.

    ``directions`` has a unit eigenvector in each column, ``variances`` falls,
    and ``total_variance`` is that of all dimensions.
    """

    count: int
    sums: np.ndarray
    variances: np.ndarray
    directions: np.ndarray
    total_variance: float
    identity_error: float


def in_steps(vector: Column) -> Column:
    """A vector's entries in whole steps."""
    return F.transform(vector, lambda entry: F.floor(entry.cast("double") * STEPS))


def usable(df: DataFrame, vector_col: str) -> DataFrame:
    """The rows of ``df`` whose vector has only finite entries, as many as most such vectors have."""
    vector = F.col(vector_col)
    finite = df.where(vector.isNotNull() & (F.size(vector) > 0)
                      & F.forall(vector, lambda entry: entry.isNotNull() & (F.abs(entry.cast("double")) < LARGEST)))
    usual = finite.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return finite.where(F.size(vector) == (usual["size"] if usual else 0))


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def distinct_blocks(steps: DataFrame) -> DataFrame:
    """``(size, block)``: each different vector of the column ``x`` once, many to a block."""
    def run(batches):
        for batch in batches:
            x = _matrix(batch.column(0))
            rows = max(1, BLOCK_ENTRIES // x.shape[1]) if len(x) else 1
            parts = [x[i:i + rows] for i in range(0, len(x), rows)]
            yield pa.RecordBatch.from_arrays([pa.array([x.shape[1]] * len(parts), pa.int32()),
                                              pa.array([part.tobytes() for part in parts], pa.binary())], ["size", "block"])

    return steps.select("x").distinct().mapInArrow(run, "size int, block binary")


def total(blocks: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of ``part(x)`` over all blocks ``x``; every task adds up its own before they meet."""
    def run(batches):
        values = None
        for batch in batches:
            for size, block in zip(*[column.to_pylist() for column in batch.columns]):
                value = part(np.frombuffer(block, np.int64).reshape(-1, size))
                values = value if values is None else values + value
        if values is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values)), pa.int32()), pa.array(values)], ["at", "value"])

    sums = blocks.mapInArrow(run, f"at int, value {kind}").groupBy("at").agg(F.sum("value").alias("value")).toPandas()
    return sums.sort_values("at")["value"].to_numpy()


def fit_whitening(steps: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn from each different vector in the column ``x`` once; None without any.

    There are fewer components if the vectors have fewer dimensions or vary in
    fewer directions.
    """
    blocks = stage(distinct_blocks(steps), "whitening-vectors")
    sums = total(blocks, lambda x: np.append(x.sum(axis=0), len(x)), "long")
    if not len(sums):
        return None
    sums, count = sums[:-1], int(sums[-1])
    mean = sums / count
    variance = total(blocks, lambda x: ((x - mean) ** 2).sum(axis=0)).sum() / count

    def product(vectors: np.ndarray) -> np.ndarray:
        def part(x):
            centred = x - mean
            return (centred.T @ (centred @ vectors)).ravel()
        return total(blocks, part).reshape(vectors.shape) / count

    values, directions = leading_eigenpairs(product, len(mean), components)
    real = values > LEAST_SHARE * max(values[0], np.finfo(float).tiny)
    values, directions = values[real], directions[:, real]
    scaled = directions / np.sqrt(values)

    def moments(x):
        white = (x - mean) @ scaled
        return np.append((white.T @ white).ravel(), white.sum(axis=0))

    error = 0.0
    if len(values):
        found = total(blocks, moments) / count
        square, means = found[:-len(values)].reshape(len(values), -1), found[-len(values):]
        error = float(np.abs(square - np.outer(means, means) - np.eye(len(values))).max())
    return Whitening(count, sums, values, directions, float(variance), error)


def _deviations(x: np.ndarray, learned: Whitening) -> list[int | None]:
    """Exact squared distances to the mean, times the squared count; None beyond 64 bits."""
    most = learned.count * int(np.abs(x).max(initial=0)) + int(np.abs(learned.sums).max())
    if most ** 2 * x.shape[1] < 1 << 63:
        return ((learned.count * x - learned.sums) ** 2).sum(axis=1).tolist()
    exact = ((learned.count * x.astype(object) - learned.sums.astype(object)) ** 2).sum(axis=1)
    return [int(value) if value < 1 << 63 else None for value in exact]


def whiten(df: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per usable vector and component, numbered from 1 by falling variance.

    ``whitened`` is the vector's centred projection on the component, divided
    by the component's standard deviation.  ``explained`` is the component's
    share of all variance, ``n`` the number of different vectors learned from,
    and ``deviation`` the exact sum of ``(n * x - S) ** 2`` over the entries x
    in steps of 1/64, with their sums S; it is null where it exceeds 64 bits.
    ``identity_error`` tells how far the whitened covariance is from the
    identity matrix at most.

    Vectors that are null, empty, of an unusual length, or that hold a null or
    non-finite entry have no rows.  Repeated vectors have rows each but are
    learned from once.  Rows without an id stay, extra columns are ignored,
    and an empty table, or one in which all vectors are equal, gives no rows.
    """
    vectors = usable(df, vector_col).select(F.col(id_col).cast("long").alias("vec_id"), in_steps(F.col(vector_col)).alias("x"))
    learned = fit_whitening(vectors, components)
    schema = pa.schema([("vec_id", pa.int64()), ("component", pa.int32()), ("n", pa.int64()), ("deviation", pa.int64()),
                        ("whitened", pa.float64()), ("explained", pa.float64()), ("identity_error", pa.float64())])
    k = len(learned.variances) if learned else 0

    def run(batches):
        scaled, mean = learned.directions / np.sqrt(learned.variances), learned.sums / learned.count
        explained = learned.variances / learned.total_variance
        for batch in batches:
            x = _matrix(batch.column(1))
            each = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1), len(x)), pa.int32()),
                 pa.array(np.full(len(each), learned.count)), pa.array(_deviations(x, learned), pa.int64()).take(pa.array(each)),
                 pa.array(((x - mean) @ scaled).ravel()), pa.array(np.tile(explained, len(x))),
                 pa.array(np.full(len(each), learned.identity_error))], schema=schema)

    return (vectors if k else vectors.limit(0)).mapInArrow(
        run, "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``embeddings`` table on its 16 leading components."""
    return whiten(spread(read(spark, base_dir, "embeddings").select("vec_id", "embedding")))
