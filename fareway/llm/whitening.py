"""Whitening of embeddings: projection on the principal components, each scaled to variance 1.

Vectors are first put on a grid of 1/64, so that counts and sums are exact whole numbers in any
order of rows. Sums and covariances are added up by Spark; only tables as large as the number of
dimensions squared reach the driver, where the components are worked out
(``fareway.llm.contour``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.llm.contour import leading_eigenpairs

GRID = 64
#: Keeps grid values positive for all usual embeddings.
OFFSET = 1_000_000
COMPONENTS = 32
#: Entries of this size or more can't be put on the grid exactly; they count as infinite.
LIMIT = 2.0**40


def usable_vectors(table: DataFrame, vector: str = "embedding") -> tuple[DataFrame, int, int]:
    """The rows whose vector is whole and finite, their number and their dimensions. If lengths
    differ, the most frequent one counts (of equally frequent ones the longest)."""
    whole = table.where(F.forall(vector, lambda entry: entry.isNotNull() & (F.abs(entry) < LIMIT)) & (F.size(vector) > 0))
    lengths = whole.groupBy(F.size(vector).alias("size")).agg(F.count("*").alias("n"))
    most = lengths.orderBy(F.desc("n"), F.desc("size")).first()
    return (whole.where(F.size(vector) == most["size"]), most["n"], most["size"]) if most else (whole, 0, 0)


def on_grid(column: pa.Array, size: int) -> np.ndarray:
    """Vectors as rows of whole numbers."""
    entries = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(GRID * entries).astype(np.int64).reshape(-1, size) + OFFSET


def _totals(vectors: DataFrame, vector: str, summed: Callable[[pa.Array], np.ndarray], size: int, kind: str) -> np.ndarray:
    """The sum of what ``summed`` gives for each batch of vectors, an array of ``size`` numbers."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(summed(batch[0]).ravel() for batch in batches if len(batch))
        if not isinstance(total, int):
            yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(total)], ["at", "total"])

    parts = vectors.select(vector).mapInArrow(add, f"at int, total {kind}")
    sums = parts.groupBy("at").agg(F.sum("total").alias("total")).orderBy("at").toPandas()
    return sums["total"].to_numpy()


def covariance(vectors: DataFrame, vector: str, centred: Callable[[pa.Array], np.ndarray], n: int, size: int) -> np.ndarray:
    """The covariance (divisor ``n``) of what ``centred`` makes of the vectors. It subtracts the
    mean; what rounding leaves of that mean is taken off the result."""

    def moments(column: pa.Array) -> np.ndarray:
        values = centred(column)
        return np.concatenate([values.sum(axis=0), (values.T @ values).ravel()])

    sums = _totals(vectors, vector, moments, size + size * size, "double") / n
    found = sums[size:].reshape(size, size) - np.outer(sums[:size], sums[:size])
    return (found + found.T) / 2


def whiten(table: DataFrame, *, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates of all usable vectors, a row per vector and component.

    Returns ``key``, ``component`` (from 1, by falling variance), ``n`` (vectors), ``deviation``
    (the exact sum over dimensions of ``(n * x - sum of x)`` squared, null if it exceeds a long),
    ``whitened``, ``explained`` (the component's share of the variance) and ``identity_error``
    (how far the covariance of the whitened vectors is from the identity, at most). Rows whose
    vector is null, empty or of another length than most, or holds a null or an entry that isn't
    finite, are left out. Components without variance have no whitened form and are left out too,
    so equal vectors give no rows. Repeated rows count and each give theirs; other columns are
    ignored.
    """
    vectors, n, size = usable_vectors(table, vector)
    kind = table.schema[key].dataType.simpleString()
    if not n:
        return _expanded(table.sparkSession.createDataFrame([], f"`{key}` {kind}, deviation long, coordinates array<double>"), key, 0, [], 0.0)
    sums = _totals(vectors, vector, lambda column: on_grid(column, size).sum(axis=0), size, "long")
    centred = lambda column: (n * on_grid(column, size) - sums) / n
    matrix = covariance(vectors, vector, centred, n, size)
    values, directions = leading_eigenpairs(matrix, components)
    projection = directions / np.sqrt(values)
    project = lambda column: centred(column) @ projection
    error = float(np.abs(covariance(vectors, vector, project, n, len(values)) - np.eye(len(values))).max()) if len(values) else 0.0

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = n * on_grid(batch[1], size) - sums
            fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0**63
            coordinates = (apart / n) @ projection
            ends = np.arange(len(batch) + 1, dtype=np.int32) * len(values)
            columns = [batch[0], pa.array((apart * apart).sum(axis=1), mask=~fits), pa.ListArray.from_arrays(pa.array(ends), pa.array(coordinates.ravel()))]
            yield pa.RecordBatch.from_arrays(columns, [key, "deviation", "coordinates"])

    whitened = vectors.select(key, vector).mapInArrow(transform, f"`{key}` {kind}, deviation long, coordinates array<double>")
    return _expanded(whitened, key, n, (values / np.trace(matrix)).tolist(), error)


def _expanded(whitened: DataFrame, key: str, n: int, shares: list[float], error: float) -> DataFrame:
    rows = whitened.select(key, "deviation", F.posexplode("coordinates").alias("at", "whitened"))
    explained = F.get(F.array(*map(F.lit, shares)).cast("array<double>"), F.col("at"))
    return rows.select(
        key,
        (F.col("at") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        explained.alias("explained"),
        F.lit(error).alias("identity_error"),
    )
