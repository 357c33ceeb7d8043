"""Whiten embeddings: uncorrelated directions of unit variance, strongest first.

Entries become whole numbers on a fixed grid, so counts and sums are exact. The
centred rows of a task are reduced to one small triangle by QR, block by block;
the tasks' triangles are reduced the same way. What is left is one matrix as
wide as a vector, whose singular values and right vectors are those of all rows:

- Householder reflections make it bidiagonal;
- dqds iterations find the singular values to high relative accuracy;
- twisted factorisations give a vector for each value.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The grid: an entry c becomes floor(STEPS * c) + ORIGIN.
STEPS = 64
ORIGIN = 1_000_000
# Entries of this size or more are treated like non-finite ones.
LARGEST = 2.0**40
# Singular values below this share of the largest one are rounding errors.
RANK_SHARE = 1e-11
# Values closer than this share of the larger one have their vectors made orthogonal.
CLUSTER_SHARE = 1e-3
EPSILON = np.finfo(float).eps
ROWS_AT_ONCE = 2000
# Base of the two digits in which squares are summed, so that no sum passes 64 bits.
DIGIT = 1 << 26


def dqds(squares: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """Eigenvalues, falling, of the tridiagonal matrix with quotient-difference entries ``squares`` and ``ratios``.

    Each pass is a differential qd transform with a shift that stays below the
    least value left; a shift that proves too large is quartered, then dropped.
    """
    q, e = squares.astype(float), ratios.astype(float)
    found, total, guess = [], 0.0, 0.0
    while len(q):
        last = len(q) - 1
        if last == 0 or e[-1] <= EPSILON**2 * (total + q[-1]):
            found.append(total + q[-1])
            q, e = q[:-1], e[: max(last - 1, 0)]
            guess = 0.0
            continue
        for shift in (guess, guess / 4, 0.0):
            new_q, new_e = np.empty_like(q), np.empty_like(e)
            d = q[0] - shift
            for i in range(last):
                if d < 0:
                    break
                new_q[i] = d + e[i]
                ratio = q[i + 1] / new_q[i] if new_q[i] else 0.0
                new_e[i] = e[i] * ratio
                d = d * ratio - shift if new_q[i] else q[i + 1] - shift
            if d >= 0:
                new_q[last] = d
                break
        q, e, total = new_q, new_e, total + shift
        # The trailing pair's smaller value, less what its other neighbour may take away.
        a, b, c = q[-2] + (e[-3] if last > 2 else 0.0), q[-1], e[-1]
        guess = max(b - np.sqrt(b * c) if c < b else 0.0, 0.0) if min(a, b) > 0 else 0.0
    return np.sort(found)[::-1]


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and right transform of a square matrix made bidiagonal."""
    a, n = matrix.copy(), len(matrix)
    right = np.eye(n)

    def mirror(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(v)
        return v / length if length else v

    for k in range(n):
        v = mirror(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k < n - 2:
            v = mirror(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def twisted_vector(main: np.ndarray, side: np.ndarray, value: float, start: np.ndarray | None = None) -> np.ndarray:
    """An eigenvector of the tridiagonal matrix for ``value``.

    Eliminates from the top and from the bottom, and joins both where they
    agree best. With ``start``, solves for that right-hand side instead, which
    gives another vector of the same cluster.
    """
    n = len(main)
    tiny = EPSILON * max(abs(value), np.abs(main).max(), np.finfo(float).tiny)
    down, up = main - value, main - value
    for i in range(1, n):
        down[i - 1] = down[i - 1] if abs(down[i - 1]) > tiny else tiny
        down[i] -= side[i - 1] ** 2 / down[i - 1]
    for i in range(n - 2, -1, -1):
        up[i + 1] = up[i + 1] if abs(up[i + 1]) > tiny else tiny
        up[i] -= side[i] ** 2 / up[i + 1]
    twist = np.abs(down + up - (main - value)).argmin()
    middle = down[twist] + up[twist] - (main[twist] - value)
    z = np.zeros(n) if start is None else start.copy()
    if start is None:
        z[twist] = 1.0
    else:
        for i in range(twist):
            z[i + 1] -= side[i] / down[i] * z[i]
        for i in range(n - 1, twist, -1):
            z[i - 1] -= side[i - 1] / up[i] * z[i]
        z[twist] /= middle if abs(middle) > tiny else tiny
    for i in range(twist - 1, -1, -1):
        z[i] = (0.0 if start is None else z[i] / down[i]) - side[i] / down[i] * z[i + 1]
    for i in range(twist + 1, n):
        z[i] = (0.0 if start is None else z[i] / up[i]) - side[i - 1] / up[i] * z[i - 1]
    return z / np.linalg.norm(z)


def right_singular(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest singular values of a square matrix, squared, and their right vectors as columns."""
    main, side, right = bidiagonal(matrix)
    values = dqds(main**2, side**2)[:most]
    values = values[values > (values[:1].sum() * RANK_SHARE**2)]
    squares = main**2 + np.append(0.0, side**2)
    between = main[:-1] * side
    chance = np.random.default_rng(0)
    vectors: list[np.ndarray] = []
    for j, value in enumerate(values):
        near = [v for v, other in zip(vectors, values) if other - value <= CLUSTER_SHARE * other]
        z = twisted_vector(squares, between, value)
        for _ in range(4 if near else 0):
            for v in near * 2:
                z -= (v @ z) * v
            if np.linalg.norm(z) > 0.1:
                break
            z = twisted_vector(squares, between, value, chance.standard_normal(len(z)))
        vectors.append(z / np.linalg.norm(z))
    return values, right @ np.array(vectors).reshape(len(vectors), len(matrix)).T


def usable_vectors(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and the whole-number vector ``x`` of every row whose vector has no null or non-finite entry."""
    # Not-a-number compares as larger than any number.
    on_grid = F.transform(
        F.col(vector_column).cast("array<double>"),
        lambda c: F.when(F.abs(c) < LARGEST, F.floor(c * STEPS).cast("long") + ORIGIN),
    )
    grid = table.select(F.col(id_column).alias("id"), on_grid.alias("x"))
    return grid.where((F.size("x") > 0) & ~F.exists("x", F.isnull))


def matrix_of(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors of a batch as rows."""
    return batch["x"].flatten().to_numpy().reshape(len(batch), -1)


def per_task(rows: DataFrame, start: np.ndarray, add: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """One row ``m`` per task: ``start`` with every block of vectors added to it."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = start
        for block in (b.slice(i, ROWS_AT_ONCE) for b in batches for i in range(0, len(b), ROWS_AT_ONCE)):
            total = add(total, matrix_of(block))
        task = TaskContext.get().partitionId()
        yield pa.record_batch([pa.array([task], pa.int64()), pa.array([total.ravel().tolist()])], ["task", "m"])

    return rows.select("x").mapInArrow(fold, "task long, m array<double>")


def one_triangle(triangles: DataFrame, width: int, groups: int) -> np.ndarray:
    """The triangle of all tasks' triangles; ``groups`` tasks reduce them before the driver does."""

    def reduce(pdf: pd.DataFrame) -> pd.DataFrame:
        stacked = np.array(pdf["m"].tolist()).reshape(-1, width)
        return pdf[:1].assign(m=[np.linalg.qr(stacked, mode="r").ravel().tolist()])

    reduced = triangles.groupBy(F.pmod("task", F.lit(groups)).alias("g")).applyInPandas(reduce, triangles.schema)
    found = [np.array(row.m).reshape(-1, width) for row in reduced.collect()]
    return np.linalg.qr(np.concatenate([*found, np.zeros((width, width))]), mode="r")


def summed(parts: DataFrame, size: int) -> np.ndarray:
    """Sum of the tasks' matrices, entry by entry."""
    entries = parts.select(F.posexplode("m").alias("at", "v")).groupBy("at").agg(F.sum("v").alias("v")).collect()
    total = np.zeros(size)
    for row in entries:
        total[row.at] = row.v
    return total


def whiten(
    table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = 32
) -> DataFrame:
    """Project every usable vector on the strongest principal directions, scaled to unit variance.

    A row is left out if its vector is null or empty, holds a null or
    non-finite entry, or is of another length than most vectors (the longer of
    equally many). Repeated rows and ids count each time, other columns are
    ignored. Directions without variance are left out, so equal vectors and
    empty tables give no rows.

    Returns the id, ``component`` from 1, ``n`` (vectors used), ``deviation``
    (sum of squares of n times the grid vector less the column sums, exact, as
    a whole decimal), ``whitened``, ``explained`` (share of the variance) and
    ``identity_error`` (largest distance of the result's covariance from the
    identity).
    """
    rows = usable_vectors(table, id_column, vector_column)
    spark = table.sparkSession
    none = spark.createDataFrame([], "id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")
    names = {"id": id_column}
    usual = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if usual is None:
        return none.withColumnsRenamed(names)
    width, n = usual["width"], usual["count"]
    rows = rows.where(F.size("x") == width)
    entries = rows.select(F.posexplode("x").alias("at", "v")).groupBy("at").agg(F.sum(F.col("v") - ORIGIN).alias("v"))
    sums = np.zeros(width, np.int64)
    for row in entries.collect():
        sums[row.at] = row.v
    # Whole-number centre, and what is left of each mean: differences stay exact in doubles.
    centre = sums // n
    rest = (sums - n * centre) / n
    centre = centre + ORIGIN

    def add_rows(triangle: np.ndarray, x: np.ndarray) -> np.ndarray:
        stacked = np.concatenate([triangle, (x - centre) - rest, np.zeros((width, width))])
        return np.linalg.qr(stacked, mode="r")

    triangles = per_task(rows, np.zeros((width, width)), add_rows)
    groups = max(1, int(rows.rdd.getNumPartitions() ** 0.5))
    triangle = one_triangle(triangles, width, groups)
    squares, directions = right_singular(triangle, components)
    if not len(squares):
        return none.withColumnsRenamed(names)
    explained = squares / (triangle**2).sum()
    scaled = directions * np.sqrt(n / squares)

    def project(x: np.ndarray) -> np.ndarray:
        return ((x - centre) - rest) @ scaled

    k = len(squares)

    def add_products(total: np.ndarray, x: np.ndarray) -> np.ndarray:
        z = np.column_stack([project(x), np.ones(len(x))])
        return total + z.T @ z

    products = summed(per_task(rows, np.zeros((k + 1, k + 1)), add_products), (k + 1) ** 2).reshape(k + 1, k + 1) / n
    covariance = products[:k, :k] - np.outer(products[k, :k], products[k, :k])
    error = float(np.abs(covariance - np.eye(k)).max())
    schema = pa.schema([("id", pa.int64()), ("component", pa.int32()), ("deviation", pa.decimal128(38, 0)), ("whitened", pa.float64()), ("explained", pa.float64())])

    def give(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (b.slice(i, ROWS_AT_ONCE) for b in batches for i in range(0, len(b), ROWS_AT_ONCE)):
            x = matrix_of(block)
            away = n * (x - centre) - (sums - n * (centre - ORIGIN))
            high, low = np.divmod(away, DIGIT)
            digits = zip(*((a * b).sum(axis=1).tolist() for a, b in ((high, high), (high, low), (low, low))))
            deviation = pa.array([(a * DIGIT + 2 * b) * DIGIT + c for a, b, c in digits], pa.decimal128(38, 0))
            own = pa.array(np.repeat(np.arange(len(x)), k))
            columns = [
                block["id"].take(own),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                deviation.take(own),
                pa.array(project(x).ravel()),
                pa.array(np.tile(explained, len(x))),
            ]
            yield pa.record_batch(columns, schema=schema)

    given = rows.select(F.col("id").cast("long"), "x").mapInArrow(
        give, "id long, component int, deviation decimal(38,0), whitened double, explained double"
    )
    return given.select(
        F.col("id").alias(id_column), "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        "explained", F.lit(error).alias("identity_error"),
    )
