"""Whitening of embeddings: their strongest directions, each scaled to unit variance.

The covariance is summed up by Spark in whole numbers, so it is the same however the rows
are dealt out. Eigenvectors in single precision are a cheap first guess; a few rounds of
matrix products in extended precision correct them. Where eigenvalues lie so close
together that these products can't tell their vectors apart, a small eigenproblem of their
own does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tourspark.llm.store import keep

ROUNDS = 12
# Rows whose products are summed in one matrix product.
BLOCK_ROWS = 4096


def _sub_solve(matrix: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Eigenvectors within the space of some orthonormal vectors, by falling eigenvalue."""
    small = vectors.T @ matrix @ vectors
    # Without the common part, what tells the eigenvalues apart keeps its digits in double precision.
    small -= np.eye(len(small)) * np.trace(small) / len(small)
    scale = np.abs(small).max() or 1
    return vectors @ np.linalg.eigh(((small + small.T) / 2 / scale).astype(float))[1][:, ::-1]


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix, to double precision."""
    a = matrix.astype(np.longdouble)
    size = np.linalg.norm(matrix)
    if not size:
        return np.zeros(len(a)), np.eye(len(a))
    x = np.linalg.eigh((matrix / size).astype(np.float32))[1][:, ::-1].astype(np.longdouble)
    for _ in range(ROUNDS):
        loss, turned = np.eye(len(a)) - x.T @ x, x.T @ a @ x
        values = np.diag(turned) / (1 - np.diag(loss))
        order = np.argsort(-values)
        x, values, loss, turned = x[:, order], values[order], loss[order][:, order], turned[order][:, order]
        # Eigenvalues nearer than the present error can't be told apart by it.
        blur = 2 * (np.linalg.norm((turned - np.diag(values)).astype(float)) + size * np.linalg.norm(loss.astype(float)))
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > blur
        step = np.where(apart, (turned + values[None, :] * loss) / np.where(apart, gaps, 1), loss / 2)
        x = x + x @ step
        cuts = np.flatnonzero(-np.diff(values) > blur) + 1
        for cluster in np.split(np.arange(len(a)), cuts):
            if len(cluster) > 1:
                x[:, cluster] = _sub_solve(a, x[:, cluster])
        if np.abs(step).max() < 1e-17:
            break
    for _ in range(2):  # vectors of near-equal eigenvalues may have lost their right angles
        x = x + x @ (np.eye(len(a)) - x.T @ x) / 2
    x /= np.sqrt((x * x).sum(axis=0))
    values = np.einsum("ij,ij->j", x, a @ x)
    order = np.argsort(-values, kind="stable")
    return values[order].astype(float), x[:, order].astype(float)


def _matrix(rows: pd.Series) -> np.ndarray:
    return np.stack(rows.to_numpy()).astype(np.int64)


def _whole(rows: np.ndarray, bits: int) -> np.ndarray:
    """Whole numbers in a type that holds sums of their products: the machine's below ``bits`` bits, else any size."""
    largest = int(max(abs(int(rows.max(initial=0))), abs(int(rows.min(initial=0)))))
    return rows if 2 * largest.bit_length() + len(rows).bit_length() < bits else rows.astype(object)


def covariance(vectors: DataFrame, width: int) -> tuple[int, list[int], np.ndarray]:
    """Number of rows, sums per dimension, and covariance (divisor n) of whole-number vectors.

    Values are centred at the nearest whole number before they are multiplied, so all sums are exact.
    The driver receives ``width`` squared numbers, whatever the number of rows.
    """
    n = vectors.count()
    sums = {r.at: int(r.total) for r in vectors.select(F.posexplode("vector").alias("at", "x")).groupBy("at").agg(
        F.sum(F.col("x").cast("decimal(38,0)")).alias("total")).collect()}
    total = [sums[i] for i in range(width)]
    centre = [(2 * s + n) // (2 * n) for s in total]

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                rows = _matrix(batch["vector"].iloc[at:at + BLOCK_ROWS])
                rows = _whole(rows - np.array(centre, dtype=np.int64), 53)
                # Whole numbers below 2^53 are exact in floating point, which multiplies faster.
                rows = rows.astype(float) if rows.dtype != object else rows
                i, j = np.indices((width, width))
                yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "part": [str(int(v)) for v in (rows.T @ rows).ravel()]})

    parts = vectors.mapInPandas(products, "i int, j int, part string")
    summed = parts.groupBy("i", "j").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("part")).collect()
    matrix = np.zeros((width, width))
    rest = [s - n * c for s, c in zip(total, centre)]
    for r in summed:
        matrix[r.i, r.j] = (n * int(r.part) - rest[r.i] * rest[r.j]) / (n * n)
    return n, total, matrix


def whiten(docs: DataFrame, components: int = 4) -> DataFrame:
    """Whitened embeddings: (vec_id, component, n, deviation, whitened, explained, identity_error).

    Takes vec_id and vector, an array of whole numbers; equal vectors count once in the fit. One row
    per input row and component: ``whitened`` is the centred vector along the component's
    direction over its standard deviation, ``deviation`` the squared distance from the mean times n squared,
    ``explained`` the component's share of all variance. ``identity_error`` measures how far the whitened
    vectors' covariance is from the identity, over the fitted rows.

    Null vectors and vectors with null components take no part, nor do those of another length than
    most vectors have. Components without variance are left out, so equal vectors and an empty table give an
    empty result. A deviation beyond 64 bits is null. Repeated rows give repeated rows; other columns are ignored.
    """
    usable = docs.where(F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())).select("vec_id", "vector")
    id_type = docs.schema["vec_id"].dataType.simpleString()
    schema = (f"vec_id {id_type}, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    most = usable.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if most is None or not most.width:
        return docs.sparkSession.createDataFrame([], schema)
    usable = usable.where(F.size("vector") == most.width)
    fitted = keep(usable.select("vector").distinct(), "fitted-vectors")
    n, total, matrix = covariance(fitted, most.width)
    values, vectors = eigenvectors(matrix)
    # Rounding leaves a little variance where there is none.
    strong = values[:components] > values.sum() * 1e-14
    values, vectors, spread = values[:components][strong], vectors[:, :components][:, strong], values.sum()
    projection = vectors / np.sqrt(values)
    mean = np.array([s / n for s in total])

    def squares(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            white = (_matrix(batch["vector"]) - mean) @ projection
            yield pd.DataFrame([(i, j, v) for (i, j), v in np.ndenumerate(white.T @ white)], columns=["i", "j", "part"])

    sums = fitted.mapInPandas(squares, "i int, j int, part double").groupBy("i", "j").agg(F.sum("part").alias("part")).collect()
    error = max((abs(r.part / n - (r.i == r.j)) for r in sums), default=0.0)

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            rows = _matrix(batch["vector"])
            distances = _distances(rows, n, total)
            white = (rows - mean) @ projection
            for c in range(white.shape[1]):
                yield pd.DataFrame({"vec_id": batch["vec_id"], "component": c + 1, "n": n, "deviation": distances,
                                    "whitened": white[:, c], "explained": values[c] / spread, "identity_error": error})

    return usable.mapInPandas(project, schema)


def _distances(rows: np.ndarray, n: int, total: list[int]) -> pd.Series:
    """Sum over dimensions of (n * x - total) squared, exactly; null where it takes over 64 bits."""
    reach = n * int(np.abs(rows).max(initial=0)) + max(map(abs, total))
    if rows.shape[1] * reach ** 2 < 2 ** 63:
        return pd.Series(((n * rows - np.array(total, np.int64)) ** 2).sum(axis=1), dtype="Int64")
    exact = ((n * rows.astype(object) - np.array(total, object)) ** 2).sum(axis=1)
    return pd.Series([v if v < 2 ** 63 else None for v in exact], dtype="Int64")


def scaled(vector: Column, factor: int) -> Column:
    """Components times ``factor``, rounded down to whole numbers; null for vectors with null or non-finite ones."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * factor)))
