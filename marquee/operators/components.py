"""Principal components of rows with 0/1 features, without a matrix of features by features.

The covariance matrix is only ever multiplied with a few vectors, in one pass over the rows; the driver holds some
dozens of vectors as long as the number of features.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_ROUNDS = 500


def _products(features: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Each row times each vector."""
    lengths = pc.list_value_length(features).to_numpy(zero_copy_only=False)
    out, filled = np.zeros((len(lengths), vectors.shape[1])), lengths > 0
    if filled.any():
        starts = np.cumsum(lengths) - lengths
        out[filled] = np.add.reduceat(vectors[features.flatten().to_numpy()], starts[filled], axis=0)
    return out


def _gram_times(rows: DataFrame, vectors: np.ndarray) -> np.ndarray:
    """The sum over all rows x of x times (x times each vector)."""
    shared, names = rows.sparkSession.sparkContext.broadcast(vectors), [f"v{i}" for i in range(vectors.shape[1])]

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width, total = len(shared.value), np.zeros(shared.value.shape)
        for batch in batches:
            features = batch.column(0)
            products = np.repeat(_products(features, shared.value), pc.list_value_length(features).to_numpy(zero_copy_only=False), axis=0)
            at = features.flatten().to_numpy()
            for i in range(len(names)):
                total[:, i] += np.bincount(at, products[:, i], width)
        held = np.flatnonzero(total.any(axis=1))
        for some in np.array_split(held, len(held) // 10_000 + 1):
            yield pa.RecordBatch.from_arrays([pa.array(some), *(pa.array(total[some, i]) for i in range(len(names)))], ["feature", *names])

    sums = rows.mapInArrow(part, ", ".join(["feature long", *(f"{n} double" for n in names)])).groupBy("feature").agg(
        *[F.sum(n).alias(n) for n in names]).toPandas()
    out = np.zeros(vectors.shape)
    out[sums["feature"].to_numpy("int64")] = sums[names].to_numpy()
    return out


def principal_axes(rows: DataFrame, width: int, k: int, seed: int, tolerance: float = 1e-9) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` leading unit eigenvectors of the covariance of ``features`` (as columns), and their shares of the variance.

    Block Davidson: the best axes within a growing set of vectors are taken, what the covariance matrix makes of them
    beyond a multiple of themselves joins the set, until that is next to nothing. A set that gets large restarts from its best.
    """
    counts = np.zeros(width)
    for feature, n in rows.select(F.explode("features").alias("feature")).groupBy("feature").count().toPandas().to_numpy():
        counts[feature] = n
    n = rows.count()
    mean, k = counts / n, min(k, width)
    size = min(k + 2, width)
    apply = lambda v: (_gram_times(rows, v) - n * np.outer(mean, mean @ v)) / max(n - 1, 1)
    total = (counts - n * mean**2).sum() / max(n - 1, 1)
    basis = np.linalg.qr(np.random.default_rng(seed).standard_normal((width, size)))[0]
    image = apply(basis)
    for _ in range(MAX_ROUNDS):
        inner = basis.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        axes = basis @ turn[:, :size]
        rest = image @ turn[:, :size] - axes * values[:size]
        far = np.linalg.norm(rest, axis=0) > tolerance * max(values[0], 1e-300)
        if not far[:k].any():
            return axes[:, :k], values[:k] / total if total else np.zeros(k)
        if basis.shape[1] > 6 * size:
            basis, image = basis @ turn[:, :3 * size], image @ turn[:, :3 * size]
        new = rest[:, far] / np.linalg.norm(rest[:, far], axis=0)
        for _ in range(2):  # once more, as rounding leaves some of the basis in it
            new -= basis @ (basis.T @ new)
            left, strength, _ = np.linalg.svd(new, full_matrices=False)
            new = left[:, strength > 1e-10]
        if not new.shape[1]:
            return axes[:, :k], values[:k] / total if total else np.zeros(k)
        basis, image = np.hstack([basis, new]), np.hstack([image, apply(new)])
    raise RuntimeError(f"principal components have not converged after {MAX_ROUNDS} rounds")


def project(rows: DataFrame, axes: np.ndarray) -> DataFrame:
    """Add ``components``: the products of each row's 0/1 vector with the axes."""
    shared = rows.sparkSession.sparkContext.broadcast(axes)

    @F.arrow_udf("array<double>")
    def components(features: pa.Array) -> pa.Array:
        return pa.array(list(_products(features, shared.value)), pa.list_(pa.float64()))

    return rows.withColumn("components", components("features"))
