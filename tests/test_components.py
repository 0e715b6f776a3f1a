"""Principal axes of more features than a covariance matrix could hold."""

from __future__ import annotations

import numpy as np

from marquee.operators import components


def test_axes_of_very_many_features(spark):
    width, rng = 200_000, np.random.default_rng(3)
    # Made-up rows: a few features in different shares of them, far apart in a wide range.
    used = np.arange(6) * 39_999
    x = rng.random((400, 6)) < np.array([0.5, 0.4, 0.3, 0.2, 0.1, 0.05])
    rows = spark.createDataFrame([([int(f) for f in used[r]],) for r in x], "features array<int>")
    axes, explained = components.principal_axes(rows, width, 2, seed=1)
    values, vectors = np.linalg.eigh(np.cov(x.astype(float), rowvar=False))
    assert np.allclose(explained, values[::-1][:2] / values.sum())
    assert np.allclose(np.abs(axes[used].T @ vectors[:, ::-1][:, :2]), np.eye(2), atol=1e-6)
