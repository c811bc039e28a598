"""Checks and small array work shared by the operators on embeddings."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Vectors that the driver may look at to choose cells and lists.
SAMPLE = 20_000


def finite(vector: Column) -> Column:
    """Whether a vector is not null and has only finite components."""
    v = vector.cast("array<double>")
    return F.coalesce(F.forall(v, lambda x: F.coalesce((F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False))), F.lit(False))


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: not null or zero, and all components finite."""
    return finite(vector) & F.coalesce(F.exists(vector, lambda x: x != 0), F.lit(False))


def sample_of(vectors: DataFrame, key: str, limit: int = SAMPLE) -> pd.DataFrame:
    """At most ``limit`` rows, chosen by a hash of their key."""
    return vectors.orderBy(F.xxhash64(key), key).limit(limit).toPandas()


def matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_list()).astype("f8")


def centres_of(points: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """``count`` centres by k-means; fewer if the points have fewer distinct places."""
    distinct = np.unique(points, axis=0)
    centres = distinct[np.random.default_rng(1).permutation(len(distinct))[:count]]
    for _ in range(rounds):
        nearest = nearest_centre(points, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        sizes = np.bincount(nearest, minlength=len(centres))[:, None]
        centres = np.where(sizes > 0, sums / np.maximum(sizes, 1), centres)
    return centres


def nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(1) - 2 * points @ centres.T).argmin(1)
