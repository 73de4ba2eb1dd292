"""Deterministic k-means for a small number of standardised features.

Spark's ``KMeans`` samples its initial centres per partition and doesn't accept custom ones, so its
result depends on the partitioning. Here the centres are initialised from a coarse histogram of the
points, whose size depends on the number of features and not on the data. Lloyd's algorithm then
runs on all rows with one aggregation per iteration, and converges quickly from this initialisation.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Histogram range in standard deviations either side of the mean, and its maximum number of cells.
HISTOGRAM_BOUND = 4.0
HISTOGRAM_CELLS = 40_000

SEEDING_ATTEMPTS = 20
MAX_ITERATIONS = 1_000

# The fit has converged once at most this fraction of the rows would change cluster.
CONVERGENCE_TOLERANCE = 0.005

# Means are rounded so that Spark's summation order can't change a cluster assignment.
CENTRE_DECIMALS = 10
SAME_POINT_DISTANCE = 1e-18


def nearest_cluster(
    points: DataFrame, features: Sequence[str], num_clusters: int
) -> Column:
    """Fit k-means and return an expression for each row's zero-based cluster index.

    All clusters are used if there are enough distinct points. ``points`` is scanned repeatedly.
    Raises ``RuntimeError`` if the centres don't converge.
    """
    centres = _init_centres(points, features, num_clusters)
    if not len(centres):
        return F.lit(0)
    prev_assignment = None
    for _ in range(MAX_ITERATIONS):
        centres = _add_farthest_centres(points, features, centres, num_clusters)
        assignment = _nearest_centre(features, centres)
        reassigned = (
            F.lit(True) if prev_assignment is None else assignment != prev_assignment
        )
        stats = sorted(
            points.groupBy(assignment.alias("cluster"))
            .agg(
                F.count("*").alias("size"),
                F.count_if(reassigned).alias("moved"),
                _mean(features),
            )
            .collect()
        )
        if sum(s.moved for s in stats) <= CONVERGENCE_TOLERANCE * sum(
            s.size for s in stats
        ):
            return prev_assignment
        prev_assignment = assignment if len(stats) == len(centres) else None
        centres = np.array([s.mean for s in stats])
    raise RuntimeError(
        f"The clusters have not settled after {MAX_ITERATIONS} iterations."
    )


def _mean(features: Sequence[str]) -> Column:
    return F.array(*(F.round(F.avg(name), CENTRE_DECIMALS) for name in features)).alias(
        "mean"
    )


def _squared_distances_sql(features: Sequence[str], centres: np.ndarray) -> str:
    """Build the SQL for an array of a row's squared distances to each centre."""

    def squared_distance(centre: Sequence[float]) -> str:
        diffs = (f"(`{name}` - ({value!r}D))" for name, value in zip(features, centre))
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    return f"array({', '.join(map(squared_distance, centres.tolist()))})"


def _nearest_centre(features: Sequence[str], centres: np.ndarray) -> Column:
    distances = _squared_distances_sql(features, centres)
    return F.expr(f"int(array_position({distances}, array_min({distances})) - 1)")


def _add_farthest_centres(
    points: DataFrame, features: Sequence[str], centres: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Add the farthest points as centres until there are enough or no distinct points remain."""
    while len(centres) < num_clusters:
        distance = F.expr(f"array_min({_squared_distances_sql(features, centres)})")
        ranked = points.where(distance > SAME_POINT_DISTANCE).orderBy(
            distance.desc(), *features
        )
        farthest = ranked.select(*features).first()
        if farthest is None:
            break
        centres = np.vstack([centres, tuple(farthest)])
    return centres


def _init_centres(
    points: DataFrame, features: Sequence[str], num_clusters: int
) -> np.ndarray:
    """Return initial centres from the best of several k-means++ runs on the points' histogram."""
    bins = int(HISTOGRAM_CELLS ** (1 / len(features)))
    keys = [
        F.width_bucket(
            name, F.lit(-HISTOGRAM_BOUND), F.lit(HISTOGRAM_BOUND), max(bins - 2, 1)
        )
        for name in features
    ]
    cells = sorted(
        points.groupBy(*keys).agg(F.count("*").alias("size"), _mean(features)).collect()
    )
    means = np.array([row.mean for row in cells])
    if len(cells) <= num_clusters:
        return means
    counts = np.array([row.size for row in cells], dtype=float)
    rng = np.random.default_rng(0)
    attempts = [
        _attempt(means, counts, num_clusters, rng) for _ in range(SEEDING_ATTEMPTS)
    ]
    _, best_centres = min(attempts, key=lambda attempt: attempt[0])
    return np.unique(best_centres, axis=0)


def _attempt(
    means: np.ndarray, counts: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means once on the histogram cells and return the cost and centres."""

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((means[:, None] - centres) ** 2).sum(axis=2)

    centres, scores = means[:0], counts
    while len(centres) < num_clusters:
        centres = np.vstack(
            [centres, means[rng.choice(len(means), p=scores / scores.sum())]]
        )
        scores = counts * squared_distances(centres).min(axis=1)
    for _ in range(MAX_ITERATIONS):
        labels = squared_distances(centres).argmin(axis=1)
        weights = counts * (labels == np.unique(labels)[:, None])
        prev_centres, centres = centres, weights @ means / weights.sum(
            axis=1, keepdims=True
        )
        if np.array_equal(prev_centres, centres):
            break
    return float(counts @ squared_distances(centres).min(axis=1)), centres
