"""K-means on a few standardized columns, using few passes over the data.

A cold start needs dozens of passes and may converge to a poor local optimum. Instead, Spark first
aggregates the rows into a grid of bounded size, several initializations are tried on that grid, and
the best one warm-starts Lloyd's algorithm on the full data. MLlib cannot do this: it does not accept
initial centers, and its initialization ignores weights, which on a grid favours outlying cells.
"""

import logging
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    count,
    count_if,
    expr,
    lit,
)

log = logging.getLogger(__name__)

# Stop iterating once at most this fraction of the rows would be reassigned.
CONVERGENCE_TOLERANCE = 0.002
MAX_PASSES = 100

# Eight cells per standard deviation, clipped to four on either side: at most 65 cells per axis.
_CELLS_PER_UNIT = 8
_GRID_EXTENT = 4
_MAX_AXES = 3

# About one initialization in three converges to a poor local optimum.
_NUM_INITIALIZATIONS = 10
_SEED = 42


def _aggregate_to_grid(
    df: DataFrame, feature_cols: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean position and row count of each non-empty grid cell."""
    cell_keys = (
        expr(
            f"floor(least(greatest({col}, -{_GRID_EXTENT}), {_GRID_EXTENT}) * {_CELLS_PER_UNIT})"
        )
        for col in feature_cols
    )
    position = array(*map(avg, feature_cols)).alias("position")
    cells = sorted(
        df.groupBy(*cell_keys).agg(position, count("*").alias("weight")).collect()
    )
    return np.array([row.position for row in cells]), np.array(
        [row.weight for row in cells]
    )


def _squared_distances(
    positions: np.ndarray, centers: Sequence[np.ndarray]
) -> np.ndarray:
    return np.column_stack(
        [((positions - center) ** 2).sum(axis=1) for center in centers]
    )


def _fit_grid(
    positions: np.ndarray,
    weights: np.ndarray,
    n_clusters: int,
    rng: np.random.Generator,
) -> list[np.ndarray]:
    """Run weighted k-means++ once, returning fewer centers if there are too few cells."""
    centers, sampling_weights = [], weights
    while len(centers) < n_clusters and sampling_weights.any():
        centers.append(
            rng.choice(positions, p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * _squared_distances(positions, centers).min(axis=1)
    prev_labels = None
    for _ in range(MAX_PASSES):
        labels = _squared_distances(positions, centers).argmin(axis=1)
        if np.array_equal(labels, prev_labels):
            break
        prev_labels = labels
        member_weights = (
            weights * (labels == cluster) for cluster in np.unique(labels)
        )
        centers = [weight @ positions / weight.sum() for weight in member_weights]
    return centers


def _nearest_center(
    feature_cols: Sequence[str], centers: Sequence[Sequence[float]]
) -> Column:
    """Return the 1-based index of the center nearest to each row."""

    def squared_distance(center: Sequence[float]) -> Column:
        deltas = (
            f"{col} - ({coord}D)"
            for col, coord in zip(feature_cols, center, strict=True)
        )
        return expr(" + ".join(f"pow({delta}, 2)" for delta in deltas))

    distances = array(*map(squared_distance, centers))
    return array_position(distances, array_min(distances))


def _run_lloyd_iterations(
    df: DataFrame, feature_cols: Sequence[str], next_assignment: Column
) -> Column:
    """Run Lloyd's algorithm on all rows. Each pass updates the centers and counts reassigned rows."""
    assignment = lit(0)
    for _ in range(MAX_PASSES):
        stats = (
            df.groupBy(next_assignment.alias("group"))
            .agg(
                array(*map(avg, feature_cols)).alias("center"),
                count("*").alias("size"),
                count_if(next_assignment != assignment).alias("moved"),
            )
            .collect()
        )
        if sum(row.moved for row in stats) <= CONVERGENCE_TOLERANCE * sum(
            row.size for row in stats
        ):
            break
        assignment = next_assignment
        next_assignment = _nearest_center(
            feature_cols, [row.center for row in sorted(stats)]
        )
    else:
        n_reassigned = sum(row.moved for row in stats)
        log.warning(
            "clusters have not settled: %d rows moved in pass %d",
            n_reassigned,
            MAX_PASSES,
        )
    return assignment


def fit_kmeans(df: DataFrame, feature_cols: Sequence[str], n_clusters: int) -> Column:
    """Fit k-means on a materialized DataFrame and return an expression for each row's cluster id."""
    if n_clusters < 1 or len(feature_cols) > _MAX_AXES:
        raise ValueError(
            f"k-means needs at least one cluster and at most {_MAX_AXES} columns"
        )
    positions, weights = _aggregate_to_grid(df, feature_cols)
    if not weights.size:
        return lit(1)
    rng = np.random.default_rng(_SEED)
    runs = (
        _fit_grid(positions, weights, n_clusters, rng)
        for _ in range(_NUM_INITIALIZATIONS)
    )
    best_centers = min(
        runs, key=lambda run: weights @ _squared_distances(positions, run).min(axis=1)
    )
    return _run_lloyd_iterations(
        df, feature_cols, _nearest_center(feature_cols, best_centers)
    )
