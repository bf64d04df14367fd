"""Cluster regions into types using k-means over all regional profiles.

A region's vector has one dimension per profile, so it grows with the table. A single pass projects it to a small sketch
that approximately preserves the cost of any clustering (Cohen et al., "Dimensionality Reduction for k-Means Clustering",
2015). All restarts run together over partitions of the regions. Centroids are aggregated by restart and cluster, so
neither task size nor the collected centroids grow with the number of regions. The best clustering is then refined with
joins on the original scores until every region is assigned to its nearest centroid.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    desc,
    greatest,
    inline,
    lit,
    pmod,
    posexplode,
    signum,
    struct,
    when,
    xxhash64,
)

from statpanel.model import PANEL_KEY
from statpanel.operators.dedup import best_per_key
from statpanel.plans.joins import lookup
from statpanel.plans.staging import (
    checkpoint,
    materialise_as_parquet,
    checkpoint_with_stats,
)

# Count sketch dimensions: each score is added, with a random sign, to one slot in each band.
_BANDS, _BAND_SLOTS = 4, 64
# Relative tolerance: squared distances below this fraction of the largest squared norm are rounding error.
_NOISE = 1e-13
# Approximate number of sketches that a task processes at a time.
_PART_REGIONS = 4096


def region_types(
    profiles: DataFrame, count: int = 5, restarts: int = 50, seed: int = 42
) -> DataFrame:
    """Assign a zero-based ``cluster`` to each region present in at least half of the profiles.

    ``profiles`` is the output of ``build_regional_profiles``. ``distance`` is the squared distance to the assigned
    centroid, which is also the nearest. There are fewer than ``count`` clusters only if there are fewer distinct regions.
    """
    profiles = checkpoint(profiles)
    scores = profiles.select(
        *PANEL_KEY,
        inline(arrays_zip("regions", "scores")).alias("object_name", "score"),
    )
    regions = checkpoint_with_stats(
        scores.groupBy("object_name")
        .agg(
            F.count("*").alias("profile_count"),
            F.sum(col("score") ** 2).alias("length"),
        )
        .filter(2 * col("profile_count") >= profiles.select(F.count("*")).scalar())
    )
    scores = materialise_as_parquet(lookup(scores, regions, ["object_name"], "semi"))
    if not regions.rows:
        return regions.frame.drop("length").withColumns(
            {"cluster": lit(0), "distance": lit(0.0)}
        )
    partition_id = pmod(
        xxhash64("object_name"), lit(math.ceil(regions.rows / _PART_REGIONS))
    )
    sketches = materialise_as_parquet(
        _build_sketches(scores, seed).withColumn("part", partition_id)
    )
    assignments = _assign_clusters(
        sketches, _fit_centroids(sketches, count, restarts, seed)
    )
    assignments = _refine_clusters(
        scores,
        assignments,
        count,
        _NOISE * regions.frame.agg(F.max("length")).first()[0],
    )
    return regions.frame.drop("length").join(assignments, "object_name")


def _exact_sum(column: Column) -> Column:
    """Sum as decimals so that the result does not depend on task completion order."""
    return F.sum(column.cast("decimal(38,18)")).cast("double")


def _build_sketches(scores: DataFrame, seed: int) -> DataFrame:
    """Build one sparse count sketch per region, stored as its populated ``slots`` and their ``sums``."""
    band_hashes = array(
        *(xxhash64(lit(f"{seed}:{band}"), *PANEL_KEY) for band in range(_BANDS))
    )
    slot = col("band") * _BAND_SLOTS + pmod("lot", lit(_BAND_SLOTS))
    return (
        scores.select(
            "object_name", "score", posexplode(band_hashes).alias("band", "lot")
        )
        .groupBy("object_name", slot.alias("slot"))
        .agg(_exact_sum(signum("lot") * col("score")).alias("sum"))
        .groupBy("object_name")
        .agg(collect_list(struct("slot", "sum")).alias("sketch"))
        .select(
            "object_name",
            col("sketch.slot").alias("slots"),
            col("sketch.sum").alias("sums"),
        )
    )


def _fit_centroids(
    sketches: DataFrame, count: int, restarts: int, seed: int
) -> np.ndarray:
    """Run each restart until its cost (total squared distance) stops decreasing, and return the lowest-cost centroids.

    During fitting, centroids are indexed by restart, cluster and slot. Empty clusters have NaN centroids.
    """
    centroids = np.full((restarts, count, _BANDS * _BAND_SLOTS), np.nan)
    costs = np.full(restarts, np.inf)
    active = np.arange(restarts)
    while len(active):
        previous_costs = costs[active]
        centroids[active], costs[active] = _update_centroids(
            sketches, _reseed_empty_clusters(sketches, centroids[active], seed)
        )
        active = active[costs[active] < previous_costs]
    return centroids[costs.argmin()]


def _reseed_empty_clusters(
    sketches: DataFrame, centroids: np.ndarray, seed: int
) -> np.ndarray:
    """Reseed empty clusters with k-means++ sampling, which favours regions far from the restart's other centroids."""
    centroids = centroids.copy()

    def sample_candidates(rows: pa.Table) -> pa.Table:
        points = _to_point_matrix(rows.sort_by("object_name"), centroids.shape[-1])
        min_distances = np.nan_to_num(
            _squared_distances(points, centroids).min(axis=2), posinf=1.0
        )
        is_empty = np.isnan(centroids[:, :, 0])
        # Taking the highest priority samples a region in proportion to its squared distance from the nearest centroid.
        priorities = min_distances / np.random.default_rng(
            [seed, rows["part"][0].as_py(), is_empty.sum()]
        ).exponential(size=min_distances.shape)
        restart_indices = np.flatnonzero(
            is_empty.any(axis=1) & min_distances.any(axis=0)
        )
        sampled_indices = priorities.argmax(axis=0)[restart_indices]
        sampled_points = pa.array(list(points[sampled_indices]), pa.list_(pa.float64()))
        return pa.table(
            {
                "restart": restart_indices,
                "lot": priorities[sampled_indices, restart_indices],
                "centre": sampled_points,
            }
        )

    while np.isnan(centroids).any():
        candidates = sketches.groupBy("part").applyInArrow(
            sample_candidates, "restart long, lot double, centre array<double>"
        )
        selected = best_per_key(
            candidates, ["restart"], [-col("lot"), "centre"]
        ).collect()
        if not selected:
            break
        for restart, _, centroid in selected:
            centroids[restart, np.isnan(centroids[restart, :, 0]).argmax()] = centroid
    return centroids


def _update_centroids(
    sketches: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each region to its nearest centroid per restart, and return the updated centroids and assignment costs."""
    restarts, count, num_slots = centroids.shape

    def compute_partial_sums(rows: pa.Table) -> pa.Table:
        points = _to_point_matrix(rows.sort_by("object_name"), num_slots)
        # Two extra slots hold each cluster's size and total squared distance.
        sums = np.stack(
            [
                np.eye(count)[distances.argmin(axis=1)].T
                @ np.column_stack([points, np.ones(len(points)), distances.min(axis=1)])
                for distances in _squared_distances(points, centroids).swapaxes(0, 1)
            ]
        )
        return pa.table(
            [*sums.nonzero(), sums[sums != 0]], ["restart", "cluster", "slot", "sum"]
        )

    partial_sums = sketches.groupBy("part").applyInArrow(
        compute_partial_sums, "restart long, cluster long, slot long, sum double"
    )
    totals = (
        partial_sums.groupBy("restart", "cluster", "slot")
        .agg(_exact_sum(col("sum")))
        .toArrow()
    )
    *indices, values = (column.to_numpy() for column in totals.columns)
    sums = np.zeros((restarts, count, num_slots + 2))
    sums[tuple(indices)] = values
    sizes = sums[:, :, [num_slots]]
    return sums[:, :, :num_slots] / np.where(sizes > 0, sizes, np.nan), sums[
        :, :, -1
    ].sum(axis=1)


def _assign_clusters(sketches: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Assign each region to the nearest of one restart's centroids, numbering clusters by their smallest region name."""

    def assign_nearest(rows: pa.Table) -> pa.Table:
        nearest = _squared_distances(
            _to_point_matrix(rows, centroids.shape[-1]), centroids
        ).argmin(axis=1)
        return pa.table({"object_name": rows["object_name"], "nearest": nearest})

    assignments = materialise_as_parquet(
        sketches.groupBy("part").applyInArrow(
            assign_nearest, "object_name string, nearest long"
        )
    )
    first_regions = dict(
        assignments.groupBy("nearest").agg(F.min("object_name")).collect()
    )
    cluster_id = (
        array_position(
            lit(sorted(first_regions, key=first_regions.get)), col("nearest")
        )
        - 1
    )
    return assignments.select("object_name", cluster_id.cast("int").alias("cluster"))


def _to_point_matrix(rows: pa.Table, num_slots: int) -> np.ndarray:
    """Convert one partition's sparse sketches to a dense matrix with one row per region."""
    rows = rows.combine_chunks()
    points = np.zeros((len(rows), num_slots))
    points[pc.list_parent_indices(rows["slots"]), pc.list_flatten(rows["slots"])] = (
        pc.list_flatten(rows["sums"])
    )
    return points


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the squared distance from each point to each centroid, or infinity for empty clusters."""
    squared_norm_sums = np.add.outer(
        np.square(points).sum(axis=1), np.square(centroids).sum(axis=-1)
    )
    distances = squared_norm_sums - 2 * np.tensordot(points, centroids, axes=(1, -1))
    return np.where(
        np.isnan(distances),
        np.inf,
        np.where(distances < _NOISE * squared_norm_sums, 0.0, distances),
    )


def _refine_clusters(
    scores: DataFrame, assignments: DataFrame, count: int, tolerance: float
) -> DataFrame:
    """Run k-means on the original scores until convergence, reseeding empty clusters with the farthest region."""
    cost = np.inf
    while True:
        sizes = dict(sorted(assignments.groupBy("cluster").count().collect()))
        reassigned = materialise_as_parquet(
            _find_nearest_centroids(scores, assignments, sizes)
        )
        previous_cost = cost
        cost = reassigned.agg(_exact_sum(col("distance"))).first()[0]
        # A reassignment that does not lower the cost is a tie. Treat it as converged to avoid oscillating forever.
        if (
            cost >= previous_cost
            or reassigned.join(
                assignments, ["object_name", "cluster"], "anti"
            ).isEmpty()
        ):
            if len(sizes) == count:
                return reassigned
            farthest = reassigned.orderBy(desc("distance"), "object_name").first()
            if farthest.distance <= tolerance:
                return reassigned
            empty_cluster = min(set(range(count)) - set(sizes))
            is_farthest = col("object_name") == farthest.object_name
            reassigned = reassigned.withColumn(
                "cluster", when(is_farthest, empty_cluster).otherwise(col("cluster"))
            )
        assignments = reassigned


def _find_nearest_centroids(
    scores: DataFrame, assignments: DataFrame, sizes: dict[int, int]
) -> DataFrame:
    """Find each region's nearest centroid, using a pivot table with one row per profile and one column per cluster."""
    score = col("score")
    clustered_scores = lookup(
        scores, assignments.select("object_name", "cluster"), ["object_name"]
    )
    sums = checkpoint_with_stats(
        clustered_scores.groupBy(*PANEL_KEY)
        .pivot("cluster", list(sizes))
        .agg(_exact_sum(score))
    )
    centroids = {
        cluster: coalesce(str(cluster), lit(0.0)) / size
        for cluster, size in sizes.items()
    }
    squared_norms = dict(
        zip(
            centroids,
            sums.frame.agg(
                *(_exact_sum(centroid * centroid) for centroid in centroids.values())
            ).first(),
        )
    )

    def build_distance_struct(cluster: int) -> Column:
        distance = (
            _exact_sum(score * (score - 2 * centroids[cluster]))
            + squared_norms[cluster]
        )
        return struct(distance.alias("distance"), lit(cluster).alias("cluster"))

    return (
        lookup(scores, sums, PANEL_KEY)
        .groupBy("object_name")
        .agg(array_min(array(*map(build_distance_struct, sizes))).alias("nearest"))
        .select(
            "object_name",
            "nearest.cluster",
            greatest("nearest.distance", lit(0.0)).alias("distance"),
        )
    )
