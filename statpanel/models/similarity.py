"""Approximate nearest neighbour search for the most similar regional profile of another indicator.

To avoid comparing all pairs, each profile is assigned to its nearest pivot, as in an inverted file (IVF) index. The
number of pivots grows with the number of profiles. Each query profile first probes its nearest pivots, then widens the
search adaptively. Profiles assigned to another pivot lie beyond the boundary between that pivot and the query's own, so
they can beat the current match only if the boundary is closer than the match. The ratio of these two distances is the
pivot's ``remoteness``. Probing all pivots with a remoteness below 1 gives an exact result. Most queries need far fewer
probes, so the threshold is calibrated with an exact search on a sample.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from statpanel.functions.columns import long_array
from statpanel.model import PANEL_KEY
from statpanel.models.profiles import (
    Profiles,
    iter_blocks,
    cosine_similarities,
    lookup_indices,
)
from statpanel.operators.dedup import best_per_key
from statpanel.plans.joins import union_all
from statpanel.plans.staging import Staged, checkpoint, checkpoint_with_stats

# Only the pivots are collected to the driver and sent to the tasks. If they would exceed this size, the profiles are
# sharded across several indexes.
INDEX_BYTES = 32 << 20
# Each task compares about this many queries with as many candidates, regardless of pivot skew.
TILE_ROWS = 2048

_ENTRY_BYTES = 16
_FIRST_PIVOTS = 4
# The calibration sample is sized so that this many of its profiles are expected to be misses at the target ``recall``.
_EXPECTED_MISSES = 5
# Maximum number of profile-to-pivot similarities that a task holds in memory at once.
_ROUTING_CELLS = 1 << 21

_PROFILE_SCHEMA = "indicator_code string, subsection string, regions array<long>, scores array<double>"
_PROFILE_COLUMNS = [*PANEL_KEY, "regions", "scores"]
_MATCH_SCHEMA = pa.schema(
    dict.fromkeys([*PANEL_KEY, "match_code", "match_subsection"], pa.string())
    | dict.fromkeys(["similarity", "remoteness"], pa.float64())
)
_BY_KEY = [(name, "ascending") for name in PANEL_KEY]

# Maps a block of profiles and their similarities to the pivots to each pivot's remoteness (infinite if not probed).
PivotSelector = Callable[[pa.RecordBatch, np.ndarray], np.ndarray]


def find_most_similar(
    profiles: DataFrame, tolerance: float = 0.02, recall: float = 0.99, seed: int = 42
) -> DataFrame:
    """Match each profile from ``build_regional_profiles`` to the most similar profile of another indicator.

    The returned ``similarity`` is the pair's exact cosine similarity. It is within ``tolerance`` of the best possible
    for about a fraction ``recall`` of the profiles, and for all of them if ``recall`` is 1. The match is null only if
    no other indicator has a profile.
    """
    encoded = checkpoint_with_stats(
        profiles.withColumn(
            "regions", transform("regions", lambda name: xxhash64(name))
        )
    )
    num_regions = encoded.frame.select(explode("regions")).distinct().count()
    num_shards = math.ceil(
        (_pivot_count(encoded.rows) * num_regions * _ENTRY_BYTES / INDEX_BYTES) ** 2
    )

    matches = [profiles.sparkSession.createDataFrame(_MATCH_SCHEMA.empty_table())]
    for shard_id in range(num_shards):
        shard = checkpoint_with_stats(
            _deduplicate_profiles(
                encoded.frame.where(
                    pmod(xxhash64(*PANEL_KEY), lit(num_shards)) == shard_id
                )
            )
        )
        if shard.rows:
            matches.append(
                _Index(shard, seed).matches(encoded.frame, tolerance, recall)
            )
    region_counts = encoded.frame.select(
        *PANEL_KEY, F.size("regions").cast("long").alias("region_count")
    )
    return region_counts.join(
        _best(union_all(matches)).drop("remoteness"), list(PANEL_KEY), "left"
    )


class _Index:
    """An index of profiles grouped by nearest pivot.

    Pivots with few profiles share a bucket (``shelf``), so a query is shuffled only once per bucket.
    """

    def __init__(self, candidates: Staged, seed: int) -> None:
        self._seed = seed
        initial_pivots = (
            _sample_profiles(
                candidates.frame, _pivot_count(candidates.rows), f"pivots:{seed}"
            )
            .toArrow()
            .sort_by(_BY_KEY)
        )
        self._pivots = _compute_centroids(_file(candidates.frame, initial_pivots))
        assigned = checkpoint(_file(candidates.frame, self._pivots))

        code = col("indicator_code")
        pivot_stats = (
            assigned.groupBy("pivot")
            .agg(count("*"), when(F.min(code) == F.max(code), F.min(code)))
            .collect()
        )
        self.sizes, sole_codes = np.zeros(len(self._pivots), np.int64), [None] * len(
            self._pivots
        )
        for pivot, size, sole_code in pivot_stats:
            self.sizes[pivot], sole_codes[pivot] = size, sole_code
        self._sole_codes = pa.array(sole_codes, pa.string())
        self._shelves = (np.cumsum(self.sizes) - self.sizes) // TILE_ROWS
        self._filed = assigned.withColumn(
            "shelf", long_array(self._shelves)[col("pivot")]
        )

    def matches(
        self, profiles: DataFrame, tolerance: float, recall: float
    ) -> DataFrame:
        """Return candidate matches for each profile, including its best one subject to ``tolerance`` and ``recall``."""
        initial_matches = checkpoint(
            _best(self.search(self._route(profiles, self._nearest())))
        )
        queries = profiles.join(
            initial_matches.select(*PANEL_KEY, "similarity"), list(PANEL_KEY)
        )
        queries = checkpoint(queries.where(col("similarity") + tolerance < 1))
        max_remoteness = (
            1.0 if recall >= 1 else self._reach_needed(queries, tolerance, recall)
        )
        return initial_matches.unionByName(
            self.search(self._route(queries, self._within(max_remoteness, tolerance)))
        )

    def search(self, routed_queries: DataFrame) -> DataFrame:
        """Return each query's best match per probed pivot. Large buckets are split into tiles to handle skew."""

        def split_count(df: DataFrame) -> Column:
            bucket_sizes = dict(df.groupBy("shelf").count().collect())
            counts = (
                math.ceil(bucket_sizes.get(bucket, 1) / TILE_ROWS)
                for bucket in range(self._shelves[-1] + 1)
            )
            return long_array(counts)[col("shelf")]

        grid = {"row": split_count(routed_queries), "column": split_count(self._filed)}

        def group_by_tile(
            df: DataFrame, salt_axis: str, replica_axis: str
        ) -> GroupedData:
            salted = df.withColumn(
                salt_axis, pmod(xxhash64(lit(salt_axis), *PANEL_KEY), grid[salt_axis])
            )
            return salted.withColumn(
                replica_axis, explode(sequence(lit(0), grid[replica_axis] - 1))
            ).groupBy("shelf", *grid)

        tiles = group_by_tile(routed_queries, "row", "column").cogroup(
            group_by_tile(self._filed, "column", "row")
        )
        return tiles.applyInArrow(
            _find_best_matches_in_tile, from_arrow_schema(_MATCH_SCHEMA)
        )

    def _reach_needed(
        self, seeking: DataFrame, tolerance: float, recall: float
    ) -> float:
        """Estimate from a query sample the remoteness threshold that achieves ``recall`` within ``tolerance``."""
        sample = checkpoint(
            _sample_profiles(
                seeking,
                math.ceil(_EXPECTED_MISSES / (1 - recall)),
                f"audit:{self._seed}",
            )
        )
        exact_matches = self.search(self._route(sample, self._within(1.0, tolerance)))
        candidates = union_all(
            [
                exact_matches,
                sample.select(*PANEL_KEY, "similarity", lit(-1.0).alias("remoteness")),
            ]
        )
        shortfall = F.max("similarity").over(Window.partitionBy(*PANEL_KEY)) - col(
            "similarity"
        )
        within_tolerance = candidates.withColumn("shortfall", shortfall).where(
            col("shortfall") <= tolerance
        )
        thresholds = [
            row[-1]
            for row in within_tolerance.groupBy(*PANEL_KEY)
            .agg(F.min("remoteness"))
            .collect()
        ]
        return float(np.quantile(thresholds or [1.0], recall, method="higher"))

    def _nearest(self) -> PivotSelector:
        is_excluded = self._useless()

        def select_pivots(
            block: pa.RecordBatch, similarities: np.ndarray
        ) -> np.ndarray:
            similarities = np.where(is_excluded(block), -np.inf, similarities)
            cutoff = np.sort(similarities, axis=1)[:, -_FIRST_PIVOTS:][:, :1]
            return np.where(
                (similarities >= cutoff) & np.isfinite(similarities), 0.0, np.inf
            )

        return select_pivots

    def _within(self, reach: float, tolerance: float) -> PivotSelector:
        pivots = self._pivots
        is_excluded = self._useless()
        select_nearest = self._nearest()

        def select_pivots(
            block: pa.RecordBatch, similarities: np.ndarray
        ) -> np.ndarray:
            pivot_distances = np.sqrt(
                (
                    2
                    - 2
                    * cosine_similarities(
                        pivots.take(similarities.argmax(axis=1)), pivots
                    )
                ).clip(min=1e-12)
            )
            boundary_distances = (
                similarities.max(axis=1, keepdims=True) - similarities
            ) / pivot_distances
            min_similarity = block["similarity"].to_numpy()[:, None] + tolerance
            remoteness = np.where(
                min_similarity > 0,
                boundary_distances / np.sqrt((1 - min_similarity**2).clip(min=1e-12)),
                0.0,
            )
            already_probed = np.isfinite(select_nearest(block, similarities))
            return np.where(
                (remoteness > reach) | already_probed | is_excluded(block),
                np.inf,
                remoteness,
            )

        return select_pivots

    def _useless(self) -> Callable[[pa.RecordBatch], np.ndarray]:
        """Return a function that flags, for each query, the pivots with no profile from another indicator."""
        is_empty = self.sizes == 0
        sole_codes = self._sole_codes
        return lambda block: is_empty | _same_code_mask(
            block["indicator_code"], sole_codes
        )

    def _route(self, profiles: DataFrame, select_pivots: PivotSelector) -> DataFrame:
        """Return one row per profile and bucket (``shelf``), with the ``pivots`` to probe and their ``remoteness``."""
        pivots, buckets = self._pivots, self._shelves

        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in iter_blocks(batches, _routing_batch_size(pivots)):
                remoteness = select_pivots(block, cosine_similarities(block, pivots))
                row_idx, pivot_idx = np.nonzero(np.isfinite(remoteness))
                starts = np.flatnonzero(
                    np.diff(row_idx, prepend=-1)
                    | np.diff(buckets[pivot_idx], prepend=-1)
                )
                offsets = pa.array([*starts, len(row_idx)], pa.int32())
                yield (
                    block.select(_PROFILE_COLUMNS)
                    .take(row_idx[starts])
                    .append_column("shelf", pa.array(buckets[pivot_idx[starts]]))
                    .append_column(
                        "pivots", pa.ListArray.from_arrays(offsets, pivot_idx)
                    )
                    .append_column(
                        "remoteness",
                        pa.ListArray.from_arrays(
                            offsets, remoteness[row_idx, pivot_idx]
                        ),
                    )
                )

        schema = f"{_PROFILE_SCHEMA}, shelf long, pivots array<long>, remoteness array<double>"
        return checkpoint(profiles.mapInArrow(route_batches, schema))


def _pivot_count(num_profiles: int) -> int:
    return math.ceil(2 * math.sqrt(num_profiles))


def _routing_batch_size(pivots: pa.Table) -> int:
    return max(_ROUTING_CELLS // max(len(pivots), TILE_ROWS), 1)


def _best(matches: DataFrame) -> DataFrame:
    return best_per_key(
        matches, PANEL_KEY, [-col("similarity"), "match_code", "match_subsection"]
    )


def _sample_profiles(profiles: DataFrame, size: int, salt: str) -> DataFrame:
    sampled_keys = (
        profiles.select(*PANEL_KEY)
        .orderBy(xxhash64(lit(salt), *PANEL_KEY), *PANEL_KEY)
        .limit(size)
    )
    return profiles.join(broadcast(sampled_keys), list(PANEL_KEY), "semi")


def _deduplicate_profiles(profiles: DataFrame) -> DataFrame:
    """Deduplicate identical profiles, keeping the first and last by key.

    If any duplicate has a different indicator code from a query, at least one of these two does.
    """
    key = struct(*PANEL_KEY)
    min_max_keys = array_distinct(array(F.min(key), F.max(key))).alias("ends")
    return (
        profiles.groupBy("regions", "scores")
        .agg(min_max_keys)
        .select(inline("ends"), "regions", "scores")
    )


def _file(profiles: DataFrame, pivots: pa.Table) -> DataFrame:
    """Assign each profile to its nearest pivot, adding that pivot's index as ``pivot``."""

    def assign_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, _routing_batch_size(pivots)):
            yield block.append_column(
                "pivot", pa.array(cosine_similarities(block, pivots).argmax(axis=1))
            )

    return profiles.mapInArrow(assign_pivots, f"{_PROFILE_SCHEMA}, pivot long")


def _compute_centroids(filed: DataFrame) -> pa.Table:
    """Return the normalised centroid of each pivot's profiles, which makes a better pivot than a random profile."""
    score = col("score")
    points = filed.select(
        "pivot", inline(arrays_zip("regions", "scores")).alias("region", "score")
    )
    sums = points.groupBy("pivot", "region").agg(F.sum(score).alias("score"))
    centroids = sums.groupBy("pivot").agg(
        collect_list(struct("region", "score")).alias("points"),
        sqrt(avg(score * score)).alias("deviation"),
    )
    standardised = transform(
        "points.score", lambda x: coalesce(try_divide(x, "deviation"), lit(0.0))
    )
    pivots = centroids.select("pivot", "points.region", standardised).toDF(
        "pivot", "regions", "scores"
    )
    return pivots.toArrow().sort_by("pivot")


def _find_best_matches_in_tile(seeking: pa.Table, filed: pa.Table) -> pa.Table:
    seeking, filed = seeking.combine_chunks(), filed.sort_by(_BY_KEY)
    query_idx = pc.list_parent_indices(seeking["pivots"]).to_numpy()
    probed_pivots, remoteness = (
        pc.list_flatten(seeking[name]).to_numpy() for name in ("pivots", "remoteness")
    )
    matches = [_MATCH_SCHEMA.empty_table()]
    for pivot in np.intersect1d(probed_pivots, filed["pivot"]):
        queries = seeking.select(_PROFILE_COLUMNS).take(
            query_idx[probed_pivots == pivot]
        )
        candidates = filed.filter(pc.equal(filed["pivot"], pivot))
        scores = _cross_indicator_similarities(queries, candidates)
        best_keys = candidates.select(PANEL_KEY).take(scores.argmax(axis=1))
        similarity = scores.max(axis=1)
        metrics = similarity.clip(-1.0, 1.0), remoteness[probed_pivots == pivot]
        pivot_matches = pa.table(
            [*queries.select(PANEL_KEY).columns, *best_keys.columns, *metrics],
            schema=_MATCH_SCHEMA,
        )
        matches.append(pivot_matches.filter(np.isfinite(similarity)))
    return pa.concat_tables(matches).combine_chunks()


def _same_code_mask(left: pa.Array, right: pa.Array) -> np.ndarray:
    codes = pc.unique(left)
    return lookup_indices(codes, left)[:, None] == lookup_indices(codes, right)


def _cross_indicator_similarities(left: Profiles, right: Profiles) -> np.ndarray:
    """Return pairwise cosine similarities, with ``-inf`` where both profiles belong to the same indicator."""
    return np.where(
        _same_code_mask(left["indicator_code"], right["indicator_code"]),
        -np.inf,
        cosine_similarities(left, right),
    )
