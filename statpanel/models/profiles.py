"""Regional profiles: vectors of regional z-scores for one indicator and breakdown in its latest year."""

import operator
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_max,
    array_min,
    array_repeat,
    col,
    collect_list,
    greatest,
    lit,
    sort_array,
    sqrt,
    struct,
    zip_with,
)

from statpanel.model import PANEL_KEY, REGION
from statpanel.operators.dedup import get_latest_cells
from statpanel.operators.slices import Slice

# Number of profiles or regions converted to a dense matrix at a time, which bounds task memory.
_BLOCK_SIZE = 1024

Profiles = pa.Table | pa.RecordBatch


def build_regional_profiles(
    observations: DataFrame, min_distinct_values: int = 10
) -> DataFrame:
    """Return one row per indicator and breakdown, with its ``regions`` and their standardised ``scores``.

    The scores have mean 0 and standard deviation 1, and a region missing from a profile counts as 0.
    Cross-sections with too few distinct values have no meaningful pattern and are dropped.
    """
    # Adding zero normalises -0.0 to 0.0, which array_distinct would otherwise count as separate values.
    point = struct("object_name", (col("indicator_value") + 0.0).alias("value"))
    profiles = (
        get_latest_cells(Slice(REGION).of(observations))
        .groupBy(*PANEL_KEY)
        .agg(sort_array(collect_list(point)).alias("points"))
        .select(
            *PANEL_KEY,
            col("points.object_name").alias("regions"),
            col("points.value").alias("scores")
        )
        .filter(F.size(array_distinct("scores")) >= min_distinct_values)
    )
    # Scale by the maximum absolute value first to keep the squares from overflowing.
    scaled = _adjust_scores(
        profiles, operator.truediv, greatest(array_max("scores"), -array_min("scores"))
    )
    centred = _adjust_scores(
        scaled, operator.sub, _mean_over_scores(lambda score: score)
    )
    return _adjust_scores(
        centred, operator.truediv, sqrt(_mean_over_scores(lambda score: score * score))
    )


def iter_blocks(
    batches: Iterable[Profiles], size: int = _BLOCK_SIZE
) -> Iterator[Profiles]:
    """Split the batches into blocks of at most ``size`` rows, small enough to convert to dense matrices."""
    for batch in batches:
        yield from (batch.slice(start, size) for start in range(0, len(batch), size))


def to_dense_matrix(profiles: Profiles, regions: pa.Array) -> np.ndarray:
    """Return a score matrix with one row per profile and one column for each of ``regions``, ignoring other regions."""
    row_idx = np.repeat(np.arange(len(profiles)), _region_counts(profiles))
    matrix = np.zeros((len(profiles), len(regions) + 1))
    matrix[row_idx, lookup_indices(regions, pc.list_flatten(profiles["regions"]))] = (
        pc.list_flatten(profiles["scores"])
    )
    return matrix[:, :-1]


def cosine_similarities(left: Profiles, right: Profiles) -> np.ndarray:
    """Return the pairwise cosine similarities between ``left`` (rows) and ``right`` (columns)."""
    left_regions = pc.unique(pc.list_flatten(left["regions"]))
    shared_regions = left_regions.filter(
        pc.is_in(left_regions, value_set=pc.unique(pc.list_flatten(right["regions"])))
    )
    dot_products = np.zeros((len(left), len(right)))
    for region_block in iter_blocks([shared_regions]):
        dot_products += (
            to_dense_matrix(left, region_block) @ to_dense_matrix(right, region_block).T
        )
    return (
        dot_products
        / np.sqrt(_region_counts(left))[:, None]
        / np.sqrt(_region_counts(right))
    )


def lookup_indices(
    value_set: pa.Array, values: pa.Array | pa.ChunkedArray
) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is not found."""
    return pc.index_in(values, value_set=value_set).fill_null(-1).to_numpy()


def _region_counts(profiles: Profiles) -> np.ndarray:
    return pc.list_value_length(profiles["regions"]).to_numpy()


def _mean_over_scores(map_fn: Callable[[Column], Column]) -> Column:
    return aggregate(
        "scores", lit(0.0), lambda acc, score: acc + map_fn(score)
    ) / F.size("scores")


def _adjust_scores(
    profiles: DataFrame, op: Callable[[Column, Column], Column], scalar: Column
) -> DataFrame:
    """Apply ``op`` to each score and a per-profile ``scalar``. ``transform`` would recompute the scalar per score."""
    return profiles.withColumn(
        "scores", zip_with("scores", array_repeat(scalar, F.size("scores")), op)
    )
