"""Reproducible, exact-size sampling.

Each row gets a random score from a seeded hash of its ``row_id`` and the lowest scores are selected, so a sample
depends on the seed and the rows but not on their partitioning. Rows whose score is far too high to be selected are
filtered out during the scan, leaving roughly the sample size to sort (Meng, "Scalable Simple Random Sampling
and Stratified Sampling", ICML 2013). If too few rows remain, sampling is retried with a wider margin.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    sqrt,
    substring,
    xxhash64,
)

from statpanel.functions.columns import all_not_null
from statpanel.functions.formats import round_half_even
from statpanel.model import ROW_ID
from statpanel.plans.joins import lookup
from statpanel.plans.numbering import with_group_row_number, top
from statpanel.plans.staging import checkpoint, checkpoint_with_stats

STRATA = ("section", "object_level")
DEFAULT_SIZE = 1000
DEFAULT_SEED = 42

# Maximum number of characters per long text column in a preview.
PREVIEW_WIDTHS = {"indicator_name": 60, "comment": 40}

# Oversampling margin of the first attempt, in standard deviations. At six, the chance of a retry is one in a billion.
MARGIN = 6.0


def quotas(
    observations: DataFrame, size: int = DEFAULT_SIZE, strata: Sequence[str] = STRATA
) -> DataFrame:
    """Allocate a proportional sample quota to each stratum, clamped between one and its row count.

    Rows with a null stratum count towards the total but get no quota. The quotas may not sum to ``size``.
    """
    _require_positive(size)
    rows = col("stratum_rows")
    counts = checkpoint(
        observations.groupBy(*strata).agg(count("*").alias("stratum_rows"))
    )
    proportional = round_half_even(
        rows.cast("double") * size / counts.select(F.sum(rows)).scalar()
    ).cast("long")
    return counts.filter(all_not_null(strata)).withColumn(
        "quota", least(greatest(proportional, lit(1)), rows)
    )


def draw_stratified_sample(
    observations: DataFrame,
    size: int = DEFAULT_SIZE,
    seed: int = DEFAULT_SEED,
    strata: Sequence[str] = STRATA,
) -> DataFrame:
    """Sample each stratum's exact quota, uniformly and without replacement, into a single DataFrame."""
    stratum_quotas = checkpoint_with_stats(quotas(observations, size, strata))
    required_rows = stratum_quotas.frame.agg(F.sum("quota")).first()[0] or 0
    with_quotas = lookup(observations, stratum_quotas, strata)
    score = _random_score(seed, "draw")

    def sample_with_margin(margin: float) -> DataFrame:
        candidates = with_quotas.filter(
            score < _sampling_probability(col("quota"), col("stratum_rows"), margin)
        )
        ranked = with_group_row_number(
            candidates, strata, [score, ROW_ID], group_rows=size, name="_place"
        )
        return ranked.filter(col("_place") <= col("quota")).drop(
            "_place", "quota", "stratum_rows"
        )

    return _sample_with_retries(sample_with_margin, required_rows)


def stratified_sample(
    observations: DataFrame,
    size: int = DEFAULT_SIZE,
    seed: int = DEFAULT_SEED,
    strata: Sequence[str] = STRATA,
) -> DataFrame:
    """Return a stratified sample in random order, numbered by ``position`` and limited to ``size`` rows.

    Excess rows are dropped uniformly at random, so a small stratum can end up empty.
    """
    return top(
        draw_stratified_sample(observations, size, seed, strata),
        [_random_score(seed, "shuffle"), ROW_ID],
        size,
    )


def uniform_sample(
    observations: DataFrame, size: int = DEFAULT_SIZE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``size`` rows, or all if there are fewer, in random order and numbered by ``position``."""
    _require_positive(size)
    total_rows = observations.count()
    score = _random_score(seed, "shuffle")

    def sample_with_margin(margin: float) -> DataFrame:
        # Repartition the few remaining rows to avoid writing one small file per input split.
        return observations.filter(
            score < _sampling_probability(lit(size), lit(max(total_rows, 1)), margin)
        ).repartition(ROW_ID)

    return top(
        _sample_with_retries(sample_with_margin, min(size, total_rows)),
        [score, ROW_ID],
        size,
    )


def preview(sample: DataFrame, widths: Mapping[str, int] = PREVIEW_WIDTHS) -> DataFrame:
    """Truncate long text columns so the sample is small enough to view in a browser."""
    return sample.withColumns(
        {name: substring(name, 1, width) for name, width in widths.items()}
    )


def _random_score(seed: int, salt: str) -> Column:
    """Return a deterministic pseudorandom score in [0, 1) per row. Different salts give independent scores."""
    row_hash = xxhash64(lit(f"{salt}:{seed}"), col(ROW_ID).cast("long"))
    return shiftrightunsigned(row_hash, 11) / float(2**53)


def _sampling_probability(quota: Column, rows: Column, margin: float) -> Column:
    return (quota + margin * sqrt(quota) + margin**2) / rows


def _sample_with_retries(
    sample_fn: Callable[[float], DataFrame], required_rows: int
) -> DataFrame:
    for margin in (MARGIN, 8 * MARGIN, float("inf")):
        sampled = checkpoint_with_stats(sample_fn(margin))
        if sampled.rows >= required_rows:
            return sampled.frame
    raise RuntimeError("The table lost rows while it was being sampled")


def _require_positive(size: int) -> None:
    if size < 1:
        raise ValueError(f"A sample needs at least one row, not {size}")
