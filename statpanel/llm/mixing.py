"""Mix corpus sources to target weights by upsampling and downsampling their documents.

Uses only built-in DataFrame functions. Sizes are partially aggregated before the shuffle and rates are joined back
with a size-aware join, so neither a skewed source nor a large number of small sources overloads a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    isnan,
    least,
    lit,
    regexp_count,
    try_divide,
    when,
)

from statpanel.llm.frames import (
    join_on_computed_keys,
    row_hash,
    temp_column_name,
    uniform_hash,
)
from statpanel.llm.words import WORD_PATTERN
from statpanel.plans.joins import lookup
from statpanel.plans.numbering import with_row_number
from statpanel.plans.staging import materialise_as_parquet


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null text."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def source_sizes(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Sum ``size`` (default: word count) per ``source`` as ``source_size``. Null sources form their own group."""
    total = coalesce(F.sum(word_count("text") if size is None else size), lit(0))
    return materialise_as_parquet(
        docs.groupBy("source").agg(total.alias("source_size"))
    )


def cyclic_weights(sizes: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    ranked = with_row_number(
        sizes.select("source"), [col("source").asc_nulls_last()], "rank"
    )
    weights = lit([float(weight) for weight in cycle])
    return ranked.select(
        "source", weights[(col("rank") - 1) % len(cycle)].alias("weight")
    )


def compute_sampling_rates(
    sizes: DataFrame, weights: DataFrame, budget: float = 1.0, max_rate: float = 3.0
) -> DataFrame:
    """Return each ``source`` with its ``source_size``, ``target`` size and sampling ``rate`` (target / source size).

    The total target is ``budget`` times the corpus size, allocated in proportion to the weights. Each target is capped
    at ``max_rate`` times its source size; the excess is redistributed to the other sources, or dropped once all are
    capped. Empty sources and sources without a positive weight get a target of 0. If a source has multiple weights,
    the largest is used.
    """
    if budget < 0 or max_rate < 0:
        raise ValueError("The budget and the highest rate cannot be negative")
    valid_weights = weights.filter((col("weight") > 0) & ~isnan("weight"))
    max_weights = valid_weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = materialise_as_parquet(
        lookup(sizes, max_weights, ["source"], "left", nulls_match=True).fillna(
            {"weight": 0.0}
        )
    )
    max_target = col("source_size") * float(max_rate)
    target = least(
        col("weight") * _size_per_weight(sources, max_target, budget), max_target
    )
    rate = least(
        coalesce(try_divide(target, "source_size"), lit(0.0)), lit(float(max_rate))
    )
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def sampling_key(docs: DataFrame) -> Column:
    """Return the key for deterministic sampling: ``doc_id``, or a hash of the row if the id is null."""
    return coalesce(col("doc_id").cast("long"), row_hash(docs))


def mix(
    docs: DataFrame, rates: DataFrame, seed: int = 0, key: Column | None = None
) -> DataFrame:
    """Resample rows at their source's sampling rate, preserving all columns.

    Each row is emitted ``floor(rate)`` times, plus once more with probability equal to the fractional part of the
    rate. Sampling uses a hash of ``seed`` and ``key`` (default: ``sampling_key``), so reruns are reproducible, rows
    with the same id get the same random value, and rows with a null id are sampled by their other values. Rows whose
    source has no rate are dropped, empty texts are sampled like any other, and empty input gives empty output.
    """
    rate_col = temp_column_name("rate")
    copy_col = temp_column_name("copy")
    sample_hash = uniform_hash(lit(seed), sampling_key(docs) if key is None else key)
    n_copies = floor(rate_col) + (sample_hash < col(rate_col) - floor(rate_col)).cast(
        "int"
    )
    docs_with_rate = join_on_computed_keys(
        docs,
        rates.select("source", col("rate").alias(rate_col)),
        {"source": col("source")},
    )
    return docs_with_rate.withColumn(
        copy_col, explode(array_repeat(lit(True), n_copies.cast("int")))
    ).drop(rate_col, copy_col)


def _size_per_weight(sources: DataFrame, max_target: Column, budget: float) -> float:
    """Find the size per unit weight that fills the budget by iteratively redistributing capped sources' excess."""
    size_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = (col("weight") > 0) & (max_target < col("weight") * size_per_weight)
        total_size, n_capped, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, max_target)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return size_per_weight
        size_per_weight = max(
            size_per_weight,
            (budget * total_size - (capped_size or 0)) / uncapped_weight,
        )
        prev_n_capped = n_capped
