"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage consumes the previous stage's output and preserves its schema, except the last, which adds two columns.
Each result is materialised as Parquet before the next stage starts, so executor loss never recomputes an earlier stage.
See each stage's operator for how it handles null, empty, duplicate or extra values.
"""

from pyspark.sql import DataFrame, SparkSession

from statpanel.llm import mixing
from statpanel.llm.decontamination import drop_contaminated
from statpanel.llm.near_duplicates import drop_near_duplicates
from statpanel.llm.queries import SHARD_TREE
from statpanel.llm.repetition import drop_repetitive
from statpanel.llm.sharding import assign_shards
from statpanel.plans.staging import materialise_as_parquet
from statpanel.queries.tables import table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are highly repetitive or have fewer than ten words, including null and empty texts."""
    return drop_repetitive(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate cluster (0.8 similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote or paraphrase a benchmark item from ``sf_dir``. Texts with no words are kept."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources, including null, to cyclic weights of 1, 2 and 3. Upsampled copies keep their id."""
    source_sizes = mixing.source_sizes(docs)
    return mixing.mix(
        docs,
        mixing.compute_sampling_rates(
            source_sizes, mixing.cyclic_weights(source_sizes)
        ),
    )


def place_on_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row to one of 24 shards and to a unique slot within that shard."""
    return assign_shards(docs, SHARD_TREE)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", place_on_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise_as_parquet(stage(spark, docs, sf_dir))
    return docs
