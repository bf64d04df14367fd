"""Predefined queries that run the corpus operators on a directory of tables, such as ``documents`` and ``benchmark``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    monotonically_increasing_id,
    octet_length,
)

from statpanel.llm import mixing
from statpanel.llm.cross_entropy import cross_entropy_difference
from statpanel.llm.decontamination import find_leaks
from statpanel.llm.licences import scan_licences, train_licence_model
from statpanel.llm.minhash import SimilarityConfig
from statpanel.llm.near_duplicates import near_duplicate_groups
from statpanel.llm.quality_model import score_quality, train_quality_model
from statpanel.llm.repetition import measure_repetition
from statpanel.llm.secret_scan import scan_secrets, train_secret_classifier
from statpanel.llm.sharding import Shard, ShardTree, write_shards
from statpanel.llm.url_filter import classify_captures
from statpanel.plans.joins import lookup
from statpanel.plans.staging import scratch_path, materialise_as_parquet
from statpanel.queries.tables import table

SHARD_TREE = ShardTree.even(regions=2, racks_per_region=3, shards_per_rack=4)
QUALITY_THRESHOLD = 0.3


def is_held_out() -> Column:
    """Return true for the 20% of documents whose labels are excluded from all training and reserved for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality with a factorisation machine trained on labelled documents."""
    docs = table(spark, data_dir, "documents")
    labels = (
        table(spark, data_dir, "labels")
        .filter(~is_held_out())
        .select("doc_id", col("quality").alias("label"))
    )
    scored = score_quality(
        docs, train_quality_model(docs, labels, metadata=["n_chars"])
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark item, if any, each document quotes or paraphrases."""
    return find_leaks(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 24 shards and return a manifest, including each row's shard if a 25th were added.

    The placement policy (``law``) is ``key``: shard assignment depends only on the id and the shard tree. A row's size
    is its UTF-8 text length in bytes plus eight bytes for the id.
    """
    sharded_docs = write_shards(
        table(spark, data_dir, "documents"), SHARD_TREE, scratch_path(spark, "shards")
    )
    expanded_tree = SHARD_TREE.grown(
        Shard(len(SHARD_TREE.shards), "region-0", "rack-0")
    )
    return sharded_docs.select(
        "doc_id",
        (coalesce(octet_length("text"), lit(0)).cast("long") + 8).alias("size"),
        crc32("text").alias("text_crc32"),
        lit("key").alias("law"),
        "shard",
        "slot",
        expanded_tree.shard_of("doc_id").alias("grown_shard"),
    )


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by cross-entropy difference, comparing documents labelled good with the overall corpus."""
    positive_labels = table(spark, data_dir, "labels").filter(
        ~is_held_out() & (col("quality") == 1)
    )
    return cross_entropy_difference(
        table(spark, data_dir, "documents"), positive_labels
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a similarity threshold of 0.85 on five-word shingles."""
    return near_duplicate_groups(
        table(spark, data_dir, "documents"), SimilarityConfig(threshold=0.85)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a mix with round-robin source weights of 1, 2 and 3.

    Every input row is reported separately, including duplicates and rows with a null id.
    """
    docs = table(spark, data_dir, "documents")
    row_id = monotonically_increasing_id().alias("row")
    key = mixing.sampling_key(docs).alias("key")
    doc_sizes = materialise_as_parquet(
        docs.select(
            row_id, key, "doc_id", "source", mixing.word_count("text").alias("size")
        )
    )
    source_sizes = mixing.source_sizes(doc_sizes, col("size"))
    rates = mixing.compute_sampling_rates(
        source_sizes, mixing.cyclic_weights(source_sizes)
    )
    sampled = mixing.mix(doc_sizes, rates, key=col("key")).withColumn(
        "taken", col("size")
    )
    contributions = sampled.unionByName(doc_sizes.withColumn("taken", lit(0)))
    word_totals = materialise_as_parquet(
        contributions.groupBy(*doc_sizes.columns).agg(F.sum("taken").alias("taken"))
    )
    return lookup(word_totals, rates, ["source"], nulls_match=True).select(
        "doc_id", "size", "source_size", "target", "taken"
    )


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every paragraph that states a licence, along with the licence family."""
    docs = table(spark, data_dir, "documents")
    return scan_licences(docs, train_licence_model(docs))


def repetition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's repetition metrics and whether it passes the quality rules."""
    return measure_repetition(table(spark, data_dir, "documents"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate credentials in the documents using a forest classifier trained on the ``labelled_findings`` table.

    The ``source`` column is used as the document path.
    """
    docs = table(spark, data_dir, "documents")
    return scan_secrets(
        docs,
        train_secret_classifier(table(spark, data_dir, "labelled_findings"), docs),
        path="source",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each row of ``captures`` was blocked at fetch time by the dated entries in ``url_list``."""
    return classify_captures(
        table(spark, data_dir, "captures"), table(spark, data_dir, "url_list")
    )
