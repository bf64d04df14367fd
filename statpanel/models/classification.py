"""Predict an indicator's section from its name.

Sections are scored by word lift: how much more often a word occurs in a section's names than in all names. This is a
naive Bayes model smoothed with the overall word frequencies. The model is a table of word-section weights, built and
applied with aggregations and joins, so neither the vocabulary nor the catalogue has to fit on one machine.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, log1p

from statpanel.functions.columns import all_not_null
from statpanel.functions.text import normalise_name, distinct_words
from statpanel.operators.dimensions import get_first_descriptions, most_frequent
from statpanel.plans.joins import lookup
from statpanel.plans.sizing import estimate_partition_count
from statpanel.plans.staging import checkpoint, checkpoint_with_stats

# Pseudocount added to each section's name count, so very small sections do not get inflated word weights.
_EXTRA_NAMES = 2


@dataclass(frozen=True)
class SectionModel:
    """A ``weight`` per word and section across ``n_sections``, and a fallback section for names with no known words."""

    weights: DataFrame
    commonest_section: str | None
    n_sections: int

    @classmethod
    def fit(cls, examples: DataFrame) -> "SectionModel":
        """Learn from rows with an ``indicator_name`` and a ``section``."""
        examples = examples.filter(all_not_null(["indicator_name", "section"]))
        section_counts = checkpoint_with_stats(
            examples.groupBy("section").agg(count("*").alias("in_section"))
        )
        total, most_common_section = section_counts.frame.agg(
            F.sum("in_section"), most_frequent(col("section"), col("in_section"))
        ).first()
        word_counts = checkpoint(
            examples.select("section", _explode_name_words())
            .groupBy("word", "section")
            .count()
        )
        overall_frequencies = word_counts.groupBy("word").agg(
            (F.sum("count") / (total or 1)).alias("overall_share")
        )
        lift = col("count") / (col("in_section") + _EXTRA_NAMES) / col("overall_share")
        # Decimal sums are order-independent, which makes predictions reproducible.
        weight = log1p(lift).cast("decimal(8,6)").alias("weight")
        word_stats = lookup(
            lookup(word_counts, overall_frequencies, ["word"]),
            section_counts,
            ["section"],
        )
        return cls(
            word_stats.select("word", "section", weight),
            most_common_section,
            section_counts.rows,
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_section``, which depends on ``indicator_name`` alone."""
        names = checkpoint_with_stats(df.select("indicator_name").distinct())
        # Names are small but can fan out to every section, so size partitions by row count rather than input bytes.
        num_partitions = estimate_partition_count(
            df.sparkSession, names.rows * self.n_sections
        )
        name_words = names.frame.repartition(num_partitions, "indicator_name").select(
            "indicator_name", _explode_name_words()
        )
        best_sections = (
            lookup(name_words, self.weights, ["word"])
            .repartition(num_partitions, "indicator_name")
            .groupBy("indicator_name", "section")
            .agg(F.sum("weight").alias("score"))
            .groupBy("indicator_name")
            .agg(most_frequent(col("section"), col("score")).alias("predicted_section"))
        )
        prediction = coalesce("predicted_section", lit(self.commonest_section))
        return lookup(df, best_sections, ["indicator_name"], "left").withColumn(
            "predicted_section", prediction
        )


def suggest_sections(observations: DataFrame, held_out: Column) -> DataFrame:
    """Return each named indicator's actual and predicted section, excluding ``held_out`` indicators from training."""
    descriptions = get_first_descriptions(observations).filter(
        all_not_null(["indicator_code", "indicator_name"])
    )
    indicators = checkpoint(descriptions.withColumn("held_out", held_out))
    model = SectionModel.fit(indicators.filter(~col("held_out")))
    return model.predict(indicators).select(
        "indicator_code", "section", "held_out", "predicted_section"
    )


def _explode_name_words() -> Column:
    return explode(distinct_words(normalise_name("indicator_name"))).alias("word")
