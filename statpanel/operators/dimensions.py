"""Build the indicator, territory and section dimension tables from the observations."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_distinct,
    count_if,
    desc,
    lit,
    min_by,
    struct,
    when,
)

from statpanel.functions.formats import round_half_even
from statpanel.functions.units import is_known_unit
from statpanel.model import OK, ROW_ID
from statpanel.plans.joins import union_all
from statpanel.plans.numbering import with_row_number, top

TERRITORY_COLUMNS = ("object_name", "object_level", "object_oktmo", "object_okato")


def most_frequent(text: Column, count: Column) -> Column:
    """Return an aggregate for the non-null ``text`` with the highest ``count``, taking the smallest on a tie."""
    return min_by(text, when(text.isNotNull(), struct(-count, text)))


def get_first_descriptions(observations: DataFrame) -> DataFrame:
    """Return the name and section from the first row of each indicator code."""
    variants = observations.groupBy("indicator_code", "indicator_name", "section")
    first_rows = variants.agg(F.min(ROW_ID).alias(ROW_ID))
    return first_rows.groupBy("indicator_code").agg(*_first_description_aggs())


def catalogue(observations: DataFrame) -> DataFrame:
    """Return one row per indicator code, with its first name and section and its most frequent known unit.

    Distinct descriptions are counted first. This hash aggregate reduces the table to roughly the size of
    the catalogue before any strings need to be sorted.
    """
    code = col("indicator_code")
    unit = col("indicator_unit")
    known_unit = when(code.isNotNull() & is_known_unit(unit), unit).alias("unit")
    variants = observations.groupBy(code, "indicator_name", "section", known_unit).agg(
        F.min(ROW_ID).alias(ROW_ID), F.count("*").alias("uses")
    )
    unit_counts = variants.groupBy(code, "unit").agg(
        *_first_description_aggs(),
        F.min(ROW_ID).alias(ROW_ID),
        F.sum("uses").alias("uses")
    )
    primary_unit = most_frequent(col("unit"), col("uses")).alias("primary_unit")
    return unit_counts.groupBy(code).agg(*_first_description_aggs(), primary_unit)


def territories(observations: DataFrame) -> DataFrame:
    """Return the distinct combinations of territory name, level and codes. No name or code is a unique key alone."""
    return observations.select(*TERRITORY_COLUMNS).distinct()


def compute_section_coverage(labelled: DataFrame) -> DataFrame:
    """Compute the row and indicator counts, year range and unrounded ``ok_share`` of each section.

    ``row_count`` counts the rows that have an indicator code, while the share is computed over all rows.
    """
    return (
        labelled.filter(col("section").isNotNull())
        .groupBy("section")
        .agg(
            F.count("indicator_code").alias("row_count"),
            count_distinct("indicator_code").alias("indicator_count"),
            F.min("year").alias("year_min"),
            F.max("year").alias("year_max"),
            (count_if(col("value_status") == OK) / F.count("*")).alias("ok_share"),
        )
    )


def sections(labelled: DataFrame) -> DataFrame:
    """Build the published section table: coverage with ``ok_share`` rounded to four decimals as ``pct_ok``."""
    coverage = compute_section_coverage(labelled)
    return coverage.withColumn("pct_ok", round_half_even(col("ok_share"), 4)).drop(
        "ok_share"
    )


@dataclass(frozen=True)
class Dimension:
    """The builder and output sort order of a dimension table derived from labelled observations."""

    build: Callable[[DataFrame], DataFrame]
    ascending: tuple[str, ...]
    largest_first: str | None = None

    def order(self) -> list[Column]:
        """Return the output sort expressions, which define a total order with nulls last."""
        descending = [desc(self.largest_first)] if self.largest_first else []
        return [*descending, *map(asc_nulls_last, self.ascending)]


DIMENSIONS = {
    "catalogue": Dimension(catalogue, ("indicator_code",)),
    "objects": Dimension(
        territories, ("object_level", "object_name", "object_oktmo", "object_okato")
    ),
    "sections": Dimension(sections, ("section",), largest_first="row_count"),
}


def preview_dimensions(tables: Mapping[str, DataFrame], limit: int = 10) -> DataFrame:
    """Return the first ``limit`` indicators and territories and all sections, each in its output sort order."""
    indicators = top(tables["catalogue"], DIMENSIONS["catalogue"].order(), limit)
    objects = top(tables["objects"], DIMENSIONS["objects"].order(), limit)
    all_sections = with_row_number(tables["sections"], DIMENSIONS["sections"].order())

    def select_preview(
        name: str, df: DataFrame, entry_col: str, extra_col: Column
    ) -> DataFrame:
        return df.select(
            lit(name).alias("dimension"),
            "position",
            col(entry_col).alias("entry"),
            extra_col,
        )

    return union_all(
        [
            select_preview(
                "catalogue",
                indicators,
                "indicator_code",
                col("indicator_name").alias("detail"),
            ),
            select_preview(
                "objects", objects, "object_name", col("object_level").alias("detail")
            ),
            select_preview("sections", all_sections, "section", col("row_count")),
        ]
    )


def count_territories_per_level(territories_df: DataFrame) -> DataFrame:
    """Count the rows and distinct names at each level of the territory table."""
    return (
        territories_df.filter(col("object_level").isNotNull())
        .groupBy("object_level")
        .agg(
            F.count("*").alias("object_count"),
            count_distinct("object_name").alias("name_count"),
        )
    )


def summarise_catalogue(indicators: DataFrame) -> DataFrame:
    """Return a single row with the catalogue's indicator count and distinct section count."""
    return indicators.agg(
        F.count("*").alias("indicator_count"),
        count_distinct("section").alias("section_count"),
    )


def _first_description_aggs() -> list[Column]:
    return [min_by(name, ROW_ID).alias(name) for name in ("indicator_name", "section")]
