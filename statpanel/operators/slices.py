"""Filtering observations by indicator name, territory level and year."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from statpanel.functions.columns import all_of, any_of
from statpanel.functions.patterns import matches
from statpanel.model import DISTRICT, REGION


@dataclass(frozen=True)
class Slice:
    """A filter for rows at a ``level`` whose indicator name contains all ``terms`` and matches ``pattern``.

    Matching is case-sensitive. Indicators are matched by name only, so a slice can mix codes, breakdowns and
    units. Terms are pushed down to the Parquet scan, but the pattern is not.
    """

    level: str | None = None
    terms: tuple[str, ...] = ()
    pattern: str | None = None

    def condition(self) -> Column:
        """Return the filter predicate for this slice."""
        name = col("indicator_name")
        conditions = [] if self.level is None else [col("object_level") == self.level]
        conditions += [name.contains(term) for term in self.terms]
        if self.pattern is not None:
            conditions.append(matches(name, self.pattern))
        return all_of(conditions)

    def of(self, observations: DataFrame) -> DataFrame:
        """Return the observations that match this slice."""
        return observations.filter(self.condition())


# Indicator name terms for the standard analyses: gross regional product, population size and average monthly wage.
PRODUCT_TERMS = ("Валовой региональный продукт",)
POPULATION_TERMS = ("Численность населения",)
WAGE_TERMS = ("Среднемесячная", "заработная плата")

REGIONAL_PRODUCT = Slice(REGION, PRODUCT_TERMS)
REGIONAL_POPULATION = Slice(REGION, POPULATION_TERMS)
REGIONAL_WAGES = Slice(REGION, WAGE_TERMS)
DISTRICT_WAGES = Slice(DISTRICT, WAGE_TERMS)
DISTRICT_WAGES_IN_ORDER = Slice(
    DISTRICT, WAGE_TERMS, pattern="Среднемесячная.*заработная плата"
)
POPULATION = Slice(terms=POPULATION_TERMS)


def keep_latest_year(observations: DataFrame) -> DataFrame:
    """Filter to the latest year across the whole input. Territories with no row for that year are dropped."""
    return observations.filter(
        col("year") == observations.select(F.max("year")).scalar()
    )


def summarise_slices(observations: DataFrame, slices: Mapping[str, Slice]) -> DataFrame:
    """Compute ``row_count`` and ``latest_year`` for each named slice in a single scan, including empty slices."""
    summaries = [
        struct(
            lit(name).alias("slice"),
            count_if(data_slice.condition()).alias("row_count"),
            F.max(when(data_slice.condition(), col("year"))).alias("latest_year"),
        )
        for name, data_slice in slices.items()
    ]
    filtered = observations.filter(matches_any_slice(*slices.values()))
    return filtered.agg(array(*summaries).alias("sizes")).select(inline("sizes"))


def matches_any_slice(*slices: Slice) -> Column:
    """Return a predicate that is true for rows matching at least one of the slices."""
    return any_of(data_slice.condition() for data_slice in slices)
