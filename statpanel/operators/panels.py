"""Extract balanced region-by-year panels from the cells."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from statpanel.model import CELL_KEY, CROSS_SECTION_KEY, PANEL_KEY, SERIES_KEY
from statpanel.operators.series import with_run_id


def build_largest_balanced_panels(
    regional_cells: DataFrame, min_years: int = 2, min_regions: int = 2
) -> DataFrame:
    """Return the cells of the largest balanced panel over consecutive years for each indicator and breakdown.

    ``year_from``, ``year_to`` and ``region_count`` describe the panel. Ties are broken by latest end year, then by
    longest year range. Groups with no panel meeting ``min_years`` and ``min_regions`` produce no rows.

    The largest panel always starts at the beginning of some region's run of consecutive years, so each cell yields
    one candidate: from its run start to its own year, with every region whose run through that year started no later.
    This avoids enumerating year ranges. All windows share one shuffle on the panel key, or need none if the input is
    already partitioned by it.
    """
    run_window = Window.partitionBy(*SERIES_KEY, "run")
    panel_window = Window.partitionBy(*PANEL_KEY)
    year = col("year")
    region_count = col("regions")
    year_count = year.cast("long") - col("run_start") + 1
    candidate = struct(
        year_count * region_count,
        year.alias("year_to"),
        year_count,
        col("run_start").alias("year_from"),
        region_count.alias("region_count"),
    )
    return (
        with_run_id(regional_cells, within=PANEL_KEY)
        .withColumns(
            {
                "run_start": F.min(year).over(run_window),
                "run_end": F.max(year).over(run_window),
            }
        )
        .withColumn(
            "regions",
            count("*").over(
                Window.partitionBy(*CROSS_SECTION_KEY).orderBy("run_start")
            ),
        )
        .withColumn(
            "block",
            F.max(
                when(
                    (year_count >= min_years) & (region_count >= min_regions), candidate
                )
            ).over(panel_window),
        )
        .filter(
            (col("run_start") <= col("block.year_from"))
            & (col("run_end") >= col("block.year_to"))
        )
        .filter(year.between(col("block.year_from"), col("block.year_to")))
        .select("*", "block.*")
        .select(
            *CELL_KEY,
            "indicator_value",
            "indicator_unit",
            "year_from",
            "year_to",
            "region_count"
        )
    )
