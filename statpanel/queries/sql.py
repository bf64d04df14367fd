"""Pieces shared by the DuckDB statements that stand beside the queries."""

STATUS = """CASE WHEN indicator_value = -99999999 THEN 'no_data'
                 WHEN indicator_value = -77777777 THEN 'hidden'
                 WHEN indicator_value IS NOT NULL THEN 'ok' END"""
VALID = "coalesce(indicator_value NOT IN (-99999999, -77777777), false)"
USABLE = f"({VALID} AND isfinite(indicator_value))"
KNOWN_UNIT = "indicator_unit NOT IN ('ND', 'CD')"

NATURAL_KEY = "indicator_code, subsection, object_oktmo, year"
OBSERVATION_KEY = "indicator_code, subsection, object_name, object_oktmo, year"
SERIES_KEY = "indicator_code, subsection, object_name"
CELL_KEY = f"{SERIES_KEY}, year"
HAS_CELL_KEY = " AND ".join(f"{name} IS NOT NULL" for name in CELL_KEY.split(", "))

IS_REGION = "object_level = 'Регион'"
IS_DISTRICT = "object_level = 'Федеральный округ'"
IS_PRODUCT = "contains(indicator_name, 'Валовой региональный продукт')"
IS_POPULATION = "contains(indicator_name, 'Численность населения')"
IS_WAGE = "(contains(indicator_name, 'Среднемесячная') AND contains(indicator_name, 'заработная плата'))"
IS_WAGE_IN_ORDER = "regexp_matches(indicator_name, 'Среднемесячная.*заработная плата')"

VALID_ROWS = f"""(
    SELECT * REPLACE (CASE WHEN NOT isnan(indicator_value) THEN indicator_value END AS indicator_value)
    FROM raw_observations WHERE {VALID})"""


def labelled_subquery(table: str = "raw_observations") -> str:
    """A subquery for a table with ``value_status`` added."""
    return f"(SELECT *, {STATUS} AS value_status FROM {table})"


def cells_subquery(table: str = "raw_observations", where: str = "true") -> str:
    """A subquery for the cells among the rows of a table that meet a condition."""
    return f"""(
    SELECT * FROM {table} WHERE {USABLE} AND {HAS_CELL_KEY} AND {where}
    QUALIFY row_number() OVER (PARTITION BY {CELL_KEY} ORDER BY row_id) = 1)"""


def normalised_name_expr(name: str) -> str:
    """An expression for a normalised name."""
    return rf"trim(regexp_replace(replace(lower({name}), 'ё', 'е'), '[^\p{{L}}\p{{Nd}}]+', ' ', 'g'))"
