"""Two-way fixed effects model (region level times year factor), fitted per indicator and breakdown."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, try_divide
from pyspark.sql.types import DoubleType, StructField, StructType

from statpanel.model import CELL_KEY, PANEL_KEY


def estimate_expected_values(regional_cells: DataFrame) -> DataFrame:
    """Return each positive cell with its fitted ``expected_value`` and the actual-to-expected ``ratio``.

    Log values are fitted as a region effect plus a year effect by least squares. A panel has at most one
    cell per region and year, so each panel is solved exactly in a single task, without iterating.
    """
    positive_cells = regional_cells.filter(col("indicator_value") > 0).select(
        *CELL_KEY, "indicator_value"
    )
    schema = StructType(
        [*positive_cells.schema, StructField("expected_value", DoubleType())]
    )
    fitted = positive_cells.groupBy(*PANEL_KEY).applyInArrow(_fit_panel, schema)
    return fitted.withColumn("ratio", try_divide("indicator_value", "expected_value"))


def _fit_panel(panel: pa.Table) -> pa.Table:
    """Fit one panel by absorbing the effects of the larger dimension (usually regions) and solving for the other.

    The reduced system is singular, and loses further rank if the panel is disconnected, but all its solutions
    give the same fitted values.
    """
    dim_indices = (
        panel[name].combine_chunks().dictionary_encode().indices.to_numpy()
        for name in ("object_name", "year")
    )
    col_idx, row_idx = sorted(dim_indices, key=np.max)
    log_values = np.log(panel["indicator_value"].to_numpy())
    observed = np.zeros((row_idx.max() + 1, col_idx.max() + 1))
    observed[row_idx, col_idx] = 1.0
    cells_per_row = observed.sum(axis=1)
    weights = observed / cells_per_row[:, None]
    row_mean = np.bincount(row_idx, log_values) / cells_per_row

    normal_matrix = np.diag(observed.sum(axis=0)) - observed.T @ weights
    column_effect = np.linalg.lstsq(
        normal_matrix, np.bincount(col_idx, log_values - row_mean[row_idx]), rcond=1e-11
    )[0]
    row_effect = row_mean - weights @ column_effect
    return panel.append_column(
        "expected_value", pa.array(np.exp(row_effect[row_idx] + column_effect[col_idx]))
    )
