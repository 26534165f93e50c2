"""Systematic sampling: take every n-th record of each file for a quick pass over large inputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from postlens.operators.ordering import number_rows_per_group

LARGE_ANALYSIS_STEP = 10


def sample_every_nth(records: DataFrame, position_col: str, step: int) -> DataFrame:
    """Return the records at positions 0, step, 2 * step and so on."""
    if step < 1:
        raise ValueError("The sampling step must be at least 1.")
    return records if step == 1 else records.filter(col(position_col) % step == 0)


def sample_files(
    records: DataFrame, file_cols: Sequence[str], order_col: str, step: int
) -> DataFrame:
    """Sample every n-th record per file from a loaded table and add `record_no`. `order_col` may have gaps."""
    return sample_every_nth(
        number_rows_per_group(records, file_cols, [order_col], "record_no"),
        "record_no",
        step,
    )
