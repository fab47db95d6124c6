"""Exact medians per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from nightledger.operators.sequences import KeyedWindow, apply_keyed_window


def compute_lower_medians(
    df: DataFrame, key: str, value_col: str, weight_col: str
) -> DataFrame:
    """Compute the exact weighted median per key, taking the lower of two middle values.

    ``weight_col`` holds each row's frequency. Unlike the built-in ``median``, this never holds
    all values of a key in memory.
    """

    def compute_median(values_df: DataFrame, window: KeyedWindow) -> DataFrame:
        with_total_df = window.overall(values_df, {"_all": F.sum(weight_col)})
        cumulative_df = window.running(with_total_df, {weight_col: F.sum})
        upper_half_df = cumulative_df.filter(2 * col(weight_col) >= col("_all"))
        return upper_half_df.groupBy(key).agg(F.min(value_col).alias(value_col))

    return apply_keyed_window(
        df.select(key, value_col, weight_col), key, [value_col], compute_median
    )
