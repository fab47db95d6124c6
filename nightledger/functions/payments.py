"""Predicates and aggregations for card transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from nightledger.functions.times import cast_to_date
from nightledger.schemas import AMOUNT_TOTAL_TYPE, REJECT, SUCCESS


def is_successful() -> Column:
    return col("oper_result") == SUCCESS


def is_rejected() -> Column:
    return col("oper_result") == REJECT


def trans_day() -> Column:
    return cast_to_date("trans_date").alias("trans_day")


def coalesce_unknown(column: str) -> Column:
    """Replace nulls with ``unknown``, preserving the column name."""
    return coalesce(column, lit("unknown")).alias(column)


def cast_report_total(amount: Column) -> Column:
    """Cast a total to the type used in reports, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(AMOUNT_TOTAL_TYPE)


def total_amount(condition: Column | None = None) -> Column:
    """Return the exact sum of transaction amounts, optionally filtered by ``condition``."""
    return cast_report_total(
        F.sum("amnt" if condition is None else when(condition, col("amnt")))
    )


def deduplicate_transactions(
    transactions: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return one row per transaction, with ``trans_id`` and the given columns.

    Rows with the same ID are exact duplicates, so ``distinct`` is sufficient. Its partial
    aggregation collapses any number of duplicates before the shuffle.
    """
    return transactions.select("trans_id", *columns).distinct()
