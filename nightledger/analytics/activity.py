"""Baseline transaction activity metrics that give context to fraud alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lit,
    when,
    zeroifnull,
)

from nightledger.functions.payments import (
    cast_report_total,
    deduplicate_transactions,
    coalesce_unknown,
    is_rejected,
    is_successful,
    total_amount,
    trans_day,
)
from nightledger.functions.times import SECOND, MICROSECOND, to_microseconds
from nightledger.operators.sequences import KeyedWindow, compute_per_timestamp
from nightledger.rules.cities import CITY_WINDOW
from nightledger.operators.skew import HotKeys
from nightledger.rules.enrichment import get_enriched_transactions
from nightledger.rules.enumeration import ENUMERATION_WINDOW
from nightledger.sources.tables import open_tables


def compute_card_velocity(transactions: DataFrame) -> DataFrame:
    """Compute trailing 20- and 60-minute card activity, up to and including each transaction."""
    short_us = ENUMERATION_WINDOW // MICROSECOND
    long_us = CITY_WINDOW // MICROSECOND
    row_metrics = {
        "count_20m": lit(1),
        "count_60m": lit(1),
        "rejects_20m": when(is_rejected(), 1).otherwise(0),
        "amount_60m": zeroifnull(when(is_successful(), col("amnt"))),
    }
    window_sizes = {
        "count_20m": short_us,
        "count_60m": long_us,
        "rejects_20m": short_us,
        "amount_60m": long_us,
    }

    def compute_gap(window: WindowSpec) -> dict[str, Column]:
        return {"pause": col("moment") - lag("moment").over(window)}

    def add_window_metrics(df: DataFrame, keyed_window: KeyedWindow) -> DataFrame:
        with_gaps = keyed_window.neighbours(df, compute_gap, back=1, ties=["first_id"])
        return keyed_window.trailing_sums(with_gaps, window_sizes)

    card_transactions = transactions.filter(col("card_num").isNotNull())
    with_metrics = card_transactions.withColumns(
        {"moment": to_microseconds("trans_date"), **row_metrics}
    )
    deduplicated = deduplicate_transactions(
        with_metrics, "card_num", "moment", *row_metrics
    )
    velocity = compute_per_timestamp(
        deduplicated.withColumn("first_id", col("trans_id")),
        "card_num",
        "moment",
        add_window_metrics,
        pooled={"first_id": F.min, **dict.fromkeys(row_metrics, F.sum)},
        hot=HotKeys.find(card_transactions, "card_num"),
    )
    # When timestamps tie, the smallest trans_id gets the gap and the others get zero.
    gap_us = when(col("trans_id") == col("first_id"), col("pause")).otherwise(0)
    return velocity.select(
        "trans_id",
        "card_num",
        "count_20m",
        "count_60m",
        "rejects_20m",
        cast_report_total(col("amount_60m")).alias("amount_60m"),
        call_function("div", gap_us, lit(SECOND // MICROSECOND)).alias(
            "seconds_since_previous"
        ),
    )


def aggregate_turnover_by_city(transactions: DataFrame) -> DataFrame:
    """Aggregate volume, declines and turnover by day, city and terminal type."""
    terminal_cols = coalesce_unknown("city").alias("terminal_city"), coalesce_unknown(
        "terminal_type"
    )
    return transactions.groupBy(trans_day(), *terminal_cols).agg(
        count("*").alias("transactions"),
        count_if(is_rejected()).alias("rejects"),
        count_distinct("card_num").alias("cards"),
        total_amount(is_successful()).alias("success_amount"),
    )


def card_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return card velocity per transaction over the enumeration and city rule windows."""
    return compute_card_velocity(open_tables(spark, data_dir)["card_transactions"])


def daily_city_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals by city and terminal type, counting each transaction exactly once."""
    fact_cols = ("terminal", "card_num", "amnt", "oper_result")
    return aggregate_turnover_by_city(
        get_enriched_transactions(
            open_tables(spark, data_dir), fact_cols, ("city", "terminal_type")
        )
    )
