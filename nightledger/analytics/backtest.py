"""Backtest alert volumes of the two time-windowed rules with different window sizes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, explode, lit

from nightledger.functions.times import MICROSECOND, to_microseconds
from nightledger.operators.rows import union_all
from nightledger.rules.cities import with_gap_to_other_city
from nightledger.rules.enrichment import get_enriched_transactions
from nightledger.rules.enumeration import flag_enumeration
from nightledger.runtime import frees_scratch, materialize, run_concurrently
from nightledger.schemas import AMOUNT_ENUMERATION, DIFFERENT_CITIES
from nightledger.sources.tables import open_tables

WINDOW_MINUTES = (5, 10, 20, 30, 60, 120)
_MINUTE = timedelta(minutes=1)


def backtest_windows(transactions: DataFrame, minutes: Sequence[int]) -> DataFrame:
    """Count alerts and distinct cards per rule and window size.

    ``transactions`` must be enriched with city and client. Each rule runs once and records the
    duration of each match. Window sizes are only compared with that duration, so testing
    additional sizes is cheap.
    """
    spark = transactions.sparkSession
    city_changes, decline_chains = run_concurrently(
        spark,
        lambda: with_gap_to_other_city(transactions),
        lambda: flag_enumeration(transactions, within=max(minutes) * _MINUTE),
    )
    candidates = union_all(
        [
            city_changes.withColumn("event_type", lit(DIFFERENT_CITIES)),
            decline_chains.withColumn(
                "gap", to_microseconds("trans_date") - to_microseconds("chain_start")
            ),
        ]
    )
    window_minutes = explode(lit(sorted(set(minutes)))).alias("window_minutes")
    alerts = candidates.select("event_type", "card_num", "gap", window_minutes).filter(
        col("gap") <= col("window_minutes").cast("bigint") * (_MINUTE // MICROSECOND)
    )
    event_type = explode(lit([DIFFERENT_CITIES, AMOUNT_ENUMERATION])).alias(
        "event_type"
    )
    rule_window_grid = (
        spark.range(1).select(event_type).select("event_type", window_minutes)
    )
    return (
        union_all([alerts, rule_window_grid])
        .groupBy("event_type", "window_minutes")
        .agg(
            count("card_num").alias("alerts"), count_distinct("card_num").alias("cards")
        )
    )


@frees_scratch
def rule_window_backtest(
    spark: SparkSession, data_dir: str, minutes: Sequence[int] = WINDOW_MINUTES
) -> DataFrame:
    """Backtest the city and enumeration rules over the full history for each window size."""
    fact_cols = ("card_num", "terminal", "amnt", "oper_result")
    transactions = get_enriched_transactions(
        open_tables(spark, data_dir), fact_cols, ("city", "client_id")
    )
    return backtest_windows(materialize(transactions, "rule-inputs"), minutes)
