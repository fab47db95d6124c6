"""Fraud rule for a card used in two different cities within an hour.

The rule avoids a self-join. With a card's transactions ordered by time, the nearest one in
another city immediately precedes the latest city change, which can be tracked in a single pass.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, lit, when

from nightledger.functions.payments import deduplicate_transactions
from nightledger.functions.times import MICROSECOND, interval, to_microseconds
from nightledger.operators.sequences import KeyedWindow, compute_per_timestamp
from nightledger.operators.skew import HotKeys
from nightledger.rules.alerts import as_alerts
from nightledger.rules.enrichment import SUSPECT_COLUMNS, Enrichment
from nightledger.schemas import DIFFERENT_CITIES
from nightledger.sources.tables import open_tables

CITY_WINDOW = timedelta(minutes=60)


def filter_with_card_and_city(df: DataFrame) -> DataFrame:
    """Keep transactions with a non-null card and city, since only those can form a pair."""
    return df.filter(col("card_num").isNotNull() & col("city").isNotNull())


def is_pair_candidate(card_window: WindowSpec, hot: HotKeys) -> Column:
    """Return whether a transaction could be part of a two-city pair.

    It must be within an hour of another transaction, on a card that changes city within an hour
    at least once. The window may cover only some of a ``hot`` card's transactions, so all of them
    are treated as candidates.
    """
    trans_time = col("trans_date")
    max_gap = interval(CITY_WINDOW)
    is_near_previous = trans_time - lag(trans_time).over(card_window) <= max_gap
    is_near_next = lead(trans_time).over(card_window) - trans_time <= max_gap
    is_rapid_city_change = is_near_previous & ~lag("city").over(card_window).eqNullSafe(
        col("city")
    )
    unbounded_window = card_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return hot.contains("card_num") | (
        F.max(is_rapid_city_change).over(unbounded_window)
        & (is_near_previous | is_near_next)
    )


def get_card_transactions(enrichment: Enrichment, *columns: str) -> DataFrame:
    """Return deduplicated transactions that have a card and a city."""
    deduplicated_df = deduplicate_transactions(
        enrichment.transactions, "trans_date", "card_num", "terminal", *columns
    )
    return filter_with_card_and_city(enrichment.attach(deduplicated_df, "city"))


def with_gap_to_other_city(
    transactions_df: DataFrame, *, look_back: bool = False, hot: HotKeys | None = None
) -> DataFrame:
    """Add ``gap``, the microseconds until the card's next transaction in another city, if any.

    With ``look_back``, it is the time since the previous such transaction. Transactions with the
    same timestamp count in both directions. ``hot`` holds the hot card keys, if already known.
    """
    sort_time = (
        to_microseconds("trans_date") if look_back else -to_microseconds("trans_date")
    )

    def add_other_city_time(df: DataFrame, keyed_window: KeyedWindow) -> DataFrame:
        def get_time_before_city_change(window):
            city_changed = lag("city").over(window) != col("city")
            return {"_elsewhere": when(city_changed, lag("_moment").over(window))}

        changes_df = keyed_window.neighbours(
            df, get_time_before_city_change, back=1, ties=["city"]
        )
        return keyed_window.running(changes_df, {"_elsewhere": F.max})

    other_city_times_df = compute_per_timestamp(
        filter_with_card_and_city(transactions_df).withColumn("_moment", sort_time),
        "card_num",
        "_moment",
        add_other_city_time,
        by=["city"],
        hot=hot,
    )
    gap = col("_moment") - col("_elsewhere")
    return other_city_times_df.withColumn("gap", gap).drop("_moment", "_elsewhere")


def flag_cities(
    transactions_df: DataFrame,
    max_gap: timedelta = CITY_WINDOW,
    *,
    look_back: bool = False,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Flag the earlier transaction of each two-city pair, or the later one with ``look_back``."""
    return (
        with_gap_to_other_city(transactions_df, look_back=look_back, hot=hot)
        .filter(col("gap") <= max_gap // MICROSECOND)
        .withColumn("event_type", lit(DIFFERENT_CITIES))
        .drop("gap")
    )


def rule_different_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transactions after which the same card was used in another city within an hour."""
    enrichment = Enrichment(open_tables(spark, data_dir), ("city", *SUSPECT_COLUMNS))
    flagged_df = flag_cities(
        get_card_transactions(enrichment), hot=enrichment.hot["card_num"]
    )
    return as_alerts(enrichment.attach(flagged_df, *SUSPECT_COLUMNS), "city")


def rule_different_cities_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the later transaction of each two-city pair. Later data never changes these alerts."""
    enrichment = Enrichment(open_tables(spark, data_dir), ["city"])
    flagged_df = flag_cities(
        get_card_transactions(enrichment),
        look_back=True,
        hot=enrichment.hot["card_num"],
    )
    return flagged_df.select(
        "trans_id", col("trans_date").alias("event_dt"), "card_num", "city"
    )
