"""Reconciliation of the history tables against the latest source snapshots."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, when

from nightledger.defaults import LAST_LOADED_DATE
from nightledger.dimensions import BANK_DIMENSIONS, CLIENTS, DIMENSIONS, Dimension
from nightledger.functions.times import calendar_day
from nightledger.functions.versions import is_active
from nightledger.operators import scd2
from nightledger.operators.rows import union_all
from nightledger.plans.histories import loaded_history
from nightledger.runtime import map_concurrently
from nightledger.sources.feeds import clean_feed, clean_feed_keys
from nightledger.sources.tables import TableFolder, open_tables


def compare_with_latest(
    history_df: DataFrame, feed_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Classify each key by comparing the feed's latest snapshot with the current versions."""
    snapshot_df = feed_df.filter(
        col(dimension.feed_date) == _latest_date(feed_df, dimension)
    )
    return scd2.classify_changes(
        history_df,
        scd2.get_latest_source_records(clean_feed(snapshot_df, dimension), dimension),
        dimension,
    )


def preview_changes(
    history_df: DataFrame, feed_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return each key's status against the latest snapshot and the names of its changed columns."""
    source, target = col("listed"), col("stored")
    is_matched = source.isNotNull() & target.isNotNull()
    changed_columns = (
        when(is_matched & ~source[name].eqNullSafe(target[name]), name)
        for name in dimension.attributes
    )
    return compare_with_latest(history_df, feed_df, dimension).select(
        dimension.key,
        "status",
        concat_ws(",", *changed_columns).alias("changed_columns"),
    )


def find_mismatched_keys(
    history_df: DataFrame, feed_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return keys in the latest snapshot that are missing, deleted or stale in a loaded history."""
    status = col("status")
    problem = (
        when(status == scd2.NEW, "missing")
        .when(status == scd2.REACTIVATED, "still_deleted")
        .when(status == scd2.CHANGED, "stale")
    )
    classified_df = compare_with_latest(history_df, feed_df, dimension).select(
        lit(dimension.dataset).alias("dataset"),
        col(dimension.key).alias("entity_key"),
        problem.alias("problem"),
        "change_dt",
    )
    return classified_df.filter(col("problem").isNotNull())


def find_deleted_keys(
    history_df: DataFrame, feed_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return active keys missing from the latest snapshot, reading only feed keys and dates."""
    key = dimension.key
    latest_date = _latest_date(feed_df, dimension)
    feed_keys_df = clean_feed_keys(feed_df, dimension, dimension.feed_date)
    last_seen_df = feed_keys_df.groupBy(key).agg(
        F.max(dimension.feed_date).alias("last_seen_dt")
    )
    dataset = lit(dimension.dataset).alias("dataset")
    return (
        scd2.get_current_versions(history_df, key)
        .filter(is_active())
        .join(last_seen_df, key, "left")
        .filter(latest_date.isNotNull() & ~col("last_seen_dt").eqNullSafe(latest_date))
        .select(dataset, col(key).alias("entity_key"), "last_seen_dt")
    )


def _latest_date(feed_df: DataFrame, dimension: Dimension) -> Column:
    return calendar_day(feed_df.agg(F.max(dimension.feed_date)).first()[0])


def client_change_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a load by classifying each client as new, changed, returned, gone or same."""
    tables = open_tables(spark, data_dir)
    return preview_changes(tables[CLIENTS.history], tables[CLIENTS.feed], CLIENTS)


def deleted_source_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keys active in the warehouse but deleted at the source, for all four dimensions."""
    tables = open_tables(spark, data_dir)
    return union_all(
        map_concurrently(
            spark,
            DIMENSIONS,
            lambda d: find_deleted_keys(tables[d.history], tables[d.feed], d),
        )
    )


def missed_source_changes(
    spark: SparkSession, data_dir: str, last_loaded: date = LAST_LOADED_DATE
) -> DataFrame:
    """Load the pending extracts, then find changes missed due to an old or null timestamp."""
    tables = TableFolder(spark, data_dir)

    def find_missed_changes(dimension: Dimension) -> DataFrame:
        history_df = loaded_history(tables, dimension, last_loaded)
        return find_mismatched_keys(history_df, tables[dimension.feed], dimension)

    return union_all(map_concurrently(spark, BANK_DIMENSIONS, find_missed_changes))
