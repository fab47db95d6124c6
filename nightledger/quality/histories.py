"""Checks for integrity problems in the SCD2 history tables and their effect on downstream joins."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
)

from nightledger.dimensions import CARDS, DIMENSIONS, TERMINALS, Dimension
from nightledger.functions.payments import deduplicate_transactions, trans_day
from nightledger.functions.times import MICROSECOND, interval
from nightledger.functions.versions import VERSION_ORDER, is_open, version_end
from nightledger.operators.periods import END, PERIOD_START_COLUMN
from nightledger.operators.rows import union_all
from nightledger.operators.sequences import apply_keyed_window
from nightledger.operators.timeline import PeriodLookup, Timeline
from nightledger.rules.enrichment import TRANSACTION_ORDER
from nightledger.runtime import map_concurrently
from nightledger.sources.tables import Tables, open_tables

# Dimensions that transactions reference directly, mapped to the transaction's join key.
_TRANSACTION_JOIN_KEYS = {CARDS: "card_num", TERMINALS: "terminal"}


def audit_history(history_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row per version and integrity problem. Valid versions produce no rows."""
    state = struct(*dimension.attributes, "deleted_flg")
    end = version_end()

    def detect_problems(window: WindowSpec) -> dict[str, Column]:
        next_start = lead("effective_from").over(window)
        checks = {
            "no_end": end.isNull(),
            "empty_span": end <= col("effective_from"),
            "overlap": end > next_start,
            "gap": end < next_start,
            "not_open": next_start.isNull() & end.isNotNull() & ~is_open(),
            "no_change": lag(state).over(window).eqNullSafe(state),
        }
        return {
            "problems": array(
                *(when(condition, name) for name, condition in checks.items())
            )
        }

    has_null_key = col(dimension.key).isNull()
    checked_df = apply_keyed_window(
        history_df.filter(~has_null_key),
        dimension.key,
        VERSION_ORDER,
        lambda df, keyed_window: keyed_window.neighbours(
            df, detect_problems, back=1, ahead=1
        ),
    )
    return (
        union_all(
            [
                checked_df,
                history_df.filter(has_null_key).withColumn("problems", lit(["no_key"])),
            ]
        )
        .select(
            lit(dimension.dataset).alias("dataset"),
            "row_id",
            explode("problems").alias("problem"),
            col(dimension.key).alias("entity_key"),
        )
        .filter(col("problem").isNotNull())
    )


def count_inclusive_end_errors(tables: Tables) -> DataFrame:
    """Count transactions per day that a ``BETWEEN`` join on effective dates drops or duplicates."""
    transactions_df = tables["card_transactions"]

    def build_lookup(dimension: Dimension) -> PeriodLookup:
        key = _TRANSACTION_JOIN_KEYS[dimension]
        history_df = tables[dimension.history].withColumn(key, col(dimension.key))
        timeline = _count_matching_versions(history_df, key)
        counts = struct("wide", "narrow").alias(dimension.dataset)
        aliased_timeline = replace(
            timeline,
            periods=timeline.periods.select(key, PERIOD_START_COLUMN, END, counts),
        )
        return PeriodLookup(
            aliased_timeline.stored(), transactions_df, TRANSACTION_ORDER
        )

    df = deduplicate_transactions(
        transactions_df, "trans_date", *_TRANSACTION_JOIN_KEYS.values()
    )
    datasets = [dimension.dataset for dimension in _TRANSACTION_JOIN_KEYS]
    for dataset, lookup in zip(
        datasets,
        map_concurrently(df.sparkSession, _TRANSACTION_JOIN_KEYS, build_lookup),
    ):
        df = lookup.attach(df, [dataset])
    return (
        df.unpivot("trans_date", datasets, "dataset", "matches")
        .groupBy(trans_day(), "dataset")
        .agg(
            count("*").alias("transactions"),
            count_if(col("matches").isNull()).alias("unmatched"),
            count_if(col("matches.narrow") == 0).alias("lost"),
            count_if(col("matches.narrow") > 1).alias("doubled"),
        )
    )


def _count_matching_versions(history_df: DataFrame, key: str) -> Timeline:
    """Count matching versions per period under both interpretations of ``effective_to``."""

    def build_end_struct(end: Column, wide: int) -> Column:
        return struct(
            end.alias(END), lit(wide).alias("wide"), lit(1 - wide).alias("narrow")
        )

    inclusive_end = col("effective_to") + interval(MICROSECOND)
    end_variants = inline(
        array(
            build_end_struct(version_end(), wide=1),
            build_end_struct(inclusive_end, wide=0),
        )
    )
    versions_df = history_df.filter(col(key).isNotNull())
    periods_df = versions_df.select(
        key, col("effective_from").alias(PERIOD_START_COLUMN), end_variants
    )
    return Timeline.stacking(periods_df, key, ["wide", "narrow"])


def history_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlaps, gaps, missing end dates and redundant versions in the four history tables."""
    tables = open_tables(spark, data_dir)
    return union_all(
        map_concurrently(
            spark, DIMENSIONS, lambda d: audit_history(tables[d.history], d)
        )
    )


def version_gap_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions dropped or duplicated by treating ``effective_to`` as an exact time."""
    return count_inclusive_end_errors(open_tables(spark, data_dir))
