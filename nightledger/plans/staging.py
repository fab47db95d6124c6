"""Incremental extraction into staging tables, independent of the history tables."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from nightledger.defaults import LAST_LOADED_DATE
from nightledger.dimensions import BANK_DIMENSIONS, CARDS, Dimension
from nightledger.operators.rows import collect_distinct_dates, union_all
from nightledger.runtime import map_concurrently, create_scratch_dir
from nightledger.schemas import NEVER_LOADED
from nightledger.sources.feeds import BankSource, CapturedFeeds, clean_feed
from nightledger.sources.tables import Tables, open_tables
from nightledger.warehouse.store import Load, Warehouse, empty_table


def stage_changes(
    load: Load, dimension: Dimension, bank: BankSource, night: date
) -> DataFrame:
    """Stage the rows changed since the dataset's watermark, advance it, and return those rows.

    The watermark falls at midnight, so a row changed during the day is staged that night and
    again the next. The overlap is harmless and captures late-committing changes.
    """
    watermark = load.watermark(dimension.feed)
    if night <= watermark:
        return _format_staged_rows(
            empty_table(load.spark, dimension.feed), dimension, watermark
        )
    staged_df = load.append(
        dimension.feed, bank.extract(dimension, night, watermark).changed_rows
    )
    load.advance(dimension.feed, night)
    return _format_staged_rows(staged_df, dimension, watermark)


def stage_pending_nights(warehouse: Warehouse, extracts: Tables) -> DataFrame:
    """Stage and commit the captured extracts in date order, and return the staged rows."""
    spark = warehouse.spark
    bank = CapturedFeeds(extracts)
    extract_dates = {
        d: collect_distinct_dates(extracts[d.feed], "extract_dt")
        for d in BANK_DIMENSIONS
    }
    staged_dfs = [
        _format_staged_rows(empty_table(spark, CARDS.feed), CARDS, NEVER_LOADED)
    ]
    for night in sorted(set().union(*extract_dates.values())):
        load = warehouse.begin()
        delivered_dimensions = [
            dimension
            for dimension in BANK_DIMENSIONS
            if night in extract_dates[dimension]
        ]
        staged_dfs += map_concurrently(
            spark,
            delivered_dimensions,
            partial(stage_changes, load, bank=bank, night=night),
        )
        load.commit()
    return union_all(staged_dfs)


def _format_staged_rows(
    staged_df: DataFrame, dimension: Dimension, watermark: date
) -> DataFrame:
    return clean_feed(staged_df, dimension).select(
        lit(dimension.dataset).alias("dataset"),
        "row_id",
        "extract_dt",
        lit(watermark).alias("watermark_dt"),
        col(dimension.key).alias("entity_key"),
        "change_dt",
    )


def incremental_extract(
    spark: SparkSession, data_dir: str, last_loaded: date = LAST_LOADED_DATE
) -> DataFrame:
    """Incrementally stage clients, accounts and cards, and return the rows staged each night."""
    warehouse = Warehouse(spark, create_scratch_dir(spark, "staging"))
    initial_load = warehouse.begin()
    for dimension in BANK_DIMENSIONS:
        initial_load.advance(dimension.feed, last_loaded)
    initial_load.commit()
    return stage_pending_nights(warehouse, open_tables(spark, data_dir))
