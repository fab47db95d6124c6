"""Streaming loads for transactions, dimension histories and blacklisted clients."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from nightledger.defaults import LAST_LOADED_DATE
from nightledger.dimensions import CARDS, Dimension
from nightledger.operators.rows import collect_distinct_dates
from nightledger.plans.facts import TRANSACTIONS, load_transactions
from nightledger.plans.histories import load_captured_night
from nightledger.plans.setup import create_scratch_warehouse
from nightledger.rules.screening import join_passport_holders
from nightledger.sources.drop_folder import DropFolder
from nightledger.sources.feeds import get_valid_blacklist_rows
from nightledger.sources.file_contents import numbered_lines
from nightledger.sources.file_names import TRANSACTION_FILES
from nightledger.sources.tables import TableFolder, Tables, open_tables
from nightledger.sources.transaction_files import FIELDS
from nightledger.streaming.runner import REPLAY_DELIVERIES, StreamJob
from nightledger.warehouse.store import Load, Warehouse

BLACKLISTED_CLIENTS_TABLE = "listed_clients"


def transaction_ingest_job() -> StreamJob:
    """Build a job that loads numbered lines into the fact table and quarantines invalid ones."""
    return StreamJob("transaction-ingest", load_transactions)


def watch_drop_folder(
    drop_folder: DropFolder, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that loads each transaction file in the drop folder exactly once."""
    job = StreamJob("dropped-transactions", load_transactions, prepare=numbered_lines)
    return job.start(drop_folder.watch_transactions(), warehouse, trigger_interval)


def history_job(dimension: Dimension) -> StreamJob:
    """Build a job that merges a dimension's feed into its history table in date order.

    Detecting deletions requires a full snapshot, so all rows for a date must arrive in one batch.
    """

    def merge_feed(load: Load, feed: DataFrame) -> None:
        for night in collect_distinct_dates(feed, dimension.feed_date):
            load_captured_night(load, dimension, feed, night)

    return StreamJob(f"{dimension.dataset}-history", merge_feed)


def screening_job(tables: Tables) -> StreamJob:
    """Build a job that screens clients against streamed blacklist rows and upserts the matches."""
    date_aggs = [
        F.min("listed_since").alias("listed_since"),
        F.min("first_file_dt").alias("first_file_dt"),
        F.max("last_file_dt").alias("last_file_dt"),
    ]

    def upsert_clients(load: Load, sheets: DataFrame) -> None:
        file_dt = col("file_dt")
        entries = get_valid_blacklist_rows(sheets).withColumns(
            {
                "listed_since": col("entry_dt"),
                "first_file_dt": file_dt,
                "last_file_dt": file_dt,
            }
        )
        matched = join_passport_holders(
            tables["client_hist"], entries.groupBy("passport_num").agg(*date_aggs)
        )
        existing = load[BLACKLISTED_CLIENTS_TABLE]
        merged = (
            existing.unionByName(matched.select(existing.columns))
            .groupBy("client_id")
            .agg(*date_aggs)
        )
        load.replace(BLACKLISTED_CLIENTS_TABLE, merged)

    return StreamJob("blacklist-screening", upsert_clients)


def stream_transaction_ingest(
    spark: SparkSession,
    data_dir: str,
    last_loaded: date = LAST_LOADED_DATE,
    deliveries: int | None = None,
) -> DataFrame:
    """Ingest pending transaction files as a stream and return the appended rows."""
    source_tables = TableFolder(spark, data_dir)
    warehouse = create_scratch_warehouse(source_tables, last_loaded, [TRANSACTIONS])
    before = warehouse.committed()
    lines = source_tables["transaction_lines"]
    file_date = TRANSACTION_FILES.file_date()
    after = transaction_ingest_job().replay(lines, file_date, deliveries, warehouse)
    return after.rows_not_shared_with(before, TRANSACTIONS).select(*FIELDS, "file_dt")


def stream_card_history(
    spark: SparkSession,
    data_dir: str,
    last_loaded: date = LAST_LOADED_DATE,
    deliveries: int | None = None,
) -> DataFrame:
    """Merge a stream of card extracts into the history table and return the full history."""
    source_tables = TableFolder(spark, data_dir)
    warehouse = create_scratch_warehouse(source_tables, last_loaded, [CARDS.history])
    snapshot = history_job(CARDS).replay(
        source_tables[CARDS.feed], CARDS.feed_date, deliveries, warehouse
    )
    return snapshot[CARDS.history].drop("row_id")


def stream_blacklist_screening(
    spark: SparkSession, data_dir: str, deliveries: int | None = REPLAY_DELIVERIES
) -> DataFrame:
    """Screen clients against a stream of blacklist files and return the blacklisted clients."""
    tables = open_tables(spark, data_dir)
    snapshot = screening_job(tables).replay(
        tables["blacklist_sheets"], "file_dt", deliveries
    )
    return snapshot[BLACKLISTED_CLIENTS_TABLE]
