"""Ingestion of late-arriving and previously captured files outside their nightly run."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    sequence,
    struct,
    zeroifnull,
)

from nightledger.functions.payments import cast_report_total, total_amount
from nightledger.functions.times import calendar_day, cast_to_date, interval
from nightledger.operators.rows import collect_distinct_dates, union_all
from nightledger.plans.facts import TRANSACTIONS, load_blacklist, load_transactions
from nightledger.rules.cities import CITY_WINDOW
from nightledger.rules.enumeration import ENUMERATION_WINDOW
from nightledger.rules.report import REPORT
from nightledger.runtime import materialize, scratch_scope, run_concurrently
from nightledger.sources.drop_folder import DropFolder
from nightledger.sources.feeds import Delivery, get_valid_blacklist_rows
from nightledger.sources.file_contents import (
    CAPTURED_FILES_TABLE,
    FILE_IDENTITY_COLUMNS,
    FileContents,
)
from nightledger.sources.file_names import (
    BLACKLIST_FEED,
    TERMINAL_FEED,
    TRANSACTION_FEED,
)
from nightledger.sources.transaction_files import FOLDER_ORDER
from nightledger.sources.workbooks import set_aside
from nightledger.warehouse.store import Load, Warehouse

log = logging.getLogger(__name__)

DAYS_TO_RESTATE = "days_to_restate"
LOADED_FILES = "loaded_files"
STAGED_TERMINALS = "staged_terminal_rows"

_FILE_KEY_COLUMNS = ["folder", "file_name"]


def load_late_files(warehouse: Warehouse, drop_folder: DropFolder) -> DataFrame:
    """Load unprocessed files for already committed dates and return the days to restate.

    Transaction and blacklist files are archived once their rows are committed. The result covers
    only days affected by transactions; a late blacklist entry can affect any day, so restate all
    days after loading one. A terminal workbook cannot be applied after later snapshots, so it is
    left in place and a warning is logged.
    """
    load = warehouse.begin()
    watermark = max(load.watermark(REPORT), load.watermark(TRANSACTIONS))
    with scratch_scope(warehouse.spark):
        late_files_df = drop_folder.files().filter(
            col("file_dt") <= calendar_day(watermark)
        )
        late_files_df, is_terminal_file = (
            materialize(late_files_df, "overdue-files"),
            col("dataset") == TERMINAL_FEED,
        )
        if terminal_file_count := late_files_df.filter(is_terminal_file).count():
            log.warning(
                "%d terminal workbooks of past nights wait in %s",
                terminal_file_count,
                drop_folder.root,
            )
        _load_captured_files(load, watermark)
        delivery = drop_folder.read(late_files_df.filter(~is_terminal_file))
        _load_facts(load, delivery)
        snapshot = load.commit()
        delivery.archive([TRANSACTION_FEED, BLACKLIST_FEED])
    return (
        snapshot[DAYS_TO_RESTATE]
        .groupBy("report_dt")
        .agg(
            F.sum("touching").alias("touching"),
            F.sum("loaded").alias("loaded"),
            cast_report_total(F.sum("loaded_amount")).alias("loaded_amount"),
        )
    )


def ingest_captured_files(warehouse: Warehouse) -> DataFrame:
    """Load each captured file once, using only its stored bytes, and return rows loaded per file.

    Terminal rows are only staged here; the nightly run for their date merges them into the history.
    """
    load = warehouse.begin()
    with scratch_scope(warehouse.spark):
        _load_captured_files(load, date.max)
    return load.commit()[LOADED_FILES]


def get_affected_days(transactions_df: DataFrame) -> DataFrame:
    """Return the report dates that the new transactions may affect.

    A transaction can pair with transactions in the preceding hour, or belong to a sequence that
    ends in the following 20 minutes. ``loaded`` counts those made on the report date itself.
    """
    event_time = col("trans_date")
    date_bounds = cast_to_date(event_time - interval(CITY_WINDOW)), cast_to_date(
        event_time + interval(ENUMERATION_WINDOW)
    )
    is_on_report_date = cast_to_date(event_time) == col("report_dt")
    return (
        transactions_df.withColumn("report_dt", explode(sequence(*date_bounds)))
        .groupBy("report_dt")
        .agg(
            count("*").alias("touching"),
            count_if(is_on_report_date).alias("loaded"),
            total_amount(is_on_report_date).alias("loaded_amount"),
        )
    )


def _load_captured_files(load: Load, end_date: date) -> None:
    if not load.holds(CAPTURED_FILES_TABLE):
        return
    captured_df = FileContents.captured(load[CAPTURED_FILES_TABLE]).files
    eligible_df = captured_df.filter(col("file_dt") <= calendar_day(end_date))
    pending_df = materialize(
        eligible_df.join(load[LOADED_FILES], FILE_IDENTITY_COLUMNS, "left_anti"),
        "pending-files",
    )
    if not (file_dates := collect_distinct_dates(pending_df, "file_dt")):
        return
    blocks_df = load.read(CAPTURED_FILES_TABLE, file_dates).join(
        pending_df, FILE_IDENTITY_COLUMNS, "left_semi"
    )
    delivery = FileContents.captured(blocks_df).unpacked()
    facts_df, staged_df = run_concurrently(
        load.spark,
        lambda: _load_facts(load, delivery),
        lambda: load.append(STAGED_TERMINALS, delivery.terminal_sheets).select(
            _FILE_KEY_COLUMNS
        ),
    )
    # If a file name was captured more than once, attribute its rows to the latest version.
    latest_df = pending_df.groupBy(_FILE_KEY_COLUMNS).agg(
        F.max("modified_ns").alias("modified_ns")
    )
    row_counts_df = (
        facts_df.union(staged_df)
        .groupBy(_FILE_KEY_COLUMNS)
        .count()
        .join(latest_df, _FILE_KEY_COLUMNS)
    )
    file_stats_df = pending_df.join(row_counts_df, latest_df.columns, "left")
    load.append(
        LOADED_FILES, file_stats_df.withColumn("rows_loaded", zeroifnull("count"))
    )


def _load_facts(load: Load, delivery: Delivery) -> DataFrame:
    """Append to both fact tables, by date then folder, and return each new row's source file."""
    transactions_df, blacklist_df, _ = run_concurrently(
        load.spark,
        lambda: load_transactions(load, delivery.transaction_lines, FOLDER_ORDER),
        lambda: load_blacklist(load, delivery.blacklist_sheets),
        lambda: set_aside(load, delivery.unreadable_workbooks),
    )
    load.append(DAYS_TO_RESTATE, get_affected_days(transactions_df))
    blacklist_keys = ["passport_num", "entry_dt"]
    first_seen_df = (
        get_valid_blacklist_rows(delivery.blacklist_sheets)
        .groupBy(blacklist_keys)
        .agg(F.min(struct("file_dt", *_FILE_KEY_COLUMNS)).alias("file"))
        .join(blacklist_df, blacklist_keys, "left_semi")
    )
    return union_all([transactions_df, first_seen_df.select("file.*")]).select(
        _FILE_KEY_COLUMNS
    )
