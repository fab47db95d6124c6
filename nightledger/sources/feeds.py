"""Inputs to a nightly run: extracts of the bank's tables and deliveries of daily files."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date
from typing import TYPE_CHECKING, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from nightledger.dimensions import TERMINALS, Dimension
from nightledger.functions.text import trim_to_null, remove_spaces
from nightledger.functions.times import timestamp_literal, start_of_day
from nightledger.functions.versions import change_time, changed_after
from nightledger.operators.rows import union_all
from nightledger.schemas import column_types
from nightledger.sources.file_names import TRANSACTION_FILES

if TYPE_CHECKING:
    from nightledger.sources.tables import Tables
    from nightledger.warehouse.store import Snapshot


@dataclass(frozen=True, eq=False)
class Extract:
    """A nightly incremental extract of a bank table, with the source column names.

    The full key list is extracted as well, because it is the only way to detect deletions.
    """

    changed_rows: DataFrame
    keys: DataFrame

    def per_key(self, dimension: Dimension) -> DataFrame:
        """Return the source row count, changed row count and latest change time for each key."""
        source_keys = clean_feed_keys(self.keys, dimension).withColumn(
            "listed", lit(True)
        )
        changes = clean_feed(self.changed_rows, dimension).dropna(
            subset=[dimension.key]
        )
        dataset = lit(dimension.dataset).alias("dataset")
        return (
            union_all([source_keys, changes])
            .groupBy(dataset, col(dimension.key).alias("entity_key"))
            .agg(
                count("listed").alias("source_rows"),
                count("change_dt").alias("changed_rows"),
                F.max("change_dt").alias("change_dt"),
            )
        )


@dataclass(frozen=True, eq=False)
class Delivery:
    """The contents of a set of daily files, plus a ``files`` listing if read from actual files.

    The ``archive`` callback archives the files of the given datasets, except unreadable workbooks.
    """

    terminal_sheets: DataFrame
    blacklist_sheets: DataFrame
    transaction_lines: DataFrame
    unreadable_workbooks: DataFrame | None = None
    files: DataFrame | None = None
    archive: Callable[[Collection[str]], object] = lambda datasets: None


class BankSource(Protocol):
    def extract(
        self, dimension: Dimension, night: date, watermark: date
    ) -> Extract: ...


class FileSource(Protocol):
    def delivery(self, night: date, tables: Snapshot | None = None) -> Delivery:
        """Read the files for one run date, including any already captured in ``tables``."""


class CapturedFeeds:
    """Feeds backed by stored tables, each containing rows for multiple run dates."""

    def __init__(self, tables: Tables):
        self._tables = tables

    def extract(self, dimension: Dimension, night: date, watermark: date) -> Extract:
        snapshot = self._tables[dimension.feed].filter(col("extract_dt") == night)
        return extract_incremental(snapshot, dimension, watermark)

    def delivery(self, night: date, tables: Snapshot | None = None) -> Delivery:
        matches_date = col("file_dt") == night
        matches_file_name = col("file_name") == TRANSACTION_FILES.name(night)
        return Delivery(
            terminal_sheets=self._tables["terminal_sheets"].filter(matches_date),
            blacklist_sheets=self._tables["blacklist_sheets"].filter(matches_date),
            transaction_lines=self._tables["transaction_lines"].filter(
                matches_file_name
            ),
        )


def extract_incremental(
    source: DataFrame, dimension: Dimension, watermark: date
) -> Extract:
    """Extract all keys of a bank table and the rows changed after 00:00 on the watermark date."""
    return Extract(
        changed_rows=source.filter(changed_after(timestamp_literal(watermark))),
        keys=source.select(dimension.feed_column(dimension.key)),
    )


def clean_feed(feed: DataFrame, dimension: Dimension) -> DataFrame:
    """Rename feed columns to match the history table, trim strings and add ``change_dt``.

    The terminal feed has no change timestamps, so the start of its file date is used instead.
    """
    types = column_types(dimension.history)

    def clean_column(name: str) -> Column:
        source_col = col(dimension.feed_column(name))
        return (
            trim_to_null(source_col) if types[name] == "string" else source_col
        ).alias(name)

    change_dt = start_of_day("file_dt") if dimension is TERMINALS else change_time()
    return feed.select(
        "row_id",
        dimension.feed_date,
        *map(clean_column, dimension.columns),
        change_dt.alias("change_dt"),
    )


def clean_feed_keys(feed: DataFrame, dimension: Dimension, *columns: str) -> DataFrame:
    """Return a feed's trimmed, non-empty keys, renamed to match the history table."""
    key = trim_to_null(dimension.feed_column(dimension.key)).alias(dimension.key)
    return feed.select(key, *columns).dropna(subset=[dimension.key])


def is_blacklist_entry() -> Column:
    """Check whether a blacklist row has both an entry date and a passport number."""
    return col("entry_dt").isNotNull() & remove_spaces("passport_num").isNotNull()


def get_valid_blacklist_rows(sheets: DataFrame) -> DataFrame:
    """Return the valid blacklist rows, with spaces removed from passport numbers."""
    return sheets.filter(is_blacklist_entry()).withColumn(
        "passport_num", remove_spaces("passport_num")
    )


def get_blacklist_entries(sheets: DataFrame) -> DataFrame:
    """Return each distinct passport number and entry date with its earliest file date."""
    return (
        get_valid_blacklist_rows(sheets)
        .groupBy("passport_num", "entry_dt")
        .agg(F.min("file_dt").alias("first_file_dt"))
    )
