"""Data quality checks on the source feeds, run before or independently of a load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_if,
    get,
    inline,
    lag,
    last_day,
    lead,
    lit,
    octet_length,
    struct,
    trim,
    when,
)

from nightledger.dimensions import TERMINALS
from nightledger.functions.times import calendar_day
from nightledger.operators.rows import (
    collect_distinct_dates,
    get_last_per_key,
    union_all,
)
from nightledger.sources.feeds import (
    clean_feed,
    is_blacklist_entry,
    get_valid_blacklist_rows,
)
from nightledger.sources.tables import Tables, open_tables

# Declared widths of the warehouse's text columns, in UTF-8 bytes.
BYTE_LIMITS = {
    "client_extracts": {
        "client_id": 20,
        "last_name": 100,
        "first_name": 100,
        "patronymic": 100,
        "passport_num": 15,
        "phone": 20,
    },
    "account_extracts": {"account": 20, "client": 20},
    "card_extracts": {"card_num": 20, "account": 20},
    "terminal_sheets": {
        "terminal_id": 5,
        "terminal_type": 3,
        "terminal_city": 50,
        "terminal_address": 250,
    },
}


def find_oversized_values(tables: Tables) -> DataFrame:
    """Return feed values that exceed their column's byte limit after trimming spaces."""

    def build_length_struct(column: str, limit: int) -> Column:
        return struct(
            lit(column).alias("column_name"),
            octet_length(trim(column)).alias("byte_length"),
            lit(limit).alias("byte_limit"),
        )

    lengths_df = union_all(
        tables[table].select(
            lit(table).alias("table_name"),
            "row_id",
            inline(
                array(
                    *(
                        build_length_struct(*column_limit)
                        for column_limit in limits.items()
                    )
                )
            ),
        )
        for table, limits in BYTE_LIMITS.items()
    )
    return lengths_df.filter(col("byte_length") > col("byte_limit"))


def diff_terminal_snapshots(sheets_df: DataFrame) -> DataFrame:
    """Return terminals added, removed, moved or altered between consecutive daily snapshots."""
    file_dates = _file_dates(sheets_df)
    cleaned_df = clean_feed(sheets_df, TERMINALS).filter(col("terminal_id").isNotNull())
    snapshots_df = get_last_per_key(cleaned_df, ["file_dt", "terminal_id"], ["row_id"])
    attributes = struct(*TERMINALS.attributes)
    new_df = snapshots_df.filter(col("file_dt").isin(file_dates[1:])).select(
        "file_dt", "terminal_id", attributes.alias("new")
    )
    old_df = snapshots_df.filter(col("file_dt").isin(file_dates[:-1])).select(
        _next_file_date(file_dates).alias("file_dt"),
        "terminal_id",
        attributes.alias("old"),
    )
    old_city = col("old.terminal_city")
    new_city = col("new.terminal_city")
    change_kind = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .when(~old_city.eqNullSafe(new_city), "moved")
        .otherwise("altered")
    )
    return (
        new_df.join(old_df, ["file_dt", "terminal_id"], "full")
        .filter(~col("new").eqNullSafe(col("old")))
        .withColumns(
            {"change_kind": change_kind, "old_city": old_city, "new_city": new_city}
        )
        .drop("old", "new")
    )


def check_blacklist_continuity(sheets_df: DataFrame) -> DataFrame:
    """Count the entries each blacklist file added or dropped since the month's previous file."""
    next_file_date = _next_file_date(_file_dates(sheets_df))
    next_expected_date = when(next_file_date <= last_day("file_dt"), next_file_date)
    # Each entry has one row per file here, so the number of file dates bounds the partition size.
    entry_window = Window.partitionBy("passport_num", "entry_dt").orderBy("file_dt")
    is_first_occurrence = lag("file_dt").over(entry_window).isNull()
    entries_df = (
        get_valid_blacklist_rows(sheets_df)
        .select("passport_num", "entry_dt", "file_dt")
        .distinct()
        .withColumn("due_again", next_expected_date)
        .select(
            "file_dt",
            "due_again",
            (~lag("due_again").over(entry_window).eqNullSafe(col("file_dt"))).alias(
                "added"
            ),
            (is_first_occurrence & (col("entry_dt") < col("file_dt"))).alias(
                "back_dated"
            ),
            lead("file_dt")
            .over(entry_window)
            .eqNullSafe(col("due_again"))
            .alias("kept"),
        )
    )
    dropped_df = entries_df.filter(col("due_again").isNotNull() & ~col("kept")).select(
        col("due_again").alias("file_dt"), lit(True).alias("dropped")
    )
    invalid_df = sheets_df.filter(~is_blacklist_entry()).select(
        "file_dt", lit(True).alias("unusable")
    )
    return (
        union_all([entries_df, dropped_df, invalid_df])
        .groupBy("file_dt")
        .agg(
            count("added").alias("entries"),
            count_if("unusable").alias("unusable_rows"),
            *(
                count_if(flag).alias(flag)
                for flag in ("added", "dropped", "back_dated")
            ),
        )
    )


def _file_dates(sheets_df: DataFrame) -> list[Column]:
    return [calendar_day(day) for day in collect_distinct_dates(sheets_df, "file_dt")]


def _next_file_date(file_dates: list[Column]) -> Column:
    """Return the date that follows a row's ``file_dt`` in the sorted ``file_dates``."""
    date_array = array(*file_dates).cast("array<date>")
    return get(date_array, array_position(date_array, col("file_dt")).cast("int"))


def staging_width_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source values that exceed the declared column widths before they fail a load."""
    return find_oversized_values(open_tables(spark, data_dir))


def terminal_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes between consecutive daily terminal snapshots."""
    return diff_terminal_snapshots(open_tables(spark, data_dir)["terminal_sheets"])


def blacklist_file_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the blacklist files are cumulative within each month."""
    return check_blacklist_continuity(open_tables(spark, data_dir)["blacklist_sheets"])
