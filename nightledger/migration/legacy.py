"""Reproduce the legacy fraud report, bugs included, to reconcile all differences before cutover.

The legacy report counts every stored row, including duplicates. It joins a transaction to every
version with ``effective_from <= trans_date <= effective_to``, so overlapping versions cause join
fan-out and the last day of a closed version matches nothing. This module never materializes
those duplicate rows: it tracks them as counts that are multiplied at each join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    count,
    every,
    explode,
    greatest,
    instr,
    least,
    left,
    lit,
    map_from_arrays,
    some,
    substr,
    when,
)

from nightledger.dimensions import ACCOUNTS, CARDS
from nightledger.functions.payments import deduplicate_transactions, is_successful
from nightledger.functions.times import (
    DAY,
    MICROSECOND,
    TimeRange,
    cast_to_date,
    interval,
    start_of_day,
    to_microseconds,
)
from nightledger.operators.periods import END, PERIOD_START_COLUMN
from nightledger.operators.rows import bloom_semi_join, union_all
from nightledger.operators.sequences import (
    KeyedWindow,
    compute_per_timestamp,
    apply_keyed_window,
)
from nightledger.operators.skew import (
    HotKeys,
    salt_with_window,
    salted_join,
    collapse_hot_key_duplicates,
)
from nightledger.operators.timeline import (
    LookupChain,
    PeriodLookup,
    Timeline,
    combine_timelines,
    overlap_join,
)
from nightledger.rules.cities import CITY_WINDOW, is_pair_candidate
from nightledger.rules.enrichment import TRANSACTION_ORDER
from nightledger.rules.enumeration import (
    MIN_DECLINES,
    ENUMERATION_WINDOW,
    is_success_after_decreasing_declines,
    filter_attempts_near_declines,
)
from nightledger.rules.report import flagged_transactions
from nightledger.runtime import (
    map_concurrently,
    frees_scratch,
    materialize,
    run_concurrently,
)
from nightledger.schemas import (
    AMOUNT_ENUMERATION,
    BLACKLISTED_CLIENT,
    DIFFERENT_CITIES,
    EXPIRED_PASSPORT,
)
from nightledger.sources.tables import Tables, open_tables

_PASSPORT_SERIES_LENGTH = 4


def legacy_passport_alerts(tables: Tables) -> DataFrame:
    """Return blacklist and expired-passport alerts with the legacy row count of each.

    The fan-out per transaction is aggregated from clients to accounts to cards, so transactions
    are joined only once, against the few cards that can raise an alert.
    """
    successful_transactions = tables["card_transactions"].filter(is_successful())
    time_range = TimeRange.covering(successful_transactions, "trans_date")
    event_types = {"listed": BLACKLISTED_CLIENT, "expired": EXPIRED_PASSPORT}
    fanout = Timeline.stacking(
        _compute_client_fanout(tables, time_range), "client", list(event_types)
    )
    for dimension, foreign_key in ((ACCOUNTS, "client"), (CARDS, "account_num")):
        versions = _periods(
            tables[dimension.history], time_range, dimension.key, foreign_key
        )
        joined = overlap_join(versions, fanout, "inner")
        fanout = Timeline.stacking(joined, dimension.key, list(event_types))
    transactions = collapse_hot_key_duplicates(successful_transactions, "trans_id")
    fanout = fanout.stored()
    lookup = PeriodLookup(fanout, transactions, TRANSACTION_ORDER)
    counts_by_type = map_from_arrays(
        lit(list(event_types.values())), array(*event_types)
    )
    return (
        lookup.attach(
            bloom_semi_join(transactions, fanout.periods, "card_num"),
            list(event_types),
            "inner",
        )
        .select(
            *TRANSACTION_ORDER,
            "copies",
            explode(counts_by_type).alias("event_type", "per_row"),
        )
        .filter(col("per_row") > 0)
        .groupBy("trans_id", "event_type", col("trans_date").alias("event_dt"))
        .agg(F.sum(col("copies") * col("per_row")).alias("copies"))
    )


def _compute_client_fanout(tables: Tables, time_range: TimeRange) -> DataFrame:
    """Return client periods with the ``listed`` and ``expired`` alert counts per transaction."""
    history = tables["client_hist"].withColumn("client", col("client_id"))
    # Legacy bug: a number without a space gets its series repeated, so it misses the blacklist.
    legacy_passport_num = concat(
        left("passport_num", lit(_PASSPORT_SERIES_LENGTH)),
        substr("passport_num", instr("passport_num", " ") + 1),
    )
    passports = history.select(
        "row_id", "client", legacy_passport_num.alias("passport_num")
    )
    blacklist = tables["passport_blacklist"]
    matches = salted_join(passports, blacklist, "passport_num", spread_by=["row_id"])
    match_counts = matches.groupBy("client", "entry_dt").agg(count("*").alias("listed"))

    versions = _periods(history, time_range, "client", "row_id", "passport_valid_to")
    blacklisted = salted_join(
        versions, match_counts, "client", spread_by=["row_id"]
    ).withColumns(
        {
            PERIOD_START_COLUMN: greatest(
                PERIOD_START_COLUMN, start_of_day("entry_dt")
            ),
            "expired": lit(0),
        }
    )
    after_expiry = start_of_day("passport_valid_to") + interval(MICROSECOND)
    expired = versions.filter(col("passport_valid_to").isNotNull()).withColumns(
        {
            PERIOD_START_COLUMN: greatest(PERIOD_START_COLUMN, after_expiry),
            "listed": lit(0),
            "expired": lit(1),
        }
    )
    return union_all([blacklisted, expired])


def legacy_city_alerts(tables: Tables) -> DataFrame:
    """Return transactions that come first in a different-city pair, with their pair counts.

    Each nightly run sees only the data delivered by then. A row's pair count is the number of
    rows in the following hour minus those in the same city, which avoids a self-join. Rows that
    cannot belong to any pair are filtered out before counting.
    """
    transaction_day = cast_to_date("trans_date")
    on_time_transactions = tables["card_transactions"].filter(
        col("card_num").isNotNull() & (col("file_dt") <= transaction_day)
    )
    terminals = tables["terminal_hist"].withColumnsRenamed(
        {"terminal_id": "terminal", "terminal_city": "city"}
    )
    time_range = TimeRange.covering(on_time_transactions, "trans_date")
    city_timeline = _build_version_count_timeline(
        terminals.dropna(subset=["city"]), time_range, "versions", "terminal", "city"
    )
    transactions = collapse_hot_key_duplicates(on_time_transactions, "trans_id")
    lookup = PeriodLookup(city_timeline.stored(), transactions, TRANSACTION_ORDER)
    hot_cards = HotKeys.find(on_time_transactions, "card_num")
    with_city = lookup.attach(transactions, ["city", "versions"], "inner")
    with_city, card_window = salt_with_window(
        with_city, "card_num", TRANSACTION_ORDER, hot_cards
    )
    candidates = with_city.withColumn(
        "may_pair", is_pair_candidate(card_window, hot_cards)
    ).filter("may_pair")
    # A row from just after midnight can also pair in the previous night's run, if delivered by then.
    earliest_run_date = greatest(
        "file_dt", cast_to_date(col("trans_date") - interval(CITY_WINDOW))
    )
    nightly_candidates = candidates.select(
        "trans_id",
        "trans_date",
        "card_num",
        "city",
        (col("copies") * col("versions")).alias("copies"),
        (-to_microseconds("trans_date")).alias("backwards"),
        explode(array_distinct(array(earliest_run_date, transaction_day))).alias(
            "night"
        ),
    )
    window_micros = CITY_WINDOW // MICROSECOND

    def count_following(df: DataFrame, window: KeyedWindow) -> DataFrame:
        df = window.trailing_sums(df, {"anywhere": window_micros}, within=["night"])
        return window.trailing_sums(
            df, {"same_city": window_micros}, within=["night", "city"]
        )

    sum_columns = ["anywhere", "same_city"]
    with_counts = compute_per_timestamp(
        materialize(nightly_candidates, "placed").withColumns(
            dict.fromkeys(sum_columns, col("copies"))
        ),
        "card_num",
        "backwards",
        count_following,
        by=["night", "city"],
        pooled=dict.fromkeys(sum_columns, F.sum),
    )
    pair_count = col("copies") * (col("anywhere") - col("same_city"))
    return (
        with_counts.filter((col("night") == transaction_day) & (pair_count > 0))
        .groupBy("trans_id", col("trans_date").alias("event_dt"))
        .agg(F.sum(pair_count).alias("pairs"))
    )


def legacy_enumeration_alerts(tables: Tables) -> DataFrame:
    """Return amount-enumeration alerts, measuring the 20 minutes from the row before the sequence.

    All rows with a null client form one partition. Duplicates are adjacent and have equal amounts,
    so a duplicate of the first decline acts as the preceding row, while a duplicate of any other
    decline breaks the sequence.
    """
    transactions = tables["card_transactions"]
    time_range = TimeRange.covering(transactions, "trans_date")
    clients = tables["client_hist"].withColumn("client", col("client_id"))
    card_timeline, account_timeline, client_timeline, *hot_join_keys = run_concurrently(
        transactions.sparkSession,
        lambda: _build_all_matches_timeline(
            tables["card_hist"], time_range, "cards", "card_num", "account_num"
        ),
        lambda: _build_all_matches_timeline(
            tables["account_hist"], time_range, "accounts", "account_num", "client"
        ),
        lambda: _build_all_matches_timeline(
            clients, time_range, "clients", "client", "client_id"
        ),
        lambda: HotKeys.find(tables["card_hist"], "account_num"),
        lambda: HotKeys.find(tables["account_hist"], "client"),
    )
    timelines = combine_timelines(
        [card_timeline, account_timeline, client_timeline], hot_join_keys
    )
    client_lookup = LookupChain(timelines, transactions, TRANSACTION_ORDER)
    count_columns = ["cards", "accounts", "clients"]
    attempts = (
        filter_attempts_near_declines(
            client_lookup.attach(
                collapse_hot_key_duplicates(transactions, "trans_id"),
                ["client_id", *count_columns],
            )
        )
        .fillna(1, count_columns)
        .groupBy("client_id", *TRANSACTION_ORDER, "amnt", "oper_result")
        .agg(
            F.sum(math.prod(map(col, count_columns), start=col("copies"))).alias(
                "copies"
            )
        )
    )

    def build_flag_column(window: WindowSpec) -> dict[str, Column]:
        def lag(column: str, offset: int) -> Column:
            return F.lag(column, offset).over(window)

        has_no_duplicates = (
            greatest(*(lag("copies", offset) for offset in range(1, MIN_DECLINES))) == 1
        )
        start_time = when(
            lag("copies", MIN_DECLINES) > 1, lag("trans_date", MIN_DECLINES)
        ).otherwise(lag("trans_date", MIN_DECLINES + 1))
        is_within_window = col("trans_date") - start_time <= interval(
            ENUMERATION_WINDOW
        )
        return {
            "flagged": is_success_after_decreasing_declines(window)
            & has_no_duplicates
            & is_within_window
        }

    with_flags = apply_keyed_window(
        materialize(attempts, "attempts"),
        "client_id",
        TRANSACTION_ORDER,
        lambda df, window: window.neighbours(
            df, build_flag_column, back=MIN_DECLINES + 1
        ),
    )
    return deduplicate_transactions(
        with_flags.filter("flagged"), col("trans_date").alias("event_dt")
    )


def compare_reports(tables: Tables) -> DataFrame:
    """Return every alert, labelled by whether the new report, the legacy report or both raise it."""
    report_builders = (
        flagged_transactions,
        legacy_passport_alerts,
        legacy_city_alerts,
        legacy_enumeration_alerts,
    )
    spark = tables["card_transactions"].sparkSession
    new_alerts, passport_alerts, city_alerts, enumeration_alerts = map_concurrently(
        spark, report_builders, lambda build_report: build_report(tables)
    )
    tagged_alerts = [
        new_alerts.withColumns({"event_dt": col("trans_date"), "new": lit(True)}),
        passport_alerts.withColumn("new", lit(False)),
        city_alerts.withColumns(
            {"event_type": lit(DIFFERENT_CITIES), "new": lit(False)}
        ),
        enumeration_alerts.withColumns(
            {"event_type": lit(AMOUNT_ENUMERATION), "new": lit(False)}
        ),
    ]
    alert_key = ("trans_id", "event_type", "event_dt")
    found_by = when(every("new"), "new").when(some("new"), "both").otherwise("legacy")
    return union_all(tagged_alerts).groupBy(*alert_key).agg(found_by.alias("found_by"))


def _periods(
    history: DataFrame, time_range: TimeRange, key: str, *columns: str
) -> DataFrame:
    """Return each version's validity period, including ``effective_to``, clipped to the range."""
    start = greatest("effective_from", time_range.start).alias(PERIOD_START_COLUMN)
    end = least(col("effective_to") + interval(MICROSECOND), time_range.end).alias(END)
    versions = history.filter(
        col(key).isNotNull() & (col("effective_to") >= time_range.start)
    )
    return versions.select(key, *columns, start, end).filter(
        col(PERIOD_START_COLUMN) < col(END)
    )


def _build_version_count_timeline(
    history: DataFrame, time_range: TimeRange, count_column: str, key: str, value: str
) -> Timeline:
    """Build a timeline of the number of matching versions for each key and value."""
    versions = _periods(history, time_range, key, value).withColumn(
        count_column, lit(1)
    )
    return Timeline.stacking(versions, key, [count_column], by=[value])


def _build_all_matches_timeline(
    history: DataFrame, time_range: TimeRange, count_column: str, key: str, value: str
) -> Timeline:
    """Build a timeline with the values of all matching versions, plus the gaps where none match."""
    adjusted_history = history.withColumn(
        "effective_to", col("effective_to") - interval(DAY - MICROSECOND)
    )
    coverage = Timeline.of(adjusted_history, key, {"found": lit(True)}, time_range)
    gaps = coverage.periods.filter(col("found").isNull()).drop("found")
    matches = _build_version_count_timeline(
        history, time_range, count_column, key, value
    )
    return Timeline(union_all([matches.periods, gaps]), key, coverage.crowded)


def passport_script_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy blacklist and expired-passport report for all stored days."""
    return legacy_passport_alerts(open_tables(spark, data_dir))


@frees_scratch
def cities_script_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy nightly different-city alerts and their pair counts for all stored days."""
    return legacy_city_alerts(open_tables(spark, data_dir))


@frees_scratch
def amount_script_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy amount-enumeration report for all stored days."""
    return legacy_enumeration_alerts(open_tables(spark, data_dir))


@frees_scratch
def report_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the new fraud report with the legacy report, alert by alert."""
    return compare_reports(open_tables(spark, data_dir))
