"""Fraud detection rules applied to a stream of transactions.

Each job converges to the same rows as its batch rule, regardless of micro-batch boundaries,
late arrivals or duplicates. Dimension histories are resolved once, when a job is created, so
recreate the job after loading them.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull

from nightledger.functions.payments import (
    deduplicate_transactions,
    is_rejected,
    trans_day,
)
from nightledger.functions.times import (
    DAY,
    TimeRange,
    cast_to_date,
    interval,
    is_in_dates,
    slot_index,
    slot_start,
)
from nightledger.operators.rows import collect_distinct_dates, union_all
from nightledger.operators.skew import salted_join
from nightledger.rules.alerts import as_alerts
from nightledger.rules.cities import CITY_WINDOW, get_card_transactions, flag_cities
from nightledger.rules.documents import (
    DEADLINE_COLUMNS,
    has_deadline_by,
    flag_document_violations,
)
from nightledger.rules.enrichment import SUSPECT_COLUMNS, Enrichment
from nightledger.rules.enumeration import (
    ENUMERATION_WINDOW,
    client_attempts,
    flag_enumeration,
    filter_attempts_near_declines,
)
from nightledger.runtime import materialize
from nightledger.sources.tables import Tables, open_tables
from nightledger.streaming.runner import REPLAY_DELIVERIES, StreamJob
from nightledger.warehouse.store import Load, Snapshot, empty_table

BURST_WINDOW = timedelta(minutes=20)
BURST_REJECTS = 3


def document_alerts_job(tables: Tables) -> StreamJob:
    """Build a job that appends blacklist, passport and agreement alerts to ``document_alerts``."""
    columns = (*DEADLINE_COLUMNS, *SUSPECT_COLUMNS)
    enrichment = Enrichment.for_all_time(tables, columns)

    def append_alerts(load: Load, batch: DataFrame) -> None:
        if days := _get_transaction_days(batch):
            candidates = (
                enrichment.applied_to(batch)
                .attach_to_all(*columns)
                .filter(has_deadline_by(days[-1]))
            )
            alerts = as_alerts(flag_document_violations(candidates)).distinct()
            load.append_unseen(
                "document_alerts", alerts, ["trans_id", "event_type"], days
            )

    return StreamJob("document-alerts", append_alerts)


def city_alerts_job(tables: Tables) -> StreamJob:
    """Build a job that appends different-city alerts to ``city_alerts``.

    The two transactions in a pair may arrive in either order.
    """
    enrichment = Enrichment.for_all_time(tables, ["city"])

    def append_alerts(load: Load, batch: DataFrame) -> None:
        days = _get_transaction_days(batch)
        affected_days = _include_adjacent_days(days)
        transactions = get_card_transactions(enrichment.applied_to(batch))
        new_transactions = load.append_unseen(
            "card_uses", transactions, ["trans_id"], days
        )
        time_ranges = _AffectedTimeRanges(new_transactions, "card_num", CITY_WINDOW)
        nearby_transactions = time_ranges.around(load.read("card_uses", affected_days))
        flagged = flag_cities(materialize(nearby_transactions, "nearby-uses"))
        alerts = flagged.withColumnRenamed("trans_date", "event_dt")
        load.append_unseen("city_alerts", alerts, ["trans_id"], affected_days)

    return StreamJob("city-alerts", append_alerts)


def enumeration_alerts_job(tables: Tables) -> StreamJob:
    """Build a job that maintains ``enumeration_alerts``.

    A late attempt may complete or break a chain, but only affects successful transactions in the
    following 20 minutes. Their alerts are deleted and recomputed, which also requires a 20-minute
    lookback. Declines are never retracted, so an attempt that completes or breaks a chain always
    has enough declines nearby to pass the prefilter.
    """
    enrichment = Enrichment.for_all_time(tables, ["client_id"])

    def recompute_alerts(load: Load, batch: DataFrame) -> None:
        days = _get_transaction_days(batch)
        affected_days = _include_adjacent_days(days)
        existing_attempts = load.read("client_attempts", affected_days)
        new_attempts = _append_new_attempts(load, enrichment.applied_to(batch), days)
        attempts = union_all(
            [existing_attempts, new_attempts.withColumn("is_new", lit(True))]
        )
        candidates = materialize(
            filter_attempts_near_declines(attempts), "near-declines"
        )
        time_ranges = _AffectedTimeRanges(
            candidates.filter("is_new"), "client_id", ENUMERATION_WINDOW
        )
        nearby_attempts = time_ranges.around(candidates.drop("is_new"))
        flagged = flag_enumeration(
            materialize(nearby_attempts, "nearby-attempts"), screened=True
        )
        existing_alerts = load.read("enumeration_alerts", affected_days)
        detected_alerts = flagged.withColumnRenamed("trans_date", "event_dt").select(
            existing_alerts.columns
        )
        updated_alerts = time_ranges.affected(materialize(detected_alerts, "chains"))
        unaffected_alerts = time_ranges.unaffected(existing_alerts)
        load.replace(
            "enumeration_alerts",
            unaffected_alerts.unionByName(updated_alerts),
            affected_days,
        )

    return StreamJob("enumeration-alerts", recompute_alerts)


def _append_new_attempts(
    load: Load, enrichment: Enrichment, days: list[date]
) -> DataFrame:
    """Append and return new attempts. Only existing date partitions need a duplicate check."""
    table = "client_attempts"

    def get_attempts(target_days: list[date]) -> DataFrame:
        return client_attempts(
            enrichment, is_in_dates(cast_to_date("trans_date"), target_days)
        )

    appended = [empty_table(load.spark, table)]
    if existing_days := [day for day in days if load.holds(table, [day])]:
        appended.append(
            load.append_unseen(
                table, get_attempts(existing_days), ["trans_id"], existing_days
            )
        )
    if new_days := [day for day in days if day not in existing_days]:
        appended.append(load.append(table, get_attempts(new_days), rebalance=False))
    return union_all(appended)


def terminal_windows_job() -> StreamJob:
    """Build a job that maintains 20-minute window totals per terminal in ``terminal_windows``."""

    def update_totals(load: Load, batch: DataFrame) -> None:
        days = _get_transaction_days(batch)
        terminal_transactions = batch.filter(col("terminal").isNotNull())
        deduplicated = deduplicate_transactions(
            terminal_transactions, "trans_date", "terminal", "amnt", "oper_result"
        )
        increments = load.append_unseen(
            "terminal_uses", deduplicated, ["trans_id"], days
        ).select(
            "terminal",
            slot_start(slot_index("trans_date", BURST_WINDOW), BURST_WINDOW).alias(
                "window_start"
            ),
            lit(1).alias("transactions"),
            when(is_rejected(), 1).otherwise(0).alias("rejects"),
            zeroifnull(when(is_rejected(), col("amnt"))).alias("rejected_amount"),
        )
        combined = load.read("terminal_windows", days).unionByName(increments)
        totals = (
            F.sum(name).alias(name)
            for name in ("transactions", "rejects", "rejected_amount")
        )
        windows = combined.groupBy("terminal", "window_start").agg(*totals)
        load.replace("terminal_windows", windows, days)

    return StreamJob("terminal-windows", update_totals)


class _AffectedTimeRanges:
    """The time range spanned by new transactions for each key and day."""

    def __init__(self, new_transactions: DataFrame, key: str, reach: timedelta):
        self._key = key
        self._reach = interval(reach)
        self._stretches = new_transactions.groupBy(key, trans_day()).agg(
            F.min("trans_date").alias("first_new"),
            F.max("trans_date").alias("last_new"),
        )

    def around(self, transactions: DataFrame) -> DataFrame:
        """Return the transactions within a time range extended by ``reach`` on both sides."""
        return self._join(
            transactions, "trans_date", col("first_new") - self._reach, "left_semi"
        )

    def affected(self, alerts: DataFrame) -> DataFrame:
        """Return the alerts within a time range or up to ``reach`` after it."""
        return self._join(alerts, "event_dt", col("first_new"), "left_semi")

    def unaffected(self, alerts: DataFrame) -> DataFrame:
        return self._join(alerts, "event_dt", col("first_new"), "left_anti")

    def _join(
        self, df: DataFrame, time_column: str, lower_bound: Column, how: str
    ) -> DataFrame:
        in_range = col(time_column).between(lower_bound, col("last_new") + self._reach)
        return salted_join(
            df, self._stretches, self._key, how, spread_by=["trans_id"], where=in_range
        )


def _get_transaction_days(transactions: DataFrame) -> list[date]:
    return collect_distinct_dates(transactions, trans_day())


def _include_adjacent_days(days: list[date]) -> set[date]:
    return {
        nearby_day
        for day in days
        for nearby_day in TimeRange.of_days(day, day).widened(DAY, DAY).days()
    }


def _replay_transactions(
    job: StreamJob, tables: Tables, deliveries: int | None
) -> Snapshot:
    return job.replay(tables["card_transactions"], "file_dt", deliveries)


def stream_document_alerts(
    spark: SparkSession, data_dir: str, deliveries: int | None = REPLAY_DELIVERIES
) -> DataFrame:
    """Apply the three document rules to a transaction stream and return the alert table."""
    tables = open_tables(spark, data_dir)
    return _replay_transactions(document_alerts_job(tables), tables, deliveries)[
        "document_alerts"
    ]


def stream_different_cities(
    spark: SparkSession, data_dir: str, deliveries: int | None = REPLAY_DELIVERIES
) -> DataFrame:
    """Detect card use in different cities across batch and day boundaries and return the alerts."""
    tables = open_tables(spark, data_dir)
    return _replay_transactions(city_alerts_job(tables), tables, deliveries)[
        "city_alerts"
    ]


def stream_amount_enumeration(
    spark: SparkSession, data_dir: str, deliveries: int | None = REPLAY_DELIVERIES
) -> DataFrame:
    """Detect amount enumeration in a transaction stream and return the final alerts."""
    tables = open_tables(spark, data_dir)
    return _replay_transactions(enumeration_alerts_job(tables), tables, deliveries)[
        "enumeration_alerts"
    ]


def stream_terminal_reject_bursts(
    spark: SparkSession, data_dir: str, deliveries: int | None = REPLAY_DELIVERIES
) -> DataFrame:
    """Aggregate a transaction stream by terminal and return windows with a burst of declines."""
    snapshot = _replay_transactions(
        terminal_windows_job(), open_tables(spark, data_dir), deliveries
    )
    return snapshot["terminal_windows"].filter(col("rejects") >= BURST_REJECTS)
