"""Restatement of published reports to reflect data that arrived after publication."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from nightledger.defaults import FIRST_PENDING_DATE, LAST_PENDING_DATE
from nightledger.functions.times import DAY, calendar_day, is_in_dates
from nightledger.operators.rows import collect_distinct_dates
from nightledger.plans.intake import DAYS_TO_RESTATE
from nightledger.plans.nightly import NightlyJob
from nightledger.plans.setup import create_scratch_warehouse
from nightledger.rules.enrichment import SUSPECT_COLUMNS
from nightledger.rules.report import REPORT, report_rows
from nightledger.runtime import materialize, scratch_scope
from nightledger.sources.feeds import CapturedFeeds
from nightledger.sources.tables import TableFolder
from nightledger.warehouse.store import Warehouse

REPORT_CHANGES_TABLE = "report_changes"

_ALERT_KEY_COLUMNS = ["trans_id", "event_type"]


def diff_reports(published_df: DataFrame, restated_df: DataFrame) -> DataFrame:
    """Return the ``added``, ``withdrawn`` and ``corrected`` alerts with their latest values."""
    details = struct("event_dt", *SUSPECT_COLUMNS, "report_dt")
    before, after = col("before"), col("after")
    change_kind = (
        when(before.isNull(), "added")
        .when(after.isNull(), "withdrawn")
        .otherwise("corrected")
    )
    return (
        published_df.select(*_ALERT_KEY_COLUMNS, details.alias("before"))
        .join(
            restated_df.select(*_ALERT_KEY_COLUMNS, details.alias("after")),
            _ALERT_KEY_COLUMNS,
            "full",
        )
        .filter(~before.eqNullSafe(after))
        .withColumn("latest", coalesce(after, before))
        .select(*_ALERT_KEY_COLUMNS, change_kind.alias("change_kind"), "latest.*")
    )


def restate_reports(
    warehouse: Warehouse, report_dates: Collection[date] | None = None
) -> DataFrame:
    """Recompute the reports for committed dates (all by default) and return the changes.

    A backdated blacklist entry or dimension version can change a report of any age. Only changed
    dates are overwritten, in the same commit that records the changes in ``report_changes``.
    """
    load = warehouse.begin()
    date_filter = col("report_dt") <= calendar_day(load.watermark(REPORT))
    if report_dates is not None:
        date_filter &= is_in_dates("report_dt", report_dates)
    with scratch_scope(warehouse.spark):
        restated_df = materialize(
            report_rows(load, report_dates).filter(date_filter), "restated"
        )
        diff_df = diff_reports(
            load.read(REPORT, report_dates).filter(date_filter), restated_df
        )
        changes_df = load.append(
            REPORT_CHANGES_TABLE, diff_df.withColumn("commit_no", lit(load.number + 1))
        )
        if changed_dates := collect_distinct_dates(changes_df, "report_dt"):
            load.replace(
                REPORT,
                restated_df.filter(is_in_dates("report_dt", changed_dates)),
                changed_dates,
            )
        load.revise(DAYS_TO_RESTATE, load[DAYS_TO_RESTATE].filter(~date_filter))
    load.commit()
    return changes_df.select(diff_df.columns)


def report_restatement(
    spark: SparkSession,
    data_dir: str,
    start_date: date = FIRST_PENDING_DATE,
    end_date: date = LAST_PENDING_DATE,
) -> DataFrame:
    """Publish historical reports, backfill pending dates, restate all and return the changes."""
    source_tables = TableFolder(spark, data_dir)
    feeds = CapturedFeeds(source_tables)
    warehouse = create_scratch_warehouse(source_tables, start_date - DAY)
    load = warehouse.begin()
    with scratch_scope(spark):
        load.append(REPORT, report_rows(load).filter(col("report_dt") < start_date))
    load.commit()
    NightlyJob(warehouse, feeds, feeds).backfill(start_date, end_date)
    return restate_reports(warehouse)
