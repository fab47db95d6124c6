"""Impact of late-arriving data on daily completeness and on the fraud report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    datediff,
    desc,
    explode,
    greatest,
    lag,
    lead,
    least,
    row_number,
)

from nightledger.functions.payments import deduplicate_transactions, trans_day
from nightledger.functions.times import cast_to_date, interval, slot_index
from nightledger.operators.rows import union_all
from nightledger.operators.skew import salted_join
from nightledger.rules.cities import CITY_WINDOW, flag_cities, filter_with_card_and_city
from nightledger.rules.documents import (
    AGREEMENT_RULE,
    BLACKLIST_RULE,
    PASSPORT_RULE,
    flag_document_violations,
)
from nightledger.rules.enrichment import Enrichment
from nightledger.rules.enumeration import MIN_DECLINES, flag_enumeration
from nightledger.rules.report import RULE_INPUTS, rule_inputs
from nightledger.rules.screening import join_passport_holders
from nightledger.runtime import frees_scratch, materialize, run_concurrently
from nightledger.sources.tables import Tables, open_tables

_ALERT_COLUMNS = ("trans_id", "event_type", "trans_date", "file_dt")


def find_late_alerts(tables: Tables) -> DataFrame:
    """Find alerts whose transaction or evidence arrived after the report date."""
    inputs = rule_inputs(Enrichment(tables, RULE_INPUTS), ["file_dt"])
    alerts = run_concurrently(
        inputs.sparkSession,
        lambda: flag_document_violations(
            inputs, [PASSPORT_RULE, AGREEMENT_RULE]
        ).select(*_ALERT_COLUMNS),
        lambda: _with_blacklist_arrival_date(
            flag_document_violations(inputs, [BLACKLIST_RULE]), tables
        ),
        lambda: _with_city_pair_arrival_date(flag_cities(inputs), inputs),
        lambda: flag_enumeration(inputs, details=_decline_chain_arrival_date).select(
            *_ALERT_COLUMNS, "evidence_dt"
        ),
    )
    dated_alerts = union_all(alerts).select(
        "trans_id",
        "event_type",
        cast_to_date("trans_date").alias("report_dt"),
        greatest("file_dt", "evidence_dt").alias("known_dt"),
    )
    return dated_alerts.filter(col("known_dt") > col("report_dt"))


def _decline_chain_arrival_date(window: WindowSpec) -> dict[str, Column]:
    """Compute ``evidence_dt`` as the latest file date among the chain's declines."""
    arrival_dates = (
        lag("file_dt", offset + 1).over(window) for offset in range(MIN_DECLINES)
    )
    return {"evidence_dt": greatest(*arrival_dates)}


def _with_blacklist_arrival_date(alerts: DataFrame, tables: Tables) -> DataFrame:
    """Add the earliest file date of any blacklist entry effective on the transaction date."""
    client_window = Window.partitionBy("client_id").orderBy("entry_dt")
    entry_periods = (
        join_passport_holders(tables["client_hist"], tables["passport_blacklist"])
        .groupBy("client_id", "entry_dt")
        .agg(F.min("first_file_dt").alias("shown"))
        .withColumn("evidence_dt", F.min("shown").over(client_window))
        .withColumn("next_entry", lead("entry_dt").over(client_window))
    )
    day = cast_to_date("trans_date")
    next_entry = col("next_entry")
    in_period = (col("entry_dt") <= day) & (next_entry.isNull() | (day < next_entry))
    dated_alerts = salted_join(
        alerts, entry_periods, "client_id", spread_by=["trans_id"], where=in_period
    )
    return dated_alerts.select(*_ALERT_COLUMNS, "evidence_dt")


def _with_city_pair_arrival_date(
    alerts: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Add the earliest file date of any matching transaction in another city.

    Matches fall in the alert's hourly bucket or the next one. Per card, bucket and file, the two
    cities seen earliest and the two seen latest are enough to determine whether a match exists.
    """

    def build_hour_key(offset: int = 0) -> Column:
        return concat_ws(
            ":", slot_index("trans_date", CITY_WINDOW) + offset, "card_num"
        )

    bucketed_alerts = materialize(
        alerts.select(
            *_ALERT_COLUMNS,
            "city",
            explode(array(build_hour_key(), build_hour_key(1))).alias("hour"),
        ),
        "alerts",
    )
    file_window = Window.partitionBy("hour", "partner_dt")
    earliest_rank = row_number().over(file_window.orderBy("first"))
    latest_rank = row_number().over(file_window.orderBy(desc("last")))
    visits = (
        filter_with_card_and_city(transactions)
        .groupBy(
            build_hour_key().alias("hour"), col("file_dt").alias("partner_dt"), "city"
        )
        .agg(F.min("trans_date").alias("first"), F.max("trans_date").alias("last"))
        .join(bucketed_alerts.select("hour").distinct(), "hour", "left_semi")
        .withColumn("rank", least(earliest_rank, latest_rank))
        .filter(col("rank") <= 2)
        .withColumnRenamed("city", "partner_city")
    )
    has_match = (
        (col("partner_city") != col("city"))
        & (col("last") >= col("trans_date"))
        & (col("first") <= col("trans_date") + interval(CITY_WINDOW))
    )
    matches = salted_join(
        bucketed_alerts, visits, "hour", spread_by=["trans_id"], where=has_match
    )
    return matches.groupBy(*_ALERT_COLUMNS).agg(
        F.min("partner_dt").alias("evidence_dt")
    )


def compute_delivery_completeness(transactions: DataFrame) -> DataFrame:
    """Compute the cumulative fraction of each day's transactions delivered by each file date."""
    day_window = Window.partitionBy("trans_day")
    cumulative_count = F.sum("transactions").over(day_window.orderBy("file_dt"))
    return (
        deduplicate_transactions(transactions, trans_day(), "file_dt")
        .groupBy(
            "trans_day", "file_dt", datediff("file_dt", "trans_day").alias("delay_days")
        )
        .agg(count("*").alias("transactions"))
        .withColumn(
            "delivered_share", cumulative_count / F.sum("transactions").over(day_window)
        )
    )


@frees_scratch
def late_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts that their nightly run missed due to late data, for restating past reports."""
    return find_late_alerts(open_tables(spark, data_dir))


def late_delivery_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completeness of each day's transactions after each nightly delivery."""
    return compute_delivery_completeness(
        open_tables(spark, data_dir)["card_transactions"]
    )
