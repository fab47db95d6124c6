"""Summaries of the fraud report. ``alerts`` is always a DataFrame of flagged transactions."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    bit_count,
    bit_get,
    bit_or,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    create_map,
    desc,
    explode,
    inline,
    lag,
    lit,
    map_from_arrays,
    row_number,
    struct,
    try_divide,
    when,
)

from nightledger.functions.payments import is_successful, total_amount
from nightledger.functions.times import DAY, cast_to_date, interval
from nightledger.operators.rows import union_all
from nightledger.rules.enrichment import Enrichment
from nightledger.rules.report import (
    RULE_INPUTS,
    flag_all,
    flagged_transactions,
    rule_inputs,
)
from nightledger.runtime import frees_scratch
from nightledger.schemas import EVENT_TYPES
from nightledger.sources.tables import open_tables

TOP_SUSPECTS = 100


def aggregate_daily_alerts(alerts: DataFrame) -> DataFrame:
    """Aggregate alert counts, suspect counts and successful amounts by day and event type."""
    return alerts.groupBy(
        cast_to_date("trans_date").alias("report_dt"), "event_type"
    ).agg(
        count("*").alias("alerts"),
        count_distinct("client_id").alias("suspects"),
        count_if(col("client_id").isNull()).alias("unidentified"),
        total_amount(is_successful()).alias("success_amount"),
    )


def rank_suspects(alerts: DataFrame, top: int) -> DataFrame:
    """Return the ``top`` clients ranked by distinct rules triggered, then by alert count."""
    per_client = (
        alerts.filter(col("client_id").isNotNull())
        .groupBy("client_id")
        .agg(
            bit_count(bit_or(_event_type_bitmask())).alias("rules_hit"),
            count("*").alias("alerts"),
            F.min("trans_date").alias("first_alert"),
            F.max("trans_date").alias("last_alert"),
        )
    )
    sort_cols = [desc("rules_hit"), desc("alerts"), asc("client_id")]
    rank = row_number().over(Window.orderBy(*sort_cols)).alias("suspect_rank")
    # Apply the limit first so the unpartitioned window only processes the top rows.
    return (
        per_client.orderBy(*sort_cols)
        .limit(top)
        .select("client_id", rank, *per_client.columns[1:])
    )


def compute_rule_overlap(alerts: DataFrame) -> DataFrame:
    """For each pair of rules, count the transactions and clients that triggered both."""
    entity_ids = create_map(
        lit("transactions"), "trans_id", lit("clients"), "client_id"
    )
    entity_masks = (
        alerts.select(
            explode(entity_ids).alias("kind", "id"), _event_type_bitmask().alias("bit")
        )
        .filter(col("id").isNotNull())
        .groupBy("kind", "id")
        .agg(bit_or("bit").alias("bits"))
    )

    def count_overlap(type_a: str, type_b: str) -> Column:
        pair_mask = 1 << EVENT_TYPES.index(type_a) | 1 << EVENT_TYPES.index(type_b)
        has_both = col("bits").bitwiseAND(pair_mask) == pair_mask
        counts = (
            count_if(has_both & (col("kind") == kind)).alias(f"shared_{kind}")
            for kind in ("transactions", "clients")
        )
        return struct(lit(type_a).alias("type_a"), lit(type_b).alias("type_b"), *counts)

    pairs = [count_overlap(*pair) for pair in combinations(sorted(EVENT_TYPES), 2)]
    return entity_masks.agg(array(*pairs).alias("pairs")).select(inline("pairs"))


def compute_terminal_alert_rates(
    transactions: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Compute the fraction of each terminal's transactions flagged by any rule.

    ``transactions`` must already be deduplicated.
    """
    terminal_transactions = transactions.filter(col("terminal").isNotNull())
    totals = terminal_transactions.groupBy("terminal").agg(
        count("*").alias("transactions")
    )
    flagged = alerts.groupBy("terminal").agg(
        count_distinct("trans_id").alias("flagged"),
        count_distinct("card_num").alias("flagged_cards"),
    )
    rates = totals.join(flagged, "terminal", "left").fillna(
        0, ["flagged", "flagged_cards"]
    )
    return rates.withColumn("flagged_share", col("flagged") / col("transactions"))


def group_alerts_into_cases(alerts: DataFrame) -> DataFrame:
    """Sessionize each client's alerts into cases, starting a new case after a gap over 24 hours.

    Alerts on the same calendar day always share a case, so they are pre-aggregated and the
    window runs over at most one row per client and day.
    """
    daily_alerts = (
        alerts.filter(col("client_id").isNotNull())
        .groupBy("client_id", cast_to_date("trans_date").alias("day"))
        .agg(
            F.min("trans_date").alias("first"),
            F.max("trans_date").alias("last"),
            count("*").alias("alerts"),
            count_distinct("trans_id").alias("transactions"),
            bit_or(_event_type_bitmask()).alias("bits"),
        )
    )
    client_window = Window.partitionBy("client_id").orderBy("day")
    starts_new_case = col("first") - lag("last").over(client_window) > interval(DAY)
    triggered_types = (
        when(bit_get(bit_or("bits"), lit(EVENT_TYPES.index(name))) == 1, name)
        for name in sorted(EVENT_TYPES)
    )
    return (
        daily_alerts.withColumn("after_pause", starts_new_case)
        .withColumn("case", count_if("after_pause").over(client_window))
        .groupBy("client_id", "case")
        .agg(
            F.min("first").alias("case_start"),
            F.max("last").alias("case_end"),
            F.sum("alerts").alias("alerts"),
            F.sum("transactions").alias("transactions"),
            concat_ws("|", *triggered_types).alias("event_types"),
        )
        .drop("case")
    )


def compute_rule_precision_recall(
    transactions: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Compute each rule's precision and recall against the ``is_fraud`` labels."""
    frauds = transactions.filter("is_fraud").select("is_fraud")
    fraud_count = count_if(col("event_type").isNull())

    def score_rule(event_type: str) -> Column:
        matches_type = col("event_type") == event_type
        reviewed = count_if(matches_type & col("is_fraud").isNotNull())
        confirmed = count_if(matches_type & col("is_fraud"))
        return struct(
            lit(event_type).alias("event_type"),
            count_if(matches_type).alias("alerts"),
            reviewed.alias("reviewed"),
            confirmed.alias("confirmed"),
            try_divide(confirmed, reviewed).alias("precision_rate"),
            try_divide(confirmed, fraud_count).alias("recall_rate"),
        )

    labels = union_all([alerts.select("event_type", "is_fraud"), frauds])
    return labels.agg(array(*map(score_rule, EVENT_TYPES)).alias("rules")).select(
        inline("rules")
    )


def _event_type_bitmask() -> Column:
    """Map each event type to a bit, so sets of types can be aggregated cheaply as a bitmask."""
    bits = [1 << index for index in range(len(EVENT_TYPES))]
    return map_from_arrays(lit(list(EVENT_TYPES)), lit(bits))[col("event_type")]


@frees_scratch
def alerts_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily fraud report totals per event type."""
    return aggregate_daily_alerts(flagged_transactions(open_tables(spark, data_dir)))


@frees_scratch
def top_suspects(
    spark: SparkSession, data_dir: str, top: int = TOP_SUSPECTS
) -> DataFrame:
    """Return the highest-priority clients for investigation."""
    return rank_suspects(flagged_transactions(open_tables(spark, data_dir)), top)


@frees_scratch
def rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of flagged transactions and clients shared by each pair of rules."""
    return compute_rule_overlap(flagged_transactions(open_tables(spark, data_dir)))


@frees_scratch
def alert_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's alerts grouped into investigation cases."""
    return group_alerts_into_cases(flagged_transactions(open_tables(spark, data_dir)))


@frees_scratch
def terminal_alert_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rate of flagged transactions per terminal."""
    inputs = rule_inputs(
        Enrichment(open_tables(spark, data_dir), RULE_INPUTS), ["terminal"]
    )
    return compute_terminal_alert_rates(inputs, flag_all(inputs))


@frees_scratch
def rule_review_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rule's precision and recall against the investigators' fraud labels."""
    inputs = rule_inputs(
        Enrichment(open_tables(spark, data_dir), RULE_INPUTS), ["is_fraud"]
    )
    return compute_rule_precision_recall(inputs, flag_all(inputs))
