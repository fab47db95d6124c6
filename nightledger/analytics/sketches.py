"""Approximate aggregations using mergeable, bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from nightledger.functions.payments import (
    deduplicate_transactions,
    coalesce_unknown,
    trans_day,
)
from nightledger.rules.cities import filter_with_card_and_city
from nightledger.rules.enrichment import Enrichment
from nightledger.sources.tables import open_tables

# 2**14 registers give a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14
_DAYS_PER_WEEK = 7

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an estimated quantile is at most 1/accuracy.
_QUANTILE_ACCURACY = 10_000

# This many counters keeps the count error below 0.1% of a day's transactions. The threshold
# therefore includes every card with a share of at least 1% and none with less than 0.5%.
_HEAVY_HITTER_COUNTERS = 3_000
HEAVY_HITTER_MIN_SHARE = 0.0075


def estimate_active_cards(transactions: DataFrame) -> DataFrame:
    """Estimate daily and trailing-week distinct cards per city from daily HLL sketches."""
    daily_sketches = transactions.groupBy("city", trans_day()).agg(
        hll_sketch_agg(xxhash64("card_num"), _HLL_LOG_REGISTERS).alias("sketch")
    )
    same_day_estimate = when(col("days_later") == 0, hll_sketch_estimate("sketch"))
    return (
        daily_sketches.withColumn(
            "days_later", explode(lit(list(range(_DAYS_PER_WEEK))))
        )
        .groupBy("city", date_add("trans_day", "days_later").alias("trans_day"))
        .agg(
            F.max(same_day_estimate).alias("cards_day"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("cards_week"),
        )
        .filter(col("cards_day").isNotNull())
    )


def estimate_amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate amount quantiles per operation type and result."""
    with_amount = transactions.filter(col("amnt").isNotNull())
    estimates = percentile_approx("amnt", list(QUANTILES.values()), _QUANTILE_ACCURACY)
    return (
        deduplicate_transactions(
            with_amount,
            coalesce_unknown("oper_type"),
            coalesce_unknown("oper_result"),
            "amnt",
        )
        .groupBy("oper_type", "oper_result")
        .agg(
            count("*").alias("transactions"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def find_heavy_hitter_cards(transactions: DataFrame) -> DataFrame:
    """Return cards whose estimated share of a day's transactions meets the threshold."""
    with_card = transactions.filter(col("card_num").isNotNull())
    max_candidates = lit(2 * round(1 / HEAVY_HITTER_MIN_SHARE))
    top_cards = call_function(
        "approx_top_k", "card_num", max_candidates, lit(_HEAVY_HITTER_COUNTERS)
    )
    return (
        deduplicate_transactions(with_card, trans_day(), "card_num")
        .groupBy("trans_day")
        .agg(count("*").alias("day_transactions"), top_cards.alias("cards"))
        .select("*", inline("cards").alias("card_num", "estimated_count"))
        .filter(
            col("estimated_count") >= HEAVY_HITTER_MIN_SHARE * col("day_transactions")
        )
        .select("trans_day", "card_num", "day_transactions", "estimated_count")
    )


def approx_active_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct cards per city for each day and its trailing week."""
    enrichment = Enrichment(open_tables(spark, data_dir), ["city"])
    return estimate_active_cards(
        filter_with_card_and_city(enrichment.attach_to_all("city"))
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of amounts, for use in setting limits."""
    return estimate_amount_quantiles(open_tables(spark, data_dir)["card_transactions"])


def approx_heavy_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return estimated counts for cards with about 1% or more of a day's transactions."""
    return find_heavy_hitter_cards(open_tables(spark, data_dir)["card_transactions"])
