"""Per-card detection of unusually high amounts using the median absolute deviation (MAD)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from nightledger.defaults import FIRST_SCORED_DATE
from nightledger.functions.payments import deduplicate_transactions, is_successful
from nightledger.functions.times import timestamp_literal
from nightledger.operators.medians import compute_lower_medians
from nightledger.operators.skew import salted_join, collapse_hot_key_duplicates
from nightledger.runtime import frees_scratch, materialize
from nightledger.schemas import AMOUNT_TYPE
from nightledger.sources.tables import open_tables

MIN_BASELINE_TRANSACTIONS = 5
OUTLIER_MAD_MULTIPLIER = 10


def compute_amount_baselines(transactions: DataFrame) -> DataFrame:
    """Compute the exact median amount and MAD for each card with enough transactions."""
    amount_counts = materialize(
        transactions.groupBy("card_num", "amnt").agg(
            count_distinct("trans_id").alias("uses")
        ),
        "card-amounts",
    )
    card_counts = amount_counts.groupBy("card_num").agg(F.sum("uses").alias("uses"))
    medians = (
        compute_lower_medians(amount_counts, "card_num", "amnt", "uses")
        .withColumnRenamed("amnt", "usual_amount")
        .join(
            card_counts.filter(col("uses") >= MIN_BASELINE_TRANSACTIONS),
            "card_num",
            "left_semi",
        )
    )
    medians = materialize(medians, "usual-amounts")
    abs_deviation = F.abs(col("amnt") - col("usual_amount")).cast(AMOUNT_TYPE)
    deviations = salted_join(
        amount_counts, medians, "card_num", spread_by=["amnt"]
    ).select("card_num", abs_deviation.alias("usual_spread"), "uses")
    mads = compute_lower_medians(
        materialize(deviations, "distances"), "card_num", "usual_spread", "uses"
    )
    return medians.join(mads, "card_num")


def find_amount_outliers(transactions: DataFrame, first_scored_day: date) -> DataFrame:
    """Return transactions on or after ``first_scored_day`` that far exceed the card's baseline.

    The baseline is computed from the card's successful transactions before that day.
    """
    payments = transactions.filter(col("card_num").isNotNull() & (col("amnt") > 0))
    is_before_cutoff = col("trans_date") < timestamp_literal(first_scored_day)
    baselines = compute_amount_baselines(
        payments.filter(is_before_cutoff & is_successful())
    )
    is_outlier = col("amnt") > col("usual_amount") + OUTLIER_MAD_MULTIPLIER * col(
        "usual_spread"
    )
    candidates = collapse_hot_key_duplicates(
        payments.filter(~is_before_cutoff), "trans_id"
    )
    outliers = salted_join(
        candidates, baselines, "card_num", spread_by=["trans_id"], where=is_outlier
    )
    return deduplicate_transactions(
        outliers, "card_num", "amnt", "usual_amount", "usual_spread"
    )


@frees_scratch
def card_amount_outliers(
    spark: SparkSession, data_dir: str, first_scored_day: date = FIRST_SCORED_DATE
) -> DataFrame:
    """Fit per-card amount baselines before ``first_scored_day`` and flag outliers from then on."""
    return find_amount_outliers(
        open_tables(spark, data_dir)["card_transactions"], first_scored_day
    )
