"""Behavioural segmentation of cards, so that a card can be compared with its peers."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    hour,
    lit,
    log,
    log1p,
)

from nightledger.functions.payments import deduplicate_transactions, is_rejected
from nightledger.runtime import materialize
from nightledger.sources.tables import open_tables

NUM_SEGMENTS = 5
NIGHT_END_HOUR = 6

_SEED = 7
_MAX_ITERATIONS = 50
# Fitting stops when no centroid moves by more than this many standard deviations.
_TOLERANCE = 0.01


def build_card_profiles(transactions: DataFrame) -> DataFrame:
    """Compute each card's transaction count, mean log amount, reject rate and night-time share."""
    valid_df = transactions.filter(
        col("card_num").isNotNull() & col("amnt").isNotNull()
    )
    is_night = hour("trans_date") < NIGHT_END_HOUR
    return (
        deduplicate_transactions(
            valid_df,
            "card_num",
            "amnt",
            is_rejected().alias("rejected"),
            is_night.alias("night"),
        )
        .groupBy("card_num")
        .agg(
            count("*").alias("transactions"),
            avg(log1p(F.abs("amnt"))).alias("mean_log_amount"),
            (count_if("rejected") / count("*")).alias("reject_share"),
            (count_if("night") / count("*")).alias("night_share"),
        )
    )


def segment_cards(profiles: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Add each card's ``segment``, found by k-means on the standardised profiles."""
    profiles = materialize(profiles, "card-profiles")
    single_segment_df = profiles.withColumn("segment", lit(0))
    if profiles.isEmpty():
        return single_segment_df
    features = array(
        log("transactions"), "mean_log_amount", "reject_share", "night_share"
    )
    features_df = profiles.withColumn("traits", array_to_vector(features))
    scaler = StandardScaler(inputCol="traits", outputCol="features", withMean=True).fit(
        features_df
    )
    if not scaler.std.numNonzeros():
        return single_segment_df
    scaled_df = scaler.transform(features_df)
    k_means = KMeans(
        k=num_segments,
        predictionCol="segment",
        seed=_SEED,
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
    )
    return (
        k_means.fit(scaled_df).transform(scaled_df).select(*profiles.columns, "segment")
    )


def card_behaviour_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's profile and its assignment to one of five segments."""
    return segment_cards(
        build_card_profiles(open_tables(spark, data_dir)["card_transactions"])
    )
