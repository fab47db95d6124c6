"""Passport blacklist reports: client exposure, shared passports and near matches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    length,
    lit,
    overlay,
    sequence,
    xxhash64,
)

from nightledger.functions.payments import (
    deduplicate_transactions,
    is_successful,
    total_amount,
)
from nightledger.functions.times import start_of_day
from nightledger.functions.versions import is_active
from nightledger.operators.rows import union_all
from nightledger.operators.scd2 import get_current_versions
from nightledger.rules.enrichment import Enrichment
from nightledger.rules.screening import (
    join_passport_holders,
    find_blacklisted_clients,
    get_blacklisted_passports,
    get_passport_versions,
)
from nightledger.sources.tables import Tables, open_tables


def compute_blacklist_exposure(tables: Tables) -> DataFrame:
    """Count and sum each blacklisted client's successful transactions before and since listing."""
    client_cols = ("client_id", "listed_since")
    successful = tables["card_transactions"].filter(is_successful())
    is_blacklisted = col("listed_since").isNotNull()
    enriched = Enrichment(
        tables, client_cols, successful, of_interest=is_blacklisted
    ).attach_to_all(*client_cols)
    deduplicated = deduplicate_transactions(
        enriched.filter(is_blacklisted), *client_cols, "trans_date", "amnt"
    )
    blacklisted_clients = find_blacklisted_clients(
        tables["client_hist"], tables["passport_blacklist"]
    )
    is_before_listing = col("trans_date") < start_of_day("listed_since")
    return (
        union_all([deduplicated, blacklisted_clients])
        .groupBy(*client_cols)
        .agg(
            count_if(is_before_listing).alias("count_before"),
            total_amount(is_before_listing).alias("amount_before"),
            count_if(~is_before_listing).alias("count_since"),
            total_amount(~is_before_listing).alias("amount_since"),
        )
    )


def find_shared_passports(client_hist: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Find passports that appear in the history of two or more clients."""
    versions = get_passport_versions(client_hist)
    current_holders = get_current_versions(
        versions, "client_id", "passport_num"
    ).filter(is_active())
    all_holders = union_all(
        [
            versions.select("client_id", "passport_num"),
            current_holders.withColumn("now", lit(True)),
        ]
    )
    return (
        all_holders.filter(col("passport_num").isNotNull())
        .groupBy("passport_num")
        .agg(
            count_distinct("client_id").alias("holders"),
            count("now").alias("current_holders"),
        )
        .filter(col("holders") > 1)
        .join(get_blacklisted_passports(blacklist), "passport_num", "left")
        .withColumnRenamed("passport_num", "passport")
    )


def find_blacklist_near_matches(
    client_hist: DataFrame, blacklist: DataFrame
) -> DataFrame:
    """Find client passports at Hamming distance 1 from a blacklisted passport.

    Two such passports are equal once the differing character is masked. Joining on the hash of
    each masked variant finds every pair without a cross join.
    """
    client_passports = (
        get_passport_versions(client_hist).select("passport_num").dropna().distinct()
    )
    blacklisted = get_blacklisted_passports(blacklist).withColumnRenamed(
        "passport_num", "listed_passport"
    )

    def mask_character(passport_col: str) -> Column:
        return overlay(passport_col, lit(" "), "diff_position", lit(1))

    def explode_variants(passports: DataFrame, passport_col: str) -> DataFrame:
        positions = explode(sequence(lit(1), length(passport_col)))
        exploded = passports.withColumn("diff_position", positions)
        return exploded.withColumn("variant", xxhash64(mask_character(passport_col)))

    near_matches = (
        explode_variants(client_passports, "passport_num")
        .join(
            explode_variants(blacklisted, "listed_passport"),
            ["variant", "diff_position"],
        )
        .filter(col("passport_num") != col("listed_passport"))
        .filter(mask_character("passport_num") == mask_character("listed_passport"))
    )
    passport = col("passport_num").alias("passport")
    output_cols = (
        "client_id",
        passport,
        "listed_passport",
        "diff_position",
        "listed_since",
    )
    return (
        join_passport_holders(client_hist, near_matches).select(*output_cols).distinct()
    )


def blacklist_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each blacklisted client's transaction totals before and since the listing date."""
    return compute_blacklist_exposure(open_tables(spark, data_dir))


def shared_passports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passports shared by multiple clients, where one blacklist entry flags every holder."""
    tables = open_tables(spark, data_dir)
    return find_shared_passports(tables["client_hist"], tables["passport_blacklist"])


def blacklist_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clients whose passport differs from a blacklisted one by a single character."""
    tables = open_tables(spark, data_dir)
    return find_blacklist_near_matches(
        tables["client_hist"], tables["passport_blacklist"]
    )
