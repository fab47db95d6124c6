"""Client screening against the passport blacklist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit, struct, when

from nightledger.functions.text import remove_spaces
from nightledger.functions.versions import VERSION_ORDER, is_active, is_open
from nightledger.operators.skew import salted_join
from nightledger.sources.tables import open_tables


def get_blacklisted_passports(blacklist: DataFrame) -> DataFrame:
    """Return each blacklisted passport with its earliest entry date as ``listed_since``."""
    return blacklist.groupBy("passport_num").agg(
        F.min("entry_dt").alias("listed_since")
    )


def get_passport_versions(client_hist: DataFrame) -> DataFrame:
    """Return versions with a non-null client ID, normalizing passports to the blacklist format."""
    valid_df = client_hist.filter(col("client_id").isNotNull())
    return valid_df.withColumn("passport_num", remove_spaces("passport_num"))


def join_passport_holders(
    client_hist: DataFrame, passports: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join client versions, including closed and deleted ones, to ``passports`` by number."""
    versions_df = get_passport_versions(client_hist)
    return salted_join(
        versions_df, passports, "passport_num", how, spread_by=["row_id"]
    )


def find_blacklisted_clients(client_hist: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Return each client who ever held a blacklisted passport, with the earliest entry date."""
    matches_df = join_passport_holders(
        client_hist, get_blacklisted_passports(blacklist)
    )
    return matches_df.groupBy("client_id").agg(
        F.min("listed_since").alias("listed_since")
    )


def screen_clients(client_hist: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Return blacklisted clients, their matching passport count and whether they still hold one."""
    is_blacklisted = col("listed_since").isNotNull()
    version_status = struct(
        *VERSION_ORDER, (is_active() & is_blacklisted).alias("holds")
    )
    return (
        join_passport_holders(client_hist, get_blacklisted_passports(blacklist), "left")
        .filter(is_blacklisted | is_open())
        .groupBy("client_id")
        .agg(
            F.min("listed_since").alias("listed_since"),
            count_distinct(when(is_blacklisted, col("passport_num"))).alias(
                "listed_passports"
            ),
            coalesce(F.max(when(is_open(), version_status))["holds"], lit(False)).alias(
                "holds_listed"
            ),
        )
        .filter(is_blacklisted)
    )


def blacklisted_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen the full client history against the full blacklist."""
    tables = open_tables(spark, data_dir)
    return screen_clients(tables["client_hist"], tables["passport_blacklist"])
