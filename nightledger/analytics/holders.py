"""Cardholder reports: point-in-time snapshots, ownership history and expiring documents."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, greatest, lit

from nightledger.defaults import FIRST_PENDING_DATE, SNAPSHOT_TIMESTAMP
from nightledger.dimensions import ACCOUNTS, CARDS, CLIENTS, Dimension
from nightledger.functions.times import ALL_TIME, timestamp_literal
from nightledger.functions.versions import VERSION_ORDER, is_effective_at, is_active
from nightledger.operators.periods import END, PERIOD_START_COLUMN
from nightledger.operators.rows import get_last_per_key
from nightledger.operators.scd2 import get_current_versions
from nightledger.operators.skew import HotKeys, salted_join
from nightledger.operators.timeline import Timeline
from nightledger.runtime import run_concurrently
from nightledger.sources.tables import Tables, open_tables

NOTICE_DAYS = 30


def get_card_holders_as_of(tables: Tables, at: datetime) -> DataFrame:
    """Return the cards effective as of ``at``, left-joined to their account and client."""

    def get_snapshot(dimension: Dimension, *columns: str) -> DataFrame:
        key = dimension.key
        is_deleted = (~is_active()).alias(f"{dimension.dataset}_deleted")
        versions = tables[dimension.history].filter(
            is_effective_at(timestamp_literal(at))
        )
        candidates = versions.dropna(subset=[key]).select(
            key, *VERSION_ORDER, is_deleted, *columns
        )
        return get_last_per_key(candidates, [key], VERSION_ORDER).drop(*VERSION_ORDER)

    cards = get_snapshot(CARDS, "account_num")
    accounts = get_snapshot(ACCOUNTS, "valid_to", "client")
    clients = get_snapshot(CLIENTS, "passport_num", "phone").withColumn(
        "client", col("client_id")
    )
    hot_clients, hot_accounts = _hot_references(tables)
    account_holders = salted_join(
        accounts, clients, "client", "left", spread_by=["account_num"], hot=hot_clients
    )
    card_holders = salted_join(
        cards,
        account_holders,
        "account_num",
        "left",
        spread_by=["card_num"],
        hot=hot_accounts,
    )
    any_deleted = greatest("cards_deleted", "accounts_deleted", "clients_deleted")
    holder_cols = ("client_id", "passport_num", "phone")
    return card_holders.select(
        "card_num",
        "account_num",
        "valid_to",
        *holder_cols,
        any_deleted.alias("any_deleted"),
    )


def build_ownership_periods(tables: Tables) -> DataFrame:
    """Build each card's maximal contiguous periods with the same account and client."""

    def build_timeline(
        dimension: Dimension, join_key: str, column_map: dict[str, str]
    ) -> Timeline:
        history = tables[dimension.history].withColumn(join_key, col(dimension.key))
        columns = {name: col(column) for name, column in column_map.items()}
        timeline = Timeline.of(history, join_key, columns, ALL_TIME)
        # Merge periods early so changes to unrelated attributes don't fan out in the joins.
        return timeline.merged() if timeline.crowded else timeline

    card_cols = {
        "card_num": "card_num",
        "account_num": "account_num",
        "account": "account_num",
    }
    cards, accounts, clients, (hot_clients, hot_accounts) = run_concurrently(
        tables["card_hist"].sparkSession,
        lambda: build_timeline(CARDS, "card", card_cols),
        lambda: build_timeline(ACCOUNTS, "account", {"client": "client"}),
        lambda: build_timeline(CLIENTS, "client", {"client_id": "client_id"}),
        lambda: _hot_references(tables),
    )
    ownership = cards.followed_by(
        accounts.followed_by(clients, hot_clients), hot_accounts
    ).merged()
    effective_periods = ownership.periods.filter(col("card_num").isNotNull())
    return effective_periods.select(
        "card_num", PERIOD_START_COLUMN, END, "account_num", "client_id"
    )


def find_expiring_documents(tables: Tables, today: date, notice_days: int) -> DataFrame:
    """Find current passports and agreements expiring within ``notice_days``, with client phones."""
    clients = get_current_versions(
        tables["client_hist"], "client_id", "passport_valid_to", "phone"
    )
    accounts = get_current_versions(
        tables["account_hist"], "account_num", "valid_to", "client"
    )

    def select_expiring(
        versions: DataFrame,
        document_type: str,
        key_col: str,
        expiry_col: str,
        *extra_cols: Column | str,
    ) -> DataFrame:
        days_left = datediff(expiry_col, lit(today))
        return versions.filter(is_active() & days_left.between(0, notice_days)).select(
            lit(document_type).alias("document"),
            col(key_col).alias("entity_key"),
            col(expiry_col).alias("expires_on"),
            days_left.alias("days_left"),
            *extra_cols,
        )

    passports = select_expiring(
        clients, "passport", "client_id", "passport_valid_to", "client_id", "phone"
    )
    agreements = salted_join(
        select_expiring(
            accounts,
            "agreement",
            "account_num",
            "valid_to",
            col("client").alias("client_id"),
        ),
        clients.filter(is_active()).select("client_id", "phone"),
        "client_id",
        "left",
        spread_by=["entity_key"],
        hot=HotKeys.find(tables["account_hist"], "client"),
    )
    return passports.unionByName(agreements)


def _hot_references(tables: Tables) -> list[HotKeys]:
    """Find skewed foreign keys: clients with many accounts and accounts with many cards."""
    return run_concurrently(
        tables["card_hist"].sparkSession,
        lambda: HotKeys.find(tables["account_hist"], "client"),
        lambda: HotKeys.find(tables["card_hist"], "account_num"),
    )


def card_holders_as_of(
    spark: SparkSession, data_dir: str, at: datetime = SNAPSHOT_TIMESTAMP
) -> DataFrame:
    """Return a point-in-time snapshot of all cards with their account and holder."""
    return get_card_holders_as_of(open_tables(spark, data_dir), at)


def card_owner_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the card, account and client histories into card ownership periods."""
    return build_ownership_periods(open_tables(spark, data_dir))


def expiring_documents(
    spark: SparkSession,
    data_dir: str,
    today: date = FIRST_PENDING_DATE,
    notice_days: int = NOTICE_DAYS,
) -> DataFrame:
    """Return passports and agreements that expire soon, before they start triggering alerts."""
    return find_expiring_documents(open_tables(spark, data_dir), today, notice_days)
