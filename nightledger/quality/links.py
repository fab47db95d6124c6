"""Referential integrity checks for orphan foreign keys and references to deleted entities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_distinct, inline, lit, struct

from nightledger.dimensions import ACCOUNTS, CARDS, CLIENTS, TERMINALS, Dimension
from nightledger.operators.rows import union_all
from nightledger.operators.skew import salted_join, collapse_hot_key_duplicates
from nightledger.rules.enrichment import Enrichment
from nightledger.runtime import map_concurrently, materialize
from nightledger.sources.tables import Tables, open_tables

# Declared foreign keys, as (name, referencing table, referencing column, target dimension).
FOREIGN_KEYS = (
    ("transaction_card", "card_transactions", "card_num", CARDS),
    ("transaction_terminal", "card_transactions", "terminal", TERMINALS),
    ("card_account", "card_hist", "account_num", ACCOUNTS),
    ("account_client", "account_hist", "client", CLIENTS),
)

# For each dataset, the enriched columns holding its key and its tombstone's start time.
_TOMBSTONE_COLUMNS = {
    CARDS.dataset: ("card_num", "card_deleted_since"),
    ACCOUNTS.dataset: ("account_num", "account_deleted_since"),
    CLIENTS.dataset: ("client_id", "client_deleted_since"),
    TERMINALS.dataset: ("terminal", "terminal_deleted_since"),
}


def find_orphan_keys(
    tables: Tables, fk_name: str, table: str, column: str, target: Dimension
) -> DataFrame:
    """Return foreign key values that never appear in the target dimension's history."""
    id_col, time_col = (
        ("trans_id", "trans_date")
        if table == "card_transactions"
        else ("row_id", "effective_from")
    )
    child_df = tables[table].select(col(column).alias("missing_key"), id_col, time_col)
    child_df = child_df.filter(col("missing_key").isNotNull())
    parent_keys_df = (
        tables[target.history].select(col(target.key).alias("missing_key")).distinct()
    )
    # Anti-join the distinct keys first, then join the few orphan keys back to the child rows.
    orphan_keys_df = (
        child_df.select("missing_key")
        .distinct()
        .join(parent_keys_df, "missing_key", "left_anti")
    )
    orphan_keys_df = materialize(orphan_keys_df, "missing-keys")
    return (
        salted_join(
            collapse_hot_key_duplicates(child_df, id_col),
            orphan_keys_df,
            "missing_key",
            spread_by=[id_col],
        )
        .groupBy(lit(fk_name).alias("link"), "missing_key")
        .agg(
            count_distinct(id_col).alias("referrers"),
            F.min(time_col).alias("first_seen"),
        )
    )


def find_transactions_after_deletion(tables: Tables) -> DataFrame:
    """Return one row per transaction and entity whose version at that time was a tombstone."""
    deleted_since_cols = [
        deleted_since_col for _, deleted_since_col in _TOMBSTONE_COLUMNS.values()
    ]
    columns = ("account_num", "client_id", *deleted_since_cols)
    enrichment = Enrichment(tables, columns)
    entity_structs = (
        struct(
            lit(dataset).alias("dataset"),
            "trans_date",
            col(key).alias("entity_key"),
            col(deleted_since_col).alias("deleted_since"),
        )
        for dataset, (key, deleted_since_col) in _TOMBSTONE_COLUMNS.items()
    )
    return (
        enrichment.attach_to_all(*columns)
        .select("trans_id", inline(array(*entity_structs)))
        .filter(col("deleted_since").isNotNull())
        .distinct()
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the four foreign keys that the warehouse declares but doesn't enforce."""
    tables = open_tables(spark, data_dir)
    return union_all(
        map_concurrently(spark, FOREIGN_KEYS, lambda fk: find_orphan_keys(tables, *fk))
    )


def deleted_entity_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions made after their card, account, client or terminal was deleted."""
    return find_transactions_after_deletion(open_tables(spark, data_dir))
