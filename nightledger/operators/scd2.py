"""SCD Type 2 maintenance: detect changes, close old versions and open new ones.

Change feeds and full snapshots go through the same two steps. :func:`build_new_versions` compares
the source records, one row per key that the source still has, with the current versions. Its
small result is then merged into the history by :func:`merge_new_versions`.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, lit, struct, when

from nightledger.dimensions import Dimension
from nightledger.functions.times import timestamp_literal
from nightledger.functions.versions import (
    VERSION_ORDER,
    effective_to_before,
    is_active,
    is_open,
)
from nightledger.operators.rows import get_last_per_key, bloom_semi_join, union_all
from nightledger.operators.sequences import KeyedWindow, apply_keyed_window
from nightledger.operators.skew import salted_join
from nightledger.runtime import materialize
from nightledger.schemas import NOT_DELETED, OPEN_END

# Change status of a key in the source relative to its current version.
NEW = "new"
CHANGED = "changed"
REACTIVATED = "returned"
GONE = "gone"
UNCHANGED = "same"


def get_current_versions(
    history: DataFrame, key: str, *columns: Column | str
) -> DataFrame:
    """Return each key's latest open version, even a tombstone, with its flag and ``columns``."""
    open_versions = history.filter(is_open() & col(key).isNotNull()).select(
        key, *VERSION_ORDER, "deleted_flg", *columns
    )
    return get_last_per_key(open_versions, [key], VERSION_ORDER).drop(*VERSION_ORDER)


def get_latest_source_records(source_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return each key's latest record by ``change_dt``, breaking ties by highest ``row_id``."""
    valid_df = source_df.filter(col(dimension.key).isNotNull())
    candidates = valid_df.select(*dimension.columns, "change_dt", "row_id")
    return get_last_per_key(candidates, [dimension.key], ["change_dt", "row_id"]).drop(
        "row_id"
    )


def prune_unchanged_keys(
    history: DataFrame, source_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Drop nearly all keys that can't get a new version from both the history and the source.

    Only a key with a ``change_dt``, or an active key missing from the source, can get one. Finding
    these shuffles no attribute columns. Each key is kept on both sides or on neither.
    """
    source_keys = source_df.select(key, col("change_dt").isNotNull().alias("changed"))
    active_keys = history.filter(is_open() & is_active()).select(key)
    all_keys = (
        union_all([source_keys, active_keys])
        .groupBy(key)
        .agg(F.max("changed").alias("changed"))
    )
    affected_keys = materialize(
        all_keys.filter(col("changed") | col("changed").isNull()), "touched-keys"
    )
    return bloom_semi_join(history, affected_keys, key), bloom_semi_join(
        source_df, affected_keys, key
    )


def classify_changes(
    history: DataFrame, source_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Assign a change status to every key that is in the source or currently active.

    Returns the key, its ``status``, the source ``change_dt``, and the attributes as the structs
    ``listed`` (source) and ``stored`` (history), each null where that side lacks the key.
    """
    key = dimension.key
    attributes = struct(*dimension.attributes)
    current_versions = get_current_versions(history, key, attributes.alias("stored"))
    joined_df = source_df.select(key, "change_dt", attributes.alias("listed")).join(
        current_versions, key, "full"
    )
    not_deleted = col("deleted_flg") == NOT_DELETED
    status = (
        when(col("listed").isNull(), GONE)
        .when(col("stored").isNull(), NEW)
        .when(~not_deleted, REACTIVATED)
        .when(~col("listed").eqNullSafe(col("stored")), CHANGED)
        .otherwise(UNCHANGED)
    )
    return joined_df.filter(col("listed").isNotNull() | not_deleted).select(
        key, status.alias("status"), "change_dt", "listed", "stored"
    )


def build_new_versions(
    history: DataFrame,
    source_df: DataFrame,
    dimension: Dimension,
    deletion_date: date | None,
) -> DataFrame:
    """Build the versions to insert into the history, at most one per key.

    A source key without a ``change_dt`` is known to exist and is left unchanged. An active key
    missing from the source gets a tombstone effective from ``deletion_date``; pass ``None`` if
    the source may be incomplete.
    """
    is_removed = col("status") == GONE
    tombstone_start = (
        lit(None) if deletion_date is None else timestamp_literal(deletion_date)
    )
    values = when(is_removed, col("stored")).otherwise(col("listed"))
    return (
        classify_changes(history, source_df, dimension)
        .filter(col("status") != UNCHANGED)
        .select(
            dimension.key,
            *(values[name].alias(name) for name in dimension.attributes),
            when(is_removed, tombstone_start)
            .otherwise(col("change_dt"))
            .alias("effective_from"),
            timestamp_literal(OPEN_END).alias("effective_to"),
            when(is_removed, dimension.tombstone_flag)
            .otherwise(NOT_DELETED)
            .alias("deleted_flg"),
        )
        .filter(col("effective_from").isNotNull())
    )


def merge_new_versions(
    history: DataFrame, new_versions: DataFrame, key: str
) -> DataFrame:
    """Append new versions to the history, closing all previously open versions of their keys.

    Closed versions pass through without being joined or shuffled.
    """
    successors = new_versions.select(
        key, col("effective_from").alias("_successor_start")
    )
    open_versions = salted_join(
        history.filter(is_open()), successors, key, "left", spread_by=["row_id"]
    )
    updated_versions = open_versions.withColumn(
        "effective_to", effective_to_before(col("_successor_start"))
    )
    return union_all(
        [
            history.filter(~is_open()),
            updated_versions.drop("_successor_start"),
            new_versions,
        ]
    )


def build_history_from_changelog(
    changelog: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    precedence_cols: Sequence[str],
) -> DataFrame:
    """Build a gap-free history from a changelog of states, each with its ``effective_from``.

    Among states with the same start, the greatest by ``precedence_cols`` is kept. Consecutive
    duplicate states are dropped. Each remaining state ends where the next begins.
    """
    state = struct(*tracked_cols)

    def build_versions(states: DataFrame, window: KeyedWindow) -> DataFrame:
        flagged_df = window.neighbours(
            states, lambda w: {"_repeat": lag(state).over(w).eqNullSafe(state)}, back=1
        )
        return window.neighbours(
            flagged_df.filter(~col("_repeat")).drop("_repeat"),
            lambda w: {
                "effective_to": effective_to_before(lead("effective_from").over(w))
            },
            ahead=1,
        )

    valid_df = changelog.dropna(subset=[key, "effective_from"]).select(
        key, "effective_from", *precedence_cols, *tracked_cols
    )
    states = get_last_per_key(valid_df, [key, "effective_from"], precedence_cols)
    return apply_keyed_window(
        states, key, ["effective_from"], build_versions, like=valid_df
    )
