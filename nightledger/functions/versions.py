"""Column expressions for reading SCD Type 2 history tables.

A version's ``effective_to`` is the next version's start minus one day, so the version is
effective from ``effective_from`` (inclusive) to ``effective_to`` plus one day (exclusive).
Overlaps are resolved by the latest ``effective_from``, then the highest ``row_id``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, when

from nightledger.functions.times import DAY, timestamp_literal, interval
from nightledger.schemas import NOT_DELETED, OPEN_END

VERSION_ORDER = ("effective_from", "row_id")


def is_open() -> Column:
    return col("effective_to").eqNullSafe(timestamp_literal(OPEN_END))


def is_active() -> Column:
    return col("deleted_flg") == NOT_DELETED


def version_end() -> Column:
    """The first instant at which a version is no longer in force."""
    return col("effective_to") + interval(DAY)


def is_effective_at(timestamp: Column) -> Column:
    return (col("effective_from") <= timestamp) & (
        col("effective_to") > timestamp - interval(DAY)
    )


def effective_to_before(next_start: Column) -> Column:
    """Derive ``effective_to`` from the next version's start, or ``OPEN_END`` if it is null."""
    return coalesce(next_start - interval(DAY), timestamp_literal(OPEN_END))


def deleted_since() -> Column:
    """Return ``effective_from`` for a tombstone, or null for an active version."""
    return when(~is_active(), col("effective_from"))


def change_time() -> Column:
    """Return the last-modified timestamp of a row in the bank's source tables."""
    return coalesce("update_dt", "create_dt")


def changed_after(watermark: Column) -> Column:
    """Check whether a row changed after the watermark, in a form that allows predicate pushdown."""
    updated_at = col("update_dt")
    return (updated_at > watermark) | (
        updated_at.isNull() & (col("create_dt") > watermark)
    )
