"""General-purpose relational helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_set,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

_BLOOM_FILTER_WORDS = 2**20
_BLOOM_BITS_PER_KEY = 4


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def get_last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key, ordered by ``order_by`` ascending with nulls first."""
    return _pick_per_key(df, keys, order_by, F.max)


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, ordered by ``order_by`` ascending with nulls first."""
    return _pick_per_key(df, keys, order_by, F.min)


def _pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    # Unlike a ranking window, an aggregation reduces a hot key map-side before the shuffle.
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    aggregated_df = df.groupBy(*keys).agg(
        agg_func(struct(*order_by, *other_cols)).alias("_row")
    )
    return aggregated_df.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )


def bloom_semi_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return rows whose key may be in ``keys_df``, without shuffling ``df``.

    The keys are aggregated into a broadcast Bloom filter of at most ``_BLOOM_FILTER_WORDS`` 64-bit
    words. The false positive rate grows with the number of keys; there are no false negatives.
    """
    return _bloom_join(df, keys_df, key, "left_semi")


def bloom_anti_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return exactly the rows that :func:`bloom_semi_join` filters out."""
    return _bloom_join(df, keys_df, key, "left_anti")


def _bloom_join(df: DataFrame, keys_df: DataFrame, key: str, how: str) -> DataFrame:
    word_index = pmod(F.hash(key), lit(_BLOOM_FILTER_WORDS))
    bit_positions = (
        shiftright(xxhash64(key), 6 * n).bitwiseAND(63)
        for n in range(_BLOOM_BITS_PER_KEY)
    )
    one = lit(1).cast("bigint")
    bitmask = reduce(
        lambda left, right: left.bitwiseOR(right),
        (
            call_function("shiftleft", one, position.cast("int"))
            for position in bit_positions
        ),
    )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    might_contain = (col("_word") == word_index) & (
        col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return df.join(broadcast(bloom_filter), might_contain, how)


def collect_distinct_dates(df: DataFrame, date_col: Column | str) -> list[date]:
    """Collect sorted distinct dates. The result is bounded by the date range, not the row count."""
    return df.agg(sort_array(collect_set(date_col))).first()[0]
