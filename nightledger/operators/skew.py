"""Hot key detection and data skew mitigation.

Sampling estimates which keys are too large for a single task. The estimates only affect
partitioning: every row contributes to the result, whichever keys the sample detects or misses.

Hot keys are distributed in one of two ways. *Salting* splits their rows by hash, which suits
equi-joins. *Range bucketing* splits them by sort order, which suits windows and temporal joins.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    from_json,
    get,
    inline_outer,
    lit,
    pmod,
    rand,
    sequence,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from nightledger.functions.times import NO_TIME, TimeRange, as_column
from nightledger.runtime import reads_fewer_rows

HOT_KEY_ROWS_SETTING = "spark.nightledger.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

# Maximum number of buckets. The shuffle partition count is used instead if it is higher.
MAX_SALT_BUCKETS = 16_384
SALT_COLUMN = "_piece"

_SAMPLE_ROWS_PER_HOT_KEY = 50
_SALT_BUCKETS_PER_HOT_KEY = 4
_SAMPLE_SEED = 17
_BOUNDARY_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreNullFields": "false",
    "mode": "FAILFAST",
}


@dataclass(frozen=True)
class HotKeys:
    """The hot keys of a column, including null, with their estimated row counts.

    Holds at most ``max_pieces`` keys. Any remaining key is smaller than the average shuffle
    partition, so splitting it would not speed up a stage.
    """

    estimated_rows: Mapping[str | None, float]
    threshold: int
    max_pieces: int = MAX_SALT_BUCKETS

    @classmethod
    def none_in(cls, rows: DataFrame, at_most: float = math.inf) -> HotKeys:
        """Return an empty instance with limits from the DataFrame's session config."""
        conf = rows.sparkSession.conf
        threshold = int(conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
        num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
        return cls({}, min(threshold, at_most), max(MAX_SALT_BUCKETS, num_partitions))

    @classmethod
    def find(cls, rows: DataFrame, key: str, at_most: float = math.inf) -> HotKeys:
        """Detect hot keys by sampling. ``at_most`` caps the session's rows-per-key threshold."""
        limits = cls.none_in(rows, at_most)
        keys_df = rows.select(key)
        if reads_fewer_rows(keys_df, limits.threshold):
            return limits
        top_keys = (
            keys_df.sample(limits.probed_share, _SAMPLE_SEED)
            .groupBy(key)
            .agg((count("*") / limits.probed_share).alias("estimate"))
            .filter(col("estimate") >= limits.threshold)
            .orderBy(desc("estimate"))
            .take(limits.max_pieces)
        )
        return replace(limits, estimated_rows=dict(top_keys))

    @property
    def probed_share(self) -> float:
        return min(1.0, _SAMPLE_ROWS_PER_HOT_KEY / self.threshold)

    def __bool__(self) -> bool:
        return bool(self.estimated_rows)

    def contains(self, key: str) -> Column:
        """Return a boolean column indicating whether the row's key is hot. It is never null."""
        values = [value for value in self.estimated_rows if value is not None]
        if None in self.estimated_rows:
            return col(key).isNull() | col(key).isin(values)
        return col(key).isNotNull() & col(key).isin(values)

    def salts(self, key: str) -> Column:
        """Return the salt bucket count for a row's key: a power of four if hot, otherwise 1."""

        def rounded_bucket_count(item: tuple[str | None, float]) -> int:
            return 4 ** math.ceil(math.log(self.pieces_for(item[1]), 4))

        tiers = groupby(
            sorted(self.estimated_rows.items(), key=rounded_bucket_count),
            rounded_bucket_count,
        )
        cases = (
            when(
                replace(self, estimated_rows=dict(estimates)).contains(key), num_buckets
            )
            for num_buckets, estimates in tiers
        )
        return coalesce(*cases, lit(1))

    def pieces_for(self, row_count: float) -> int:
        return min(
            self.max_pieces,
            math.ceil(_SALT_BUCKETS_PER_HOT_KEY * row_count / self.threshold),
        )


NO_HOT_KEYS = HotKeys({}, DEFAULT_HOT_KEY_ROWS)


@dataclass(frozen=True)
class TableProfile:
    """A large table's time range and hot keys per string column, computed in a single pass."""

    span: TimeRange
    hot: Mapping[str, HotKeys]

    @classmethod
    def of(cls, rows: DataFrame, time_col: str, keys: Sequence[str]) -> TableProfile:
        """Compute the time range from all rows and estimate the hot keys from a sample."""
        limits = HotKeys.none_in(rows)
        global_group = struct(
            lit(time_col).alias("column"), lit(None).cast("string").alias("value")
        )
        key_groups = (
            struct(lit(key).alias("column"), col(key).alias("value")) for key in keys
        )
        is_sampled = rand(_SAMPLE_SEED) < limits.probed_share
        groups = when(is_sampled, array(global_group, *key_groups)).otherwise(
            array(global_group)
        )
        estimate = count("*") / limits.probed_share
        is_global = col("column") == time_col
        stats = (
            rows.select(time_col, groups.alias("tallies"))
            .select(time_col, inline_outer("tallies"))
            .groupBy("column", "value")
            .agg(
                estimate.alias("estimate"),
                F.min(time_col).alias("first"),
                F.max(time_col).alias("last"),
            )
            .filter(is_global | (col("estimate") >= limits.threshold))
            .orderBy(is_global.desc(), desc("estimate"))
            .take(1 + len(keys) * limits.max_pieces)
        )
        estimates = {
            key: {row.value: row.estimate for row in stats if row.column == key}
            for key in keys
        }
        time_range = TimeRange(stats[0].first, stats[0].last) if stats else NO_TIME
        return cls(
            time_range,
            {key: replace(limits, estimated_rows=estimates[key]) for key in keys},
        )


def collapse_hot_key_duplicates(
    rows: DataFrame, key: str, hot: HotKeys | None = None
) -> DataFrame:
    """Deduplicate hot key rows, which must be exact duplicates, and count them in ``copies``.

    Salting cannot separate identical rows, so this prepares them for a join without shuffling
    every row. Rows of other keys pass through with ``copies`` set to 1.
    """
    hot = HotKeys.find(rows, key) if hot is None else hot
    passthrough_df = rows.withColumn("copies", lit(1).cast("bigint"))
    if not hot:
        return passthrough_df
    deduplicated_df = (
        rows.filter(hot.contains(key))
        .groupBy(*rows.columns)
        .agg(count("*").alias("copies"))
    )
    return passthrough_df.filter(~hot.contains(key)).unionByName(deduplicated_df)


def repartition_without_coalescing(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition to the session's full shuffle partition count.

    A hot key's rows compress so well that AQE would otherwise coalesce its partitions again.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *partition_cols
    )


def salt_with_window(
    rows: DataFrame, key: str, order_by: Sequence[str], hot: HotKeys
) -> tuple[DataFrame, WindowSpec]:
    """Return rows salted for a left :func:`salted_join` and a window over each salt bucket.

    The window and the join share one shuffle; the join must be given the same ``hot``. A non-hot
    key has a single bucket, and a key's rows that tie on ``order_by`` always share a bucket.
    """
    salted_df = rows.withColumn(
        _salt_column_name(key), pmod(F.hash(*order_by), _salt_bucket_count(key, hot))
    )
    return salted_df, Window.partitionBy(key, _salt_column_name(key)).orderBy(*order_by)


def _salt_column_name(key: str) -> str:
    return f"{SALT_COLUMN}_of_{key}"


def _salt_bucket_count(key: str, hot: HotKeys) -> Column:
    # A left join must keep rows with a null join key. They never match, so any bucket will do.
    return when(col(key).isNull(), hot.max_pieces).otherwise(hot.salts(key))


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    where: Column | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with few rows per key.

    Hot key rows are salted with a hash of ``spread_by``, and only those keys' lookup rows are
    replicated. ``where`` is an additional join condition. Pass ``hot`` when the hot keys are
    known or can be detected in a table that is cheaper to scan than ``rows``.
    """
    hot = HotKeys.find(rows, key) if hot is None else hot
    if not hot and how != "left":
        return join_and_drop_salt(rows, lookup, [key], how, where)
    num_buckets = _salt_bucket_count(key, hot)
    if _salt_column_name(key) in rows.columns:
        salted_df = rows.withColumnRenamed(_salt_column_name(key), SALT_COLUMN)
    else:
        salted_df = rows.withColumn(SALT_COLUMN, pmod(F.hash(*spread_by), num_buckets))
    salt_values = explode(sequence(lit(0), num_buckets - 1))
    replicated_df = lookup.filter(col(key).isNotNull()).withColumn(
        SALT_COLUMN, salt_values
    )
    return join_and_drop_salt(salted_df, replicated_df, [key, SALT_COLUMN], how, where)


def join_and_drop_salt(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str,
    where: Column | None,
) -> DataFrame:
    """Join on ``join_keys`` and an optional extra condition, then drop the salt column."""
    lookup_aliases = {name: f"_lookup_{name}" for name in join_keys}
    conditions = [col(name) == col(alias) for name, alias in lookup_aliases.items()]
    if where is not None:
        conditions.append(where)
    joined_df = rows.join(lookup.withColumnsRenamed(lookup_aliases), conditions, how)
    return joined_df.drop(SALT_COLUMN, *lookup_aliases.values())


@dataclass(frozen=True, eq=False)
class RangeBuckets:
    """Boundaries that split the sorted rows of hot keys into buckets of similar size.

    Boundaries follow the data distribution, so a one-second burst is split as evenly as a busy
    month. Bucket IDs increase with the sort order and are never shared between hot keys.
    """

    key: str
    hot: HotKeys
    # The boundaries as a binary search tree: one array per level, starting at the root.
    levels: Sequence[Column]

    @classmethod
    def draw(
        cls, rows: DataFrame, key: str, order_by: Sequence[str], hot: HotKeys
    ) -> RangeBuckets:
        """Place boundaries at randomly sampled rows and before each hot key's first row."""
        hot_row_count = sum(hot.estimated_rows.values())
        sample_df = (
            rows.select(key, *order_by)
            .filter(hot.contains(key))
            .sample(
                min(1.0, hot.pieces_for(hot_row_count) / hot_row_count), _SAMPLE_SEED
            )
            .select(_sort_key(key, order_by).alias("cut"))
        )
        # JSON encoding lets thousands of boundaries enter the query plan as a few literals.
        boundaries_json = sample_df.agg(
            collect_set(to_json("cut", _BOUNDARY_JSON_OPTIONS))
        ).first()[0]
        boundaries = [
            *map(json.loads, boundaries_json),
            *({"part0": value} for value in hot.estimated_rows),
        ]
        boundaries.sort(
            key=lambda boundary: [
                (value is not None, value) for value in boundary.values()
            ]
        )
        level_type = ArrayType(sample_df.schema["cut"].dataType)
        steps = (2**power for power in reversed(range(len(boundaries).bit_length())))
        levels = (json.dumps(boundaries[step - 1 :: 2 * step]) for step in steps)
        return cls(
            key,
            hot,
            [
                from_json(lit(level_json), level_type, _BOUNDARY_JSON_OPTIONS)
                for level_json in levels
            ],
        )

    def numbered(
        self, rows: DataFrame, order_by: Sequence[Column | str], bucket_col: str
    ) -> DataFrame:
        """Add each row's bucket ID as ``bucket_col``. Rows of non-hot keys get 0.

        Each binary search level is a separate projection so that it stays within codegen.
        """
        bucket_id = col(bucket_col)
        sort_key = when(self.hot.contains(self.key), _sort_key(self.key, order_by))
        rows = rows.withColumns({"_position": sort_key, bucket_col: lit(0)})
        for level in self.levels:
            branch_bit = when(get(level, bucket_id) <= col("_position"), 1).otherwise(0)
            rows = rows.withColumn(bucket_col, 2 * bucket_id + branch_bit)
        # The generator is an optimization barrier. Without it, the optimizer would inline the
        # levels into filters on the bucket ID, doubling the expression size at each level.
        return rows.drop("_position").withColumn(bucket_col, explode(array(bucket_id)))


def _sort_key(key: str, order_by: Sequence[Column | str]) -> Column:
    columns = map(as_column, (key, *order_by))
    return struct(
        *(column.alias(f"part{index}") for index, column in enumerate(columns))
    )
