"""Point-in-time lookups against SCD Type 2 history tables.

Stored versions may overlap. Joining events to all of them and deduplicating afterwards would
shuffle the events again, so each history is first resolved into non-overlapping periods. An
event then matches at most one row, and histories can be joined to each other before any events
are read.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode_outer,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
)

from nightledger.functions.times import TimeRange
from nightledger.operators.periods import (
    END,
    MAX_VERSIONS_PER_CELL,
    PERIOD_START_COLUMN,
    sum_overlapping_periods,
    resolve_effective_periods,
)
from nightledger.operators.rows import union_all
from nightledger.operators.sequences import KeyedWindow, apply_keyed_window
from nightledger.operators.skew import (
    SALT_COLUMN,
    HotKeys,
    RangeBuckets,
    join_and_drop_salt,
    salted_join,
    repartition_without_coalescing,
)
from nightledger.runtime import materialize

# In a dense timeline, keys with at least this many rows are range-bucketed by time.
_DENSE_KEY_ROWS = 4_000


@dataclass(frozen=True, eq=False)
class Timeline:
    """Contiguous, non-overlapping ``[period_start, period_end)`` periods over a time range.

    Every key with a version in the range is covered for the whole range, with null values where
    no version is effective. ``crowded`` marks a dense timeline: some key has very many periods.
    """

    periods: DataFrame
    key: str
    crowded: bool

    @classmethod
    def of(
        cls,
        history_df: DataFrame,
        key: str,
        values: Mapping[str, Column],
        time_range: TimeRange,
    ) -> Timeline:
        """Resolve a history over a time range, computing ``values`` from the effective version."""
        periods_df, has_dense_keys = resolve_effective_periods(
            history_df, key, values, time_range
        )
        return cls(periods_df, key, has_dense_keys)

    @classmethod
    def stacking(
        cls,
        periods_df: DataFrame,
        key: str,
        weight_cols: Sequence[str],
        by: Sequence[str] = (),
    ) -> Timeline:
        """Sum the weights of overlapping periods instead of selecting one of them.

        Use the result for lookups and inner joins: it has gaps where there is no weight, and
        periods with different ``by`` values may overlap.
        """
        summed_df, has_dense_keys = sum_overlapping_periods(
            periods_df, key, weight_cols, by
        )
        return cls(summed_df, key, has_dense_keys)

    @property
    def values(self) -> list[str]:
        return [
            name
            for name in self.periods.columns
            if name not in (self.key, PERIOD_START_COLUMN, END)
        ]

    def stored(self) -> Timeline:
        """Materialize the timeline so that Spark broadcasts it only if its actual size allows."""
        return replace(self, periods=materialize(self.periods, "periods"))

    def followed_by(self, other: Timeline, hot: HotKeys) -> Timeline:
        """Left join a timeline whose key is one of this timeline's value columns.

        ``hot`` holds the keys of ``other`` that very many of this timeline's periods reference.
        """
        periods_df = overlap_join(self.periods, other, "left", hot)
        return Timeline(periods_df, self.key, self.crowded or other.crowded)

    def with_detour(self) -> tuple[Timeline, Timeline]:
        """Split into a primary timeline and an *overflow* timeline holding only the dense keys.

        In the primary timeline, each dense key has a single placeholder period whose only value
        is its join key into the overflow timeline.
        """
        periods_df = self.stored().periods
        overflow_key = f"_via_{self.key}"
        bounds = F.min(PERIOD_START_COLUMN).alias(PERIOD_START_COLUMN), F.max(
            END
        ).alias(END)
        key_stats_df = periods_df.groupBy(self.key).agg(
            *bounds, count("*").alias("periods")
        )
        dense_keys_df = key_stats_df.filter(
            col("periods") > MAX_VERSIONS_PER_CELL
        ).drop("periods")
        placeholders_df = materialize(
            dense_keys_df.withColumn(overflow_key, col(self.key)), "crowded-keys"
        )
        flagged_df = salted_join(
            periods_df,
            placeholders_df[self.key, overflow_key],
            self.key,
            "left",
            spread_by=[PERIOD_START_COLUMN],
        )
        primary_df = union_all(
            [flagged_df.filter(col(overflow_key).isNull()), placeholders_df]
        )
        overflow_df = flagged_df.filter(col(overflow_key).isNotNull()).drop(self.key)
        return Timeline(primary_df, self.key, False), Timeline(
            overflow_df, overflow_key, True
        )

    def merged(self) -> Timeline:
        """Merge adjacent periods with identical values."""
        value_struct = struct(*self.values)

        def flag_unchanged(window: WindowSpec) -> dict[str, Column]:
            return {"_same": lag(value_struct).over(window).eqNullSafe(value_struct)}

        def compute_period_end(window: WindowSpec) -> dict[str, Column]:
            return {END: coalesce(lead(PERIOD_START_COLUMN).over(window), "_last_end")}

        def merge_periods(
            periods_df: DataFrame, keyed_window: KeyedWindow
        ) -> DataFrame:
            flagged_df = keyed_window.neighbours(periods_df, flag_unchanged, back=1)
            changes_df = keyed_window.overall(
                flagged_df, {"_last_end": F.max(END)}
            ).filter(~col("_same"))
            merged_df = keyed_window.neighbours(changes_df, compute_period_end, ahead=1)
            return merged_df.drop("_same", "_last_end")

        if not self.crowded:
            return Timeline(
                merge_periods(
                    self.periods, KeyedWindow(self.key, [PERIOD_START_COLUMN])
                ),
                self.key,
                False,
            )
        return Timeline(
            apply_keyed_window(
                self.stored().periods, self.key, [PERIOD_START_COLUMN], merge_periods
            ),
            self.key,
            True,
        )


class PeriodLookup:
    """A materialized timeline prepared for point-in-time joins to a set of events.

    Events with hot keys are salted. If the timeline is dense, high-volume keys are range-bucketed
    by time instead, so that each event is compared only with nearby periods.
    """

    def __init__(
        self,
        timeline: Timeline,
        events_df: DataFrame,
        order_by: Sequence[str],
        hot: HotKeys | None = None,
    ):
        """``order_by`` names the events' timestamp and string ID; ``hot`` holds their hot keys."""
        self.key = timeline.key
        self.values = timeline.values
        self._periods = timeline.periods
        self._order = order_by
        self._hot = HotKeys.find(events_df, self.key) if hot is None else hot
        self._slices = None
        if timeline.crowded:
            starts_df = self._periods.select(
                self.key, col(PERIOD_START_COLUMN).alias(order_by[0])
            )
            combined_df = union_all([events_df.select(self.key, *order_by), starts_df])
            self._slices = _bucket_dense_keys(combined_df, self.key, order_by)

    def attach(
        self, events_df: DataFrame, columns: Sequence[str], how: str = "left"
    ) -> DataFrame:
        """Join each event to every period matching its key and timestamp, adding ``columns``."""
        event_time = col(self._order[0])
        periods_df = self._periods.select(self.key, PERIOD_START_COLUMN, END, *columns)
        in_period = (col(PERIOD_START_COLUMN) <= event_time) & (event_time < col(END))
        if self._slices:
            bucketed_df = self._slices.numbered(events_df, self._order, SALT_COLUMN)
            id_lower_bound = lit(None).cast("string")
            replicated_df = _explode_to_buckets(
                periods_df, self._slices, SALT_COLUMN, "_first", id_lower_bound
            )
            joined_df = join_and_drop_salt(
                bucketed_df,
                replicated_df.drop("_first"),
                [self.key, SALT_COLUMN],
                how,
                in_period,
            )
        else:
            joined_df = salted_join(
                events_df,
                periods_df,
                self.key,
                how,
                spread_by=self._order,
                where=in_period,
                hot=self._hot,
            )
        return joined_df.drop(PERIOD_START_COLUMN, END)


def combine_timelines(
    timelines: Sequence[Timeline],
    hot_join_keys: Sequence[HotKeys],
    period_filter: Column | None = None,
) -> list[Timeline]:
    """Join and materialize timelines, each of which holds the join key of the next.

    Returns the primary timeline, which enriches events in a single join, followed by any overflow
    timelines. Only dense keys overflow, as they would fan out the periods that reference them.

    ``hot_join_keys`` holds the hot foreign keys of each timeline except the last. Periods that
    do not satisfy ``period_filter``, if given, may be dropped.
    """
    overflows = []

    def split_dense_keys(timeline: Timeline) -> Timeline:
        if timeline.crowded:
            timeline, overflow = timeline.with_detour()
            overflows.insert(0, overflow)
        return timeline

    primary = split_dense_keys(timelines[-1])
    for timeline, hot in reversed(list(zip(timelines, hot_join_keys))):
        primary = split_dense_keys(timeline.followed_by(primary, hot))
    if period_filter is not None:
        is_required = reduce(
            or_,
            (col(overflow.key).isNotNull() for overflow in overflows),
            period_filter,
        )
        primary = replace(primary, periods=primary.periods.filter(is_required))
    return [step.stored() for step in (primary, *overflows)]


class LookupChain:
    """Joins a set of events to the timelines returned by :func:`combine_timelines`.

    Only events that resolve to a dense key need a second join.
    """

    def __init__(
        self,
        steps: Sequence[Timeline],
        events_df: DataFrame,
        order_by: Sequence[str],
        hot: HotKeys | None = None,
    ):
        self.steps = steps
        self._direct = PeriodLookup(steps[0], events_df, order_by, hot)
        self._detours: list[PeriodLookup] = []
        for overflow in steps[1:]:
            enriched_df = self.attach(
                events_df.select(steps[0].key, *order_by), [overflow.key]
            )
            overflow_events_df = (
                enriched_df.select(overflow.key, *order_by)
                .dropna(subset=overflow.key)
                .distinct()
            )
            self._detours.append(
                PeriodLookup(
                    overflow, materialize(overflow_events_df, "diverted"), order_by
                )
            )

    def attach(self, events_df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add ``columns`` to each event, with nulls where a lookup in the chain has no match."""
        overflow_keys = [overflow.key for overflow in self._detours]

        def get_required_columns(lookup: PeriodLookup) -> list[str]:
            return [
                name for name in lookup.values if name in (*columns, *overflow_keys)
            ]

        events_df = self._direct.attach(events_df, get_required_columns(self._direct))
        for overflow in self._detours:
            overflow_events_df = events_df.filter(col(overflow.key).isNotNull()).drop(
                *get_required_columns(overflow)
            )
            passthrough_df = events_df.filter(col(overflow.key).isNull())
            events_df = passthrough_df.unionByName(
                overflow.attach(overflow_events_df, get_required_columns(overflow))
            )
        return events_df.drop(*overflow_keys)


def overlap_join(
    periods_df: DataFrame, timeline: Timeline, how: str, hot: HotKeys | None = None
) -> DataFrame:
    """Join periods to the timeline they reference, clipping each pair to its intersection."""
    key, columns = timeline.key, periods_df.columns
    hot = HotKeys.find(periods_df, key) if hot is None else hot
    lookup_df = timeline.stored().periods if timeline.crowded else timeline.periods
    join_condition = (col("_start") < col(END)) & (
        col(PERIOD_START_COLUMN) < col("_end")
    )
    buckets = (
        _bucket_dense_keys(lookup_df, key, [PERIOD_START_COLUMN])
        if timeline.crowded
        else None
    )
    if buckets:
        # To avoid duplicates, emit a pair only in its first shared bucket, and an unmatched
        # period only in its own first bucket.
        periods_df = repartition_without_coalescing(
            _explode_to_buckets(periods_df, buckets, "_slice", "_first"),
            *columns,
            "_slice",
        )
        lookup_df = _explode_to_buckets(
            lookup_df, buckets, "_their_slice", "_their_first"
        )
        join_condition &= col("_slice") == col("_their_slice")
        join_condition &= col("_slice") == greatest("_first", "_their_first")
    lookup_df = lookup_df.withColumnsRenamed(
        {PERIOD_START_COLUMN: "_start", END: "_end"}
    )
    joined_df = salted_join(
        periods_df,
        lookup_df,
        key,
        how,
        spread_by=columns,
        where=join_condition,
        hot=hot,
    )
    if buckets:
        joined_df = joined_df.filter(
            col("_start").isNotNull() | (col("_slice") == col("_first"))
        )
    intersection = {
        PERIOD_START_COLUMN: greatest(PERIOD_START_COLUMN, "_start"),
        END: least(END, "_end"),
    }
    return (
        joined_df.withColumns(intersection).select(*columns, *timeline.values).drop(key)
    )


def _bucket_dense_keys(
    df: DataFrame, key: str, order_by: Sequence[str]
) -> RangeBuckets | None:
    """Build range buckets for dense keys, or return ``None`` if there are none.

    The buckets are small because the join compares every pair of rows within a bucket.
    """
    dense_keys = HotKeys.find(df, key, at_most=_DENSE_KEY_ROWS)
    return RangeBuckets.draw(df, key, order_by, dense_keys) if dense_keys else None


def _explode_to_buckets(
    periods_df: DataFrame,
    buckets: RangeBuckets,
    bucket_col: str,
    first_bucket_col: str,
    *tiebreakers: Column,
) -> DataFrame:
    """Explode each period into one row per bucket it spans, also recording its first bucket."""
    periods_df = buckets.numbered(
        periods_df, [PERIOD_START_COLUMN, *tiebreakers], first_bucket_col
    )
    periods_df = buckets.numbered(periods_df, [END, *tiebreakers], bucket_col)
    return periods_df.withColumn(
        bucket_col, explode_outer(sequence(first_bucket_col, bucket_col))
    )
