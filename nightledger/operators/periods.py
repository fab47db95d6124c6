"""Resolve potentially overlapping versions into non-overlapping periods.

A period is a half-open interval from ``period_start`` (inclusive) to ``period_end`` (exclusive).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    get,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from nightledger.functions.times import (
    DAY,
    MICROSECOND,
    TimeRange,
    interval,
    slot_index,
    slot_start,
)
from nightledger.functions.versions import VERSION_ORDER, version_end
from nightledger.operators.rows import bloom_semi_join, bloom_anti_join, union_all
from nightledger.operators.sequences import KeyedWindow, apply_keyed_window
from nightledger.operators.skew import HotKeys, salted_join
from nightledger.runtime import materialize, reads_fewer_rows

PERIOD_START_COLUMN = "period_start"
END = "period_end"

# Upper bound on the number of versions collected into one array.
MAX_VERSIONS_PER_CELL = 128
_CELLS_PER_DIVISION = 32
_WHOLE_SPAN = "whole"


def resolve_effective_periods(
    history: DataFrame, key: str, values: Mapping[str, Column], span: TimeRange
) -> tuple[DataFrame, bool]:
    """Split a span into contiguous periods per key, with ``values`` from the effective version.

    Also returns whether any key had too many versions to be resolved in one cell. In a large
    history, only keys with multiple versions in the span are grouped to resolve overlaps.
    """
    versions = _clip_versions(history, key, values, span)
    periods = []
    if not reads_fewer_rows(history.select(key), HotKeys.none_in(history).threshold):
        version_counts = versions.groupBy(key).count()
        multi_version_keys = materialize(
            version_counts.filter(col("count") > 1).select(key), "contested-keys"
        )
        periods.append(
            _build_single_version_periods(
                bloom_anti_join(versions, multi_version_keys, key), key, span
            )
        )
        versions = bloom_semi_join(versions, multi_version_keys, key)
    cells = _partition_into_bounded_cells(versions, key, span)
    periods.append(_winners(union_all(cells), key, span))
    value_cols = (col("version.values")[name].alias(name) for name in values)
    return (
        union_all(periods).select(key, PERIOD_START_COLUMN, END, *value_cols),
        len(cells) > 1,
    )


def sum_overlapping_periods(
    periods: DataFrame, key: str, weight_cols: Sequence[str], by: Sequence[str]
) -> tuple[DataFrame, bool]:
    """Sum the weights of overlapping periods, grouped by ``key`` and ``by``.

    Intervals with no weight are omitted. Also returns whether any key has very many periods.
    """
    group_cols = [key, *by]

    def build_delta(time_col: str, sign: int) -> Column:
        return struct(
            col(time_col).alias(PERIOD_START_COLUMN),
            *((sign * col(w)).alias(w) for w in weight_cols),
        )

    def accumulate(deltas: DataFrame, window: KeyedWindow) -> DataFrame:
        running_totals = window.running(deltas, dict.fromkeys(weight_cols, F.sum))
        return window.neighbours(
            running_totals, lambda w: {END: lead(PERIOD_START_COLUMN).over(w)}, ahead=1
        )

    deltas = periods.filter(col(PERIOD_START_COLUMN) < col(END)).select(
        *group_cols,
        inline(array(build_delta(PERIOD_START_COLUMN, 1), build_delta(END, -1))),
    )
    net_deltas = deltas.groupBy(*group_cols, PERIOD_START_COLUMN).agg(
        *(F.sum(w).alias(w) for w in weight_cols)
    )
    keyed_deltas = materialize(
        net_deltas.withColumn("_stack", to_json(struct(*group_cols))), "steps"
    )
    oversized_keys = (
        keyed_deltas.groupBy(key)
        .count()
        .filter(col("count") > 2 * MAX_VERSIONS_PER_CELL)
    )
    running_totals = apply_keyed_window(
        keyed_deltas, "_stack", [PERIOD_START_COLUMN], accumulate
    )
    return (
        running_totals.filter(sum(map(col, weight_cols)) > 0).drop("_stack"),
        not oversized_keys.isEmpty(),
    )


def _clip_versions(
    history: DataFrame, key: str, values: Mapping[str, Column], span: TimeRange
) -> DataFrame:
    """Clip versions to the span. The greater ``version`` struct takes precedence."""
    values_struct = struct(*(value.alias(name) for name, value in values.items()))
    return (
        history.filter(col(key).isNotNull())
        .filter(col("effective_from") < span.end)
        .filter(col("effective_to") > span.start - interval(DAY))
        .select(
            key,
            lit(_WHOLE_SPAN).alias("cell"),
            greatest("effective_from", span.start).alias(PERIOD_START_COLUMN),
            least(version_end(), span.end).alias(END),
            struct(*VERSION_ORDER, values_struct.alias("values")).alias("version"),
        )
        .filter(col(PERIOD_START_COLUMN) < col(END))
    )


def _partition_into_bounded_cells(
    versions: DataFrame, key: str, span: TimeRange
) -> list[DataFrame]:
    """Subdivide each key's span into cells (time buckets) until none exceeds the version limit.

    Normally the first count finds no oversized cells, and each key keeps a single cell.
    """
    bounded_dfs = []
    while True:
        versions = versions.withColumn("group", concat_ws(":", "cell", key))
        version_counts = versions.groupBy("group").count()
        oversized_cells = version_counts.filter(col("count") > MAX_VERSIONS_PER_CELL)
        if oversized_cells.isEmpty():
            return [*bounded_dfs, versions]
        oversized_cells = materialize(oversized_cells, "crowded-cells")
        flagged_df = salted_join(
            versions, oversized_cells, "group", "left", spread_by=["version"]
        )
        bounded_dfs.append(flagged_df.filter(col("count").isNull()))
        versions = flagged_df.filter(col("count").isNotNull())
        if len(bounded_dfs) == 1:
            # A null placeholder version has the lowest precedence and fills any gaps in the span.
            placeholders = versions.select(
                key, span.start.alias(PERIOD_START_COLUMN), span.end.alias(END)
            )
            versions = union_all([versions, placeholders.distinct()])
        width = _cell_width(span, divisions=len(bounded_dfs))
        versions = materialize(_split_into_cells(versions, key, width), "version-cells")


def _cell_width(span: TimeRange, divisions: int) -> timedelta:
    """Return a width in microseconds that is a power of ``_CELLS_PER_DIVISION``, so cells nest."""
    width_micros = 1
    while (
        width_micros * _CELLS_PER_DIVISION**divisions
        <= (span.last - span.first) // MICROSECOND
    ):
        width_micros *= _CELLS_PER_DIVISION
    return width_micros * MICROSECOND


def _split_into_cells(versions: DataFrame, key: str, width: timedelta) -> DataFrame:
    """Clip versions to fixed-width cells, keeping the greatest version per key and interval."""
    overlapping_slots = sequence(
        slot_index(PERIOD_START_COLUMN, width),
        slot_index(col(END) - interval(MICROSECOND), width),
    )
    return (
        versions.withColumn("slot", explode(overlapping_slots))
        .groupBy(
            key,
            concat_ws("/", lit(width // MICROSECOND), "slot").alias("cell"),
            greatest(PERIOD_START_COLUMN, slot_start("slot", width)).alias(
                PERIOD_START_COLUMN
            ),
            least(END, slot_start(col("slot") + 1, width)).alias(END),
        )
        .agg(F.max("version").alias("version"))
    )


def _build_single_version_periods(
    versions: DataFrame, key: str, span: TimeRange
) -> DataFrame:
    """Convert each key's only version to a period, padding the span with null-version periods."""

    def build_period(start: Column, end: Column, version: Column) -> Column:
        return struct(
            start.alias(PERIOD_START_COLUMN), end.alias(END), version.alias("version")
        )

    start = col(PERIOD_START_COLUMN)
    end = col(END)
    null_version = lit(None)
    before = build_period(span.start, start, null_version)
    after = build_period(end, span.end, null_version)
    periods = array(before, build_period(start, end, col("version")), after)
    return versions.select(key, inline(periods)).filter(start < end)


def _winners(versions: DataFrame, key: str, span: TimeRange) -> DataFrame:
    """Split each cell at version boundaries and select the effective version of each period."""
    grouped_df = versions.groupBy(key, "cell").agg(
        collect_list(struct("version", PERIOD_START_COLUMN, END)).alias("versions")
    )
    is_whole_span = col("cell") == _WHOLE_SPAN
    outer_bounds = when(is_whole_span, array(span.start, span.end)).otherwise(array())
    bounds = concat(f"versions.{PERIOD_START_COLUMN}", f"versions.{END}", outer_bounds)

    def build_period(start: Column, index: Column) -> Column:
        effective_versions = F.filter(
            "versions", lambda v: (v[PERIOD_START_COLUMN] <= start) & (start < v[END])
        )
        return struct(
            start.alias(PERIOD_START_COLUMN),
            get("cuts", index + 1).alias(END),
            array_max(effective_versions["version"]).alias("version"),
        )

    return (
        grouped_df.withColumn("cuts", sort_array(array_distinct(bounds)))
        .select(key, inline(transform("cuts", build_period)))
        .filter(col(END).isNotNull())
    )
