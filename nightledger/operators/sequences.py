"""Window calculations along each key's rows that never put a hot key into one task.

A calculation is written once against :class:`KeyOrder` and run by :func:`along_keys`.
Ordinary keys get plain windows and a single shuffle. Hot keys are cut into slices, and the
little that a slice needs to know about the others is carried over exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    row_number,
    struct,
    when,
    zeroifnull,
)

from nightledger.operators.rows import union_all
from nightledger.operators.skew import (
    HotKeys,
    RangeBuckets,
    repartition_without_coalescing,
)
from nightledger.runtime import materialize

WindowColumns = Callable[[WindowSpec], dict[str, Column]]
AggregateFunction = Callable[[str], Column]

_SLICE_COLUMN = "_slice"
# The aggregates that can serve as a fold, each with the way to combine two of its results.
_COMBINERS: dict[AggregateFunction, Callable[[Column, Column], Column]] = {
    F.sum: lambda first, second: coalesce(first + second, first, second),
    F.max: greatest,
    F.min: least,
}


class KeyedWindow:
    """The rows of each key in a sort order, for keys that fit into one task."""

    def __init__(self, key: str, order: Sequence[str]):
        self.key = key
        self.order = tuple(order)

    def neighbours(
        self,
        rows: DataFrame,
        columns: WindowColumns,
        *,
        back: int = 0,
        ahead: int = 0,
        ties: Sequence[str] = (),
    ) -> DataFrame:
        """Add columns that use ``lag`` up to ``back`` rows and ``lead`` up to ``ahead`` rows.

        The order, followed by the columns in ``ties``, must tell any two rows apart.
        """
        return rows.withColumns(columns(self._window(ties=ties)))

    def running(
        self,
        rows: DataFrame,
        folds: Mapping[str, AggregateFunction],
        within: Sequence[str] = (),
    ) -> DataFrame:
        """Replace columns by their fold over the rows so far, those tied in order included.

        A fold is ``sum``, ``max`` or ``min``. With ``within``, only rows that agree in those
        columns are folded together.
        """
        window = self._window(*within)
        return rows.withColumns(
            {name: fold(name).over(window) for name, fold in folds.items()}
        )

    def overall(self, rows: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
        """Add aggregates over all rows of the key."""
        window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return rows.withColumns(
            {name: value.over(window) for name, value in aggregates.items()}
        )

    def trailing_sums(
        self, rows: DataFrame, lengths: Mapping[str, int], within: Sequence[str] = ()
    ) -> DataFrame:
        """Replace columns by their sum over the given length of the order, ends included.

        The order must be one number, and the columns must hold no nulls. Each sum is the
        difference of two running sums, because a sliding frame is summed anew for every row.
        """
        so_far = self._window(*within)
        return rows.withColumns(
            {
                name: F.sum(name).over(so_far)
                - zeroifnull(
                    F.sum(name).over(
                        so_far.rangeBetween(Window.unboundedPreceding, -length - 1)
                    )
                )
                for name, length in lengths.items()
            }
        )

    def _window(self, *within: str, ties: Sequence[str] = ()) -> WindowSpec:
        return Window.partitionBy(self.key, *within).orderBy(*self.order, *ties)


class SlicedKeyedWindow(KeyedWindow):
    """The same calculations for hot keys, whose rows carry the number of their slice.

    Whatever is gathered per key is a few rows per slice, and the number of slices is capped.
    """

    def __init__(self, slices: RangeBuckets, order: Sequence[str]):
        super().__init__(slices.key, order)
        self._slices = slices

    def neighbours(
        self,
        rows: DataFrame,
        columns: WindowColumns,
        *,
        back: int = 0,
        ahead: int = 0,
        ties: Sequence[str] = (),
    ) -> DataFrame:
        """Each slice borrows the few rows just outside it, and drops them after the window."""
        rising = [asc(name) for name in (*self.order, *ties)]
        falling = [desc(name) for name in (*self.order, *ties)]
        directions = [(back, rising, falling), (ahead, falling, rising)]
        guests = [
            self._guests(rows, *direction) for direction in directions if direction[0]
        ]
        hosted = repartition_without_coalescing(
            union_all([rows, *guests]), _SLICE_COLUMN
        )
        extended = KeyedWindow(_SLICE_COLUMN, self.order).neighbours(
            hosted, columns, ties=ties
        )
        return extended.filter(col("_guest").isNull()).drop("_guest")

    def _guests(
        self,
        rows: DataFrame,
        reach: int,
        forwards: list[Column],
        backwards: list[Column],
    ) -> DataFrame:
        """The last rows of each slice, copied into the following slices that can see them."""
        from_the_end = row_number().over(
            Window.partitionBy(_SLICE_COLUMN).orderBy(*backwards)
        )
        tails = rows.withColumn("_guest", from_the_end).filter(col("_guest") <= reach)
        along_key = Window.partitionBy(self.key).orderBy(*forwards)
        seen_from = array(
            *(lead(_SLICE_COLUMN, n + 1).over(along_key) for n in range(reach))
        )
        hosts = array_except("_hosts", array(_SLICE_COLUMN, lit(None)))
        copied = tails.withColumn("_hosts", seen_from).withColumn(
            _SLICE_COLUMN, explode(hosts)
        )
        return copied.drop("_hosts")

    def running(
        self,
        rows: DataFrame,
        folds: Mapping[str, AggregateFunction],
        within: Sequence[str] = (),
    ) -> DataFrame:
        """The fold within a slice is combined with the totals of the slices before it."""
        earlier_slices = (
            Window.partitionBy(self.key, *within)
            .orderBy(_SLICE_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        before = struct(
            *(fold(n).over(earlier_slices).alias(n) for n, fold in folds.items())
        )
        carried = (
            rows.groupBy(self.key, _SLICE_COLUMN, *within)
            .agg(*(fold(name).alias(name) for name, fold in folds.items()))
            .select(
                struct(_SLICE_COLUMN, *within).alias("_to"), before.alias("_before")
            )
        )
        addressed = [col(_SLICE_COLUMN) == col("_to")[_SLICE_COLUMN]]
        addressed += [col(name).eqNullSafe(col("_to")[name]) for name in within]
        local = KeyedWindow(_SLICE_COLUMN, self.order).running(
            repartition_without_coalescing(rows, _SLICE_COLUMN), folds, within
        )
        whole = {
            n: _COMBINERS[fold](col(n), col("_before")[n]) for n, fold in folds.items()
        }
        return local.join(carried, addressed).withColumns(whole).drop("_to", "_before")

    def overall(self, rows: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
        per_key = rows.groupBy(col(self.key).alias("_hot_key")).agg(
            *(value.alias(name) for name, value in aggregates.items())
        )
        # One row per hot key, so no more than ``HotKeys.max_pieces`` rows are broadcast.
        same_key = col(self.key).eqNullSafe(col("_hot_key"))
        return rows.join(broadcast(per_key), same_key).drop("_hot_key")

    def trailing_sums(
        self, rows: DataFrame, lengths: Mapping[str, int], within: Sequence[str] = ()
    ) -> DataFrame:
        """Each value is taken back just after it leaves the frame; a running sum does the rest."""
        (position,) = self.order

        def taken_back(after: int) -> Column:
            values = (
                when(lit(own == after), -col(n)).alias(n) for n, own in lengths.items()
            )
            return struct((col(position) + after + 1).alias(position), *values)

        expiries = inline(array(*map(taken_back, sorted(set(lengths.values())))))
        expired = rows.select(self.key, *within, expiries, lit(True).alias("_expiry"))
        changes = union_all(
            [rows, self._slices.numbered(expired, self.order, _SLICE_COLUMN)]
        )
        summed = self.running(changes, dict.fromkeys(lengths, F.sum), within)
        return summed.filter(col("_expiry").isNull()).drop("_expiry")


WindowCalculation = Callable[[DataFrame, KeyedWindow], DataFrame]


def apply_keyed_window(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    calculate: WindowCalculation,
    *,
    like: DataFrame | None = None,
) -> DataFrame:
    """Run a calculation along each key's rows in the given order.

    Between its steps, the calculation must pass on the columns that it doesn't know. Hot keys
    are looked for in ``like``, if that table is spread like ``rows`` and is cheaper to read.
    """
    like = rows if like is None else like
    hot = HotKeys.find(like, key)
    if not hot:
        return calculate(rows, KeyedWindow(key, order))
    slices = RangeBuckets.draw(like, key, order, hot)
    sliced = slices.numbered(rows.filter(hot.contains(key)), order, _SLICE_COLUMN)
    if like is not rows:
        sliced = materialize(sliced, "hot-rows")
    ordinary = calculate(rows.filter(~hot.contains(key)), KeyedWindow(key, order))
    return ordinary.unionByName(
        calculate(sliced, SlicedKeyedWindow(slices, order)).drop(_SLICE_COLUMN)
    )


def compute_per_timestamp(
    rows: DataFrame,
    key: str,
    at: str,
    calculate: WindowCalculation,
    *,
    by: Sequence[str] = (),
    pooled: Mapping[str, AggregateFunction] | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Like :func:`along_keys`, where simultaneous rows that agree in ``by`` share one result.

    A hot key's rows are first reduced to one per instant, aggregating the ``pooled`` columns.
    The clock bounds what is left, however many rows there were. The results are then joined
    back, so the key, ``at`` and ``by`` must hold no nulls.

    Pass ``hot`` for rows that are costly to compute: they are then computed only once.
    """
    if hot:
        rows = materialize(rows, "rows-with-hot-keys")
    hot, pooled = HotKeys.find(rows, key) if hot is None else hot, pooled or {}
    if not hot:
        return calculate(rows, KeyedWindow(key, [at]))
    hot_rows = rows.filter(hot.contains(key))
    instant = [key, at, *by]
    totals = [fold(name).alias(name) for name, fold in pooled.items()]
    instants = (
        hot_rows.groupBy(instant).agg(*totals)
        if totals
        else hot_rows[instant].distinct()
    )
    results = apply_keyed_window(
        materialize(instants, "instants"), key, [at], calculate
    )
    ordinary = calculate(rows.filter(~hot.contains(key)), KeyedWindow(key, [at]))
    return ordinary.unionByName(hot_rows.drop(*pooled).join(results, instant))
