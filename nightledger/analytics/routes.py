"""Statistics for routes: ordered city pairs where the same card was used within an hour."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_distinct,
    explode,
    lit,
    pmod,
    struct,
    to_json,
    when,
)

from nightledger.functions.times import SECOND, MICROSECOND, slot_index, to_microseconds
from nightledger.operators.rows import union_all
from nightledger.operators.sequences import apply_keyed_window
from nightledger.operators.skew import HotKeys, salted_join
from nightledger.rules.cities import CITY_WINDOW, get_card_transactions, flag_cities
from nightledger.rules.enrichment import Enrichment
from nightledger.runtime import map_concurrently, frees_scratch, materialize
from nightledger.sources.tables import open_tables

# A visit (the "stay" column) groups a card's transactions in one city and one window-sized slot.
_VISIT_KEYS = ["card_num", "slot", "city"]


def count_routes(
    transactions: DataFrame, window_size: timedelta = CITY_WINDOW
) -> DataFrame:
    """Count same-card transaction pairs within ``window_size`` for each ordered city pair.

    Pairs are counted without being materialized. For two visits in the same or adjacent slots,
    each timestamp in the smaller visit probes the larger one for its transaction counts before
    and after. Skewed visits are salted in the joins and split into slices in the windows.
    """
    offset_counts = materialize(
        _count_paired_uses_by_offset(transactions, window_size), "instants"
    )
    visit_pairs = materialize(_find_candidate_visit_pairs(offset_counts), "meetings")
    offset_counts = offset_counts.withColumn("stay", _visit_key(col("slot"), "city"))
    hot_keys = HotKeys.find(offset_counts, "stay")
    join_on_visit = partial(
        salted_join, offset_counts, key="stay", spread_by=["offset"], hot=hot_keys
    )
    probes = join_on_visit(visit_pairs).selectExpr(
        "card_num",
        "offset",
        "shift",
        "asked_stay AS stay",
        "asked_city AS city",
        "city AS own_city",
        "uses AS own_uses",
    )
    targets = join_on_visit(
        visit_pairs.selectExpr("asked_stay AS stay").distinct(), how="left_semi"
    )
    combined = materialize(union_all([targets, probes]), "questions")
    pair_counts = union_all(
        _count_pairs_by_offset(combined, window_size // MICROSECOND, look_back)
        for look_back in (True, False)
    )
    min_gap_seconds = call_function("div", F.min("gap"), lit(SECOND // MICROSECOND))
    return pair_counts.groupBy("from_city", "to_city").agg(
        F.sum("pairs").alias("pairs"),
        count_distinct("card_num").alias("cards"),
        min_gap_seconds.alias("min_gap_seconds"),
    )


def _count_paired_uses_by_offset(
    transactions: DataFrame, window_size: timedelta
) -> DataFrame:
    """Count the small subset of transactions in any cross-city pair, by visit and slot offset."""
    flagged_by_direction = map_concurrently(
        transactions.sparkSession,
        (False, True),
        lambda look_back: flag_cities(transactions, window_size, look_back=look_back),
    )
    slot = slot_index("trans_date", window_size).alias("slot")
    offset = pmod(to_microseconds("trans_date"), lit(window_size // MICROSECOND)).alias(
        "offset"
    )
    by_offset = union_all(flagged_by_direction).groupBy(
        "card_num", slot, "city", offset
    )
    return by_offset.agg(count_distinct("trans_id").alias("uses"))


def _find_candidate_visit_pairs(offset_counts: DataFrame) -> DataFrame:
    """Pair each visit with the same card's larger visits in other cities, ``shift`` slots later."""
    visits = offset_counts.groupBy(*_VISIT_KEYS).agg(
        struct(count("*"), "city").alias("size")
    )
    target_visits = visits.withColumn("shift", explode(lit([-1, 0, 1]))).select(
        "card_num",
        (col("slot") - col("shift")).alias("slot"),
        "shift",
        col("city").alias("asked_city"),
        col("size").alias("asked_size"),
    )
    return (
        visits.join(target_visits, ["card_num", "slot"])
        .filter((col("city") != col("asked_city")) & (col("size") < col("asked_size")))
        .select(
            _visit_key(col("slot"), "city").alias("stay"),
            _visit_key(col("slot") + col("shift"), "asked_city").alias("asked_stay"),
            "shift",
            "asked_city",
        )
    )


def _visit_key(slot: Column, city_col: str) -> Column:
    return to_json(array("card_num", slot.cast("string"), city_col))


def _count_pairs_by_offset(df: DataFrame, window_us: int, look_back: bool) -> DataFrame:
    """Count the pairs between each probe row and the transactions in its target visit.

    Slots are as long as the window. With ``look_back``, a target whose offset is <= the probe's
    is within the window before the probe if it is in the same slot, or after the probe if it is
    in the next slot. Otherwise the logic is mirrored, using offsets >= and the previous slot.
    """
    sign = 1 if look_back else -1
    position = col("position")
    city_cols = ["city", "own_city"][::sign]
    target_position = when(col("uses").isNotNull(), position)
    aggregations = {"uses": F.sum, "nearest": F.max, "farthest": F.min}
    with_position = df.withColumn("position", sign * col("offset"))
    running_stats = apply_keyed_window(
        with_position.withColumns(
            {"nearest": target_position, "farthest": target_position}
        ),
        "stay",
        ["position"],
        lambda visit_rows, keyed_window: keyed_window.running(visit_rows, aggregations),
    )

    def build_route(from_col: str, to_col: str, gap: Column) -> Column:
        endpoints = col(from_col).alias("from_city"), col(to_col).alias("to_city")
        return struct(*endpoints, gap.alias("gap"))

    same_slot_route = build_route(*city_cols, position - col("nearest"))
    adjacent_slot_route = build_route(
        *reversed(city_cols), col("farthest") + window_us - position
    )
    return (
        running_stats.filter(col("shift").isin(0, sign) & (col("uses") > 0))
        .withColumn(
            "route",
            when(col("shift") == 0, same_slot_route).otherwise(adjacent_slot_route),
        )
        .select("card_num", "route.*", (col("own_uses") * col("uses")).alias("pairs"))
    )


@frees_scratch
def city_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction pair count, distinct card count and minimum gap for each route."""
    transactions = get_card_transactions(
        Enrichment(open_tables(spark, data_dir), ["city"])
    )
    return count_routes(materialize(transactions.drop("terminal"), "card-uses"))
