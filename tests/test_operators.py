"""Test skew-safe operators against brute-force results, with keys hot enough to be split."""

import random
import statistics
from collections import defaultdict
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead

from nightledger.operators import graph
from nightledger.operators.graph import connected_components, find_nearest_sources
from nightledger.operators.medians import compute_lower_medians
from nightledger.operators.sequences import apply_keyed_window
from nightledger.operators.skew import HotKeys, RangeBuckets, salted_join
from tests.support import collect_rows

pytestmark = pytest.mark.usefixtures("small_hot_keys")


@pytest.fixture(scope="module")
def events():
    """Return (key, position, id, value) tuples. Two keys and null are hot, and many positions tie."""
    rng = random.Random(3)
    keys = ["hot", "warm", None, *(f"k{n}" for n in range(20))]
    weights = [30, 15, 15, *[2] * 20]
    return [
        (rng.choices(keys, weights)[0], rng.randrange(60), n, n % 7) for n in range(600)
    ]


@pytest.fixture
def event_rows(spark, events):
    return spark.createDataFrame(
        events, "key string, at bigint, id bigint, value bigint"
    )


def test_detects_hot_keys_including_null(event_rows):
    assert set(HotKeys.find(event_rows, "key").estimated_rows) == {"hot", "warm", None}


def test_range_buckets_are_small_ordered_and_single_key(event_rows):
    hot_keys = HotKeys.find(event_rows, "key")
    buckets = RangeBuckets.draw(event_rows, "key", ["at", "id"], hot_keys)
    bucketed_df = buckets.numbered(
        event_rows.filter(hot_keys.contains("key")), ["at", "id"], "slice"
    )
    sorted_rows = collect_rows(bucketed_df, "key", "at", "id", "slice")
    bucket_ids = [row[-1] for row in sorted_rows]
    assert bucket_ids == sorted(bucket_ids)
    assert len({(row[0], row[-1]) for row in sorted_rows}) == len(set(bucket_ids))
    assert max(map(bucket_ids.count, bucket_ids)) < len(bucket_ids) / 5


def test_salted_left_join_keeps_every_row_once(spark, events, event_rows):
    labels = {"hot": "a", "k1": "b"}
    lookup_df = spark.createDataFrame(
        [*labels.items(), (None, "c")], "key string, label string"
    )
    joined_df = salted_join(event_rows, lookup_df, "key", "left", spread_by=["id"])
    assert collect_rows(joined_df, "id", "label") == [
        (event_id, labels.get(key)) for key, _, event_id, _ in events
    ]


def test_window_functions_are_exact_across_bucket_boundaries(events, event_rows):
    def build_lag_lead_columns(window):
        return {
            "before": lag("id", 12).over(window),
            "after": lead("id", 2).over(window),
        }

    def add_window_columns(df, keyed_window):
        df = keyed_window.neighbours(
            df, build_lag_lead_columns, back=12, ahead=2, ties=["id"]
        )
        df = df.withColumns(dict.fromkeys(["total", "recent"], col("value")))
        df = keyed_window.running(df, {"total": F.sum})
        return keyed_window.trailing_sums(df, {"recent": 5})

    expected = []
    for key in {event[0] for event in events}:
        key_events = sorted(event[1:] for event in events if event[0] == key)
        ids = dict(enumerate(event_id for _, event_id, _ in key_events))
        for index, (pos, event_id, _) in enumerate(key_events):
            running_sum = sum(
                value for other_pos, _, value in key_events if other_pos <= pos
            )
            trailing_sum = sum(
                value
                for other_pos, _, value in key_events
                if pos - 5 <= other_pos <= pos
            )
            expected.append(
                (
                    event_id,
                    ids.get(index - 12),
                    ids.get(index + 2),
                    running_sum,
                    trailing_sum,
                )
            )
    result_df = apply_keyed_window(event_rows, "key", ["at"], add_window_columns)
    assert collect_rows(
        result_df, "id", "before", "after", "total", "recent"
    ) == sorted(expected)


def test_weighted_lower_medians_are_exact(events, event_rows):
    values_by_key = defaultdict(list)
    for key, pos, _, weight in events:
        values_by_key[key] += [pos] * (weight + 1)
    weighted_df = event_rows.withColumn("weight", col("value") + 1)
    actual = dict(
        collect_rows(compute_lower_medians(weighted_df, "key", "at", "weight"))
    )
    assert actual == {
        key: statistics.median_low(values) for key, values in values_by_key.items()
    }


def test_connected_components_of_long_chain_and_large_star(spark):
    chain = random.Random(5).sample([f"c{n:03d}" for n in range(60)], 60)
    edges = [*zip(chain, chain[1:]), *(("s50", f"s{n:02d}") for n in range(90))]
    roots = dict(
        collect_rows(
            connected_components(spark.createDataFrame(edges, ["node", "other"]))
        )
    )
    nodes = {node for edge in edges for node in edge} - {"c000", "s00"}
    assert roots == {node: "c000" if node.startswith("c") else "s00" for node in nodes}


def test_nearest_source_breaks_ties_by_smallest_id(spark):
    groups = {"g1": "az", "g2": "zy", "g3": "cby", "g4": "yx", "apart": "pq"}
    memberships = [(node, group) for group, nodes in groups.items() for node in nodes]
    sources_df = spark.createDataFrame([(node,) for node in "abcd"], ["node"])
    result_df = find_nearest_sources(
        spark.createDataFrame(memberships, ["node", "group"]), sources_df
    )
    assert collect_rows(result_df.filter("hops > 0")) == [
        ("x", "b", 2),
        ("y", "b", 1),
        ("z", "a", 1),
    ]
    assert result_df.filter("hops = 0").count() == 4


def test_nearest_sources_match_bfs_on_long_chains_branches_and_cycles(spark):
    names = random.Random(7).sample([f"n{n:04d}" for n in range(1500)], 1500)
    chain = names[:1000]
    branch = [names[300], *names[1000:1200]]
    cycle = names[1200:]
    groups = [
        pair
        for nodes in (chain, branch, [*cycle, cycle[0]])
        for pair in pairwise(nodes)
    ]
    groups += [groups[5], (chain[700], chain[950], *(f"member {n}" for n in range(60)))]
    sources = [chain[0], chain[100], cycle[0]]

    expected, frontier, hops = {}, {source: source for source in sources}, 0
    while frontier:
        expected |= {node: (node, source, hops) for node, source in frontier.items()}
        candidates = [
            (frontier[a], b) for g in groups for a in g if a in frontier for b in g
        ]
        frontier = {
            b: source
            for source, b in sorted(candidates, reverse=True)
            if b not in expected
        }
        hops += 1

    memberships = [(node, str(n)) for n, group in enumerate(groups) for node in group]
    result_df = find_nearest_sources(
        spark.createDataFrame(memberships, ["node", "group"]),
        spark.createDataFrame([(source,) for source in sources], ["node"]),
    )
    assert collect_rows(result_df) == sorted(expected.values())


def test_chain_branching_at_every_link_converges_in_few_iterations(spark, monkeypatch):
    calls = []
    original_improvements = graph._improvements
    monkeypatch.setattr(
        graph,
        "_improvements",
        lambda *args: calls.append(1) or original_improvements(*args),
    )
    groups = {str(n): (f"c{n - 1}", f"c{n}", f"leaf{n}") for n in range(1, 201)}
    memberships = [(node, group) for group, nodes in groups.items() for node in nodes]
    result_df = find_nearest_sources(
        spark.createDataFrame(memberships, ["node", "group"]),
        spark.createDataFrame([("c0",)], ["node"]),
    )
    expected = [
        (f"{prefix}{n}", "c0", n) for prefix in ("c", "leaf") for n in range(1, 201)
    ]
    assert collect_rows(result_df) == sorted([("c0", "c0", 0), *expected])
    assert len(calls) < 25
