"""Test point-in-time lookups where one account has hundreds of nested and overlapping versions."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col

from nightledger.functions.times import DAY, TimeRange
from nightledger.operators.periods import (
    END,
    MAX_VERSIONS_PER_CELL,
    PERIOD_START_COLUMN,
)
from nightledger.operators.skew import NO_HOT_KEYS
from nightledger.operators.timeline import LookupChain, Timeline, combine_timelines
from tests.support import make_df, make_transaction, collect_rows, make_version

pytestmark = pytest.mark.usefixtures("small_hot_keys")

NOON = datetime(2024, 2, 10, 12)
SPAN = TimeRange(NOON - timedelta(hours=6), NOON + timedelta(hours=6))


@pytest.fixture(scope="module")
def versions():
    rng = random.Random(9)
    nested_intervals = [(-n, n) for n in range(MAX_VERSIONS_PER_CELL + 20)]
    random_intervals = [
        (s, s + rng.randrange(9)) for s in rng.choices(range(-300, 300), k=100)
    ]
    return [
        make_version(
            minutes_after_noon(start),
            minutes_after_noon(end) - DAY,
            account_num="A",
            client=f"P{n % 5}",
        )
        for n, (start, end) in enumerate(
            nested_intervals + random_intervals + nested_intervals[-1:] * 200
        )
    ]


@pytest.fixture
def timelines(spark, versions):
    cards = [
        make_version(card_num=card, account_num=card[0]) for card in ("A1", "A2", "B1")
    ]
    card_hist_df = make_df(spark, "card_hist", cards)
    card_columns = {"account_num": col("account_num")}
    account_hist_df = make_df(spark, "account_hist", versions)
    account_columns = {"client": col("client")}
    return [
        Timeline.of(card_hist_df, "card_num", card_columns, SPAN),
        Timeline.of(account_hist_df, "account_num", account_columns, SPAN),
    ]


def minutes_after_noon(minutes: int) -> datetime:
    return NOON + timedelta(minutes=minutes)


def expected_owner_at(versions, card: str, ts: datetime) -> str | None:
    effective_versions = [
        (v["effective_from"], row_id, v["client"])
        for row_id, v in enumerate(versions)
        if card[0] == "A" and v["effective_from"] <= ts < v["effective_to"] + DAY
    ]
    return max(effective_versions)[-1] if effective_versions else None


def test_lookup_returns_version_effective_at_event_time(spark, versions, timelines):
    events_by_id = {
        f"{card} {m}": (card, minutes_after_noon(m))
        for card in ("A1", "B1")
        for m in range(-360, 361)
    }
    events_df = make_df(
        spark,
        "card_transactions",
        [
            make_transaction(trans_id, ts, card)
            for trans_id, (card, ts) in events_by_id.items()
        ],
    )
    chain = LookupChain(
        combine_timelines(timelines, [NO_HOT_KEYS]),
        events_df,
        ["trans_date", "trans_id"],
    )
    actual = collect_rows(chain.attach(events_df, ["client"]), "trans_id", "client")
    assert timelines[1].crowded
    assert actual == sorted(
        (trans_id, expected_owner_at(versions, *event))
        for trans_id, event in events_by_id.items()
    )


def test_chained_and_merged_periods_have_no_gaps_or_overlaps(versions, timelines):
    card_timeline, account_timeline = timelines
    merged_periods = (
        card_timeline.followed_by(account_timeline, NO_HOT_KEYS)
        .merged()
        .periods.collect()
    )
    for card in ("A1", "A2", "B1"):
        periods = sorted(
            (p[PERIOD_START_COLUMN], p[END], p.client)
            for p in merged_periods
            if p.card_num == card
        )
        owners = [
            (
                minutes_after_noon(m),
                expected_owner_at(versions, card, minutes_after_noon(m)),
            )
            for m in range(-360, 361)
        ]
        owner_changes = [
            curr for curr, prev in zip(owners, [(0, "")] + owners) if curr[1] != prev[1]
        ]
        assert [(start, client) for start, _, client in periods] == owner_changes
        assert [p[1] for p in periods[:-1]] == [p[0] for p in periods[1:]]


def test_only_skewed_key_uses_separate_lookup(spark, versions, timelines):
    account_hist_df = make_df(
        spark, "account_hist", [*versions, make_version(account_num="B", client="calm")]
    )
    skewed_timeline = Timeline.of(
        account_hist_df, "account_num", {"client": col("client")}, SPAN
    )
    direct_timeline, indirect_timeline = combine_timelines(
        [timelines[0], skewed_timeline], [NO_HOT_KEYS]
    )
    assert collect_rows(
        direct_timeline.periods, "card_num", "client", indirect_timeline.key
    ) == [
        ("A1", None, "A"),
        ("A2", None, "A"),
        ("B1", "calm", None),
    ]
    assert set(collect_rows(indirect_timeline.periods, indirect_timeline.key)) == {
        ("A",)
    }
