"""Test that a nightly run aggregates and compares full versions only for keys that need it."""

from datetime import date

from pyspark.sql.functions import col

from nightledger.functions.times import TimeRange
from nightledger.operators import periods
from nightledger.sources.tables import TableFolder
from tests.support import collect_rows, make_version, write_tables


def test_only_keys_with_multiple_versions_are_aggregated(
    spark, tmp_path, small_hot_keys, monkeypatch
):
    cards = [make_version(card_num=f"plain {n}", account_num="a") for n in range(50)]
    cards += [
        make_version("2021-03-02", "2021-03-02", card_num="brief", account_num="b"),
        make_version(card_num="moved", account_num="old"),
        make_version("2021-03-03", card_num="moved", account_num="new"),
    ]
    history_df = TableFolder(spark, write_tables(tmp_path, card_hist=cards))[
        "card_hist"
    ]
    aggregated_keys = []
    original_winners = periods._winners

    def winners_spy(versions_df, key, time_range):
        aggregated_keys.extend(collect_rows(versions_df, key))
        return original_winners(versions_df, key, time_range)

    monkeypatch.setattr(periods, "_winners", winners_spy)
    time_range = TimeRange.of_days(date(2021, 3, 1), date(2021, 3, 4))
    result_df, _ = periods.resolve_effective_periods(
        history_df, "card_num", {"account": col("account_num")}, time_range
    )
    assert aggregated_keys == [("moved",), ("moved",)]
    assert collect_rows(result_df) == [
        ("brief", "2021-03-01", "2021-03-02", None),
        ("brief", "2021-03-02", "2021-03-03", "b"),
        ("brief", "2021-03-03", "2021-03-05", None),
        ("moved", "2021-03-01", "2021-03-03", "old"),
        ("moved", "2021-03-03", "2021-03-05", "new"),
        *sorted((f"plain {n}", "2021-03-01", "2021-03-05", "a") for n in range(50)),
    ]
