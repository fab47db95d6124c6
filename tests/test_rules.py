"""Test each fraud rule on a small dataset with hand-computed expected results."""

from datetime import date, datetime, timedelta

import pytest

from nightledger.rules import cities, documents, enrichment, enumeration
from tests.support import (
    collect_trans_ids,
    make_transaction,
    collect_rows,
    make_small_bank,
    make_version,
    write_tables,
)


def test_version_is_effective_through_end_of_last_day(spark, tmp_path):
    cards = [
        make_version("2021-01-01", "2021-02-28", card_num="C1", account_num="old"),
        make_version("2021-03-01", card_num="C1", account_num="A1"),
        make_version(
            "2021-04-01", "2021-04-01", "Y", card_num="C1", account_num="nested"
        ),
        make_version("2021-05-01", None, card_num="C1", account_num="endless"),
    ]
    timestamps = [
        "2020-12-31 23:00",
        "2021-02-28 10:00",
        "2021-03-01",
        "2021-04-01 23:59",
        "2021-06-01",
    ]
    transactions = [make_transaction(str(n), ts) for n, ts in enumerate(timestamps)] * 2
    tables = make_small_bank() | dict(card_hist=cards, card_transactions=transactions)
    data_dir = write_tables(tmp_path, **tables)
    enriched_df = enrichment.enrich_transactions(spark, data_dir)
    assert collect_rows(enriched_df, "trans_id", "account_num", "fio") == [
        ("0", None, None),
        ("1", "old", None),
        ("2", "A1", "Ann Roe"),
        ("3", "nested", None),
        ("4", "A1", "Ann Roe"),
    ]


def test_blacklist_matches_client_by_previous_passport(spark, tmp_path):
    bank = make_small_bank()
    previous_version = make_version(
        "2010-01-01", "2019-12-31", client_id="P1", passport_num="9 9 9"
    )
    bank["client_hist"].append(previous_version)
    blacklist = [
        dict(file_dt="2021-03-05", entry_dt=day, passport_num="99 9")
        for day in ("2021-03-02", "2021-03-02", "2021-03-04", None)
    ]
    transactions = [
        make_transaction("before", "2021-03-01 23:59:59"),
        make_transaction("at midnight", "2021-03-02"),
        make_transaction("declined", "2021-03-02 09:00", result="REJECT"),
    ]
    data_dir = write_tables(
        tmp_path, **bank, blacklist_sheets=blacklist, card_transactions=transactions
    )
    flagged_df = documents.rule_blacklisted_client(spark, data_dir)
    assert collect_rows(flagged_df, "trans_id", "passport", "listed_since") == [
        ("at midnight", "0000 111111", "2021-03-02")
    ]


def test_passport_is_invalid_on_expiry_date_and_agreement_on_next_day(spark, tmp_path):
    transactions = [
        make_transaction("first instant", "2021-03-01"),
        make_transaction("same day", "2021-03-01 10:00"),
        make_transaction("next day", "2021-03-02"),
        make_transaction("declined", "2021-03-03", result="REJECT"),
    ]
    bank = make_small_bank(valid_to="2021-03-01", passport_valid_to="2021-03-01")
    data_dir = write_tables(tmp_path, **bank, card_transactions=transactions)
    expired_passport_df = documents.rule_expired_passport(spark, data_dir)
    assert collect_rows(expired_passport_df, "trans_id", "days_over") == [
        ("next day", 1),
        ("same day", 0),
    ]
    expired_agreement_df = documents.rule_ineffective_agreement(spark, data_dir)
    assert collect_rows(expired_agreement_df, "trans_id", "days_over") == [
        ("declined", 2),
        ("next day", 1),
    ]


def test_flags_different_cities_within_one_hour(spark, tmp_path):
    events_by_card = {
        "on the hour": [("01 10:00", "T1"), ("01 11:00", "T2")],
        "too slow": [("01 10:00", "T1"), ("01 11:00:00.000001", "T2")],
        "stayed": [("01 10:00", "T1"), ("01 10:30", "T1")],
        "moved once": [("01 10:00", "T1"), ("01 10:10", "T2"), ("01 10:20", "T2")],
        "midnight": [("01 23:50", "T1"), ("02 00:20", "T2")],
        "at once": [("01 10:00", "T1"), ("01 10:00", "T2")],
        "unplaced": [("01 10:00", "T1"), ("01 10:10", "T9")],
        None: [("01 10:00", "T1"), ("01 10:10", "T2")],
    }
    transactions = [
        make_transaction(f"{card} {n}", f"2021-03-{ts}", card, terminal)
        for card, events in events_by_card.items()
        for n, (ts, terminal) in enumerate(events)
    ]
    data_dir = write_tables(
        tmp_path, **make_small_bank(), card_transactions=transactions
    )
    simultaneous_ids = ["at once 0", "at once 1"]
    earlier_ids = ["midnight 0", "moved once 0", "on the hour 0"]
    later_ids = ["midnight 1", "moved once 1", "moved once 2", "on the hour 1"]
    assert (
        collect_trans_ids(cities.rule_different_cities(spark, data_dir))
        == simultaneous_ids + earlier_ids
    )
    assert (
        collect_trans_ids(cities.rule_different_cities_lookback(spark, data_dir))
        == simultaneous_ids + later_ids
    )


def test_flags_amount_enumeration(spark, tmp_path):
    chains = {
        "plain": ("RRRS", [0, 5, 10, 15], [9, 8, 7, 6]),
        "on the limit": ("RRRS", [0, 7, 14, 20], [9, 8, 7, 6]),
        "long": ("RRRRRS", [0, 9, 10, 11, 12, 21], [9, 8, 7, 6, 5, 4]),
        "too slow": ("RRRS", [0, 7, 14, 21], [9, 8, 7, 6]),
        "level": ("RRRS", [0, 5, 10, 15], [9, 8, 8, 6]),
        "no amount": ("RRRS", [0, 5, 10, 15], [9, None, 7, 6]),
        "interrupted": ("RSRS", [0, 5, 10, 15], [9, 8, 7, 6]),
        "short": ("RRS", [0, 5, 10], [9, 8, 7]),
    }
    results = {"R": "REJECT", "S": "SUCCESS"}
    transactions = [
        make_transaction(
            f"{name} {n}",
            datetime(2021, 3, day, 23, 50) + timedelta(minutes=minute),
            card=f"C{n % 2 + 1}",
            amount=amount,
            result=results[result],
        )
        for day, (name, chain) in enumerate(chains.items(), 1)
        for n, (result, minute, amount) in enumerate(zip(*chain))
    ]
    data_dir = write_tables(
        tmp_path, **make_small_bank(), card_transactions=transactions * 2
    )
    expected_ids = ["long 5", "on the limit 3", "plain 3"]
    assert (
        collect_trans_ids(enumeration.rule_amount_enumeration(spark, data_dir))
        == expected_ids
    )
    chains_df = enumeration.amount_enumeration_chains(spark, data_dir)
    assert collect_rows(chains_df, "first_trans_id", "attempts", "cards") == [
        ("long 1", 5, 2),
        ("on the limit 0", 4, 2),
        ("plain 0", 4, 2),
    ]
