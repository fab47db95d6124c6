"""Test known defects of the legacy report on small inputs with hand-computed results."""

from nightledger.migration import legacy
from tests.support import (
    collect_trans_ids,
    make_transaction,
    collect_rows,
    make_small_bank,
    make_version,
    write_tables,
)


def test_passport_script_fans_out_on_duplicates_and_overlaps_and_misses_version_end_date(
    spark, tmp_path
):
    bank_tables = make_small_bank(passport_valid_to="2021-01-01")
    bank_tables["client_hist"].append(
        make_version(client_id="P1", passport_num="0000111111")
    )
    bank_tables["card_hist"][1]["effective_to"] = "2021-03-01"
    blacklist = [
        dict(file_dt="2021-01-01", entry_dt="2021-01-01", passport_num="0000111111")
    ]
    transactions = [make_transaction("twice", "2021-03-01 10:00")] * 2
    transactions += [make_transaction("last day", "2021-03-01 10:00", card="C2")]
    tables_dir = write_tables(
        tmp_path,
        **bank_tables,
        blacklist_sheets=blacklist,
        card_transactions=transactions,
    )
    # Two duplicate rows join to two client versions: one passport is expired, the other blacklisted.
    result_df = legacy.passport_script_as_coded(spark, tables_dir)
    assert collect_rows(result_df, "trans_id", "event_type", "copies") == [
        ("twice", "Black list client", 4),
        ("twice", "Expired passports transactions", 2),
    ]


def test_cities_script_counts_each_pair_and_misses_pairs_across_midnight(
    spark, tmp_path
):
    transactions = [
        make_transaction("first", "2021-03-01 10:00"),
        make_transaction("second", "2021-03-01 10:10", terminal="T2"),
        make_transaction("third", "2021-03-01 10:20", terminal="T2"),
        make_transaction(
            "late", "2021-03-01 10:30", terminal="T2", file_dt="2021-03-02"
        ),
        make_transaction("evening", "2021-03-01 23:50"),
        make_transaction("morning", "2021-03-02 00:20", terminal="T2"),
    ]
    tables_dir = write_tables(
        tmp_path, **make_small_bank(), card_transactions=transactions
    )
    result_df = legacy.cities_script_as_coded(spark, tables_dir)
    assert collect_rows(result_df, "trans_id", "pairs") == [("first", 2)]


def test_amount_script_requires_fifth_row_within_twenty_minutes(spark, tmp_path):
    def make_sequence(
        name: str, day: int, prior_time: str | None = None, card: str = "C1"
    ) -> list[dict]:
        def make_attempt(trans_id: str, time: str, amount: int, result: str) -> dict:
            return make_transaction(
                trans_id, f"2021-03-0{day} {time}", card, amount=amount, result=result
            )

        rows = [
            make_attempt(f"{name} {n}", f"12:0{n}", 9 - n, "REJECT") for n in range(3)
        ]
        rows.append(make_attempt(name, "12:15", 1, "SUCCESS"))
        return rows + (
            [make_attempt(f"{name} earlier", prior_time, 1, "SUCCESS")]
            if prior_time
            else []
        )

    repeated_first = make_sequence("repeated first", 5)
    repeated_second = make_sequence("broken", 6, "11:57")
    transactions = [
        *make_sequence("alone", 1),
        *make_sequence("fifth in time", 2, "11:57"),
        *make_sequence("fifth too early", 3, "11:54"),
        *make_sequence("no client", 4, "11:57", card="unknown"),
        *repeated_first,
        repeated_first[0],
        *repeated_second,
        repeated_second[1],
    ]
    tables_dir = write_tables(
        tmp_path, **make_small_bank(), card_transactions=transactions
    )
    expected_ids = ["fifth in time", "no client", "repeated first"]
    assert (
        collect_trans_ids(legacy.amount_script_as_coded(spark, tables_dir))
        == expected_ids
    )


def test_only_alert_candidates_are_materialized(spark, tmp_path, monkeypatch):
    transactions = [
        make_transaction(f"lone {day}", f"2021-03-{day} 10:00") for day in range(10, 20)
    ]
    transactions += [
        make_transaction(f"use {n}", f"2021-03-04 1{n}:00", terminal=f"T{n}")
        for n in (1, 2)
    ]
    transactions += [
        make_transaction(
            f"try {n}", f"2021-03-01 10:{18 + n}", "C2", amount=9 - n, result=result
        )
        for n, result in enumerate(["SUCCESS", "REJECT", "REJECT", "REJECT", "SUCCESS"])
    ]
    tables_dir = write_tables(
        tmp_path, **make_small_bank(), card_transactions=transactions
    )
    materialized_ids = {}
    original_materialize = legacy.materialize

    def materialize_spy(df, purpose):
        df = original_materialize(df, purpose)
        materialized_ids[purpose] = collect_trans_ids(df)
        return df

    monkeypatch.setattr(legacy, "materialize", materialize_spy)
    result_df = legacy.report_parity(spark, tables_dir)
    assert collect_rows(result_df, "trans_id", "found_by") == [
        ("try 4", "both"),
        ("use 1", "both"),
    ]
    assert materialized_ids == {
        "placed": ["use 1", "use 2"],
        "attempts": [f"try {n}" for n in range(5)],
    }
