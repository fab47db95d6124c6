"""Test data quality checks on small synthetic inputs with hand-computed results."""

from datetime import date

from nightledger.models.outliers import card_amount_outliers
from nightledger.quality import feeds, histories, reconciliation
from tests.support import (
    OPEN_END_DATE,
    make_transaction,
    collect_rows,
    make_version,
    write_tables,
)

NIGHTS = ("2024-02-29", "2024-03-01", "2024-03-02")


def test_column_widths_are_measured_in_bytes_after_trimming(spark, tmp_path):
    max_widths = {
        "client_extracts": dict(
            client_id=20,
            phone=20,
            last_name=100,
            first_name=100,
            patronymic=100,
            passport_num=15,
        ),
        "account_extracts": dict(account=20, client=20),
        "card_extracts": dict(card_num=20, account=20),
        "terminal_sheets": dict(
            terminal_id=5, terminal_type=3, terminal_city=50, terminal_address=250
        ),
    }
    tables = {
        table: [
            {column: f" {'x' * width} " for column, width in columns.items()},
            {column: "x" * (width - 1) + "ю" for column, width in columns.items()},
            {},
        ]
        for table, columns in max_widths.items()
    }
    result_df = feeds.staging_width_violations(spark, write_tables(tmp_path, **tables))
    assert collect_rows(result_df) == sorted(
        (table, 2, column, width + 1, width)
        for table, columns in max_widths.items()
        for column, width in columns.items()
    )


def test_terminal_snapshot_diff_is_case_sensitive_and_ignores_padding(spark, tmp_path):
    before = [
        ("same", "ATM", "X"),
        ("moved", "ATM", "X"),
        ("altered", "", None),
        ("gone", "", ""),
    ]
    after = [("same", "POS", "Y"), ("same ", " ATM", "X"), ("moved", "POS", "x")]
    after += [("altered", "POS", " "), ("new", "POS", "Z"), (" ", "POS", "Z")]
    sheets = [
        dict(
            file_dt=file_dt,
            terminal_id=terminal_id,
            terminal_type=terminal_type,
            terminal_city=city,
        )
        for file_dt, rows in ((NIGHTS[0], before), (NIGHTS[2], after))
        for terminal_id, terminal_type, city in rows
    ]
    result_df = feeds.terminal_snapshot_diff(
        spark, write_tables(tmp_path, terminal_sheets=sheets)
    )
    assert collect_rows(result_df) == [
        (NIGHTS[2], "altered", "altered", None, None),
        (NIGHTS[2], "gone", "removed", None, None),
        (NIGHTS[2], "moved", "moved", "X", "x"),
        (NIGHTS[2], "new", "added", None, "Z"),
    ]


def test_blacklist_continuity_resets_each_month(spark, tmp_path):
    files = {
        NIGHTS[0]: [
            ("2024-02-28", "1"),
            ("2024-02-28", " 1"),
            (None, "2"),
            (NIGHTS[0], " "),
        ],
        NIGHTS[1]: [("2024-02-28", "1"), (NIGHTS[1], "2")],
        NIGHTS[2]: [(NIGHTS[1], "2"), (NIGHTS[1], "3")],
    }
    sheets = [
        dict(file_dt=file_dt, entry_dt=entry_dt, passport_num=passport)
        for file_dt, rows in files.items()
        for entry_dt, passport in rows
    ]
    result_df = feeds.blacklist_file_continuity(
        spark, write_tables(tmp_path, blacklist_sheets=sheets)
    )
    assert collect_rows(result_df) == [
        (NIGHTS[0], 1, 2, 1, 0, 1),
        (NIGHTS[1], 2, 0, 2, 0, 0),
        (NIGHTS[2], 2, 0, 1, 1, 1),
    ]


def test_reconciles_source_with_history(spark, tmp_path):
    active_ids = ("same", "quiet", "loud", "left", "gone")
    history_rows = [
        make_version(client_id=client_id, phone="1") for client_id in active_ids
    ]
    history_rows.append(make_version(flag="Y", client_id="back", phone="1"))
    create_dt = "2020-01-01"
    update_dt = f"{NIGHTS[1]} 09:00"
    source_rows = [
        dict(client_id=" same ", phone="1 ", create_dt=create_dt),
        dict(client_id="quiet", phone=None, last_name="Roe", create_dt=create_dt),
        dict(client_id="loud", phone="2", create_dt=create_dt, update_dt=update_dt),
        dict(client_id="back", phone="1", create_dt=create_dt),
        dict(client_id="new"),
    ]
    extracts = [
        row | {"extract_dt": extract_dt}
        for extract_dt in NIGHTS[:2]
        for row in source_rows
    ]
    extracts.append(dict(client_id="left", extract_dt=NIGHTS[0]))
    tables_dir = write_tables(
        tmp_path, client_hist=history_rows, client_extracts=extracts
    )
    assert collect_rows(reconciliation.client_change_detection(spark, tables_dir)) == [
        ("back", "returned", ""),
        ("gone", "gone", ""),
        ("left", "gone", ""),
        ("loud", "changed", "phone"),
        ("new", "new", ""),
        ("quiet", "changed", "last_name,phone"),
        ("same", "same", ""),
    ]
    assert collect_rows(reconciliation.deleted_source_keys(spark, tables_dir)) == [
        ("clients", "gone", None),
        ("clients", "left", NIGHTS[0]),
    ]
    assert collect_rows(reconciliation.missed_source_changes(spark, tables_dir)) == [
        ("clients", "back", "still_deleted", create_dt),
        ("clients", "new", "missing", None),
        ("clients", "quiet", "stale", create_dt),
    ]


def test_reports_invalid_versions_and_affected_transactions(spark, tmp_path):
    cards = [
        make_version("2020-01-01", "2020-01-31", card_num="C1", account_num="a"),
        make_version("2020-02-01", "2020-03-05", card_num="C1", account_num="a"),
        make_version("2020-03-01", "2020-03-31", card_num="C1", account_num="b"),
        make_version("2020-05-01", "2020-04-30", card_num="C1", account_num="c"),
        make_version("2020-01-01", None, card_num="C2"),
        make_version("2020-01-01", OPEN_END_DATE),
    ]
    timestamps = [
        "2020-01-31 00:00",
        "2020-01-31 00:01",
        "2020-03-02 12:00",
        "2020-04-01 00:00",
    ]
    transactions = [make_transaction(ts, ts) for ts in timestamps]
    tables_dir = write_tables(
        tmp_path, card_hist=cards, card_transactions=transactions * 2
    )
    assert collect_rows(histories.history_integrity_audit(spark, tables_dir)) == [
        ("cards", 2, "no_change", "C1"),
        ("cards", 2, "overlap", "C1"),
        ("cards", 3, "gap", "C1"),
        ("cards", 4, "empty_span", "C1"),
        ("cards", 4, "not_open", "C1"),
        ("cards", 5, "no_end", "C2"),
        ("cards", 6, "no_key", None),
    ]
    assert collect_rows(histories.version_gap_exposure(spark, tables_dir)) == [
        ("2020-01-31", "cards", 2, 0, 1, 0),
        ("2020-01-31", "terminals", 2, 2, 0, 0),
        ("2020-03-02", "cards", 1, 0, 0, 1),
        ("2020-03-02", "terminals", 1, 1, 0, 0),
        ("2020-04-01", "cards", 1, 1, 0, 0),
        ("2020-04-01", "terminals", 1, 1, 0, 0),
    ]


def test_outlier_must_exceed_ten_median_absolute_deviations(spark, tmp_path):
    # The lower median is 30. The MAD (lower median of the deviations 0, 10, 10, 20, 20, 30) is 10.
    baseline_rows = [
        make_transaction(f"usual {n}", "2024-02-21 23:59", amount=10 * n)
        for n in range(1, 7)
    ]
    scoring_rows = [
        make_transaction(str(amount), "2024-02-22", amount=amount)
        for amount in (130, 131)
    ]
    result_df = card_amount_outliers(
        spark, write_tables(tmp_path, card_transactions=baseline_rows + scoring_rows)
    )
    assert collect_rows(result_df) == [("131", "C1", 131, 30, 10)]
