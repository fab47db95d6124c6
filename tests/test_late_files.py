"""Test late, early, duplicate and missing files and their effect on reports.

Passport numbers are synthetic, and malformed lines and workbooks are intentional.
"""

from datetime import date

import pytest

from nightledger.cli import main
from nightledger.sources import drop_folder
from nightledger.sources.drop_folder import DropFolder
from tests.support import (
    OPEN_END_DATE,
    write_drop_files,
    read_files_recursively,
    collect_trans_ids,
    make_transaction,
    collect_rows,
    make_small_bank,
    make_transaction_file,
    make_workbook,
    write_tables,
)

VERSION_COLUMNS = (
    "terminal_id",
    "effective_from",
    "effective_to",
    "deleted_flg",
    "terminal_city",
)


def make_transaction_line(
    trans_id: str, timestamp: str, amount: str = "1", terminal: str = "T1"
) -> str:
    return f"{trans_id};{timestamp}:00;{amount};C1;PURCHASE;SUCCESS;{terminal}"


def make_terminals_workbook(**city_by_terminal: str) -> bytes:
    rows = ([terminal, "ATM", city] for terminal, city in city_by_terminal.items())
    return make_workbook({"terminals": dict(enumerate(rows, 2))})


@pytest.fixture
def command(spark, warehouse, tmp_path):
    """Return a helper that writes drop files and runs the CLI on a warehouse loaded through 1 March."""
    existing_transactions = [make_transaction("stored", "2021-03-01 23:30")]
    tables_dir = write_tables(
        tmp_path / "tables",
        **make_small_bank(),
        card_transactions=existing_transactions,
    )
    main(["adopt", str(warehouse.root), "01032021", "--tables", tables_dir])

    def run_command(name: str, *args: str, files: dict[str, bytes] | None = None):
        bank_args = ["--bank-tables", tables_dir] if name == "run" else []
        drop_args = ["--drop-folder", write_drop_files(tmp_path, files or {})]
        main([name, str(warehouse.root), *args, *drop_args, *bank_args])
        return warehouse.committed()

    return run_command


@pytest.fixture
def waiting(tmp_path):
    return lambda: sorted(
        p
        for p in read_files_recursively(tmp_path / "drop")
        if not p.endswith(".backup")
    )


def test_non_reporting_branch_keeps_terminals_and_late_workbook_is_backfilled(
    command, waiting
):
    north_path = "north/terminals_03032021.xlsx"
    south_path = "south/terminals_03032021.xlsx"
    initial_files = {
        "north/terminals_02032021.xlsx": make_terminals_workbook(T1="North", N="North"),
        "south/terminals_02032021.xlsx": make_terminals_workbook(
            S="South", GONE="South"
        ),
    }
    command("terminals", "02032021", files=initial_files)
    partial_snapshot = command(
        "terminals",
        "03032021",
        files={north_path: make_terminals_workbook(T1="North"), south_path: b"cut"},
    )
    deleted_df = partial_snapshot["terminal_hist"].filter("deleted_flg = 'T'")
    assert collect_rows(deleted_df, "terminal_id") == [("N",)]
    assert collect_rows(partial_snapshot["silent_branches"]) == [
        ("south", "2021-03-03")
    ]
    assert waiting() == [south_path]

    resent_files = {south_path: make_terminals_workbook(S="Far south", N="North")}
    backfilled_snapshot = command("terminals", "03032021", files=resent_files)
    assert collect_rows(backfilled_snapshot["terminal_hist"], *VERSION_COLUMNS) == [
        ("GONE", "2021-03-02", "2021-03-02", "F", "South"),
        ("GONE", "2021-03-03", OPEN_END_DATE, "T", "South"),
        ("N", "2021-03-02", OPEN_END_DATE, "F", "North"),
        ("S", "2021-03-02", "2021-03-02", "F", "South"),
        ("S", "2021-03-03", OPEN_END_DATE, "F", "Far south"),
        ("T1", "2020-01-01", OPEN_END_DATE, "F", "North"),
        ("T2", "2020-01-01", OPEN_END_DATE, "F", "South"),
    ]
    assert backfilled_snapshot["silent_branches"].isEmpty() and waiting() == []
    assert (
        command("terminals", "03032021", files=resent_files).number
        == backfilled_snapshot.number
    )

    assert (
        command("terminals", "02032021", files=initial_files).number
        == backfilled_snapshot.number
    )
    assert waiting() == sorted(initial_files)


def test_nightly_run_loads_collected_files_and_rerun_applies_late_workbook(
    command, waiting
):
    files = {
        "transactions_02032021.txt": make_transaction_file(
            make_transaction_line("collected", "2021-03-02 12:00")
        ),
        "north/terminals_02032021.xlsx": make_terminals_workbook(T1="North"),
    }
    command("collect", "02032021", files=files)
    assert waiting() == []
    snapshot = command("run", "02032021")
    assert collect_trans_ids(snapshot["card_transactions"]) == ["collected", "stored"]
    assert ("T2", "2021-03-02", OPEN_END_DATE, "T", "South") in collect_rows(
        snapshot["terminal_hist"], *VERSION_COLUMNS
    )

    late_files = {
        "terminals_02032021.xlsx": make_terminals_workbook(T2="Moved", T3="New")
    }
    assert collect_rows(
        command("run", "02032021", files=late_files)["terminal_hist"], *VERSION_COLUMNS
    ) == [
        ("T1", "2020-01-01", OPEN_END_DATE, "F", "North"),
        ("T2", "2020-01-01", "2021-03-01", "F", "South"),
        ("T2", "2021-03-02", OPEN_END_DATE, "F", "Moved"),
        ("T3", "2021-03-02", OPEN_END_DATE, "F", "New"),
    ]
    assert waiting() == []


@pytest.mark.parametrize("archive", ["done", "./done", "{root}/done"])
def test_archive_inside_drop_folder_is_excluded_from_senders(spark, tmp_path, archive):
    name = "transactions_02032021.txt"
    root = write_drop_files(tmp_path, {f"done/{name}.backup": b""})
    drop = DropFolder(spark, root, archive_folder=archive.format(root=root))
    assert collect_rows(drop.senders()) == [("",)]
    assert collect_rows(drop.status(), "file_name", "status") == [(name, "archived")]
