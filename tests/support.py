"""Helpers for building test tables and files and comparing results with reference SQL."""

from __future__ import annotations

import io
import itertools
import zipfile
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from nightledger.schemas import SCHEMAS, column_types

OPEN_END_DATE = "2999-12-31"
SMALL_HOT_KEY_ROWS = 40

# Event types, listed in sort order.
AMOUNT_ENUMERATION = "Amount Enumeration"
BLACKLISTED_CLIENT = "Black list client"
DIFFERENT_CITIES = "Diff cities within 1 hour"
EXPIRED_PASSPORT = "Expired passports transactions"
INEFFECTIVE_AGREEMENT = "Ineffective agreement"

_TYPES = {
    "string": (pa.string(), str),
    "bigint": (pa.int64(), int),
    "int": (pa.int32(), int),
    "boolean": (pa.bool_(), bool),
    "binary": (pa.binary(), bytes),
    "date": (pa.date32(), lambda value: date.fromisoformat(str(value))),
    "timestamp_ntz": (
        pa.timestamp("us"),
        lambda value: datetime.fromisoformat(str(value)),
    ),
    "decimal(15,2)": (pa.decimal128(15, 2), lambda value: Decimal(str(value))),
    "decimal(25,2)": (pa.decimal128(25, 2), lambda value: Decimal(str(value))),
}


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with its declared schema. Missing values are null; ``row_id`` auto-increments."""
    numbered_rows = [{"row_id": row_id, **row} for row_id, row in enumerate(rows, 1)]
    columns = {}
    for name, sql_type in column_types(table_name).items():
        arrow_type, convert = _TYPES[sql_type]
        values = [row.get(name) for row in numbered_rows]
        columns[name] = pa.array(
            [None if v is None else convert(v) for v in values], arrow_type
        )
    return pa.table(columns)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every declared table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def make_df(spark, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def collect_rows(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect sorted rows, formatting dates and timestamps as strings and omitting midnight times."""

    def normalize_value(value):
        return (
            str(value).removesuffix(" 00:00:00") if isinstance(value, date) else value
        )

    selected_df = result.select(*columns) if columns else result
    rows = [tuple(map(normalize_value, row)) for row in selected_df.collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_trans_ids(result: DataFrame) -> list[str]:
    return [trans_id for (trans_id,) in collect_rows(result, "trans_id")]


def make_version(start="2020-01-01", end=OPEN_END_DATE, flag="F", **values) -> dict:
    return {"effective_from": start, "effective_to": end, "deleted_flg": flag, **values}


def make_transaction(
    trans_id,
    timestamp,
    card="C1",
    terminal="T1",
    amount=100,
    result="SUCCESS",
    **overrides,
) -> dict:
    return {
        "trans_id": trans_id,
        "trans_date": timestamp,
        "card_num": card,
        "terminal": terminal,
        "amnt": amount,
        "oper_type": "PURCHASE",
        "oper_result": result,
        "file_dt": str(timestamp)[:10],
        **overrides,
    }


def make_small_bank(valid_to=None, **client_overrides) -> dict[str, list[dict]]:
    """Build tables for one client with one account and two cards, plus terminals in two cities.

    The name, passport number and phone number are synthetic test data.
    """
    client_defaults = dict(
        first_name="Ann", last_name="Roe", passport_num="0000 111111", phone="+0 1"
    )
    return {
        "client_hist": [
            make_version(client_id="P1", **(client_defaults | client_overrides))
        ],
        "account_hist": [
            make_version(account_num="A1", client="P1", valid_to=valid_to)
        ],
        "card_hist": [
            make_version(card_num=card, account_num="A1") for card in ("C1", "C2")
        ],
        "terminal_hist": [
            make_version(terminal_id="T1", terminal_type="ATM", terminal_city="North"),
            make_version(terminal_id="T2", terminal_type="POS", terminal_city="South"),
        ],
    }


def make_bank_with_alerts() -> dict[str, list[dict]]:
    """Build the small bank dataset with transactions that trigger alerts.

    The client's passport expires on 1 March, the agreement ends on the 2nd and blacklisting starts
    on the 3rd. An unknown card is used in both cities and at an unknown terminal.
    """
    duplicate_transaction = make_transaction("a", "2021-03-01 10:00", is_fraud=True)
    transactions = [
        duplicate_transaction,
        duplicate_transaction,
        make_transaction(
            "b", "2021-03-01 11:00", "C1", "T2", 50, "REJECT", is_fraud=True
        )
        | {"file_dt": "2021-03-02"},
        make_transaction("c", "2021-03-02 10:00", "C2", amount=None, is_fraud=False),
        make_transaction("d", "2021-03-03 10:00:01", "C2", amount=7),
        make_transaction("e", "2021-03-01 12:00", "X", "T2", 5, "REJECT"),
        make_transaction("f", "2021-03-01 12:10", "X", "T1", 5),
        make_transaction("g", "2021-03-01 12:10", "X", "T9", 1),
    ]
    blacklist_rows = [
        dict(file_dt="2021-03-05", entry_dt="2021-03-03", passport_num="0000111111")
    ]
    bank_tables = make_small_bank(valid_to="2021-03-02", passport_valid_to="2021-03-01")
    return bank_tables | {
        "card_transactions": transactions,
        "blacklist_sheets": blacklist_rows,
    }


def make_linked_clients() -> dict[str, list[dict]]:
    """Build synthetic clients: P1 once shared a passport with P2, who shares a phone with blacklisted P3."""

    def make_client(
        client_id, passport, phone, expiry=None, *effective_range, **flag
    ) -> dict:
        attributes = dict(
            client_id=client_id,
            passport_num=passport,
            phone=phone,
            passport_valid_to=expiry,
        )
        return make_version(*effective_range, **flag, **attributes)

    def make_blacklist_entry(
        file_day: int, entry_dt: str | None, passport: str
    ) -> dict:
        return dict(
            file_dt=f"2024-01-0{file_day}", entry_dt=entry_dt, passport_num=passport
        )

    noon = "2024-02-15 12:00"
    previous_noon = "2024-02-14 12:00"
    return {
        "client_hist": [
            make_client("P1", "00 11", "1", "2024-02-29"),
            make_client("P2", "0011", None, None, "2020-01-01", "2020-12-31"),
            make_client("P2", "0022", "2 2", "2024-03-31", "2021-01-01"),
            make_client("P3", "0033", "22", "2024-03-01", flag="Y"),
            make_client("P4", "1", " "),
        ],
        "account_hist": [
            make_version(account_num="A1", client="P1", valid_to="2024-03-30"),
            make_version(account_num="A3", client="P3", valid_to="2024-03-01"),
        ],
        "card_hist": [
            make_version("2020-01-01", previous_noon, card_num="C1", account_num="A1"),
            make_version(noon, card_num="C1", account_num="A3"),
            make_version("2019-06-01", "2020-05-31", card_num="C2", account_num="A1"),
            make_version("2020-06-01", previous_noon, card_num="C2", account_num="A1"),
            make_version(card_num="C3", account_num="none"),
        ],
        "blacklist_sheets": [
            make_blacklist_entry(2, "2024-01-02", "0033"),
            make_blacklist_entry(3, "2024-01-03", "0021"),
            make_blacklist_entry(3, None, "0011"),
            make_blacklist_entry(5, "2024-01-01", " 00 33"),
        ],
        "card_transactions": [
            make_transaction("before noon", "2024-02-15 11:59:59"),
            make_transaction("at noon", noon, is_fraud=True),
        ],
    }


def make_workbook(
    sheets: dict[str, dict[int, list] | str], use_shared_strings: bool = False
) -> bytes:
    """Build an .xlsx file. Each sheet is a mapping of row numbers to cell values, or raw row XML."""
    main_ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    relationships_ns = (
        'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    )
    shared_strings = []

    def render_cell(cell_ref: str, value) -> str:
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{cell_ref}"><v>{value}</v></c>'
        text_xml = f'<t xml:space="preserve">{escape(value)}</t>'
        if not use_shared_strings:
            return f'<c r="{cell_ref}" t="inlineStr"><is>{text_xml}</is></c>'
        shared_strings.append(f"<si>{text_xml}</si>")
        return f'<c r="{cell_ref}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(row_number: int, values: list) -> str:
        cells = (
            render_cell(f"{column}{row_number}", value)
            for column, value in zip("ABCDEF", values)
        )
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        sheet_entries = relationships = ""
        for sheet_number, (name, rows) in zip(itertools.count(7), sheets.items()):
            rows_xml = (
                rows
                if isinstance(rows, str)
                else "".join(render_row(*item) for item in rows.items())
            )
            sheet_path = f"worksheets/sheet{sheet_number}.xml"
            sheet_xml = (
                f"<worksheet {main_ns}><sheetData>{rows_xml}</sheetData></worksheet>"
            )
            archive.writestr(f"xl/{sheet_path}", sheet_xml)
            sheet_entries += f'<sheet name="{name}" r:id="link{sheet_number}"/>'
            relationships += (
                f'<Relationship Id="link{sheet_number}" Target="{sheet_path}"/>'
            )
        workbook_xml = f"<workbook {main_ns} {relationships_ns}><sheets>{sheet_entries}</sheets></workbook>"
        archive.writestr("xl/workbook.xml", workbook_xml)
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{relationships}</Relationships>",
        )
        if use_shared_strings:
            archive.writestr(
                "xl/sharedStrings.xml",
                f"<sst {main_ns}>{''.join(shared_strings)}</sst>",
            )
    return buffer.getvalue()


def make_transaction_file(*lines: str) -> bytes:
    return "".join(f"{line}\n" for line in ("header", *lines)).encode()


def write_drop_files(parent_dir: Path, files: dict[str, bytes]) -> str:
    """Write files to the drop folder under ``parent_dir`` and return the drop folder's path."""
    for name, content in files.items():
        path = parent_dir / "drop" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return str(parent_dir / "drop")


def read_files_recursively(folder: Path) -> dict[str, bytes]:
    return {
        str(p.relative_to(folder)): p.read_bytes()
        for p in folder.rglob("*")
        if p.is_file()
    }


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')")
        return conn.sql(query).to_arrow_table()


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> int:
    """Assert that ``result`` has the same columns and rows as the SQL query, and return the row count."""

    def to_multiset(table: pa.Table) -> Counter:
        rows = zip(*(column.to_pylist() for column in table.columns))
        return Counter(
            tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows
        )

    actual = result.toArrow()
    expected = run_sql(query, data_dir)
    assert actual.column_names == expected.column_names
    extra = to_multiset(actual) - to_multiset(expected)
    missing = to_multiset(expected) - to_multiset(actual)
    assert (
        not extra and not missing
    ), f"extra: {list(extra)[:3]}, missing: {list(missing)[:3]}"
    return actual.num_rows
