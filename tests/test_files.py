"""Test reading, capturing and archiving daily files. All malformed content is synthetic."""

import html
import io
import re
import zipfile
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from nightledger.sources import drop_folder
from nightledger.sources.drop_folder import DropFolder
from nightledger.sources.file_names import parse_run_date
from tests.support import (
    write_drop_files,
    read_files_recursively,
    collect_rows,
    make_workbook,
    write_tables,
)

RUN_DATE = date(2024, 3, 3)


def make_transaction_line(timestamp="2024-10-06 02:15:00", amount="1"):
    return f" 007 ;{timestamp};{amount};C1 ;;success;T1"


@pytest.mark.parametrize("text", ["30022024", "1032024", "2024-03-01"])
def test_parse_run_date_rejects_invalid_dates_and_formats(text):
    with pytest.raises(ValueError):
        parse_run_date(text)


@pytest.fixture(scope="module")
def workbook_dir(tmp_path_factory):
    full_row = [" T1 ", "ATM", None, "Юг & Co,\n2 St", "x"]
    terminals = {1: ["id"], 2: full_row, 4: [" "], 9: [None, "POS"]}
    rich_text_xml = (
        '<row/><row><c t="inlineStr"><is><r><t>T</t></r><r><t>2</t></r><rPh><t>x</t></rPh></is></c>'
        '<c t="str"><v>POS</v></c><c r="AB2" t="str"><v>far right</v></c></row>'
    )
    entries = {
        2: [45354.9, "00 12 345"],
        3: [" 2024-03-01 ", None],
        4: ["45354", "1"],
        5: ["2024-02-30", " "],
        6: [1e300, 77],
    }
    files = [
        (
            "terminals_03032024.xlsx",
            make_workbook({"cover": {2: ["x"]}, "terminals": terminals}, True),
        ),
        ("terminals_04032024.xlsx", make_workbook({"terminals": rich_text_xml})),
        ("terminals_05032024.xlsx", make_workbook({"terminals": terminals})[:-40]),
        (
            "terminals_06032024.xlsx",
            make_workbook({"terminals": rich_text_xml + "<row"}),
        ),
        ("terminals_03032024 (copy).xlsx", make_workbook({"terminals": terminals})),
        ("blacklist_03032024.xlsx", make_workbook({"blacklist": entries})),
        ("blacklist_04032024.xlsx", make_workbook({"Blacklist": entries})),
        ("blacklist_05032024.xlsx", b""),
    ]
    rows = [
        dict(folder="branch", file_name=name, file_bytes=content)
        for name, content in files
    ]
    return write_tables(tmp_path_factory.mktemp("workbooks"), workbook_files=rows)


def read_sheet_rows_with_regex(
    content: bytes, sheet_name: str
) -> list[tuple[int, dict[str, str]]]:
    """Read sheet rows with a naive reference parser that supports only the simple sample workbooks."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return []
    with zipfile.ZipFile(io.BytesIO(content)) as workbook:
        parts = {name: workbook.read(name).decode() for name in workbook.namelist()}
    sheet_match = re.search(
        rf'<sheet name="{sheet_name}" sheetId="(\d+)"', parts["xl/workbook.xml"]
    )
    shared_strings = re.findall(
        r"<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.S
    )

    def parse_cell(attributes: str, body: str) -> str:
        value = html.unescape(re.sub("<.*?>", "", body))
        if 't="' not in attributes:
            return str(date(1899, 12, 30) + timedelta(int(float(value))))
        return (
            parse_cell('t="text"', shared_strings[int(value)])
            if 't="s"' in attributes
            else value
        )

    xml = parts[f"xl/worksheets/sheet{sheet_match[1]}.xml"] if sheet_match else ""
    cell_pattern = re.compile(r'<c r="([A-Z]+)\d+"(.*?)>(.*?)</c>', re.S)
    return [
        (
            int(row_num),
            {
                column: parse_cell(*rest)
                for column, *rest in cell_pattern.findall(cells)
            },
        )
        for row_num, cells in re.findall(r'<row r="(\d+)">(.*?)</row>', xml, re.S)
        if row_num != "1"
    ]


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    text = "".join(f"line {line_no}\r\n" for line_no in range(1, 501))
    root = write_drop_files(
        tmp_path, {"a+b 100%/transactions_01032024.txt": text.encode()}
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 500)
    lines_df = DropFolder(session, root).transaction_lines()
    expected = [("a+b 100%", line_no, f"line {line_no}") for line_no in range(1, 501)]
    assert collect_rows(lines_df, "folder", "line_no", "line_text") == expected


class TestCollectingFiles:
    DUE = {
        "a/transactions_01032024.txt": bytes(range(250)),
        "b/terminals_03032024.xlsx": b"",
    }
    LEFT = {"a/_notes.txt": b"stray", "b/blacklist_04032024.xlsx": b"early"}

    @pytest.fixture
    def drop(self, spark, tmp_path, monkeypatch):
        monkeypatch.setattr(drop_folder, "CAPTURE_BLOCK_BYTES", 100)
        return DropFolder(spark, write_drop_files(tmp_path, self.DUE | self.LEFT))

    def captured(self, warehouse) -> dict[str, bytes]:
        columns = ("folder", "file_name", "modified_ns", "block_offset", "content")
        contents = {}
        for folder, name, *_, block in collect_rows(
            warehouse.committed()["captured_files"], *columns
        ):
            contents[f"{folder}/{name}"] = contents.get(f"{folder}/{name}", b"") + block
        return contents

    def test_interruption_between_capture_and_archive_causes_no_loss_or_duplicates(
        self, drop, warehouse, tmp_path
    ):
        drop.capture(warehouse, RUN_DATE)
        assert read_files_recursively(tmp_path / "drop") == self.DUE | self.LEFT
        assert [drop.collect_due_files(warehouse, RUN_DATE) for _ in range(2)] == [2, 0]
        backups = {
            p.replace("/", "/archive/") + ".backup": c for p, c in self.DUE.items()
        }
        assert read_files_recursively(tmp_path / "drop") == backups | self.LEFT
        assert self.captured(warehouse) == self.DUE
        assert [
            status for _, status in collect_rows(drop.status(), "final_path", "status")
        ] == [
            "ignored",
            "archived",
            "archived",
            "waiting",
        ]

    def test_redelivered_file_does_not_overwrite_backup(
        self, drop, warehouse, tmp_path
    ):
        name = "a/transactions_01032024.txt"
        drop.collect_due_files(warehouse, RUN_DATE)
        write_drop_files(tmp_path, {name: b"second"})
        drop.collect_due_files(warehouse, RUN_DATE)
        assert set(read_files_recursively(tmp_path / "drop/a/archive").values()) == {
            self.DUE[name],
            b"second",
        }
        assert self.captured(warehouse)[name] == self.DUE[name] + b"second"
