"""Schema definitions for all tables, and the constant values stored in them."""

from __future__ import annotations

from datetime import date

# Card transaction result codes.
SUCCESS = "SUCCESS"
REJECT = "REJECT"

# SCD Type 2 markers: the flag of a non-deleted version and the end date of an open version.
NOT_DELETED = "F"
OPEN_END = date(2999, 12, 31)

# Watermark of a dataset that has never been loaded.
NEVER_LOADED = date(1899, 1, 1)

# Event types of the fraud report.
BLACKLISTED_CLIENT = "Black list client"
EXPIRED_PASSPORT = "Expired passports transactions"
INEFFECTIVE_AGREEMENT = "Ineffective agreement"
DIFFERENT_CITIES = "Diff cities within 1 hour"
AMOUNT_ENUMERATION = "Amount Enumeration"
EVENT_TYPES = (
    BLACKLISTED_CLIENT,
    EXPIRED_PASSPORT,
    INEFFECTIVE_AGREEMENT,
    DIFFERENT_CITIES,
    AMOUNT_ENUMERATION,
)

AMOUNT_TYPE = "decimal(15,2)"
AMOUNT_TOTAL_TYPE = "decimal(25,2)"

_CLIENT_FIELDS = (
    "client_id string, last_name string, first_name string, patronymic string, "
    "date_of_birth date, passport_num string, passport_valid_to date, phone string"
)
_TERMINAL_FIELDS = "terminal_id string, terminal_type string, terminal_city string, terminal_address string"
_VERSION_FIELDS = (
    "effective_from timestamp_ntz, effective_to timestamp_ntz, deleted_flg string"
)
_EXTRACT_FIELDS = "row_id bigint, extract_dt date"
_CHANGE_TIME_FIELDS = "create_dt timestamp_ntz, update_dt timestamp_ntz"
_LINE_FIELDS = (
    "row_id bigint, folder string, file_name string, line_no bigint, line_text string"
)
_FILE_FIELDS = (
    "folder string, file_name string, size bigint, modified_ns bigint, "
    "dataset string, file_dt date"
)
_SHEET_ROW_FIELDS = "file_dt date, sheet_row int"
_DELIVERY_FIELDS = "dataset string, sender string, night date"
_ALERT_FIELDS = (
    "trans_id string, event_type string, event_dt timestamp_ntz, "
    "passport string, fio string, phone string"
)

SCHEMAS = {
    # Source feeds.
    "client_extracts": f"{_EXTRACT_FIELDS}, {_CLIENT_FIELDS}, {_CHANGE_TIME_FIELDS}",
    "account_extracts": (
        f"{_EXTRACT_FIELDS}, account string, valid_to date, client string, {_CHANGE_TIME_FIELDS}"
    ),
    "card_extracts": f"{_EXTRACT_FIELDS}, card_num string, account string, {_CHANGE_TIME_FIELDS}",
    "terminal_sheets": f"row_id bigint, file_dt date, {_TERMINAL_FIELDS}",
    "blacklist_sheets": "row_id bigint, file_dt date, entry_dt date, passport_num string",
    "transaction_lines": _LINE_FIELDS,
    "workbook_files": "row_id bigint, folder string, file_name string, file_bytes binary",
    # SCD Type 2 history tables.
    "client_hist": f"row_id bigint, {_CLIENT_FIELDS}, {_VERSION_FIELDS}",
    "account_hist": f"row_id bigint, account_num string, valid_to date, client string, {_VERSION_FIELDS}",
    "card_hist": f"row_id bigint, card_num string, account_num string, {_VERSION_FIELDS}",
    "terminal_hist": f"row_id bigint, {_TERMINAL_FIELDS}, {_VERSION_FIELDS}",
    # Fact tables.
    "card_transactions": (
        "trans_id string, trans_date timestamp_ntz, card_num string, oper_type string, "
        f"amnt {AMOUNT_TYPE}, oper_result string, terminal string, file_dt date, is_fraud boolean"
    ),
    "passport_blacklist": "passport_num string, entry_dt date, first_file_dt date",
    # Quarantine, staging and load audit tables.
    "quarantined_lines": f"{_LINE_FIELDS}, reason string, file_dt date",
    "unusable_blacklist_rows": (
        "row_id bigint, folder string, sheet_row int, file_dt date, entry_dt date, "
        "passport_num string"
    ),
    "unreadable_workbooks": (
        "row_id bigint, folder string, file_name string, file_dt date, problem string"
    ),
    "captured_files": f"{_FILE_FIELDS}, block_offset bigint, content binary",
    "loaded_files": f"{_FILE_FIELDS}, rows_loaded bigint",
    "staged_terminal_rows": f"folder string, file_name string, {_SHEET_ROW_FIELDS}, {_TERMINAL_FIELDS}",
    "terminal_lists": f"folder string, {_SHEET_ROW_FIELDS}, {_TERMINAL_FIELDS}",
    "terminal_branches": "terminal_id string, folder string",
    "silent_branches": "folder string, file_dt date",
    "deliveries": _DELIVERY_FIELDS,
    "missed_deliveries": f"{_DELIVERY_FIELDS}, last_delivered date, nights_missed int",
    "days_to_restate": (
        f"report_dt date, touching bigint, loaded bigint, loaded_amount {AMOUNT_TOTAL_TYPE}"
    ),
    # Data mart tables.
    "fraud_report": f"{_ALERT_FIELDS}, report_dt date",
    "report_changes": f"{_ALERT_FIELDS}, report_dt date, change_kind string, commit_no bigint",
    # Tables maintained by the streaming jobs.
    "document_alerts": _ALERT_FIELDS,
    "listed_clients": "client_id string, listed_since date, first_file_dt date, last_file_dt date",
    "card_uses": "trans_id string, trans_date timestamp_ntz, card_num string, city string",
    "city_alerts": "trans_id string, event_dt timestamp_ntz, card_num string, city string",
    "client_attempts": (
        "trans_id string, trans_date timestamp_ntz, client_id string, "
        f"amnt {AMOUNT_TYPE}, oper_result string"
    ),
    "enumeration_alerts": (
        "trans_id string, client_id string, event_dt timestamp_ntz, chain_start timestamp_ntz"
    ),
    "terminal_uses": (
        "trans_id string, trans_date timestamp_ntz, terminal string, "
        f"amnt {AMOUNT_TYPE}, oper_result string"
    ),
    "terminal_windows": (
        "terminal string, window_start timestamp_ntz, transactions bigint, rejects bigint, "
        f"rejected_amount {AMOUNT_TOTAL_TYPE}"
    ),
}


def column_types(table: str) -> dict[str, str]:
    """Return a mapping of a table's column names to their types, in schema order."""
    return dict(field.split(" ") for field in SCHEMAS[table].split(", "))
