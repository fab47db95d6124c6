"""Cleaning and strict parsing of source strings. Malformed values become null."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    lit,
    nullif,
    regexp_replace,
    replace,
    trim,
    when,
)

from nightledger.functions.times import as_column
from nightledger.schemas import AMOUNT_TYPE

# Formats of the daily files: dates, timestamps, and amounts with a decimal comma.
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-5][0-9]"
_AMOUNT_PATTERN = r"-?[0-9]{1,13}(,[0-9]{1,2})?"


def empty_as_null(text: Column | str) -> Column:
    return nullif(text, lit(""))


def trim_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return empty_as_null(trim(text))


def remove_spaces(text: Column | str) -> Column:
    """Remove all spaces for passport and phone matching, returning null if the result is empty."""
    return empty_as_null(replace(text, lit(" ")))


def full_name() -> Column:
    """Concatenate first name, patronymic and last name with spaces, skipping missing parts."""
    parts = [empty_as_null(part) for part in ("first_name", "patronymic", "last_name")]
    return empty_as_null(concat_ws(" ", *parts))


def _null_unless_matches(text: Column | str, pattern: str) -> Column:
    text = as_column(text)
    return when(text.rlike(rf"\A{pattern}\z"), text)


def parse_date(text: Column | str) -> Column:
    """Parse a ``yyyy-MM-dd`` date, returning null if invalid."""
    return _null_unless_matches(text, _DATE_PATTERN).try_cast("date")


def parse_timestamp(text: Column | str) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` timestamp, returning null if invalid."""
    return _null_unless_matches(text, _TIMESTAMP_PATTERN).try_cast("timestamp_ntz")


def parse_amount(text: Column | str) -> Column:
    """Parse an amount with a decimal comma directly to a decimal, avoiding float rounding."""
    return replace(
        _null_unless_matches(text, _AMOUNT_PATTERN), lit(","), lit(".")
    ).try_cast(AMOUNT_TYPE)


def parse_filename_date(filename: Column | str, prefix: str, suffix: str) -> Column:
    """Parse the date from a filename that exactly matches ``<prefix>DDMMYYYY<suffix>``."""
    pattern = (
        f"{re.escape(prefix)}([0-9]{{2}})([0-9]{{2}})([0-9]{{4}}){re.escape(suffix)}"
    )
    return parse_date(
        regexp_replace(_null_unless_matches(filename, pattern), pattern, "$3-$2-$1")
    )
