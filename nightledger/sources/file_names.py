"""Naming conventions for daily files."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from nightledger.functions.text import parse_filename_date

_DATE_FORMAT = "%d%m%Y"


@dataclass(frozen=True)
class DailyFiles:
    """A daily file name pattern of the form ``<prefix>DDMMYYYY<suffix>``."""

    prefix: str
    suffix: str

    def name(self, day: date) -> str:
        return f"{self.prefix}{day.strftime(_DATE_FORMAT)}{self.suffix}"

    def file_date(self) -> Column:
        """Parse the date from ``file_name``; null unless the name matches this pattern exactly."""
        return parse_filename_date("file_name", self.prefix, self.suffix)

    def select(self, files: DataFrame) -> DataFrame:
        """Filter to rows whose file name matches this pattern and add ``file_dt``."""
        candidates = files.filter(col("file_name").startswith(self.prefix))
        return candidates.withColumn("file_dt", self.file_date()).filter(
            col("file_dt").isNotNull()
        )


TRANSACTION_FILES = DailyFiles("transactions_", ".txt")
TERMINAL_FILES = DailyFiles("terminals_", ".xlsx")
BLACKLIST_FILES = DailyFiles("blacklist_", ".xlsx")

# Datasets delivered as daily files.
TRANSACTION_FEED = "transactions"
TERMINAL_FEED = "terminals"
BLACKLIST_FEED = "blacklist"


@dataclass(frozen=True)
class FileNames:
    """The daily file name pattern for each dataset."""

    transactions: DailyFiles = TRANSACTION_FILES
    terminals: DailyFiles = TERMINAL_FILES
    blacklist: DailyFiles = BLACKLIST_FILES

    def classify(self, files: DataFrame) -> DataFrame:
        """Add each file's ``dataset`` and ``file_dt``; both are null if no pattern matches."""
        dates = {
            dataset: pattern.file_date() for dataset, pattern in vars(self).items()
        }
        dataset = coalesce(
            *(when(file_dt.isNotNull(), name) for name, file_dt in dates.items())
        )
        return files.withColumns(
            {"dataset": dataset, "file_dt": coalesce(*dates.values())}
        )


DEFAULT_NAMING_SCHEME = FileNames()


def filter_by_dataset(files: DataFrame, dataset: str) -> DataFrame:
    """Filter to one dataset's daily files, using the default naming scheme if unclassified."""
    if "dataset" in files.columns:
        return files.filter(col("dataset") == dataset)
    return getattr(DEFAULT_NAMING_SCHEME, dataset).select(files)


def parse_run_date(text: str) -> date:
    """Parse a run date in the ``DDMMYYYY`` format used in file names."""
    if len(text) != len("DDMMYYYY"):
        raise ValueError(f"{text!r} is not a date written DDMMYYYY")
    return datetime.strptime(text, _DATE_FORMAT).date()
