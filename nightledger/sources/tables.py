"""Access to tables by name, whether they are stored in a plain folder or in a warehouse."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from nightledger.schemas import SCHEMAS
from nightledger.sources.feeds import get_blacklist_entries
from nightledger.warehouse.store import Warehouse


class Tables(Protocol):
    """Any object that maps table names to DataFrames, such as a ``dict``."""

    def __getitem__(self, table: str, /) -> DataFrame: ...


class TableFolder:
    """A folder that stores each table as ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def __getitem__(self, table: str) -> DataFrame:
        if table == "passport_blacklist":
            return get_blacklist_entries(self["blacklist_sheets"])
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))


def open_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Return the committed tables if ``data_dir`` is a warehouse, else a :class:`TableFolder`."""
    warehouse = Warehouse(spark, data_dir)
    return warehouse.committed() if warehouse.exists() else TableFolder(spark, data_dir)
