"""Warehouse initialization, either empty or bootstrapped from existing tables."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql.functions import col

from nightledger.dimensions import DIMENSIONS
from nightledger.runtime import map_concurrently, create_scratch_dir
from nightledger.sources.feeds import get_blacklist_entries
from nightledger.sources.tables import TableFolder
from nightledger.warehouse.store import Warehouse

# Maps each dataset of the nightly job to its target table.
DATASETS = {
    **{dimension.dataset: dimension.history for dimension in DIMENSIONS},
    "blacklist": "passport_blacklist",
    "transactions": "card_transactions",
    "report": "fraud_report",
}


def create_warehouse(warehouse: Warehouse) -> None:
    """Create all tables with no data or load history. No-op if the warehouse exists."""
    if warehouse.exists():
        return
    load = warehouse.begin()
    for table in DATASETS.values():
        load.create(table)
    load.commit()


def bootstrap_warehouse(
    warehouse: Warehouse,
    source_tables: TableFolder,
    watermark: date,
    tables: Collection[str] = tuple(DATASETS.values()),
) -> None:
    """Initialize a warehouse from tables loaded through ``watermark``. No-op if it exists.

    The source tables are never modified. History tables are referenced in place. So are the
    transactions, unless the warehouse has a report: then they are copied once and partitioned by
    day so that nightly runs avoid a full scan. The blacklist is built from its files through
    ``watermark``, and the report starts empty.
    """
    if warehouse.exists():
        return
    load = warehouse.begin()

    def bootstrap_table(table: str) -> None:
        if table == "passport_blacklist":
            sheets_df = source_tables["blacklist_sheets"].filter(
                col("file_dt") <= watermark
            )
            load.append(table, get_blacklist_entries(sheets_df))
        elif table == "card_transactions" and "fraud_report" in tables:
            load.append(table, source_tables[table], rebalance=False)
        elif table != "fraud_report":
            load.adopt(table, source_tables.path(table))
        load.advance(table, watermark)

    map_concurrently(warehouse.spark, tables, bootstrap_table)
    load.commit()


def create_scratch_warehouse(
    source_tables: TableFolder,
    watermark: date,
    tables: Collection[str] = tuple(DATASETS.values()),
) -> Warehouse:
    """Bootstrap a warehouse in a scratch directory. Its loads never modify the source tables."""
    warehouse = Warehouse(
        source_tables.spark, create_scratch_dir(source_tables.spark, "warehouse")
    )
    bootstrap_warehouse(warehouse, source_tables, watermark, tables)
    return warehouse
