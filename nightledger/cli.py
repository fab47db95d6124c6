"""The command line. It never prompts, so any scheduler can call it."""

from __future__ import annotations

import argparse
import logging
import tomllib
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from nightledger.plans.branches import run_branch_lists
from nightledger.plans.facts import compact_transactions
from nightledger.plans.intake import load_late_files, ingest_captured_files
from nightledger.plans.nightly import NightlyJob, dataset_summary
from nightledger.plans.restatement import restate_reports
from nightledger.plans.setup import DATASETS, create_warehouse, bootstrap_warehouse
from nightledger.runtime import session_builder
from nightledger.sources.database import BankDatabase, Database
from nightledger.sources.drop_folder import DropFolder
from nightledger.sources.feeds import CapturedFeeds
from nightledger.sources.file_names import (
    DEFAULT_NAMING_SCHEME,
    DailyFiles,
    FileNames,
    parse_run_date,
)
from nightledger.sources.tables import TableFolder
from nightledger.streaming.loads import watch_drop_folder
from nightledger.warehouse.publish import Publisher
from nightledger.warehouse.store import Warehouse

Arguments = argparse.Namespace


def init(warehouse: Warehouse, args: Arguments) -> None:
    """Create an empty warehouse."""
    create_warehouse(warehouse)


def adopt(warehouse: Warehouse, args: Arguments) -> None:
    """Create a warehouse from existing Parquet tables, which are never changed."""
    bootstrap_warehouse(
        warehouse, TableFolder(warehouse.spark, args.tables), args.last_loaded
    )


def run(warehouse: Warehouse, args: Arguments) -> None:
    """Run one night."""
    _build_nightly_job(warehouse, args).run(args.date)


def backfill(warehouse: Warehouse, args: Arguments) -> None:
    """Run a range of nights in date order."""
    _build_nightly_job(warehouse, args).backfill(args.first, args.last)


def resume(warehouse: Warehouse, args: Arguments) -> None:
    """Run every night after the last committed one, up to a date."""
    _build_nightly_job(warehouse, args).resume(args.last)


def overdue(warehouse: Warehouse, args: Arguments) -> None:
    """Load the files that missed their night, and show the report days to restate."""
    days = load_late_files(warehouse, _build_drop_folder(warehouse, args))
    days.orderBy("report_dt").show(days.count(), truncate=False)


def restate(warehouse: Warehouse, args: Arguments) -> None:
    """Bring the reports of some days, by default all, up to date, and count what changed."""
    restate_reports(warehouse, args.dates or None).groupBy("change_kind").count().show()


def terminals(warehouse: Warehouse, args: Arguments) -> None:
    """Apply the branches' terminal workbooks of one date, outside the nightly run."""
    run_branch_lists(warehouse, _build_drop_folder(warehouse, args), args.date)


def collect(warehouse: Warehouse, args: Arguments) -> None:
    """Store the bytes of the daily files due by a date for later loads, and archive the files."""
    _build_drop_folder(warehouse, args).collect_due_files(warehouse, args.date)


def intake(warehouse: Warehouse, args: Arguments) -> None:
    """Load all collected files without waiting for their nights."""
    ingest_captured_files(warehouse)


def watch(warehouse: Warehouse, args: Arguments) -> None:
    """Load transaction files as they arrive."""
    watch_drop_folder(
        _build_drop_folder(warehouse, args), warehouse, args.every
    ).awaitTermination()


def compact(warehouse: Warehouse, args: Arguments) -> None:
    """Rewrite the transaction fact by day, without repeats."""
    compact_transactions(warehouse)


def publish(warehouse: Warehouse, args: Arguments) -> None:
    """Bring a relational database up to the newest commit."""
    database, options = _load_database_config(args.database)
    publisher = Publisher(warehouse.spark, database, **options)
    if args.create_tables:
        publisher.create_tables()
    publisher.publish(warehouse.committed())
    publisher.status(DATASETS).show(truncate=False)


def status(warehouse: Warehouse, args: Arguments) -> None:
    """Show each dataset's number of rows and watermark."""
    dataset_summary(warehouse.committed()).show(truncate=False)


def unused(warehouse: Warehouse, args: Arguments) -> None:
    """Print the folders that only older commits and stopped loads refer to."""
    for folder in warehouse.unused_folders(args.keep):
        print(folder)


def _build_nightly_job(warehouse: Warehouse, args: Arguments) -> NightlyJob:
    spark = warehouse.spark
    if args.bank_database:
        database, options = _load_database_config(args.bank_database)
        bank = BankDatabase(spark, database, **options)
    else:
        bank = CapturedFeeds(TableFolder(spark, args.bank_tables))
    if args.drop_folder:
        files = _build_drop_folder(warehouse, args)
    else:
        files = CapturedFeeds(TableFolder(spark, args.file_tables))
    return NightlyJob(warehouse, bank, files)


def _build_drop_folder(warehouse: Warehouse, args: Arguments) -> DropFolder:
    names = FileNames(
        *(
            DailyFiles(*getattr(args, dataset))
            for dataset in vars(DEFAULT_NAMING_SCHEME)
        )
    )
    return DropFolder(warehouse.spark, args.drop_folder, names, args.archive_folder)


def _add_file_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--archive-folder", metavar="FOLDER", help="one archive for all files"
    )
    for dataset, kind in vars(DEFAULT_NAMING_SCHEME).items():
        command.add_argument(
            f"--{dataset}",
            nargs=2,
            metavar=("PREFIX", "EXTENSION"),
            default=(kind.prefix, kind.suffix),
            help=f"how these files are named, by default {kind.prefix} {kind.suffix}",
        )


def _load_database_config(settings_file: str) -> tuple[Database, dict]:
    """A database and its further options from a TOML file, which keeps logins off the screen."""
    settings = tomllib.loads(Path(settings_file).read_text())
    return Database(settings.pop("url"), settings.pop("properties", {})), settings


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="nightledger", description="Dates are written DDMMYYYY."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action: Callable, *dates: str) -> argparse.ArgumentParser:
        own = commands.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__
        )
        own.set_defaults(action=action)
        own.add_argument("warehouse", help="the warehouse's folder")
        for name in dates:
            own.add_argument(name, type=parse_run_date, help="DDMMYYYY")
        return own

    command(init)
    command(adopt, "last_loaded").add_argument(
        "--tables", required=True, metavar="FOLDER"
    )
    nights = (
        command(run, "date"),
        command(backfill, "first", "last"),
        command(resume, "last"),
    )
    for night in nights:
        bank = night.add_mutually_exclusive_group(required=True)
        bank.add_argument(
            "--bank-database", metavar="TOML", help="the bank's live database"
        )
        bank.add_argument(
            "--bank-tables", metavar="FOLDER", help="extracts kept as tables"
        )
        files = night.add_mutually_exclusive_group(required=True)
        files.add_argument(
            "--drop-folder", metavar="FOLDER", help="where daily files arrive"
        )
        files.add_argument(
            "--file-tables", metavar="FOLDER", help="daily files kept as tables"
        )
        _add_file_options(night)
    command(restate).add_argument(
        "dates", nargs="*", type=parse_run_date, help="DDMMYYYY"
    )
    watching = command(watch)
    watching.add_argument(
        "--every", metavar="INTERVAL", help="keep polling, like '1 minute'"
    )
    for own in (
        watching,
        command(overdue),
        command(terminals, "date"),
        command(collect, "date"),
    ):
        own.add_argument("--drop-folder", required=True, metavar="FOLDER")
        _add_file_options(own)
    command(intake)
    command(compact)
    publishing = command(publish)
    publishing.add_argument("--database", required=True, metavar="TOML")
    publishing.add_argument("--create-tables", action="store_true")
    command(status)
    command(unused).add_argument("--keep", type=int, default=7, metavar="COMMITS")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("nightledger").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    args.action(Warehouse(spark, args.warehouse), args)
