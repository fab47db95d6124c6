"""Landing directory for daily files, delivered to the root or to one subfolder per sender."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Collection
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    collect_set,
    concat_ws,
    explode,
    get,
    greatest,
    left,
    length,
    lit,
    sequence,
    size,
    split,
    struct,
    url_decode,
    when,
)

from nightledger.filesystem import SharedPath
from nightledger.functions.text import empty_as_null
from nightledger.functions.times import calendar_day
from nightledger.operators.rows import union_all
from nightledger.runtime import materialize, register_module_by_value
from nightledger.schemas import SCHEMAS
from nightledger.sources import file_tasks
from nightledger.sources.feeds import Delivery
from nightledger.sources.file_contents import (
    CAPTURED_FILES_TABLE,
    FILE_IDENTITY_COLUMNS,
    LINEAGE_COLUMNS,
    FileContents,
    line_text,
    numbered_lines,
)
from nightledger.sources.file_names import (
    DEFAULT_NAMING_SCHEME,
    TRANSACTION_FEED,
    FileNames,
    filter_by_dataset,
)
from nightledger.sources.file_tasks import BACKUP_SUFFIX
from nightledger.warehouse.store import Snapshot, Warehouse

register_module_by_value(file_tasks)

log = logging.getLogger(__name__)

CAPTURE_BLOCK_BYTES = 4 * 1024 * 1024

# Subfolder for each folder's processed files, used unless a shared archive is configured.
ARCHIVE_DIR = "archive"

_LISTING_SCHEMA = "folder string, file_name string, size bigint, modified_ns bigint"
_MAX_MODIFIED_NS = 2**63 - 1


class DropFolder:
    """File source for ``root/`` and ``root/<sender>/``; ``folder`` is empty for files in the root.

    Processed files are moved to their folder's ``archive/`` subfolder or, if ``archive_folder``
    is set, to the same relative path under it. ``archive_folder`` is either relative to the
    root or an absolute path on the same file system.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        names: FileNames = DEFAULT_NAMING_SCHEME,
        archive_folder: str | None = None,
    ):
        self.spark = spark
        self.root = SharedPath(spark, root)
        self.names = names
        self._archive_folder = archive_folder

    def senders(self) -> DataFrame:
        """Return each distinct ``folder`` that has pending or archived files."""
        all_files = self._listing(explode(array("folder", self._archive_path())))
        return all_files.select("folder").distinct()

    def files(self) -> DataFrame:
        """List unarchived files, with ``dataset`` and ``file_dt`` populated for daily files."""
        return self.names.classify(self._listing(col("folder")))

    def status(self) -> DataFrame:
        """Return each delivered file's current path and status: archived, waiting or ignored."""
        file_name = col("file_name")
        suffix_length = len(BACKUP_SUFFIX)
        archived = (
            self._listing(self._archive_path())
            .filter(file_name.endswith(BACKUP_SUFFIX))
            .select(
                "folder",
                left(file_name, length(file_name) - suffix_length).alias("file_name"),
                lit("archived").alias("status"),
                _path(self._archive_path(), file_name).alias("final_path"),
            )
        )
        unarchived = self.files().select(
            "folder",
            "file_name",
            when(col("file_dt").isNull(), "ignored")
            .otherwise("waiting")
            .alias("status"),
            _path(col("folder"), file_name).alias("final_path"),
        )
        all_files = self.names.classify(union_all([archived, unarchived]))
        return all_files.select(
            "folder", "file_name", "file_dt", "status", "final_path"
        )

    def capture(self, warehouse: Warehouse, run_date: date = date.max) -> DataFrame:
        """Commit the raw bytes of daily files due by ``run_date`` and return their listing.

        Files that were already captured are not stored again. Files are read in blocks, so a
        large file is split across multiple tasks.
        """
        due_files = self.files().filter(col("file_dt") <= calendar_day(run_date))
        due_files = materialize(due_files, "due-files")
        load = warehouse.begin()
        captured_files = load[CAPTURED_FILES_TABLE].filter(col("block_offset") == 0)
        new_files = due_files.join(captured_files, FILE_IDENTITY_COLUMNS, "left_anti")
        if not new_files.isEmpty():
            last_byte = greatest(col("size") - 1, lit(0))
            offsets = explode(sequence(lit(0), last_byte, lit(CAPTURE_BLOCK_BYTES)))
            blocks = new_files.select(*due_files.columns, offsets.alias("block_offset"))
            read_blocks = partial(
                file_tasks.read_blocks, block_bytes=CAPTURE_BLOCK_BYTES
            )
            load.append(
                CAPTURED_FILES_TABLE,
                self._in_tasks(blocks, read_blocks, SCHEMAS[CAPTURED_FILES_TABLE]),
            )
            load.commit()
        return due_files

    def archive(self, files: DataFrame) -> int:
        """Move the given files to the archive and return the number moved."""
        files_to_archive = files.withColumn("archive", self._archive_path())
        move_counts = self._in_tasks(
            files_to_archive, file_tasks.archive_files, "moved bigint"
        )
        return move_counts.agg(F.sum("moved")).first()[0] or 0

    def collect_due_files(self, warehouse: Warehouse, run_date: date = date.max) -> int:
        """Capture, then archive due files. A failure in between causes no loss or duplicates."""
        return self.archive(self.capture(warehouse, run_date))

    def delivery(self, night: date, tables: Snapshot | None = None) -> Delivery:
        """Read the files for one run date, including any already captured in ``tables``."""
        due_files = materialize(
            self.files().filter(col("file_dt") <= night), "due-files"
        )
        if overdue_count := due_files.filter(col("file_dt") < night).count():
            log.warning(
                "%d files of nights before %s still wait in %s",
                overdue_count,
                night,
                self.root,
            )
        captured = None
        if tables is not None and tables.holds(CAPTURED_FILES_TABLE, [night]):
            captured = FileContents.captured(tables.read(CAPTURED_FILES_TABLE, [night]))
        return self.read(due_files.filter(col("file_dt") == night), captured)

    def read(self, listed: DataFrame, captured: FileContents | None = None) -> Delivery:
        """Read the files in a materialized listing.

        Only listed files are archived, so a file that arrives later is never archived unread.
        """
        contents = self._contents(listed)
        delivery = (contents.plus(captured) if captured else contents).unpacked()

        def archive_datasets(datasets: Collection[str]) -> int:
            loaded_files = listed.filter(col("dataset").isin(*datasets))
            unreadable = delivery.unreadable_workbooks
            return self.archive(
                loaded_files.join(unreadable, ["folder", "file_name"], "left_anti")
            )

        return replace(delivery, archive=archive_datasets)

    def transaction_lines(self) -> DataFrame:
        """Return the numbered lines of all pending transaction files, regardless of date."""
        return numbered_lines(
            self._contents(filter_by_dataset(self.files(), TRANSACTION_FEED)).raw_lines
        )

    def watch_transactions(self) -> DataFrame:
        """Stream raw lines from incoming transaction files, as input to :func:`numbered_lines`."""
        pattern = self.names.transactions
        # With the default maxFileAge, files older than seven days are untracked and skipped.
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        path_glob = self._anywhere(
            f"{_escape_glob(pattern.prefix)}*{_escape_glob(pattern.suffix)}"
        )
        return self._raw_lines(reader.text(path_glob, lineSep="\n"))

    def _contents(self, listed: DataFrame) -> FileContents:
        # Safe to collect: there are at most three distinct file names per date.
        is_text = col("dataset") == TRANSACTION_FEED
        name_sets = (
            collect_set(when(condition, col("file_name")))
            for condition in (is_text, ~is_text)
        )
        text_globs, workbook_globs = (
            [self._anywhere(_escape_glob(name)) for name in names]
            for names in listed.agg(*name_sets).first()
        )
        content = col("content").alias("file_bytes")
        workbooks = self._with_origin(
            self.spark.read.format("binaryFile").load(workbook_globs), content
        )
        # The file source skips empty files, but they must be reported as unreadable.
        empty_workbooks = listed.filter(~is_text & (col("size") == 0)).select(
            *LINEAGE_COLUMNS, lit(b"")
        )
        lines = self._raw_lines(self.spark.read.text(text_globs, lineSep="\n"))
        return FileContents(listed, lines, workbooks.union(empty_workbooks))

    def _anywhere(self, name_pattern: str) -> str:
        return f"{self.root}/{{*/,}}{name_pattern}"

    def _raw_lines(self, text: DataFrame) -> DataFrame:
        split_start = col("_metadata.file_block_start").alias("split_start")
        return self._with_origin(text, split_start, line_text("value"))

    def _with_origin(self, source_df: DataFrame, *columns: Column) -> DataFrame:
        """Select the lineage columns followed by ``columns`` from a file source."""
        path_parts = array_remove(split("_metadata.file_path", "/"), "")
        root_depth = len([part for part in str(self.root).split("/") if part])
        encoded_folder = when(
            size(path_parts) > root_depth + 1, get(path_parts, root_depth)
        ).otherwise("")
        with_metadata = source_df.select(
            url_decode(F.replace(encoded_folder, lit("+"), lit("%2B"))).alias("folder"),
            col("_metadata.file_name").alias("file_name"),
            lit(_MAX_MODIFIED_NS).alias("modified_ns"),
            struct(*columns).alias("rest"),
        )
        return self.names.classify(with_metadata).select(*LINEAGE_COLUMNS, "rest.*")

    def _archive_path(self) -> Column:
        """Return the archive path for each row's ``folder``."""
        if self._archive_folder is None:
            return _path(col("folder"), lit(ARCHIVE_DIR))
        return _path(lit(self._archive_folder), col("folder"))

    def _listing(self, path: Column) -> DataFrame:
        """List the files at each folder's ``path`` on executors; the driver lists only the root."""
        archive_entry = self.root.entry_holding(self._archive_folder or ARCHIVE_DIR)
        names = "/".join(
            ["", *(name for name in self.root.names() if name != archive_entry)]
        )
        folders = self.spark.range(1).select(
            explode(split(lit(names), "/")).alias("folder")
        )
        return self._in_tasks(
            folders.withColumn("path", path), file_tasks.list_files, _LISTING_SCHEMA
        )

    def _in_tasks(self, df: DataFrame, func: Callable, schema: str) -> DataFrame:
        repartitioned = df.repartition(
            self.spark.sparkContext.defaultParallelism, *df.columns
        )
        return repartitioned.mapInArrow(partial(func, root=str(self.root)), schema)


def _path(*parts: Column) -> Column:
    return concat_ws("/", *map(empty_as_null, parts))


def _escape_glob(name: str) -> str:
    """Escape glob metacharacters so that ``name`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", name)
