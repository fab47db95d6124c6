"""Contents of daily files, read from the drop folder or from the captured files table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    sort_array,
    split,
    struct,
)

from nightledger.operators.rows import get_last_per_key
from nightledger.runtime import materialize, run_concurrently
from nightledger.sources.feeds import Delivery
from nightledger.sources.file_names import (
    BLACKLIST_FEED,
    TERMINAL_FEED,
    TRANSACTION_FEED,
)
from nightledger.sources.workbooks import (
    read_blacklist_workbooks,
    read_terminal_workbooks,
)

CAPTURED_FILES_TABLE = "captured_files"

# The same file name may be delivered more than once; these columns identify each delivery.
FILE_IDENTITY_COLUMNS = ["folder", "file_name", "size", "modified_ns"]
LINEAGE_COLUMNS = ["folder", "file_name", "modified_ns", "dataset", "file_dt"]


@dataclass(frozen=True, eq=False)
class FileContents:
    """A listing of ``files``, the ``raw_lines`` of text files and the bytes of ``workbooks``."""

    files: DataFrame
    raw_lines: DataFrame
    workbooks: DataFrame

    @classmethod
    def captured(cls, blocks: DataFrame) -> FileContents:
        """Build from captured blocks, without opening source files or reassembling text files."""
        is_text = col("dataset") == TRANSACTION_FEED
        text = regexp_replace(col("content").cast("string"), r"\n\z", "")
        lines = blocks.filter(is_text & (octet_length("content") > 0)).select(
            *LINEAGE_COLUMNS,
            col("block_offset").alias("split_start"),
            explode(split(text, "\n")),
        )
        sorted_blocks = sort_array(collect_list(struct("block_offset", "content")))[
            "content"
        ]
        file_bytes = aggregate(
            sorted_blocks, lit(b""), lambda acc, block: concat(acc, block)
        )
        workbooks = (
            blocks.filter(~is_text)
            .groupBy(LINEAGE_COLUMNS)
            .agg(file_bytes.alias("file_bytes"))
        )
        return cls(
            files=blocks.filter(col("block_offset") == 0).drop(
                "block_offset", "content"
            ),
            raw_lines=lines.select(*LINEAGE_COLUMNS, "split_start", line_text("col")),
            workbooks=_get_latest_workbooks(workbooks),
        )

    def plus(self, other: FileContents) -> FileContents:
        """Union two sets of files, keeping only the latest version of a redelivered workbook."""
        return FileContents(
            self.files.unionByName(other.files),
            self.raw_lines.unionByName(other.raw_lines),
            _get_latest_workbooks(self.workbooks.unionByName(other.workbooks)),
        )

    def unpacked(self) -> Delivery:
        """Parse the workbooks into rows and number the lines of the text files."""
        workbooks = self.workbooks.withColumn("row_id", lit(None).cast("bigint"))
        terminals, blacklist, lines = run_concurrently(
            self.files.sparkSession,
            lambda: read_terminal_workbooks(workbooks),
            lambda: read_blacklist_workbooks(workbooks),
            lambda: numbered_lines(self.raw_lines),
        )
        unreadable = terminals.unreadable.withColumn(
            "dataset", lit(TERMINAL_FEED)
        ).union(blacklist.unreadable.withColumn("dataset", lit(BLACKLIST_FEED)))
        return Delivery(terminals.rows, blacklist.rows, lines, unreadable, self.files)


def line_text(line: Column | str) -> Column:
    return regexp_replace(line, r"\r\z", "").alias("line_text")


def numbered_lines(raw: DataFrame) -> DataFrame:
    """Add ``line_no`` to raw lines without shuffling each file into a single partition.

    A task reads its file split in order, so the line number is the position within the split
    plus the line count of all preceding splits. ``row_id`` is null for lines read from files.
    """
    indexed_lines = materialize(
        raw.withColumn("place", monotonically_increasing_id()), "lines"
    )
    split_keys = [*LINEAGE_COLUMNS, "split_start"]
    cumulative_window = Window.partitionBy(*LINEAGE_COLUMNS).orderBy("split_start")
    offsets = (
        indexed_lines.groupBy(*split_keys)
        .agg(count("*").alias("lines"), F.max("place").alias("last_place"))
        .select(
            *split_keys,
            (F.sum("lines").over(cumulative_window) - col("last_place")).alias(
                "offset"
            ),
        )
    )
    return indexed_lines.join(offsets, split_keys).select(
        lit(None).cast("bigint").alias("row_id"),
        *LINEAGE_COLUMNS,
        (col("place") + col("offset")).alias("line_no"),
        "line_text",
    )


def _get_latest_workbooks(workbooks: DataFrame) -> DataFrame:
    key_columns = ["folder", "file_name", "dataset", "file_dt"]
    return get_last_per_key(workbooks, key_columns, ["modified_ns"])
