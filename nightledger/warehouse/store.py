"""Parquet tables with atomic multi-table commits.

A load never modifies existing files. It writes new directories, then commits by adding one
manifest to ``run_state/``: a JSON Lines file that records each table's schema, watermark and
data directories. Readers use the latest manifest, so partial writes from a failed load are
never visible.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from nightledger.dimensions import DIMENSIONS
from nightledger.filesystem import SharedPath
from nightledger.functions.times import cast_to_date
from nightledger.functions.versions import is_open
from nightledger.operators.rows import union_all
from nightledger.runtime import COMPRESSION_OPTIONS
from nightledger.schemas import NEVER_LOADED, SCHEMAS, column_types

# History tables use two partitions so that a nightly load rewrites only the open versions.
OPEN_VERSIONS = "open"
CLOSED_VERSIONS = "closed"

# Date-partitioned tables, mapped to the column that the partition date is derived from.
DAY_COLUMNS = {
    "card_transactions": "trans_date",
    "fraud_report": "report_dt",
    "client_extracts": "extract_dt",
    "account_extracts": "extract_dt",
    "card_extracts": "extract_dt",
    "quarantined_lines": "file_dt",
    "unusable_blacklist_rows": "file_dt",
    "unreadable_workbooks": "file_dt",
    "captured_files": "file_dt",
    "staged_terminal_rows": "file_dt",
    "terminal_lists": "file_dt",
    "silent_branches": "file_dt",
    "document_alerts": "event_dt",
    "card_uses": "trans_date",
    "city_alerts": "event_dt",
    "client_attempts": "trans_date",
    "enumeration_alerts": "event_dt",
    "terminal_uses": "trans_date",
    "terminal_windows": "window_start",
}

_HISTORIES = {dimension.history for dimension in DIMENSIONS}
_PARTITION_COLUMN = "part"

Partitions = Collection[date | str]


class ConcurrentLoadError(RuntimeError):
    """Raised when another load committed after this one started."""


@dataclass(frozen=True)
class Segment:
    """A data directory for one partition, or an external table that may contain any partition."""

    path: str
    partition: str | None

    def may_hold(self, partitions: Partitions | None) -> bool:
        if partitions is None or self.partition is None:
            return True
        return self.partition in map(str, partitions)


@dataclass(frozen=True)
class TableState:
    """One table's entry in the run state manifest.

    ``before_update`` is set if the last day can be reloaded. ``last_row_id`` is set while known.
    """

    last_update: date = NEVER_LOADED
    segments: tuple[Segment, ...] = ()
    before_update: tuple[Segment, ...] | None = None
    last_row_id: int | None = None

    @classmethod
    def parse(cls, row: dict) -> TableState:
        segment_lists = (row["segments"], row.get("before_update"))
        segments = (
            None if raw is None else tuple(Segment(**s) for s in raw)
            for raw in segment_lists
        )
        return cls(
            date.fromisoformat(row["last_update"]), *segments, row.get("last_row_id")
        )


class Snapshot:
    """A view of the warehouse as of one commit, isolated from later commits."""

    def __init__(
        self, warehouse: Warehouse, commit_id: int, tables: dict[str, TableState]
    ):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.number = commit_id
        self.tables = tables

    def __getitem__(self, table: str) -> DataFrame:
        return self.read(table)

    def read(self, table: str, partitions: Partitions | None = None) -> DataFrame:
        """Read a table, optionally pruned to the files that may contain the given partitions."""
        return self._scan(table, self._segments(table, partitions))

    def holds(self, table: str, partitions: Partitions | None = None) -> bool:
        """Return whether a table has files for the given partitions, without running a Spark job."""
        return bool(self._segments(table, partitions))

    def can_open(self, table: str, day: date) -> bool:
        """Return whether a day is after the table's watermark, or equals it and can be reloaded."""
        state = self._state(table)
        is_reloadable = day == state.last_update and state.before_update is not None
        return day > state.last_update or is_reloadable

    def watermark(self, table: str) -> date:
        """Return the last day for which the table was loaded."""
        return self._state(table).last_update

    def last_row_id(self, table: str) -> int:
        """Return the maximum ``row_id``, scanning only if the last writer didn't record it."""
        recorded_id = self._state(table).last_row_id
        return (
            recorded_id
            if recorded_id is not None
            else self[table].agg(F.max("row_id")).first()[0] or 0
        )

    def rows_not_shared_with(self, other: Snapshot, table: str) -> DataFrame:
        """Return the rows from the table's files that the other snapshot doesn't reference."""
        other_segments = set(other._segments(table))
        return self._scan(
            table, [s for s in self._segments(table) if s not in other_segments]
        )

    def _state(self, table: str) -> TableState:
        return self.tables.get(table, TableState())

    def _segments(
        self, table: str, partitions: Partitions | None = None
    ) -> list[Segment]:
        return [s for s in self._state(table).segments if s.may_hold(partitions)]

    def _scan(self, table: str, segments: Sequence[Segment]) -> DataFrame:
        external_paths = [[s.path] for s in segments if s.partition is None]
        managed_paths = [
            f"{self.warehouse.root}/{s.path}"
            for s in segments
            if s.partition is not None
        ]
        reader = self.spark.read.schema(SCHEMAS[table])
        scans = [
            reader.parquet(*paths)
            for paths in (*external_paths, managed_paths)
            if paths
        ]
        return union_all(scans or [empty_table(self.spark, table)]).select(
            *column_types(table)
        )


class Load(Snapshot):
    """A write transaction on top of a snapshot.

    The load sees its own changes immediately; other readers see them after :meth:`commit`.
    Different tables may be modified from different threads.
    """

    def __init__(self, base: Snapshot):
        super().__init__(base.warehouse, base.number, dict(base.tables))
        self._base = base

    def has_changes(self) -> bool:
        return self.tables != self._base.tables

    def create(self, table: str) -> None:
        """Register an empty, never-loaded table if it doesn't already exist."""
        self.tables.setdefault(table, TableState())

    def adopt(self, table: str, path: str) -> None:
        """Register external Parquet data as part of a table. It is never copied or modified."""
        external_segment = Segment(str(SharedPath(self.spark, path)), None)
        self._set_segments(table, [*self._segments(table), external_segment])

    def append(self, table: str, df: DataFrame, *, rebalance: bool = True) -> DataFrame:
        """Append rows to a table and return them as read back from storage.

        With ``rebalance=False`` there is no shuffle, and each task writes one file per date it
        holds. Use this when the input partitions are already large and evenly sized.
        """
        if new_segments := self._write(table, df, rebalance):
            self._set_segments(table, [*self._segments(table), *new_segments])
        return self._scan(table, new_segments)

    def append_unseen(
        self,
        table: str,
        df: DataFrame,
        key: Sequence[str],
        partitions: Partitions | None = None,
    ) -> DataFrame:
        """Append and return the rows whose key doesn't already exist in the given partitions."""
        if self.holds(table, partitions):
            existing_keys_df = self.read(table, partitions).select(
                struct(*key).alias("_seen")
            )
            df = df.join(existing_keys_df, struct(*key) == col("_seen"), "left_anti")
        return self.append(table, df)

    def replace(
        self, table: str, df: DataFrame, partitions: Partitions | None = None
    ) -> None:
        """Overwrite everything that ``read(table, partitions)`` returns with ``df``."""
        retained_segments = [
            s for s in self._segments(table) if not s.may_hold(partitions)
        ]
        self._set_segments(table, [*retained_segments, *self._write(table, df)])

    def revise(
        self, table: str, df: DataFrame, partitions: Partitions | None = None
    ) -> bool:
        """Call :meth:`replace` only if the data has changed, and return whether it has."""
        if self.holds(table, partitions):
            existing_df = self.read(table, partitions)
            df = df.select(existing_df.columns)
            diff_df = df.exceptAll(existing_df).union(existing_df.exceptAll(df))
        else:
            diff_df = df
        if diff_df.isEmpty():
            return False
        self.replace(table, df, partitions)
        return True

    def open_day(self, table: str, day: date) -> None:
        """Reset a table to its contents before a day, so that the day can be loaded or reloaded."""
        if not self.can_open(table, day):
            raise ValueError(f"{day} is closed in {table}")
        state = self._state(table)
        prior_segments = (
            state.segments if day > state.last_update else state.before_update
        )
        self.tables[table] = TableState(day, prior_segments, prior_segments)

    def advance(self, table: str, day: date) -> None:
        """Advance a table's watermark to the given day. It never moves backward."""
        if day > self.watermark(table):
            self.tables[table] = replace(
                self._state(table), last_update=day, before_update=None
            )

    def note_last_row_id(self, table: str, row_id: int) -> None:
        self.tables[table] = replace(self._state(table), last_row_id=row_id)

    def commit(self) -> Snapshot:
        """Publish all changes atomically. No commit is written if nothing changed."""
        if not self.has_changes():
            return self._base
        return self.warehouse.record(self.number + 1, dict(self.tables))

    def _set_segments(self, table: str, segments: Iterable[Segment]) -> None:
        self.tables[table] = replace(
            self._state(table), segments=tuple(segments), last_row_id=None
        )

    def _write(
        self, table: str, df: DataFrame, rebalance: bool = True
    ) -> list[Segment]:
        cast_exprs = [
            f"CAST({name} AS {dtype})" for name, dtype in column_types(table).items()
        ]
        relative_dir = (
            f"{table}/{_format_commit_id(self.number + 1)}-{uuid.uuid4().hex[:12]}"
        )
        output_path = self.warehouse.root / relative_dir
        partitioned_df = _with_partition(table, df.selectExpr(*cast_exprs))
        if rebalance and table in DAY_COLUMNS:
            # Rebalancing splits a large date partition across tasks and keeps a small one in one file.
            partitioned_df = partitioned_df.hint("rebalance", _PARTITION_COLUMN)
        partitioned_df.write.options(**COMPRESSION_OPTIONS).partitionBy(
            _PARTITION_COLUMN
        ).parquet(str(output_path))
        return [
            Segment(
                f"{relative_dir}/{name}", name.removeprefix(f"{_PARTITION_COLUMN}=")
            )
            for name in output_path.names()
            if name.startswith(f"{_PARTITION_COLUMN}=")
        ]


def empty_table(spark: SparkSession, table: str) -> DataFrame:
    """Return an empty DataFrame with the table's declared schema."""
    null_exprs = (
        f"CAST(NULL AS {dtype}) AS {name}"
        for name, dtype in column_types(table).items()
    )
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def _format_commit_id(commit_id: int) -> str:
    return f"{commit_id:09d}"


def _with_partition(table: str, df: DataFrame) -> DataFrame:
    if table in DAY_COLUMNS:
        return df.withColumn(_PARTITION_COLUMN, cast_to_date(DAY_COLUMNS[table]))
    if table in _HISTORIES:
        version_status = when(is_open(), OPEN_VERSIONS).otherwise(CLOSED_VERSIONS)
        return df.withColumn(_PARTITION_COLUMN, version_status)
    return df.withColumn(_PARTITION_COLUMN, lit("all"))


class Warehouse:
    """A directory of tables and their run state. Only one load should write to it at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = SharedPath(spark, root)
        self._run_state = self.root / "run_state"

    def exists(self) -> bool:
        return self._last_commit() > 0

    def committed(self, commit_id: int | None = None) -> Snapshot:
        """Return the snapshot as of a commit (the latest by default). Commit 0 is the empty state."""
        commit_id = self._last_commit() if commit_id is None else commit_id
        manifest = self._state_file(commit_id).read_text() if commit_id else ""
        tables = {
            row["table"]: TableState.parse(row)
            for row in map(json.loads, manifest.splitlines())
        }
        return Snapshot(self, commit_id, tables)

    def begin(self) -> Load:
        """Start a load on top of the latest commit."""
        return Load(self.committed())

    def unused_folders(self, commits_kept: int) -> list[str]:
        """List directories that no retained commit references, for a retention job to delete.

        Excludes directories written by a load that may still be running, and those needed to
        reload a table's last day.
        """
        latest_commit = self._last_commit()
        oldest_retained = max(0, latest_commit - max(1, commits_kept)) + 1
        states = [
            s
            for n in range(oldest_retained, latest_commit + 1)
            for s in self.committed(n).tables.values()
        ]
        segment_lists = (
            segments
            for state in states
            for segments in (state.segments, state.before_update or ())
        )
        referenced_dirs = {
            segment.path.rpartition("/")[0]
            for segments in segment_lists
            for segment in segments
        }
        return [
            f"{self.root}/{table}/{name}"
            for table in sorted(SCHEMAS.keys() & self.root.names())
            for name in (self.root / table).names()
            if f"{table}/{name}" not in referenced_dirs
            and name < _format_commit_id(latest_commit + 1)
        ]

    def record(self, commit_id: int, tables: dict[str, TableState]) -> Snapshot:
        """Write the run state manifest for the next commit. The rename is the commit point."""
        rows = [
            {"table": name, "columns": SCHEMAS[name], **asdict(state)}
            for name, state in sorted(tables.items())
        ]
        temp_file = self._run_state / f"_draft-{uuid.uuid4().hex}"
        temp_file.write_text(
            "".join(json.dumps(row, default=str) + "\n" for row in rows)
        )
        try:
            temp_file.move_to(self._state_file(commit_id))
        except FileExistsError as error:
            raise ConcurrentLoadError(
                f"commit {commit_id} of {self.root} already exists"
            ) from error
        return Snapshot(self, commit_id, tables)

    def _state_file(self, commit_id: int) -> SharedPath:
        return self._run_state / f"{_format_commit_id(commit_id)}.json"

    def _last_commit(self) -> int:
        names = [name for name in self._run_state.names() if name.endswith(".json")]
        return max((int(name.removesuffix(".json")) for name in names), default=0)
