"""Executor-side functions that list, read and move drop folder files, one partition per task.

Spark's file sources can't be used here: they skip empty and hidden files and don't move files.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs

# Suffix appended to the names of archived files.
BACKUP_SUFFIX = ".backup"

_SEARCH_BYTES = 64 * 1024

Batches = Iterator[pa.RecordBatch]


def locate(root: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and path."""
    if root.startswith("file:"):
        return fs.LocalFileSystem(), root.removeprefix("file:")
    return fs.FileSystem.from_uri(root.replace("s3a://", "s3://", 1))


def list_files(folders: Batches, root: str) -> Batches:
    """List files non-recursively in each ``folder``'s ``path``, which is relative to the root."""
    filesystem, base_path = locate(root)
    for batch in folders:
        for row in batch.to_pylist():
            path = _join_path(base_path, row.pop("path"))
            if filesystem.get_file_info(path).type != fs.FileType.Directory:
                continue
            files = [
                info
                for info in filesystem.get_file_info(fs.FileSelector(path))
                if info.is_file
            ]
            if files:
                yield pa.RecordBatch.from_pylist(
                    [row | _get_file_metadata(file) for file in files]
                )


def read_blocks(blocks: Batches, root: str, block_bytes: int) -> Batches:
    """Add the ``content`` of each block, identified by folder, file name and offset.

    A block contains every line that starts within it in full, so it can be parsed independently.
    """
    filesystem, base_path = locate(root)
    for batch in blocks:
        for row_index, block in enumerate(batch.to_pylist()):
            offset = block["block_offset"]
            with filesystem.open_input_file(
                _join_path(base_path, block["folder"], block["file_name"])
            ) as file:
                start, end = _find_line_start(file, offset), _find_line_start(
                    file, offset + block_bytes
                )
                content = file.read_at(end - start, start)
            yield batch.slice(row_index, 1).append_column(
                "content", pa.array([content], pa.binary())
            )


def archive_files(files: Batches, root: str) -> Batches:
    """Move files to their ``archive`` directory and yield the number moved. Safe to retry.

    Files that no longer exist or have changed since they were listed are skipped.
    """
    filesystem, base_path = locate(root)
    moved_count = 0
    for batch in files:
        for row in batch.to_pylist():
            info = filesystem.get_file_info(
                _join_path(base_path, row["folder"], row["file_name"])
            )
            if info.is_file and _get_file_metadata(info).items() <= row.items():
                archive_dir = _join_path(base_path, row["archive"])
                filesystem.create_dir(archive_dir)
                filesystem.move(
                    info.path,
                    _unique_backup_path(filesystem, f"{archive_dir}/{info.base_name}"),
                )
                moved_count += 1
    yield pa.RecordBatch.from_pydict({"moved": [moved_count]})


def _join_path(*parts: str) -> str:
    return posixpath.normpath(posixpath.join(*parts))


def _find_line_start(file: pa.NativeFile, offset: int) -> int:
    """Return the first line start at or after ``offset``, or the file size if there is none."""
    while 0 < offset < file.size():
        newline_index = file.read_at(_SEARCH_BYTES, offset - 1).find(b"\n")
        if newline_index >= 0:
            return offset + newline_index
        offset += _SEARCH_BYTES
    return min(offset, file.size())


def _get_file_metadata(info: fs.FileInfo) -> dict:
    return {
        "file_name": info.base_name,
        "size": info.size,
        "modified_ns": info.mtime_ns,
    }


def _unique_backup_path(filesystem: fs.FileSystem, path: str) -> str:
    """Return an unused backup path, numbering redelivered files to avoid overwriting a backup."""
    backup_path, copy_number = path + BACKUP_SUFFIX, 1
    while filesystem.get_file_info(backup_path).type != fs.FileType.NotFound:
        copy_number += 1
        backup_path = f"{path}.{copy_number}{BACKUP_SUFFIX}"
    return backup_path
