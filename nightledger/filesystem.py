"""Small-file and directory operations using the Hadoop FileSystem API."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession


class SharedPath:
    """A local, HDFS or object store path, resolved with Spark's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        raw_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._fs = raw_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(raw_path)
        self._text = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def entry_holding(self, path: str) -> str:
        """Return the first component of ``path`` relative to this directory.

        Accepts relative or absolute paths. Returns ``..`` for a path outside this directory.
        """
        base_path = self._path.toUri().getPath()
        return posixpath.relpath(posixpath.join(base_path, path), base_path).split("/")[
            0
        ]

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def parquet_rows(self) -> int:
        """Read the row count from this Parquet file's footer."""
        jvm = self.spark._jvm
        input_file = getattr(jvm, "org.apache.parquet.hadoop.util.HadoopInputFile")
        file_reader = getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        reader = file_reader.open(input_file.fromPath(self._path, self._fs.getConf()))
        try:
            return reader.getRecordCount()
        finally:
            reader.close()

    def write_text(self, text: str) -> None:
        """Write text to a new file, failing if it already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def move_to(self, target: SharedPath) -> None:
        """Rename this path, failing if the target already exists."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")


class TemporaryFolder(SharedPath):
    """A uniquely named temporary directory, deleted when Spark exits if not removed earlier.

    It is the only kind of path that the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)
