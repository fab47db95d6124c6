"""What jobs need from the cluster: a session, shared scratch space and parallel actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import lru_cache, partial, wraps
from types import ModuleType
from typing import Any, TypeVar
from urllib.parse import unquote

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from nightledger.filesystem import SharedPath, TemporaryFolder

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}

# Ids and card numbers are random digits, which the default codec hardly shrinks.
COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

_SMALL_BYTES_PER_ROW = 8

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def session_builder(name: str = "nightledger") -> SparkSession.Builder:
    """A session builder with the settings that suit these jobs. No result depends on them."""
    return SparkSession.builder.appName(name).config(map=SESSION_SETTINGS)


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder under ``spark.checkpoint.dir``.

    It lasts as long as the enclosing :func:`scratch_scope`, or else as long as the application.
    """
    if scope := _scope.get():
        return f"{scope}/{purpose}-{uuid.uuid4().hex}"
    return str(TemporaryFolder(spark, _checkpoint_root(spark), purpose))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Free all scratch space taken within the block, such as one night's, when it ends."""
    folder = TemporaryFolder(spark, _checkpoint_root(spark), "scope")
    token = _scope.set(str(folder))
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def _checkpoint_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    configured = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if configured:
        return configured
    if context.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"


def materialize(
    rows: DataFrame,
    purpose: str,
    spark: SparkSession | None = None,
    *,
    compact: bool = False,
) -> DataFrame:
    """Write rows to shared scratch space and read them back, in another session if given.

    This cuts the lineage in a way that survives lost executors, lets each later reader
    prune columns on its own, and tells the optimizer how large the rows really are.
    ``compact`` spends a little more time on compression, for smaller files.
    """
    spark = spark or rows.sparkSession
    return _materialize_to_parquet(
        rows, create_scratch_dir(spark, purpose), spark, compact
    )


def frees_scratch(query: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a query with large intermediate tables store its result and drop the rest at once."""

    @wraps(query)
    def run(spark: SparkSession, *args: Any, **kwargs: Any) -> DataFrame:
        kept = create_scratch_dir(spark, query.__name__)
        with scratch_scope(spark):
            return _materialize_to_parquet(query(spark, *args, **kwargs), kept, spark)

    return run


def _materialize_to_parquet(
    rows: DataFrame, folder: str, spark: SparkSession, compact: bool = False
) -> DataFrame:
    rows.write.options(**(COMPRESSION_OPTIONS if compact else {})).parquet(
        f"{folder}/rows"
    )
    return spark.read.schema(rows.schema).parquet(f"{folder}/rows")


def reads_fewer_rows(rows: DataFrame, limit: int) -> bool:
    """Whether a frame is known, without a job, to come from fewer rows than a limit.

    The rows are counted from Parquet footers, since bytes say little about repeated values. Only
    the footers of small inputs are worth opening.
    """
    spark = rows.sparkSession
    size = int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    if size >= limit * _SMALL_BYTES_PER_ROW:
        return False
    files = rows.inputFiles()
    if not all(file.endswith(".parquet") for file in files):
        return False
    return sum(_count_parquet_rows(spark, file) for file in files) < limit


@lru_cache(maxsize=4096)
def _count_parquet_rows(spark: SparkSession, file: str) -> int:
    return SharedPath(spark, unquote(file)).parquet_rows()


def register_module_by_value(module: ModuleType) -> None:
    """Send a self-contained module along with its tasks, so executors needn't have it installed."""
    cloudpickle.register_pickle_by_value(module)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions at the same time and return their results in order."""
    if len(steps) < 2:
        return [step() for step in steps]
    with ThreadPoolExecutor(len(steps)) as pool:
        inheriting = map(inheritable_thread_target(spark), steps)
        running = [pool.submit(copy_context().run, step) for step in inheriting]
        return [future.result() for future in running]


def map_concurrently(
    spark: SparkSession, items: Iterable[Item], step: Callable[[Item], Result]
) -> list[Result]:
    """Run one step for each of a few items, such as the dimensions, at the same time."""
    return run_concurrently(spark, *(partial(step, item) for item in items))
