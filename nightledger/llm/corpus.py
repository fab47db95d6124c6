"""Shared helpers for reading corpus tables, matching words and materializing intermediate data."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    spark_partition_id,
    struct,
)

from nightledger.runtime import materialize

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# At corpus scale, shuffle files are too large to keep after a step's output has been written.
_STEP_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<table>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def valid_text(text: Column | str) -> Column:
    """Sanitize text for all operators: null becomes empty, and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return struct("*").alias("row")


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def lean_step(spark: SparkSession) -> Iterator[None]:
    """Configure the session for low memory and disk use on writes, and restore it on exit."""
    original_conf = {name: spark.conf.get(name) for name in _STEP_SPARK_CONF}
    for name, value in _STEP_SPARK_CONF.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` to shared scratch space, clean up its shuffle files and read it back."""
    with lean_step(df.sparkSession):
        return materialize(df, name)


def with_offsets(df: DataFrame, order_by: Sequence[str], weight: Column) -> DataFrame:
    """Add ``offset``, the exclusive running sum of ``weight`` over a unique sort key.

    Range partitions are summed in parallel, so each task only processes its own range.
    """
    partitioned = df.repartitionByRange(
        get_shuffle_partitions(df), *order_by
    ).withColumns({"range": spark_partition_id(), "weight": weight})
    window = (
        Window.partitionBy("range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_offsets = partitioned.withColumn(
        "offset", F.sum("weight").over(window) - col("weight")
    )
    return to_global_offsets(stored(local_offsets, "ranges"), "weight").drop("weight")


def to_global_offsets(df: DataFrame, weight_col: str) -> DataFrame:
    """Convert each row's ``offset`` within its ``range`` partition to a global offset.

    The broadcast table has one row per shuffle partition.
    """
    totals = df.groupBy("range").agg(F.sum(weight_col).alias("total"))
    preceding_total = F.sum("total").over(Window.orderBy("range")) - col("total")
    range_starts = stored(
        totals.select("range", preceding_total.alias("range_start")), "range-starts"
    )
    return (
        df.join(broadcast(range_starts), "range")
        .withColumn("offset", col("offset") + col("range_start"))
        .drop("range", "range_start")
    )
