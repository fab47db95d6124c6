"""Write streams to a warehouse and replay stored tables as streams."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.streaming import StreamingQuery

from nightledger.functions.times import calendar_day
from nightledger.operators.rows import collect_distinct_dates
from nightledger.runtime import materialize, create_scratch_dir, scratch_scope
from nightledger.warehouse.store import Load, Snapshot, Warehouse

# Default number of deliveries that the built-in queries split a table into for replay.
REPLAY_DELIVERIES = 3


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that commits one warehouse load per micro-batch.

    Spark may reprocess the last batch after a restart, so ``absorb`` must be idempotent:
    ignoring rows it has already processed is what gives the job exactly-once semantics.
    ``prepare`` runs on each batch first, while its rows are still in source order.
    """

    name: str
    absorb: Callable[[Load, DataFrame], object]
    prepare: Callable[[DataFrame], DataFrame] = lambda batch: batch

    def start(
        self,
        stream: DataFrame,
        warehouse: Warehouse,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Process the available data and stop, or poll at ``trigger_interval``, e.g. "1 minute".

        The checkpoint is stored in the warehouse directory, so a restarted query resumes from it.
        """

        def commit_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(warehouse.spark):
                prepared_batch = materialize(
                    self.prepare(batch), f"batch-{batch_id}", warehouse.spark
                )
                load = warehouse.begin()
                self.absorb(load, prepared_batch)
                load.commit()

        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            stream.writeStream.foreachBatch(commit_batch)
            .option("checkpointLocation", str(warehouse.root / "streams" / self.name))
            .trigger(**trigger)
            .start()
        )

    def replay(
        self,
        df: DataFrame,
        date_column: Column | str,
        deliveries: int | None = None,
        warehouse: Warehouse | None = None,
    ) -> Snapshot:
        """Replay stored rows through the job in delivery date order and return the final snapshot.

        Dates are grouped into at most ``deliveries`` batches, or one batch per date if ``None``.
        The query stops after each delivery and resumes from its checkpoint for the next.
        """
        spark = df.sparkSession
        warehouse = warehouse or Warehouse(
            spark, create_scratch_dir(spark, "warehouse")
        )
        delivery_date = coalesce(date_column, lit(date.max))
        days = collect_distinct_dates(df, delivery_date)
        days_per_batch = math.ceil(len(days) / deliveries) if days and deliveries else 1
        with scratch_scope(spark):
            landing_dir = create_scratch_dir(spark, "landing")
            for start_index in range(0, len(days), days_per_batch):
                batch_days = days[start_index : start_index + days_per_batch]
                in_batch = delivery_date.between(
                    calendar_day(batch_days[0]), calendar_day(batch_days[-1])
                )
                df.filter(in_batch).write.mode("append").parquet(landing_dir)
                stream = spark.readStream.schema(df.schema).parquet(landing_dir)
                self.start(stream, warehouse).awaitTermination()
        return warehouse.committed()
