"""File stream sources and shared helpers for the streaming jobs.

No job sets a watermark, because watermarks drop late rows. State is persisted in stored tables.
Each micro-batch reads only the affected hours and writes only the rows it changes. Spark replays
the last micro-batch after a restart, so every handler is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.sources import storage
from tickloom.sources.stored import HourTable, StoredTable
from tickloom.sources.tables import SCHEMAS, column_names, get_table_path

Transform = Callable[[DataFrame], DataFrame]


def read_feed_stream(
    spark: SparkSession, folder: str, feed: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a feed as a file stream with its declared schema."""
    path = get_table_path(folder, feed)
    if storage.is_file(spark, path):
        path = f"{path[:-1]}[{path[-1]}]"  # File streams require a directory or glob pattern.
    reader = spark.readStream.schema(SCHEMAS[feed])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path).selectExpr(*column_names(SCHEMAS[feed]))


def start_stream(
    df: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    table_path: str,
    every: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query, checkpointing under the target table's directory.

    ``every`` is the trigger interval, such as '5 minutes'. Without it, the query processes all
    available data and stops.
    """

    def handle_batch_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with storage.freeing_intermediates(df.sparkSession):
            handle_batch(batch, batch_id)

    writer = df.writeStream.outputMode(mode).foreachBatch(handle_batch_with_cleanup)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.start(checkpointLocation=f"{table_path}/_checkpoint")


def upsert_micro_batch(
    table: StoredTable, df: DataFrame, batch_id: int, merge_fn: Transform | None = None
) -> None:
    """Upsert a micro-batch exactly once into a table owned by the stream."""
    if (
        batch_id == 0
    ):  # The initial load has nothing to merge with, and overwriting is idempotent.
        table.replace_partitions(df)
    else:
        table.upsert(
            storage.materialize(df) if merge_fn else df, merge_fn, f"batch {batch_id}"
        )


def make_recompute_handler(
    log: HourTable, results: StoredTable, transform: Transform, lookback_hours: int
) -> Callable[[DataFrame, int], None]:
    """Build a handler that logs each micro-batch and incrementally updates ``results``.

    ``results`` stays equal to ``transform`` applied to the whole log. A row can affect only its own
    series (the first column of the result key), in its own hour and the next ``lookback_hours``
    hours. Only those (series, hour) pairs are recomputed.
    """
    series_col = results.key[0]

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        upsert_micro_batch(log, batch, batch_id)
        if batch_id == 0:
            upsert_micro_batch(results, transform(log.read()), batch_id)
            return
        batch_keys = storage.materialize(
            batch.selectExpr(series_col, f"{log.hour_sql} AS own").distinct()
        )

        def filter_affected(df: DataFrame, hours_before: int) -> DataFrame:
            hours_sql = f"explode(sequence(own - {hours_before}, own + {lookback_hours})) AS _hour"
            affected_keys = batch_keys.selectExpr(series_col, hours_sql).distinct()
            with_hour = df.selectExpr("*", f"{log.hour_sql} AS _hour")
            return with_hour.join(
                affected_keys, affected_keys.columns, "left_semi"
            ).drop("_hour")

        history = storage.materialize(
            filter_affected(log.read_near(batch, lookback_hours), lookback_hours)
        )
        upsert_micro_batch(results, filter_affected(transform(history), 0), batch_id)

    return handle_batch
