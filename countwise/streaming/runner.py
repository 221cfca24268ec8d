"""Running streaming aggregations with checkpoints and exactly-once sinks.

``start_append`` is the long-running form: finished windows are appended to
a Parquet sink, each once, and the checkpoint lets a restart continue without
losing or repeating a batch.

Two functions run a stream over the input available now and return its final
output: ``total_over_batches`` for counts that can be added up, and
``drain_windows`` for windows, including those that append mode would hold back
until later data moves the watermark.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from countwise.operators.counting import word_count

BATCH_COLUMN = "_batch"


def batch_sink(path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each micro-batch to ``path/_batch=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")

    return write


def start_append(
    stream: DataFrame,
    sink: str,
    checkpoint: str,
    every: str | None = "5 seconds",
    available_now: bool = False,
) -> StreamingQuery:
    """Append final rows to a Parquet sink, checkpointed; a processing-time trigger by default."""
    writer = stream.writeStream.outputMode("append").format("parquet").option("path", sink).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif every:
        writer = writer.trigger(processingTime=every)
    return writer.start()


def start_batches(
    stream: DataFrame,
    sink: str,
    checkpoint: str,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    output_mode: str = "update",
    every: str | None = "5 seconds",
    available_now: bool = False,
) -> StreamingQuery:
    """Write every micro-batch (optionally transformed) to its own folder, checkpointed."""
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(batch_sink(sink, transform))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif every:
        writer = writer.trigger(processingTime=every)
    return writer.start()


def total_over_batches(stream: DataFrame, count: Callable[[DataFrame], DataFrame], folder: str) -> DataFrame:
    """Run a stream over the available input and add up what ``count`` finds in each micro-batch.

    The last column of ``count``'s result is summed over rows that agree in all
    others.  No state is kept between micro-batches and no row comes too
    late, however far out of order it arrives.  After a stop, a call with the same
    ``folder`` goes on from the saved progress; a micro-batch written before
    its progress was saved is written over.
    """
    spark = stream.sparkSession
    nothing = count(spark.createDataFrame([], stream.schema))
    sink = f"{folder}/sink"
    nothing.write.mode("overwrite").parquet(f"{sink}/{BATCH_COLUMN}=-1")
    start_batches(stream, sink, f"{folder}/checkpoint", count, "append", available_now=True).awaitTermination()
    *keys, value = nothing.columns
    return spark.read.schema(nothing.schema).parquet(sink).groupBy(*keys).agg(F.sum(value).alias(value))


def drain_windows(
    stream: DataFrame, rows: DataFrame, count: Callable[[DataFrame], DataFrame], time_col: str, size: str, folder: str
) -> DataFrame:
    """Run a windowed count over the available input; return the final rows of all windows.

    The stream appends each window once it can no longer change.  Windows still
    open when the input ends are counted from ``rows``, the same input as a
    table, of which only rows from the last ``size`` of closed windows on matter.
    """
    windows = count(stream)
    start_append(windows, f"{folder}/sink", f"{folder}/checkpoint", available_now=True).awaitTermination()
    closed = stream.sparkSession.read.schema(windows.schema).parquet(f"{folder}/sink")
    until = closed.agg(F.max(F.unix_micros("window_end"))).first()[0]
    if until is None:
        return count(rows)
    end = F.timestamp_micros(F.lit(until))
    still_open = count(rows.where(F.col(time_col) >= end - F.expr(f"INTERVAL {size}"))).where(F.col("window_end") > end)
    return closed.union(still_open)


def preview(batch: DataFrame, batch_id: int, n: int = 10) -> None:
    """Console preview of a batch: its time, id and first ``n`` rows (``foreachBatch`` form)."""
    stamp = dt.datetime.now(dt.timezone.utc).isoformat(timespec="milliseconds")
    print("-" * 48)
    print(f"Time: {stamp}  batch {batch_id}")
    print("-" * 48)
    for row in batch.take(n):
        print("(" + ",".join(str(v) for v in row) + ")")


def start_console_preview(stream: DataFrame, n: int = 10, every: str = "5 seconds", output_mode: str = "append") -> StreamingQuery:
    """Print up to ``n`` rows of every micro-batch to the console."""
    return (
        stream.writeStream.outputMode(output_mode)
        .format("console")
        .option("numRows", int(n))
        .option("truncate", False)
        .trigger(processingTime=every)
        .start()
    )


def start_micro_batch_word_counts(
    stream: DataFrame,
    sink: str,
    checkpoint: str,
    every: str | None = "5 seconds",
    preview_rows: int | None = 10,
    available_now: bool = False,
) -> StreamingQuery:
    """Word counts within each micro-batch (reset every batch), written per batch id.

    Every ``every`` a micro-batch is cut from whatever arrived; its counts are
    previewed on the console (time, batch id, first ``preview_rows`` pairs)
    and written to ``sink/_batch=<id>``, overwriting a replayed batch, so the
    checkpointed query neither loses nor repeats a batch.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        counts = word_count(batch)
        if preview_rows:
            preview(counts, batch_id, preview_rows)
        counts.write.mode("overwrite").parquet(f"{sink}/{BATCH_COLUMN}={batch_id}")

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif every:
        writer = writer.trigger(processingTime=every)
    return writer.start()
