"""Word counts over line streams: per batch interval and per sliding window.

The same transforms serve streaming and batch DataFrames.  Batches and
windows are event-time intervals of a timestamp column, aligned to the epoch
and half-open; a 5-second batch is a tumbling window, and a 30-second window
every 10 seconds puts each row in three windows.  A watermark bounds the
state: rows later than the delay behind the largest time seen may be dropped,
and a window is final (emitted in append mode) once the watermark passes its
end.  Aggregation is partial inside each task before the shuffle, so a hot
word costs one state update per task and batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countwise.functions.text import tokens

BATCH_EVERY = "5 seconds"
WINDOW_SIZE = "30 seconds"
WINDOW_SLIDE = "10 seconds"
# Arrival times are stored up to a few seconds out of order.
ARRIVAL_DELAY = "30 seconds"
# Sender clocks: rows more than ten minutes behind may be dropped.
SENDER_DELAY = "10 minutes"


def _timed(df: DataFrame, time_col: str, delay: str | None) -> DataFrame:
    """Rows with a time, as a zoned timestamp (watermarks refuse TIMESTAMP_NTZ)."""
    if isinstance(df.schema[time_col].dataType, T.TimestampNTZType):
        df = df.withColumn(time_col, F.col(time_col).cast("timestamp"))
    timed = df.filter(F.col(time_col).isNotNull())
    if delay:
        timed = timed.withWatermark(time_col, delay)
    return timed


def _words(df: DataFrame, time_col: str, delay: str | None) -> DataFrame:
    timed = _timed(df, time_col, delay)
    return timed.select(time_col, F.explode(tokens("line")).alias("word"))


def batch_word_counts(
    df: DataFrame, time_col: str = "received_at", every: str = BATCH_EVERY, delay: str | None = ARRIVAL_DELAY
) -> DataFrame:
    """``batch_start, batch_end, word, count`` within each interval; counts reset every batch."""
    words = _words(df, time_col, delay)
    counts = words.groupBy(F.window(time_col, every).alias("w"), "word").agg(F.count(F.lit(1)).alias("count"))
    return counts.select(
        F.col("w.start").alias("batch_start"), F.col("w.end").alias("batch_end"), "word", "count"
    )


def window_word_counts(
    df: DataFrame,
    time_col: str = "received_at",
    size: str = WINDOW_SIZE,
    slide: str = WINDOW_SLIDE,
    delay: str | None = ARRIVAL_DELAY,
) -> DataFrame:
    """``window_start, window_end, word, count`` over sliding windows."""
    words = _words(df, time_col, delay)
    counts = words.groupBy(F.window(time_col, size, slide).alias("w"), "word").agg(
        F.count(F.lit(1)).alias("count")
    )
    return counts.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "count"
    )


def source_batch_counts(
    df: DataFrame, time_col: str = "received_at", every: str = BATCH_EVERY, delay: str | None = ARRIVAL_DELAY
) -> DataFrame:
    """``source, batch_start, lines``: rows per sender and batch interval."""
    timed = _timed(df, time_col, delay)
    counts = timed.groupBy("source", F.window(time_col, every).alias("w")).agg(F.count(F.lit(1)).alias("lines"))
    return counts.select("source", F.col("w.start").alias("batch_start"), "lines")


def window_changes(counts: DataFrame, slide: str = WINDOW_SLIDE) -> DataFrame:
    """Every window's word counts beside those of the window before, which started one ``slide`` earlier.

    ``counts`` comes from :func:`window_word_counts`.  Each count stands for itself
    and, one window later, as the count before, so a word that vanishes gets a last row with count 0.
    """
    later = F.expr(f"INTERVAL {slide}")
    both = F.explode(F.array(
        F.struct(F.lit(0).cast("bigint").alias("ago"), F.col("count"), F.lit(0).cast("bigint").alias("previous_count")),
        F.struct(F.lit(1).cast("bigint").alias("ago"), F.lit(0).cast("bigint").alias("count"), F.col("count").alias("previous_count")),
    )).alias("at")
    moved = lambda name: F.when(F.col("at.ago") == 1, F.col(name) + later).otherwise(F.col(name)).alias(name)
    rows = counts.select("window_start", "window_end", "word", both).select(moved("window_start"), moved("window_end"), "word", "at.count", "at.previous_count")
    summed = rows.groupBy("window_start", "window_end", "word").agg(F.sum("count").alias("count"), F.sum("previous_count").alias("previous_count"))
    return summed.withColumn("change", F.col("count") - F.col("previous_count"))
