"""Words that suddenly surge on a line stream.

The stream counts words in 10-second intervals.  Once an interval can no longer
change, its counts leave the stream's state and join those of the last hour,
which every micro-batch reads from the one before and hands on to the next.
So state is bounded by an hour of counts, and each window is judged once, when its last
interval closes.  After a stop, a repeated micro-batch reads and writes the same again.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from countwise.functions.probability import poisson_log_pmf, poisson_log_tail
from countwise.streaming import word_counts as wc
from countwise.streaming.runner import BATCH_COLUMN

INTERVAL = 10
WINDOW = 30
HISTORY = 3600
SPAN = 2 * HISTORY
_COUNTS = "batch_start timestamp, batch_end timestamp, word string, count bigint"


def interval_counts(df: DataFrame, time_col: str = "received_at", delay: str | None = wc.ARRIVAL_DELAY) -> DataFrame:
    """Word counts within every 10-second interval."""
    return wc.batch_word_counts(df, time_col, f"{INTERVAL} seconds", delay)


def _windows(counts: DataFrame, *keys: str) -> DataFrame:
    """``at, count, before`` of each key and 30-second window that has it: the sums of its intervals and of the hour before.

    ``counts`` has ``start`` and ``count`` per key and interval.  Rows go to their own span of two hours
    and, in its last hour, to the next one too, so the rows of a key never meet in one task for more than three hours.
    """
    span = lambda seconds: F.floor(seconds / SPAN)
    start, last = F.col("start"), WINDOW - INTERVAL
    spread = counts.withColumn("span", F.explode(F.array_distinct(F.array(span(start - last), span(start + HISTORY)))))
    near = Window.partitionBy(*keys, "span").orderBy("start")
    # as differences of running sums, since a moving frame would be added up anew for every row
    until = lambda end: F.coalesce(F.sum("count").over(near.rangeBetween(Window.unboundedPreceding, end)), F.lit(0))
    total = lambda first, end: until(end) - until(first - 1)
    # the three windows that hold an interval
    windows = F.array(*(
        F.struct((start - step).alias("at"), total(-step, last - step).alias("count"), total(-step - HISTORY, -step - 1).alias("before"))
        for step in range(0, WINDOW, INTERVAL)
    ))
    summed = spread.select(*keys, "span", F.lag("start").over(near).alias("previous"), windows.alias("windows"))
    found = summed.select(*keys, "span", "previous", F.inline("windows"))
    # windows that start by the previous interval come with that one
    new = F.col("previous").isNull() | (F.col("at") > F.col("previous"))
    return found.where(new & (span(F.col("at")) == F.col("span"))).select(*keys, "at", "count", "before")


def find_bursts(counts: DataFrame, least: float = 3.0) -> DataFrame:
    """The words of each 30-second window that come far more often than in the hour before.

    ``counts`` comes from :func:`interval_counts`.  A word is expected as often as its share
    of the hour's words suggests, with one more word counted in both.  ``surprise`` is
    -log10 of the chance that a Poisson variable with that mean is as high as ``count``; rows
    above ``least`` are returned: ``window_start, window_end, word, count, expected, surprise``.
    """
    intervals = counts.select("word", F.unix_seconds("batch_start").alias("start"), "count")
    words = _windows(intervals, "word")
    # one row per interval
    totals = _windows(intervals.groupBy("start").agg(F.sum("count").alias("count")))
    totals = totals.select("at", F.col("count").alias("all"), F.col("before").alias("all_before"))
    judged = words.join(totals, "at").withColumn("expected", F.col("all") * (F.col("before") + 1) / (F.col("all_before") + 1))
    surprise = -poisson_log_tail("count", "expected") / math.log(10)
    # Below the mean nothing is surprising.  A tail is at least as likely as its first term, which
    # settles most other rows without adding up theirs.
    likely = -poisson_log_pmf("count", "expected") / math.log(10) <= least
    found = judged.where(F.col("count") > F.col("expected")).where(~likely).withColumn("surprise", surprise).where(F.col("surprise") > least)
    time = lambda seconds: F.timestamp_seconds(F.col("at") + seconds)
    return found.select(time(0).alias("window_start"), time(WINDOW).alias("window_end"), "word", "count", "expected", "surprise")


def _since(counts: DataFrame, end: int) -> DataFrame:
    """The counts that windows ending after ``end`` need."""
    return counts.where(F.unix_seconds("batch_start") >= end - WINDOW - HISTORY)


def _end(counts: DataFrame) -> int | None:
    """The end of the last interval, in seconds."""
    return counts.agg(F.max(F.unix_seconds("batch_end"))).first()[0]


def start_bursts(
    stream: DataFrame, folder: str, time_col: str = "received_at", delay: str = wc.ARRIVAL_DELAY, least: float = 3.0,
    every: str = "10 seconds", available_now: bool = False,
) -> StreamingQuery:
    """Write each surge to ``folder/bursts`` once its window can no longer change."""
    spark = stream.sparkSession
    history = [f"{folder}/history-{n}" for n in (0, 1)]
    for path in history:
        spark.createDataFrame([], _COUNTS).write.mode("ignore").parquet(path)

    def write(closed: DataFrame, batch_id: int) -> None:
        read = lambda n: closed.sparkSession.read.schema(_COUNTS).parquet(history[n % 2])
        earlier = read(batch_id - 1)
        done = _end(earlier)
        counts = earlier.union(closed)
        # kept for all windows that this or a later micro-batch may judge
        (counts if done is None else _since(counts, done)).write.mode("overwrite").parquet(history[batch_id % 2])
        counts = read(batch_id)
        end = F.unix_seconds("window_end")
        until = _end(counts)
        ready = end <= F.lit(until) if done is None else (end > done) & (end <= F.lit(until))
        find_bursts(counts, least).where(ready).write.mode("overwrite").parquet(f"{folder}/bursts/{BATCH_COLUMN}={batch_id}")

    writer = interval_counts(stream, time_col, delay).writeStream.outputMode("append").foreachBatch(write)
    trigger = {"availableNow": True} if available_now else {"processingTime": every}
    return writer.option("checkpointLocation", f"{folder}/checkpoint").trigger(**trigger).start()


def drain_bursts(
    stream: DataFrame, rows: DataFrame, folder: str, time_col: str = "received_at", delay: str = wc.ARRIVAL_DELAY, least: float = 3.0
) -> DataFrame:
    """Run the stream over the available input; return the surges of all windows.

    Windows still open when the input ends are judged from ``rows``, the same input as a table.
    """
    start_bursts(stream, folder, time_col, delay, least, available_now=True).awaitTermination()
    # closed counts never change, so those in both histories are equal
    closed = stream.sparkSession.read.schema(_COUNTS).parquet(f"{folder}/history-0", f"{folder}/history-1").distinct()
    until = _end(closed)
    if until is None:
        return find_bursts(interval_counts(rows, time_col, None), least)
    still_open = interval_counts(rows.where(F.col(time_col) >= F.timestamp_seconds(F.lit(until))), time_col, None)
    schema = "window_start timestamp, window_end timestamp, word string, count bigint, expected double, surprise double"
    found = stream.sparkSession.read.schema(schema).parquet(f"{folder}/bursts").drop(BATCH_COLUMN)
    last = find_bursts(_since(closed, until).union(still_open), least).where(F.unix_seconds("window_end") > until)
    return found.union(last)
