"""How far sender clocks lag arrival: the evidence for choosing a watermark delay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sender_delay_stats(
    df: DataFrame, sent_col: str = "sent_at", received_col: str = "received_at", limit_seconds: float = 600.0
) -> DataFrame:
    """Per ``source``: ``rows, timed, mean_delay, max_delay, over_limit, ahead``.

    The delay of a row is ``received - sent`` in seconds (rows without a
    sender time are counted in ``rows`` only).  ``over_limit`` counts rows
    whose delay exceeds ``limit_seconds``; ``ahead`` counts rows stamped after
    they arrived (clock skew).  One partial-then-final aggregate per source.
    """
    delay = (F.unix_micros(F.col(received_col)) - F.unix_micros(F.col(sent_col))) / F.lit(1e6)
    staged = df.select("source", delay.alias("__delay"))
    return staged.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("__delay").alias("timed"),
        F.avg("__delay").alias("mean_delay"),
        F.max("__delay").alias("max_delay"),
        F.count(F.when(F.col("__delay") > F.lit(float(limit_seconds)), F.lit(1))).alias("over_limit"),
        F.count(F.when(F.col("__delay") < F.lit(0.0), F.lit(1))).alias("ahead"),
    )


def storage_delay(rows: DataFrame, time_col: str) -> int:
    """Seconds by which times in ``rows``, read from files, lag those in files that a stream reads earlier.

    A file stream takes files by modification time, which need not follow the
    times in them.  With a watermark delay of this length no row comes too late.
    Files of the same modification time may be read in any order.
    """
    files = rows.select(F.unix_micros(time_col).alias("at"), "_metadata.file_path", "_metadata.file_modification_time")
    files = files.groupBy("file_path", "file_modification_time").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    moments = files.groupBy("file_modification_time").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.count("*").alias("files")
    )
    earlier = Window.orderBy("file_modification_time").rowsBetween(Window.unboundedPreceding, -1)
    seen = F.greatest(F.max("last").over(earlier), F.when(F.col("files") > 1, F.col("last")))
    lag = moments.select((seen - F.col("first")).alias("lag")).agg(F.max("lag")).first()[0]
    return max(0, -(-(lag or 0) // 1_000_000))
