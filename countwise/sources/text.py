"""Plain text files as DataFrames of numbered lines, and text sinks.

``read_lines`` scans on the executors (any Hadoop-compatible scheme) and
numbers lines without sorting a file into one task: every input split keeps
its lines together in one partition, so a line's number is the number of lines
in the earlier splits of its file plus its position inside its own split.  The
per-split table is one row per split, small next to the data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

USAGE_READ = "need at least one input path (file://..., hdfs://..., s3a://..., or a local path)"


def with_split_positions(raw: DataFrame, value_col: str = "value") -> DataFrame:
    """``path, __block, __seq, line`` (plus other columns) for a text scan.

    Must be applied directly on the scan, before any shuffle, so that
    ``__seq`` follows the order of lines within each input split.
    """
    return raw.select(
        "*",
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__seq"),
    ).withColumnRenamed(value_col, "line")


def number_lines(positioned: DataFrame, keys: tuple[str, ...] = ("path",), rows: DataFrame | None = None) -> DataFrame:
    """Replace split positions by ``line_no``, the 1-based line number within ``keys``.

    With ``rows``, a selection of ``positioned``, only those are numbered and joined.
    """
    splits = positioned.groupBy(*keys, "__block").agg(
        F.min("__seq").alias("__first"), F.count(F.lit(1)).alias("__n")
    )
    earlier = Window.partitionBy(*keys).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("__before", F.coalesce(F.sum("__n").over(earlier), F.lit(0)))
    numbered = (positioned if rows is None else rows).join(splits, [*keys, "__block"])
    line_no = F.col("__before") + F.col("__seq") - F.col("__first") + F.lit(1)
    return numbered.withColumn("line_no", line_no).drop("__block", "__seq", "__first", "__n", "__before")


def read_text(spark: SparkSession, *paths: str) -> DataFrame:
    """``line`` for every line of every listed path, without numbers: one scan and no shuffle."""
    if not paths:
        raise ValueError(USAGE_READ)
    return reduce(DataFrame.union, [spark.read.text(path) for path in paths]).withColumnRenamed("value", "line")


def positioned_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """``input_no, path, line`` of every listed path with split positions for :func:`number_lines`."""
    if not paths:
        raise ValueError(USAGE_READ)
    parts = [
        with_split_positions(spark.read.text(path)).withColumn("input_no", F.lit(input_no))
        for input_no, path in enumerate(paths)
    ]
    return reduce(DataFrame.unionByName, parts)


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """``input_no, path, line_no, line`` for every line of every listed path.

    A path listed twice is read twice (its ``input_no`` differs).  Lines are
    split at LF, CR and CRLF.  Raises ``ValueError`` when no path is given.
    """
    return number_lines(positioned_lines(spark, *paths), ("input_no", "path")).select("input_no", "path", "line_no", "line")


def write_lines(df: DataFrame, column: str, path: str, mode: str = "errorifexists") -> None:
    """Write one string column as text lines, partition by partition."""
    df.select(F.col(column).alias("value")).write.mode(mode).text(path)
