"""Line streams for Structured Streaming.

Two sources give the same columns (``received_at, source, line`` and, for
landed files, ``sent_at``):

* landed Parquet files in a folder, with a fixed schema -- the source for
  scale, replays and tests;
* a TCP socket, for trials against a local sender (``nc -lk 9999``).  The
  socket source keeps no offsets, so it cannot be replayed after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINE_STREAM_SCHEMA = T.StructType(
    [
        T.StructField("received_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
        T.StructField("line", T.StringType()),
        T.StructField("sent_at", T.TimestampType()),
    ]
)


def read_line_files(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    schema: T.StructType = LINE_STREAM_SCHEMA,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int = 10 << 30,
) -> DataFrame:
    """A streaming DataFrame over Parquet files landing in ``folder``, oldest first.

    A micro-batch takes ``max_files_per_trigger`` files, or without that limit
    as many as hold ``max_bytes_per_trigger``.
    """
    reader = spark.readStream.format("parquet").schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", int(max_bytes_per_trigger))
    return reader.load(folder)


def read_socket_lines(spark: SparkSession, host: str = "localhost", port: int = 9999) -> DataFrame:
    """A streaming DataFrame of lines from a TCP socket, stamped on arrival."""
    raw = (
        spark.readStream.format("socket")
        .option("host", host)
        .option("port", int(port))
        .option("includeTimestamp", True)
        .load()
    )
    return raw.select(
        F.col("timestamp").alias("received_at"),
        F.lit(f"{host}:{port}").alias("source"),
        F.col("value").alias("line"),
    )


def read_line_stream(spark: SparkSession, format: str = "parquet", **options) -> DataFrame:
    """A line stream from any streaming source.

    ``format='socket'`` takes ``host`` and ``port``; file formats take
    ``path`` plus reader options (``pathGlobFilter``, ``maxFilesPerTrigger``,
    ...) and use :data:`LINE_STREAM_SCHEMA` unless ``schema`` is given.
    """
    if format == "socket":
        return read_socket_lines(spark, options.get("host", "localhost"), int(options.get("port", 9999)))
    path = options.pop("path")
    schema = options.pop("schema", LINE_STREAM_SCHEMA)
    reader = spark.readStream.format(format).schema(schema)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(path)
