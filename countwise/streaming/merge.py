"""The merge job as a stream: count files landing in a folder are upserted
into a :class:`~countwise.operators.incremental.CountTotalsTable`.

Every micro-batch (the files that landed since the last one) is one load
batch, keyed by the checkpoint and its micro-batch id.  Lines get their file name and line
number from the input splits, exactly as in the batch reader, so malformed
lines are set aside with both.  The stream's checkpoint tracks which files
were taken; a replayed micro-batch replaces its own part of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from countwise.operators.incremental import CountTotalsTable
from countwise.sources.text import number_lines


def read_count_files(
    spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of ``path, __block, loaded_at, line`` from count files landing in ``folder``.

    ``loaded_at`` is the file's modification time; ``__block`` the start of
    the input split, used to number lines.
    """
    reader = spark.readStream.format("text")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(folder).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.col("_metadata.file_modification_time").alias("loaded_at"),
        F.col("value").alias("line"),
    )


def numbered_batch(batch: DataFrame) -> DataFrame:
    """``file_name, line_no, line, loaded_at`` for one micro-batch of lines.

    The micro-batch keeps the partitions of its scan, so positions taken here
    follow the line order within every input split.
    """
    positioned = batch.withColumn("__seq", F.monotonically_increasing_id())
    numbered = number_lines(positioned, ("path",))
    return numbered.select(F.col("path").alias("file_name"), "line_no", "line", "loaded_at")


def start_count_merge(
    spark: SparkSession,
    folder: str,
    table_path: str,
    checkpoint: str,
    every: str | None = "1 minute",
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Start the streaming merge; each micro-batch is upserted once, in order."""
    table = CountTotalsTable(spark, table_path)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.apply_batch(numbered_batch(batch), batch_id, source=checkpoint)

    writer = (
        read_count_files(spark, folder, file_glob, max_files_per_trigger)
        .writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif every:
        writer = writer.trigger(processingTime=every)
    return writer.start()
