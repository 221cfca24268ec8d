"""Word totals that start from an archive and grow with a stream.

The counts of the archive and of every micro-batch are parts of one stored
table (:class:`~countwise.operators.incremental.PartialTotals`).  A replayed
micro-batch replaces its own part, so each line counts once also after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from countwise.operators.counting import word_count
from countwise.operators.incremental import LOAD, PartialTotals

ARCHIVE = "archive"


class WordTotalsTable:
    """Stored word counts of an archive and a stream."""

    def __init__(self, spark: SparkSession, path: str):
        self.parts = PartialTotals(spark, path, "word string, count bigint")

    def add_archive(self, lines: DataFrame) -> None:
        """Count the archive's lines, unless that was done before."""
        if self.parts.loads().where(F.col(LOAD) == ARCHIVE).isEmpty():
            self.parts.put(word_count(lines).withColumn(LOAD, F.lit(ARCHIVE)))

    def start(self, stream: DataFrame, checkpoint: str, every: str = "1 minute", available_now: bool = False) -> StreamingQuery:
        """Add a stream's lines as they arrive; ``available_now`` takes what is there and ends."""

        def add(batch: DataFrame, batch_id: int) -> None:
            self.parts.put(word_count(batch).withColumn(LOAD, F.lit(f"{checkpoint}#{batch_id}")))

        writer = stream.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
        return writer.trigger(**({"availableNow": True} if available_now else {"processingTime": every})).start()

    def current(self) -> DataFrame:
        """``word, archive_count, stream_count, count`` of every word so far."""
        count_of = lambda where: F.coalesce(F.sum(F.when(where, F.col("count"))), F.lit(0))
        archived = F.col(LOAD) == ARCHIVE
        return self.parts.read().groupBy("word").agg(
            count_of(archived).alias("archive_count"), count_of(~archived).alias("stream_count"), F.sum("count").alias("count")
        )
