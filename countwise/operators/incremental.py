"""Totals kept up to date load by load.

Every load, such as the files that arrived together or a stream's micro-batch,
is added up on its own and written as one partition of a Parquet table.  Writing
replaces that partition alone, so a repeated load changes nothing, and the
partitions themselves say which loads are in.  Reading adds them all up; sums,
minima and maxima do not depend on the order in which loads came.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.operators.records import parse_count_records

LOAD = "load"
REJECTS = "file_name string, line_no bigint, line string, loaded_at timestamp"


class PartialTotals:
    """A table of partial results with one partition per load."""

    def __init__(self, spark: SparkSession, path: str, columns: str):
        self.spark, self.path, self.schema = spark, path, f"{columns}, {LOAD} string"
        # creates the folder unless it is there
        spark.createDataFrame([], self.schema).write.mode("ignore").partitionBy(LOAD).parquet(path)

    def read(self) -> DataFrame:
        """The partial results of all loads, with the column ``load``."""
        return self.spark.read.schema(self.schema).parquet(self.path)

    def loads(self) -> DataFrame:
        """``load`` of every load that is in."""
        return self.read().select(LOAD).distinct()

    def new(self, rows: DataFrame) -> DataFrame:
        """The rows whose load is not in yet."""
        return rows.join(self.loads(), LOAD, "left_anti")

    def put(self, results: DataFrame) -> None:
        """Write the results of one or more loads; a load that is in already is replaced.

        Spark moves each partition into place once all its files are complete, so
        a load that was cut off is not in.
        """
        # few files per load, and many tasks for a large one
        spread = results.hint("rebalance", LOAD)
        spread.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(LOAD).parquet(self.path)


def load_of(loaded_at: Column) -> Column:
    """The name of the load with this time: microseconds since the epoch."""
    return F.coalesce(F.unix_micros(loaded_at).cast("string"), F.lit("unknown"))


class CountTotalsTable:
    """Totals per composite key of count records, and the lines that are none."""

    def __init__(self, spark: SparkSession, path: str):
        self.parts = PartialTotals(
            spark, path,
            f"key array<string>, count bigint, first_loaded_at timestamp, last_loaded_at timestamp, reject struct<{REJECTS}>, copies bigint",
        )

    def current(self) -> DataFrame:
        """The totals of all loads applied (empty before the first)."""
        return self.parts.read().where("key IS NOT NULL").groupBy("key").agg(
            F.sum("count").alias("count"), F.min("first_loaded_at").alias("first_loaded_at"), F.max("last_loaded_at").alias("last_loaded_at")
        )

    def rejects(self) -> DataFrame:
        """Every line of the loads applied that was not a valid record."""
        rejected = self.parts.read().where("reject IS NOT NULL")
        return rejected.select("reject", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies"))).select("reject.*")

    def _apply(self, lines: DataFrame, line_col: str) -> None:
        """Add lines with a ``load`` in one pass: valid records by key, all others as they are."""
        records = parse_count_records(lines, line_col)
        fields = [field.split() for field in REJECTS.split(", ")]
        reject = F.struct(*((F.col(n) if n in records.columns else F.lit(None)).cast(kind).alias(n) for n, kind in fields))
        loaded_at = F.when(F.col("valid"), F.col("loaded_at"))
        parts = records.groupBy(LOAD, F.when(F.col("valid"), F.col("key")).alias("key"), F.when(~F.col("valid"), reject).alias("reject")).agg(
            F.sum(F.when(F.col("valid"), F.col("count").cast("bigint"))).alias("count"), F.min(loaded_at).alias("first_loaded_at"),
            F.max(loaded_at).alias("last_loaded_at"), F.count("*").alias("copies"),
        )
        self.parts.put(parts.select("key", "count", "first_loaded_at", "last_loaded_at", "reject", "copies", LOAD))

    def apply_batch(self, lines: DataFrame, batch: int, source: str = "", line_col: str = "line") -> None:
        """Apply all of ``lines``, which have a ``loaded_at``, as micro-batch ``batch`` of a stream.

        A replayed micro-batch replaces itself.  Ids restart with a stream's
        checkpoint, so ``source`` should name the checkpoint.
        """
        self._apply(lines.withColumn(LOAD, F.lit(f"{source}#{batch}")), line_col)

    def apply_loads(self, lines: DataFrame, line_col: str = "line", batch_col: str = "loaded_at") -> DataFrame:
        """Apply every load of ``lines`` not yet applied, whenever it arrives; return the totals.

        All lines with one load time are a load; lines without a time form one too.
        """
        lines = lines.withColumnRenamed(batch_col, "loaded_at")
        self._apply(self.parts.new(lines.withColumn(LOAD, load_of(F.col("loaded_at")))), line_col)
        return self.current()
