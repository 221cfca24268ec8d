"""Distributed ordering helpers.

``with_global_rank`` numbers the rows of a DataFrame in a total order without
pulling them into one partition: a range shuffle spreads the order over many
partitions, each partition is sorted locally, and a per-partition offset (one
row per partition, so its size is bounded by the partition count) turns local
positions into global ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countwise.session import checkpoint_root

_PART = "__cw_part"
_ROW = "__cw_row"
_OFFSET = "__cw_offset"


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions is not None:
        return int(num_partitions)
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def with_global_rank(
    df: DataFrame,
    order: Sequence[Column],
    rank_col: str = "rank",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``rank_col`` = 1-based position of each row in ``order``.

    ``order`` must be a total order (ties broken down to a unique key) for the
    ranks to be reproducible.  The result stays range-partitioned and sorted by
    ``order`` within each partition.
    """
    n = _partitions(df, num_partitions)
    checkpoint_root(df.sparkSession)  # sets a folder in local sessions without one
    # Partition borders are sampled anew each time a plan runs, and both reads below
    # must see the same ones, so the sorted rows are written once.
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint()
    # monotonically_increasing_id = (partition index << 33) + position in the partition
    tagged = ranged.withColumn(_PART, F.spark_partition_id()).withColumn(
        _ROW, F.monotonically_increasing_id()
    )
    sizes = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("__cw_n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PART, F.coalesce(F.sum("__cw_n").over(before), F.lit(0)).alias(_OFFSET))
    # One row per partition: the broadcast is bounded by the partition count.
    joined = tagged.join(F.broadcast(offsets), _PART)
    local = F.col(_ROW) - F.shiftleft(F.col(_PART).cast("long"), 33)
    return joined.withColumn(rank_col, F.col(_OFFSET) + local + F.lit(1)).drop(_PART, _ROW, _OFFSET)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``rank_col``.

    The limit runs as a distributed top-k (each partition keeps its best
    ``k`` rows before the merge), so only ``k`` rows ever meet in one task.
    """
    if k < 0:
        raise ValueError("k must not be negative")
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def with_running_total(df: DataFrame, group: str, order: str, weight: str, total_col: str = "total") -> DataFrame:
    """Add the sum of ``weight`` over the rows of a group up to and including each row.

    Rows ascend by ``order``, which must be unique within a group.  Like the
    ranks above, the sums come from sorted ranges of rows and the totals of the
    ranges before them, so no task holds more than a range of a large group.
    """
    checkpoint_root(df.sparkSession)
    ranged = df.repartitionByRange(_partitions(df, None), group, order).checkpoint().withColumn(_PART, F.spark_partition_id())
    # one row per range and group
    sums = ranged.groupBy(group, _PART).agg(F.sum(weight).alias(_OFFSET))
    earlier = Window.partitionBy(group).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(group, _PART, F.coalesce(F.sum(_OFFSET).over(earlier), F.lit(0)).alias(_OFFSET))
    inside = Window.partitionBy(group, _PART).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = ranged.withColumn(_ROW, F.sum(weight).over(inside)).join(sums, [group, _PART])
    return summed.withColumn(total_col, F.col(_OFFSET) + F.col(_ROW)).drop(_PART, _ROW, _OFFSET)
