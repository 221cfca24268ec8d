"""The most similar vectors by cosine, found exactly with blocked matrix products.

All vectors of one length are dealt to blocks by a hash of their id, and each block is
written once as one row.  Every task then reads some query blocks and some data blocks, multiplies
each pair of them, and passes on the best few neighbours of every query; these meet again per
query.  So vectors are shuffled once whatever their number, a length that holds most vectors is
spread over many tasks, and the memory for products depends on the block size alone.
The work grows with queries times vectors: for large tables, ask for fewer queries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countwise.operators.binning import finite
from countwise.session import run_folder

BLOCK_BYTES = 4 << 20
# a product of two blocks has at most the square of this many values
BLOCK_ROWS = 2048
# Blocks per file: enough to keep files large, few enough to spread small tables over tasks.
_FILE_BLOCKS = 8


def _unit(table: pa.Table, id_col: str, vector_col: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order and their vectors, scaled to norm 1."""
    table = table.take(pc.sort_indices(table.column(id_col)))
    v = table.column(vector_col).combine_chunks()
    rows = v.flatten().to_numpy(zero_copy_only=False).reshape(len(table), -1)
    # by the largest element first, as squares may be too large or small for a double
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return table.column(id_col).to_numpy(), rows / np.linalg.norm(rows, axis=1, keepdims=True)


def nearest(
    vectors: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "v", queries: DataFrame | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``vec_id, neighbour_id, similarity``: the ``k`` vectors of equal length most similar to each query.

    ``queries`` has the same two columns; without it, every vector is a query.  A vector is
    not its own neighbour, but equal vectors with other ids are.  Ids must be unique.  Vectors that are null,
    empty or all zero, or have null or infinite elements or NaN, take no part.
    """

    def usable(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
        whole = F.forall("v", lambda x: x.isNotNull() & finite(x)) & F.exists("v", lambda x: x != 0)
        return rows.where(F.col("id").isNotNull() & F.col("v").isNotNull() & whole).withColumn("size", F.size("v"))

    def packed(rows: DataFrame) -> DataFrame:
        """One row per block: its ids in ascending order and their vectors, one after the other."""
        most = F.greatest(F.least(F.lit(block_bytes) / (8 * F.col("size")), F.lit(BLOCK_ROWS)), F.lit(1))
        # one row per vector length
        blocks = rows.groupBy("size").agg(F.count("*").alias("rows")).select("size", F.ceil(F.col("rows") / most).alias("blocks"))
        block = F.pmod(F.xxhash64("id"), F.col("blocks")).alias("block")

        def pack(table: pa.Table) -> pa.Table:
            ids, units = _unit(table, "id", "v")
            return pa.table({"size": [units.shape[1]], "ids": [ids], "units": [units.ravel()]}, schema=schema)

        schema = pa.schema([("size", pa.int32()), ("ids", pa.list_(pa.int64())), ("units", pa.list_(pa.float64()))])
        dealt = rows.join(blocks, "size").select("size", block, "id", "v").groupBy("size", "block")
        folder = run_folder(rows.sparkSession, "vector-blocks")
        found = dealt.applyInArrow(pack, "size int, ids array<bigint>, units array<double>")
        found.write.option("maxRecordsPerFile", _FILE_BLOCKS).parquet(folder)
        return rows.sparkSession.read.schema(found.schema).parquet(folder)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best neighbours of each query block among the data blocks that follow each other."""

        def found() -> pa.RecordBatch:
            real = values > -np.inf
            columns = [np.repeat(ids, real.sum(axis=1)), neighbours[real], values[real]]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["vec_id", "neighbour_id", "similarity"])

        ids = None
        for batch in batches:
            for at in range(batch.num_rows):
                asked, queries, others, columns = (batch.column(n)[at].values.to_numpy() for n in range(4))
                if ids is None or not np.array_equal(ids, asked):
                    if ids is not None:
                        yield found()
                    # copied, so that the batch can be freed
                    ids, rows = asked.copy(), queries.reshape(len(asked), -1).copy()
                    values, neighbours = np.full((len(ids), k), -np.inf), np.zeros((len(ids), k), np.int64)
                similar = rows @ columns.reshape(len(others), -1).T
                _, own, same = np.intersect1d(ids, others, assume_unique=True, return_indices=True)
                similar[own, same] = -np.inf
                better = np.flatnonzero(similar.max(axis=1) > values.min(axis=1))
                similar, few = similar[better], min(k, len(others))
                top = np.argpartition(-similar, few - 1, axis=1)[:, :few]
                merged = np.hstack([values[better], np.take_along_axis(similar, top, 1)])
                both = np.hstack([neighbours[better], others[top]])
                top = np.argpartition(-merged, k - 1, axis=1)[:, :k]
                values[better], neighbours[better] = np.take_along_axis(merged, top, 1), np.take_along_axis(both, top, 1)
        if ids is not None:
            yield found()

    data = packed(usable(vectors))
    asked = data if queries is None else packed(usable(queries))
    others = data.select(*(F.col(name).alias(f"other_{name}") for name in data.columns))
    # a difference, since a join by equal lengths would send all vectors of one length to one task
    pairs = asked.crossJoin(others).where(F.col("size") - F.col("other_size") == 0).select("ids", "units", "other_ids", "other_units")
    found = pairs.mapInArrow(best, "vec_id bigint, neighbour_id bigint, similarity double")
    order = Window.partitionBy("vec_id").orderBy(F.col("similarity").desc(), "neighbour_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= F.lit(k)).drop("place")
