"""Dense matrices stored in row form: ``matrix_id, row_id, vals array<double>``.

A table holds many matrices.  Exact repeated rows count once.  A matrix is
*valid* when its row ids are ``0 .. r-1``, each once, and all its rows have
non-null ``vals`` of one length ``c``; cell ``(i, j)`` is element ``j`` of row
``i``.

Validity is a two-level aggregate: per ``(matrix_id, row_id)`` and then per
``matrix_id``, both with partial aggregation, so a matrix holding a third of
all rows costs one shuffle row per task and row id.  The per-matrix summary
(one row per matrix) is joined back on ``matrix_id``; Spark broadcasts it when
its measured size is small and otherwise uses a shuffle join whose skewed
partitions adaptive execution splits.  Row-local operations are column
expressions; only the transpose and the tile means move cells.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countwise.functions import vectors as vec
from countwise.functions.random import keyed_uniform
from countwise.operators.binning import tile_means

KEYS = ["matrix_id", "row_id"]


def zero_matrix(spark, rows: int, cols: int, dtype: str = "int", matrix_id: int = 0) -> DataFrame:
    """A ``rows`` x ``cols`` matrix of zeros in row form."""
    zero = F.lit(0).cast(dtype)
    return spark.range(rows).select(
        F.lit(matrix_id).cast("long").alias("matrix_id"),
        F.col("id").alias("row_id"),
        F.array_repeat(zero, F.lit(cols)).alias("vals"),
    )


def from_columns(df: DataFrame, matrix_col: str, row_col: str, cols: list[str]) -> DataFrame:
    """Row form from a table with one numeric column per matrix column."""
    return df.select(
        F.col(matrix_col).cast("long").alias("matrix_id"),
        F.col(row_col).cast("long").alias("row_id"),
        F.array(*[F.col(c).cast("double") for c in cols]).alias("vals"),
    )


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Drop exact repeated rows."""
    return rows.select("matrix_id", "row_id", "vals").dropDuplicates()


def vals_hash() -> Column:
    """A 64-bit hash of ``vals`` that also tells null cells and their places apart.

    The hash function skips nulls, so a mask of them is hashed as well.
    """
    return F.xxhash64("vals", F.transform("vals", lambda x: x.isNull())).alias("vals_hash")


def light_rows(rows: DataFrame) -> DataFrame:
    """Distinct rows reduced to ``matrix_id, row_id, width, no_vals`` (+ ``vals_hash``).

    Copies are recognised by the 64-bit hash of ``vals`` instead of the
    arrays themselves, so removing them shuffles a few dozen bytes per row
    rather than the cells (two different rows of one row id would have to
    collide in 64 bits to be taken for copies).
    """
    light = rows.select(
        "matrix_id",
        "row_id",
        F.when(F.col("vals").isNotNull(), F.size("vals")).alias("width"),
        F.col("vals").isNull().alias("no_vals"),
        vals_hash(),
    )
    return light.dropDuplicates()


def _widths(rows: DataFrame) -> DataFrame:
    """The light columns of rows that are already distinct."""
    return rows.withColumn("width", F.when(F.col("vals").isNotNull(), F.size("vals"))).withColumn(
        "no_vals", F.col("vals").isNull()
    )


def summary(rows: DataFrame, flag: str | None = None) -> DataFrame:
    """Per matrix: ``rows, min_cols, max_cols, valid`` (+ ``flagged`` rows if ``flag``).

    ``rows`` are distinct rows with ``width`` and ``no_vals`` columns (see
    :func:`light_rows`).  ``rows`` in the result is the number of distinct row
    ids; ``min_cols`` / ``max_cols`` are the shortest and longest non-null
    ``vals``.  ``flag`` names a boolean column; ``flagged`` counts the
    distinct rows where it is true.
    """
    row_aggs = [
        F.count(F.lit(1)).alias("copies"),
        F.min("width").alias("min_c"),
        F.max("width").alias("max_c"),
        F.count(F.when(F.col("no_vals"), F.lit(1))).alias("null_vals"),
    ]
    if flag:
        row_aggs.append(F.count(F.when(F.col(flag), F.lit(1))).alias("flag_n"))
    per_row = rows.groupBy(*KEYS).agg(*row_aggs)
    matrix_aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.sum("copies").alias("n"),
        F.min("row_id").alias("lo"),
        F.max("row_id").alias("hi"),
        F.min("min_c").cast("int").alias("min_cols"),
        F.max("max_c").cast("int").alias("max_cols"),
        F.sum("null_vals").alias("null_vals"),
    ]
    if flag:
        matrix_aggs.append(F.sum("flag_n").alias("flagged"))
    per_matrix = per_row.groupBy("matrix_id").agg(*matrix_aggs)
    valid = (
        (F.col("n") == F.col("rows"))
        & (F.col("lo") == F.lit(0))
        & (F.col("hi") == F.col("rows") - F.lit(1))
        & (F.col("null_vals") == F.lit(0))
        & (F.col("min_cols") == F.col("max_cols"))
    )
    cols = ["matrix_id", "rows", "min_cols", "max_cols", F.coalesce(valid, F.lit(False)).alias("valid")]
    if flag:
        cols.append("flagged")
    return per_matrix.select(*cols)


def shape(rows: DataFrame) -> DataFrame:
    """``matrix_id, rows, min_cols, max_cols, valid`` for every stored matrix."""
    return summary(light_rows(rows))


def valid_rows(rows: DataFrame, condition: Column | None = None, flag: str | None = None) -> DataFrame:
    """Distinct rows of valid matrices, with ``r`` (rows) and ``c`` (columns).

    ``condition`` filters matrices on ``r`` and ``c``; ``flag`` requires the
    boolean column to be true on every row of the matrix.
    """
    distinct = rows if flag else distinct_rows(rows)
    info = summary(_widths(distinct), flag).filter(F.col("valid"))
    if flag:
        info = info.filter(F.col("flagged") == F.col("rows"))
    info = info.select("matrix_id", F.col("rows").alias("r"), F.col("max_cols").alias("c"))
    if condition is not None:
        info = info.filter(condition)
    return distinct.join(info, "matrix_id")


def zeros(rows: DataFrame) -> DataFrame:
    """An integer zero matrix of the same shape for every valid matrix (no cells shuffled)."""
    light = light_rows(rows)
    info = summary(light).filter(F.col("valid")).select("matrix_id", F.col("max_cols").alias("c"))
    return light.join(info, "matrix_id").select(*KEYS, F.array_repeat(F.lit(0), F.col("c")).alias("vals"))


def column(rows: DataFrame, j: int) -> DataFrame:
    """``matrix_id, row_id, value``: column ``j`` of every valid matrix wide enough.

    Only element ``j`` travels with the light row identity, never the arrays.
    """
    picked = rows.select(
        "matrix_id",
        "row_id",
        F.when(F.col("vals").isNotNull(), F.size("vals")).alias("width"),
        F.col("vals").isNull().alias("no_vals"),
        vals_hash(),
        F.get("vals", F.lit(j)).alias("value"),
    ).dropDuplicates(["matrix_id", "row_id", "vals_hash", "width", "no_vals"])
    info = summary(picked).filter(F.col("valid") & (F.col("max_cols") > F.lit(j)))
    return picked.join(info.select("matrix_id"), "matrix_id").select(*KEYS, "value")


def cells(rows: DataFrame) -> DataFrame:
    """Cell form ``matrix_id, i, j, value`` of row-form rows."""
    return rows.select(
        "matrix_id", F.col("row_id").alias("i"), F.posexplode("vals").alias("j", "value")
    )


def transpose(rows: DataFrame) -> DataFrame:
    """Every valid matrix transposed, in row form (``c`` rows of ``r`` cells).

    Cells are exploded where rows are read and shuffled once, by (matrix,
    column): copies are dropped and each column gathered inside those
    partitions without another exchange.  Validity comes from the light
    summary and is joined onto the transposed rows, the smaller side.
    """
    light = light_rows(rows)
    info = summary(light).filter(F.col("valid")).select("matrix_id")
    flat = rows.select(
        "matrix_id",
        F.col("row_id").alias("i"),
        vals_hash(),
        F.posexplode("vals").alias("j", "value"),
    )
    placed = flat.withColumn("j", F.col("j").cast("long")).repartition("matrix_id", "j")
    distinct = placed.dropDuplicates(["matrix_id", "j", "i", "vals_hash"])
    gathered = distinct.groupBy("matrix_id", F.col("j").alias("row_id")).agg(
        F.sort_array(F.collect_list(F.struct("i", "value"))).alias("__cells")
    )
    return gathered.join(info, "matrix_id").select(
        *KEYS, F.transform("__cells", lambda e: e["value"]).alias("vals")
    )


def set_row(rows: DataFrame, i: int, values: list[float]) -> DataFrame:
    """Replace row ``i`` of every valid matrix with ``len(values)`` columns and more than ``i`` rows."""
    new = F.array(*[F.lit(float(x)) for x in values])
    fits = (F.col("c") == F.lit(len(values))) & (F.col("r") > F.lit(i))
    return valid_rows(rows, fits).select(
        *KEYS, F.when(F.col("row_id") == F.lit(i), new).otherwise(F.col("vals")).alias("vals")
    )


def set_block(rows: DataFrame, block: list[list[float]], top: int = 0, left: int = 0) -> DataFrame:
    """Replace the block at ``(top, left)`` of every valid matrix large enough."""
    height, width = len(block), len(block[0])
    fits = (F.col("r") >= F.lit(top + height)) & (F.col("c") >= F.lit(left + width))
    vals = F.col("vals")
    for k, values in enumerate(block):
        vals = F.when(F.col("row_id") == F.lit(top + k), vec.assign_slice(vals, left, left + width - 1, values)).otherwise(vals)
    return valid_rows(rows, fits).select(*KEYS, vals.alias("vals"))


def _with_column_vector(rows: DataFrame, vector_rows: DataFrame) -> DataFrame:
    vector_rows = vector_rows.select(*KEYS, "value").dropDuplicates(KEYS)
    joined = distinct_rows(rows).join(vector_rows, KEYS, "left").withColumn(
        "__has_value", F.col("value").isNotNull()
    )
    return valid_rows(joined, flag="__has_value")


def add_to_columns(rows: DataFrame, vector_rows: DataFrame) -> DataFrame:
    """Cell ``(i, j)`` gains ``value(i)``; only matrices with a value for every row."""
    joined = _with_column_vector(rows, vector_rows)
    return joined.select(*KEYS, F.transform("vals", lambda x: x + F.col("value")).alias("vals"))


def assign_to_columns(rows: DataFrame, vector_rows: DataFrame) -> DataFrame:
    """Every column becomes the per-row vector: row ``i`` is ``c`` copies of ``value(i)``."""
    joined = _with_column_vector(rows, vector_rows)
    return joined.select(*KEYS, F.array_repeat(F.col("value"), F.col("c")).alias("vals"))


def row_means(rows: DataFrame) -> DataFrame:
    """``matrix_id, row_id, mean`` for every distinct row (valid matrix or not).

    The mean is computed where the row is read; copies are then dropped by
    row identity and the hash of ``vals``, so no array is shuffled.
    """
    n = F.size("vals")
    means = rows.select(
        *KEYS,
        vals_hash(),
        F.col("vals").isNull().alias("no_vals"),
        F.when(n > F.lit(0), vec.total("vals") / n).alias("mean"),
    )
    return means.dropDuplicates([*KEYS, "vals_hash", "no_vals"]).select(*KEYS, "mean")


def heatmap_tiles(rows: DataFrame, tile: int = 10) -> DataFrame:
    """Every valid matrix averaged into ``tile``-by-``tile`` tiles of usable cells.

    Each row is reduced where it is read to one (sum, count) of usable cells
    per tile column; copies are dropped by row identity and the hash of
    ``vals``, so the shuffle carries one partial per ``tile`` cells instead of
    the arrays.  Tiles without a usable cell are left out.
    """
    width = F.when(F.col("vals").isNotNull(), F.size("vals"))
    spans = F.sequence(F.lit(0), F.greatest(F.ceil(width / F.lit(tile)) - F.lit(1), F.lit(0)))

    def partial(t: Column) -> Column:
        cells = F.filter(F.slice("vals", t * F.lit(tile) + F.lit(1), tile), lambda x: x.isNotNull() & ~F.isnan(x))
        return F.struct(
            t.cast("long").alias("tile_j"),
            F.aggregate(cells, F.lit(0.0), lambda acc, x: acc + x).alias("total"),
            F.size(cells).cast("long").alias("cells"),
        )

    reduced = rows.select(
        *KEYS,
        width.alias("width"),
        F.col("vals").isNull().alias("no_vals"),
        vals_hash(),
        F.when(width > F.lit(0), F.transform(spans, partial)).alias("tiles"),
    ).dropDuplicates([*KEYS, "vals_hash", "width", "no_vals"])
    info = summary(reduced).filter(F.col("valid")).select("matrix_id")
    parts = reduced.join(info, "matrix_id").select(
        "matrix_id", F.floor(F.col("row_id") / F.lit(tile)).cast("long").alias("tile_i"), F.explode("tiles").alias("p")
    )
    tiles = parts.filter(F.col("p.cells") > F.lit(0)).groupBy("matrix_id", "tile_i", F.col("p.tile_j").alias("tile_j")).agg(
        F.sum("p.cells").alias("cells"), F.sum("p.total").alias("__total")
    )
    return tiles.select("matrix_id", "tile_i", "tile_j", "cells", (F.col("__total") / F.col("cells")).alias("value"))


def random_heatmap(rows: DataFrame, seed: int, tile: int = 10) -> DataFrame:
    """Uniform draws shaped like every valid matrix, averaged into tiles.

    Cell ``(i, j)`` of matrix ``m`` draws a uniform keyed by ``(m, i, j)`` and
    the seed, so the picture is the same on every run and partitioning.
    Stored cells are never read past the validity check.
    """
    light = light_rows(rows)
    info = summary(light).filter(F.col("valid") & (F.col("max_cols") > F.lit(0)))
    shaped = light.join(info.select("matrix_id", F.col("max_cols").alias("c")), "matrix_id").select(
        "matrix_id",
        F.col("row_id").alias("i"),
        F.posexplode(F.sequence(F.lit(0), F.col("c") - F.lit(1))).alias("j", "__col"),
    )
    drawn = shaped.select(
        "matrix_id", "i", "j", keyed_uniform(seed, "matrix", F.col("matrix_id"), F.col("i"), F.col("j")).alias("value")
    )
    return tile_means(drawn, ["matrix_id"], "i", "j", "value", tile)


_GRAM_ROWS = 1024


def gram(rows: DataFrame) -> DataFrame:
    """Every valid matrix's transpose times the matrix: ``c`` rows of ``c`` products of columns.

    Rows are dealt by matrix and blocks of rows.  A task turns each block into its
    own product, and the products of a matrix are added up cell by cell, so a tall matrix
    never meets in one place.  A product with a column that has a null cell is null,
    else NaN if either column has a NaN.
    """
    valid = summary(light_rows(rows)).filter(F.col("valid")).select("matrix_id")

    def multiply(batches):
        for batch in batches:
            ids = batch.column("matrix_id").to_numpy()
            starts = np.flatnonzero(np.diff(ids, prepend=ids[:1] - 1))
            for start, end in zip(starts, np.append(starts[1:], len(ids))):
                vals = batch.column("vals").slice(start, end - start)
                widths = vals.value_lengths().drop_null().to_numpy()
                if not len(widths) or widths.min() != widths.max() or not widths[0] or vals.null_count:
                    continue  # not a valid matrix
                cells = vals.flatten()
                lost = cells.is_null().to_numpy(zero_copy_only=False).reshape(-1, widths[0]).any(axis=0)
                table = cells.fill_null(0.0).to_numpy(zero_copy_only=False).reshape(-1, widths[0])
                with np.errstate(all="ignore"):
                    product = table.T @ table
                c = len(product)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(c * c, ids[start])), pa.array(np.repeat(np.arange(c), c)), pa.array(np.tile(np.arange(c), c)),
                     pa.array(product.ravel()), pa.array((lost[:, None] | lost).ravel())],
                    ["matrix_id", "a", "b", "value", "lost"],
                )

    dealt = rows.select("matrix_id", F.floor(F.col("row_id") / _GRAM_ROWS).alias("block"), "row_id", "vals", vals_hash()).repartition("matrix_id", "block")
    blocks = dealt.dropDuplicates(["matrix_id", "block", "row_id", "vals_hash"]).join(valid, "matrix_id", "left_semi")
    products = blocks.sortWithinPartitions("matrix_id").select("matrix_id", "vals").mapInArrow(
        multiply, "matrix_id bigint, a bigint, b bigint, value double, lost boolean"
    )
    cells = products.groupBy("matrix_id", "a", "b").agg(F.when(~F.bool_or("lost"), F.sum("value")).alias("value"))
    return cells.groupBy("matrix_id", F.col("a").alias("row_id")).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("b", "value"))), lambda cell: cell["value"]).alias("vals")
    )
