"""Equal-width histograms and even grids: the tables behind charts.

Bin rule for ``bins`` bins over ``[lo, hi]`` with ``width = (hi - lo) / bins``:
a value ``x`` goes to ``min(floor((x - lo) / width), bins - 1)``, or to bin 0
when ``hi = lo``.  Every bin is reported, empty ones with count 0.

The range comes from an aggregate: a scalar subquery for a whole column, or a
per-group table joined back on the group key (Spark broadcasts it only when
its measured size is small, and shuffles it otherwise).  Bin counts are a
partial-then-final aggregate, so hot groups cost one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(c: Column) -> Column:
    """True for values that are neither null, NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def bin_index(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    width = (hi - lo) / F.lit(float(bins))
    raw = F.floor((x - lo) / width)
    return F.when(hi == lo, F.lit(0)).otherwise(F.least(raw, F.lit(bins - 1))).cast("int")


def histogram(df: DataFrame, value_col: str, bins: int, bounds: tuple[float, float] | None = None) -> DataFrame:
    """``bin, lo, hi, count`` over the finite values of one column.

    The range is the data's own, or ``bounds`` = (lo, hi), in which case
    values outside it are left out.
    """
    if bins < 1:
        raise ValueError("bins must be at least 1")
    values = df.select(F.col(value_col).alias("x")).filter(finite(F.col("x")))
    if bounds is not None:
        if not bounds[0] <= bounds[1]:
            raise ValueError("bounds must be (lo, hi) with lo <= hi")
        lo, hi = F.lit(float(bounds[0])), F.lit(float(bounds[1]))
        values = values.filter(F.col("x").between(lo, hi))
    else:
        edges = values.select(F.struct(F.min("x").alias("lo"), F.max("x").alias("hi"))).scalar()
        lo, hi = edges["lo"], edges["hi"]
    counts = values.groupBy(bin_index(F.col("x"), lo, hi, bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("count")
    )
    grid = df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    width = (hi - lo) / F.lit(float(bins))
    return grid.join(counts, "bin", "left").select(
        "bin",
        (lo + F.col("bin") * width).alias("lo"),
        (lo + (F.col("bin") + F.lit(1)) * width).alias("hi"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
    )


def value_ranges(df: DataFrame, value_col: str, by: str) -> DataFrame:
    """``by, lo, hi`` over the finite values of each group."""
    values = df.filter(finite(F.col(value_col)))
    return values.groupBy(by).agg(F.min(value_col).alias("lo"), F.max(value_col).alias("hi"))


def grouped_histogram(df: DataFrame, value_col: str, by: str, bins: int) -> DataFrame:
    """``by, bin, lo, hi, count``: a histogram of each group over its own range."""
    if bins < 1:
        raise ValueError("bins must be at least 1")
    values = df.select(by, F.col(value_col).alias("x")).filter(finite(F.col("x")))
    ranges = values.groupBy(by).agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    binned = values.join(ranges, by).select(by, bin_index(F.col("x"), F.col("lo"), F.col("hi"), bins).alias("bin"))
    counts = binned.groupBy(by, "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = ranges.select(by, "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    return grid.join(counts, [by, "bin"], "left").select(
        by,
        "bin",
        (F.col("lo") + F.col("bin") * width).alias("lo"),
        (F.col("lo") + (F.col("bin") + F.lit(1)) * width).alias("hi"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
    )


def linspace_points(lo: Column, hi: Column, n: int) -> Column:
    """Array of ``struct(i, x)``: ``n`` even points from ``lo`` to ``hi``, both included."""
    if n < 1:
        raise ValueError("n must be at least 1")
    steps = float(max(n - 1, 1))

    def point(i: Column) -> Column:
        x = (
            F.when(i == F.lit(n - 1), hi)
            .when(i == F.lit(0), lo)
            .otherwise(lo + i.cast("double") * (hi - lo) / F.lit(steps))
        )
        return F.struct(i.cast("long").alias("i"), x.alias("x"))

    return F.transform(F.sequence(F.lit(0), F.lit(n - 1)), point)


def linspace(spark, lo: float, hi: float, n: int = 100) -> DataFrame:
    """``i, x``: ``n`` even points from ``lo`` to ``hi``, both ends included."""
    grid = spark.range(1).select(F.explode(linspace_points(F.lit(float(lo)), F.lit(float(hi)), n)).alias("p"))
    return grid.select(F.col("p.i").alias("i"), F.col("p.x").alias("x"))


def grouped_linspace(df: DataFrame, value_col: str, by: str, n: int = 100) -> DataFrame:
    """``by, i, x``: ``n`` even points over each group's finite value range."""
    ranges = value_ranges(df, value_col, by)
    return ranges.select(by, F.explode(linspace_points(F.col("lo"), F.col("hi"), n)).alias("p")).select(
        by, F.col("p.i").alias("i"), F.col("p.x").alias("x")
    )


def series_table(grid: DataFrame, curves: dict[str, Column], curve_col: str = "curve", y_col: str = "y") -> DataFrame:
    """Long form of several curves over the rows of ``grid``: one row per point and curve.

    ``curves`` maps a curve name to an expression of the grid's columns.
    """
    keep = list(grid.columns)
    wide = grid.select(*keep, *[expr.alias(f"__curve_{name}") for name, expr in curves.items()])
    return wide.unpivot(
        keep, [f"__curve_{name}" for name in curves], curve_col, y_col
    ).withColumn(curve_col, F.regexp_replace(F.col(curve_col), "^__curve_", ""))


def tile_means(cells: DataFrame, keys: list[str], i_col: str, j_col: str, value_col: str, tile: int) -> DataFrame:
    """``keys, tile_i, tile_j, cells, value``: mean of usable cells per tile.

    Usable cells are neither null nor NaN.  Tiles without a usable cell are
    left out.
    """
    usable = cells.filter(F.col(value_col).isNotNull() & ~F.isnan(F.col(value_col)))
    return usable.groupBy(
        *keys,
        F.floor(F.col(i_col) / F.lit(tile)).cast("long").alias("tile_i"),
        F.floor(F.col(j_col) / F.lit(tile)).cast("long").alias("tile_j"),
    ).agg(F.count(F.lit(1)).alias("cells"), F.avg(value_col).alias("value"))
