"""Vector queries over ``vectors`` (vec_id, tag, v, w).

Single-vector queries take every row whose ``v`` is not null; pairwise queries
take rows where both ``v`` and ``w`` are present.  All but the histogram and the
nearest vectors are per-row column expressions: one scan, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.functions import vectors as vec
from countwise.operators.binning import finite, histogram
from countwise.operators.nearest import nearest
from countwise.session import table_path

NORM_HISTOGRAM_BINS = 50
NEIGHBOURS = 10


def vectors_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vectors table."""
    return spark.read.parquet(table_path(tables_dir, "vectors"))


def _with_v(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vectors_table(spark, tables_dir).filter(F.col("v").isNotNull())


def _with_v_and_w(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vectors_table(spark, tables_dir).filter(F.col("v").isNotNull() & F.col("w").isNotNull())


def vector_zeros(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector: zeros of the same length."""
    return _with_v(spark, tables_dir).select("vec_id", vec.zeros_like("v").alias("zeros"))


def vector_element(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector: the first and the last element (null when empty)."""
    return _with_v(spark, tables_dir).select(
        "vec_id", vec.element("v", 0).alias("first"), vec.element("v", -1).alias("last")
    )


def vector_set_element(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector: element 1 replaced by 2.0 (null when too short)."""
    return _with_v(spark, tables_dir).select("vec_id", vec.set_element("v", 1, 2.0).alias("v_new"))


def vector_fill_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector: elements 3 to 4 set to 0.5 (null when too short)."""
    return _with_v(spark, tables_dir).select("vec_id", vec.fill_slice("v", 3, 4, 0.5).alias("v_new"))


def vector_assign_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector: elements 0 to 1 replaced by [0.1, 0.2] (null when too short)."""
    return _with_v(spark, tables_dir).select(
        "vec_id", vec.assign_slice("v", 0, 1, [0.1, 0.2]).alias("v_new")
    )


def vector_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector: 3.0 subtracted from, and 1.0 added to, every element."""
    return _with_v(spark, tables_dir).select(
        "vec_id", vec.shift("v", -3.0).alias("v_minus"), vec.shift("v", 1.0).alias("v_plus")
    )


def vector_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector: every element multiplied by 2.0."""
    return _with_v(spark, tables_dir).select("vec_id", vec.scale("v", 2.0).alias("v_scaled"))


def vector_power(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector: elementwise squares and cubes."""
    return _with_v(spark, tables_dir).select(
        "vec_id", vec.power("v", 2).alias("squared"), vec.power("v", 3).alias("cubed")
    )


def vector_norm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector: the 1-norm and the 2-norm."""
    return _with_v(spark, tables_dir).select(
        "vec_id", vec.norm("v", 1).alias("norm1"), vec.norm("v", 2).alias("norm2")
    )


def vector_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector: the sum of its elements."""
    return _with_v(spark, tables_dir).select("vec_id", vec.total("v").alias("total"))


def vector_add_subtract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per row: elementwise v + w and v - w."""
    return _with_v_and_w(spark, tables_dir).select(
        "vec_id", vec.add("v", "w").alias("sum"), vec.subtract("v", "w").alias("difference")
    )


def vector_multiply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per row: elementwise v * w."""
    return _with_v_and_w(spark, tables_dir).select("vec_id", vec.multiply("v", "w").alias("product"))


def vector_less_than(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per row: elementwise v < w with IEEE rules for NaN."""
    return _with_v_and_w(spark, tables_dir).select("vec_id", vec.less_than("v", "w").alias("less"))


def vector_dot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per row: the inner product of v and w."""
    return _with_v_and_w(spark, tables_dir).select("vec_id", vec.dot("v", "w").alias("dot"))


def vector_max_argmax(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector: the largest element and its first position (NaN largest)."""
    return _with_v(spark, tables_dir).select(
        "vec_id", vec.maximum("v").alias("max"), vec.argmax("v").alias("argmax")
    )


def vector_ceil_floor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector: every element rounded up and down, as doubles."""
    return _with_v(spark, tables_dir).select(
        "vec_id", vec.ceil("v").alias("ceil"), vec.floor("v").alias("floor")
    )


def vector_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector: its elements in ascending order (NaN, then nulls, last)."""
    return _with_v(spark, tables_dir).select("vec_id", vec.sort_values("v").alias("sorted"))


def vector_to_sparse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector: its size and a map of its non-zero positions."""
    return _with_v(spark, tables_dir).select(
        "vec_id", F.size("v").cast("int").alias("size"), vec.to_sparse_entries("v").alias("entries")
    )


def vector_norm_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 50-bin histogram of the finite 2-norms of all vectors."""
    norms = _with_v(spark, tables_dir).select(vec.norm("v", 2).alias("norm2"))
    return histogram(norms.filter(finite(F.col("norm2"))), "norm2", NORM_HISTOGRAM_BINS)


def vector_nearest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most similar others of every vector."""
    return nearest(_with_v(spark, tables_dir), NEIGHBOURS)


# DuckDB checks.  DuckDB orders NaN above every number, like Spark, but its
# list_sum skips nulls and returns NULL for an empty list, so sums are folds.
_HAS_NULL = "list_count(v) < len(v)"
_V = "FROM vectors WHERE v IS NOT NULL"
_VW = "FROM vectors WHERE v IS NOT NULL AND w IS NOT NULL"

VECTOR_ZEROS_SQL = f"SELECT vec_id, list_transform(v, lambda x: 0.0::DOUBLE) AS zeros {_V}"
VECTOR_ELEMENT_SQL = f"SELECT vec_id, v[1] AS first, CASE WHEN len(v) = 0 THEN NULL ELSE v[len(v)] END AS last {_V}"
VECTOR_SET_ELEMENT_SQL = f"""SELECT vec_id, CASE WHEN len(v) < 2 THEN NULL
  ELSE list_transform(list_zip(v, range(len(v))), lambda e: CASE WHEN e[2] = 1 THEN 2.0::DOUBLE ELSE e[1] END) END AS v_new {_V}"""
VECTOR_FILL_SLICE_SQL = f"""SELECT vec_id, CASE WHEN len(v) < 5 THEN NULL
  ELSE list_transform(list_zip(v, range(len(v))), lambda e: CASE WHEN e[2] BETWEEN 3 AND 4 THEN 0.5::DOUBLE ELSE e[1] END) END AS v_new {_V}"""
VECTOR_ASSIGN_SLICE_SQL = f"""SELECT vec_id, CASE WHEN len(v) < 2 THEN NULL
  ELSE list_concat([0.1::DOUBLE, 0.2::DOUBLE], v[3:]) END AS v_new {_V}"""
VECTOR_SHIFT_SQL = f"SELECT vec_id, list_transform(v, lambda x: x - 3.0) AS v_minus, list_transform(v, lambda x: x + 1.0) AS v_plus {_V}"
VECTOR_SCALE_SQL = f"SELECT vec_id, list_transform(v, lambda x: x * 2.0) AS v_scaled {_V}"
VECTOR_POWER_SQL = f"SELECT vec_id, list_transform(v, lambda x: pow(x, 2)) AS squared, list_transform(v, lambda x: pow(x, 3)) AS cubed {_V}"
VECTOR_NORM_SQL = f"""SELECT vec_id,
  CASE WHEN {_HAS_NULL} THEN NULL ELSE list_reduce(list_prepend(0.0::DOUBLE, list_transform(v, lambda x: abs(x))), lambda a, b: a + b) END AS norm1,
  CASE WHEN {_HAS_NULL} THEN NULL ELSE sqrt(list_reduce(list_prepend(0.0::DOUBLE, list_transform(v, lambda x: x * x)), lambda a, b: a + b)) END AS norm2 {_V}"""
VECTOR_TOTAL_SQL = f"""SELECT vec_id,
  CASE WHEN {_HAS_NULL} THEN NULL ELSE list_reduce(list_prepend(0.0::DOUBLE, v), lambda a, b: a + b) END AS total {_V}"""
VECTOR_ADD_SUBTRACT_SQL = f"""SELECT vec_id, list_transform(list_zip(v, w), lambda e: e[1] + e[2]) AS sum,
  list_transform(list_zip(v, w), lambda e: e[1] - e[2]) AS difference {_VW}"""
VECTOR_MULTIPLY_SQL = f"SELECT vec_id, list_transform(list_zip(v, w), lambda e: e[1] * e[2]) AS product {_VW}"
VECTOR_LESS_THAN_SQL = f"""SELECT vec_id, list_transform(list_zip(v, w), lambda e: CASE WHEN e[1] IS NULL OR e[2] IS NULL THEN NULL
  WHEN isnan(e[1]) OR isnan(e[2]) THEN false ELSE e[1] < e[2] END) AS less {_VW}"""
VECTOR_DOT_SQL = f"""SELECT vec_id, CASE WHEN list_count(v) < len(v) OR list_count(w) < len(w) THEN NULL
  ELSE list_reduce(list_prepend(0.0::DOUBLE, list_transform(list_zip(v, w), lambda e: e[1] * e[2])), lambda a, b: a + b) END AS dot {_VW}"""
VECTOR_MAX_ARGMAX_SQL = f"""SELECT vec_id,
  CASE WHEN {_HAS_NULL} OR len(v) = 0 THEN NULL ELSE list_max(v) END AS max,
  CASE WHEN {_HAS_NULL} OR len(v) = 0 THEN NULL ELSE (list_position(v, list_max(v)) - 1)::INTEGER END AS argmax {_V}"""
VECTOR_SORT_SQL = f"SELECT vec_id, list_sort(v, 'ASC', 'NULLS LAST') AS sorted {_V}"
VECTOR_TO_SPARSE_SQL = f"""SELECT vec_id, len(v)::INTEGER AS size,
  CASE WHEN {_HAS_NULL} THEN NULL ELSE map_from_entries(list_filter(
    list_transform(list_zip(range(len(v))::INTEGER[], v), lambda e: struct_pack(k := e[1], v := e[2])), lambda s: s.v != 0)) END AS entries {_V}"""
VECTOR_CEIL_FLOOR_SQL = f"""SELECT vec_id, list_transform(v, lambda x: ceil(x)) AS ceil,
  list_transform(v, lambda x: floor(x)) AS floor {_V}"""
VECTOR_NORM_HISTOGRAM_SQL = f"""
WITH norms AS (
  SELECT sqrt(list_reduce(list_prepend(0.0::DOUBLE, list_transform(v, lambda x: x * x)), lambda a, b: a + b)) AS x
  FROM vectors WHERE v IS NOT NULL AND list_count(v) = len(v)),
vals AS (SELECT x FROM norms WHERE NOT isnan(x) AND NOT isinf(x)),
r AS (SELECT min(x) AS lo, max(x) AS hi FROM vals),
b AS (SELECT CASE WHEN r.hi = r.lo THEN 0
          ELSE least(floor((x - r.lo) / ((r.hi - r.lo) / {NORM_HISTOGRAM_BINS})), {NORM_HISTOGRAM_BINS - 1}) END::INTEGER AS bin
      FROM vals, r)
SELECT g.bin::INTEGER AS bin, r.lo + g.bin * ((r.hi - r.lo) / {NORM_HISTOGRAM_BINS}) AS lo,
       r.lo + (g.bin + 1) * ((r.hi - r.lo) / {NORM_HISTOGRAM_BINS}) AS hi,
       (SELECT count(*) FROM b WHERE b.bin = g.bin)::BIGINT AS count
FROM range({NORM_HISTOGRAM_BINS}) AS g(bin), r
"""
