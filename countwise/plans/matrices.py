"""Matrix queries over ``matrix_rows`` (matrix_id, row_id, vals) and
``column_vectors`` (matrix_id, row_id, value)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from countwise.operators import matrices
from countwise.session import table_path

COLUMN_INDEX = 1
NEW_ROW_INDEX = 4
NEW_ROW = [1.0, 2.0, 3.0, 4.0, 5.0]
NEW_BLOCK = [[3.0, 1.0], [-1.0, -2.0]]
TILE = 10
RANDOM_SEED = 42


def matrix_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The matrix rows table."""
    return spark.read.parquet(table_path(tables_dir, "matrix_rows"))


def column_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-row column-vector table."""
    return spark.read.parquet(table_path(tables_dir, "column_vectors"))


def matrix_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per matrix: distinct rows, shortest and longest row, and validity."""
    return matrices.shape(matrix_rows(spark, tables_dir))


def matrix_zeros(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid matrix: an integer zero matrix of the same shape."""
    return matrices.zeros(matrix_rows(spark, tables_dir))


def matrix_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid matrix with two or more columns: column 1 as a vector."""
    return matrices.column(matrix_rows(spark, tables_dir), COLUMN_INDEX)


def matrix_transpose(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid matrix: its transpose in row form."""
    return matrices.transpose(matrix_rows(spark, tables_dir))


def matrix_gram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid matrix: its transpose times itself, the products of all its columns."""
    return matrices.gram(matrix_rows(spark, tables_dir))


def matrix_set_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid 5-column matrix with five or more rows: row 4 set to [1, 2, 3, 4, 5]."""
    return matrices.set_row(matrix_rows(spark, tables_dir), NEW_ROW_INDEX, NEW_ROW)


def matrix_set_block(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid matrix of at least 2 x 2: the top-left block set to [[3, 1], [-1, -2]]."""
    return matrices.set_block(matrix_rows(spark, tables_dir), NEW_BLOCK)


def matrix_add_to_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid matrix with a full column vector: the vector added to every column."""
    return matrices.add_to_columns(matrix_rows(spark, tables_dir), column_vectors(spark, tables_dir))


def matrix_assign_to_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid matrix with a full column vector: every column replaced by the vector."""
    return matrices.assign_to_columns(matrix_rows(spark, tables_dir), column_vectors(spark, tables_dir))


def matrix_row_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct row: the mean of its cells."""
    return matrices.row_means(matrix_rows(spark, tables_dir))


def heatmap_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid matrix: the mean of usable cells in every 10 x 10 tile."""
    return matrices.heatmap_tiles(matrix_rows(spark, tables_dir), TILE)


def random_matrix_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid matrix: keyed uniform draws of its shape, averaged into 10 x 10 tiles."""
    return matrices.random_heatmap(matrix_rows(spark, tables_dir), RANDOM_SEED, TILE)


# DuckDB checks: the valid matrices, then each query on them.
_VALID_SQL = """
d AS (SELECT DISTINCT matrix_id, row_id, vals FROM matrix_rows),
pr AS (SELECT matrix_id, row_id, count(*) AS copies, min(len(vals)) AS min_c, max(len(vals)) AS max_c,
              count(*) FILTER (WHERE vals IS NULL) AS nulls FROM d GROUP BY matrix_id, row_id),
s AS (SELECT matrix_id, count(*)::BIGINT AS rows, sum(copies) AS n, min(row_id) AS lo, max(row_id) AS hi,
             min(min_c)::INTEGER AS min_cols, max(max_c)::INTEGER AS max_cols, sum(nulls) AS nulls
      FROM pr GROUP BY matrix_id),
sv AS (SELECT *, coalesce(n = rows AND lo = 0 AND hi = rows - 1 AND nulls = 0 AND min_cols = max_cols, false) AS valid FROM s),
v AS (SELECT matrix_id, rows AS r, min_cols AS c FROM sv WHERE valid),
vr AS (SELECT d.*, v.r, v.c FROM d JOIN v USING (matrix_id))
"""

MATRIX_SHAPE_SQL = f"WITH {_VALID_SQL} SELECT matrix_id, rows, min_cols, max_cols, valid FROM sv"
MATRIX_ZEROS_SQL = f"WITH {_VALID_SQL} SELECT matrix_id, row_id, list_transform(range(c), lambda x: 0::INTEGER) AS vals FROM vr"
MATRIX_COLUMN_SQL = f"WITH {_VALID_SQL} SELECT matrix_id, row_id, vals[{COLUMN_INDEX + 1}] AS value FROM vr WHERE c > {COLUMN_INDEX}"
MATRIX_TRANSPOSE_SQL = f"""WITH {_VALID_SQL},
cells AS (SELECT matrix_id, row_id AS i, unnest(range(c)) AS j, unnest(vals) AS value FROM vr)
SELECT matrix_id, j AS row_id, list(value ORDER BY i) AS vals FROM cells GROUP BY matrix_id, j"""
MATRIX_SET_ROW_SQL = f"""WITH {_VALID_SQL}
SELECT matrix_id, row_id, CASE WHEN row_id = {NEW_ROW_INDEX} THEN {NEW_ROW}::DOUBLE[] ELSE vals END AS vals
FROM vr WHERE c = {len(NEW_ROW)} AND r > {NEW_ROW_INDEX}"""
MATRIX_SET_BLOCK_SQL = f"""WITH {_VALID_SQL}
SELECT matrix_id, row_id, CASE WHEN row_id = 0 THEN list_concat({NEW_BLOCK[0]}::DOUBLE[], vals[3:])
                               WHEN row_id = 1 THEN list_concat({NEW_BLOCK[1]}::DOUBLE[], vals[3:])
                               ELSE vals END AS vals
FROM vr WHERE r >= 2 AND c >= 2"""
_WITH_VECTOR_SQL = f"""{_VALID_SQL},
cv AS (SELECT DISTINCT matrix_id, row_id, value FROM column_vectors),
j AS (SELECT vr.*, cv.value FROM vr LEFT JOIN cv USING (matrix_id, row_id)),
full_m AS (SELECT matrix_id FROM j GROUP BY matrix_id HAVING count(value) = count(*))"""
MATRIX_ADD_TO_COLUMNS_SQL = f"""WITH {_WITH_VECTOR_SQL}
SELECT matrix_id, row_id, list_transform(vals, lambda x: x + value) AS vals FROM j SEMI JOIN full_m USING (matrix_id)"""
MATRIX_ASSIGN_TO_COLUMNS_SQL = f"""WITH {_WITH_VECTOR_SQL}
SELECT matrix_id, row_id, list_transform(range(c), lambda x: value) AS vals FROM j SEMI JOIN full_m USING (matrix_id)"""
MATRIX_ROW_MEANS_SQL = """
SELECT matrix_id, row_id,
  CASE WHEN vals IS NULL OR len(vals) = 0 OR list_count(vals) < len(vals) THEN NULL
       ELSE list_reduce(list_prepend(0.0::DOUBLE, vals), lambda a, b: a + b) / len(vals) END AS mean
FROM (SELECT DISTINCT matrix_id, row_id, vals FROM matrix_rows)"""
HEATMAP_TILES_SQL = f"""WITH {_VALID_SQL},
cells AS (SELECT matrix_id, row_id AS i, unnest(range(c)) AS j, unnest(vals) AS value FROM vr)
SELECT matrix_id, (i // {TILE})::BIGINT AS tile_i, (j // {TILE})::BIGINT AS tile_j, count(*)::BIGINT AS cells, avg(value) AS value
FROM cells WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY ALL"""
