import numpy as np
import pytest
from pyspark.sql import functions as F

from countwise.operators import matrices
from countwise.plans import matrices as plans
from tests.compare import assert_same_rows


def matrix(spark, rows, mid=0):
    data = [(mid, i, [float(x) for x in r] if r is not None else None) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, "matrix_id long, row_id long, vals array<double>")


def as_lists(df, col="vals"):
    return [r[col] for r in df.orderBy("matrix_id", "row_id").collect()]


def test_zero_matrix_shape_and_column(spark):
    m = matrix(spark, [[0] * 5] * 5)
    shape = matrices.shape(m).first()
    assert (shape.rows, shape.min_cols, shape.max_cols, shape.valid) == (5, 5, 5, True)
    assert [r.value for r in matrices.column(m, 1).collect()] == [0.0] * 5
    assert as_lists(matrices.zeros(m)) == [[0] * 5] * 5


def test_set_row_then_block(spark):
    m = matrix(spark, [[0] * 5] * 5)
    m = matrices.set_row(m, 4, [1, 2, 3, 4, 5])
    m = matrices.set_block(m, [[3, 1], [-1, -2]])
    assert as_lists(m) == [[3, 1, 0, 0, 0], [-1, -2, 0, 0, 0], [0] * 5, [0] * 5, [1, 2, 3, 4, 5]]


def test_column_broadcasting(spark):
    m = matrix(spark, [[1, 2, 3], [4, 5, 6]])
    v = spark.createDataFrame([(0, 0, 3.0), (0, 1, 4.0)], "matrix_id long, row_id long, value double")
    assert as_lists(matrices.add_to_columns(m, v)) == [[4, 5, 6], [8, 9, 10]]
    assert as_lists(matrices.assign_to_columns(m, v)) == [[3, 3, 3], [4, 4, 4]]
    missing = v.filter(F.col("row_id") == 0)
    assert matrices.add_to_columns(m, missing).count() == 0


def test_row_means_and_transpose(spark):
    m = matrix(spark, [[1, 2, 3], [4, 5, 6]])
    assert [r.mean for r in matrices.row_means(m).orderBy("row_id").collect()] == [2.0, 5.0]
    t = matrices.transpose(m)
    assert as_lists(t) == [[1, 4], [2, 5], [3, 6]]
    assert as_lists(matrices.transpose(t)) == [[1, 2, 3], [4, 5, 6]]


def test_invalid_matrices_are_left_out(spark):
    ragged = matrix(spark, [[1, 2], [3]], mid=1)
    gap = spark.createDataFrame([(2, 0, [1.0]), (2, 2, [2.0])], "matrix_id long, row_id long, vals array<double>")
    twice = spark.createDataFrame([(3, 0, [1.0]), (3, 0, [2.0])], "matrix_id long, row_id long, vals array<double>")
    copies = spark.createDataFrame([(4, 0, [1.0]), (4, 0, [1.0])], "matrix_id long, row_id long, vals array<double>")
    nulls = matrix(spark, [[1.0], None], mid=5)
    df = ragged.unionByName(gap).unionByName(twice).unionByName(copies).unionByName(nulls)
    shapes = {r.matrix_id: (r.rows, r.min_cols, r.max_cols, r.valid) for r in matrices.shape(df).collect()}
    assert shapes == {1: (2, 1, 2, False), 2: (2, 1, 1, False), 3: (1, 1, 1, False), 4: (1, 1, 1, True), 5: (2, 1, 1, False)}
    assert {r.matrix_id for r in matrices.zeros(df).collect()} == {4}


def test_heatmap_tiles(spark):
    m = matrix(spark, [[4 * i + j for j in range(4)] for i in range(4)])
    tiles = {(r.tile_i, r.tile_j): r.value for r in matrices.heatmap_tiles(m, 2).collect()}
    assert tiles == {(0, 0): 2.5, (0, 1): 4.5, (1, 0): 10.5, (1, 1): 12.5}


def test_random_heatmap_is_reproducible_and_uniform(spark, sf_mid):
    rows = plans.matrix_rows(spark, sf_mid)
    a = matrices.random_heatmap(rows, 7)
    b = matrices.random_heatmap(rows.repartition(5), 7)
    # Means are equal up to summation order.
    rounded_a = a.withColumn("value", F.round("value", 12))
    rounded_b = b.withColumn("value", F.round("value", 12))
    assert rounded_a.exceptAll(rounded_b).count() == 0
    got = a.collect()
    total = sum(r.cells for r in got)
    weighted = sum(r.cells * r.value for r in got) / total
    assert abs(weighted - 0.5) <= 5 * (1 / (12 * total)) ** 0.5
    for r in got:
        assert 0 <= r.value <= 1 and abs(r.value - 0.5) <= 6 * (1 / (12 * r.cells)) ** 0.5


SQL_CHECKED = [n[: -len("_SQL")].lower() for n in dir(plans) if n.endswith("_SQL") and not n.startswith("_")]


@pytest.mark.parametrize("name", SQL_CHECKED)
def test_plans_match_sql(spark, odd_dir, name):
    assert_same_rows(getattr(plans, name)(spark, odd_dir), getattr(plans, name.upper() + "_SQL"), odd_dir)


def test_rows_that_differ_in_null_cells_are_not_copies(spark):
    from countwise.operators import matrices

    schema = "matrix_id long, row_id long, vals array<double>"
    for first, second in (([1.0, None], [None, 1.0]), ([5.0, None], [5.0]), ([None], [])):
        rows = spark.createDataFrame([(1, 0, first), (1, 0, second), (1, 0, first)], schema)
        assert matrices.light_rows(rows).count() == 2
        assert matrices.row_means(rows).count() == 2
        for query in (matrices.transpose, matrices.heatmap_tiles, lambda rows: matrices.column(rows, 0)):
            assert query(rows).count() == 0


def test_gram_matches_numpy(spark, odd_dir):
    valid = {r.matrix_id for r in plans.matrix_shape(spark, odd_dir).where("valid").collect()}
    stored = {}
    for r in plans.matrix_rows(spark, odd_dir).distinct().collect():
        if r.matrix_id in valid:
            stored.setdefault(r.matrix_id, {})[r.row_id] = r.vals
    got = {}
    for r in plans.matrix_gram(spark, odd_dir).collect():
        got.setdefault(r.matrix_id, {})[r.row_id] = r.vals
    assert set(got) == {m for m, rows in stored.items() if rows[0]}
    for m, rows in got.items():
        cells = np.array([stored[m][i] for i in range(len(stored[m]))], float)  # null cells become NaN
        lost = np.array([[x is None for x in stored[m][i]] for i in range(len(cells))]).any(axis=0)
        product, size = cells.T @ cells, np.abs(cells).T @ np.abs(cells)
        for a in range(len(product)):
            for b in range(len(product)):
                value = rows[a][b]
                if lost[a] or lost[b]:
                    assert value is None
                else:
                    assert np.isnan(value) and np.isnan(product[a, b]) or abs(value - product[a, b]) <= 1e-9 * size[a, b]


def test_gram_of_a_tall_matrix_in_blocks(spark):
    tall = spark.range(5000).selectExpr("7L AS matrix_id", "id AS row_id", "array(cast(id % 3 AS double), 1D) AS vals")
    assert [r.vals for r in matrices.gram(tall.union(tall)).orderBy("row_id").collect()] == [[8331.0, 4999.0], [4999.0, 5000.0]]
