import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from countwise.functions import vectors as vec
from countwise.operators.nearest import nearest
from countwise.plans import vectors as plans
from tests.compare import assert_same_rows

A = [1.5, -2.5, 4.0]
B = [2.0, 2.0, -1.0]


@pytest.fixture(scope="module")
def ab(spark):
    return spark.createDataFrame([(1, A, B)], "id long, a array<double>, b array<double>")


def one(df, expr):
    return df.select(expr.alias("r")).first().r


def test_fixture_steps(spark):
    df = spark.createDataFrame([(1,)], "id long").select(vec.zeros(5).alias("v"))
    df = df.select(vec.set_element("v", 1, 2.0).alias("v"))
    assert df.first().v == [0, 2, 0, 0, 0]
    df = df.select(vec.fill_slice("v", 3, 4, 0.5).alias("v"))
    assert df.first().v == [0, 2, 0, 0.5, 0.5]
    df = df.select(vec.assign_slice("v", 0, 1, [0.1, 0.2]).alias("v"))
    assert df.first().v == [0.1, 0.2, 0, 0.5, 0.5]
    assert one(df, vec.to_sparse_entries("v")) == {0: 0.1, 1: 0.2, 3: 0.5, 4: 0.5}
    sparse = df.select(F.size("v").alias("n"), vec.to_sparse_entries("v").alias("e"))
    assert one(sparse, vec.to_dense("n", "e")) == [0.1, 0.2, 0, 0.5, 0.5]


def test_pairwise_operations(ab):
    assert one(ab, vec.add("a", "b")) == [3.5, -0.5, 3.0]
    assert one(ab, vec.subtract("a", "b")) == [-0.5, -4.5, 5.0]
    assert one(ab, vec.multiply("a", "b")) == [3.0, -5.0, -4.0]
    assert one(ab, vec.dot("a", "b")) == -6.0
    assert one(ab, vec.less_than("a", "b")) == [True, True, False]


def test_single_vector_operations(ab):
    assert one(ab, vec.shift("a", 1.0)) == [2.5, -1.5, 5.0]
    assert one(ab, vec.scale("a", 2.0)) == [3.0, -5.0, 8.0]
    assert one(ab, vec.power("a", 2)) == [2.25, 6.25, 16.0]
    assert one(ab, vec.total("a")) == 3.0
    assert one(ab, vec.maximum("a")) == 4.0
    assert one(ab, vec.argmax("a")) == 2
    assert one(ab, vec.argmax("b")) == 0
    assert one(ab, vec.ceil("a")) == [2.0, -2.0, 4.0]
    assert one(ab, vec.floor("a")) == [1.0, -3.0, 4.0]
    assert one(ab, vec.norm("a", 1)) == 8.0
    assert one(ab, vec.norm("b", 2)) == 3.0
    assert one(ab, vec.sort_values("a")) == [-2.5, 1.5, 4.0]
    assert one(ab, vec.element("a", -1)) == 4.0
    assert one(ab, vec.element("a", 3)) is None
    assert one(ab, vec.set_element("a", 3, 1.0)) is None


def test_ieee_edge_cases(spark):
    nan, inf = float("nan"), float("inf")
    df = spark.createDataFrame(
        [([nan, 1.0, -inf, 0.5, -0.5, 1e300], [1.0, nan, 0.0, None, 0.0, 1.0])],
        "a array<double>, b array<double>",
    )
    less = one(df, vec.less_than("a", "b"))
    assert less == [False, False, True, None, True, False]
    ceil = one(df, vec.ceil("a"))
    assert math.isnan(ceil[0]) and ceil[1:3] == [1.0, -inf] and ceil[3] == 1.0
    assert ceil[4] == 0.0 and math.copysign(1, ceil[4]) == -1 and ceil[5] == 1e300
    assert math.isnan(one(df, vec.maximum("a")))
    assert one(df, vec.argmax("a")) == 0
    assert one(df, vec.maximum("b")) is None
    assert one(df, vec.total("b")) is None
    ordered = one(df, vec.sort_values("b"))
    assert ordered[:4] == [0.0, 0.0, 1.0, 1.0] and math.isnan(ordered[4]) and ordered[5] is None


def test_empty_vectors(spark):
    df = spark.createDataFrame([([],)], "v array<double>")
    assert one(df, vec.total("v")) == 0.0
    assert one(df, vec.norm("v", 2)) == 0.0
    assert one(df, vec.element("v", 0)) is None and one(df, vec.element("v", -1)) is None
    assert one(df, vec.argmax("v")) is None
    assert one(df, vec.zeros_like("v")) == []


SQL_CHECKED = [name[: -len("_SQL")].lower() for name in dir(plans) if name.endswith("_SQL") and name.startswith("VECTOR")]


@pytest.mark.parametrize("name", SQL_CHECKED)
def test_plans_match_sql(spark, odd_dir, name):
    assert_same_rows(getattr(plans, name)(spark, odd_dir), getattr(plans, name.upper() + "_SQL"), odd_dir)


def unit(v):
    """A usable vector scaled to norm 1, or None."""
    if not v or any(x is None or not math.isfinite(x) for x in v) or not any(v):
        return None
    v = np.array(v) / max(map(abs, v))
    return v / np.linalg.norm(v)


@pytest.mark.parametrize("block_bytes", [4 << 20, 40_000])
def test_nearest_vectors_match_brute_force(spark, odd_dir, block_bytes):
    table = plans.vectors_table(spark, odd_dir)
    units = {r.vec_id: unit(r.v) for r in table.collect()}
    units = {i: v for i, v in units.items() if v is not None}
    got = {}
    for r in nearest(table, 10, block_bytes=block_bytes).collect():
        assert r.similarity == pytest.approx(float(units[r.vec_id] @ units[r.neighbour_id]), abs=1e-12)
        got.setdefault(r.vec_id, {})[r.neighbour_id] = r.similarity
    for i, v in units.items():
        best = sorted((float(v @ w) for j, w in units.items() if j != i and len(w) == len(v)), reverse=True)[:10]
        assert sorted(got.get(i, {}).values(), reverse=True) == pytest.approx(best, abs=1e-12)


def test_nearest_vectors_of_given_queries(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [1e200, 1e200]), (4, [0.0, 0.0]), (5, None), (6, [1.0]), (7, []), (8, [-1e-200, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, v array<double>")
    got = [tuple(r) for r in nearest(df, 2, queries=df.where("vec_id IN (1, 4, 6)")).orderBy("similarity").collect()]
    assert got == [(1, 3, pytest.approx(0.5**0.5)), (1, 2, pytest.approx(1.0))]
    assert nearest(df.where("vec_id > 3"), 2, queries=df.limit(0)).count() == 0


def test_nearest_vectors_are_shuffled_once(spark, capsys):
    df = spark.range(300).selectExpr("id AS vec_id", "array(cos(id), sin(id)) AS v")
    found = nearest(df, 2, block_bytes=160)
    found.explain()
    plan = capsys.readouterr().out
    # only the best neighbours of each query are dealt anew, no copies of vectors
    assert plan.count("Exchange hashpartitioning") == 1 and "explode" not in plan
    assert found.count() == 600
