import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from countwise.functions.objectives import constant_point, squared_distance
from countwise.operators import fitting
from countwise.plans import fitting as plans
from tests.compare import assert_same_rows


def _targets(spark, rows):
    return spark.createDataFrame([(i, [float(x) for x in r]) for i, r in enumerate(rows)], "vec_id long, v array<double>")


@pytest.mark.parametrize(
    "point, value, gradient",
    [([3, 3, 3], 0.0, [0, 0, 0]), ([3, 0, 1], 13.0, [0, -6, -4]), ([0, 0], 18.0, [-6, -6]), ([0, 0, 0], 27.0, [-6, -6, -6])],
)
def test_objective_at_fixture_points(spark, point, value, gradient):
    df = spark.createDataFrame([([float(x) for x in point],)], "p array<double>")
    r = df.select(squared_distance("p", constant_point("p", 3.0)).alias("o")).first().o
    assert r.value == value and r.gradient == [float(g) for g in gradient]


def test_mean_loss_and_gradient_two_targets(spark):
    usable = fitting.usable_vectors(_targets(spark, [[1, 2, 3], [5, 4, 3]]))
    r = fitting.loss_and_gradient(usable, constant_point("v", 0.0)).first()
    assert r.n == 2 and r.value == 32.0 and r.gradient == [-6.0, -6.0, -6.0]


def test_fit_reaches_centroid(spark):
    usable = fitting.usable_vectors(_targets(spark, [[1, 2, 3], [5, 4, 3], [3, 3, 3, 3]]))
    got = {r.dim: r for r in fitting.fit_centroids(usable).collect()}
    assert got[3].point == pytest.approx([3, 3, 3], abs=1e-9) and got[3].loss == pytest.approx(5.0)
    assert got[4].point == pytest.approx([3, 3, 3, 3], abs=1e-9) and got[4].loss == pytest.approx(0, abs=1e-12)
    assert got[3].converged and got[3].iterations <= 100


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fit_centroid_plan_matches_means(spark, scale):
    from tests.conftest import data_root

    sf_mid = os.path.join(data_root(), scale)
    vectors = fitting.usable_vectors(spark.read.parquet(f"{sf_mid}/vectors.parquet")).filter("dim >= 1").collect()
    by_dim = {}
    for r in vectors:
        by_dim.setdefault(r.dim, []).append(r.v)
    fitted = {r.dim: r for r in plans.fit_centroid(spark, sf_mid).collect()}
    assert set(fitted) == set(by_dim)
    for d, rows in by_dim.items():
        a = np.array(rows)
        mean = a.mean(axis=0)
        best = ((a - mean) ** 2).sum(axis=1).mean()
        assert fitted[d].n == len(rows)
        assert np.all(np.abs(np.array(fitted[d].point) - mean) <= 1e-6 * (1 + np.abs(mean)))
        assert fitted[d].loss == pytest.approx(best, rel=1e-6)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_numeric_gradient_agrees_with_exact(spark, scale):
    from tests.conftest import data_root

    sf_mid = os.path.join(data_root(), scale)
    usable = fitting.usable_vectors(spark.read.parquet(f"{sf_mid}/vectors.parquet"))
    numeric = {r.dim: r for r in plans.numeric_gradient(spark, sf_mid).collect()}
    exact = {r.dim: r for r in fitting.loss_and_gradient(usable, constant_point("v", 3.0)).collect()}
    for d, r in exact.items():
        tol = 1e-6 * (1 + r.value)
        assert numeric[d].n == r.n
        assert np.all(np.abs(np.array(numeric[d].gradient) - np.array(r.gradient)) <= tol)


def test_least_squares_matches_numpy(spark, odd_dir):
    got = plans.least_squares_fit(spark, odd_dir).first()
    rows = spark.read.parquet(f"{odd_dir}/fit_rows.parquet").collect()
    usable = [
        r for r in rows
        if r.features is not None and len(r.features) == 6 and all(x is not None and np.isfinite(x) for x in r.features)
        and r.label is not None and np.isfinite(r.label)
    ]
    x = np.array([[1.0] + list(r.features) for r in usable])
    y = np.array([r.label for r in usable])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    rmse = np.sqrt(np.mean((y - x @ beta) ** 2))
    assert got.n == len(usable)
    assert got.intercept == pytest.approx(beta[0], rel=1e-6)
    assert got.coef == pytest.approx(list(beta[1:]), rel=1e-6)
    assert got.rmse == pytest.approx(rmse, rel=1e-6)


def test_lbfgs_on_a_skewed_quadratic():
    # A badly scaled quadratic exercises the history and the line search.
    scales = np.array([1.0, 100.0, 0.01])
    target = np.array([1.0, -2.0, 3.0])
    run = fitting.lbfgs(np.zeros(3), max_iter=200)
    x = next(run)
    try:
        while True:
            x = run.send((float(np.sum(scales * (x - target) ** 2)), 2 * scales * (x - target)))
    except StopIteration as done:
        point, value, converged, _ = done.value
    assert converged and np.allclose(point, target, atol=1e-6)


@pytest.mark.parametrize("name", ["squared_distance_objective", "mean_loss", "mean_loss_and_gradient"])
def test_plans_match_sql(spark, odd_dir, name):
    assert_same_rows(getattr(plans, name)(spark, odd_dir), getattr(plans, name.upper() + "_SQL"), odd_dir)


def test_numeric_gradient_generic_loss_agrees(spark):
    rows = [[1.0, 2.0, 3.0], [5.0, 4.0, 3.0], [0.5, -1.0, 2.0]]
    usable = fitting.usable_vectors(_targets(spark, rows))
    from countwise.functions.objectives import squared_distance_value

    fast = fitting.numeric_gradient(usable, constant_point("v", 3.0)).first()
    generic = fitting.numeric_gradient(
        usable, constant_point("v", 3.0), loss=lambda p: squared_distance_value(p, "v")
    ).first()
    exact = 2 * (3.0 - np.array(rows).mean(axis=0))
    assert np.allclose(fast.gradient, exact, atol=1e-7)
    assert np.allclose(generic.gradient, exact, atol=1e-7)


def test_generic_fit_of_a_linear_model(spark):
    # Least squares written as a per-row loss; the fit must reach the exact solution.
    rng = np.random.default_rng(3)
    x = rng.normal(size=(200, 2))
    y = 1.5 + x @ np.array([2.0, -3.0]) + rng.normal(scale=0.1, size=200)
    df = spark.createDataFrame([([float(a), float(b)], float(t)) for (a, b), t in zip(x, y)], "x array<double>, y double")

    def loss(w):
        pred = w[0] + w[1] * F.col("x")[0] + w[2] * F.col("x")[1]
        r = pred - F.col("y")
        return r * r, F.array(2 * r, 2 * r * F.col("x")[0], 2 * r * F.col("x")[1])

    point, value, converged, _ = fitting.fit(df, loss, np.zeros(3))
    design = np.column_stack([np.ones(200), x])
    exact, *_ = np.linalg.lstsq(design, y, rcond=None)
    assert converged and np.allclose(point, exact, atol=1e-6)


def test_constructors_and_helpers(spark):
    from countwise.operators import binning, matrices, records

    z = matrices.zero_matrix(spark, 5, 5)
    shape = matrices.shape(z).first()
    assert (shape.rows, shape.max_cols, shape.valid) == (5, 5, True)
    grid = [r.x for r in binning.linspace(spark, 0.0, 1.0).orderBy("i").collect()]
    assert len(grid) == 100 and grid[0] == 0.0 and grid[-1] == 1.0 and grid[1] == 1 / 99
    a = spark.createDataFrame([("f", 1, "3,x")], "file_name string, line_no long, line string")
    b = spark.createDataFrame([("g", 1, "oops")], "file_name string, line_no long, line string")
    both = records.parse_count_records(records.concat_inputs(a, b))
    assert records.merge_counts(both).count() == 1
    with pytest.raises(Exception, match="not a count record"):
        records.merge_counts(both, on_error="fail").collect()


def plain_huber(rows, limit, steps=5000):
    """Intercept and coefficients by many reweighted least-squares steps on scaled features."""
    x, y, w = (np.array([r[i] for r in rows], float) for i in range(3))
    mean, spread = x.mean(axis=0), x.std(axis=0)
    z = np.column_stack([np.ones(len(x)), (x - mean) / spread])
    point = np.zeros(z.shape[1])
    for _ in range(steps):
        error = np.abs(y - z @ point)
        eased = w * limit / np.maximum(error, limit)
        before, point = point, np.linalg.solve(z.T @ (z * eased[:, None]), z.T @ (eased * y))
        if np.abs(point - before).max() < 1e-13:
            break
    return lambda features: point[0] + (np.array(features) - mean) / spread @ point[1:]


def finite(*values):
    return all(v is not None and np.isfinite(v) for v in values)


def test_robust_predictions_match_a_plain_minimiser(spark, odd_dir):
    table = spark.read.parquet(f"{odd_dir}/fit_rows.parquet").collect()
    usable = [r for r in table if r.features is not None and len(r.features) == 6 and finite(*r.features)]
    predict = plain_huber([(r.features, r.label, r.weight) for r in usable if finite(r.label, r.weight) and r.weight > 0], 5.0)
    got = {r.row_id: r for r in plans.robust_fit_predict(spark, odd_dir).collect()}
    assert set(got) == {r.row_id for r in usable}
    for r in usable:
        assert got[r.row_id].prediction == pytest.approx(predict(r.features), rel=1e-8, abs=1e-8)


def test_outliers_and_weights_do_not_move_a_robust_fit(spark):
    rows = [([float(i), float(i * i % 7)], 2.0 + 3.0 * i - (i * i % 7), 1e-6) for i in range(60)]
    rows += [([5.0, 1.0], 1e9, 1e-6), ([1.0, 2.0], float("nan"), 1.0), ([1.0, 2.0], 5.0, 0.0), ([1.0], 5.0, 1.0), (None, 5.0, 1.0)]
    df = spark.createDataFrame(rows, "f array<double>, y double, w double")
    fit = fitting.fit_huber(df, "f", "y", "w", 2, 5.0)
    assert fit.converged and fit.rows == 61 and fit.coefficients == pytest.approx([3, -1], abs=0.2)
    heavy = fitting.fit_huber(df.withColumn("w", F.col("w") * 1e9), "f", "y", "w", 2, 5.0)
    assert heavy.coefficients == pytest.approx(fit.coefficients, rel=1e-9) and heavy.intercept == pytest.approx(fit.intercept, rel=1e-9)
    assert fitting.fit_huber(df.where("w = 0"), "f", "y", "w", 2, 5.0) is None
