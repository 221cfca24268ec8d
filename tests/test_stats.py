import math

import pytest
from pyspark.sql import functions as F

from countwise.functions import probability as prob
from countwise.functions import random as rnd
from countwise.operators import binning, stats
from countwise.operators.ranking import with_running_total
from countwise.plans import stats as plans
from tests.compare import assert_same_rows


def test_mean_and_variance_of_one_to_five(spark):
    df = spark.createDataFrame([("s", float(x)) for x in range(1, 6)] + [("s", None), ("s", float("nan"))], "series string, x double")
    r = stats.mean_and_variance(df, "x", "series").first()
    assert (r.n, r.mean, r.variance) == (5, 3.0, 2.5)


def test_poisson_pmf_values(spark):
    df = spark.createDataFrame([(k,) for k in [0, 1, 2, 3, 4, 5, 25, -1, 170, 1000]], "k int")
    got = {r.k: r.p for r in df.select("k", prob.poisson_pmf(F.col("k"), 3.0).alias("p")).collect()}
    want = [0.049787, 0.149361, 0.224042, 0.224042, 0.168031, 0.100819]
    for k, p in enumerate(want):
        assert got[k] == pytest.approx(p, abs=1e-6)
    assert got[25] == pytest.approx(2.719583e-15, rel=1e-6)
    assert got[-1] == 0.0
    for k in (170, 1000):
        exact = math.exp(k * math.log(3.0) - 3.0 - math.lgamma(k + 1))
        assert got[k] == pytest.approx(exact, rel=1e-9, abs=1e-300)


def test_log_factorial_matches_lgamma(spark):
    df = spark.range(0, 400).select(F.col("id").cast("int").alias("k"))
    for r in df.select("k", prob.log_factorial(F.col("k")).alias("lf")).collect():
        assert r.lf == pytest.approx(math.lgamma(r.k + 1), rel=1e-13, abs=1e-13)


def test_exponential_probabilities(spark):
    df = spark.range(1)
    interval = lambda lo, hi, rate: df.select(prob.exponential_interval(lo, hi, rate)).first()[0]
    assert interval(0.0, 1.5, 0.5) == pytest.approx(0.527633, abs=1e-6)
    assert interval(0.0, 1.5, 2.0) == pytest.approx(0.950213, abs=1e-6)
    assert interval(0.0, 0.5 * math.log(2), 0.5) == pytest.approx(0.159104, abs=1e-6)
    assert interval(-1.0, 0.5 * math.log(2), 2.0) == pytest.approx(0.5, abs=1e-12)
    xs = spark.createDataFrame([(-1.0,), (0.0,), (float("nan"),), (2.0,)], "x double")
    got = [r.p for r in xs.select(prob.exponential_cdf("x", 0.5).alias("p")).collect()]
    assert got[:2] == [0.0, 0.0] and got[2] is None and got[3] == pytest.approx(1 - math.exp(-1))


def _draws(spark, n, expr):
    return [r.d for r in spark.range(n).select(expr.alias("d")).collect()]


def test_keyed_draws_are_reproducible(spark):
    base = spark.range(5000)
    a = base.select("id", rnd.gaussian(0, 1, 11, F.col("id")).alias("d"))
    b = base.repartition(7).select("id", rnd.gaussian(0, 1, 11, F.col("id")).alias("d"))
    assert a.exceptAll(b).count() == 0
    c = base.select("id", rnd.gaussian(0, 1, 12, F.col("id")).alias("d"))
    assert a.exceptAll(c).count() == 5000


def test_poisson_draws(spark):
    n = 20000
    draws = _draws(spark, n, rnd.poisson(3.0, 5, F.col("id")))
    assert all(isinstance(d, int) and d >= 0 for d in draws)
    assert abs(sum(draws) / n - 3) <= 5 * math.sqrt(3 / n)
    for k in range(11):
        expected = n * math.exp(-3) * 3**k / math.factorial(k)
        assert abs(draws.count(k) - expected) <= 5 * math.sqrt(expected) + 5


def test_exponential_draws(spark):
    n = 20000
    draws = _draws(spark, n, rnd.exponential(0.5, 5, F.col("id")))
    assert all(0 < d < math.inf for d in draws)
    assert abs(sum(draws) / n - 2) <= 10 / math.sqrt(n)
    assert abs(sum(d <= 2 * math.log(2) for d in draws) / n - 0.5) <= 2.5 / math.sqrt(n)
    assert abs(sum(d > 6 for d in draws) / n - math.exp(-3)) <= 5 * math.sqrt(0.05 / n)


def test_gaussian_draws(spark):
    n = 100000
    draws = _draws(spark, n, rnd.gaussian(0.0, 1.0, 5, F.col("id")))
    mean = sum(draws) / n
    var = sum((d - mean) ** 2 for d in draws) / (n - 1)
    assert abs(mean) <= 5 / math.sqrt(n) and abs(var - 1) <= 5 * math.sqrt(2 / n)
    assert abs(sum(d < 0 for d in draws) / n - 0.5) <= 2.5 / math.sqrt(n)
    assert abs(sum(abs(d) > 1.96 for d in draws) / n - 0.05) <= 5 * math.sqrt(0.05 / n)


def test_uniform_vectors(spark, sf_mid):
    rows = plans.uniform_random_vector(spark, sf_mid).collect()
    values = [u for r in rows for u in r.u]
    n = len(values)
    assert all(0 < u < 1 for u in values)
    assert abs(sum(values) / n - 0.5) <= 5 * math.sqrt(1 / (12 * n))
    assert abs(sum(u < 0.1 for u in values) / n - 0.1) <= 1.5 / math.sqrt(n)
    assert all(len(set(r.u)) > 1 for r in rows if len(r.u) > 1)


def test_normal_sample_histogram(spark, sf_mid):
    bins = plans.normal_sample_histogram(spark, sf_mid).orderBy("bin").collect()
    n = plans.distinct_observations(spark, sf_mid).count()
    assert len(bins) == 100 and sum(b["count"] for b in bins) == n
    assert -7 <= bins[0].lo <= -1.5 and 1.5 <= bins[-1].hi <= 7
    phi = lambda x: 0.5 * (1 + math.erf(x / math.sqrt(2)))
    for b in bins:
        expected = n * (phi(b.hi) - phi(b.lo))
        assert abs(b["count"] - expected) <= 5 * math.sqrt(expected) + 5


def test_quantiles_rank_error(spark, odd_dir):
    got = plans.approx_value_quantiles(spark, odd_dir).collect()
    values = {}
    for r in plans.distinct_observations(spark, odd_dir).filter(stats.usable(F.col("x"))).collect():
        values.setdefault(r.series, []).append(r.x)
    assert {r.series for r in got} == set(values)
    for r in got:
        xs = sorted(values[r.series])
        n = len(xs)
        ranks = [i + 1 for i, x in enumerate(xs) if x == r.value]
        assert ranks and min(abs(k - r.p * n) for k in ranks) <= 0.01 * n + 1


def test_histogram_bins(spark):
    df = spark.createDataFrame([(float(x),) for x in range(11)], "x double")
    assert [r["count"] for r in binning.histogram(df, "x", 5).orderBy("bin").collect()] == [2, 2, 2, 2, 3]
    ends = spark.createDataFrame([(0.0,), (10.0,), (float("nan"),), (None,)], "x double")
    assert [r["count"] for r in binning.histogram(ends, "x", 5).orderBy("bin").collect()] == [1, 0, 0, 0, 1]
    const = spark.createDataFrame([(2.0,), (2.0,)], "x double")
    assert [r["count"] for r in binning.histogram(const, "x", 3).orderBy("bin").collect()] == [2, 0, 0]


def test_linspace_and_series(spark):
    df = spark.createDataFrame([("s", 0.0), ("s", 1.0), ("t", 5.0)], "series string, x double")
    grid = binning.grouped_linspace(df, "x", "series", 100)
    s = [r.x for r in grid.filter("series = 's'").orderBy("i").collect()]
    assert len(s) == 100 and s[0] == 0.0 and s[-1] == 1.0
    assert all(abs(x - i / 99) < 1e-15 for i, x in enumerate(s))
    assert {r.x for r in grid.filter("series = 't'").collect()} == {5.0}
    curves = binning.series_table(grid.filter("series = 's'"), {"square": F.pow("x", 2.0), "cube": F.pow("x", 3.0)})
    rows = curves.collect()
    assert len(rows) == 200
    assert {r.curve for r in rows} == {"square", "cube"}
    assert all(0 <= r.y <= 1 for r in rows)


SQL_CHECKED = [n[: -len("_SQL")].lower() for n in dir(plans) if n.endswith("_SQL") and not n.startswith("_")]


@pytest.mark.parametrize("name", SQL_CHECKED)
def test_plans_match_sql(spark, odd_dir, name):
    assert_same_rows(getattr(plans, name)(spark, odd_dir), getattr(plans, name.upper() + "_SQL"), odd_dir)


def test_random_plans_meet_checks(spark, odd_dir):
    n = plans.distinct_observations(spark, odd_dir).count()
    poisson = [r.draw for r in plans.poisson_random_column(spark, odd_dir).collect()]
    assert len(poisson) == n and abs(sum(poisson) / n - 3) <= 5 * math.sqrt(3 / n)
    expo = [r.draw for r in plans.exponential_random_column(spark, odd_dir).collect()]
    assert len(expo) == n and abs(sum(expo) / n - 2) <= 10 / math.sqrt(n)
    gauss = plans.gaussian_random_column(spark, odd_dir)
    assert gauss.count() == spark.read.parquet(f"{odd_dir}/vectors.parquet").count()


def test_fixed_bounds_histogram_and_uniform_vector(spark):
    df = spark.createDataFrame([(x,) for x in [-1.0, 0.0, 0.5, 1.0, 2.0]], "x double")
    rows = binning.histogram(df, "x", 2, bounds=(0.0, 1.0)).orderBy("bin").collect()
    assert [(r.lo, r.hi, r["count"]) for r in rows] == [(0.0, 0.5, 1), (0.5, 1.0, 2)]
    ids = spark.range(3).select(F.col("id"), rnd.uniform_vector(F.col("id"), 4, 9).alias("u"))
    got = {r.id: r.u for r in ids.collect()}
    assert all(len(u) == 4 and all(0 < x < 1 for x in u) for u in got.values())
    assert spark.range(1).select(rnd.uniform_vector(F.col("id"), 0, 9).alias("u")).first().u == []


def test_poisson_draws_with_a_large_mean(spark):
    from countwise.functions.random import poisson

    found = spark.range(400).select(poisson(50_000.0, 1, "id").alias("x")).agg(F.mean("x"), F.variance("x")).first()
    assert abs(found[0] - 50_000) < 5 * (50_000 / 400) ** 0.5
    assert 0.7 < found[1] / 50_000 < 1.4


def test_distribution_functions(spark):
    z = spark.range(-900, 900).select((F.col("id") / 100).alias("z"))
    assert all(r.p == pytest.approx(math.erfc(-r.z / math.sqrt(2)) / 2, abs=1e-15) for r in z.select("z", prob.normal_cdf("z").alias("p")).collect())
    assert spark.range(1).select(prob.normal_cdf(F.lit(float("inf"))), prob.normal_cdf(F.lit(float("-inf")))).first() == pytest.approx((1, 0), abs=1e-15)
    for mean in (0.01, 3.0, 150.0, 2000.0):
        below = lambda k: math.fsum(math.exp(i * math.log(mean) - mean - math.lgamma(i + 1)) for i in range(min(k, 5000) + 1))
        counts = spark.createDataFrame([(k,) for k in (-1, 0, 2, int(mean), int(mean + 5 * mean**0.5), 10**9)], "k int")
        assert all(r.p == pytest.approx(below(r.k), abs=1e-11) for r in counts.select("k", prob.poisson_cdf("k", mean).alias("p")).collect())


def test_running_totals_span_tasks(spark):
    rows = [("hot", i, i % 5) for i in range(3000)] + [("b", 1, 7), (None, 2, 1), (None, 1, 2)]
    df = spark.createDataFrame(rows, "g string, at long, w long").repartition(4)
    got = {(r.g, r.at): r.total for r in with_running_total(df.na.fill("", "g"), "g", "at", "w").collect()}
    assert got == {(g or "", at): sum(w for its, other, w in rows if its == g and other <= at) for g, at, _ in rows[-3:]} | {
        ("hot", i): sum(j % 5 for j in range(i + 1)) for i in range(3000)
    }


def plain_distance(values, family, param):
    def model(t):
        if family == "gaussian":
            return math.erfc(-(t - param) / math.sqrt(2)) / 2
        if family == "exponential":
            return -math.expm1(-param * t) if t > 0 else 0.0
        return math.fsum(math.exp(i * math.log(param) - param - math.lgamma(i + 1)) for i in range(int(min(t, 5000)) + 1)) if t >= 0 else 0.0

    gaps = [0.0]
    for value in set(values):
        gaps.append(abs(sum(v <= value for v in values) / len(values) - model(value)))
        gaps.append(abs(sum(v < value for v in values) / len(values) - model(value - 1 if family == "poisson" else value)))
    return max(gaps)


def test_model_distances_match_plain_sums(spark, odd_dir):
    series = {}
    for r in {r.obs_id: r for r in plans.observations(spark, odd_dir).collect()}.values():
        series.setdefault(r.series, []).append(r)
    got = {r.series: r for r in plans.series_model_distance(spark, odd_dir).collect()}
    models = [m for m in plans.series_models(spark, odd_dir).collect() if m.family in ("poisson", "exponential", "gaussian")]
    assert set(got) == {m.series for m in models}
    for m in models:
        values = [float(v) for v in (r.k if m.family == "poisson" else r.x for r in series.get(m.series, [])) if v is not None and v == v]
        assert got[m.series].n == len(values)
        if values and math.isfinite(m.param) and (m.family == "gaussian" or m.param > 0):
            assert got[m.series].distance == pytest.approx(plain_distance(values, m.family, m.param), abs=1e-12)
        else:
            assert got[m.series].distance is None


def test_models_without_values_or_distribution(spark):
    values = spark.createDataFrame([("a", 1.0), ("b", float("nan"))], "series string, value double")
    models = spark.createDataFrame([("a", "exponential", 0.0), ("b", "gaussian", 1.0), ("c", "poisson", 2.0), ("d", "other", 1.0)], "series string, family string, param double")
    got = {r.series: (r.n, r.distance) for r in stats.model_distance(values, models).collect()}
    assert got == {"a": (1, None), "b": (0, None), "c": (0, None)}


def test_bootstrap_intervals_cover_the_mean(spark):
    noise = rnd.gaussian(0.0, 1.0, 5, "id")
    rows = spark.range(200 * 60).select("id", (F.col("id") % 200).cast("string").alias("series"), (noise + 3).alias("x")).cache()
    got = stats.bootstrap_means(rows, "x", "series", "id").collect()
    assert len(got) == 200 and all(r.n == 60 and r.low < r.mean < r.high for r in got)
    assert 0.88 <= sum(r.low <= 3 <= r.high for r in got) / 200 <= 0.99
    again = {r.series: r for r in stats.bootstrap_means(rows.repartition(5, "x"), "x", "series", "id").collect()}
    assert all(again[r.series].low == pytest.approx(r.low, rel=1e-9) and again[r.series].high == pytest.approx(r.high, rel=1e-9) for r in got)


def test_bootstrap_of_single_and_missing_values(spark):
    rows = spark.createDataFrame([(1, "one", 4.0), (2, "none", None), (3, "none", float("inf")), (4, None, 2.0)], "id long, series string, x double")
    assert [tuple(r) for r in stats.bootstrap_means(rows, "x", "series", "id").collect()] == [("one", 1, 4.0, 4.0, 4.0)]
