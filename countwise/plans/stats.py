"""Statistics, probability scoring, random columns and chart tables over
``observations`` (obs_id, series, observed_at, k, x), ``series_models``
(series, family, param, note) and ``vectors``.

Observations repeated with the same ``obs_id`` are copies and count once;
series names compare exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.functions import random as rnd
from countwise.functions.probability import exponential_cdf, poisson_pmf as pmf
from countwise.operators import binning, sketches, stats
from countwise.session import table_path

HISTOGRAM_BINS = 100
GRID_POINTS = 100
QUANTILES = (0.01, 0.5, 0.99)
QUANTILE_ACCURACY = 10000
RANDOM_SEED = 42
POISSON_MEAN = 3.0
EXPONENTIAL_RATE = 0.5


def observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The observations table."""
    return spark.read.parquet(table_path(tables_dir, "observations"))


def distinct_observations(spark: SparkSession, tables_dir: str, keep=None) -> DataFrame:
    """One row per ``obs_id``; rows sharing an id are copies.

    ``keep`` filters rows before the copies are dropped.  As copies are equal,
    that gives the same rows as filtering afterwards, but rows that are not
    needed never reach the shuffle, and null tests reach the Parquet scan.
    """
    obs = observations(spark, tables_dir)
    if keep is not None:
        obs = obs.filter(keep)
    return obs.dropDuplicates(["obs_id"])


def series_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-series model table."""
    return spark.read.parquet(table_path(tables_dir, "series_models"))


def _modelled(spark: SparkSession, tables_dir: str, family: str, keep) -> DataFrame:
    models = series_models(spark, tables_dir).filter(F.col("family") == F.lit(family))
    return distinct_observations(spark, tables_dir, keep).join(models.select("series", "param"), "series")


def mean_and_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series: count, mean and sample variance of its measurements."""
    observed = distinct_observations(spark, tables_dir, stats.usable(F.col("x")))
    return stats.mean_and_variance(observed, "x", "series")


def poisson_pmf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per count of a Poisson-modelled series: its probability under the model."""
    scored = _modelled(spark, tables_dir, "poisson", F.col("k").isNotNull())
    return scored.select("obs_id", "series", "k", pmf(F.col("k"), F.col("param")).alias("pmf"))


def exponential_interval_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per measurement of an exponentially modelled series: P(0 < X <= x)."""
    scored = _modelled(spark, tables_dir, "exponential", F.col("x").isNotNull())
    return scored.select("obs_id", "series", "x", exponential_cdf(F.col("x"), F.col("param")).alias("p"))


def poisson_moment_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per Poisson-modelled series: observed mean and variance beside the model."""
    counts = distinct_observations(spark, tables_dir, F.col("k").isNotNull()).select(
        "series", F.col("k").cast("double").alias("k")
    )
    return stats.moment_check(
        counts, "k", series_models(spark, tables_dir), "poisson", F.col("param"), F.col("param")
    )


def exponential_moment_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exponentially modelled series: observed mean and variance beside the model."""
    return stats.moment_check(
        distinct_observations(spark, tables_dir, stats.usable(F.col("x"))),
        "x",
        series_models(spark, tables_dir),
        "exponential",
        F.lit(1.0) / F.col("param"),
        F.lit(1.0) / (F.col("param") * F.col("param")),
    )


def mean_bootstrap_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series: the mean of its measurements, and how sure it is by a thousand random resamples."""
    observed = distinct_observations(spark, tables_dir, F.col("x").isNotNull())
    return stats.bootstrap_means(observed, "x", "series", "obs_id", seed=RANDOM_SEED)


def series_model_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per modelled series: the largest gap between its observed and its modelled distribution."""
    models = series_models(spark, tables_dir)
    poisson = models.where("family = 'poisson'").select("series", F.lit(True).alias("counted"))
    values = distinct_observations(spark, tables_dir).join(poisson, "series", "left")
    value = F.when(F.col("counted"), F.col("k").cast("double")).otherwise(F.col("x"))
    return stats.model_distance(values.select("series", value.alias("value")), models)


def series_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series: a 100-bin histogram over its own range."""
    observed = distinct_observations(spark, tables_dir, binning.finite(F.col("x")))
    return binning.grouped_histogram(observed, "x", "series", HISTOGRAM_BINS)


def approx_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series: approximate 1st, 50th and 99th percentiles."""
    values = distinct_observations(spark, tables_dir, stats.usable(F.col("x")))
    return sketches.grouped_quantiles(values, "x", "series", QUANTILES, QUANTILE_ACCURACY)


def linspace_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series: 100 even points over its measurement range."""
    return binning.grouped_linspace(observations(spark, tables_dir), "x", "series", GRID_POINTS)


def power_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series: squares and cubes over its 100-point grid, in long form."""
    grid = binning.grouped_linspace(observations(spark, tables_dir), "x", "series", GRID_POINTS)
    curves = {"square": F.pow("x", F.lit(2.0)), "cube": F.pow("x", F.lit(3.0))}
    return binning.series_table(grid, curves).select("series", "i", "x", "curve", "y")


def normal_sample_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One keyed standard normal draw per observation, in 100 bins over its range."""
    ids = distinct_observations(spark, tables_dir).select("obs_id")
    draws = ids.select(rnd.gaussian(0.0, 1.0, RANDOM_SEED, F.col("obs_id"), name="normal_sample").alias("z"))
    return binning.histogram(draws, "z", HISTOGRAM_BINS)


def poisson_random_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per observation: a keyed Poisson(3) draw."""
    ids = distinct_observations(spark, tables_dir).select("obs_id")
    return ids.select("obs_id", rnd.poisson(POISSON_MEAN, RANDOM_SEED, F.col("obs_id")).cast("int").alias("draw"))


def exponential_random_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per observation: a keyed exponential draw at rate 0.5."""
    ids = distinct_observations(spark, tables_dir).select("obs_id")
    return ids.select("obs_id", rnd.exponential(EXPONENTIAL_RATE, RANDOM_SEED, F.col("obs_id")).alias("draw"))


def gaussian_random_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector row: a keyed standard normal draw."""
    vecs = spark.read.parquet(table_path(tables_dir, "vectors")).select("vec_id")
    return vecs.select("vec_id", rnd.gaussian(0.0, 1.0, RANDOM_SEED, F.col("vec_id")).alias("draw"))


def uniform_random_vector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector: keyed uniform draws, one per element."""
    vecs = spark.read.parquet(table_path(tables_dir, "vectors")).filter(F.col("v").isNotNull())
    return vecs.select("vec_id", rnd.uniform_vector_like("v", RANDOM_SEED, F.col("vec_id")).alias("u"))


# DuckDB checks.
_DISTINCT_OBS = "(SELECT DISTINCT ON (obs_id) * FROM observations)"

MEAN_AND_VARIANCE_SQL = f"""
SELECT series, count(*)::BIGINT AS n, avg(x) AS mean, var_samp(x) AS variance
FROM {_DISTINCT_OBS} WHERE x IS NOT NULL AND NOT isnan(x) GROUP BY series
"""

POISSON_PMF_SQL = f"""
SELECT o.obs_id, o.series, o.k,
  CASE WHEN o.k < 0 THEN 0.0 ELSE exp(o.k * ln(m.param) - m.param - lgamma(o.k + 1)) END AS pmf
FROM {_DISTINCT_OBS} o JOIN series_models m ON o.series = m.series
WHERE m.family = 'poisson' AND o.k IS NOT NULL
"""

EXPONENTIAL_INTERVAL_PROBABILITY_SQL = f"""
SELECT o.obs_id, o.series, o.x,
  CASE WHEN isnan(o.x) THEN NULL WHEN o.x <= 0 THEN 0.0 ELSE 1 - exp(-m.param * o.x) END AS p
FROM {_DISTINCT_OBS} o JOIN series_models m ON o.series = m.series
WHERE m.family = 'exponential' AND o.x IS NOT NULL
"""

POISSON_MOMENT_CHECK_SQL = f"""
SELECT m.series, count(o.k)::BIGINT AS n, avg(o.k::DOUBLE) AS mean, var_samp(o.k::DOUBLE) AS variance,
       m.param AS model_mean, m.param AS model_variance
FROM series_models m LEFT JOIN {_DISTINCT_OBS} o ON o.series = m.series
WHERE m.family = 'poisson' GROUP BY m.series, m.param
"""

EXPONENTIAL_MOMENT_CHECK_SQL = f"""
SELECT m.series, count(o.x)::BIGINT AS n, avg(o.x) AS mean, var_samp(o.x) AS variance,
       1.0 / m.param AS model_mean, 1.0 / (m.param * m.param) AS model_variance
FROM series_models m
LEFT JOIN (SELECT * FROM {_DISTINCT_OBS} WHERE x IS NOT NULL AND NOT isnan(x)) o ON o.series = m.series
WHERE m.family = 'exponential' GROUP BY m.series, m.param
"""

_RANGES = """
vals AS (SELECT series, x FROM {src} WHERE x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x)),
r AS (SELECT series, min(x) AS lo, max(x) AS hi FROM vals GROUP BY series)
"""

SERIES_HISTOGRAM_SQL = f"""
WITH {_RANGES.format(src=_DISTINCT_OBS)},
b AS (SELECT v.series, CASE WHEN r.hi = r.lo THEN 0
        ELSE least(floor((v.x - r.lo) / ((r.hi - r.lo) / {HISTOGRAM_BINS})), {HISTOGRAM_BINS - 1}) END::INTEGER AS bin
      FROM vals v JOIN r USING (series)),
c AS (SELECT series, bin, count(*) AS n FROM b GROUP BY ALL)
SELECT r.series, g.bin::INTEGER AS bin, r.lo + g.bin * ((r.hi - r.lo) / {HISTOGRAM_BINS}) AS lo,
       r.lo + (g.bin + 1) * ((r.hi - r.lo) / {HISTOGRAM_BINS}) AS hi, coalesce(c.n, 0)::BIGINT AS count
FROM r CROSS JOIN range({HISTOGRAM_BINS}) AS g(bin) LEFT JOIN c ON c.series = r.series AND c.bin = g.bin
"""

LINSPACE_GRID_SQL = f"""
WITH {_RANGES.format(src="observations")}
SELECT series, g.i::BIGINT AS i,
  CASE WHEN g.i = 0 THEN lo WHEN g.i = {GRID_POINTS - 1} THEN hi
       ELSE lo + g.i * (hi - lo) / {GRID_POINTS - 1} END AS x
FROM r CROSS JOIN range({GRID_POINTS}) AS g(i)
"""

POWER_SERIES_SQL = f"""
WITH grid AS ({LINSPACE_GRID_SQL})
SELECT series, i, x, 'square' AS curve, pow(x, 2) AS y FROM grid
UNION ALL
SELECT series, i, x, 'cube' AS curve, pow(x, 3) AS y FROM grid
"""
