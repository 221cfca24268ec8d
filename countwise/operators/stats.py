"""Moment summaries per group, and model checks against them.

``avg`` and ``var_samp`` are algebraic aggregates (count, mean and squared
deviation merged pairwise), so they run partial-then-final and a hot group
costs one shuffle row per task.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countwise.functions.probability import exponential_cdf, normal_cdf, poisson_cdf
from countwise.operators.ranking import with_running_total


def usable(c: Column) -> Column:
    """Neither null nor NaN (infinities and outliers are kept)."""
    return c.isNotNull() & ~F.isnan(c)


def mean_and_variance(df: DataFrame, value_col: str, by: str) -> DataFrame:
    """``by, n, mean, variance`` over usable values; groups without one are left out."""
    values = df.filter(usable(F.col(value_col)))
    return values.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(value_col).alias("mean"),
        F.var_samp(value_col).alias("variance"),
    )


def moment_check(
    values: DataFrame,
    value_col: str,
    models: DataFrame,
    family: str,
    model_mean: Column,
    model_variance: Column,
    by: str = "series",
) -> DataFrame:
    """Observed moments of every modelled group beside the model's moments.

    One row per model of ``family`` (``by``, ``param``), even without data:
    ``n`` is then 0 and the moments null.  ``model_mean`` and
    ``model_variance`` are expressions of ``param``.
    """
    observed = mean_and_variance(values, value_col, by)
    chosen = models.filter(F.col("family") == F.lit(family)).select(by, "param")
    return chosen.join(observed, by, "left").select(
        by,
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        "mean",
        "variance",
        model_mean.cast("double").alias("model_mean"),
        model_variance.cast("double").alias("model_variance"),
    )


def model_distance(values: DataFrame, models: DataFrame, value_col: str = "value", by: str = "series") -> DataFrame:
    """``by, family, n, distance``: the largest gap between observed and modelled distribution.

    The distance is the least upper bound of |S(t) - M(t)|, where S is the share of
    values up to t and M the model's probability of it.  ``models`` has one row per
    ``by`` with a ``family`` (``poisson`` with its mean, ``exponential`` with its rate,
    ``gaussian`` with its mean and spread 1) and ``param``.  ``distance`` is null
    without values and for parameters that define no distribution.
    """
    param, value, family = F.col("param"), F.col("value"), F.col("family")
    defined = usable(param) & (F.abs(param) != F.lit(float("inf"))) & ((family == "gaussian") | (param > 0))
    models = models.where(family.isin("poisson", "exponential", "gaussian")).select(by, "family", "param", defined.alias("defined"))
    counts = values.where(usable(F.col(value_col).cast("double"))).select(by, F.col(value_col).cast("double").alias("value"))
    # copies of a value are one step of S
    counts = counts.join(models.select(by), by, "left_semi").groupBy(by, "value").agg(F.count("*").alias("copies"))
    sizes = counts.groupBy(by).agg(F.sum("copies").alias("n"))
    steps = with_running_total(counts, by, "value", "copies", "up_to").join(sizes, by).join(models.where("defined"), by)
    continuous = F.when(family == "exponential", exponential_cdf(value, param)).when(family == "gaussian", normal_cdf(value - param))
    # both functions are constant or M rises between two values, so the gaps at and just below each value suffice
    at, below = F.coalesce(continuous, poisson_cdf(value, param)), F.coalesce(continuous, poisson_cdf(value - 1, param))
    gap = F.greatest(F.abs(F.col("up_to") / F.col("n") - at), F.abs((F.col("up_to") - F.col("copies")) / F.col("n") - below))
    found = steps.groupBy(by).agg(F.max(gap).alias("distance"))
    return models.join(sizes, by, "left").join(found, by, "left").select(by, "family", F.coalesce("n", F.lit(0)).alias("n"), "distance")


def bootstrap_means(df: DataFrame, value_col: str, by: str, key: str, resamples: int = 1000, seed: int = 0) -> DataFrame:
    """``by, n, mean, low, high``: the mean of each group and a 95 % interval for it.

    Each of ``resamples`` resamples takes every value a random number of times, Poisson
    distributed with mean 1; the interval holds the middle 95 % of their means.
    The draws depend on ``seed``, the row's unique ``key`` and the resample alone, so
    any partitioning gives the same interval.  Tasks send two sums per group and
    resample, however many rows a group has.  Rows without a group or a finite value are left out.
    """
    chances = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(18)])

    def mixed(values: np.ndarray) -> np.ndarray:
        """Scramble 64-bit integers one to one, so that every bit depends on all others."""
        for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
            values = (values ^ (values >> np.uint64(30))) * np.uint64(factor)
        return values ^ (values >> np.uint64(31))

    def resample(batches):
        groups: dict = {}
        draws = mixed(np.arange(resamples, dtype=np.uint64) + np.uint64(seed << 32))
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                names, values = part.column("name").dictionary_encode(), part.column("value").to_numpy()
                uniform = (mixed(part.column("key").to_numpy().view(np.uint64)[:, None] + draws) >> np.uint64(11)) / float(1 << 53)
                times = np.searchsorted(chances, uniform).astype(float)
                codes = names.indices.to_numpy()
                for code, name in enumerate(names.dictionary.to_pylist()):
                    mine = codes == code
                    sums = groups.setdefault(name, np.zeros((2, resamples)))
                    sums += times[mine].sum(axis=0), values[mine] @ times[mine]
        for name, (taken, total) in groups.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * resamples), pa.array(np.arange(resamples)), pa.array(taken), pa.array(total)], ["name", "resample", "taken", "total"]
            )

    values = df.where(usable(F.col(value_col)) & (F.abs(value_col) < float("inf")) & F.col(by).isNotNull())
    means = values.groupBy(by).agg(F.count("*").alias("n"), F.avg(value_col).alias("mean"))
    keyed = values.select(F.col(by).alias("name"), F.xxhash64(key).alias("key"), F.col(value_col).cast("double").alias("value"))
    sums = keyed.mapInArrow(resample, "name string, resample bigint, taken double, total double")
    sums = sums.groupBy("name", "resample").agg(F.sum("taken").alias("taken"), F.sum("total").alias("total")).where("taken > 0")
    ends = sums.groupBy("name").agg(F.percentile(F.col("total") / F.col("taken"), F.array(F.lit(0.025), F.lit(0.975))).alias("ends"))
    return means.join(ends.withColumnRenamed("name", by), by).select(by, "n", "mean", F.col("ends")[0].alias("low"), F.col("ends")[1].alias("high"))
