"""Probability formulas as column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact ln(k!) below this k; Stirling's series from here on.
_STIRLING_FROM = 21
# ln(k!) for k = 0 .. 20, computed from the gamma function.
_LOG_FACTORIAL = [math.lgamma(k + 1) for k in range(_STIRLING_FROM)]


def _col(c: Column | str | float) -> Column:
    if isinstance(c, Column):
        return c
    return F.col(c) if isinstance(c, str) else F.lit(float(c))


def log_factorial(k: Column | str) -> Column:
    """ln(k!) for integers k >= 0, accurate to about 1e-15 relative.

    Spark has no ``lgamma`` and ``factorial`` stops at 20, so large k use
    Stirling's series ln k! = k ln k - k + ln(2 pi k)/2 + 1/(12k) - 1/(360k^3)
    + 1/(1260k^5) - 1/(1680k^7).
    """
    k = _col(k)
    n = k.cast("double")
    stirling = (
        n * F.log(n)
        - n
        + F.lit(0.5) * F.log(F.lit(2.0 * math.pi) * n)
        + F.lit(1.0) / (F.lit(12.0) * n)
        - F.lit(1.0) / (F.lit(360.0) * F.pow(n, 3))
        + F.lit(1.0) / (F.lit(1260.0) * F.pow(n, 5))
        - F.lit(1.0) / (F.lit(1680.0) * F.pow(n, 7))
    )
    table = F.array(*[F.lit(v) for v in _LOG_FACTORIAL])
    return F.when(k < F.lit(_STIRLING_FROM), F.get(table, k.cast("int"))).otherwise(stirling)


def poisson_pmf(k: Column | str, lam: Column | str | float) -> Column:
    """e^-lam lam^k / k!, computed in logs; 0 for negative k."""
    k, lam = _col(k), _col(lam)
    logp = k.cast("double") * F.log(lam) - lam - log_factorial(k)
    return (
        F.when(k.isNull() | lam.isNull(), F.lit(None).cast("double"))
        .when(k < F.lit(0), F.lit(0.0))
        .when(lam == F.lit(0.0), F.when(k == F.lit(0), F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.exp(logp))
    )


def exponential_cdf(x: Column | str, rate: Column | str | float) -> Column:
    """P(0 < X <= x) = 1 - e^(-rate x) for x > 0, 0 for x <= 0, null for NaN."""
    x, rate = _col(x), _col(rate)
    return (
        F.when(x.isNull() | F.isnan(x), F.lit(None).cast("double"))
        .when(x <= F.lit(0.0), F.lit(0.0))
        .otherwise(-F.expm1(-rate * x))
    )


def exponential_interval(lo: Column | str | float, hi: Column | str | float, rate: Column | str | float) -> Column:
    """P(lo < X < hi) for an exponential with the given rate; bounds below 0 become 0."""
    lo, hi, rate = (_col(c) for c in (lo, hi, rate))
    lo0 = F.greatest(lo, F.lit(0.0))
    hi0 = F.greatest(hi, F.lit(0.0))
    return F.greatest(F.exp(-rate * lo0) - F.exp(-rate * hi0), F.lit(0.0))


def poisson_cdf(k: Column | str, lam: Column | str | float) -> Column:
    """P(X <= k) for a Poisson variable with mean ``lam`` > 0; 0 for negative k.

    Adds up the probabilities within twelve standard deviations of the mean; those
    outside amount to less than 1e-20.
    """
    k, lam = _col(k).cast("double"), _col(lam)
    reach = F.lit(12.0) * F.sqrt(lam)
    low = F.greatest(F.floor(lam - reach), F.lit(0)).cast("bigint")
    high = F.least(k, F.ceil(lam + reach) + F.lit(40)).cast("bigint")
    first = poisson_pmf(low, lam)
    start = F.struct(first.alias("term"), first.alias("total"))

    def add(state: Column, i: Column) -> Column:
        term = state["term"] * lam / i
        return F.struct(term.alias("term"), (state["total"] + term).alias("total"))

    steps = F.when(high > low, F.sequence(low + F.lit(1), high)).otherwise(F.array().cast("array<bigint>"))
    return F.when(k < low, F.lit(0.0)).otherwise(F.least(F.aggregate(steps, start, add, lambda state: state["total"]), F.lit(1.0)))


def poisson_log_pmf(k: Column | str, lam: Column | str) -> Column:
    """ln P(X = k) for a Poisson variable with mean ``lam`` > 0 and integers k >= 0."""
    k, lam = _col(k).cast("double"), _col(lam)
    return k * F.log(lam) - lam - log_factorial(k)


def poisson_log_tail(k: Column | str, lam: Column | str) -> Column:
    """ln P(X >= k) for a Poisson variable with mean ``lam`` > 0 and integers k above the mean.

    The logarithm stays exact where the probability itself is too small for a double.
    """
    k, lam = _col(k).cast("double"), _col(lam)
    # terms relative to P(X = k); those left out amount to less than 1e-20
    steps = F.sequence(F.lit(1), (F.ceil(F.lit(12.0) * F.sqrt(k)) + F.lit(40)).cast("int"))
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total"))

    def add(state: Column, i: Column) -> Column:
        term = state["term"] * lam / (k + i)
        return F.struct(term.alias("term"), (state["total"] + term).alias("total"))

    return poisson_log_pmf(k, lam) + F.log(F.aggregate(steps, start, add, lambda state: state["total"]))


# Numerator and denominator of the upper tail of the standard normal distribution over its
# density, highest power first (J. F. Hart and others, Computer Approximations, 1968).
_TAIL_ABOVE = [
    3.52624965998911e-02, 0.700383064443688, 6.37396220353165, 33.912866078383, 112.079291497871, 221.213596169931, 220.206867912376,
]
_TAIL_BELOW = [
    8.83883476483184e-02, 1.75566716318264, 16.064177579207, 86.7807322029461, 296.564248779674, 637.333633378831, 793.826512519948,
    440.413735824752,
]


def normal_cdf(z: Column | str) -> Column:
    """P(Z <= z) for a standard normal variable, accurate to about 1e-15."""
    z = _col(z)
    # the tail beyond 8.3 is below 1e-16
    far = F.least(F.abs(z), F.lit(8.3))

    def polynomial(coefficients: list[float]) -> Column:
        value = F.lit(coefficients[0])
        for coefficient in coefficients[1:]:
            value = value * far + F.lit(coefficient)
        return value

    tail = F.exp(-far * far / F.lit(2.0)) * polynomial(_TAIL_ABOVE) / polynomial(_TAIL_BELOW)
    return F.when(z > F.lit(0.0), F.lit(1.0) - tail).otherwise(tail)
