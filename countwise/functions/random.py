"""Reproducible random columns keyed by row identity.

``F.rand(seed)`` depends on how rows fall into partitions, so a rerun after a
lost executor or a different partitioning gives other numbers.  Here every
draw is a function of (seed, draw name, key columns) only: the 64-bit
``xxhash64`` of those values, of which the top 52 bits ``h`` give the uniform
``u = (h + 0.5) / 2^52``, strictly between 0 and 1.  Distributions are built
from ``u`` by inverse transforms, all as JVM expressions.  Keys must be unique
for draws to be independent.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_52 = float(2**52)
# Largest Poisson mean whose inverse-CDF table is built (about mean + 40 sd entries);
# draws with larger means are sums of draws with smaller ones.
MAX_POISSON_MEAN = 1_000.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def keyed_uniform(seed: int, name: str, *keys: Column | str) -> Column:
    """Uniform on (0, 1), a pure function of seed, name and keys."""
    if not keys:
        raise ValueError("at least one key column is needed")
    h = F.xxhash64(F.lit(int(seed)), F.lit(str(name)), *[_col(k) for k in keys])
    return (F.shiftrightunsigned(h, 12).cast("double") + F.lit(0.5)) / F.lit(_TWO_POW_52)


def poisson_cdf_table(lam: float) -> list[float]:
    """P(X <= k) for k = 0, 1, ... until the remaining mass is below 1e-17."""
    if not 0 < lam <= MAX_POISSON_MEAN:
        raise ValueError(f"Poisson mean must be in (0, {MAX_POISSON_MEAN}]")
    table, total, k = [], 0.0, 0
    limit = int(lam + 40 * math.sqrt(lam) + 40)
    while k <= limit:
        total += math.exp(k * math.log(lam) - lam - math.lgamma(k + 1))
        table.append(min(total, 1.0))
        if 1.0 - total < 1e-17 and k > lam:
            break
        k += 1
    return table


def poisson(lam: float, seed: int, *keys: Column | str, name: str = "poisson") -> Column:
    """Poisson(``lam``) integer draws by inverse CDF: the number of CDF steps below ``u``.

    A large mean is split evenly over several keyed draws, whose sum is returned.
    """
    draws = max(1, math.ceil(lam / MAX_POISSON_MEAN))
    cdf = F.array(*[F.lit(c) for c in poisson_cdf_table(lam / draws)])
    below = lambda u: F.aggregate(cdf, F.lit(0), lambda acc, c: acc + F.when(c < u, F.lit(1)).otherwise(F.lit(0)))
    if draws == 1:
        return below(keyed_uniform(seed, name, *keys))
    parts = F.sequence(F.lit(1), F.lit(draws))
    return F.aggregate(parts, F.lit(0), lambda acc, part: acc + below(keyed_uniform(seed, name, *keys, part)))


def exponential(rate: float, seed: int, *keys: Column | str, name: str = "exponential") -> Column:
    """Exponential draws with the given rate (mean ``1/rate``)."""
    if rate <= 0:
        raise ValueError("rate must be positive")
    u = keyed_uniform(seed, name, *keys)
    return -F.log1p(-u) / F.lit(float(rate))


def gaussian(mu: float, sigma: float, seed: int, *keys: Column | str, name: str = "gaussian") -> Column:
    """Normal draws by the Box-Muller transform of two keyed uniforms."""
    u1 = keyed_uniform(seed, f"{name}/radius", *keys)
    u2 = keyed_uniform(seed, f"{name}/angle", *keys)
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
    return F.lit(float(mu)) + F.lit(float(sigma)) * z


def uniform_vector_like(v: Column | str, seed: int, key: Column | str, name: str = "uniform_vector") -> Column:
    """As long as ``v``: element ``j`` is a uniform keyed by (key, j)."""
    key = _col(key)
    return F.transform(_col(v), lambda x, j: keyed_uniform(seed, name, key, j))


def uniform_vector(key: Column | str, n: int | Column, seed: int, name: str = "uniform_vector") -> Column:
    """``n`` uniforms; element ``j`` is keyed by (key, j).  Empty when ``n`` is 0."""
    key = _col(key)
    size = n if isinstance(n, Column) else F.lit(int(n))
    slots = F.array_repeat(F.lit(0), size)
    return F.transform(slots, lambda _, j: keyed_uniform(seed, name, key, j))
