"""Vector operations on ``array<double>`` columns, one vector per row.

Every function returns a native Column built from Spark's higher-order array
functions (``transform``, ``zip_with``, ``aggregate``, ``filter``), so nothing
leaves the JVM and no row is shuffled.  Indices are 0-based and ranges
inclusive.  Arithmetic follows IEEE doubles: NaN and infinities propagate, and
a null element gives a null result element (or a null scalar for reductions).
Out-of-range indices give a null vector instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Doubles at least this large in magnitude are whole numbers already.
_EXACT_INTEGER_LIMIT = 2.0**52


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zeros(n: int | Column) -> Column:
    """A vector of ``n`` zeros."""
    size = n if isinstance(n, Column) else F.lit(int(n))
    return F.array_repeat(F.lit(0.0), size)


def zeros_like(v: Column | str) -> Column:
    """Zeros as long as ``v`` (null for a null ``v``)."""
    v = _col(v)
    return F.transform(v, lambda x: F.lit(0.0))


def vector(*cols: Column | str) -> Column:
    """A vector from scalar columns."""
    return F.array(*[_col(c).cast("double") for c in cols])


def element(v: Column | str, i: int) -> Column:
    """Element ``i`` (negative counts from the end); null when out of range."""
    v = _col(v)
    if i >= 0:
        return F.get(v, F.lit(i))
    return F.get(v, F.size(v) + F.lit(i))


def set_element(v: Column | str, i: int, value: float) -> Column:
    """``v`` with element ``i`` (from 0) replaced; null when ``v`` is too short."""
    if i < 0:
        raise ValueError("element numbers start at 0")
    v = _col(v)
    replaced = F.transform(v, lambda x, j: F.when(j == F.lit(i), F.lit(float(value))).otherwise(x))
    return F.when(F.size(v) > F.lit(i), replaced)


def fill_slice(v: Column | str, lo: int, hi: int, value: float) -> Column:
    """``v`` with indices ``lo..hi`` (inclusive) set to ``value``; null when out of range."""
    v = _col(v)
    filled = F.transform(
        v, lambda x, j: F.when(j.between(F.lit(lo), F.lit(hi)), F.lit(float(value))).otherwise(x)
    )
    return F.when(F.size(v) > F.lit(hi), filled)


def assign_slice(v: Column | str, lo: int, hi: int, source) -> Column:
    """``v`` with indices ``lo..hi`` (inclusive) copied from ``source`` in order.

    ``source`` is a list of floats or an array column of length ``hi - lo + 1``.
    """
    v = _col(v)
    if isinstance(source, (list, tuple)):
        if len(source) != hi - lo + 1:
            raise ValueError("source length must equal the range length")
        src = F.array(*[F.lit(float(x)) for x in source])
    else:
        src = _col(source)
    assigned = F.transform(
        v, lambda x, j: F.when(j.between(F.lit(lo), F.lit(hi)), F.get(src, j - F.lit(lo))).otherwise(x)
    )
    return F.when(F.size(v) > F.lit(hi), assigned)


def shift(v: Column | str, c: float) -> Column:
    """Add ``c`` to every element (subtract with a negative ``c``)."""
    return F.transform(_col(v), lambda x: x + F.lit(float(c)))


def scale(v: Column | str, c: float) -> Column:
    """Multiply every element by ``c``."""
    return F.transform(_col(v), lambda x: x * F.lit(float(c)))


def power(v: Column | str, p: float) -> Column:
    """Raise every element to the power ``p``."""
    return F.transform(_col(v), lambda x: F.pow(x, F.lit(float(p))))


def total(v: Column | str) -> Column:
    """Sum of the elements; 0 for an empty vector, null if an element is null."""
    return F.aggregate(_col(v), F.lit(0.0), lambda acc, x: acc + x)


def norm(v: Column | str, p: float = 2.0) -> Column:
    """The p-norm; 0 for an empty vector, null if an element is null."""
    v = _col(v)
    if p == 1:
        return F.aggregate(v, F.lit(0.0), lambda acc, x: acc + F.abs(x))
    if p == 2:
        return F.sqrt(F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x * x))
    summed = F.aggregate(v, F.lit(0.0), lambda acc, x: acc + F.pow(F.abs(x), F.lit(float(p))))
    return F.pow(summed, F.lit(1.0 / p))


def add(a: Column | str, b: Column | str) -> Column:
    """Elementwise ``a + b``."""
    return F.zip_with(_col(a), _col(b), lambda x, y: x + y)


def subtract(a: Column | str, b: Column | str) -> Column:
    """Elementwise ``a - b``."""
    return F.zip_with(_col(a), _col(b), lambda x, y: x - y)


def multiply(a: Column | str, b: Column | str) -> Column:
    """Elementwise ``a * b``."""
    return F.zip_with(_col(a), _col(b), lambda x, y: x * y)


def less_than(a: Column | str, b: Column | str) -> Column:
    """Elementwise ``a < b`` with IEEE rules: any comparison with NaN is false."""

    def lt(x: Column, y: Column) -> Column:
        return (
            F.when(x.isNull() | y.isNull(), F.lit(None).cast("boolean"))
            .when(F.isnan(x) | F.isnan(y), F.lit(False))
            .otherwise(x < y)
        )

    return F.zip_with(_col(a), _col(b), lt)


def dot(a: Column | str, b: Column | str) -> Column:
    """Inner product; 0 for empty vectors, null if an element is null."""
    return total(multiply(a, b))


def _has_null(v: Column) -> Column:
    return F.exists(v, lambda x: x.isNull())


def maximum(v: Column | str) -> Column:
    """Largest element (NaN above everything); null if empty or an element is null."""
    v = _col(v)
    return F.when(~_has_null(v), F.array_max(v))


def argmax(v: Column | str) -> Column:
    """0-based position of the first largest element, as ``int``."""
    v = _col(v)
    pos = F.array_position(v, F.array_max(v)) - F.lit(1)
    return F.when(~_has_null(v) & (F.size(v) > 0), pos.cast("int"))


def _round(x: Column, rounded: Column) -> Column:
    # Keep NaN, infinities, huge values and signed zeros as they are; otherwise
    # round and restore the sign of a negative result that rounds to zero.
    whole = rounded.cast("double")
    return (
        F.when(x.isNull(), F.lit(None).cast("double"))
        .when(F.isnan(x) | (F.abs(x) >= F.lit(_EXACT_INTEGER_LIMIT)) | (x == F.lit(0.0)), x)
        .when((whole == F.lit(0.0)) & (x < F.lit(0.0)), F.lit(-0.0))
        .otherwise(whole)
    )


def ceil(v: Column | str) -> Column:
    """Round every element up, as doubles."""
    return F.transform(_col(v), lambda x: _round(x, F.ceil(x)))


def floor(v: Column | str) -> Column:
    """Round every element down, as doubles."""
    return F.transform(_col(v), lambda x: _round(x, F.floor(x)))


def sort_values(v: Column | str) -> Column:
    """Ascending: -inf, numbers, +inf, NaN, then nulls."""
    return F.array_sort(_col(v))


def to_sparse_entries(v: Column | str) -> Column:
    """Map from 0-based position to value of the non-zero elements.

    0.0 and -0.0 are zero; NaN and infinities are kept.  Null when an element
    is null.
    """
    v = _col(v)
    indexed = F.transform(v, lambda x, j: F.struct(j.alias("pos"), x.alias("value")))
    kept = F.filter(indexed, lambda e: e["value"] != F.lit(0.0))
    entries = F.map_from_entries(kept)
    return F.when(~_has_null(v), entries)


def to_dense(size: Column | str, entries: Column | str) -> Column:
    """Back from the sparse form: ``size`` zeros with ``entries`` placed in."""
    size, entries = _col(size), _col(entries)
    return F.transform(
        F.array_repeat(F.lit(0.0), size),
        lambda x, j: F.coalesce(entries[j], x),
    )


def all_finite(v: Column | str) -> Column:
    """True when every element is neither null, NaN nor infinite."""
    v = _col(v)
    return F.forall(
        v,
        lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))),
    )
