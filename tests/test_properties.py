"""Property tests: Spark results against plain-Python versions of the same rules."""

import math
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from countwise.functions.text import split_fields
from countwise.operators import binning, counting, records

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def jvm_split(line: str, sep: str) -> list[str]:
    """String.split on the JVM: trailing empty fields dropped, '' gives ['']."""
    if line == "":
        return [""]
    parts = line.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def valid_count(field: str):
    body = field[1:] if field[:1] in "+-" else field
    if not body or not all(c in "0123456789" for c in body):
        return None
    value = int(field)
    return value if -(2**31) <= value < 2**31 else None


lines = st.lists(st.text(alphabet=" ab\t,1-+　", max_size=12), min_size=1, max_size=60)


@SETTINGS
@given(lines)
def test_tokens_and_word_count_match_python(spark, batch):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(batch)], "line_no long, line string")
    got = {r.line_no: r.t for r in df.select("line_no", split_fields("line", " ").alias("t")).collect()}
    assert got == {i: jvm_split(s, " ") for i, s in enumerate(batch)}
    counts = {r.word: r["count"] for r in counting.word_count(df).collect()}
    assert counts == Counter(t for s in batch for t in jvm_split(s, " "))


@SETTINGS
@given(lines)
def test_record_merge_matches_python(spark, batch):
    df = spark.createDataFrame([("f", i, s) for i, s in enumerate(batch)], "file_name string, line_no long, line string")
    parsed = records.parse_count_records(df)
    want: dict = {}
    rejected = 0
    for s in batch:
        fields = jvm_split(s, ",")
        value = valid_count(fields[0]) if fields else None
        if value is None:
            rejected += 1
            continue
        key = tuple(fields[1:])
        want[key] = want.get(key, 0) + value
    merged = {tuple(r.key): r["count"] for r in records.merge_counts(parsed).collect()}
    assert merged == want
    assert records.reject_records(parsed).count() == rejected


@SETTINGS
@given(st.lists(st.floats(allow_nan=True, allow_infinity=True, width=64), min_size=1, max_size=80), st.integers(1, 12))
def test_histogram_counts_every_finite_value(spark, values, bins):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = binning.histogram(df, "x", bins).collect()
    finite = [v for v in values if v == v and abs(v) != float("inf")]
    assert len(rows) == bins
    if finite:
        assert sum(r["count"] for r in rows) == len(finite)
        assert rows and min(r.lo for r in rows) == min(finite)


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet=" ab\t,　\r", max_size=10)), min_size=1, max_size=60))
def test_arrow_tokens_match_jvm_rule(spark, batch):
    import pyarrow as pa

    from countwise.operators.sketches import arrow_tokens

    got = arrow_tokens(pa.array(batch, pa.string())).to_pylist()
    assert got == [t for s in batch if s is not None for t in jvm_split(s, " ")]


@SETTINGS
@given(
    st.dictionaries(st.text(alphabet="abcé 　", min_size=0, max_size=4), st.integers(1, 5), min_size=1, max_size=80),
    st.integers(1, 9),
)
def test_global_rank_matches_python_sort(spark, counts, parts):
    df = spark.createDataFrame(list(counts.items()), "word string, count long")
    ranked = counting.rank_counts(df, parts).collect()
    # Python orders str by code point, the same order as Spark's UTF-8 byte order.
    expected = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
    got = sorted(((r.word, r["count"], r.rank) for r in ranked), key=lambda t: t[2])
    assert [(w, c) for w, c, _ in got] == expected
    assert [rank for _, _, rank in got] == list(range(1, len(expected) + 1))


floats = st.one_of(
    st.none(),
    st.floats(allow_nan=True, allow_infinity=True, width=64),
    st.sampled_from([0.0, -0.0, 0.5, -0.5, 2.0**60, -(2.0**60)]),
)


def _ieee_less(x, y):
    if x is None or y is None:
        return None
    return x < y  # Python follows IEEE: any comparison with NaN is false


def _same(a, b):
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b and math.copysign(1, a) == math.copysign(1, b)


def _round(x, fn):
    if x is None or math.isnan(x) or math.isinf(x) or abs(x) >= 2.0**52:
        return x
    return math.copysign(float(fn(x)), x) if fn(x) == 0 else float(fn(x))


@SETTINGS
@given(st.lists(st.tuples(floats, floats), min_size=1, max_size=30))
def test_vector_elementwise_rules_match_python(spark, pairs):
    from countwise.functions import vectors as vec

    v = [a for a, _ in pairs]
    w = [b for _, b in pairs]
    df = spark.createDataFrame([(v, w)], "v array<double>, w array<double>")
    row = df.select(
        vec.less_than("v", "w").alias("lt"), vec.ceil("v").alias("c"), vec.floor("v").alias("f"),
        vec.sort_values("v").alias("s"),
    ).first()
    assert row.lt == [_ieee_less(a, b) for a, b in pairs]
    assert all(_same(g, _round(x, math.ceil)) for g, x in zip(row.c, v))
    assert all(_same(g, _round(x, math.floor)) for g, x in zip(row.f, v))
    numbers = sorted(x for x in v if x is not None and not math.isnan(x))
    nans = [x for x in v if x is not None and math.isnan(x)]
    nulls = [x for x in v if x is None]
    expected = numbers + nans + nulls
    assert len(row.s) == len(expected)
    assert all(_same(g, e) or (g == e == 0) for g, e in zip(row.s, expected))
