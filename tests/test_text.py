import os
import tempfile

import pytest
from pyspark.sql import functions as F

from countwise.functions.text import split_fields, tokens
from countwise.operators import counting, phrases, sketches
from countwise.plans import text
from countwise.sources.text import read_lines
from tests.compare import assert_same_rows

# Lines made up for the tests, covering the split rule: inner and leading
# empties kept, trailing dropped.
F1_LINES = ["a b a", "a  b", " a", "b c  ", "", "  ", "A a,", "a\tb"]
F1_TOKENS = [["a", "b", "a"], ["a", "", "b"], ["", "a"], ["b", "c"], [""], [], ["A", "a,"], ["a\tb"]]
F1_RANKED = [("a", 4), ("", 3), ("b", 3), ("A", 1), ("a\tb", 1), ("a,", 1), ("c", 1)]


@pytest.fixture(scope="module")
def f1(spark):
    rows = [(i, line) for i, line in enumerate(F1_LINES)] + [(99, None)]
    return spark.createDataFrame(rows, "line_no long, line string").withColumn("path", F.lit("f1.txt"))


def test_tokens_follow_jvm_split(f1):
    got = {r.line_no: r.t for r in f1.select("line_no", tokens("line").alias("t")).collect()}
    for i, want in enumerate(F1_TOKENS):
        assert got[i] == want, (F1_LINES[i], got[i], want)
    assert got[99] is None


def test_split_fields_other_separator(spark):
    df = spark.createDataFrame([("3,x,y,,",), (",,",), ("",), (",a",), ("a.b",)], "line string")
    got = [r.f for r in df.select(split_fields("line", ",").alias("f")).collect()]
    assert got == [["3", "x", "y"], [], [""], ["", "a"], ["a.b"]]
    dots = [r.f for r in df.select(split_fields("line", ".").alias("f")).collect()]
    assert dots[4] == ["a", "b"]
    with pytest.raises(ValueError):
        split_fields("line", ", ")


def test_ranked_word_count_order(f1):
    ranked = counting.rank_counts(counting.word_count(f1), num_partitions=3)
    rows = sorted(ranked.collect(), key=lambda r: r.rank)
    assert [(r.word, r["count"]) for r in rows] == F1_RANKED
    assert [r.rank for r in rows] == list(range(1, len(F1_RANKED) + 1))


def test_top_words_limit(f1):
    top = counting.top_words(counting.word_count(f1), 2).collect()
    assert [(r.rank, r.word, r["count"]) for r in top] == [(1, "a", 4), (2, "", 3)]


def test_spectrum_and_line_stats(f1):
    spectrum = {r.occurrences: r.words for r in counting.frequency_spectrum(counting.word_count(f1)).collect()}
    assert spectrum == {4: 1, 3: 2, 1: 4}
    stats = counting.tokens_per_line_stats(f1).collect()[0]
    assert stats.lines == 8 and stats.tokens == 14
    assert stats.mean_tokens == pytest.approx(14 / 8)


def test_all_null_path_has_zero_lines(spark):
    df = spark.createDataFrame([("p", None), ("p", None), ("q", "x")], "path string, line string")
    got = {r.path: r for r in counting.tokens_per_line_stats(df).collect()}
    assert got["p"].lines == 0 and got["p"].tokens == 0 and got["p"].mean_tokens is None
    assert got["q"].var_tokens is None


@pytest.mark.parametrize(
    "name",
    ["word_count", "ranked_word_count", "top_words", "split_fields", "line_tokens",
     "word_frequency_spectrum", "tokens_per_line_stats", "word_file_frequency", "top_words_per_file", "file_word_weights",
     "word_pair_association"],
)
def test_plans_match_sql(spark, odd_dir, name):
    assert_same_rows(getattr(text, name)(spark, odd_dir), getattr(text, name.upper() + "_SQL"), odd_dir)


def test_pair_totals_count_repeated_lines_and_skip_lines_without_pairs(spark):
    lines = spark.createDataFrame([(line,) for line in ("a b a", "a b a", "a", "", "  ", None, " a", "b  ")], "line string")
    got = sorted(tuple(r)[:5] for r in phrases.pair_association(lines).collect())
    assert got == [("", "a", 1, 1, 3), ("a", "b", 2, 2, 2), ("b", "a", 2, 2, 3)]
    assert phrases.pair_association(lines.where("line IS NULL")).collect() == []


def test_rank_is_gapless_across_partitions(spark, sf_small):
    counts = counting.word_count(text.corpus_lines(spark, sf_small))
    for parts in (1, 5, 16):
        ranks = [r.rank for r in counting.rank_counts(counts, parts).select("rank").collect()]
        assert sorted(ranks) == list(range(1, len(ranks) + 1))


def test_word_count_laws(spark, sf_small):
    lines = text.corpus_lines(spark, sf_small)
    counts = counting.word_count(lines)
    total = counts.agg(F.sum("count")).first()[0]
    assert total == counting.line_tokens(lines).count()
    halves = lines.randomSplit([0.5, 0.5], seed=7)
    summed = counting.word_count(halves[0]).unionByName(counting.word_count(halves[1]))
    summed = summed.groupBy("word").agg(F.sum("count").alias("count"))
    assert summed.exceptAll(counts).count() == 0 and counts.exceptAll(summed).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, scale):
    from tests.conftest import data_root

    lines = text.corpus_lines(spark, os.path.join(data_root(), scale))
    exact = counting.word_count(lines).count()
    for parts in (1, 7):
        est = sketches.approx_distinct_tokens(lines.repartition(parts)).first().distinct_words
        assert abs(est - exact) <= 0.05 * exact


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_hitters_guarantees(spark, scale):
    from tests.conftest import data_root

    lines = text.corpus_lines(spark, os.path.join(data_root(), scale))
    exact = {r.word: r["count"] for r in counting.word_count(lines).collect()}
    n = sum(exact.values())
    share, error = 0.001, 0.0001
    for parts in (1, 6):
        got = {r.word: r.approx_count for r in sketches.heavy_hitters(lines.repartition(parts), "line", share, error).collect()}
        for word, count in exact.items():
            if count >= share * n:
                assert word in got
            if count < (share - error) * n:
                assert word not in got
        for word, approx in got.items():
            assert abs(approx - exact[word]) <= error * n


def test_heavy_hitters_with_few_counters(spark):
    # Tiny summaries force the pruning step; the bounds must still hold.
    words = ["hot"] * 400 + ["warm"] * 150 + [f"w{i}" for i in range(450)]
    df = spark.createDataFrame([(w,) for w in words], "line string").repartition(3)
    got = {r.word: r.approx_count for r in sketches.heavy_hitters(df, "line", 0.1, 0.05).collect()}
    assert "hot" in got and abs(got["hot"] - 400) <= 50
    assert "warm" in got and abs(got["warm"] - 150) <= 50
    assert not any(w.startswith("w") and w != "warm" for w in got)


def test_read_lines_numbers_lines(spark):
    folder = tempfile.mkdtemp(prefix="lines-")
    a, b = os.path.join(folder, "a.txt"), os.path.join(folder, "b.txt")
    with open(a, "w") as fh:
        fh.write("a b a\r\nb c\n\nlast")
    with open(b, "w") as fh:
        fh.write("".join(f"line {i}\n" for i in range(500)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        rows = read_lines(spark, a, b, a).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_input = {}
    for r in rows:
        by_input.setdefault(r.input_no, []).append((r.line_no, r.line))
    assert sorted(by_input[0]) == [(1, "a b a"), (2, "b c"), (3, ""), (4, "last")]
    assert sorted(by_input[2]) == sorted(by_input[0])
    assert sorted(by_input[1]) == [(i + 1, f"line {i}") for i in range(500)]
    with pytest.raises(ValueError):
        read_lines(spark)


def test_per_file_queries(spark):
    df = spark.createDataFrame(
        [("a", "x y x"), ("a", "z"), ("b", "x"), ("b", None)], "path string, line string"
    )
    freq = {r.word: (r.files, r["count"]) for r in counting.word_file_frequency(df).collect()}
    assert freq == {"x": (2, 3), "y": (1, 1), "z": (1, 1)}
    top = [(r.path, r.rank, r.word) for r in counting.top_words_per_group(df, 2).orderBy("path", "rank").collect()]
    assert top == [("a", 1, "x"), ("a", 2, "y"), ("b", 1, "x")]


def test_ranks_have_no_gaps_without_exchange_reuse(spark):
    from countwise.operators.ranking import with_global_rank

    rows = spark.range(20_000).select(F.xxhash64("id").alias("x"))
    for reuse in ("true", "false"):
        spark.conf.set("spark.sql.exchange.reuse", reuse)
        try:
            ranks = sorted(r["rank"] for r in with_global_rank(rows, [F.col("x")]).select("rank").collect())
        finally:
            spark.conf.unset("spark.sql.exchange.reuse")
        assert ranks == list(range(1, 20_001))
