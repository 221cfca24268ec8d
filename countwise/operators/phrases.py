"""Fixed phrases: neighbouring words that occur together more often than chance explains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countwise.functions.text import tokens


def _paired_lines(df: DataFrame, line_col: str) -> DataFrame:
    """Of every line with a pair: the first and the second tokens of its pairs, in order."""
    words = df.select(tokens(line_col).alias("words")).where(F.size("words") > 1)
    place = lambda start: F.slice("words", F.lit(start), F.size("words") - 1)
    return words.select(place(1).alias("first"), place(2).alias("second"))


def pair_counts(df: DataFrame, line_col: str = "line") -> DataFrame:
    """``first, second, count`` of every pair of neighbouring tokens of a line, in order."""
    pairs = _paired_lines(df, line_col).select(F.inline(F.arrays_zip("first", "second")))
    return pairs.groupBy("first", "second").agg(F.count(F.lit(1)).alias("count"))


def _cell(seen: Column, expected: Column, excess: Column) -> Column:
    """seen * ln(seen / expected), exact also where ``excess``, their difference, is tiny."""
    return (
        F.when(seen == 0, F.lit(0.0))
        .when(seen < expected / 2, seen * F.log(seen / expected))
        .otherwise(seen * F.log1p(excess / expected))
    )


def pair_association(df: DataFrame, line_col: str = "line") -> DataFrame:
    """``first, second, count, first_count, second_count, score`` of every pair of neighbouring tokens.

    ``first_count`` and ``second_count`` are the pairs with that token in the same
    place.  The score is the log-likelihood ratio of the pair against independent
    tokens, negative for pairs rarer than chance.  Null lines have no pairs.

    Pairs are added up inside each task first, so a token found in a third of all pairs sends
    one row per different neighbour.  Both token totals are counted from the lines: that sends
    one row per token and task, where taking them from the pairs would shuffle all pairs again.
    """
    counts, lines = pair_counts(df, line_col), _paired_lines(df, line_col)
    total = lines.select(F.sum(F.size("first")).cast("double").alias("total")).scalar()
    by = lambda place: lines.select(F.explode(place).alias(place)).groupBy(place).agg(F.count(F.lit(1)).alias(f"{place}_count"))
    rows = counts.join(by("first"), "first").join(by("second"), "second").withColumn("total", total)
    both, first, second, n = (F.col(c).cast("double") for c in ("count", "first_count", "second_count", "total"))
    rest_first, rest_second = n - first, n - second
    excess = both - first * second / n
    score = 2 * (
        _cell(both, first * second / n, excess)
        + _cell(first - both, first * rest_second / n, -excess)
        + _cell(second - both, rest_first * second / n, -excess)
        + _cell(rest_first - (second - both), rest_first * rest_second / n, excess)
    )
    return rows.select("first", "second", "count", "first_count", "second_count", F.when(excess < 0, -score).otherwise(score).alias("score"))
