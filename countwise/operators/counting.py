"""Token counting: word counts, rankings and the statistics built on them.

All counts are plain ``groupBy`` aggregates.  Spark runs them as a partial
aggregate inside each scan task followed by a final aggregate after the
shuffle, so even a word that makes up a third of all tokens costs one row per
task in the shuffle, not one row per occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countwise.functions.text import token_count, tokens
from countwise.operators.ranking import top_k, with_global_rank


def explode_tokens(df: DataFrame, line_col: str = "line", out: str = "word") -> DataFrame:
    """One row per token occurrence of ``line_col`` (null lines give none)."""
    return df.select(F.explode(tokens(line_col)).alias(out))


def line_tokens(df: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("path", "line_no")) -> DataFrame:
    """One row per token occurrence with the kept columns and its 0-based position."""
    return df.select(*keep, F.posexplode(tokens(line_col)).alias("pos", "token"))


def word_count(df: DataFrame, line_col: str = "line") -> DataFrame:
    """``word, count``: occurrences of every distinct token of ``line_col``."""
    return explode_tokens(df, line_col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def rank_order() -> list[Column]:
    """Most frequent first; ties by word in code-point (UTF-8 byte) order."""
    return [F.col("count").desc(), F.col("word").asc()]


def rank_counts(counts: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """``word, count, rank`` for every word, ranked without a single-partition sort."""
    ranked = with_global_rank(counts, rank_order(), "rank", num_partitions)
    return ranked.select("word", "count", "rank")


def top_words(counts: DataFrame, k: int) -> DataFrame:
    """``rank, word, count`` of the ``k`` most frequent words."""
    return top_k(counts, rank_order(), k).select("rank", "word", "count")


def frequency_spectrum(counts: DataFrame) -> DataFrame:
    """``occurrences, words``: how many distinct words occur exactly n times."""
    return (
        counts.groupBy(F.col("count").alias("occurrences"))
        .agg(F.count(F.lit(1)).alias("words"))
    )


def tokens_per_line_stats(df: DataFrame, line_col: str = "line", by: str = "path") -> DataFrame:
    """Per ``by``: non-null lines, tokens, and mean and sample variance of tokens per line."""
    # Count tokens once per line in a projection; inside the aggregate each
    # statistic would split the line again.
    counted = df.select(by, F.col(line_col).alias("__line"), token_count(line_col).alias("__n"))
    return counted.groupBy(by).agg(
        F.count("__line").alias("lines"),
        F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("tokens"),
        F.avg("__n").alias("mean_tokens"),
        F.var_samp("__n").alias("var_tokens"),
    )


def word_file_frequency(df: DataFrame, line_col: str = "line", by: str = "path") -> DataFrame:
    """``word, files, count``: in how many distinct ``by`` values each word occurs, and how often.

    Two aggregates: per (word, file) with a partial count in every task, then
    per word, so a word found in every file costs one row per file and task.
    """
    per_file = (
        df.select(by, F.explode(tokens(line_col)).alias("word"))
        .groupBy("word", by)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_file.groupBy("word").agg(F.count(F.lit(1)).alias("files"), F.sum("n").alias("count"))


def top_words_per_group(df: DataFrame, k: int, line_col: str = "line", by: str = "path") -> DataFrame:
    """``by, rank, word, count``: the ``k`` most frequent words of every group.

    The rank filter becomes a per-group limit applied before the shuffle, so a
    group holding a third of all rows still sends only ``k`` rows per task.
    """
    counts = (
        df.select(by, F.explode(tokens(line_col)).alias("word"))
        .groupBy(by, "word")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    best = Window.partitionBy(by).orderBy(F.col("count").desc(), F.col("word").asc())
    return (
        counts.withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= F.lit(k))
        .select(by, F.col("rank").cast("int").alias("rank"), "word", "count")
    )


def word_weights(df: DataFrame, line_col: str = "line", by: str = "path") -> DataFrame:
    """``by, word, count, files, weight``: how strongly each word marks each file that has it.

    ``files`` is the number of files with the word; the weight is the count times the
    logarithm of the share of files without it, ln(all files with a word / files).
    """
    counts = df.select(by, F.explode(tokens(line_col)).alias("word")).groupBy(by, "word").agg(F.count(F.lit(1)).alias("count"))
    files = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    total = counts.select(F.countDistinct(by).alias("total")).select(F.col("total")).scalar()
    return counts.join(files, "word").select(by, "word", "count", "files", (F.col("count") * F.log(total / F.col("files"))).alias("weight"))
