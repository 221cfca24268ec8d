"""Ranked word count over text files.

    python -m countwise.jobs.word_count INPUT [INPUT ...] [--output DIR] [--preview N]

Counts every space-separated token of every line of the inputs (local,
``file://``, ``hdfs://``, ``s3a://`` ... paths, read on the executors), ranks
them most frequent first (ties by word), prints the leading rows and, with
``--output``, writes all of them as ``(word,count)`` text lines in rank order.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.jobs.common import job_session
from countwise.operators.counting import rank_counts, word_count
from countwise.sources.text import read_text

USAGE = "usage: word_count INPUT [INPUT ...] [--output DIR] [--preview N]"


def ranked_file_word_count(spark: SparkSession, paths: list[str]) -> DataFrame:
    """``word, count, rank`` over the lines of the given files."""
    return rank_counts(word_count(read_text(spark, *paths)))


def write_ranked(ranked: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``(word,count)`` lines in rank order.

    The ranked rows are range-partitioned by rank, so part files follow one
    another in rank order and each is sorted inside: no single-task sort.
    """
    lines = ranked.sortWithinPartitions("rank").select(
        F.format_string("(%s,%d)", F.col("word"), F.col("count")).alias("value")
    )
    lines.write.mode(mode).text(path)


def show_ranked(ranked: DataFrame, n: int = 20) -> None:
    """Print the ``n`` leading rows in rank order."""
    ranked.filter(F.col("rank") <= F.lit(n)).orderBy("rank").show(n, truncate=False)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="word_count", usage=USAGE)
    parser.add_argument("inputs", nargs="*")
    parser.add_argument("--output")
    parser.add_argument("--preview", type=int, default=20)
    args = parser.parse_args(argv)
    if not args.inputs:
        print(USAGE, file=sys.stderr)
        return 2
    spark = job_session("word_count")
    ranked = ranked_file_word_count(spark, args.inputs)
    if args.output:
        write_ranked(ranked, args.output)
    show_ranked(ranked, args.preview)
    return 0


if __name__ == "__main__":
    sys.exit(main())
