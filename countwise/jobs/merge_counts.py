"""Merge count-record files: ``count,key1,key2,...`` lines summed per key.

    python -m countwise.jobs.merge_counts INPUT INPUT [INPUT ...] OUTPUT [--rejects DIR]

Reads every input (a file listed twice is read twice), sums the counts of
valid records per composite key and writes the totals as records in the same
format to OUTPUT, so the output can be merged again; totals beyond 32 bits take
several records.  Lines that are not
valid records are written with their file name and line number to the
rejects folder (default ``OUTPUT_rejects``) instead of stopping the job.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.jobs.common import job_session
from countwise.operators.records import merge_counts, parse_count_records, record_lines, reject_records
from countwise.sources.text import number_lines, positioned_lines, write_lines

USAGE = "usage: merge_counts INPUT INPUT [INPUT ...] OUTPUT [--rejects DIR]"


def merge_files(spark: SparkSession, inputs: list[str]) -> tuple[DataFrame, DataFrame]:
    """``(merged, rejects)`` for the given input files; only rejected lines are numbered."""
    if len(inputs) < 2:
        raise ValueError(USAGE)
    lines = positioned_lines(spark, *inputs)
    records = parse_count_records(lines)
    rejects = number_lines(lines, ("input_no", "path"), reject_records(records, tuple(lines.columns)))
    return merge_counts(records), rejects.select(F.col("path").alias("file_name"), "line_no", "line")


def write_merge(merged: DataFrame, rejects: DataFrame, output: str, rejects_path: str) -> None:
    """Write totals as record lines that can be merged again, and rejected lines as Parquet."""
    write_lines(record_lines(merged), "line", output)
    rejects.write.parquet(rejects_path)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="merge_counts", usage=USAGE)
    parser.add_argument("paths", nargs="*")
    parser.add_argument("--rejects")
    args = parser.parse_args(argv)
    if len(args.paths) < 3:
        print(USAGE, file=sys.stderr)
        return 2
    *inputs, output = args.paths
    spark = job_session("merge_counts")
    merged, rejects = merge_files(spark, inputs)
    write_merge(merged, rejects, output, args.rejects or output.rstrip("/") + "_rejects")
    return 0


if __name__ == "__main__":
    sys.exit(main())
