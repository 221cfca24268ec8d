"""Count-record queries over ``count_lines`` (file_name, line_no, line, loaded_at)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countwise.jobs.merge_counts import write_merge
from countwise.operators import records
from countwise.operators.incremental import CountTotalsTable
from countwise.session import run_folder, table_path
from countwise.sources.text import read_text

TOP_KEYS = 20


def count_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The count-record lines table."""
    return spark.read.parquet(table_path(tables_dir, "count_lines"))


def count_record_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total count per composite key, with the merged record line."""
    return records.merge_counts(records.parse_count_records(count_lines(spark, tables_dir)))


def count_record_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every input line that is not a valid count-first record."""
    return records.reject_records(records.parse_count_records(count_lines(spark, tables_dir)))


def count_merge_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty keys with the largest merged totals."""
    merged = records.merge_counts(records.parse_count_records(count_lines(spark, tables_dir)))
    return records.top_keys(merged, TOP_KEYS)


def count_merge_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals kept by adding each load batch once to a new table."""
    table = CountTotalsTable(spark, run_folder(spark, "count-totals"))
    return table.apply_loads(count_lines(spark, tables_dir))


def count_merge_late_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals kept over three runs: every other load arrives late, and then all loads arrive again."""
    lines, folder = count_lines(spark, tables_dir), run_folder(spark, "late-count-totals")
    # one row per load
    numbers = lines.select("loaded_at").distinct().withColumn("number", F.row_number().over(Window.orderBy("loaded_at")))
    for arrived in ("number % 2 = 0", "number % 2 = 1", "true"):
        # each run opens the table anew, as a scheduled job does
        CountTotalsTable(spark, folder).apply_loads(lines.join(numbers.where(arrived), "loaded_at", "left_semi"))
    return CountTotalsTable(spark, folder).current()


def count_merge_file_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merge job's two outputs, read back: totals from its record files, and its table of rejected lines."""
    folder = run_folder(spark, "merged-counts")
    parsed = records.parse_count_records(count_lines(spark, tables_dir), single_lines=True)
    write_merge(records.merge_counts(parsed), records.reject_records(parsed), f"{folder}/merged", f"{folder}/rejected")
    merged = records.merge_counts(records.parse_count_records(read_text(spark, f"{folder}/merged"))).select("key", "count")
    rejected = spark.read.parquet(f"{folder}/rejected")
    both = merged.withColumn("output", F.lit("merged")).unionByName(rejected.withColumn("output", F.lit("rejected")), allowMissingColumns=True)
    return both.select("output", "key", "count", "file_name", "line_no", "line")


def count_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per input file: lines read, valid records, rejected lines and the total of its counts."""
    return records.file_audit(records.parse_count_records(count_lines(spark, tables_dir)))


def count_key_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged totals for every key prefix: grand total, per channel, per channel and verb, ..."""
    merged = records.merge_counts(records.parse_count_records(count_lines(spark, tables_dir)))
    return records.prefix_rollup(merged)


# DuckDB check: fields by the JVM split rule, then the validity test.
_FIELDS_SQL = (
    "CASE WHEN line = '' THEN [''] WHEN rtrim(line, ',') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(line, ','), ',') END"
)
_PARSED_SQL = f"""
SELECT *, (f[1] IS NOT NULL AND regexp_full_match(f[1], '[+-]?[0-9]+')
           AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL) AS valid
FROM (SELECT *, {_FIELDS_SQL} AS f FROM count_lines)
"""

COUNT_RECORD_MERGE_SQL = f"""
SELECT key, count, array_to_string(list_concat([count::VARCHAR], key), ',') AS line
FROM (SELECT f[2:] AS key, sum(TRY_CAST(f[1] AS INTEGER))::BIGINT AS count
      FROM ({_PARSED_SQL}) WHERE valid GROUP BY f[2:])
"""

COUNT_RECORD_REJECTS_SQL = f"""
SELECT file_name, line_no, line FROM ({_PARSED_SQL}) WHERE NOT valid
"""

COUNT_MERGE_RANKED_SQL = f"""
SELECT rank, key, count FROM (
  SELECT (row_number() OVER (ORDER BY count DESC, key ASC))::INTEGER AS rank, key, count
  FROM ({COUNT_RECORD_MERGE_SQL})) WHERE rank <= {TOP_KEYS}
"""

COUNT_MERGE_INCREMENTAL_SQL = f"""
SELECT f[2:] AS key, sum(TRY_CAST(f[1] AS INTEGER))::BIGINT AS count,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM ({_PARSED_SQL}) WHERE valid GROUP BY f[2:]
"""

COUNT_MERGE_FILE_JOB_SQL = f"""
WITH parsed AS (SELECT * REPLACE (valid AND NOT regexp_matches(line, '[\\r\\n]') AS valid) FROM ({_PARSED_SQL}))
SELECT 'merged' AS output, f[2:] AS key, sum(TRY_CAST(f[1] AS INTEGER))::BIGINT AS count,
       NULL::VARCHAR AS file_name, NULL::BIGINT AS line_no, NULL::VARCHAR AS line
FROM parsed WHERE valid GROUP BY f[2:]
UNION ALL SELECT 'rejected', NULL, NULL, file_name, line_no, line FROM parsed WHERE NOT valid
"""

COUNT_KEY_ROLLUP_SQL = f"""
SELECT n::INTEGER AS depth, key[1:n] AS prefix, sum(count)::BIGINT AS count
FROM (SELECT key, count, unnest(range(len(key) + 1)) AS n FROM ({COUNT_RECORD_MERGE_SQL}))
GROUP BY n, key[1:n]
"""

COUNT_FILE_AUDIT_SQL = f"""
SELECT file_name, count(*)::BIGINT AS lines, count(*) FILTER (WHERE valid)::BIGINT AS valid,
       count(*) FILTER (WHERE NOT valid)::BIGINT AS rejected,
       coalesce(sum(CASE WHEN valid THEN TRY_CAST(f[1] AS INTEGER) END), 0)::BIGINT AS total
FROM ({_PARSED_SQL}) GROUP BY file_name
"""
