"""Word-count queries over ``corpus_lines`` (path, line_no, line).

Tokens are the space-separated fields of a line (see
:mod:`countwise.functions.text`); repeated rows count again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from countwise.functions.text import split_fields as split_column
from countwise.operators import counting, phrases, sketches
from countwise.sources.tables import read_table

TOP_WORDS_K = 100
TOP_WORDS_PER_FILE = 10
HEAVY_HITTER_SHARE = 0.001
HEAVY_HITTER_ERROR = 0.0001


def corpus_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines of all corpus files."""
    return read_table(spark, tables_dir, "corpus_lines")


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every distinct token over all lines."""
    return counting.word_count(corpus_lines(spark, tables_dir))


def ranked_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token with its count and its rank, most frequent first."""
    return counting.rank_counts(counting.word_count(corpus_lines(spark, tables_dir)))


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most frequent tokens, ranked."""
    return counting.top_words(counting.word_count(corpus_lines(spark, tables_dir)), TOP_WORDS_K)


def split_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line split into its space-separated fields."""
    lines = corpus_lines(spark, tables_dir)
    return lines.select("path", "line_no", split_column("line", " ").alias("fields"))


def line_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token occurrence with its file, line number and position."""
    return counting.line_tokens(corpus_lines(spark, tables_dir))


def word_frequency_spectrum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many distinct words occur exactly n times, for every n."""
    return counting.frequency_spectrum(counting.word_count(corpus_lines(spark, tables_dir)))


def tokens_per_line_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: lines, tokens, mean and sample variance of tokens per line."""
    return counting.tokens_per_line_stats(corpus_lines(spark, tables_dir))


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct tokens."""
    return sketches.approx_distinct_tokens(corpus_lines(spark, tables_dir))


def approx_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens above 0.1% of all tokens, from Misra-Gries summaries."""
    return sketches.heavy_hitters(
        corpus_lines(spark, tables_dir), "line", HEAVY_HITTER_SHARE, HEAVY_HITTER_ERROR
    )


def word_file_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per token: the number of files it occurs in and its total count."""
    return counting.word_file_frequency(corpus_lines(spark, tables_dir))


def top_words_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent tokens of every file, ranked."""
    return counting.top_words_per_group(corpus_lines(spark, tables_dir), TOP_WORDS_PER_FILE)


def file_word_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly every word marks every file that has it: the weights of a search index."""
    return counting.word_weights(corpus_lines(spark, tables_dir))


def word_pair_association(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much more often than chance every pair of neighbouring words occurs."""
    return phrases.pair_association(corpus_lines(spark, tables_dir))


# DuckDB expression for the token list of a line, for the SQL checks.
TOKENS_SQL = (
    "CASE WHEN line IS NULL THEN NULL WHEN line = '' THEN [''] "
    "WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(line, ' '), ' ') END"
)

WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest({TOKENS_SQL}) AS word FROM corpus_lines)
GROUP BY word
"""

RANKED_WORD_COUNT_SQL = f"""
SELECT word, count, row_number() OVER (ORDER BY count DESC, word ASC)::BIGINT AS rank
FROM ({WORD_COUNT_SQL})
"""

TOP_WORDS_SQL = f"""
SELECT rank, word, count FROM ({RANKED_WORD_COUNT_SQL}) WHERE rank <= {TOP_WORDS_K}
"""

SPLIT_FIELDS_SQL = f"""
SELECT path, line_no, {TOKENS_SQL.replace("line IS NULL THEN NULL", "line IS NULL THEN NULL::VARCHAR[]")} AS fields
FROM corpus_lines
"""

LINE_TOKENS_SQL = f"""
SELECT path, line_no, (pos - 1)::INTEGER AS pos, toks[pos] AS token
FROM (SELECT path, line_no, {TOKENS_SQL} AS toks FROM corpus_lines) t,
     generate_series(1, len(toks)) AS g(pos)
WHERE toks IS NOT NULL AND len(toks) > 0
"""

WORD_FREQUENCY_SPECTRUM_SQL = f"""
SELECT count AS occurrences, count(*)::BIGINT AS words FROM ({WORD_COUNT_SQL}) GROUP BY count
"""

TOKENS_PER_LINE_STATS_SQL = f"""
SELECT path,
       count(line)::BIGINT AS lines,
       coalesce(sum(n), 0)::BIGINT AS tokens,
       avg(n) AS mean_tokens,
       var_samp(n) AS var_tokens
FROM (SELECT path, line, CASE WHEN line IS NULL THEN NULL ELSE len({TOKENS_SQL}) END AS n FROM corpus_lines)
GROUP BY path
"""

WORD_FILE_FREQUENCY_SQL = f"""
SELECT word, count(DISTINCT path)::BIGINT AS files, count(*)::BIGINT AS count
FROM (SELECT path, unnest({TOKENS_SQL}) AS word FROM corpus_lines)
GROUP BY word
"""

FILE_WORD_WEIGHTS_SQL = f"""
WITH c AS (SELECT path, word, count(*)::BIGINT AS count FROM (SELECT path, unnest({TOKENS_SQL}) AS word FROM corpus_lines) GROUP BY path, word),
f AS (SELECT word, count(*)::BIGINT AS files FROM c GROUP BY word)
SELECT path, word, count, files, count * ln((SELECT count(DISTINCT path) FROM c) / files) AS weight FROM c JOIN f USING (word)
"""

TOP_WORDS_PER_FILE_SQL = f"""
SELECT path, rank::INTEGER AS rank, word, count FROM (
  SELECT path, word, count, row_number() OVER (PARTITION BY path ORDER BY count DESC, word ASC) AS rank
  FROM (SELECT path, word, count(*)::BIGINT AS count
        FROM (SELECT path, unnest({TOKENS_SQL}) AS word FROM corpus_lines) GROUP BY path, word))
WHERE rank <= {TOP_WORDS_PER_FILE}
"""

WORD_PAIR_ASSOCIATION_SQL = f"""
WITH p AS (SELECT toks[i] AS first, toks[i + 1] AS second, count(*)::BIGINT AS count
           FROM (SELECT {TOKENS_SQL} AS toks FROM corpus_lines), LATERAL (SELECT unnest(range(1, len(toks))) AS i) GROUP BY ALL),
t AS (SELECT *, sum(count) OVER (PARTITION BY first)::BIGINT AS first_count, sum(count) OVER (PARTITION BY second)::BIGINT AS second_count,
             sum(count) OVER ()::DOUBLE AS n FROM p),
cells AS (SELECT *, [count, first_count - count, second_count - count, n - first_count - second_count + count]::DOUBLE[] AS o,
                 [first_count / n * second_count, first_count / n * (n - second_count), (n - first_count) / n * second_count,
                  (n - first_count) / n * (n - second_count)] AS e FROM t)
SELECT first, second, count, first_count, second_count,
       CASE WHEN count < e[1] THEN -2 ELSE 2 END
         * list_sum(list_transform([1, 2, 3, 4], lambda i: CASE WHEN o[i] = 0 THEN 0 ELSE o[i] * ln(o[i] / e[i]) END)) AS score
FROM cells
"""
