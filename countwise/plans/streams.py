"""Streaming queries over ``line_stream`` (received_at, source, line, sent_at),
read as a stream of landed Parquet files.

Each query runs its stream over the input available now, with a checkpoint
and a sink in a new folder under the session's checkpoint folder, and
returns the stream's final output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countwise.plans.text import TOKENS_SQL
from countwise.session import run_folder, table_path
from countwise.sources.streams import read_line_files
from countwise.streaming import bursts, runner
from countwise.streaming import word_counts as wc
from countwise.streaming.delays import sender_delay_stats, storage_delay
from countwise.streaming.totals import WordTotalsTable

PREVIEW_ROWS = 10
TOP_WORDS_PER_WINDOW = 3
BATCH_SECONDS = 5
SENDER_LIMIT_SECONDS = 600


def line_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The line-stream table, one file or a folder of them, read as a stream of landed Parquet files."""
    # as a pattern, since a plain path of a stream must be a folder
    return read_line_files(spark, f"{tables_dir}/{{line_stream.parquet}}")


def _final_windows(
    spark: SparkSession, tables_dir: str, time_col: str, delay: str, name: str, keep_all: bool = False
) -> DataFrame:
    """The final windows; with ``keep_all``, they stay open until the last file that has rows for them."""
    stream = line_stream(spark, tables_dir)
    rows = spark.read.schema(stream.schema).parquet(table_path(tables_dir, "line_stream"))
    if keep_all:
        # a whole second more, as watermarks drop fractions of a millisecond
        delay = f"{storage_delay(rows, time_col) + 1} seconds"
    count = lambda df: wc.window_word_counts(df, time_col, delay=delay)
    return runner.drain_windows(stream, rows, count, time_col, wc.WINDOW_SIZE, run_folder(spark, name))


def stream_batch_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts within every 5-second interval of arrival time."""
    folder = run_folder(spark, "stream-batch-word-count")
    return runner.total_over_batches(line_stream(spark, tables_dir), wc.batch_word_counts, folder)


def stream_batch_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to ten word counts of every 5-second interval."""
    counts = stream_batch_word_count(spark, tables_dir)
    first = Window.partitionBy("batch_start").orderBy("word")
    return (
        counts.withColumn("__n", F.row_number().over(first))
        .filter(F.col("__n") <= F.lit(PREVIEW_ROWS))
        .select("batch_start", "word", "count")
    )


def stream_window_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts over 30-second windows every 10 seconds, by arrival time."""
    return _final_windows(spark, tables_dir, "received_at", wc.ARRIVAL_DELAY, "stream-window-word-count", keep_all=True)


def stream_event_window_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts over 30-second windows every 10 seconds, by sender time, 10-minute lateness."""
    return _final_windows(spark, tables_dir, "sent_at", wc.SENDER_DELAY, "stream-event-window-word-count")


def stream_window_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most frequent tokens of every sliding window."""
    counts = stream_window_word_count(spark, tables_dir)
    best = Window.partitionBy("window_start").orderBy(F.col("count").desc(), F.col("word").asc())
    return (
        counts.withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= F.lit(TOP_WORDS_PER_WINDOW))
        .select("window_start", "window_end", F.col("rank").cast("int").alias("rank"), "word", "count")
    )


def stream_window_word_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every token's count changes from one sliding window to the next."""
    return wc.window_changes(stream_window_word_count(spark, tables_dir))


def stream_word_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that come far more often in a 30-second window than in the hour before."""
    stream = line_stream(spark, tables_dir)
    rows = spark.read.schema(stream.schema).parquet(table_path(tables_dir, "line_stream"))
    delay = f"{storage_delay(rows, 'received_at') + 1} seconds"
    return bursts.drain_bursts(stream, rows, run_folder(spark, "stream-word-bursts"), delay=delay)


def stream_arrival_poisson_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sender: mean, variance and dispersion of lines per 5-second batch."""
    folder = run_folder(spark, "stream-arrival-check")
    per_batch = runner.total_over_batches(line_stream(spark, tables_dir), wc.source_batch_counts, folder)
    span = per_batch.select(
        F.struct(F.min("batch_start").alias("lo"), F.max("batch_start").alias("hi"))
    ).scalar()
    batches = (F.unix_seconds(span["hi"]) - F.unix_seconds(span["lo"])) / F.lit(BATCH_SECONDS) + F.lit(1)
    sums = per_batch.groupBy("source").agg(
        F.sum("lines").cast("double").alias("s1"), F.sum(F.col("lines") * F.col("lines")).cast("double").alias("s2")
    )
    b = batches.cast("long")
    mean = F.col("s1") / b
    variance = F.when(b > F.lit(1), (F.col("s2") - F.col("s1") * F.col("s1") / b) / (b - F.lit(1)))
    return sums.select(
        "source", b.alias("batches"), mean.alias("mean"), variance.alias("variance"),
        (variance / mean).alias("dispersion"),
    )


def socket_word_count_live(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-micro-batch word counts, batched by processing time (counts reset each batch).

    The live job reads a socket (:func:`countwise.sources.streams.read_socket_lines`);
    here the landed files play the sender, up to 10 GB of them per micro-batch.
    """
    folder = run_folder(spark, "stream-live-word-count")
    stream = line_stream(spark, tables_dir)
    query = runner.start_micro_batch_word_counts(
        stream, f"{folder}/sink", f"{folder}/checkpoint", preview_rows=None, available_now=True
    )
    query.awaitTermination()
    changes = spark.read.parquet(f"{folder}/sink")
    return changes.select(F.col(runner.BATCH_COLUMN).cast("long").alias("batch_id"), "word", "count")


def word_totals_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts of the text archive, brought up to date with the words of the line stream."""
    folder = run_folder(spark, "word-totals")
    totals = WordTotalsTable(spark, f"{folder}/totals")
    totals.add_archive(spark.read.parquet(table_path(tables_dir, "corpus_lines")))
    totals.start(line_stream(spark, tables_dir), f"{folder}/checkpoint", available_now=True).awaitTermination()
    return totals.current()


def stream_sender_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sender: how far sender time lags arrival, and how many rows pass the 10-minute limit."""
    lines = spark.read.parquet(table_path(tables_dir, "line_stream"))
    return sender_delay_stats(lines, limit_seconds=SENDER_LIMIT_SECONDS)


# DuckDB checks.

def _bucket(expr: str, seconds: int) -> str:
    return f"make_timestamp((floor(epoch_us({expr}) / {seconds * 1_000_000})::BIGINT * {seconds * 1_000_000}))"


STREAM_BATCH_WORD_COUNT_SQL = f"""
SELECT b AS batch_start, b + INTERVAL 5 SECOND AS batch_end, word, count(*)::BIGINT AS count
FROM (SELECT {_bucket('received_at', 5)} AS b, unnest({TOKENS_SQL}) AS word FROM line_stream)
GROUP BY b, word
"""

_WINDOWED = """
SELECT s AS window_start, s + INTERVAL 30 SECOND AS window_end, word, count(*)::BIGINT AS count
FROM (SELECT {bucket} - to_seconds(10 * k) AS s, word
      FROM (SELECT {time} AS t, unnest({tokens}) AS word FROM line_stream WHERE {time} IS NOT NULL),
           range(3) AS r(k))
GROUP BY s, word
"""

STREAM_WINDOW_WORD_COUNT_SQL = _WINDOWED.format(bucket=_bucket("t", 10), time="received_at", tokens=TOKENS_SQL)

STREAM_WINDOW_WORD_CHANGE_SQL = f"""
WITH w AS ({STREAM_WINDOW_WORD_COUNT_SQL})
SELECT window_start, window_end, word, sum(c)::BIGINT AS count, sum(p)::BIGINT AS previous_count, (sum(c) - sum(p))::BIGINT AS change
FROM (SELECT window_start, window_end, word, count AS c, 0 AS p FROM w
      UNION ALL SELECT window_start + INTERVAL 10 SECOND, window_end + INTERVAL 10 SECOND, word, 0, count FROM w)
GROUP BY ALL
"""

STREAM_WINDOW_TOP_WORDS_SQL = f"""
SELECT window_start, window_end, rank::INTEGER AS rank, word, count FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY count DESC, word ASC) AS rank
  FROM ({STREAM_WINDOW_WORD_COUNT_SQL})) WHERE rank <= {TOP_WORDS_PER_WINDOW}
"""

STREAM_WORD_BURSTS_SQL = f"""
WITH b AS (SELECT {_bucket('received_at', 10)} AS s, word, count(*) AS c
           FROM (SELECT received_at, unnest({TOKENS_SQL}) AS word FROM line_stream) GROUP BY ALL),
w AS (SELECT s - to_seconds(10 * k) AS s, word, sum(c) AS c, sum(CASE WHEN k = 0 THEN c ELSE 0 END) AS fresh FROM b, range(3) AS r(k) GROUP BY ALL),
t AS (SELECT s, sum(c) AS n, sum(fresh) AS fresh FROM w GROUP BY s),
past AS (SELECT s, n, coalesce(sum(fresh) OVER (ORDER BY s RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND INTERVAL 1 SECOND PRECEDING), 0) AS h FROM t),
e AS (SELECT s, word, c, n * (coalesce(sum(fresh) OVER (PARTITION BY word ORDER BY s RANGE BETWEEN INTERVAL 1 HOUR PRECEDING
                                                        AND INTERVAL 1 SECOND PRECEDING), 0) + 1)::DOUBLE / (h + 1) AS m
      FROM w JOIN past USING (s)),
p AS (SELECT *, -list_sum(list_transform(range(c::BIGINT, c::BIGINT + 300), lambda i: exp((i - c) * ln(m) - lgamma(i + 1) + lgamma(c + 1)))) AS tail
      FROM e WHERE c > m)
SELECT s AS window_start, s + INTERVAL 30 SECOND AS window_end, word, c::BIGINT AS count, m AS expected,
       -(c * ln(m) - m - lgamma(c + 1) + ln(-tail)) / ln(10) AS surprise
FROM p WHERE surprise > 3
"""

STREAM_ARRIVAL_POISSON_CHECK_SQL = f"""
WITH c AS (SELECT source, {_bucket('received_at', 5)} AS b, count(*) AS n FROM line_stream GROUP BY ALL),
span AS (SELECT ((epoch(max(b)) - epoch(min(b))) / 5 + 1)::BIGINT AS nb FROM c),
s AS (SELECT source, sum(n)::DOUBLE AS s1, sum(n * n)::DOUBLE AS s2 FROM c GROUP BY source)
SELECT source, nb AS batches, s1 / nb AS mean,
       CASE WHEN nb > 1 THEN (s2 - s1 * s1 / nb) / (nb - 1) END AS variance,
       CASE WHEN nb > 1 THEN (s2 - s1 * s1 / nb) / (nb - 1) END / (s1 / nb) AS dispersion
FROM s, span
"""

WORD_TOTALS_UPDATE_SQL = f"""
SELECT word, count(*) FILTER (WHERE archived)::BIGINT AS archive_count, count(*) FILTER (WHERE NOT archived)::BIGINT AS stream_count,
       count(*)::BIGINT AS count
FROM (SELECT true AS archived, unnest({TOKENS_SQL}) AS word FROM corpus_lines
      UNION ALL SELECT false, unnest({TOKENS_SQL}) FROM line_stream)
GROUP BY word
"""

STREAM_SENDER_DELAY_SQL = f"""
SELECT source, count(*)::BIGINT AS rows, count(d)::BIGINT AS timed, avg(d) AS mean_delay, max(d) AS max_delay,
       count(*) FILTER (WHERE d > {SENDER_LIMIT_SECONDS})::BIGINT AS over_limit,
       count(*) FILTER (WHERE d < 0)::BIGINT AS ahead
FROM (SELECT source, (epoch_us(received_at) - epoch_us(sent_at)) / 1e6 AS d FROM line_stream)
GROUP BY source
"""
