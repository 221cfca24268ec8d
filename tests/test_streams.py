import datetime as dt
import os
import random
import tempfile
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from countwise.plans import streams as plans
from countwise.sources.streams import read_line_files
from countwise.streaming import bursts, runner
from countwise.streaming import word_counts as wc
from countwise.streaming.totals import WordTotalsTable
from tests.compare import assert_same_rows

# Stream lines and arrival times made up for the tests.
T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
F3 = [(1, "a b a"), (6, "b c"), (12, "a"), (31, "c c")]
SCHEMA = pa.schema(
    [("received_at", pa.timestamp("us", tz="UTC")), ("source", pa.string()), ("line", pa.string()),
     ("sent_at", pa.timestamp("us", tz="UTC"))]
)


def land(folder, rows, start=0):
    """Write one Parquet file per row, with increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    for n, (sec, line) in enumerate(rows, start=start):
        ts = T0 + dt.timedelta(seconds=sec)
        table = pa.table({"received_at": [ts], "source": ["h:1"], "line": [line], "sent_at": [ts]}, schema=SCHEMA)
        path = os.path.join(folder, f"part-{n:04d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + n, 1_700_000_000 + n))


def seconds(ts):
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return int((ts - T0).total_seconds())


def as_table(rows, start_col):
    out = {}
    for r in rows:
        out.setdefault(seconds(r[start_col]), {})[r.word] = r["count"]
    return out


def test_per_batch_counts_reset(spark):
    folder = tempfile.mkdtemp(prefix="f3-")
    land(os.path.join(folder, "in"), F3)
    stream = read_line_files(spark, os.path.join(folder, "in"), max_files_per_trigger=1)
    got = runner.total_over_batches(stream, wc.batch_word_counts, os.path.join(folder, "run"))
    assert as_table(got.collect(), "batch_start") == {
        0: {"a": 2, "b": 1}, 5: {"b": 1, "c": 1}, 10: {"a": 1}, 30: {"c": 2}
    }


EXPECTED_WINDOWS = {
    -20: {"a": 2, "b": 2, "c": 1},
    -10: {"a": 3, "b": 2, "c": 1},
    0: {"a": 3, "b": 2, "c": 1},
    10: {"a": 1, "c": 2},
    20: {"c": 2},
    30: {"c": 2},
}


def _append_windows(spark, folder, checkpoint, sink):
    stream = read_line_files(spark, folder, max_files_per_trigger=1)
    query = runner.start_append(wc.window_word_counts(stream), sink, checkpoint, available_now=True)
    query.awaitTermination()


def test_windows_in_append_mode_with_restart(spark):
    folder = tempfile.mkdtemp(prefix="f3w-")
    inbox, checkpoint, sink = (os.path.join(folder, p) for p in ("in", "ck", "out"))
    land(inbox, F3[:2])
    _append_windows(spark, inbox, checkpoint, sink)
    # More files land; the restarted query continues from its checkpoint.
    land(inbox, F3[2:] + [(3600, "sentinel")], start=2)
    _append_windows(spark, inbox, checkpoint, sink)
    got = spark.read.parquet(sink).collect()
    assert as_table(got, "window_start") == EXPECTED_WINDOWS


def test_batch_counts_keep_rows_an_hour_out_of_order(spark):
    folder = tempfile.mkdtemp(prefix="late-")
    inbox = os.path.join(folder, "in")
    land(inbox, [(1, "a"), (3600, "b"), (3601, "b"), (2, "late a"), (7200, "c")])
    stream = read_line_files(spark, inbox, max_files_per_trigger=1)
    got = runner.total_over_batches(stream, wc.batch_word_counts, os.path.join(folder, "run"))
    assert as_table(got.collect(), "batch_start") == {0: {"a": 2, "late": 1}, 3600: {"b": 2}, 7200: {"c": 1}}


def test_micro_batch_counts_survive_a_restart(spark):
    folder = tempfile.mkdtemp(prefix="restart-")
    inbox, sink, checkpoint = (os.path.join(folder, p) for p in ("in", "out", "ck"))
    for part in (slice(0, 2), slice(2, 4)):
        land(inbox, F3[part], start=part.start)
        stream = read_line_files(spark, inbox, max_files_per_trigger=1)
        runner.start_micro_batch_word_counts(stream, sink, checkpoint, preview_rows=None, available_now=True).awaitTermination()
    batches = {}
    for r in spark.read.parquet(sink).collect():
        batches.setdefault(r._batch, {})[r.word] = r["count"]
    assert batches == {0: {"a": 2, "b": 1}, 1: {"b": 1, "c": 1}, 2: {"a": 1}, 3: {"c": 2}}


def test_table_of_many_files(spark):
    folder = tempfile.mkdtemp(prefix="table-")
    land(os.path.join(folder, "line_stream.parquet"), F3)
    assert as_table(plans.stream_window_word_count(spark, folder).collect(), "window_start") == EXPECTED_WINDOWS
    assert plans.stream_batch_word_count(spark, folder).groupBy().sum("count").first()[0] == 8


def test_arrival_windows_count_every_row_whatever_the_order_of_files(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="shuffled-")
    table = os.path.join(folder, "line_stream.parquet")
    land(table, [(3600, "b"), (1, "a"), (7200, "c"), (3601, "b"), (2, "a"), (7201, "c")])
    monkeypatch.setattr(plans, "line_stream", lambda spark, _: read_line_files(spark, table, max_files_per_trigger=1))
    got = plans.stream_window_word_count(spark, folder).collect()
    assert as_table(got, "window_start") == {
        hour * 3600 + start: {word: 2} for hour, word in enumerate("abc") for start in (-20, -10, 0)
    }


@pytest.mark.parametrize(
    "name",
    ["stream_batch_word_count", "stream_window_word_count", "stream_window_word_change", "stream_window_top_words", "stream_arrival_poisson_check",
     "stream_sender_delay", "stream_word_bursts"],
)
def test_plans_match_sql(spark, sf_small, name):
    assert_same_rows(getattr(plans, name)(spark, sf_small), getattr(plans, name.upper() + "_SQL"), sf_small)


def test_word_totals_match_sql(spark, odd_dir):
    assert_same_rows(plans.word_totals_update(spark, odd_dir), plans.WORD_TOTALS_UPDATE_SQL, odd_dir)


def test_word_totals_count_once_over_restarts(spark):
    folder = tempfile.mkdtemp(prefix="totals-")
    inbox = os.path.join(folder, "in")
    archive = spark.createDataFrame([("a b",), ("a",), (None,)], "line string")
    land(inbox, F3[:2])
    for _ in range(2):
        table = WordTotalsTable(spark, os.path.join(folder, "table"))
        table.add_archive(archive)
        table.start(read_line_files(spark, inbox, max_files_per_trigger=1), os.path.join(folder, "ck"), available_now=True).awaitTermination()
        land(inbox, F3[2:], start=2)
    assert {tuple(r) for r in table.current().collect()} == {("a", 2, 3, 5), ("b", 1, 2, 3), ("c", 0, 3, 3)}


def test_counts_written_before_a_stop_are_written_over(spark):
    folder = tempfile.mkdtemp(prefix="stop-")
    land(os.path.join(folder, "in"), F3)
    stream = read_line_files(spark, os.path.join(folder, "in"), max_files_per_trigger=1)
    write = runner.batch_sink(os.path.join(folder, "run", "sink"), wc.batch_word_counts)

    def write_and_stop(batch, batch_id):
        write(batch, batch_id)
        if batch_id == 1:
            raise InterruptedError("stopped before progress was saved")

    first = stream.writeStream.foreachBatch(write_and_stop).option("checkpointLocation", os.path.join(folder, "run", "checkpoint"))
    with pytest.raises(StreamingQueryException, match="stopped before"):
        first.trigger(availableNow=True).start().awaitTermination()
    got = runner.total_over_batches(stream, wc.batch_word_counts, os.path.join(folder, "run"))
    assert as_table(got.collect(), "batch_start") == {0: {"a": 2, "b": 1}, 5: {"b": 1, "c": 1}, 10: {"a": 1}, 30: {"c": 2}}


def test_preview_and_event_windows(spark, sf_small):
    counts = {(r.batch_start, r.word): r["count"] for r in plans.stream_batch_word_count(spark, sf_small).collect()}
    preview = plans.stream_batch_preview(spark, sf_small).collect()
    per_batch = {}
    for r in preview:
        assert counts[(r.batch_start, r.word)] == r["count"]
        per_batch[r.batch_start] = per_batch.get(r.batch_start, 0) + 1
    distinct = {}
    for b, _ in counts:
        distinct[b] = distinct.get(b, 0) + 1
    assert per_batch == {b: min(10, n) for b, n in distinct.items()}


def test_sender_windows_count_all_rows_but_late_ones(spark, sf_small):
    rows = pq.read_table(f"{sf_small}/line_stream.parquet", columns=["sent_at", "line"])
    sent = rows["sent_at"].cast(pa.timestamp("us")).cast(pa.int64()).to_pylist()
    least, most, latest = Counter(), Counter(), 0
    for at, line in zip(sent, rows["line"].to_pylist()):
        if at is None:
            continue
        words = [] if line and not line.strip(" ") else line.rstrip(" ").split(" ")
        for start in range(3):
            found = Counter((at // 10_000_000 * 10 - 10 * start, word) for word in words)
            most += found
            if latest - at <= 600_000_000:
                least += found
        latest = max(latest, at)
    event = plans.stream_event_window_word_count(spark, sf_small)
    assert event.columns == ["window_start", "window_end", "word", "count"]
    got = {(r.start, r.word): r["count"] for r in event.selectExpr("unix_seconds(window_start) AS start", "word", "count").collect()}
    assert got.keys() <= most.keys() and least.keys() <= got.keys()
    assert all(least[key] <= count <= most[key] for key, count in got.items())


def test_live_counts_reset_per_micro_batch(spark, sf_small):
    live = plans.socket_word_count_live(spark, sf_small)
    assert live.columns == ["batch_id", "word", "count"]
    total = live.groupBy().sum("count").first()[0]
    expected = assert_total_tokens(spark, sf_small)
    assert total == expected


def assert_total_tokens(spark, tables_dir):
    from countwise.operators.counting import word_count

    lines = spark.read.parquet(f"{tables_dir}/line_stream.parquet")
    return word_count(lines).groupBy().sum("count").first()[0]


def test_stream_word_count_job_once(spark, capsys):
    from countwise.jobs import stream_word_count as job

    folder = tempfile.mkdtemp(prefix="job-")
    inbox, out, ck = (os.path.join(folder, p) for p in ("in", "out", "ck"))
    land(inbox, F3 + [(3600, "sentinel")])
    assert job.main(["--folder", inbox, "--output", out, "--checkpoint", ck, "--windows", "--arrival-batches", "--once"]) == 0
    batches = spark.read.parquet(os.path.join(out, "batches")).collect()
    per_batch = {}
    for r in batches:
        per_batch.setdefault(r._batch, {})[r.word] = r["count"]
    assert sorted(per_batch.values(), key=str) == sorted(
        [{"a": 2, "b": 1}, {"b": 1, "c": 1}, {"a": 1}, {"c": 2}, {"sentinel": 1}], key=str
    )
    windows = spark.read.parquet(os.path.join(out, "windows")).collect()
    assert as_table(windows, "window_start") == EXPECTED_WINDOWS
    arrival = spark.read.parquet(os.path.join(out, "arrival_batches")).collect()
    assert as_table(arrival, "batch_start") == {0: {"a": 2, "b": 1}, 5: {"b": 1, "c": 1}, 10: {"a": 1}, 30: {"c": 2}}
    printed = capsys.readouterr().out
    assert printed.count("Time:") == 5 and "(a,2)" in printed
    assert job.main(["--output", out]) == 2


def test_generic_stream_reader_and_console_preview(spark, capsys):
    from countwise.sources.streams import read_line_stream

    folder = tempfile.mkdtemp(prefix="generic-")
    land(os.path.join(folder, "in"), F3)
    stream = read_line_stream(spark, "parquet", path=os.path.join(folder, "in"), maxFilesPerTrigger=1)
    query = (
        stream.writeStream.format("console").option("numRows", 10)
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    assert query.lastProgress["numInputRows"] == 1
    assert len(query.recentProgress) >= 4



def land_sent(folder, rows):
    """One file per row of (arrival seconds, sender seconds, line)."""
    os.makedirs(folder, exist_ok=True)
    for n, (recv, sent, line) in enumerate(rows):
        table = pa.table(
            {
                "received_at": [T0 + dt.timedelta(seconds=recv)],
                "source": ["h:1"],
                "line": [line],
                "sent_at": [T0 + dt.timedelta(seconds=sent) if sent is not None else None],
            },
            schema=SCHEMA,
        )
        path = os.path.join(folder, f"part-{n:04d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + n, 1_700_000_000 + n))


def test_sender_time_lateness_limit(spark):
    folder = tempfile.mkdtemp(prefix="sent-")
    inbox = os.path.join(folder, "in")
    # Sender clock jumps to one hour; a row 15 minutes behind may be dropped,
    # one 5 minutes behind must count, and a null sender time never counts.
    land_sent(inbox, [(0, 0, "a"), (1, 3600, "b"), (2, 3601, "b"), (3, 3600 - 900, "late"),
                      (4, 3600 - 300, "close"), (5, None, "nosend"), (6, 7200, "c")])
    stream = read_line_files(spark, inbox, max_files_per_trigger=1)
    count = lambda df: wc.window_word_counts(df, "sent_at", delay=wc.SENDER_DELAY)
    rows = spark.read.schema(stream.schema).parquet(inbox)
    got = runner.drain_windows(stream, rows, count, "sent_at", wc.WINDOW_SIZE, os.path.join(folder, "run")).collect()
    words = {r.word: 0 for r in got}
    for r in got:
        words[r.word] += r["count"]
    assert words["close"] == 3 and words["a"] == 3 and words["c"] == 3
    assert "late" not in words and "nosend" not in words


@pytest.mark.parametrize("which", ["batches", "windows"])
def test_stream_equals_batch_transform(spark, sf_small, which):
    table = spark.read.parquet(f"{sf_small}/line_stream.parquet")
    if which == "batches":
        streamed = plans.stream_batch_word_count(spark, sf_small)
        batch = wc.batch_word_counts(table, delay=None)
    else:
        streamed = plans.stream_window_word_count(spark, sf_small)
        batch = wc.window_word_counts(table, delay=None)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch.select(*streamed.columns)).count() == 0


def test_local_timestamps_are_accepted(spark):
    rows = [(dt.datetime(2024, 1, 1, 0, 0, 1), "a b a"), (dt.datetime(2024, 1, 1, 0, 0, 6), "b")]
    df = spark.createDataFrame(rows, "received_at timestamp_ntz, line string")
    got = {(r.batch_start.second, r.word): r["count"] for r in wc.batch_word_counts(df).collect()}
    assert got == {(0, "a"): 2, (0, "b"): 1, (5, "b"): 1}


def test_sender_delay_report(spark):
    from countwise.streaming.delays import sender_delay_stats

    t = dt.datetime(2024, 1, 1, 12, 0, 0)
    # Arrivals and sender times made up for the test.
    rows = [
        ("h:1", t, t - dt.timedelta(seconds=2)),
        ("h:1", t, t - dt.timedelta(minutes=20)),
        ("h:1", t, t + dt.timedelta(seconds=5)),
        ("h:1", t, None),
        ("h:2", t, t),
    ]
    df = spark.createDataFrame(rows, "source string, received_at timestamp, sent_at timestamp")
    got = {r.source: r for r in sender_delay_stats(df).collect()}
    one = got["h:1"]
    assert (one.rows, one.timed, one.over_limit, one.ahead) == (4, 3, 1, 1)
    assert one.max_delay == 1200.0 and one.mean_delay == pytest.approx((2 + 1200 - 5) / 3)
    assert (got["h:2"].mean_delay, got["h:2"].ahead) == (0.0, 0)


def test_tails_are_added_up_for_rare_counts_only(spark, monkeypatch):
    added = spark.sparkContext.accumulator(0)

    def tail(count, expected):
        added.add(1)
        return -20.0

    monkeypatch.setattr(bursts, "poisson_log_tail", F.udf(tail, "double"))
    # ordinary words come once or twice in every interval, one word comes thirty times at the end
    counts = spark.range(60 * 40).selectExpr("id div 40 AS n", "id % 40 AS w").selectExpr(
        "timestamp_seconds(n * 10) AS batch_start", "timestamp_seconds(n * 10 + 10) AS batch_end", "concat('w', w) AS word",
        "if(n = 59 AND w = 0, 30, 1 + (n + w) % 2) AS count",
    )
    assert {r.word for r in bursts.find_bursts(counts).collect()} == {"w0"}
    assert 0 < added.value < 10


def test_burst_windows_add_up_their_intervals_and_the_hour_before(spark):
    draw, border = random.Random(5), bursts.SPAN
    # made-up counts with gaps around the border of two spans, and a day later; some rows come twice, one has no time
    starts = [*range(border - 4200, border + 4200, 10), border + 86400]
    rows = [(start, word, draw.randint(1, 9)) for start in starts for word in "abc" if draw.random() < 0.2] + [(border + 86400, "a", 1)]
    rows += rows[::50]
    counts = spark.createDataFrame([*rows, (None, "a", 5)], "start long, word string, count long").selectExpr(
        "timestamp_seconds(start) AS batch_start", "timestamp_seconds(start + 10) AS batch_end", "word", "count"
    )
    expected = {}
    for at, word in {(start - step, word) for start, word, _ in rows for step in (0, 10, 20)}:
        total = lambda first, end, words: sum(n for start, w, n in rows if first <= start < end and w in words)
        count, mean = total(at, at + 30, word), total(at, at + 30, "abc") * (total(at - 3600, at, word) + 1) / (total(at - 3600, at, "abc") + 1)
        if count > mean:
            expected[at, word] = (count, pytest.approx(mean))
    found = bursts.find_bursts(counts, least=0.0).selectExpr("unix_seconds(window_start) AS at", "word", "count", "expected").collect()
    assert len(found) == len(expected) and {(r.at, r.word): (r["count"], r.expected) for r in found} == expected


def test_counts_of_words_are_shuffled_once_for_their_windows(spark):
    counts = spark.range(9).selectExpr(
        "timestamp_seconds(id * 10) AS batch_start", "timestamp_seconds(id * 10 + 10) AS batch_end", "string(id % 3) AS word", "id AS count"
    )
    plan = bursts.find_bursts(counts)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(word#") == 1, plan


def test_bursts_are_found_once_over_many_files_and_a_stop(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="bursts-")
    # made-up lines: two hours of the same words, with a surge of one of them
    rows = [(second, "a b c d") for second in range(0, 7200, 5)] + [(second, "surge " * 9) for second in (5000, 5003, 7195)]
    os.makedirs(f"{folder}/in")
    for n in range(6):
        some = [(T0 + dt.timedelta(seconds=second), "h:1", line, None) for second, line in sorted(rows) if second // 1200 == n]
        pq.write_table(pa.table(list(zip(*some)), schema=SCHEMA), f"{folder}/in/{n}.parquet")
        os.utime(f"{folder}/in/{n}.parquet", (1_700_000_000 + n, 1_700_000_000 + n))
    stream = read_line_files(spark, f"{folder}/in", max_files_per_trigger=1)
    table = spark.read.schema(stream.schema).parquet(f"{folder}/in")
    expected = sorted(map(tuple, bursts.find_bursts(bursts.interval_counts(table, delay=None)).collect()))
    assert {r[2] for r in expected} == {"surge"} and len(expected) == 2 * 3

    find, calls = bursts.find_bursts, []

    def stop_once(*args):
        calls.append(1)
        if len(calls) == 5:
            raise RuntimeError("stopped for the test")
        return find(*args)

    monkeypatch.setattr(bursts, "find_bursts", stop_once)
    with pytest.raises(StreamingQueryException):
        bursts.start_bursts(stream, f"{folder}/run", available_now=True).awaitTermination()
    got = bursts.drain_bursts(stream, table, f"{folder}/run")
    assert sorted(map(tuple, got.collect())) == expected
    kept = spark.read.parquet(f"{folder}/run/history-0", f"{folder}/run/history-1")
    span = kept.selectExpr("max(unix_seconds(batch_end)) - min(unix_seconds(batch_start))").first()[0]
    assert span < 7200
