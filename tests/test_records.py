import os
import tempfile

import pytest
from pyspark.sql import functions as F

from countwise.jobs import merge_counts as merge_job
from countwise.operators import records
from countwise.operators.incremental import CountTotalsTable
from countwise.plans import records as plans
from tests.compare import assert_same_rows

# Count-record lines made up for the tests, including deliberately malformed ones.
F2_FIRST = ["3,x,y", "2,x,z", "5,w"]
F2_SECOND = ["4,x,y", "-1,w", "1,x,y,,", "6,x,,y", "7"]
F2_MERGED = {("x", "y"): 8, ("x", "z"): 2, ("w",): 4, ("x", "", "y"): 6, (): 7}
MALFORMED = ["", ",", "abc,x", " 3,x", "3.0,x", "2147483648,x", "﻿3,x", "3\n,x", "+-3,x"]


def _lines(spark, lines, name="f"):
    rows = [(name, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_merge_fixture(spark):
    df = _lines(spark, F2_FIRST, "a").unionByName(_lines(spark, F2_SECOND, "b"))
    merged = records.merge_counts(records.parse_count_records(df)).collect()
    assert {tuple(r.key): r["count"] for r in merged} == F2_MERGED
    lines = {r.line for r in merged}
    assert lines == {"8,x,y", "2,x,z", "4,w", "6,x,,y", "7"}


def test_malformed_lines_are_rejected(spark):
    df = _lines(spark, MALFORMED + ["-2147483648,k", "+12,k", "007"])
    parsed = records.parse_count_records(df)
    rejected = [r.line for r in records.reject_records(parsed).collect()]
    assert sorted(rejected) == sorted(MALFORMED)
    merged = {tuple(r.key): r["count"] for r in records.merge_counts(parsed).collect()}
    assert merged == {("k",): -2147483648 + 12, (): 7}


def test_top_keys_order(spark):
    df = _lines(spark, ["5,b", "5,a", "5,a,b", "9,z", "5,a,"])
    top = records.top_keys(records.merge_counts(records.parse_count_records(df)), 3).collect()
    assert [(r.rank, r.key, r["count"]) for r in top] == [(1, ["a"], 10), (2, ["z"], 9), (3, ["a", "b"], 5)]


@pytest.mark.parametrize("name", ["count_record_merge", "count_record_rejects", "count_merge_ranked", "count_key_rollup", "count_file_audit", "count_merge_file_job"])
def test_plans_match_sql(spark, odd_dir, name):
    assert_same_rows(getattr(plans, name)(spark, odd_dir), getattr(plans, name.upper() + "_SQL"), odd_dir)


def test_merge_is_order_free_and_remergeable(spark, sf_small):
    lines = plans.count_lines(spark, sf_small)
    whole = records.merge_counts(records.parse_count_records(lines))
    files = [r.file_name for r in lines.select("file_name").distinct().collect()]
    half = set(files[: len(files) // 2])
    part_a = records.merge_counts(records.parse_count_records(lines.filter(F.col("file_name").isin(*half))))
    part_b = records.merge_counts(records.parse_count_records(lines.filter(~F.col("file_name").isin(*half))))
    again = part_a.select("line").unionByName(part_b.select("line"))
    remerged = records.merge_counts(records.parse_count_records(again))
    assert remerged.exceptAll(whole).count() == 0 and whole.exceptAll(remerged).count() == 0


def test_late_and_repeated_loads_match_sql(spark, odd_dir):
    assert_same_rows(plans.count_merge_late_loads(spark, odd_dir), plans.COUNT_MERGE_INCREMENTAL_SQL, odd_dir)


def test_large_totals_stay_mergeable(spark):
    folder = tempfile.mkdtemp(prefix="large-")
    totals = {("a",): 4_000_000_000, ("b", "", "x"): -5_000_000_000, (): 2**31 - 1, ("c",): 2 * (2**31 - 1), ("zero",): 0, ("least",): -(2**31)}
    with open(os.path.join(folder, "in"), "w") as fh:
        for key, total in totals.items():
            fh.writelines(",".join([str(count), *key]) + "\n" for count in (total // 4, total // 4, total // 4, total - total // 4 * 3))
    with open(os.path.join(folder, "none"), "w") as fh:
        fh.write("0,zero\n")
    read = lambda name: {tuple(r.key): r["count"] for r in records.merge_counts(records.parse_count_records(spark.read.text(os.path.join(folder, name)), "value").withColumnRenamed("value", "line"), "fail").collect()}
    for source, target in (("in", "once"), ("once", "twice")):
        assert merge_job.main([os.path.join(folder, source), os.path.join(folder, "none"), os.path.join(folder, target)]) == 0
        assert read(target) == totals
        assert spark.read.parquet(os.path.join(folder, target + "_rejects")).count() == 0
    assert merge_job.main([os.path.join(folder, "twice"), os.path.join(folder, "twice"), os.path.join(folder, "double")]) == 0
    assert read("double") == {key: 2 * total for key, total in totals.items()}


def test_values_with_line_breaks_are_set_aside(spark):
    parsed = records.parse_count_records(_lines(spark, ["1,a\nb", "2,a\rb", "3,ab"]), single_lines=True)
    assert [r.line for r in parsed.where("valid").collect()] == ["3,ab"]


def test_merge_job_files_to_file(spark, capsys):
    folder = tempfile.mkdtemp(prefix="merge-")
    first, second = os.path.join(folder, "one.csv"), os.path.join(folder, "two.csv")
    with open(first, "w") as fh:
        fh.write("\n".join(F2_FIRST + ["oops,x"]) + "\n")
    with open(second, "w") as fh:
        fh.write("\n".join(F2_SECOND) + "\n")
    out = os.path.join(folder, "out")
    assert merge_job.main([first, second, first, out]) == 0
    merged = {r.value for r in spark.read.text(out).collect()}
    assert merged == {"11,x,y", "4,x,z", "9,w", "6,x,,y", "7"}
    rejects = spark.read.parquet(out + "_rejects").collect()
    assert sorted((os.path.basename(r.file_name), r.line_no, r.line) for r in rejects) == [
        ("one.csv", 4, "oops,x"), ("one.csv", 4, "oops,x")
    ]
    out2 = os.path.join(folder, "out2")
    assert merge_job.main([out, out, out2]) == 0
    assert {r.value for r in spark.read.text(out2).collect()} == {
        "22,x,y", "8,x,z", "18,w", "12,x,,y", "14"
    }
    assert merge_job.main([first, out]) == 2
    assert "usage" in capsys.readouterr().err


def test_incremental_restart_applies_each_batch_once(spark, sf_small):
    lines = plans.count_lines(spark, sf_small)
    batches = sorted(r.loaded_at for r in lines.select("loaded_at").distinct().collect())
    assert len(batches) >= 2
    path = os.path.join(tempfile.mkdtemp(prefix="totals-"), "t")
    applied = lambda table: [r[0] for r in table.parts.loads().select(F.timestamp_micros(F.col("load").cast("long")).alias("at")).orderBy("at").collect()]
    first_part = lines.filter(F.col("loaded_at") <= F.lit(batches[len(batches) // 2]))
    CountTotalsTable(spark, path).apply_loads(first_part)
    # A new handle, as after a restart, sees the applied batches and continues.
    table = CountTotalsTable(spark, path)
    assert applied(table) == batches[: len(batches) // 2 + 1]
    result = table.apply_loads(lines)
    assert applied(table) == batches
    assert_same_rows(result, plans.COUNT_MERGE_INCREMENTAL_SQL, sf_small)
    # Applying the same input again changes nothing.
    again = CountTotalsTable(spark, path).apply_loads(lines)
    assert again.exceptAll(result).count() == 0


def test_late_loads_are_applied(spark):
    load = lambda count, hour: spark.sql(f"SELECT '{count},a' AS line, timestamp'2026-03-02 {hour}:00:00' AS loaded_at")
    table = CountTotalsTable(spark, os.path.join(tempfile.mkdtemp(prefix="late-"), "t"))
    counts = [table.apply_loads(load(*x)).first()["count"] for x in ((5, 12), (3, 11), (3, 11), (2, 10), (5, 12), (1, 13))]
    assert counts == [5, 8, 8, 10, 10, 11]
    assert table.parts.loads().count() == 4


def test_prefix_rollup(spark):
    df = _lines(spark, ["3,web,GET,/", "2,web,PUT", "5,api", "1"])
    rolled = records.prefix_rollup(records.merge_counts(records.parse_count_records(df)))
    got = {(r.depth, tuple(r.prefix)): r["count"] for r in rolled.collect()}
    assert got == {
        (0, ()): 11, (1, ("web",)): 5, (1, ("api",)): 5, (2, ("web", "GET")): 3,
        (2, ("web", "PUT")): 2, (3, ("web", "GET", "/")): 3,
    }


def test_streaming_merge_with_restart(spark):
    from countwise.streaming.merge import start_count_merge

    folder = tempfile.mkdtemp(prefix="merge-stream-")
    inbox, table_path, checkpoint = (os.path.join(folder, p) for p in ("in", "table", "ck"))
    os.makedirs(inbox)

    def land(name, lines, stamp):
        path = os.path.join(inbox, name)
        with open(path, "w") as fh:
            fh.write("\n".join(lines) + "\n")
        os.utime(path, (stamp, stamp))

    def run():
        query = start_count_merge(spark, inbox, table_path, checkpoint, max_files_per_trigger=1, available_now=True)
        query.awaitTermination()

    applied = lambda table: {int(r.load.rsplit("#")[-1]) for r in table.parts.loads().collect()}
    land("one.csv", F2_FIRST + ["oops,x"], 1_700_000_000)
    land("two.csv", F2_SECOND, 1_700_000_100)
    run()
    table = CountTotalsTable(spark, table_path)
    assert applied(table) == {0, 1}
    assert {tuple(r.key): r["count"] for r in table.current().collect()} == F2_MERGED
    rejects = [(os.path.basename(r.file_name), r.line_no, r.line) for r in table.rejects().collect()]
    assert rejects == [("one.csv", 4, "oops,x")]
    # A restart with a new file applies only that file.
    land("three.csv", ["10,w"], 1_700_000_200)
    run()
    table = CountTotalsTable(spark, table_path)
    assert applied(table) == {0, 1, 2}
    merged = {tuple(r.key): r["count"] for r in table.current().collect()}
    assert merged[("w",)] == 14 and merged[("x", "y")] == 8
    # A micro-batch that is replayed after its results were written counts once.
    replayed = spark.read.text(os.path.join(inbox, "three.csv")).selectExpr("value AS line", "timestamp_seconds(1700000200) AS loaded_at")
    table.apply_batch(replayed, 2, checkpoint)
    assert {tuple(r.key): r["count"] for r in table.current().collect()} == merged
    # Micro-batch ids restart with a new checkpoint; its files are still new.
    fresh = os.path.join(folder, "ck2")
    start_count_merge(spark, inbox, table_path, fresh, file_glob="three.csv", available_now=True).awaitTermination()
    merged = {tuple(r.key): r["count"] for r in CountTotalsTable(spark, table_path).current().collect()}
    assert merged[("w",)] == 24
