import os
import tempfile

from countwise.jobs import word_count as word_count_job
from countwise.jobs.merge_counts import merge_files
from countwise.streaming import runner


def test_word_count_job_writes_ranked_lines(spark, capsys):
    folder = tempfile.mkdtemp(prefix="wc-")
    path = os.path.join(folder, "in.txt")
    with open(path, "w") as fh:
        fh.write("a b a\na  b\n a\nb c  \n\n  \nA a,\na\tb\n")
    out = os.path.join(folder, "out")
    assert word_count_job.main([f"file://{path}", "--output", out, "--preview", "3"]) == 0
    parts = sorted(p for p in os.listdir(out) if p.startswith("part-"))
    lines = [line.rstrip("\n") for p in parts for line in open(os.path.join(out, p))]
    assert lines == ["(a,4)", "(,3)", "(b,3)", "(A,1)", "(a\tb,1)", "(a,,1)", "(c,1)"]
    shown = [line.replace(" ", "") for line in capsys.readouterr().out.splitlines()]
    assert "|a|4|1|" in shown and "|b|3|3|" in shown and not any(line.startswith("|A|") for line in shown)
    assert word_count_job.main([]) == 2
    assert "usage" in capsys.readouterr().err


def test_preview_prints_time_and_pairs(spark, capsys):
    batch = spark.createDataFrame([("w%d" % i, i) for i in range(15)], "word string, count long")
    runner.preview(batch, 3, 10)
    out = capsys.readouterr().out
    assert "Time:" in out and "batch 3" in out
    assert sum(1 for line in out.splitlines() if line.startswith("(")) == 10


def test_merge_numbers_rejected_lines(spark):
    folder = tempfile.mkdtemp(prefix="merge-")
    texts = {"one": "1,a\nbad\n2,b\n,\n", "two": "x,a\n3,a\n"}
    for name, text in texts.items():
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(text)
    merged, rejects = merge_files(spark, [os.path.join(folder, name) for name in ("one", "two", "two")])
    assert sorted(r.line for r in merged.collect()) == ["2,b", "7,a"]
    got = sorted((os.path.basename(r.file_name), r.line_no, r.line) for r in rejects.collect())
    assert got == [("one", 2, "bad"), ("one", 4, ","), ("two", 1, "x,a"), ("two", 1, "x,a")]
