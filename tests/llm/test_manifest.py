import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from countwise.llm import manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes):
    """The top of a tree over the nodes and every node's siblings on the way up."""
    proofs, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, grouped = [], []
        for start in range(0, len(nodes), 8):
            run = nodes[start : start + 8]
            for at in range(len(run)):
                for leaf in members[start + at]:
                    proofs[leaf].append(("".join(run[:at]), "".join(run[at + 1 :])))
            above.append(sha("".join(run)))
            grouped.append(sum(members[start : start + 8], []))
        nodes, members = above, grouped
    return nodes[0], proofs


def plain_manifest(rows):
    """(part, key, leaf, subroot, root, proof) of (part, key, text) rows."""
    parts = defaultdict(list)
    for part, key, text in rows:
        fields = "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (key, text))
        parts[part].append((key is not None, key or 0, sha(fields), key))
    names = sorted(parts, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: plain_tree([leaf[2] for leaf in sorted(parts[name], key=lambda x: x[:3])]) for name in names}
    root, further = plain_tree([trees[name][0] for name in names])
    return [
        (name, leaf[3], leaf[2], trees[name][0], root, proof + more)
        for name, more in zip(names, further)
        for leaf, proof in zip(sorted(parts[name], key=lambda x: x[:3]), trees[name][1])
    ]


def build(docs):
    leaf = manifest.record_digest(F.col("key"), F.col("text"))
    return manifest.build_manifest(docs, leaf, part=F.col("part"), key=F.col("key"))


def test_manifest_equals_a_plain_tree(spark):
    # one large part, a lone record, an empty and a missing name, repeated rows, equal and missing keys
    rows = [("en", i, f"text {i}" * (i % 3)) for i in range(600)] + [("one", 5, None), ("", 1, ""), ("é", 2, "x" * 100_000)]
    rows += [(None, i, "ü") for i in range(9)] + [("en", 7, "text 7")] * 20 + [("en", 7, "another"), ("en", None, "no key"), ("en", None, None)]
    docs = spark.createDataFrame(rows, "part string, key long, text string").repartition(5)
    found = build(docs.withColumn("node", F.lit("kept")).withColumn("at", F.lit(-1)))
    got = [(r.record.part, r.record.key, r.leaf, r.subroot, r.root, [tuple(step) for step in r.proof]) for r in found.collect()]
    assert sorted(got, key=str) == sorted(plain_manifest(rows), key=str)
    assert found.select("record.node", "record.at").distinct().collect() == [("kept", -1)]


def test_only_unchanged_records_fold_to_the_root(spark):
    docs = spark.range(100).selectExpr("'a' AS part", "id AS key", "concat('t', id) AS text")
    folded = build(docs).select("root", manifest.fold(F.col("leaf"), F.col("proof")).alias("same"), manifest.fold(F.lit(sha("other")), F.col("proof")).alias("other"))
    assert folded.where("root = same AND root <> other").count() == 100


def test_empty_manifest(spark):
    assert build(spark.createDataFrame([], "part string, key long, text string")).count() == 0
