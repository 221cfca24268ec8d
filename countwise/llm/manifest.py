"""Merkle manifests: one digest for a whole dataset, and per record a proof that it belongs to it.

Every record is a leaf.  The leaves of each part of the dataset, such as a
language, stand in order; eight neighbours become the digest of their digests,
level by level, until one is left for the part.  The parts' digests form a tree of the
same kind, whose top is the dataset's root.

A level is one aggregation: conditional aggregates put each parent's children into
eight columns, one per slot.  All columns joined and hashed give the parent;
all but a child's own column are its siblings, which prove it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countwise.llm.storage import written

FANOUT = 8
STEP = "struct<left:string,right:string>"


def digest(text: Column) -> Column:
    """The SHA-256 of a text in UTF-8, as lowercase hexadecimal digits."""
    return F.sha2(text.cast("binary"), 256)


def record_digest(*values: Column) -> Column:
    """One digest of several values.

    Each value is preceded by its length in bytes, so no two records share a
    digest by moving characters between columns; null counts as a value of its own.
    """
    texts = [value.cast("string") for value in values]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to; it equals the dataset's if the record is unchanged."""
    return F.aggregate(proof, leaf, lambda node, step: digest(F.concat(step["left"], node, step["right"])))


def _placed(leaves: DataFrame) -> DataFrame:
    """Add ``at``, each leaf's position in its part from 0, and ``size``, the number of leaves there.

    The leaves are sorted by range into many tasks and written once.  What is added
    up in one place is one row per part and task.
    """
    order = ["part", "key", "node", "spread"]
    # equal leaves are interchangeable; the last column lets many of them spread over tasks
    ranged = leaves.withColumn("spread", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    rows = written(ranged.drop("spread").withColumn("row", F.monotonically_increasing_id()), "leaves")
    block = F.shiftright("row", 33)
    blocks = rows.groupBy("part", block.alias("block")).agg(F.count("*").alias("n"), F.min("row").alias("first"))
    of_part = Window.partitionBy("part")
    earlier = of_part.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        F.col("part").alias("its_part"), "block", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(of_part).alias("size"),
    )
    same = (block == F.col("block")) & F.col("part").eqNullSafe(F.col("its_part"))
    return rows.join(blocks, same).select("part", "node", "kept", (F.col("row") + F.col("shift")).alias("at"), "size")


# Aggregates that put each child into its column, and every column's child with its siblings.
_SLOTS = [f"max(CASE WHEN at % {FANOUT} = {slot} THEN struct(node, kept) END) AS slot{slot}" for slot in range(FANOUT)]
_joined = lambda slots: f"concat_ws('', {', '.join(f'slot{slot}.node' for slot in slots)})" if slots else "''"
_CHILDREN = ", ".join(
    f"struct(slot{slot}.node AS node, slot{slot}.kept AS kept, at * {FANOUT} + {slot} AS at, "
    f"struct({_joined(range(slot))} AS left, {_joined(range(slot + 1, FANOUT))} AS right) AS step)"
    for slot in range(FANOUT)
)


def _parents(children: DataFrame) -> DataFrame:
    """One row per parent: its children in slot columns, its own digest, position and level size."""
    parents = children.groupBy("part", F.floor(F.col("at") / FANOUT).alias("at")).agg(
        F.ceil(F.max("size") / FANOUT).alias("size"), *map(F.expr, _SLOTS)
    )
    return parents.withColumn("node", digest(F.expr(_joined(range(FANOUT)))))


def _children(parents: DataFrame) -> DataFrame:
    """The children in the slot columns of each parent with their proofs: their siblings, then the parent's proof."""
    rows = parents.select("part", "top", "above", F.expr(f"explode(array({_CHILDREN})) AS child")).where("child.node IS NOT NULL")
    return rows.selectExpr("part", "top", "child.node", "child.kept", "child.at", "concat(array(child.step), above) AS above")


def _prove(leaves: DataFrame) -> DataFrame:
    """``part, node, kept, top, above``: every leaf with its part's top digest and the proof up to it."""
    whole = lambda nodes: nodes.select("part", "node", "kept", "at", F.col("node").alias("top"), F.array().cast(f"array<{STEP}>").alias("above"))
    level = _placed(leaves)
    alone, levels = [whole(level.where("size = 1"))], []
    left = level.agg(F.max("size")).first()[0] or 0
    level = level.where("size > 1")
    while left > 1:
        parents = written(_parents(level), "parents")
        levels.append(parents)
        alone.append(whole(parents.withColumn("kept", F.lit(None).cast(leaves.schema["kept"].dataType)).where("size = 1")))
        level = parents.where("size > 1").select("part", "node", F.lit(None).cast(leaves.schema["kept"].dataType).alias("kept"), "at", "size")
        left = -(-left // FANOUT)
    # downwards, every level's proofs start with the siblings there
    proven = alone.pop()
    while levels:
        parents = levels.pop().drop("node")
        found = proven.select(F.col("part").alias("its_part"), F.col("at").alias("its_at"), "top", "above")
        same = (F.col("at") == F.col("its_at")) & F.col("part").eqNullSafe(F.col("its_part"))
        proven = _children(parents.join(found, same)).unionByName(alone.pop())
    return proven.drop("at")


def build_manifest(records: DataFrame, leaf: Column, part: Column, key: Column) -> DataFrame:
    """Add ``leaf``, ``subroot``, ``root`` and ``proof`` to every record, in one struct column beside it.

    ``leaf`` is the record's digest (:func:`record_digest`), ``part`` the part of
    the dataset it belongs to and ``key`` its place there, both ascending with null
    first.  Records with equal keys stand by digest, so the order of the input and
    repeated rows do not matter.  Returns ``record`` (all columns of the input, whatever
    their names), ``leaf``, ``subroot`` (the digest of its part), ``root`` (that of the
    dataset) and ``proof``, an array of the siblings ``left`` and ``right`` of its node
    on every level upwards.  A level with one node adds none.  An empty dataset gives no rows.

    Records travel with their digests through two shuffles; select few and light columns.
    """
    leaves = records.select(part.alias("part"), key.alias("key"), leaf.alias("node"), F.struct("*").alias("kept"))
    proven = written(_prove(leaves), "proofs")
    parts = proven.select("part", "top").distinct().select(F.lit(0).alias("part"), F.col("part").alias("key"), F.col("top").alias("node"))
    parts = _prove(parts.withColumn("kept", F.struct(F.col("key").alias("name"))))
    parts = parts.select(F.col("kept.name").alias("name"), F.col("node").alias("subroot"), F.col("top").alias("root"), F.col("above").alias("further"))
    return proven.join(parts, F.col("part").eqNullSafe(F.col("name"))).select(
        F.col("kept").alias("record"), F.col("node").alias("leaf"), "subroot", "root", F.concat("above", "further").alias("proof")
    )


def proof_digest(proof: Column) -> Column:
    """One digest of all siblings in a proof, level by level, left to right."""
    return digest(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""))
