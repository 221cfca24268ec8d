"""Near-duplicate documents by SimHash fingerprints within a few bits of each other.

Fingerprints are matched by the generalised pigeonhole principle.  The 64 bits
are dealt into m parts.  If the parts' limits add up to (allowed distance)
- m + 1, two fingerprints within the allowed distance agree on at least one part
within its limit; a limit of -1 skips the part.  So each fingerprint probes the
parts with all values within their limits, and the pairs found are verified on
all bits.  Bits that often agree share a part, and the limits are chosen by
dynamic programming so that the fewest candidates are expected.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countwise.llm import textbuf
from countwise.llm.components import connected_components
from countwise.llm.storage import written

BITS = 64


def _fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    """The fingerprint of each text as an unsigned integer."""
    data, borders = textbuf.buffer(texts)
    starts, ends, first = textbuf.spans(data, borders, textbuf.NOT_SPACE)
    result = np.zeros(len(texts), np.uint64)
    if not len(starts):
        return result
    # one buffer of lower-case words with a single space after each
    spaced = np.full(len(data) + 1, 0x20, np.uint8)
    spaced[:-1] = np.where(textbuf.NOT_SPACE[data], textbuf.LOWER[data], 0x20)
    sizes = ends - starts + 1
    new_ends = np.cumsum(sizes)
    joined = np.full(new_ends[-1], 0x20, np.uint8)
    is_word = np.ones(len(joined), bool)
    is_word[new_ends - 1] = False
    joined[is_word] = spaced[:-1][textbuf.NOT_SPACE[data]]
    last = np.repeat(first[1:], np.diff(first)) - 1
    at = np.arange(len(starts))
    begins = np.flatnonzero((at + shingle - 1 <= last) | np.isin(at, first[:-1]))
    stops = new_ends[np.minimum(begins + shingle - 1, last[begins])] - 1
    raw, digest = joined.tobytes(), xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(raw[i:j], 42) for i, j in zip((new_ends - sizes)[begins].tolist(), stops.tolist())], np.uint64
    )
    filled = np.flatnonzero(np.diff(first))
    from_hash = np.searchsorted(begins, first[filled])
    counts = np.diff(np.append(from_hash, len(begins)))
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    ones = np.add.reduceat(bits, from_hash, axis=0, dtype=np.int64)
    result[filled] = np.packbits(2 * ones > counts[:, None], axis=1).view(">u8").ravel()
    return result


def fingerprints(docs: DataFrame, shingle: int = 3, text: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits as a long) of every document.

    Words are runs of characters other than ASCII white space, with A-Z in lower
    case.  A bit is set if it is set in over half the XXH64 hashes (seed 42) of
    the text's shingles of ``shingle`` words, repeats included.  A shorter text
    is one shingle; a null text or one without words has fingerprint 0.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in textbuf.chunks(batches, "text"):
            values = pa.array(_fingerprints(chunk.column("text"), shingle).view(np.int64))
            yield pa.RecordBatch.from_arrays([chunk.column("doc_id"), values], ["doc_id", "fingerprint"])

    source = docs.select("doc_id", F.col(f"`{text}`").alias("text"))
    return source.mapInArrow(hashed, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint bigint")


def bit_parts(prints: DataFrame, parts: int) -> list[list[int]]:
    """Deal the 64 bits into parts of equal size, so that bits which often agree share one.

    How often each two bits agree is counted over all fingerprints: one 64 x 64
    table from each task, added up by Spark.
    """

    def agreement(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype(">i8")
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1)[:, ::-1].astype(np.float32) * 2 - 1
            total += bits.T @ bits
        bit = np.arange(BITS * BITS)
        yield pa.RecordBatch.from_arrays([pa.array(bit), pa.array(total.ravel())], ["cell", "agree"])

    rows = prints.select("fingerprint").mapInArrow(agreement, "cell bigint, agree double").groupBy("cell").sum("agree")
    agree = np.zeros(BITS * BITS)
    for cell, value in rows.collect():
        agree[cell] = abs(value)
    agree = agree.reshape(BITS, BITS)
    np.fill_diagonal(agree, 0)
    left, dealt = set(range(BITS)), []
    for part in range(parts):
        size = BITS // parts + (part < BITS % parts)
        group = [max(sorted(left), key=lambda bit: agree[bit, sorted(left)].sum())]
        left.discard(group[0])
        while len(group) < size:
            group.append(max(sorted(left), key=lambda bit: agree[bit, group].sum()))
            left.discard(group[-1])
        dealt.append(sorted(group))
    return dealt


def part_limits(expected: list[list[float]], distance: int) -> list[int]:
    """The limit of each part that minimises the expected candidates.

    ``expected[i][e]`` is the expected number of candidates of part i with limit
    e; a limit of -1 costs nothing.  Limits add up to distance - parts + 1.
    """
    best = {0: (0.0, [])}
    for costs in expected:
        options: dict[int, tuple[float, list[int]]] = {}
        for total, (cost, chosen) in best.items():
            for limit in range(-1, distance + 1):
                new = cost + (costs[limit] if limit >= 0 else 0.0)
                if new < options.get(total + limit, (math.inf,))[0]:
                    options[total + limit] = (new, [*chosen, limit])
        best = options
    return best[distance - len(expected) + 1][1]


def _masks(bits: list[int], distance: int) -> list[int]:
    """All values with at most ``distance`` of the given bits set, as signed longs."""
    values = (sum(1 << b for b in chosen) for n in range(distance + 1) for chosen in itertools.combinations(bits, n))
    return [v - (1 << BITS) if v >> (BITS - 1) else v for v in values]


def _literal(values: list[int]) -> Column:
    return F.array(*(F.lit(v).cast("long") for v in values))


def similar_fingerprints(prints: DataFrame, distance: int = 2, pair_limit: int = 64) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``distance`` bits.

    A bucket (the fingerprints with one value in one part) of up to
    ``pair_limit`` fingerprints yields its verified pairs.  Those that probe a
    fuller bucket are linked over shared neighbours instead: with a distance d,
    two fingerprints are within d bits if both are within d/2 bits of some
    value, so each is linked to the smallest fingerprint around every such value.
    That takes a fixed number of rows a fingerprint, never all pairs, and leaves the same
    connected components.  ``distance`` must be even.
    """
    if distance % 2:
        raise ValueError("distance must be even")
    count = prints.count()
    parts = min(distance + 1, max(2, round(BITS / max(1.0, math.log2(max(2, count))))))
    dealt = bit_parts(prints, parts)
    masks = [_masks(bits, BITS)[-1] if len(bits) == 1 else sum(1 << b for b in bits) for bits in dealt]
    masks = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    keyed = prints.select(
        "fingerprint",
        F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")) for m in masks))).alias("part", "value"),
    )
    buckets = written(keyed.groupBy("part", "value").agg(F.count("*").alias("size")), "buckets")
    own = {r["part"]: r["pairs"] for r in buckets.groupBy("part").agg(F.sum(F.col("size").cast("double") ** 2).alias("pairs")).collect()}
    expected = [
        [own.get(i, 0.0) * sum(math.comb(len(bits), k) for k in range(limit + 1)) for limit in range(distance + 1)]
        for i, bits in enumerate(dealt)
    ]
    limits = part_limits(expected, distance)
    used = [i for i, limit in enumerate(limits) if limit >= 0]
    around = F.create_map(*(x for i in used for x in (F.lit(i), _literal(_masks(dealt[i], limits[i])))))
    index = keyed.where(F.col("part").isin(used))
    probes = index.select(
        F.col("fingerprint").alias("probe"), "part", F.explode(around[F.col("part")]).alias("change"), "value"
    ).select("probe", "part", F.col("value").bitwiseXOR(F.col("change")).alias("value"))
    full = buckets.where(F.col("size") > pair_limit).select("part", "value")
    near = lambda x, y: F.bit_count(F.col(x).bitwiseXOR(F.col(y))) <= distance
    pairs = (
        probes.join(index.join(full, ["part", "value"], "left_anti"), ["part", "value"])
        .where((F.col("probe") != F.col("fingerprint")) & near("probe", "fingerprint"))
        .select(F.least("probe", "fingerprint").alias("a"), F.greatest("probe", "fingerprint").alias("b"))
    )
    crowded = probes.join(full, ["part", "value"], "left_semi").select(F.col("probe").alias("fingerprint")).distinct()
    middles = crowded.select(
        "fingerprint", F.explode(_literal(_masks(list(range(BITS)), distance // 2))).alias("change")
    ).select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("change")).alias("middle"))
    centres = middles.groupBy("middle").agg(F.min("fingerprint").alias("a"), F.count("*").alias("size")).where("size > 1")
    shared = middles.join(centres, "middle").where("a <> fingerprint").select("a", F.col("fingerprint").alias("b"))
    return pairs.union(shared).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2, text: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``fingerprint`` (long) and ``component_id``.

    Documents whose fingerprints differ in at most ``distance`` bits are linked;
    ``component_id`` is the smallest doc_id that can be reached over links (null
    ids count as larger than all others).  Copies share a fingerprint, so only
    distinct fingerprints are compared.
    """
    prints = written(fingerprints(docs, shingle, text), "fingerprints")
    distinct = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")), "distinct-fingerprints")
    groups = written(connected_components(similar_fingerprints(distinct, distance)), "components")
    member = distinct.join(groups, distinct.fingerprint == groups.node, "left").select(
        "fingerprint", "least_id", F.coalesce("component", "fingerprint").alias("component")
    )
    least = member.groupBy("component").agg(F.min("least_id").alias("component_id"))
    return prints.join(member.join(least, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )
