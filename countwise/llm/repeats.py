"""Removal of long byte strings that documents share, by comparing sampled positions at growing lengths.

A suffix array would rank every position of the corpus by the string that
starts there, from short prefixes to ever longer ones.  Only repeats of a fixed length
matter here, which saves most of that work without losing any:

* Only anchors are ranked.  The anchor of a window of ``length`` bytes is its
  16-byte string with the smallest hash, so equal windows have equal anchors, and
  about one position in eighteen is one.
* A position leaves the sort as soon as its string is unique.  Anchors are sorted
  by their 16 bytes, then with the bytes around them that all windows of a quarter share: those that
  start at about the same distance before the anchor.  Only quarters that still repeat are sorted by
  their windows of full length.
* An anchor whose whole surroundings occur in an earlier document needs no further
  sorting: all its windows are repeats.
* No common phrase fills a task.  Where many anchors of one piece of text share their 16 bytes,
  one stays with them as a sign for all others elsewhere; the rest go straight to the windows of full
  length, which differ more.  Of equal windows in a piece of text only the earliest is sorted.

Hashes stand for ranks: equal strings have equal hashes, and no result rests on less than 96 bits of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countwise.llm import textbuf
from countwise.llm.storage import written

_PREFIX = 16
# So many anchors with the same 16 bytes and different surroundings in one piece of text are a crowd.
_CROWD = 64
# The windows of an anchor are told apart by so many ranges of their start.
_PARTS = 4
# What is known of an anchor before the sort: it repeats an earlier one, it skips the sort by
# its 16 bytes, or it is the sign that others do.
_KNOWN, _SKIPS, _SIGN = 1, 2, 3


def _least(hashes: np.ndarray, window: int) -> np.ndarray:
    """The position of the first smallest hash in each run of ``window`` hashes."""
    at, value, width = np.arange(len(hashes)), hashes, 1
    while width < window:
        step = min(width, window - width)
        lower = value[step:] < value[:-step]
        at = np.where(lower, at[step:], at[:-step])
        value = np.where(lower, value[step:], value[:-step])
        width += step
    return at


def _leads(length: int) -> list[tuple[int, int]]:
    """The least and most bytes that windows of each part have before their anchor."""
    borders = [part * (length - _PREFIX + 1) // _PARTS for part in range(_PARTS + 1)]
    return [(low, high - 1) for low, high in zip(borders, borders[1:])]


def _short(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray, there: np.ndarray) -> np.ndarray:
    """An 8-bit hash of each slice, never 0; 0 where it is not ``there``."""
    hashes = textbuf.slice_hashes(sums, np.where(there, starts, 0), np.where(there, ends, 0)) >> np.uint64(56)
    return np.where(there, np.maximum(hashes, np.uint64(1)), np.uint64(0)).astype(np.int64)


def _anchors(texts: pa.Array, length: int) -> dict[str, np.ndarray]:
    """The anchors of all windows, each with the windows that it is the anchor of."""
    data, borders = textbuf.buffer(texts)
    n = len(data) - length + 1
    if n <= 0:
        return {name: np.zeros(0, np.int64) for name in ("row", "first", "last", "lead", "prefix", "around", "parts")}
    sums = textbuf.prefix_hashes(data)
    every = np.arange(len(data) - _PREFIX + 1)
    prefixes = textbuf.slice_hashes(sums, every, every + _PREFIX)
    anchor = _least(prefixes, length - _PREFIX + 1)
    inside = np.zeros(n, bool)
    for start, end in zip(borders[:-1].tolist(), borders[1:].tolist()):
        inside[start : max(start, end - length + 1)] = True
    new = np.ones(n, bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | ~inside[:-1]
    first = np.flatnonzero(new & inside)
    ends = np.ones(n, bool)
    ends[:-1] = new[1:] | ~inside[1:]
    last = np.flatnonzero(ends & inside)
    anchor = anchor[first]
    row = np.searchsorted(borders, first, "right") - 1
    parts = np.zeros(len(anchor), np.int64)
    for low, high in _leads(length):
        # what all windows of this part have in common
        there = (low <= high) & (anchor - low >= first) & (anchor - high <= last)
        parts = parts << 8 | _short(sums, anchor - low, anchor - high + length, there)
    around = textbuf.mix(textbuf.slice_hashes(sums, first, last + length) + (anchor - first).astype(np.uint64))
    return {
        "row": row, "first": first - borders[row], "last": last - borders[row], "lead": anchor - first,
        "prefix": prefixes[anchor].view(np.int64), "around": (around >> np.uint64(32)).astype(np.int64), "parts": parts,
    }


def _anchor_table(docs: DataFrame, length: int) -> DataFrame:
    """All anchors, packed into few columns since all of them are shuffled.

    ``place`` holds the first window, the number of further windows, the bytes from the first
    window's start to the anchor and, as its last two bits, what is known already: whether the surroundings occur in an earlier document of the same chunk,
    and whether the anchor is one of a crowd.  So text that very many documents share, and phrases
    in ever new surroundings, add few rows a chunk to any one key.
    """

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in textbuf.chunks(batches, "text", 4 * textbuf.CHUNK_BYTES):
            # found in smaller pieces, which bounds the memory for values at every position
            pieces = list(textbuf.chunks([chunk], "text"))
            each = [_anchors(piece.column("text"), length) for piece in pieces]
            ids = np.concatenate([piece.column("doc_id").to_numpy(zero_copy_only=False)[x["row"]] for piece, x in zip(pieces, each)])
            found = {name: np.concatenate([x[name] for x in each]) for name in each[0]}
            order = np.lexsort((ids, found["around"], found["prefix"]))
            same = np.zeros(len(order), bool)
            same[1:] = (found["prefix"][order][1:] == found["prefix"][order][:-1]) & (found["around"][order][1:] == found["around"][order][:-1])
            group = np.cumsum(~same) - 1
            known = np.zeros(len(order), bool)
            known[order] = ids[order] > ids[order][np.flatnonzero(~same)][group] if len(order) else False
            rest = found["around"] << 32 | found["parts"]
            fresh = order[~known[order]]
            _, at, sizes = np.unique(found["prefix"][fresh], return_index=True, return_counts=True)
            # a long text may repeat the same surroundings, which count once
            crowded = np.add.reduceat((~same[~known[order]]).astype(int), at) >= _CROWD if len(at) else np.zeros(0, bool)
            state = known.astype(np.int64)
            state[fresh] = np.where(np.repeat(crowded, sizes), _SKIPS, 0)
            state[fresh[at[crowded]]] = _SIGN
            place = found["first"] << 32 | (found["last"] - found["first"]) << 17 | found["lead"] << 2 | state
            # rows with nothing to compare here are spread evenly; the upper half stays for the sort by windows
            spread = np.where(known, 0, found["prefix"] >> 32 << 32) | textbuf.mix((ids * 31 + found["first"]).astype(np.uint64)).view(np.int64) & 0xFFFFFFFF
            prefix = np.where((state == _KNOWN) | (state == _SKIPS), spread, found["prefix"])
            # zeros take little room in the shuffle
            columns = [pa.array(c) for c in (ids, place, prefix, np.where(known, 0, rest))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "place", "prefix", "rest"])

    return docs.mapInArrow(anchors, "doc_id bigint, place bigint, prefix bigint, rest bigint")


def _repeated_anchors(anchors: DataFrame, length: int) -> DataFrame:
    """Anchors whose windows all repeat earlier ones, and with their ``prefix`` those of which some may."""
    by = lambda *columns: Window.partitionBy("prefix", *columns)
    differ = lambda column, over: F.min(column).over(over) < F.max(column).over(over)
    part = lambda column, shift, bits: F.shiftright(column, shift).bitwiseAND(F.lit((1 << bits) - 1))
    near = lambda column: (F.col(column) > 0) & differ("around", by(column)) & differ("doc_id", by(column))
    parts = [f"part_{n}" for n in range(_PARTS)]
    found = (
        anchors.repartition("prefix").withColumn("state", part("place", 0, 2)).withColumn("known", F.col("state") == _KNOWN)
        .withColumn("crowded", (F.max("state").over(by()) == _SIGN) | (F.col("state") == _SKIPS))
        .withColumn("shared", differ("doc_id", by())).where("shared OR known OR crowded")
        .withColumn("around", F.shiftright("rest", 32))
        .withColumns({name: part("rest", 8 * (_PARTS - 1 - n), 8) for n, name in enumerate(parts)})
        .withColumn("whole", F.col("known") | (F.col("doc_id") > F.min("doc_id").over(by("around"))))
    )
    for name in parts:
        found = found.withColumn(f"near_{name}", near(name))
    found = found.withColumns({"first": F.shiftright("place", 32), "more": part("place", 17, 15), "lead": part("place", 2, 15)})
    anchor, last = F.col("first") + F.col("lead"), F.col("first") + F.col("more")
    entire = F.col("whole") | F.col("crowded")
    # from the earliest to the latest window of all parts that may repeat
    start = F.least(*(F.when(F.col(f"near_{name}"), anchor - high) for name, (_, high) in zip(parts, _leads(length))))
    end = F.greatest(*(F.when(F.col(f"near_{name}"), anchor - low) for name, (low, _) in zip(parts, _leads(length))))
    return found.where(entire | start.isNotNull()).select(
        "doc_id", F.when(entire, F.col("first")).otherwise(F.greatest("first", start)).cast("int").alias("first"),
        F.when(entire, last).otherwise(F.least(last, end)).cast("int").alias("last"), F.when(~F.col("whole"), F.col("prefix")).alias("prefix"),
    )


def _windows(found: DataFrame, length: int) -> DataFrame:
    """The hash of every window of the given anchors, with half of its anchor's own hash.

    Windows that repeat an earlier document of the same chunk have -1 - ``first`` for ``first`` and any hash.
    """

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in textbuf.chunks(batches, "text"):
            data, borders = textbuf.buffer(chunk.column("text"))
            anchors = chunk.column("anchors")
            row = np.repeat(np.arange(len(anchors)), np.diff(anchors.offsets.to_numpy()))
            first, last, prefix = (x.to_numpy(zero_copy_only=False) for x in anchors.flatten().flatten())
            sizes = last - first + 1
            at = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            row, prefix = np.repeat(row, sizes), np.repeat(prefix, sizes)
            hashes = textbuf.slice_hashes(textbuf.prefix_hashes(data), borders[row] + at, borders[row] + at + length)
            half = (prefix >> 32).astype(np.int32)
            ids, hashes = chunk.column("doc_id").to_numpy()[row], hashes.view(np.int64)
            order = np.lexsort((ids, half, hashes))
            new = np.ones(len(order), bool)
            new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (half[order][1:] != half[order][:-1])
            known = np.zeros(len(order), bool)
            known[order] = ids[order] > ids[order][np.flatnonzero(new)][np.cumsum(new) - 1] if len(order) else False
            at, hashes = np.where(known, -1 - at, at), np.where(known, textbuf.mix((ids * 31 + at).astype(np.uint64)).view(np.int64), hashes)
            columns = [ids, at.astype(np.int32), half, hashes]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "first", "prefix", "window"])

    return found.mapInArrow(windows, "doc_id bigint, first int, prefix int, window bigint")


def remove_repeats(docs: DataFrame, length: int = 50, text: str = "text") -> DataFrame:
    """Remove every byte that lies in ``length`` bytes which also occur in a document with a smaller doc_id.

    Texts are taken as UTF-8 bytes; null is empty.  Repeats are judged on the
    texts as given, may overlap and never cross documents.  Returns per row
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``kept`` (the other bytes, joined).  A document without id is kept whole and
    does not count as a source of repeats.  Rows with the same doc_id must have the
    same text.  ``length`` must be over 16 and below 32,768.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    named = texts.where("doc_id IS NOT NULL")
    repeated = written(_repeated_anchors(_anchor_table(named, length), length), "repeated-anchors", compression="zstd")
    open_anchors = repeated.where("prefix IS NOT NULL").groupBy("doc_id").agg(F.collect_list(F.struct("first", "last", "prefix")).alias("anchors"))
    same = Window.partitionBy("window", "prefix")
    windows = (
        _windows(named.join(open_anchors, "doc_id"), length)
        .withColumn("source", F.min("doc_id").over(same)).where("doc_id > source OR first < 0")
        .withColumn("first", F.when(F.col("first") < 0, -1 - F.col("first")).otherwise(F.col("first")))
        .select("doc_id", "first", F.col("first").alias("last"))
    )
    # written, so that the shuffled windows are gone before the texts are shuffled again
    windows = written(windows, "repeated-windows", compression="zstd")
    runs = repeated.where("prefix IS NULL").select("doc_id", "first", "last").union(windows)
    runs = runs.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = []
            runs = batch.column("runs")
            edges = [x.to_numpy(zero_copy_only=False) for x in runs.flatten().flatten()]
            ends = np.cumsum(runs.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            for data, start, end in zip(batch.column("text").cast(pa.binary()).to_pylist(), np.append(0, ends[:-1]), ends):
                if start == end:
                    results.append((len(data), 0, 0, data))
                    continue
                depth = np.zeros(len(data) + 1, np.int64)
                np.add.at(depth, edges[0][start:end], 1)
                np.add.at(depth, edges[1][start:end] + length, -1)
                gone = np.cumsum(depth) > 0
                spans = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[0])
                results.append((len(data), int(gone.sum()), spans, np.frombuffer(data, np.uint8)[~gone[:-1]].tobytes()))
            columns = [pa.array(c, kind) for c, kind in zip(zip(*results), [pa.int64()] * 3 + [pa.binary()])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    joined = named.join(runs, "doc_id", "left").select("doc_id", "text", "runs")
    unnamed = texts.where("doc_id IS NULL").select("doc_id", "text", F.lit(None).cast(joined.schema["runs"].dataType).alias("runs"))
    return joined.union(unnamed).mapInArrow(cut, schema)
