"""Benchmark passages in documents, found by winnowing.

Of every window of consecutive k-word runs ("grams"), winnowing keeps the one
with the smallest hash.  A passage shared by a document and a benchmark item
holds the same windows in both, so both keep the same gram of it: looking up the
kept grams of the documents among those of the benchmark misses no shared
passage of the guaranteed length.  Each match is then extended to the word
windows around it, which are compared exactly.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countwise.llm import textbuf
from countwise.llm.storage import written

_GRAM = 5


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    data, borders = textbuf.buffer(texts)
    data = textbuf.LOWER[data]
    starts, ends, first = textbuf.spans(data, borders, textbuf.ALPHANUMERIC)
    return data, starts, ends, first, textbuf.slice_hashes(textbuf.prefix_hashes(data), starts, ends)


def _winnow(words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the grams kept, so that every run of ``length`` words keeps one."""
    gram = min(_GRAM, length)
    hashes = textbuf.gram_hashes(words, gram)
    window = length - gram + 1
    if len(hashes) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    least = hashes[: len(hashes) - window + 1].copy()
    for step in range(1, window):
        np.minimum(least, hashes[step : step + len(least)], out=least)
    kept = np.zeros(len(hashes), bool)
    for step in range(window):
        kept[step : step + len(least)] |= hashes[step : step + len(least)] == least
    at = np.flatnonzero(kept)
    return at, hashes[at]


class Passages:
    """The windows of a block of benchmark items, by their number of words."""

    def __init__(self, ids: list[str | None], texts: list[str | None], length: int):
        data, starts, ends, first, hashes = _words(pa.array([t or "" for t in texts], pa.string()))
        raw = data.tobytes()
        owners: dict[int, dict[bytes, set[str]]] = defaultdict(lambda: defaultdict(set))
        where: dict[int, dict[bytes, int]] = defaultdict(dict)
        for item, (begin, end) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
            size = min(length, end - begin)
            words = [raw[i:j] for i, j in zip(starts[begin:end].tolist(), ends[begin:end].tolist())]
            for at in range(end - begin - size + 1 if size else 0):
                key = b" ".join(words[at : at + size])
                owners[size][key].update([] if ids[item] is None else [ids[item]])
                where[size][key] = begin + at
        self.by_size = {}
        for size, found in owners.items():
            keys = list(found)
            windows = textbuf.gram_hashes(hashes, size, np.array([where[size][k] for k in keys]))
            self.by_size[size] = (np.unique(_winnow(hashes, size)[1]), np.unique(windows), dict(found))

    def find(self, texts: pa.Array) -> tuple[np.ndarray, dict[int, tuple[list[int], set[str]]]]:
        """Words per text; for texts with hits, the words hit (from 0) and the items."""
        data, starts, ends, first, hashes = _words(texts)
        hits: dict[int, tuple[list[int], set[str]]] = {}
        for size, (grams, windows, owners) in self.by_size.items():
            at, kept = _winnow(hashes, size)
            place = np.minimum(np.searchsorted(grams, kept), len(grams) - 1)
            at = at[grams[place] == kept]
            near = np.unique((at[:, None] - np.arange(max(1, size - _GRAM + 1))).ravel())
            near = near[(near >= 0) & (near + size <= len(hashes))]
            text = np.searchsorted(first, near, "right") - 1
            inside = near + size <= first[text + 1]
            near, text = near[inside], text[inside]
            full = textbuf.gram_hashes(hashes, size, near)
            same = windows[np.minimum(np.searchsorted(windows, full), len(windows) - 1)] == full
            for word, row in zip(near[same].tolist(), text[same].tolist()):
                key = b" ".join(data[i:j].tobytes() for i, j in zip(starts[word : word + size], ends[word : word + size]))
                if key in owners:
                    words, items = hits.setdefault(row, ([], set()))
                    words.extend(range(word - first[row], word - first[row] + size))
                    items.update(owners[key])
        return np.diff(first), hits


def find_passages(
    docs: DataFrame, benchmark: DataFrame, length: int = 10, text: str = "text", block_bytes: int = 8 << 20,
) -> DataFrame:
    """Documents with ``n_words``, ``hit_words`` (positions from 0) and ``item_ids``.

    Words are runs of ASCII letters and digits and of characters outside ASCII,
    with A-Z in lower case.  A word is hit if it lies in ``length`` consecutive
    words that some benchmark item also holds; an item with fewer words counts
    as a whole.  ``item_ids`` lists the items found, sorted as strings; an item
    without id marks words but is not listed.  Null texts have no words.  All
    other columns of ``docs`` are passed through, but for columns named like a result.

    The benchmark is sent to the tasks in blocks of about ``block_bytes`` of
    text, each with one pass over the documents, so memory is bounded whatever
    its size; documents are never shuffled.
    """
    results = ["n_words", "hit_words", "item_ids"]
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    fields = [f for f in docs.schema.fields if f.name not in results]
    quoted = lambda name: "`" + name.replace("`", "``") + "`"
    schema = ", ".join(f"{quoted(f.name)} {f.dataType.simpleString()}" for f in fields)
    schema += ", n_words bigint, hit_words array<int>, item_ids array<string>"
    found = docs.select(*(quoted(f.name) for f in fields)).withColumns({
        "n_words": F.lit(0).cast("bigint"), "hit_words": F.array().cast("array<int>"), "item_ids": F.array().cast("array<string>"),
    })
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        passages = Passages([r[0] for r in rows], [r[1] for r in rows], length)

        def mark(batches: Iterator[pa.RecordBatch], passages: Passages = passages) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                start = 0
                for chunk in textbuf.chunks([batch], text):
                    part = batch.slice(start, chunk.num_rows)
                    start += chunk.num_rows
                    n_words, hits = passages.find(chunk.column(text))
                    words, ids = part.column("hit_words").to_pylist(), part.column("item_ids").to_pylist()
                    for row, (more, items) in hits.items():
                        words[row], ids[row] = sorted({*words[row], *more}), sorted({*ids[row], *items})
                    columns = [part.column(f.name) for f in fields]
                    columns += [pa.array(n_words), pa.array(words, pa.list_(pa.int32())), pa.array(ids, pa.list_(pa.string()))]
                    yield pa.RecordBatch.from_arrays(columns, part.schema.names)

        found = found.mapInArrow(mark, schema)
        if block + 1 < blocks:
            found = written(found, "passages")
    return found
