"""Quality rules: fixed limits and boosted trees over document statistics.

Documents are measured in one pass.  A document fails the fixed rules when it
has too few words or repeats itself too much; the others are judged by
gradient-boosted trees fitted to labelled documents.  The trees are constrained
so that more symbols, repeated lines or repeated words can never raise a
document's score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countwise.llm import textbuf

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Features of the trees, with the direction a rise may move the score:
# -1 never up, 0 free.
FEATURES = {
    "log_words": 0, "word_length": 0, "symbols": -1, "duplicate_lines": -1, "repeated_words": -1,
    "capitals": 0, "digits": 0, "punctuation": 0, "line_words": 0,
}

_REPEAT_WINDOW = 8


def _members(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


_SYMBOLS = _members(b"#*$%&|<>")
_CAPITALS = _members(bytes(range(65, 91)))
_DIGITS = _members(b"0123456789")
_PUNCTUATION = _members(b"!?.,;:-_/\\()[]{}'\"@^~`+=")


def _within(text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Keys that are equal only for equal hashes of the same text."""
    return textbuf.mix(hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _repeated_words(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per word: whether it lies in a run of eight words found more than once in its text."""
    grams = textbuf.gram_hashes(words, _REPEAT_WINDOW)
    whole = np.flatnonzero(textbuf.whole_grams(first, _REPEAT_WINDOW, len(grams)))
    keys = _within(np.searchsorted(first, whole, "right"), grams[whole])
    order = np.argsort(keys)
    keys = keys[order]
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[1:] == keys[:-1]
    found = whole[order[same[:-1] | same[1:]]]
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, found, 1)
    np.add.at(depth, found + _REPEAT_WINDOW, -1)
    return np.cumsum(depth[:-1]) > 0


def measure(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The statistics and the tree features of each text, one row per text."""
    data, borders = textbuf.buffer(texts)
    starts, ends, first = textbuf.spans(data, borders, textbuf.NOT_SPACE)
    n = len(texts)
    sums = textbuf.prefix_hashes(data)
    total = lambda flags, at=borders: np.diff(np.searchsorted(np.flatnonzero(flags), at))
    characters = (data & 0xC0) != 0x80
    n_words = np.diff(first)
    # a line counts by its exact characters, so runs between line feeds are hashed whole
    is_line = np.ones(256, bool)
    is_line[0x0A] = False
    line_start, line_end, line_first = textbuf.spans(data, borders, is_line)
    has_word = np.searchsorted(starts, line_start) < np.searchsorted(starts, line_end)
    line_text = np.repeat(np.arange(n), np.diff(line_first))[has_word]
    line_hash = textbuf.slice_hashes(sums, line_start[has_word], line_end[has_word])
    n_lines = np.bincount(line_text, minlength=n)
    _, kinds = np.unique(_within(line_text, line_hash), return_index=True)
    n_dup_lines = n_lines - np.bincount(line_text[kinds], minlength=n)
    repeated = _repeated_words(textbuf.slice_hashes(sums, starts, ends), first)
    counts = np.stack([
        n_words, total(characters & textbuf.NOT_SPACE[data]), total(_SYMBOLS[data]), n_dup_lines, total(repeated, first),
    ], axis=1).astype(np.int64)
    words, size = np.maximum(n_words, 1), np.maximum(counts[:, 1], 1)
    features = np.stack([
        np.log1p(n_words), counts[:, 1] / words, counts[:, 2] / size, n_dup_lines / np.maximum(n_lines, 1),
        counts[:, 4] / words, total(_CAPITALS[data]) / size, total(_DIGITS[data]) / size,
        total(_PUNCTUATION[data]) / size, n_words / np.maximum(n_lines, 1),
    ], axis=1).astype(float)
    return counts, features


class Trees:
    """Boosted trees of equal depth as flat arrays: node i has the children 2i + 1 and 2i + 2."""

    def __init__(self, depth: int, feature: np.ndarray, limit: np.ndarray, leaf: np.ndarray, bias: float):
        self.depth, self.feature, self.limit, self.leaf, self.bias = depth, feature, limit, leaf, bias

    def score(self, features: np.ndarray) -> np.ndarray:
        """The log odds of good quality of every row, all rows and trees at once."""
        tree = np.arange(len(self.feature))
        node = np.zeros((len(features), len(tree)), np.int64)
        for _ in range(self.depth):
            value = np.take_along_axis(features, self.feature[tree, node], 1)
            node = 2 * node + 1 + (value > self.limit[tree, node])
        return self.bias + self.leaf[tree, node - (2**self.depth - 1)].sum(axis=1)


def fit_trees(
    features: np.ndarray, good: np.ndarray, direction: list[int], trees: int = 60, depth: int = 3,
    rate: float = 0.2, bins: int = 64, smooth: float = 1.0,
) -> Trees:
    """Fit boosted trees to 0/1 labels by second-order steps of the logistic loss.

    Splits are sought among ``bins`` quantiles of each feature.  A feature with
    direction -1 (or 1) splits only where the right side's value is not above
    (below) the left side's, and both sides' later values stay on their side of
    the middle, so the score is monotonic in it.  Without rows of both labels
    every document gets the same score: the label of those seen, or good.
    """
    inner = 2**depth - 1
    shape = (trees, inner)
    feature, limit = np.zeros(shape, np.int64), np.full(shape, np.inf)
    leaf = np.zeros((trees, inner + 1))
    share = good.mean() if len(good) else 1.0
    if share in (0.0, 1.0):
        return Trees(depth, feature, limit, leaf, 1.0 if share else -1.0)
    bias = float(np.log(share / (1 - share)))
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in features.T]
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, features.T)], axis=1)
    score = np.full(len(good), bias)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, curve = good - chance, np.maximum(chance * (1 - chance), 1e-9)
        node = np.zeros(len(good), np.int64)
        low, high = {0: -np.inf}, {0: np.inf}
        for at in range(inner):
            rows = np.flatnonzero(node == at)
            low[2 * at + 1] = low[2 * at + 2] = low[at]
            high[2 * at + 1] = high[2 * at + 2] = high[at]
            value = lambda g, h: np.clip(g / (h + smooth), low[at], high[at])
            gain = lambda g, h: value(g, h) * g - 0.5 * (h + smooth) * value(g, h) ** 2
            best = 1e-6
            for k, edge in enumerate(edges):
                if not len(edge) or len(rows) < 2:
                    continue
                g = np.cumsum(np.bincount(binned[rows, k], slope[rows], len(edge) + 1))
                h = np.cumsum(np.bincount(binned[rows, k], curve[rows], len(edge) + 1))
                left, right = value(g[:-1], h[:-1]), value(g[-1] - g[:-1], h[-1] - h[:-1])
                better = gain(g[:-1], h[:-1]) + gain(g[-1] - g[:-1], h[-1] - h[:-1]) - gain(g[-1], h[-1])
                better[(right - left) * direction[k] < 0] = -np.inf
                cut = int(np.argmax(better))
                if better[cut] > best:
                    best, feature[tree, at], limit[tree, at] = better[cut], k, edge[cut]
                    middle = (left[cut] + right[cut]) / 2
                    sides = {-1: (middle, high[at], low[at], middle), 1: (low[at], middle, middle, high[at])}
                    bounds = sides.get(direction[k], (low[at], high[at], low[at], high[at]))
                    low[2 * at + 1], high[2 * at + 1], low[2 * at + 2], high[2 * at + 2] = bounds
            node[rows] = 2 * at + 1 + (features[rows, feature[tree, at]] > limit[tree, at])
        end = node - inner
        g, h = np.bincount(end, slope, inner + 1), np.bincount(end, curve, inner + 1)
        bounds = np.array([(low[inner + k], high[inner + k]) for k in range(inner + 1)])
        leaf[tree] = rate * np.clip(g / (h + smooth), bounds[:, 0], bounds[:, 1])
        score += leaf[tree, end]
    return Trees(depth, feature, limit, leaf, bias)


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, text: str = "text") -> Trees:
    """Fit the trees to labelled documents.

    ``labels`` has doc_id and quality (1 good, 0 bad).  At most ``sample_rows``
    labelled documents are used, chosen by a hash of their id, so their ids can be
    broadcast and the driver holds that many rows of features at most.
    """
    chosen = (
        labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample_rows)
    )

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in textbuf.chunks(batches, text):
            columns = [pa.array(x) for x in measure(chunk.column(text))[1].T]
            yield pa.RecordBatch.from_arrays([chunk.column("quality"), *columns], ["quality", *FEATURES])

    schema = "quality int, " + ", ".join(f"{name} double" for name in FEATURES)
    rows = (
        docs.select("doc_id", text).join(F.broadcast(chosen), "doc_id").select(F.col("quality").cast("int").alias("quality"), text)
        .mapInArrow(features, schema).toPandas().sort_values(["quality", *FEATURES])
    )
    return fit_trees(rows[list(FEATURES)].to_numpy(float), rows["quality"].to_numpy(float), list(FEATURES.values()))


def assess_quality(
    docs: DataFrame, trees: Trees, min_words: int = 20, max_repeat_percent: int = 30, text: str = "text",
    keep_text: bool = False,
) -> DataFrame:
    """Per document: its statistics, ``base_failed``, ``score`` and ``kept``.

    ``base_failed`` marks documents under ``min_words`` words or with more than
    ``max_repeat_percent`` percent of their words in repeated runs of eight.
    ``score`` is the trees' log odds of good quality; a document is kept when
    it passes the fixed rules and its score is not negative.  A null text has
    no words and fails.  All other columns are passed through (but for columns
    named like a result); the text only with ``keep_text``.
    """
    added = [*STATISTICS, "base_failed", "score", "kept"]
    carried = [f for f in docs.schema.fields if f.name not in added and f.name != text]

    def assess(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [measure(chunk.column("__text")) for chunk in textbuf.chunks([batch], "__text")]
            if not parts:
                continue
            counts, features = (np.concatenate(x) for x in zip(*parts))
            score = trees.score(features)
            failed = (counts[:, 0] < min_words) | (100 * counts[:, 4] > max_repeat_percent * counts[:, 0])
            results = [pa.array(x) for x in (*counts.T, failed, score, ~failed & (score >= 0))]
            kept = [(f.name, batch.column(f.name)) for f in carried] + ([(text, batch.column("__text"))] if keep_text else [])
            yield pa.RecordBatch.from_arrays([c for _, c in kept] + results, [name for name, _ in kept] + added)

    quoted = lambda name: "`" + name.replace("`", "``") + "`"
    columns = [f"{quoted(f.name)} {f.dataType.simpleString()}" for f in carried] + [f"{quoted(text)} string"] * keep_text
    schema = ", ".join([*columns, *(f"{s} bigint" for s in STATISTICS), "base_failed boolean, score double, kept boolean"])
    source = docs.select(*(F.col(quoted(f.name)) for f in carried), F.col(quoted(text)).alias("__text"))
    return source.mapInArrow(assess, schema)
