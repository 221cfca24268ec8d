"""Language-model scores of documents from a log-bilinear neural model.

The most frequent tokens are classes of their own; all others share one, in which
their frequency tells them apart.  A class has a vector, a matrix turns the vector of
the token before into a prediction, and the scores of what follows are its products
with all vectors.  The model is fitted in numpy by noise-contrastive estimation to the
counts of all pairs of neighbouring classes in the corpus, which Spark adds up.

All pairs of neighbouring tokens seen in training, rare ones included, also have a weight
of their own, added to the pair's score.  It is fitted by noise-contrastive estimation as well,
with the model without these weights as the noise.  For a single weight that has a
closed solution: the odds of the pair's count, less a discount for chance, to that of the noise.

The model sent to the tasks holds the most frequent tokens and pairs.  The counts of all others
are exchanged in parts: each piece of the corpus asks for those of its own pairs.

All chances add up to one.
"""

from __future__ import annotations

import itertools
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countwise.llm import textbuf
from countwise.llm.storage import written

# Pairs whose counts are added up together, at most; about 100 bytes of memory each.
PART_PAIRS = 1 << 21

# What a pair's count is lowered by, since pairs found a few times are partly chance.
DISCOUNT = 0.75

# Stands for the end of a text; no word holds a line feed.
_END = textbuf.slice_hashes(textbuf.prefix_hashes(np.array([10], np.uint8)), np.array([0]), np.array([1]))[0]


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all tokens with each text's end, and the n + 1 borders between texts."""
    data, borders = textbuf.buffer(texts)
    data = textbuf.LOWER[data]
    starts, ends, first = textbuf.spans(data, borders, textbuf.NOT_SPACE)
    tokens = np.full(len(starts) + len(texts), _END)
    text_ends = first[1:] + np.arange(len(texts))
    is_word = np.ones(len(tokens), bool)
    is_word[text_ends] = False
    tokens[is_word] = textbuf.slice_hashes(textbuf.prefix_hashes(data), starts, ends)
    return tokens, np.append(0, text_ends + 1)


def count_tokens(docs: DataFrame) -> DataFrame:
    """``token`` (a 64-bit hash) and ``count`` over all texts; repeats within a chunk are added up first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in textbuf.chunks(batches, "text", 4 * textbuf.CHUNK_BYTES):
            tokens, counts = np.unique(_tokens(chunk.column("text"))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(tokens.view(np.int64)), pa.array(counts)], ["token", "count"])

    return docs.select("text").mapInArrow(count, "token bigint, count bigint").groupBy("token").agg(F.sum("count").alias("count"))


def _arrays(rows: DataFrame) -> list[np.ndarray]:
    """The columns of a bounded number of rows, 64-bit integers without nulls."""
    # as Arrow data, since rows as Python objects take twenty times the memory
    return [column.to_numpy() for column in rows.toArrow().columns]


class Lexicon:
    """The most frequent tokens with their counts; the first of them are classes."""

    def __init__(self, tokens: np.ndarray, counts: np.ndarray, classes: int):
        order = np.lexsort((tokens, -counts, tokens != _END))
        classed = np.full(len(tokens), min(classes, len(tokens)))
        classed[order[:classes]] = np.arange(len(order[:classes]))
        self.classes = len(order[:classes]) + 1
        by_token = np.argsort(tokens)
        self.tokens, self.counts, self.classed = tokens[by_token], counts[by_token], classed[by_token]

    def places(self, tokens: np.ndarray) -> np.ndarray:
        """Where each token is in the arrays, or -1."""
        at = np.minimum(np.searchsorted(self.tokens, tokens), len(self.tokens) - 1)
        return np.where(self.tokens[at] == tokens, at, -1)

    def classes_at(self, places: np.ndarray) -> np.ndarray:
        """The class of the token at each place; tokens that are not here are in the last."""
        return np.where(places < 0, self.classes - 1, self.classed[places])

    def counts_at(self, places: np.ndarray) -> np.ndarray:
        """The count of the token at each place; 0 for those that are not here."""
        return np.where(places < 0, 0, self.counts[places])

    def before(self, places: np.ndarray, borders: np.ndarray) -> np.ndarray:
        """The place of the token before each one; a text starts after an end."""
        before = np.empty_like(places)
        before[1:] = places[:-1]
        before[borders[:-1]] = self.places(np.array([_END]))[0]
        return before


def _shared(docs: DataFrame, value: object) -> Broadcast:
    """A value sent to every executor once, with the code it needs; tasks unpickle it."""
    return docs.sparkSession.sparkContext.broadcast(cloudpickle.dumps(value))


def _pair_counts(docs: DataFrame, shared: Broadcast, size: int) -> np.ndarray:

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = pickle.loads(shared.value)
        total = np.zeros(size * size, np.int64)
        for chunk in textbuf.chunks(batches, "text"):
            tokens, borders = _tokens(chunk.column("text"))
            places = lexicon.places(tokens)
            before = lexicon.classes_at(lexicon.before(places, borders))
            total += np.bincount(before * size + lexicon.classes_at(places), minlength=size * size)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["pair", "count"])

    places, found = _arrays(docs.select("text").mapInArrow(pairs, "pair bigint, count bigint").groupBy("pair").agg(F.sum("count")))
    counts = np.zeros(size * size)
    counts[places] = found
    return counts.reshape(size, size)


def fit_log_bilinear(pairs: np.ndarray, **options) -> np.ndarray:
    """Log10 probabilities of every class (columns) after every class (rows)."""
    predictions, vectors, bias = fit_vectors(pairs, **options)
    scores = (predictions @ vectors.T + bias).astype(float)
    scores -= scores.max(axis=1, keepdims=True)
    return (scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))) / np.log(10)


def fit_vectors(
    pairs: np.ndarray, width: int = 24, noise: float = 10.0, steps: int = 150, rate: float = 0.05
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per class: the prediction it makes as the one before, its vector and its bias.

    Noise-contrastive estimation tells the observed successors from ``noise`` times
    as many drawn by class frequency.  With all pair counts at hand, both sides are
    summed exactly instead of sampled.
    """
    total = max(pairs.sum(), 1.0)
    seen = (pairs / total).astype(np.float32)
    drawn = ((pairs.sum(axis=0) + 1) / (total + len(pairs))).astype(np.float32)
    contrast = noise * np.outer(seen.sum(axis=1), drawn)
    random = np.random.default_rng(0)
    weights = [
        random.normal(0, 0.1, (len(pairs), width)).astype(np.float32), np.eye(width, dtype=np.float32), np.log(drawn),
    ]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    for step in range(1, steps + 1):
        vectors, matrix, bias = weights
        predicted = vectors @ matrix
        odds = predicted @ vectors.T + bias - np.log(noise * drawn)
        true = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        slope = seen * (1 - true) - contrast * true
        slopes = [slope.T @ predicted + slope @ vectors @ matrix.T, vectors.T @ slope @ vectors, slope.sum(axis=0)]
        for weight, gradient, (mean, square) in zip(weights, slopes, moments):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
            weight += rate * (1 - step / (steps + 1)) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    vectors, matrix, bias = weights
    return vectors @ matrix, vectors, bias


def _most_frequent(counts: DataFrame, limit: int) -> tuple[DataFrame, int, int]:
    """The rows with the largest ``count``, ``limit`` at most, and the number and sum of all counts.

    Counts that differ by less than a tenth stand or fall together, so the driver sees a few hundred sums.
    """
    level = F.floor(F.log2("count") * 8)
    levels = sorted(counts.groupBy(level).agg(F.count("*"), F.sum("count")).collect(), reverse=True)
    held, lowest = 0, float("inf")
    for at, size, _ in levels:
        held += size
        if held > limit:
            break
        lowest = at
    return counts.where(level >= lowest), sum(row[1] for row in levels), sum(row[2] for row in levels)


def _frequent_pairs(docs: DataFrame, shared: Broadcast, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent pairs of neighbouring tokens of the lexicon, as sorted keys, with their counts."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = pickle.loads(shared.value)
        for chunk in textbuf.chunks(batches, "text", 4 * textbuf.CHUNK_BYTES):
            tokens, borders = _tokens(chunk.column("text"))
            places = lexicon.places(tokens)
            before = lexicon.before(places, borders)
            keys, counts = np.unique((before << 32 | places)[(before >= 0) & (places >= 0)], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], ["pair", "count"])

    counts = docs.select("text").mapInArrow(pairs, "pair bigint, count bigint").groupBy("pair").agg(F.sum("count").alias("count"))
    keys, found = _arrays(_most_frequent(written(counts, "pair-counts"), limit)[0])
    order = np.argsort(keys)
    return keys[order], found[order]


class Model:
    """A fitted model: chances of tokens after others, given by their places in its lexicon."""

    def __init__(self, lexicon: Lexicon, classes: tuple, pairs: tuple[np.ndarray, np.ndarray], vocabulary: int, train_tokens: int):
        self.lexicon, self.train_tokens = lexicon, train_tokens
        self.predictions, self.vectors, self.bias = classes
        self.norms = np.logaddexp.reduce(self.predictions @ self.vectors.T + self.bias, axis=1)
        classed = lexicon.classed < lexicon.classes - 1
        others = train_tokens - int(lexicon.counts[classed].sum()) + vocabulary - int((lexicon.counts[classed] > 0).sum()) + 1
        # of a token seen n times, n + 1 parts of all others; tokens never seen have one part together
        self.part, self.base_part = 1 / others, 1 / (train_tokens + vocabulary + 1)
        # The noise keeps the share of each token's successors that its weighted pairs leave.
        self.pairs, before = pairs[0], pairs[0] >> 32
        self.gains = ((pairs[1] - DISCOUNT) / lexicon.counts[before]).astype(np.float32)
        self.noise = np.append(1 - np.bincount(before, self.gains, len(lexicon.counts)), 1.0)

    def gains_of(self, before: np.ndarray, places: np.ndarray) -> np.ndarray:
        """What the pair's own weight adds to the chance; 0 where the model holds none."""
        if not len(self.pairs):
            return np.zeros(len(places), np.float32)
        keys = before << 32 | places
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where((self.pairs[at] == keys) & (places >= 0), self.gains[at], np.float32(0))

    def noise_beside(self, followers: np.ndarray) -> np.ndarray:
        """The share of noise after each token if so many more pairs that start with it have weights elsewhere."""
        followers = followers + np.bincount(self.pairs >> 32, minlength=len(followers))
        return np.append(np.where(followers > 0, DISCOUNT * followers / np.maximum(self.lexicon.counts, 1), 1.0), 1.0)

    def chances(
        self, before: np.ndarray, places: np.ndarray,
        counts: np.ndarray | None = None, noise: np.ndarray | None = None, gains: np.ndarray | None = None,
    ) -> np.ndarray:
        """The chance of each token after the one before it.

        The model knows the tokens of its lexicon and its most frequent pairs.  To take in all others,
        give the ``counts`` of the tokens, the share of ``noise`` after those before them and the ``gains`` of the pairs.
        """
        first, then = self.lexicon.classes_at(before), self.lexicon.classes_at(places)
        # batched products of predictions and vectors, one per token
        scores = np.einsum("ij,ij->i", self.predictions[first], self.vectors[then]) + self.bias[then] - self.norms[first]
        if counts is None:
            counts = self.lexicon.counts_at(places)
        neural = np.exp(scores.astype(float)) * np.where(then == self.lexicon.classes - 1, (counts + 1) * self.part, 1.0)
        return neural * (self.noise[before] if noise is None else noise) + (self.gains_of(before, places) if gains is None else gains)


def fit_model(train: DataFrame, counts: DataFrame, classes: int, lexicon_size: int, pair_limit: int) -> Model:
    """Fit a model to the column ``text``, with the token counts of :func:`count_tokens`."""
    end = int(_END.view(np.int64))
    frequent, vocabulary, train_tokens = _most_frequent(counts, lexicon_size)
    tokens, found = _arrays(frequent.union(counts.where(F.col("token") == end)).distinct())
    if not len(tokens):
        tokens, found = np.array([end]), np.array([0])
    lexicon = Lexicon(tokens.view(np.uint64), found, classes)
    shared = _shared(train, lexicon)
    return Model(lexicon, fit_vectors(_pair_counts(train, shared, lexicon.classes)), _frequent_pairs(train, shared, pair_limit), vocabulary, train_tokens)


def _packed(values: np.ndarray) -> bytes:
    """Numbers as bytes, all lowest ones first: the high bytes of small numbers compress to nothing."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpacked(parts: list[bytes], kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.concatenate([np.zeros(0, kind), *(np.frombuffer(part, np.uint8).reshape(size, -1).T.copy().view(kind)[:, 0] for part in parts)])


def _pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each pair of tokens."""
    return textbuf.gram_hashes(np.stack([first, second], axis=1).ravel(), 2, np.arange(0, 2 * len(first), 2))


class _Piece:
    """The tokens of some texts, and their pairs that have no weight in the model."""

    def __init__(self, row: dict, model: Model, parts: int):
        self.places = np.frombuffer(row["places"], np.int32).astype(np.int64)
        self.borders = np.append(0, np.cumsum(row["lengths"]))
        self.before = model.lexicon.before(self.places, self.borders)
        tokens = self.places.astype(np.uint64)
        tokens[self.places < 0] = np.frombuffer(row["rare"], np.uint64)
        first = np.empty_like(tokens)
        first[1:] = tokens[:-1]
        first[self.borders[:-1]] = self.before[0]
        self.gains = model.gains_of(self.before, self.places)
        self.at = np.flatnonzero(self.gains == 0)
        pairs, example, self.which = np.unique(_pair_hashes(first[self.at], tokens[self.at]), return_index=True, return_inverse=True)
        learned = np.repeat(row["learned"], row["lengths"])[self.at]
        counts = np.bincount(self.which, learned, len(pairs)).astype(np.uint32)
        first, rare = first[self.at][example], self.before[self.at][example] < 0
        # All pairs that start with the same rare token meet in one part, which so knows the token's count.
        part = (np.where(rare, textbuf.mix(first), pairs) % np.uint64(parts)).astype(np.int64)
        self.order = np.argsort(part, kind="stable")
        self.parts, self.starts = np.unique(part[self.order], return_index=True)
        # both tokens instead of the pair's hash, since the places of frequent tokens take three bytes
        self.asked = [values[self.order] for values in (first, tokens[self.at][example], counts)]

    def spread(self, answers: list[bytes]) -> np.ndarray:
        """The answers of all parts, in their order, at every token; 0 where nothing was asked."""
        values = np.zeros(len(self.order), np.int64)
        values[self.order] = _unpacked(answers, np.uint32)
        spread = np.zeros(len(self.places), np.int64)
        spread[self.at] = values[self.which]
        return spread


def _pieces(source: DataFrame, shared: Broadcast) -> DataFrame:
    """The texts as places in the lexicon and hashes of all other tokens, a few megabytes of text per row."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, numbers = pickle.loads(shared.value).lexicon, itertools.count(TaskContext.get().partitionId() << 32)
        for chunk in textbuf.chunks(batches, "text", 2 * textbuf.CHUNK_BYTES):
            tokens, borders = _tokens(chunk.column("text"))
            places = lexicon.places(tokens)
            lists = [pa.ListArray.from_arrays(pa.array([0, chunk.num_rows], pa.int32()), values)
                     for values in (chunk.column("doc_id"), chunk.column("learned"), pa.array(np.diff(borders)))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([next(numbers)]), *lists, pa.array([places.astype(np.int32).tobytes()]), pa.array([tokens[places < 0].tobytes()]),
                 pa.array([len(tokens)])],
                ["piece", "doc_ids", "learned", "lengths", "places", "rare", "size"],
            )

    schema = f"piece bigint, doc_ids array<{dict(source.dtypes)['doc_id']}>, learned array<boolean>, lengths array<bigint>, places binary, rare binary, size bigint"
    return source.mapInArrow(pieces, schema)


def _count_other_pairs(pieces: DataFrame, shared: Broadcast, parts: int, frequent: int) -> DataFrame:
    """Training counts of the pairs that have no weight in the model, for each piece that holds them.

    Per ``piece`` and ``part``: the ``counts`` of its pairs, and the count (``totals``) and number of different
    successors (``followers``) of their first tokens if rare.  Rows without a piece hold the places of
    frequent first tokens (``totals``) and the number of their pairs in this part (``followers``).
    The lexicon holds ``frequent`` tokens.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = pickle.loads(shared.value)
        for row in (row for batch in batches for at in range(batch.num_rows) for row in batch.slice(at, 1).to_pylist()):
            piece = _Piece(row, model, parts)
            cut = [[_packed(part) for part in np.split(values, piece.starts[1:])] for values in piece.asked]
            if len(piece.parts):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(piece.parts), pa.array([row["piece"]] * len(piece.parts)), *map(pa.array, cut)],
                    ["part", "piece", "first", "second", "counts"],
                )

    def answer(group: pa.Table) -> pa.Table:
        read = lambda name, kind: _unpacked(group.column(name).to_pylist(), kind)
        # piece by piece, so that the tokens of all pairs are never in memory together
        tokens = ([_unpacked([value.as_py()], np.uint64) for value in row] for row in zip(group.column("first"), group.column("second")))
        pairs = np.concatenate([_pair_hashes(first, second) for first, second in tokens])
        pairs, example, which = np.unique(pairs, return_index=True, return_inverse=True)
        counts = np.bincount(which, read("counts", np.uint32))
        first, owner = np.unique(read("first", np.uint64)[example], return_inverse=True)
        totals, followers = np.bincount(owner, counts), np.bincount(owner, counts > 0)
        known = first < frequent
        ends = np.cumsum([len(asked) // 8 for asked in group.column("first").to_pylist()])[:-1]
        cut = lambda values: [_packed(part) for part in np.split(values.astype(np.uint32), ends)]
        rare = lambda values: cut(np.where(known, 0, values)[owner][which])
        last = lambda values: [_packed(values[known].astype(np.uint32))]
        return pa.table({
            "piece": pa.array([*group.column("piece").to_pylist(), None], pa.int64()),
            "part": pa.array(group.column("part").to_pylist()[:1] * (group.num_rows + 1), pa.int64()),
            "counts": [*cut(counts[which]), b""], "totals": rare(totals) + last(first), "followers": rare(followers) + last(followers),
        })

    asked = pieces.mapInArrow(ask, "part bigint, piece bigint, first binary, second binary, counts binary")
    return asked.groupBy("part").applyInArrow(answer, "piece bigint, part bigint, counts binary, totals binary, followers binary")


def _followers(answers: DataFrame, size: int) -> np.ndarray:
    """How many of the pairs counted in ``answers`` start with each token of the lexicon."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for first, followers in zip(batch.column("totals").to_pylist(), batch.column("followers").to_pylist()):
                total[_unpacked([first], np.uint32)] += _unpacked([followers], np.uint32)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["place", "followers"])

    rows = answers.where("piece IS NULL").select("totals", "followers").mapInArrow(add, "place bigint, followers bigint")
    places, found = _arrays(rows.groupBy("place").agg(F.sum("followers")))
    followers = np.zeros(size, np.int64)
    followers[places] = found
    return followers


def score_texts(
    docs: DataFrame, learn: Column, classes: int = 1024, lexicon_size: int = 1 << 18, text: str = "text", pair_limit: int = 1 << 21
) -> DataFrame:
    """Score every text with a model of those for which ``learn`` is true.

    Tokens are runs of characters other than ASCII white space with A-Z in lower
    case, and one end per text.  Returns per row ``doc_id``, ``learned``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` (all training
    tokens), ``base_score`` (log10 probability by smoothed token frequency alone)
    and ``score`` (log10 probability by the model).  Null texts are empty.

    The model sent to the tasks has a bounded size: the ``lexicon_size`` most
    frequent tokens, and weights for the ``pair_limit`` most frequent of their pairs.
    Both limits change only where a count is looked up: those of all other tokens
    and pairs are added up in parts and sent to the texts that hold them.
    """
    source = docs.select("doc_id", F.coalesce(learn, F.lit(False)).alias("learned"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    train = source.where("learned")
    model = fit_model(train, written(count_tokens(train), "token-counts"), classes, lexicon_size, pair_limit)
    shared, size = _shared(docs, model), len(model.lexicon.tokens)
    pieces = written(_pieces(source, shared), "pieces", compression="zstd")
    parts = (pieces.agg(F.sum("size")).first()[0] or 0) // PART_PAIRS + 1
    answers = written(_count_other_pairs(pieces, shared, parts, size), "other-pairs", compression="zstd")
    left = model.noise_beside(_followers(answers, size))

    def score(texts: pa.Table, found: pa.Table) -> pa.Table:
        model, row = pickle.loads(shared.value), texts.drop_columns("doc_ids").to_pylist()[0]
        piece, found = _Piece(row, model, parts), found.sort_by("part")
        pairs, totals, followers = (piece.spread(found.column(name).to_pylist()) for name in ("counts", "totals", "followers"))
        count = model.lexicon.counts_at(piece.places)
        # A rare token is the first of a pair at the next place, where its count is.
        rare = np.flatnonzero(piece.places < 0)
        count[rare] = totals[rare + 1]
        before = np.where(piece.before < 0, totals, model.lexicon.counts_at(piece.before))
        noise = np.where(followers > 0, DISCOUNT * followers / np.maximum(totals, 1), left[piece.before])
        gains = piece.gains + np.where(pairs > 0, (pairs - DISCOUNT) / np.maximum(before, 1), 0)
        chances = model.chances(piece.before, piece.places, count, noise, gains)
        add = lambda values: np.add.reduceat(values, piece.borders[:-1])
        return pa.table({
            "doc_id": texts.column("doc_ids").combine_chunks().flatten(), "learned": row["learned"], "n_tokens": row["lengths"],
            "n_known": add((count > 0).astype(np.int64)), "train_tokens": pa.array([model.train_tokens] * len(row["lengths"]), pa.int64()),
            "base_score": add(np.log10((count + 1) * model.base_part)), "score": add(np.log10(chances)),
        })

    schema = f"doc_id {dict(source.dtypes)['doc_id']}, learned boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    return pieces.groupBy("piece").cogroup(answers.where("piece IS NOT NULL").groupBy("piece")).applyInArrow(score, schema)
