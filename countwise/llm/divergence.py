"""How far the sources of a corpus differ in vocabulary, source by source and word by word.

Every term has a price in every source: its smoothed share of the source's words,
in whole billionths.  The distance of two sources adds up, over all terms,
the squared difference of their prices relative to the second.

A price takes few values per source.  So each block of terms becomes a matrix
of indicator columns, one per source and level that occurs, and its product with its own
transpose counts for every two levels how many terms have both: the joint tables
of all pairs of sources at once.  Each cell is then priced once, however many
terms it holds.  Blocks hold terms of similar frequency, which share levels.  All
numbers are whole, and the products stay below 2 ** 24, where 32-bit floats are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countwise.llm import textbuf
from countwise.llm.storage import written

UNIT = 1_000_000_000
# Words are runs of ASCII letters and characters outside ASCII.
LETTERS = np.array([chr(b).isalpha() or b > 0x7F for b in range(256)])
_MOST_COLUMNS, _FEWEST_TERMS = 1024, 32


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts with A-Z in lower case, and the text each is from."""
    data, borders = textbuf.buffer(texts)
    starts, ends, first = textbuf.spans(data, borders, LETTERS)
    offsets = np.append(0, np.cumsum(ends - starts)).astype(np.int32)
    letters = textbuf.LOWER[data[LETTERS[data]]]
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(letters))
    return words, np.repeat(np.arange(len(texts)), np.diff(first))


def count_terms(docs: DataFrame) -> DataFrame:
    """``lang, source, term, count, docs`` (documents that hold it) of the columns ``lang``, ``source`` and ``text``.

    Repeats are added up in each task before the shuffle.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in textbuf.chunks(batches, "text", 4 * textbuf.CHUNK_BYTES):
            words, owners = _words(chunk.column("text"))
            if not len(words):
                continue
            words = words.dictionary_encode()
            codes, terms = words.indices.to_numpy().astype(np.int64), words.dictionary
            langs, sources = chunk.column("lang").dictionary_encode(), chunk.column("source").dictionary_encode()
            groups = langs.indices.to_numpy() * len(sources.dictionary) + sources.indices.to_numpy().astype(np.int64)
            in_doc, counts = np.unique(owners * len(terms) + codes, return_counts=True)
            owners, codes = np.divmod(in_doc, len(terms))
            keys = groups[owners] * len(terms) + codes
            order = np.argsort(keys, kind="stable")
            starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
            group, code = np.divmod(keys[order][starts], len(terms))
            yield pa.RecordBatch.from_arrays(
                [langs.dictionary.take(pa.array(group // len(sources.dictionary))), sources.dictionary.take(pa.array(group % len(sources.dictionary))),
                 terms.take(pa.array(code)), pa.array(np.add.reduceat(counts[order], starts)), pa.array(np.diff(starts, append=len(order)))],
                ["lang", "source", "term", "count", "docs"],
            )

    counted = docs.select("lang", "source", "text").mapInArrow(count, "lang string, source string, term string, count bigint, docs bigint")
    return counted.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def prices(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """1 + UNIT * (counts + 1) / totals, rounded down, for totals up to 9e13 that exceed the counts."""
    first, rest = np.divmod((counts + 1) * 10_000, totals)
    return 1 + first * (UNIT // 10_000) + rest * (UNIT // 10_000) // totals


def price(count: Column, total: Column) -> Column:
    """:func:`prices` as a Spark column."""
    exact = lambda column: column.cast("decimal(20,0)")
    return F.call_function("div", exact(F.lit(UNIT)) * exact(count + 1), exact(total)) + 1


def distances(levels: np.ndarray) -> np.ndarray:
    """For a table of prices, terms by sources: each source's (rows) summed distance to each other one (columns)."""
    terms, sources = levels.shape
    columns, places = np.unique(levels + (np.arange(sources) << 32), return_inverse=True)
    if len(columns) > _MOST_COLUMNS and terms > _FEWEST_TERMS:
        return distances(levels[: terms // 2]) + distances(levels[terms // 2 :])
    indicators = np.zeros((terms, len(columns)), np.float32)
    indicators[np.arange(terms)[:, None], places.reshape(terms, sources)] = 1
    joint = indicators.T @ indicators
    a, b = np.nonzero(joint)
    p, q = columns[a] & 0xFFFFFFFF, columns[b] & 0xFFFFFFFF
    total = np.zeros(sources * sources, np.int64)
    np.add.at(total, (columns[a] >> 32) * sources + (columns[b] >> 32), (p - q) * (p - q) // q * joint[a, b].astype(np.int64))
    return total.reshape(sources, sources)


def _pair_distances(terms: DataFrame, groups: list) -> DataFrame:
    """``lang, source, item, value``: partial sums of distances, one per pair of sources and task at most."""
    sources: dict[str, list] = {}
    for row in groups:
        sources.setdefault(row["lang"], []).append((row["source"], row["total"]))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                rows = batch.column("found").filter(pa.array(langs.indices.to_numpy() == code))
                names = pa.array([name for name, _ in sources[lang]], pa.string())
                counts = np.zeros((len(rows), len(names)), np.int64)
                found = rows.flatten()
                at = np.repeat(np.arange(len(rows)), rows.value_lengths().to_numpy())
                counts[at, pc.index_in(found.field("source"), names).to_numpy()] = found.field("count").to_numpy()
                sums[lang] = sums.get(lang, 0) + distances(prices(counts, np.array([total for _, total in sources[lang]])))
        for lang, values in sums.items():
            names, n = pa.array([name for name, _ in sources[lang]], pa.string()), len(values)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * n * n), names.take(pa.array(np.repeat(np.arange(n), n))), names.take(pa.array(np.tile(np.arange(n), n))), pa.array(values.ravel())],
                ["lang", "source", "item", "value"],
            )

    # terms of similar frequency side by side share levels
    ordered = terms.sortWithinPartitions("lang", "count").select("lang", "found")
    sums = ordered.mapInArrow(compare, "lang string, source string, item string, value bigint")
    return sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit_sources(docs: DataFrame, min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """Compare the sources of every language: ``lang, source, part, item, value, rank``.

    Part ``pair`` has a row for every other source of the language, the farthest
    first.  Part ``term`` has the ``top_terms`` terms that mark the source most against
    its whole language.  Only terms in at least ``min_docs`` documents of a language
    count; equal values rank by item.  Null texts, languages and sources are read as empty
    texts, and a source without terms takes part like any other.  No documents give no rows.

    The driver sees one row per source, fewer than the result has pairs of them.
    """
    empty = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    docs = docs.select(empty("lang"), empty("source"), empty("text"))
    terms = count_terms(docs).groupBy("lang", "term").agg(
        F.sum("count").alias("count"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "count")).alias("found")
    )
    terms = written(terms.where(F.col("docs") >= min_docs).drop("docs"), "terms")
    sizes = terms.groupBy("lang").agg(F.sum("count").alias("lang_words"), F.count("*").alias("vocabulary"))
    uses = terms.select("lang", "term", F.col("count").alias("lang_count"), F.inline("found"))
    words = uses.groupBy("lang", "source").agg(F.sum("count").alias("words"))
    none = lambda name: F.coalesce(name, F.lit(0))
    groups = written(
        docs.select("lang", "source").distinct().join(words, ["lang", "source"], "left").join(sizes, "lang", "left").select(
            "lang", "source", (none("words") + none("vocabulary")).alias("total"), (none("lang_words") + none("vocabulary")).alias("lang_total")
        ),
        "sources",
    )
    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    pairs = pairs.join(_pair_distances(terms, groups.collect()), ["lang", "source", "item"], "left")
    p, q = F.col("p"), F.col("q")
    marks = uses.join(groups, ["lang", "source"]).select(
        "lang", "source", F.col("term").alias("item"), price(F.col("count"), F.col("total")).alias("p"),
        price(F.col("lang_count"), F.col("lang_total")).alias("q"),
    ).where(p > q)
    marks = marks.select("lang", "source", "item", F.call_function("div", (p - q) * (p - q), q).alias("value"))
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", none("value").alias("value"), F.row_number().over(best).alias("rank"))
    return ranked(pairs.withColumn("value", none("value")), "pair").union(ranked(marks, "term").where(F.col("rank") <= top_terms))
