import re
from collections import Counter, defaultdict

import numpy as np

from countwise.llm import divergence


def plain_audit(rows, min_docs, top_terms):
    """The audit of (lang, source, text) rows, term by term."""
    counts, docs, result = defaultdict(Counter), defaultdict(Counter), set()
    for row in rows:
        lang, source, text = (value or "" for value in row)
        words = ["".join(c.lower() if c.isascii() else c for c in word) for word in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        counts[lang, source].update(words)
        docs[lang].update(set(words))
    for lang in docs | {lang: 0 for lang, _ in counts}:
        kept = [term for term, n in docs[lang].items() if n >= min_docs]
        sources = {source: count for (its, source), count in counts.items() if its == lang}

        def priced(count):
            total = sum(count[term] for term in kept) + len(kept)
            return [1 + 10**9 * (count[term] + 1) // total for term in kept]

        prices = {source: priced(count) for source, count in sources.items()}
        whole = priced(sum(sources.values(), Counter()))
        gap = lambda p, q: (p - q) ** 2 // q
        for source, own in prices.items():
            pairs = [(other, sum(map(gap, own, its))) for other, its in prices.items() if other != source]
            terms = [(term, gap(p, q)) for term, p, q in zip(kept, own, whole) if sources[source][term] and p > q]
            for part, items, limit in (("pair", pairs, None), ("term", terms, top_terms)):
                ordered = sorted(items, key=lambda item: (-item[1], item[0].encode()))[:limit]
                result |= {(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(ordered, 1)}
    return result


def test_audit_equals_plain_sums(spark, docs, texts):
    rows = [(["en", None, "fr"][i % 7 % 3], ["b", "a", None, "é", ""][i % 5], text) for i, text in enumerate(texts)]
    rows += [("en", "silent", None), ("xx", "alone", "only here"), ("yy", "a", "rare"), ("yy", "b", "words")] + [("en", "b", "Common ÉTÉ " * 400)] * 5
    table = spark.createDataFrame(rows, "lang string, source string, text string").selectExpr("*", "1 AS count", "2 AS term").repartition(4)
    found = divergence.audit_sources(table, min_docs=3, top_terms=4).collect()
    assert len(found) == len(set(found))
    assert {tuple(row) for row in found} == plain_audit(rows, 3, 4)


def test_distances_do_not_depend_on_blocks():
    random = np.random.default_rng(1)
    levels = 1 + random.integers(0, 1 << 30, (500, 7)) // random.integers(1, 1 << 29, (500, 1))
    expected = [[int(((p - q) ** 2 // q).sum()) for q in levels.T] for p in levels.T]
    assert divergence.distances(levels).tolist() == expected  # over the limit of columns, so in halves
    assert divergence.distances(levels[:0]).tolist() == np.zeros((7, 7)).tolist()


def test_prices_are_exact_for_huge_counts():
    counts, totals = np.array([0, 10**12, 7, 8 * 10**13]), np.array([9 * 10**13, 3 * 10**12 + 1, 9, 9 * 10**13 - 1])
    assert divergence.prices(counts, totals).tolist() == [1 + 10**9 * (int(c) + 1) // int(t) for c, t in zip(counts, totals)]


def test_audit_of_nothing(spark):
    assert divergence.audit_sources(spark.createDataFrame([], "lang string, source string, text string")).count() == 0
