"""Operators on whole texts against plain versions of their rules."""

import glob
import math
import random
import re
import tempfile
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from countwise.llm import chat, decontaminate, language_model, licenses, mixing, quality, repeats, simhash
from countwise.llm.storage import written

lower = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
words = lambda text: re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeats(docs, no_docs, texts):
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(docs).collect()}
    raw = [(text or "").encode() for text in texts]
    first = {}
    for i, text in enumerate(raw):
        for at in range(len(text) - 49):
            first.setdefault(text[at : at + 50], i)
    for i, text in enumerate(raw):
        gone = bytearray(len(text))
        for at in range(len(text) - 49):
            if first[text[at : at + 50]] < i:
                gone[at : at + 50] = b"\1" * 50
        runs = len(re.findall(b"\1+", gone))
        assert got[i] == (len(text), sum(gone), runs, bytes(b for b, x in zip(text, gone) if not x))
    assert repeats.remove_repeats(no_docs).count() == 0


@pytest.mark.parametrize("length", [17, 20, 50])
def test_repeats_of_nearly_the_length(spark, length):
    # made-up texts: pieces of one passage, cut a little above and below the length
    rng = random.Random(length)
    noise = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    passage = noise(200)
    piece = lambda: passage[(at := rng.randrange(130)) : at + rng.randrange(length - 5, length + 15)]
    made = [noise(rng.randrange(30)) + piece() + noise(rng.randrange(30)) for _ in range(150)]
    seen, expected = set(), []
    for text in made:
        windows = [text[at : at + length] for at in range(len(text) - length + 1)]
        expected.append(len({at + k for at, window in enumerate(windows) if window in seen for k in range(length)}))
        seen.update(windows)
    got = repeats.remove_repeats(spark.createDataFrame(list(enumerate(made)), "doc_id long, text string").repartition(3), length)
    assert [r.n_removed for r in got.orderBy("doc_id").collect()] == expected


def test_shorter_repeats_need_no_windows(spark):
    # made-up texts that share 36 bytes each, too few for a window of 50
    rng = random.Random(5)
    noise = lambda: "".join(rng.choice("abcdefgh ") for _ in range(60))
    docs = spark.createDataFrame([(i, f"{noise()}thirty-six bytes are in every text. {noise()}") for i in range(20)], "doc_id long, text string")
    found = repeats._repeated_anchors(repeats._anchor_table(docs, 50), 50)
    assert found.agg(F.coalesce(F.sum(F.col("last") - F.col("first") + 1), F.lit(0))).first()[0] < 60


def test_written_tables_leave_no_shuffle_files(spark):
    folder = spark.sparkContext.getConf().get("spark.local.dir", tempfile.gettempdir())
    files = lambda: set(glob.glob(f"{folder}/blockmgr-*/*/shuffle_*.data"))
    rows, before = spark.range(1000).groupBy((F.col("id") % 7).alias("key")).count(), files()
    rows.write.format("noop").mode("overwrite").save()
    kept = files()
    assert kept - before
    written(rows, "counts")
    deadline = time.time() + 10
    while files() - kept and time.time() < deadline:
        time.sleep(0.2)
    assert not files() - kept


def test_a_common_phrase_fills_no_task(spark):
    # made-up texts: one phrase in ever new surroundings, and a long passage in every tenth text
    rng = random.Random(3)
    prose = lambda: " ".join(f"{rng.randrange(10**6)}" for _ in range(9))
    passage = "this passage of well over fifty bytes is the same wherever it occurs"
    made = [f"{prose()} a common phrase here {prose()}{passage if i % 10 == 0 else ''}" for i in range(4000)]
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string").repartition(4)
    most = repeats._anchor_table(docs, 50).groupBy("prefix").count().agg(F.max("count")).first()[0]
    assert most < 4 * 2 * repeats._CROWD
    got = {r.doc_id: r.n_removed for r in repeats.remove_repeats(docs).collect()}
    assert all((got[i] >= len(passage)) if i and i % 10 == 0 else got[i] == 0 for i in range(4000))


def test_statistics_and_fixed_rules(docs, no_docs, texts):
    trees = quality.fit_trees(np.zeros((0, 9)), np.zeros(0), [0] * 9)
    got = {r.doc_id: r for r in quality.assess_quality(docs, trees).collect()}
    for i, text in enumerate(texts):
        found, lines = words(text), [line for line in (text or "").split("\n") if words(line)]
        runs = defaultdict(list)
        for at in range(len(found) - 7):
            runs[tuple(found[at : at + 8])].append(at)
        repeated = {at + k for places in runs.values() if len(places) > 1 for at in places for k in range(8)}
        expected = [len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)]
        assert [got[i][name] for name in quality.STATISTICS] == expected
        assert got[i].base_failed == (len(found) < 20 or 100 * len(repeated) > 30 * len(found))
        assert got[i].kept == (not got[i].base_failed)
    assert quality.assess_quality(no_docs, trees).count() == 0


def test_trees_are_monotonic_and_learn():
    rng = np.random.default_rng(0)
    rows = rng.random((4000, 3))
    good = (rows[:, 0] + rows[:, 1] < 1) ^ (rng.random(4000) < 0.05)
    trees = quality.fit_trees(rows[:3000], good[:3000].astype(float), [-1, 0, 0])
    assert ((trees.score(rows[3000:]) > 0) == good[3000:]).mean() > 0.88
    grid = np.repeat(rng.random((50, 3)), 40, axis=0)
    grid[:, 0] = np.tile(np.linspace(0, 1, 40), 50)
    assert (np.diff(trees.score(grid).reshape(50, 40)) <= 1e-12).all()


def test_simhash_groups(docs, no_docs, texts):
    def fingerprint(text):
        found = words(lower(text))
        hashes = [xxhash.xxh64_intdigest(" ".join(found[i : i + 3]).encode(), 42) for i in range(max(1, len(found) - 2))] if found else []
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(text) for text in texts]
    least = list(range(len(prints)))
    for _ in prints:
        least = [min(least[j] for j in range(len(prints)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(prints))]
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (prints[i], least[i]) for i in range(len(prints))}
    assert simhash.near_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("pair_limit", [1, 64])
def test_crowded_buckets_lose_no_link(spark, pair_limit):
    rng = np.random.default_rng(1)
    centre = int(rng.integers(1 << 62))
    values = sorted({centre ^ sum(1 << int(b) for b in rng.integers(0, 62, rng.integers(0, 5))) for _ in range(300)})
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    from countwise.llm.components import connected_components

    links = simhash.similar_fingerprints(prints, 2, pair_limit)
    got = {r.node: r.component for r in connected_components(links).collect()}
    least = {v: v for v in values}
    for _ in range(8):
        least = {v: min(least[w] for w in values if (v ^ w).bit_count() <= 2) for v in values}
    assert {v: got.get(v, v) for v in values} == least


@pytest.mark.parametrize("block_bytes", [100, 1 << 20])
def test_benchmark_passages(spark, docs, texts, block_bytes):
    items = [(1, texts[0]), (2, texts[3]), (10, "one TWO"), (3, None), (4, "!!"), (None, texts[5])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    windows = defaultdict(set)
    for item, text in items:
        found = split(text)
        size = min(10, len(found))
        for at in range(len(found) - size + 1 if size else 0):
            windows[tuple(found[at : at + size])].update([] if item is None else [str(item)])
    got = {r.doc_id: r for r in decontaminate.find_passages(docs, benchmark, block_bytes=block_bytes).collect()}
    for i, text in enumerate(texts):
        found, hit, owners = split(text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(found) - size + 1):
                if tuple(found[at : at + size]) in windows:
                    hit.update(range(at, at + size))
                    owners |= windows[tuple(found[at : at + size])]
        assert (got[i].n_words, got[i].hit_words, got[i].item_ids) == (len(found), sorted(hit), sorted(owners))
        assert got[i].score == "x"


def test_mixing_meets_targets(docs, no_docs):
    rows = mixing.mix_sources(docs, [5.0, 2.0, 1.0]).collect()
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(docs, [5.0, 2.0, 1.0]).collect()))
    by = defaultdict(list)
    for row in rows:
        by[row.source].append(row)
    assert math.isclose(sum(r[0].target for r in by.values()), sum(r.size for r in rows))
    for found in by.values():
        assert found[0].source_size == sum(r.size for r in found) and found[0].target <= 3 * found[0].source_size
        assert max(r.times for r in found) - min(r.times for r in found) <= 1 and max(r.times for r in found) <= 3
        assert abs(sum(r.size * r.times for r in found) - found[0].target) <= max(r.size for r in found) / 2 + 1e-6
    assert mixing.mix_sources(no_docs, [1.0]).count() == 0


def test_language_model(docs, no_docs, texts):
    got = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") % 7 != 2, classes=8, lexicon_size=12).collect()}
    tokens = [[*words(lower(text)), "\n"] for text in texts]
    counts = Counter(token for i, found in enumerate(tokens) if i % 7 != 2 for token in found)
    total = sum(counts.values())
    for i, found in enumerate(tokens):
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in found)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(found), sum(counts[t] > 0 for t in found), total)
        assert math.isclose(got[i].base_score, base, rel_tol=1e-9) and got[i].score < 0
    assert language_model.score_texts(no_docs, F.lit(True)).count() == 0


def test_language_model_asks_for_pairs_by_short_numbers(spark):
    # made-up texts, one of them empty
    docs = spark.createDataFrame([(1, True, "a b c a c b"), (2, True, ""), (3, False, "c c a")], "doc_id long, learned boolean, text string").coalesce(1)
    model = language_model.fit_model(docs, language_model.count_tokens(docs), classes=2, lexicon_size=10, pair_limit=0)
    row = language_model._pieces(docs, language_model._shared(docs, model)).first().asDict()
    first, second, counts = language_model._Piece(row, model, 1).asked
    assert max(first.max(), second.max()) < len(model.lexicon.tokens) == 4
    assert len(set(zip(first.tolist(), second.tolist()))) == len(first) == 11 and counts.sum() == 8


def test_language_model_knows_what_follows_rare_tokens(spark):
    made = [f"left{i} right{i}" for i in range(40)] * 25 + [f"left{i} right{(i + 1) % 40}" for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    scores = {r.doc_id: r.score for r in language_model.score_texts(docs, F.col("doc_id") < 1000, classes=4).collect()}
    assert sum(scores[i] for i in range(40)) > sum(scores[1000 + i] for i in range(40)) + 4


def test_every_pair_has_a_weight_whatever_the_limits(spark, docs, monkeypatch):
    learn = F.col("doc_id") % 7 != 2
    monkeypatch.setattr(language_model, "PART_PAIRS", 500)
    whole, cut = (
        {r.doc_id: r for r in language_model.score_texts(docs, learn, classes=4, pair_limit=limit, lexicon_size=size).collect()}
        for limit, size in ((1 << 21, 1 << 18), (1, 6))
    )
    assert whole.keys() == cut.keys() and len(cut) == docs.count()
    for i, row in whole.items():
        assert math.isclose(row.score, cut[i].score, rel_tol=1e-5) and (row.n_known, row.n_tokens) == (cut[i].n_known, cut[i].n_tokens)


def test_chances_of_all_successors_add_up_to_one(docs):
    train = docs.selectExpr("coalesce(text, '') AS text")
    counts = language_model.count_tokens(train).cache()
    model = language_model.fit_model(train, counts, classes=6, lexicon_size=1 << 18, pair_limit=60)
    known = np.arange(len(model.lexicon.tokens))
    assert len(known) == counts.count() > 7 and 0 < len(model.pairs) <= 60
    for before in (-1, *known):  # after a token never seen, and after every other
        then = np.append(known, -1)
        assert math.isclose(model.chances(np.full(len(then), before), then).sum(), 1, rel_tol=1e-5)


def test_order_of_rare_tokens_changes_the_score(spark):
    made = [f"the left{i} of right{i}" for i in range(40)] * 25 + [f"the right{i} of left{i}" for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    scores = {r.doc_id: r.score for r in language_model.score_texts(docs, F.col("doc_id") < 1000, classes=4).collect()}
    assert sum(scores[i] for i in range(40)) > sum(scores[1000 + i] for i in range(40)) + 1


def test_log_bilinear_model_learns_successors():
    pairs = np.full((6, 6), 1.0)
    pairs[np.arange(6), (np.arange(6) + 1) % 6] = 100
    chances = 10 ** language_model.fit_log_bilinear(pairs)
    assert np.allclose(chances.sum(axis=1), 1)
    assert (chances.argmax(axis=1) == (np.arange(6) + 1) % 6).all()


def test_licenses(spark):
    notices = [text for _, text in licenses.TEMPLATES]
    made = [f"word {'x ' * i}{text}. more {'y ' * (i % 3)}" for i, text in enumerate(notices)] + [None, "", "released under", "Released under the MIT licence text"]
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    split = lambda text: re.findall(r"[^\W_]+", (text or "").lower())
    runs = lambda text, n=5: (lambda w: {tuple(w[i : i + n]) for i in range(len(w) - n + 1)})(split(text))
    parts = [runs(notice, min(5, len(split(notice)))) for notice in notices]
    held = [set().union(*(runs(text, n) for n in range(1, 6))) for text in made]
    share = lambda part, text: len(part & text) / max(1, len(part))
    expected = {(i, n): share(part, text) for i, text in enumerate(held) for n, part in enumerate(parts) if share(part, text) >= 0.8}

    def beaten(i, n):
        rivals = [m for j, m in expected if j == i and licenses.TEMPLATES[m][0] != licenses.TEMPLATES[n][0]]
        near = [parts[m] for m in rivals if 2 * len(parts[m] & parts[n]) > min(len(parts[m]), len(parts[n]))]
        return any(share(parts[n] - other, held[i]) < min(0.5, share(other - parts[n], held[i])) for other in near)

    expected = {(i, n): value for (i, n), value in expected.items() if not beaten(i, n)}
    got = {(r.doc_id, r.notice): r.containment for r in licenses.find_licenses(docs).collect()}
    assert got == {key: share for key, share in expected.items() if share >= 0.8}


def test_licenses_tell_versions_and_clauses_apart(spark):
    by_license = {}
    for name, notice in licenses.TEMPLATES:
        by_license.setdefault(name, notice)
    gpl = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by " \
        "the Free Software Foundation; either version 2 of the License, or (at your option) any later version."
    made = {"GPL-2.0-or-later": gpl, "GPL-2.0-only": "This work is licensed under the GNU General Public License, version 2.",
            "LicenseRef-All-Rights-Reserved": "(c) A. All rights reserved.", **{name: by_license[name] for name in ("BSD-2-Clause", "BSD-3-Clause", "ISC", "CC0-1.0")}}
    docs = spark.createDataFrame(list(made.items()), "doc_id string, text string")
    assert {(r.doc_id, r.license) for r in licenses.find_licenses(docs).collect()} == {(name, name) for name in made}


def test_licenses_are_found_in_short_mentions_and_edited_notices(spark):
    made = {"MIT": "// SPDX-License-Identifier: MIT", "GPL-2.0-or-later": "# SPDX-License-Identifier: GPL-2.0-or-later",
            "ISC": "This project is licensed under the ISC License.", "LGPL-3.0-only OR LGPL-3.0-or-later": "GNU LESSER GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007",
            "Apache-2.0": "Apache License\nVersion 2.0, January 2004\nhttp://www.apache.org/licenses/\n\nTERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"}
    docs = spark.createDataFrame(list(made.items()), "doc_id string, text string")
    assert {(r.doc_id, r.license) for r in licenses.find_licenses(docs).collect()} == {(name, name) for name in made}

    # notices with one word replaced, wherever at least four fifths of the runs of five words stay
    edited = []
    for number, (_, notice) in enumerate(licenses.TEMPLATES):
        found = re.findall(r"[^\W_]+", notice)
        for at in range(len(found)):
            runs = len(found) - 4
            lost = min(at, runs - 1) - max(0, at - 4) + 1
            if runs > 1 and lost <= 0.2 * runs:
                edited.append((number, " ".join(["some", "text", *found[:at], "changed", *found[at + 1 :], "more"])))
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(edited)], "doc_id long, text string")
    # alone, no other notice can take a notice's place
    got = {(r.doc_id, r.notice) for r in licenses.find_licenses(docs, [("x", notice) for _, notice in licenses.TEMPLATES]).collect()}
    missed = [pair for i, pair in enumerate(edited) if (i, pair[0]) not in got]
    assert len(edited) > 300 and len(missed) <= len(edited) / 400


def test_neighbouring_text_parts_are_escaped_as_one(spark):
    # made-up turns whose markers arise where two parts meet
    pieces = [["<", "/turn>"], ["#", "## user: x"], ["a\\", "<image>"], [None, ""], ["<", "im", "age>"]]
    kind = "struct<kind string, text string, reference string, units double>"
    rows = [(1, at, "assistant", [("text", piece, None, None) for piece in some] + [("image", None, "x.png", None), ("text", "end", None, None)]) for at, some in enumerate(pieces)]
    turns = spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts array<{kind}>")
    formatted = {r.turn: r for r in chat.format_turns(turns).collect()}
    for at, some in enumerate(pieces):
        text = "".join(piece or "" for piece in some)
        r = formatted[at]
        inside = r.formatted[r.loss_start : r.loss_end]
        assert r.formatted.count("</turn>") - r.formatted.count("\\</turn>") == 1
        (attached,) = r.attachments
        assert r.formatted[attached.position :].startswith("<image>end</turn>")
        assert chat.unescape(inside) == f"{text}<image>end" and attached.tokens == 256
