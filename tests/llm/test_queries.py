"""The ready-made queries over whole tables with nulls and repeated rows, against plain versions of their rules."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from countwise.llm import queries
from tests.llm.test_divergence import plain_audit
from tests.llm.test_manifest import plain_tree, sha


@pytest.fixture(scope="module")
def documents(spark, odd_dir):
    return spark.read.parquet(f"{odd_dir}/documents.parquet").collect()


def lower(text):
    return re.sub("[A-Z]+", lambda found: found[0].lower(), text)


def test_model_scores(spark, odd_dir, documents):
    tokens = {r.doc_id: [*re.findall(r"[^\x20\x09-\x0D]+", lower(r.text or "")), "\n"] for r in documents}
    held_out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in tokens}
    counts = Counter(token for i, found in tokens.items() if not held_out[i] for token in found)
    total = sum(counts.values())
    got = queries.model_scores(spark, odd_dir).collect()
    assert len(got) == len(documents)
    for r in got:
        found = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held_out[r.doc_id], len(found), sum(t in counts for t in found), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in found), rel=1e-9)
    unseen = [r for r in got if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen) + 0.1 * sum(r.n_tokens for r in unseen)


def test_dataset_manifest(spark, odd_dir, documents):
    def leaf(r, text):
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r.doc_id, r.source, r.lang, r.n_chars, text)))

    parts = {}
    for r in sorted(documents, key=lambda r: r.doc_id):
        parts.setdefault(r.lang, []).append(r)
    names = sorted(parts, key=lambda name: (name is not None, (name or "").encode()))
    trees = [plain_tree([leaf(r, r.text) for r in parts[name]]) for name in names]
    root, further = plain_tree([top for top, _ in trees])
    expected = set()
    for name, (top, proofs), more in zip(names, trees, further):
        for r, proof in zip(parts[name], proofs):
            tried = zlib.crc32(str(r.doc_id).encode()) % 3 == 0 and r.text is not None
            folded = leaf(r, lower(r.text) if tried else r.text)
            for left, right in proof + more:
                folded = sha(left + folded + right)
            siblings = sha("".join(left + right for left, right in proof + more))
            expected.add((r.doc_id, leaf(r, r.text), top, root, siblings, folded, folded == root))
    got = queries.dataset_manifest(spark, odd_dir).collect()
    assert len(got) == len(documents) and {tuple(r) for r in got} == expected


def test_byte_encoding(spark, odd_dir, documents):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.BYTE_TOKENIZER))
    expected = []
    for r in documents:
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids
        text = tokenizer.decode(ids, skip_special_tokens=False)
        expected.append((r.doc_id, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), sha(text)))
    assert sorted(map(tuple, queries.byte_encoding(spark, odd_dir).collect())) == sorted(expected)


def test_source_divergence(spark, odd_dir, documents):
    got = queries.source_divergence(spark, odd_dir).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == plain_audit([(r.lang, r.source, r.text) for r in documents], 3, 200)
