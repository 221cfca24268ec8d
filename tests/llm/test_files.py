"""Token files, web archives and chat text: what is written can be read back."""

import base64
import hashlib
import os
import tempfile
import zlib

import numpy as np
import pyarrow as pa
import pytest

from countwise.llm import chat, token_files, warc
from countwise.llm.wavelet import WaveletMatrix


@pytest.mark.parametrize("n", [0, 1, 511, 512, 513, 3000])
def test_wavelet_matrix(n):
    ids = np.random.default_rng(n).integers(0, 50, n)
    matrix = WaveletMatrix.build(ids, 6)
    assert (matrix.ids() == ids).all() and [matrix[i] for i in range(0, n, 41)] == ids[::41].tolist()
    for value in (0, 17, 49, 63, 64):
        places = np.flatnonzero(ids == value)
        assert matrix.count(value) == len(places)
        assert [matrix.locate(value, k) for k in range(len(places))] == places.tolist()


def test_token_files(spark, docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = os.path.join(tempfile.mkdtemp(prefix="tokens-"), "files")
    token_files.write_token_files(docs, folder, path, end_id=1, shard_tokens=500)
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_files.read_token_files(spark, folder).collect()}
    tokenizer, start = token_files.Tokenizer.from_file(path), 0
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert got[i] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_words_are_encoded_once_whatever_surrounds_them():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encode = token_files.Encoder(file.read())
    asked, piece_ids = [], encode.known.encode
    encode.known.encode = lambda piece: asked.append(piece.decode()) or piece_ids(piece)
    # made-up texts: symbols on all sides, special strings, apostrophes, accents in two forms, other scripts and spaces
    texts = ["Straße-ÉTÉ", "(straße) \"Été-straße\"", "", " ", "STRAßE,"]
    odd = ["It's <|endoftext|> <|EndOfText|> a<b", "E\u0301te\u0301 É\u0301", "Ж-ж 中文。x", "a\u00a0b\x1cC 12.5%", "×÷ÿŸ ÞþÐ", "x" * 99 + "-y", "\n"]
    for some in (texts, odd, [""], texts + odd):
        want = [encode.tokenizer.encode(text, add_special_tokens=False).ids for text in some]
        assert [ids.tolist() for ids in encode(pa.array(some))] == want
        if some is texts:
            assert sorted(asked) == sorted(["straße", "-", "été", "(", ")", '"', ","])


def test_pieces_not_asked_for_lately_are_forgotten():
    asked = []
    known = token_files.Remembered(lambda piece: asked.append(piece) or [len(piece)])
    for piece in (b"a", b"b", b"a", b"c" * 1000):
        assert known[piece] == len(piece).to_bytes(4, "little")
    known.forget(bound=1)
    assert known[b"a"] and known[b"d"] and len(known) == 2 and asked == [b"a", b"b", b"c" * 1000, b"d"]
    known.forget(bound=1)
    assert known[b"a"] and known[b"b"] and asked[4:] == [b"b"]


@pytest.mark.parametrize("split", ["128m", "20k"])
def test_archives_with_magics_in_payloads(spark, split):
    # a made-up record inside payloads, which must not be taken for one
    record = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    pages = [(i, "u\r\nx", "x" * (i * 37 % 900) + record * (i % 3) + "WARC/1." * (i % 4) + "é" * (i % 9)) for i in range(300)]
    pages += [(500, None, None), (501, "", record), (502, "", record)]
    folder = os.path.join(tempfile.mkdtemp(prefix="warc-"), "files")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(2), folder)
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        got = {r.record_id: r for r in warc.read_archives(spark, folder).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    first = {}
    for page_id, _, html in pages:
        payload, row = (html or "").encode(), got[f"urn:page:{page_id}"]
        source = first.setdefault(payload, page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        revisit = source != page_id
        assert (row.payload_bytes, row.payload_digest, row.record_type) == (len(payload), digest, "revisit" if revisit else "response")
        assert row.refers_to == (f"urn:page:{source}" if revisit else None) and row.payload == (None if revisit else payload)
    assert len(got) == len(pages)


def test_chat_text_is_read_back(spark):
    # made-up turns full of control strings
    odd = ["", None, "\\", "####", "a\\#", "###x</turn>\n</turn>", "<image>\\\\<", "\\### Assistant: </turn> ok"]
    turns = [(c, t, ["user", "assistant", "a:b\\"][t % 3], text) for c in range(3) for t, text in enumerate(odd)]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(3)
    rows = chat.digest_conversations(chat.format_turns(frame)).collect()
    assert len(rows) == 3
    everything = "".join(f"{role}\n{text or ''}\n" for c, _, role, text in turns if c == 0)
    trained = "".join(text or "" for c, _, role, text in turns if c == 0 and role == "assistant")
    for row in rows:
        assert (row.n_turns, row.turns_sha256) == (len(odd), hashlib.sha256(everything.encode()).hexdigest())
        assert (row.loss_chars, row.loss_sha256) == (len(trained), hashlib.sha256(trained.encode()).hexdigest())


def test_parts_become_placeholders():
    parts = [{"kind": "text", "text": "see <image>"}, {"kind": "image", "reference": "a.png"}, {"kind": "audio", "reference": "b", "units": 2.0}]
    turn = chat.format_turn("user", parts)
    assert turn["formatted"] == "### user: see \\<image><image><audio></turn>\n"
    assert [(a["reference"], a["tokens"], turn["formatted"][a["position"] :][:7]) for a in turn["attachments"]] == [
        ("a.png", 256, "<image>"), ("b", 50, "<audio>"),
    ]
