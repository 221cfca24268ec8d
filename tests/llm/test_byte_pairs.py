import json
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from countwise.llm import byte_pairs


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def odd_texts(texts):
    rng = random.Random(3)
    characters = [chr(c) for c in [*range(0x20, 0x7F), 0x00, 0x0A, 0x0D, 0x1C, 0x85, 0xA0, 0x3000, 0x558, 0x20BF, 0x1F600, 0x11DE3, *range(0xC0, 0x180, 7)]]
    mixed = ["".join(rng.choices(characters, k=rng.randrange(60))) for _ in range(400)]
    special = ["<|endoftext|>", "a <|endoftext|>  b<|endoftext|>", "<|endoftext|", "a" * 5000, "ab" * 700 + "a", "it's  we'LL \n\n x"]
    return [text or "" for text in texts] + mixed + special + ["word, " * 250_000]


def library_ids(vocabulary, texts):
    tokenizer = Tokenizer.from_file(vocabulary)
    return [np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes() for text in texts]


def test_ids_equal_those_of_the_tokenizers_library(vocabulary, odd_texts):
    with open(vocabulary, encoding="utf-8") as file:
        encode = byte_pairs.Encoder(file.read())
    expected = library_ids(vocabulary, odd_texts)
    assert list(encode(odd_texts)) == expected
    assert list(encode(odd_texts)) == expected  # now from memory


def test_merges_that_enable_earlier_ones(vocabulary):
    # made-up rules: the second merge makes a piece that an earlier rank joins
    pieces = {**{c: i for i, c in enumerate(byte_pairs._byte_alphabet())}, "ab": 256, "abab": 257, "bc": 258, "abc": 259, "abca": 260}
    with open(vocabulary, encoding="utf-8") as file:
        rules = json.load(file)
    rules["model"] |= {"vocab": pieces, "merges": [["abc", "a"], ["b", "c"], ["a", "bc"], ["a", "b"], ["ab", "ab"]]}
    rules["added_tokens"] = []
    definition = json.dumps(rules)
    encode, tokenizer = byte_pairs.Encoder(definition), Tokenizer.from_str(definition)
    assert not encode.vocabulary.in_order
    texts = ["abcabcabc", "ababab", "aabcab abcabc"]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encode(texts)] == [tokenizer.encode(text).ids for text in texts]


def test_columns_of_texts_there_and_back(spark, vocabulary, odd_texts):
    texts = [None, *odd_texts[:300], "<|endoftext|>"]
    docs = spark.createDataFrame(list(enumerate(texts)), "ids long, text string").repartition(3)
    coded = docs.withColumn("coded", byte_pairs.encoder(vocabulary)("text"))
    back = coded.withColumn("back", byte_pairs.decoder(vocabulary)("coded")).collect()
    assert {r.ids: r.back for r in back} == {i: text or "" for i, text in enumerate(texts)}
    assert {r.ids: bytes(r.coded) for r in back} == dict(enumerate(library_ids(vocabulary, [text or "" for text in texts])))
    assert coded.limit(0).collect() == []


def test_cut_characters_and_missing_ids(spark, vocabulary):
    ids = library_ids(vocabulary, ["\U0001fbf9"])[0]
    cut = spark.createDataFrame([(1, ids[:4]), (2, None)], "id int, ids binary")
    assert [r.text for r in cut.select(byte_pairs.decoder(vocabulary)("ids").alias("text")).collect()] == ["�", ""]


def test_unsupported_vocabularies_are_refused(vocabulary):
    with open(vocabulary, encoding="utf-8") as file:
        rules = json.load(file)
    with pytest.raises(ValueError, match="byte-level"):
        byte_pairs.Vocabulary(json.dumps(rules | {"pre_tokenizer": {"type": "Whitespace"}}))
    with pytest.raises(ValueError, match="normalizers"):
        byte_pairs.Vocabulary(json.dumps(rules | {"normalizer": {"type": "NFC"}}))
