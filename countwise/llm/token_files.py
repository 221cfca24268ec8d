"""Token ids of documents in compressed, searchable files.

Documents are sorted by id, encoded, and cut into shards at document ends.  A
shard is one row of a Parquet table: its documents' ids and lengths and the
wavelet matrix of its token ids.  Spark commits the files, so lost or repeated
tasks leave none behind, and the table can lie in any store Spark can reach.
"""

from __future__ import annotations

import functools
import itertools
import re
import string
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from countwise.llm import textbuf
from countwise.llm.wavelet import WaveletMatrix

# Pieces of text whose ids a worker remembers until it sets them aside, and the bytes of the longest one.
_REMEMBERED_PIECES = 250_000
_REMEMBERED_BYTES = 64
_CHUNK_BYTES = 1 << 21

_LETTER, _SYMBOL = 1, 2
_LATIN = "".join(c for c in map(chr, range(0xC0, 0x100)) if c.isalpha())
# The second byte of these letters in UTF-8; the first is always this one.
_LATIN_FIRST = 0xC3
_LATIN_SECOND = np.isin(np.arange(256), [c.encode()[1] for c in _LATIN])


class Remembered(dict):
    """Ids of pieces of text, worked out when first asked for.

    Once there are many, all are set aside: those asked for again return, the
    others are forgotten the next time.  Long pieces are not remembered.
    """

    def __init__(self, encode: Callable[[bytes], list[int]]):
        super().__init__()
        self.encode, self.aside = encode, {}

    def __missing__(self, piece: bytes) -> bytes:
        ids = self.aside.pop(piece, None) or array("I", self.encode(piece)).tobytes()
        if len(piece) <= _REMEMBERED_BYTES:
            self[piece] = ids
        return ids

    def forget(self, bound: int = _REMEMBERED_PIECES) -> None:
        """Set all pieces aside if there are more than ``bound``."""
        if len(self) > bound:
            self.aside = dict(self)
            self.clear()


class Encoder:
    """Encodes texts piece by piece, remembering the ids of pieces already seen.

    For byte-level tokenizers that ignore white space and case and split letters
    from punctuation.  Words of Latin letters and ASCII symbols are cut where one
    meets the other, and the pieces go straight to the tokenizer's model, so a run
    of letters is encoded once whatever its case and the symbols around it.  All
    other words pass whole through the whole tokenizer: those with other
    characters, with ' (which takes letters with it) or with symbols of special tokens.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.known = Remembered(self._piece)
        apart = "'" + "".join(token.content for token in self.tokenizer.get_added_tokens_decoder().values())
        symbols = "".join(c for c in string.punctuation if c not in apart)
        self.kinds = np.zeros(256, np.uint8)
        self.kinds[list(string.ascii_letters.encode())] = _LETTER
        self.kinds[list(symbols.encode())] = _SYMBOL
        letters, split = string.ascii_lowercase + _LATIN.lower(), self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.plain = re.compile(f"[{letters}]+|[{re.escape(symbols)}]+")
        self.spelling = {ord(c): split(c)[0][0] for c in letters + symbols}

    def _piece(self, piece: bytes) -> list[int]:
        text = piece.decode()
        if self.plain.fullmatch(text):
            return [token.id for token in self.tokenizer.model.tokenize(text.translate(self.spelling))]
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _cut(self, data: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of words (n + 1 borders, nothing between them) with plain words in small letters, and where pieces start."""
        kinds = self.kinds[data]
        latin = np.flatnonzero(data[:-1] == _LATIN_FIRST)
        latin = latin[_LATIN_SECOND[data[latin + 1]]]
        kinds[latin] = kinds[latin + 1] = _LETTER
        whole = np.zeros(len(words) - 1, bool)
        whole[np.searchsorted(words, np.flatnonzero(kinds == 0), "right") - 1] = True
        whole = np.repeat(whole, np.diff(words))
        small = textbuf.LOWER[data]
        small[latin[data[latin + 1] < "ß".encode()[1]] + 1] += 0x20
        starts = np.zeros(len(data), bool)
        starts[1:] = (kinds[1:] != kinds[:-1]) & ~whole[1:]
        starts[words[:-1]] = True
        return np.where(whole, data, small), np.flatnonzero(starts)

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text."""
        data, borders = textbuf.buffer(texts)
        starts, ends, first = textbuf.spans(data, borders, textbuf.NOT_SPACE)
        words = np.append(0, np.cumsum(ends - starts))
        data, pieces = self._cut(data.compress(textbuf.NOT_SPACE[data]), words)
        buffers = [None, pa.py_buffer(np.append(pieces, len(data))), pa.py_buffer(data)]
        found = pa.Array.from_buffers(pa.large_binary(), len(pieces), buffers).dictionary_encode()
        ids = [self.known[piece] for piece in found.dictionary.to_numpy(zero_copy_only=False)]
        self.known.forget()
        data, ends = textbuf.buffer(pa.array(ids, pa.large_binary()).take(found.indices))
        return np.split(data.view(np.uint32), ends[np.searchsorted(pieces, words[first[1:-1]])] // 4)


@functools.lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> Encoder:
    """The encoder of this Python worker, which keeps what it remembers from task to task."""
    return Encoder(tokenizer)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, shard_tokens: int = 1 << 18, text: str = "text",
) -> None:
    """Encode every document and write the ids, in ascending doc_id order, to ``folder``.

    ``end_id`` follows each document.  Null texts are empty; null ids come first.
    A shard holds whole documents, up to ``shard_tokens`` tokens or one longer
    document.  ``tokenizer_path`` is a file of the tokenizers library; the
    driver reads it and sends its content to the tasks.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    width = max(end_id, Tokenizer.from_str(definition).get_vocab_size() - 1).bit_length()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, numbers = _encoder(definition), TaskContext.get().partitionId(), itertools.count()
        ids: list = []
        parts: list[np.ndarray] = []
        held = 0

        def shard() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.concatenate(parts), width)
            row = {
                "part": [part], "number": [next(numbers)], "n_tokens": [held], "width": [width], "doc_ids": [ids],
                "lengths": [[len(p) for p in parts]], "planes": [matrix.planes.tobytes()], "ranks": [matrix.ranks.tobytes()],
            }
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row.values(), types)], list(row))

        for chunk in textbuf.chunks(batches, "text", _CHUNK_BYTES):
            for doc_id, tokens in zip(chunk.column("doc_id").to_pylist(), encoder(chunk.column("text"))):
                tokens = np.append(tokens, np.uint32(end_id))
                if parts and held + len(tokens) > shard_tokens:
                    yield shard()
                    ids, parts, held = [], [], 0
                ids.append(doc_id)
                parts.append(tokens)
                held += len(tokens)
        if parts:
            yield shard()

    types = [pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary()]
    schema = "part int, number int, n_tokens bigint, width int, doc_ids array<bigint>, lengths array<bigint>, planes binary, ranks binary"
    ordered = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, schema).write.option("compression", "zstd").parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the files, in any order: ``doc_id``, ``start`` (tokens of all
    documents before it), ``n_tokens`` (with the end id) and ``ids_crc32`` (of its
    ids as little-endian 32-bit integers)."""
    shards = spark.read.parquet(folder)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pydict()
                ids = WaveletMatrix(row["n_tokens"][0], row["width"][0], row["planes"][0], row["ranks"][0]).ids()
                lengths = np.array(row["lengths"][0])
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(ids[end - size : end].astype("<u4")) for end, size in zip(ends, lengths)]
                n = len(lengths)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["part"] * n, pa.int32()), pa.array(row["number"] * n, pa.int32()), pa.array(row["doc_ids"][0], pa.int64()),
                     pa.array(ends - lengths), pa.array(lengths), pa.array(sums, pa.int64())],
                    ["part", "number", "doc_id", "offset", "n_tokens", "ids_crc32"],
                )

    docs = shards.mapInArrow(unpack, "part int, number int, doc_id bigint, offset bigint, n_tokens bigint, ids_crc32 bigint")
    earlier = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("part", "number", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("before"))
    return docs.join(starts, ["part", "number"]).select("doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")
