"""Byte-pair encoding of texts, and decoding, as Arrow functions on columns.

A text is split into words, and each new word's bytes are merged: the parts of
all new words lie in one array, beside it the rank of every pair of neighbouring
parts.  Each pass finds the lowest rank of every word, deletes the boundary
inside those pairs and looks up only the ranks next to them.  A word that is done
leaves the array, and its ids are remembered for its next occurrence.

Vocabularies are files of the tokenizers library with a byte-level model.  Their
ids are equal to that library's.
"""

from __future__ import annotations

import itertools
import json
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# The split rule of byte-level models, a format constant.
_WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# Characters of long-settled blocks.  Which others are letters depends on the version
# of Unicode, so texts with them are split by the tokenizers library itself.
_UNSETTLED = re.compile(r"[^\x00-Ֆ -⁯₠-₿←-⯿　-龥가-힣︀-￯\U0001f300-\U0001f9ff]")
# A single space between other characters always starts a word, so a text may be cut there.
_CUT = re.compile(r"(?<=\S)(?= \S)")
_SEGMENT = 1 << 18

# Words whose ids a task remembers; the first ones met include the frequent ones.
_REMEMBERED_WORDS = 150_000
_ROWS_AT_ONCE = 500
_NO_PAIR = np.iinfo(np.int32).max


def _byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files.

    Bytes that are visible characters stand for themselves, all others are
    numbered from U+0100 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(0x100)) - set(visible))
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """The pieces, merge ranks and special strings of a byte-level vocabulary file."""

    def __init__(self, definition: str):
        rules = json.loads(definition)
        model, split = rules["model"], rules.get("pre_tokenizer") or {}
        if model.get("type") != "BPE" or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True):
            raise ValueError("the vocabulary must be a byte-level BPE model without a prefix space")
        if rules.get("normalizer") or any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")):
            raise ValueError("normalizers, dropout, affixes and ignored merges are not supported")
        alphabet, ids = _byte_alphabet(), model["vocab"]
        self.special = {token["content"]: token["id"] for token in rules["added_tokens"]}
        if any(token[k] for token in rules["added_tokens"] for k in ("single_word", "lstrip", "rstrip")):
            raise ValueError("special strings that depend on the text around them are not supported")
        self.pieces = {i: bytes(alphabet[c] for c in piece) for piece, i in ids.items()}
        self.pieces |= {i: content.encode() for content, i in self.special.items()}
        self.byte_ids = np.zeros(256, np.int32)
        for character, byte in alphabet.items():
            self.byte_ids[byte] = ids[character]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        pairs = np.array([(ids[a], ids[b], ids[a + b]) for a, b in merges], np.int64).reshape(-1, 3)
        keys = pairs[:, 0] << 32 | pairs[:, 1]
        self.order = np.argsort(keys).astype(np.int32)
        self.keys, self.merged = keys[self.order], pairs[:, 2].astype(np.int32)
        # If every piece is made by one merge, after its parts, no merge can enable an earlier one,
        # so all pairs of the lowest rank in a word may be merged in one pass.
        made = np.full(max(self.pieces) + 2, -1)
        made[self.merged] = np.arange(len(merges))
        self.in_order = len(np.unique(self.merged)) == len(merges) and bool(
            (np.maximum(made[pairs[:, 0]], made[pairs[:, 1]]) < np.arange(len(merges))).all()
        )

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of parts; pairs that never merge get the highest number."""
        if not len(self.keys):
            return np.full(len(left), _NO_PAIR, np.int32)
        wanted = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.order[at], _NO_PAIR).astype(np.int32)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, none of them empty, as little-endian 32-bit integers."""
        parts = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words), dtype=np.int32), [len(word) for word in words])
        ranks = np.full(len(parts), _NO_PAIR, np.int32)
        inside = np.flatnonzero(owner[:-1] == owner[1:])
        ranks[inside] = self.ranks(parts[inside], parts[inside + 1])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(parts):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            sizes = np.diff(starts, append=len(parts))
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
            busy = lowest != _NO_PAIR
            if not busy.all():
                done.append((owner[~busy], parts[~busy]))
                parts, owner, ranks, lowest = parts[busy], owner[busy], ranks[busy], lowest[busy]
                if not len(parts):
                    break
            hits = np.flatnonzero(ranks == lowest)
            if self.in_order:
                # of overlapping pairs, as in a run of one letter, every other one merges
                runs = np.flatnonzero(np.diff(hits, prepend=-2) != 1)
                hits = hits[(np.arange(len(hits)) - np.repeat(runs, np.diff(runs, append=len(hits)))) % 2 == 0]
            else:
                hits = hits[np.diff(owner[hits], prepend=-1) != 0]
            parts[hits] = self.merged[ranks[hits]]
            # a pair's new last neighbour is that of the part which now goes
            ranks[hits] = ranks[hits + 1]
            kept = np.ones(len(parts), bool)
            kept[hits + 1] = False
            parts, owner, ranks = parts[kept], owner[kept], ranks[kept]
            hits -= np.arange(len(hits))
            near = np.concatenate([hits, hits[hits > 0] - 1])
            near = near[near + 1 < len(parts)]
            near = near[owner[near] == owner[near + 1]]
            ranks[near] = self.ranks(parts[near], parts[near + 1])
        if not done:
            return []
        owners, ids = (np.concatenate(column) for column in zip(*done))
        order = np.argsort(owners, kind="stable")
        data, ends = ids[order].astype("<u4").tobytes(), np.cumsum(np.bincount(owners, minlength=len(words))) * 4
        return [data[start:end] for start, end in zip([0, *ends[:-1].tolist()], ends.tolist())]


def _segments(text: str) -> Iterator[str]:
    """The text in segments that split into words on their own."""
    start = 0
    while len(text) - start > _SEGMENT:
        cut = _CUT.search(text, start + _SEGMENT)
        if not cut:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


class Encoder:
    """Encodes texts word by word, remembering the ids of words already seen."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.vocabulary = Vocabulary(definition)
        self.split = Tokenizer.from_str(definition).pre_tokenizer.pre_tokenize_str
        special = sorted(self.vocabulary.special, key=len, reverse=True)
        self.special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.known: dict[str, bytes] = {}

    def words(self, segment: str) -> list[str]:
        """The words of a text without special strings."""
        if segment.isascii() or not _UNSETTLED.search(segment):
            return _WORDS.findall(segment)
        return [segment[start:end] for _, (start, end) in self.split(segment)]

    def _remember(self, words: set[str]) -> None:
        new = list(words.difference(self.known))
        self.known.update(zip(new, self.vocabulary.merge([word.encode() for word in new])))

    def _long(self, text: str) -> bytes:
        """The ids of a text of any length, without special strings, segment by segment."""
        found = []
        for segment in _segments(text):
            words = self.words(segment)
            self._remember(set(words))
            found.append(b"".join(map(self.known.__getitem__, words)))
            self._forget()
        return b"".join(found)

    def _forget(self) -> None:
        for _ in range(len(self.known) - _REMEMBERED_WORDS):
            self.known.popitem()

    def _group(self, texts: list[str]) -> list[bytes]:
        """The ids of texts without special strings that are short together, so their new words merge as one array."""
        words = [self.words(text) for text in texts]
        self._remember(set().union(*words))
        ids = [b"".join(map(self.known.__getitem__, some)) for some in words]
        self._forget()
        return ids

    def __call__(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        group: list[str] = []
        size = 0
        for text in texts:
            special = self.special.split(text) if self.special else [text]
            alone = len(special) > 1 or len(text) > _SEGMENT
            if group and (alone or size + len(text) > _SEGMENT):
                yield from self._group(group)
                group, size = [], 0
            if alone:
                ids = self.vocabulary.special
                yield b"".join(ids[piece].to_bytes(4, "little") if at % 2 else self._long(piece) for at, piece in enumerate(special))
            else:
                group.append(text)
                size += len(text)
        if group:
            yield from self._group(group)


def _read(vocabulary_path: str) -> str:
    with open(vocabulary_path, encoding="utf-8") as file:
        return file.read()


def encoder(vocabulary_path: str) -> Callable[[Column | str], Column]:
    """A function of a text column that gives its token ids as one binary value.

    The ids are little-endian 32-bit integers, the form in which training jobs map
    them into memory; a text has a quarter as many tokens as bytes there.  Null and
    empty texts have none.  Special strings of the vocabulary in a text get their own ids.
    The driver reads the file and sends its content to the tasks.
    """
    definition = _read(vocabulary_path)

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode_texts = Encoder(definition)
        for texts in batches:
            # in small pieces, so a task never holds the ids of a whole batch twice
            for ids in itertools.batched(encode_texts(text.as_py() or "" for text in texts), _ROWS_AT_ONCE):
                yield pa.array(ids, pa.binary())

    return F.arrow_udf(encode, "binary")


def decoder(vocabulary_path: str) -> Callable[[Column | str], Column]:
    """A function of a column of :func:`encoder`'s ids that gives the text back.

    Special strings are kept.  Bytes that are not UTF-8, as after a cut inside a
    character, become U+FFFD.  Null gives an empty text; an id outside the
    vocabulary raises an error.
    """
    definition = _read(vocabulary_path)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = Vocabulary(definition).pieces
        for column in batches:
            texts = (b"".join(map(pieces.__getitem__, np.frombuffer(ids.as_py() or b"", "<u4").tolist())) for ids in column)
            for some in itertools.batched((text.decode(errors="replace") for text in texts), _ROWS_AT_ONCE):
                yield pa.array(some, pa.string())

    return F.arrow_udf(decode, "string")
