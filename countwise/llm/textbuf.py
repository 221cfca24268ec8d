"""Texts of an Arrow batch as one byte buffer, so numpy can work on all of them at once.

Tasks that must look at every byte of every text (tokenizing, hashing,
counting) use these helpers inside ``mapInArrow``.  A batch is cut into chunks
of a few megabytes of text, so a task holds a few arrays of that size whatever
the batch; one longer text makes a chunk of its own (about 40 bytes of memory
per byte of its text).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

# Bytes that belong to words: everything but space and \t \n \v \f \r.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

# Bytes that belong to words of letters and digits: ASCII letters and digits,
# and every byte of a character outside ASCII.
ALPHANUMERIC = np.array([chr(b).isalnum() or b > 0x7F for b in range(256)])

# ASCII capitals to small letters; all other bytes stay.
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)

_RANDOM = np.random.default_rng(20240229).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def chunks(batches: Iterator[pa.RecordBatch], column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with at most ``limit`` bytes of text each; null texts become empty."""
    for batch in batches:
        at = batch.schema.get_field_index(column)
        batch = batch.set_column(at, column, pc.fill_null(batch.column(at), ""))
        ends = np.cumsum(pc.binary_length(batch.column(at)).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts one after the other, and the n + 1 borders between them."""
    wide = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    borders = np.frombuffer(offsets, wide)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if data is None:
        return np.zeros(0, np.uint8), borders - borders[0]
    return np.frombuffer(data, np.uint8)[borders[0] : borders[-1]], borders - borders[0]


def spans(data: np.ndarray, borders: np.ndarray, members: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of member bytes that do not cross texts.

    Returns their starts, their ends, and per text the index of its first run
    (n + 1 values, so run indices of text i are first[i] to first[i + 1]).
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = members[data]
    cut = borders[(borders > 0) & (borders < len(data))]
    starts = inside[1:-1] & ~inside[:-2]
    starts[cut] = inside[1:-1][cut]
    ends = inside[1:-1] & ~inside[2:]
    ends[cut - 1] = inside[1:-1][cut - 1]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, borders)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def _table(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, 2 * len(_powers[0]))  # a short text makes a short table, which functions sent to executors carry along
        for at, base in enumerate((_BASE, _INVERSE)):
            _powers[at] = np.full(size, base, np.uint64)
            _powers[at][0] = 1
            np.multiply.accumulate(_powers[at], out=_powers[at])
    return _powers


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Sums from which :func:`slice_hashes` takes the hash of any slice of ``data``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_RANDOM[data] * _table(len(data) + 1)[0][: len(data)], out=sums[1:])
    return sums


def slice_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each slice; it depends on the slice's bytes alone."""
    return mix((sums[ends] - sums[starts]) * _table(len(sums))[1][starts] + (ends - starts).astype(np.uint64))


def gram_hashes(words: np.ndarray, n: int, at: np.ndarray | None = None) -> np.ndarray:
    """The hash of every run of ``n`` word hashes, or only of those that start ``at`` the given words."""
    count = max(0, len(words) - n + 1)
    total = np.zeros(count if at is None else len(at), np.uint64)
    for step in range(n):
        total = total * np.uint64(_BASE) + (words[step : step + count] if at is None else words[at + step])
    return mix(total)


def whole_grams(first: np.ndarray, n: int, count: int) -> np.ndarray:
    """Which of ``count`` runs of ``n`` words lie inside one text."""
    whole = np.ones(max(0, count), bool)
    for border in range(1, n):
        at = first[1:-1] - border
        whole[at[(at >= 0) & (at < count)]] = False
    return whole
