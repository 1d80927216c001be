"""Words of many texts at once, as 64-bit hashes, with numpy on Arrow buffers.

Words are runs of bytes outside the ASCII white space ``[\\x20\\x09-\\x0D]``; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256)
_LOWER[65:91] += 32
# One random number per byte value, the same for upper and lower case.
_LETTER = np.random.default_rng(20).integers(0, 2**64, 256, dtype=np.uint64)[_LOWER]
STEP = 0x9E3779B97F4A7C17
BACK = pow(STEP, -1, 2**64)
_powers = {STEP: np.ones(1, np.uint64), BACK: np.ones(1, np.uint64)}


def power(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64; the longest table so far is kept."""
    if len(_powers[base]) < n:
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of a 64-bit number over all bits of the result."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of an Arrow string array without NULLs, and the offsets of its n + 1 borders."""
    _, offsets, data = texts.buffers()
    borders = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1]
    borders = borders.astype(np.int64)
    if data is None or borders[-1] == borders[0]:
        return np.zeros(0, np.uint8), borders - borders[0]
    return np.frombuffer(data, np.uint8)[borders[0]:borders[-1]], borders - borders[0]


def slices(batch: pa.RecordBatch, column: str = "text",
           most_bytes: int = 1 << 19) -> Iterator[pa.RecordBatch]:
    """Cuts a batch into row ranges of about ``most_bytes`` of text, to bound memory.

    Hashing takes some fifty bytes of memory for every byte of a range.
    A longer text gets a range of its own. NULL texts become empty.
    """
    at = batch.schema.get_field_index(column)
    batch = batch.set_column(at, column, batch.column(at).cast(pa.string()).fill_null(""))
    if not batch.num_rows:
        return
    _, borders = text_bytes(batch.column(at))
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(borders, borders[start] + most_bytes, "right")) - 1
        end = min(max(end, start + 1), batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each text the index of its first word (n + 1)."""
    data, borders = text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(borders), np.int64)
    word = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[borders] = True
    before = np.concatenate(([False], word[:-1])) & ~edge[:-1]
    after = np.concatenate((word[1:], [False])) & ~edge[1:]
    starts = np.flatnonzero(word & ~before)
    ends = np.flatnonzero(word & ~after) + 1
    with np.errstate(over="ignore"):
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_LETTER[data] * power(STEP, len(data)), out=total[1:])
        hashes = mix((total[ends] - total[starts]) * power(BACK, len(data))[starts])
    return hashes, np.searchsorted(starts, borders)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` consecutive word hashes, across text borders too."""
    n = max(len(words) - length + 1, 0)
    out = np.zeros(n, np.uint64)
    with np.errstate(over="ignore"):
        for j in range(length):
            out = mix(out * np.uint64(STEP) + words[j:j + n])
    return out
