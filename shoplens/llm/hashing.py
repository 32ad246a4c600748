"""Word and n-gram hashes of many texts at once, as NumPy arrays.

Texts lie one after the other in a single byte array, as Arrow keeps them, so
a batch is hashed in a few passes instead of word by word. Hashes are 64-bit,
equal on every machine, and depend on the bytes of the words alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True
CHUNK_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers (the splitmix64 finalizer)."""
    x = x + np.uint64(_BASE)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mixed(np.arange(256, dtype=np.uint64))
_BYTE[BLANK] = 0
# The same with A-Z taken as a-z.
_BYTE_ANY_CASE = _BYTE.copy()
_BYTE_ANY_CASE[65:91] = _BYTE[97:123]
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2^64."""
    if len(_powers["up"]) < n:
        odd = _BASE | 1
        for name, base in (("up", odd), ("down", pow(odd, -1, 1 << 64))):
            steps = np.full(max(n, CHUNK_BYTES), base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"], _powers["down"]


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cuts a string column into runs of whole texts of about ``limit`` bytes: (first row, bytes, offsets).

    Null texts come out empty.
    """
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray, any_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and how many words each text has. Texts never share a word.

    ``any_case`` takes A-Z as a-z.
    """
    inside = ~BLANK[data]
    if not inside.any():
        return np.empty(0, np.uint64), np.zeros(len(offsets) - 1, np.int64)
    before = np.empty_like(inside)
    before[0], before[1:] = False, inside[:-1]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before[edges] = False
    starts = np.flatnonzero(inside & ~before)
    up, down = _power_tables(len(data))
    sums = (_BYTE_ANY_CASE if any_case else _BYTE)[data]
    sums *= up[:len(data)]
    # Blanks add nothing, so a word is what the sum gains from its start to the next word's.
    found = mixed(np.add.reduceat(sums, starts) * down[starts])
    counts = np.diff(np.searchsorted(starts, offsets))
    return found, counts


def grams(hashes: np.ndarray, counts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``n`` words within a text, and the text of each.

    A text with fewer words has one run, of all it has; one without words has none.
    """
    text = np.repeat(np.arange(len(counts)), counts)
    ends = np.repeat(np.cumsum(counts), counts)
    at = np.arange(len(hashes))
    padded = np.concatenate([hashes, np.zeros(n, np.uint64)])
    out = np.zeros(len(hashes), np.uint64)
    for k in range(n):
        out = mixed(out + np.where(at + k < ends, padded[k:k + len(hashes)], np.uint64(0)))
    first = at == ends - np.repeat(counts, counts)
    whole = (at + n <= ends) | first
    return out[whole], text[whole]
