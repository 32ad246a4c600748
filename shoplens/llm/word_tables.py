"""Texts as lists of marked words, and tables that hold what is known of each distinct word.

A marked word is a space and what follows it up to the next single space. No
token of the supported tokenizers crosses such a space, so whatever holds for
a word alone holds for it in every text: it is worked out once and looked up
by the word's place afterwards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from shoplens.llm.hashing import text_chunks

SPACE = 32
# A space starts no word after another space or the marker U+2581, whose last byte is 0x81 ...
_SOLID_BEFORE = np.ones(256, bool)
_SOLID_BEFORE[[SPACE, 0x81]] = False
# ... nor before white space; these bytes may begin it (C2, E1, E2 and E3: white space beyond ASCII).
_SOLID_AFTER = np.ones(256, bool)
_SOLID_AFTER[[*range(9, 14), *range(28, 33), 0xC2, 0xE1, 0xE2, 0xE3]] = False
RUN_BYTES = 2 << 20


def marked_words(column: pa.Array, run_bytes: int = RUN_BYTES) -> Iterator[tuple[int, pa.DictionaryArray, np.ndarray]]:
    """Cuts runs of whole texts into marked words: (first row, words, offset of each text in them).

    A space is put before each text first. Null and empty texts have no words.
    """
    for first, data, offsets in text_chunks(column, run_bytes):
        filled = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][filled], SPACE)
        offsets = offsets + np.concatenate([[0], np.cumsum(filled)])
        begins = np.zeros(len(data) + 1, bool)
        begins[1:-2] = (data[1:-1] == SPACE) & _SOLID_BEFORE[data[:-2]] & _SOLID_AFTER[data[2:]]
        begins[offsets] = True
        begins[-1] = True
        bounds = np.flatnonzero(begins)
        words = pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)])
        yield first, words.dictionary_encode(), np.searchsorted(bounds, offsets)


class WordTable:
    """Rows made by ``build`` for distinct words, each built once.

    At ``limit`` words the table starts anew, so that it fits in memory; words
    seen again are then built again, with the same result.
    """

    def __init__(self, build: Callable[[list[str]], pa.Table], limit: int = 250_000):
        self.build, self.limit = build, limit
        self.number: dict[str, int] = {}
        self.rows: pa.Table | None = None

    def look_up(self, words: pa.DictionaryArray) -> tuple[pa.Table, np.ndarray]:
        """The table, and the row of each word in it."""
        distinct = words.dictionary.to_pylist()
        new = [w for w in distinct if w not in self.number]
        if len(self.number) + len(new) > self.limit:
            self.number, self.rows, new = {}, None, distinct
        if new or self.rows is None:
            built = self.build(new)
            self.rows = built if self.rows is None else pa.concat_tables([self.rows, built]).combine_chunks()
            self.number.update(zip(new, range(len(self.number), len(self.number) + len(new)), strict=True))
        known = np.fromiter(map(self.number.__getitem__, distinct), np.int64, len(distinct))
        return self.rows, known[words.indices.to_numpy(zero_copy_only=False)]


def joined_lists(lists: pa.ChunkedArray, rows: np.ndarray, offsets: np.ndarray) -> pa.LargeListArray:
    """For each text, the lists of its words one after the other."""
    taken = lists.combine_chunks().take(pa.array(rows))
    ends = np.concatenate([[0], np.cumsum(taken.value_lengths().to_numpy(zero_copy_only=False))])
    return pa.LargeListArray.from_arrays(pa.array(ends[offsets].astype(np.int64)), taken.flatten())
