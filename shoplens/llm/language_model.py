"""A word-pair language model with interpolated modified Kneser-Ney smoothing.

Spark counts the corpus; the model is a set of sorted NumPy arrays in a shared
folder, which the workers map into memory instead of loading: a machine keeps
the pages it needs, once for all its workers.

* ``words-i``: hashes of the distinct words in order, in parts by hash range;
  a word's number is its place over all parts. ``starts-i`` has the running
  sum of the words' counts.
* ``pairs-i`` and ``times-i``: (first word's number, second word's number) as
  one sorted 64-bit key, and how often the pair occurs. Parts are ranges of
  keys with about equal numbers of occurrences, so a word that begins very many
  pairs is spread over parts.
* ``uses-i``: for each word, before how many words it occurs once, twice and
  more often, and after how many different words it occurs.

Each text is followed by an end mark, which is also what precedes a text.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.columns import packed, unpacked
from shoplens.llm.hashing import mixed, text_chunks, word_hashes
from shoplens.session import checkpoint_dir

END = mixed(np.array([0], np.uint64))[0]
PART_ENTRIES = 8_000_000
BATCH_TOKENS = 4_000_000
SCORES = {"n_tokens": "long", "n_known": "long", "base_score": "double", "score": "double"}
COUNTED = "part int, n bigint, keys binary, times binary"


def shared_folder(spark: SparkSession) -> str:
    """A new folder for one model under the shared checkpoint folder, which must be mounted on all machines."""
    place = urlparse(checkpoint_dir(spark))
    if place.scheme not in ("", "file"):
        raise ValueError(f"a language model is mapped into memory and needs a mounted shared folder, not {place.scheme}://")
    path = os.path.join(os.path.abspath(place.path), "language-models", uuid.uuid4().hex)
    os.makedirs(path)
    return path


def _save(folder: str, name: str, values: np.ndarray) -> None:
    """Whole or not at all, so a repeated task does no harm."""
    draft = os.path.join(folder, f"{uuid.uuid4().hex}.draft")
    with open(draft, "wb") as file:
        np.save(file, values)
    os.replace(draft, os.path.join(folder, f"{name}.npy"))


def _pack(values: np.ndarray) -> bytes:
    """Compressed by byte planes: the high bytes of small numbers are all zero."""
    planes = np.ascontiguousarray(values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T)
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpack(packed: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 8 * n, "zstd", asbytes=True), np.uint8).reshape(8, n)
    return np.ascontiguousarray(planes.T).reshape(-1).view(np.uint64)


def _packed_parts(keys: np.ndarray, times: np.ndarray, part: np.ndarray) -> Iterator[tuple[int, int, bytes, bytes]]:
    """Sorted keys with their counts, cut where ``part`` changes; keys are kept as steps."""
    cuts = np.flatnonzero(np.diff(part, prepend=-1, append=part[-1] + 1)) if len(part) else []
    for a, b in zip(cuts, cuts[1:], strict=False):
        yield int(part[a]), int(b - a), _pack(np.diff(keys[a:b], prepend=np.uint64(0))), _pack(times[a:b])


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) if rows else [[]] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.binary(), pa.binary()), strict=True)],
                                      ["part", "n", "keys", "times"])


def _merged(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of a part in order, with the sum of their counts."""
    sizes = group.column("n").to_pylist()
    keys = np.concatenate([np.cumsum(_unpack(k.as_py(), n), dtype=np.uint64) for k, n in zip(group.column("keys"), sizes, strict=True)])
    times = np.concatenate([_unpack(t.as_py(), n) for t, n in zip(group.column("times"), sizes, strict=True)])
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(times[order], first)


def _smallest(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def _frequencies(counts: np.ndarray) -> list[int]:
    """How many entries have count 1, 2, 3 and 4: what the discounts are made of."""
    return np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=6)[1:5].tolist()


def discounts(frequencies: list[int]) -> np.ndarray:
    """What to take off a count of 0, 1, 2 and 3 or more (Chen and Goodman); small corpora fall back to fixed values."""
    n1, n2, n3, n4 = frequencies
    if min(frequencies) == 0:
        return np.array([0, 0.5, 0.75, 0.9])
    y = n1 / (n1 + 2 * n2)
    found = np.array([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3])
    return np.clip(found, [0, 0.05, 0.05, 0.05], [0, 0.95, 1.9, 2.9])


def token_stream(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, hashes of the words and end marks of some texts, tokens of each text)."""
    for first, data, offsets in text_chunks(column):
        words, counts = word_hashes(data, offsets, any_case=True)
        sizes = counts + 1
        stream = np.full(len(words) + len(counts), END)
        inner = np.ones(len(stream), bool)
        inner[np.cumsum(sizes) - 1] = False
        stream[inner] = words
        yield first, stream, sizes


class Arrays:
    """The model's files, mapped into memory."""

    def __init__(self, folder: str, word_bases: tuple[int, ...]):
        self.folder, self.bases, self.files = folder, word_bases, {}

    def part(self, name: str, i: int) -> np.ndarray:
        if (name, i) not in self.files:
            self.files[name, i] = np.load(os.path.join(self.folder, f"{name}-{i}.npy"), mmap_mode="r")
        return self.files[name, i]

    def find_words(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(number, count, occurrences of all words before it) of each of the sorted hashes; unknown words have count 0."""
        parts = len(self.bases) - 1
        number, count, start = (np.zeros(len(hashes), np.int64) for _ in range(3))
        cuts = np.searchsorted(hashes, [np.uint64((i << 64) // parts) for i in range(parts)]).tolist() + [len(hashes)]
        for i in range(parts):
            wanted = slice(cuts[i], cuts[i + 1])
            if cuts[i] == cuts[i + 1] or self.bases[i] == self.bases[i + 1]:
                continue
            words, starts = self.part("words", i), self.part("starts", i)
            at = np.minimum(np.searchsorted(words, hashes[wanted]), len(words) - 1)
            known = words[at] == hashes[wanted]
            number[wanted] = at + self.bases[i]
            start[wanted] = starts[at]
            count[wanted] = np.where(known, starts[at + 1] - starts[at], 0)
        return number, count, start


@lru_cache(maxsize=2)
def arrays(folder: str, word_bases: tuple[int, ...]) -> Arrays:
    return Arrays(folder, word_bases)


@dataclass(frozen=True)
class Model:
    """Where the arrays lie and the few numbers that belong to them."""

    folder: str
    word_bases: tuple[int, ...]
    tokens: int
    pair_ranges: tuple[tuple[int, int], ...]
    pair_discounts: tuple[float, ...]
    word_discounts: tuple[float, ...]
    distinct_pairs: int
    held_back: float

    @property
    def words(self) -> int:
        return self.word_bases[-1]

    def score(self, stream: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each token after the one before it: its count, log10 of its plain and of its smoothed probability."""
        files = arrays(self.folder, self.word_bases)
        distinct, back = np.unique(stream, return_inverse=True)
        number, count, _ = files.find_words(distinct)
        uses = np.zeros((len(distinct), 4))
        known = count > 0
        size = -(-self.words // max(1, -(-self.words // PART_ENTRIES))) if self.words else 1
        for i in np.unique(number[known] // size):
            mine = known & (number // size == i)
            uses[mine] = files.part("uses", int(i))[number[mine] - i * size]
        after, before = back, np.concatenate([[np.searchsorted(distinct, END)], back[:-1]])
        d, e = np.array(self.pair_discounts), np.array(self.word_discounts)
        follows = uses[:, 3]
        general = ((follows - e[np.minimum(follows, 3).astype(np.int64)]) / max(1, self.distinct_pairs)
                   + self.held_back / (self.words + 1))
        spare = np.where(known, uses[:, :3] @ d[1:] / np.maximum(count, 1), 1.0)
        key = number[before].astype(np.uint64) << np.uint64(32) | number[after].astype(np.uint64)
        times = np.zeros(len(stream))
        both = known[before] & known[after]
        times[both] = self._pair_counts(files, key[both])
        chance = (times - d[np.minimum(times, 3).astype(np.int64)]) / np.maximum(count, 1)[before] + spare[before] * general[after]
        plain = np.log10((count + 1) / (self.tokens + self.words + 1))
        return count[back], plain[back], np.log10(chance)

    def _pair_counts(self, files: Arrays, keys: np.ndarray) -> np.ndarray:
        order = np.argsort(keys)
        keys, out = keys[order], np.zeros(len(keys))
        for i, (low, high) in enumerate(self.pair_ranges):
            a, b = np.searchsorted(keys, np.uint64(low)), np.searchsorted(keys, np.uint64(high), "right")
            if a < b:
                pairs = files.part("pairs", i)
                at = np.minimum(np.searchsorted(pairs, keys[a:b]), len(pairs) - 1)
                out[a:b] = np.where(pairs[at] == keys[a:b], files.part("times", i)[at], 0)
        found = np.empty(len(keys))
        found[order] = out
        return found


def train(docs: DataFrame, text: str = "text") -> Model:
    """Counts all texts of ``docs``; null texts count as empty. An empty table gives a model that knows no word."""
    folder = shared_folder(docs.sparkSession)
    column = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"))
    size = column.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    word_parts = max(1, int(size) // (6 * PART_ENTRIES))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for streams in _gathered(batches):
            keys, times = np.unique(np.concatenate(streams), return_counts=True)
            edges = np.array([(i << 64) // word_parts for i in range(1, word_parts)], np.uint64)
            yield _batch(list(_packed_parts(keys, times, np.searchsorted(edges, keys, "right"))))

    def save_words(group: pa.Table) -> pa.Table:
        part = group.column("part")[0].as_py()
        keys, times = _merged(group)
        _save(folder, f"words-{part}", keys)
        _save(folder, f"counts-{part}", times)
        return pa.table({"part": pa.array([part], pa.int32()), "words": [len(keys)], "tokens": [int(times.sum())]})

    saved = {r.part: r for r in column.mapInArrow(count_words, COUNTED).groupBy("part")
             .applyInArrow(save_words, "part int, words bigint, tokens bigint").collect()}
    bases, starts = [0], [0]
    for i in range(word_parts):
        bases.append(bases[-1] + (saved[i].words if i in saved else 0))
        starts.append(starts[-1] + (saved[i].tokens if i in saved else 0))
    words, tokens, word_bases = bases[-1], starts[-1], tuple(bases)
    if words >= 1 << 32:
        raise ValueError("word numbers have 32 bits: more than 4.29 billion distinct words can't be told apart")
    if not words:
        return Model(folder, word_bases, 0, (), (0, 0, 0, 0), (0, 0, 0, 0), 0, 1.0)

    def save_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.column("id").to_pylist():
                counts = np.load(os.path.join(folder, f"counts-{part}.npy"), mmap_mode="r")
                _save(folder, f"starts-{part}", np.concatenate([[0], np.cumsum(counts, dtype=np.int64)]) + starts[part])
            yield batch

    spark = docs.sparkSession
    spark.createDataFrame([(i,) for i in sorted(saved)], "id bigint").repartition(len(saved)).mapInArrow(save_starts, "id bigint").count()

    pair_parts = max(1, tokens // PART_ENTRIES)
    use_parts = -(-words // PART_ENTRIES)
    use_size = -(-words // use_parts)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = arrays(folder, word_bases)
        for streams in _gathered(batches):
            keys = []
            for stream in streams:
                distinct, back = np.unique(stream, return_inverse=True)
                number = files.find_words(distinct)[0].astype(np.uint64)
                before = np.concatenate([[np.searchsorted(distinct, END)], back[:-1]])
                keys.append(number[before] << np.uint64(32) | number[back])
            keys, times = np.unique(np.concatenate(keys), return_counts=True)
            yield _batch(list(_packed_parts(keys, times, _part_of_pair(files, keys, tokens, pair_parts))))

    def save_pairs(group: pa.Table) -> pa.Table:
        part = group.column("part")[0].as_py()
        keys, times = _merged(group)
        _save(folder, f"pairs-{part}", keys)
        _save(folder, f"times-{part}", _smallest(times))
        first, second = keys >> np.uint64(32), keys & np.uint64(0xFFFFFFFF)
        # A word's uses, as keys (word, kind): kinds 0 to 2 by how often the pair occurs, 3 for the second word.
        kinds = np.concatenate([first << np.uint64(2) | np.minimum(times - 1, 2).astype(np.uint64), second << np.uint64(2) | np.uint64(3)])
        used, many = np.unique(kinds, return_counts=True)
        about = (used >> np.uint64(2)).astype(np.int64) // use_size
        rows = [(part, int(keys[0]), int(keys[-1]), len(keys), _frequencies(times), *r) for r in _packed_parts(used, many, about)]
        names = ["pairs", "low", "high", "size", "frequencies", "part", "n", "keys", "times"]
        types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.int32(), pa.int64(), pa.binary(), pa.binary()]
        return pa.table({name: pa.array(c, t) for name, c, t in zip(names, zip(*rows, strict=True), types, strict=True)})

    def save_uses(group: pa.Table) -> pa.Table:
        part = group.column("part")[0].as_py()
        keys, times = _merged(group)
        table = np.zeros((min(use_size, words - part * use_size), 4), np.int64)
        table[(keys >> np.uint64(2)).astype(np.int64) - part * use_size, (keys & np.uint64(3)).astype(np.int64)] = times
        _save(folder, f"uses-{part}", _smallest(table))
        return pa.table({"frequencies": pa.array([_frequencies(table[:, 3])], pa.list_(pa.int64())),
                         "more": [int((table[:, 3] >= 3).sum())]})

    paired = column.mapInArrow(count_pairs, COUNTED).groupBy("part").applyInArrow(
        save_pairs, "pairs int, low bigint, high bigint, size bigint, frequencies array<bigint>, " + COUNTED)
    # Written, so that the pairs are counted once for both readers.
    path = f"file://{folder}/uses"
    paired.write.parquet(path)
    paired = spark.read.parquet(path)
    ranges = paired.select("pairs", "low", "high", "size", "frequencies").distinct().orderBy("pairs").collect()
    used = paired.select(*[c.split()[0] for c in COUNTED.split(", ")]).groupBy("part").applyInArrow(
        save_uses, "frequencies array<bigint>, more bigint").collect()
    pair_discounts = discounts(np.sum([r.frequencies for r in ranges], 0).tolist())
    frequencies = np.sum([r.frequencies for r in used], 0).tolist()
    word_discounts = discounts(frequencies)
    distinct_pairs = sum(r.size for r in ranges)
    held_back = (word_discounts[1] * frequencies[0] + word_discounts[2] * frequencies[1]
                 + word_discounts[3] * sum(r.more for r in used)) / distinct_pairs
    found = {r.pairs: (r.low, r.high) for r in ranges}
    return Model(folder, word_bases, tokens, tuple(found.get(i, (1, 0)) for i in range(pair_parts)), tuple(pair_discounts.tolist()),
                 tuple(word_discounts.tolist()), distinct_pairs, float(held_back))


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Token streams of whole texts, a bounded number of tokens at a time."""
    streams, size = [], 0
    for batch in batches:
        for _, stream, _ in token_stream(batch.column("text")):
            streams.append(stream)
            size += len(stream)
            if size >= BATCH_TOKENS:
                yield streams
                streams, size = [], 0
    if streams:
        yield streams


def _part_of_pair(files: Arrays, keys: np.ndarray, tokens: int, parts: int) -> np.ndarray:
    """Part of each sorted key: its first word's place among all tokens, and within that the second word's number."""
    first = (keys >> np.uint64(32)).astype(np.int64)
    numbers, back = np.unique(first, return_inverse=True)
    start, count = np.zeros(len(numbers)), np.zeros(len(numbers))
    owner = np.searchsorted(files.bases, numbers, "right") - 1
    for i in np.unique(owner):
        mine, starts = owner == i, files.part("starts", int(i))
        at = numbers[mine] - files.bases[i]
        start[mine], count[mine] = starts[at], starts[at + 1] - starts[at]
    place = start[back] + count[back] * ((keys & np.uint64(0xFFFFFFFF)).astype(np.float64) / files.bases[-1])
    return np.minimum((place * parts / tokens).astype(np.int64), parts - 1)


def score(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` without the text, with n_tokens, n_known, base_score (single words, add-one) and score (the model's).

    Scores are log10 probabilities of the whole text with its end mark; null texts are empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.zeros((4, batch.num_rows))
            for first, stream, sizes in token_stream(batch.column("text")):
                owner = np.repeat(np.arange(len(sizes)), sizes)
                count, plain, smooth = model.score(stream)
                for i, values in enumerate((None, count > 0, plain, smooth)):
                    out[i, first:first + len(sizes)] = np.bincount(owner, values, len(sizes))
            yield pa.RecordBatch.from_arrays([batch.column("row"), *map(pa.array, (*out[:2].astype(np.int64), *out[2:]))], ["row", *SCORES])

    rows = docs.select(packed(docs, text), F.coalesce(F.col(text), F.lit("")).alias("text"))
    empty = rows.select("row", *[F.lit(0).cast(kind).alias(name) for name, kind in SCORES.items()])
    return unpacked(rows.mapInArrow(run, empty.schema), **{name: F.col(name) for name in SCORES})
