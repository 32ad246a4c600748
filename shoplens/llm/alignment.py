"""Alignment of the tokens that two tokenizers make of the same text.

Places where a token of both ends cut the text into groups; tokens of one
group are linked. Both tokenizers work word by word, so each distinct marked
word is encoded and aligned once. The sorted ends of both sides are merged
along a merge path: binary searches on evenly spaced diagonals of the merge
grid cut it into pieces of equal work, each piece finds its common ends, and a
common end whose two sides fall into neighbouring pieces is joined afterwards.

Link counts over a corpus travel by blocks of documents: a pair of ids takes
one row a block, however many documents of the block hold it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplens.llm.columns import packed, unpacked
from shoplens.llm.sentence_pieces import MARKER, processor, segmented
from shoplens.llm.word_tables import WordTable, joined_lists, marked_words
from shoplens.session import materialize

RUN_BYTES = 2 << 20
# The tokenizer returns about a kilobyte for each word it is given at once.
BATCH_WORDS = 10_000
TABLE_WORDS = 200_000
PIECE = 1 << 16
# Distinct links of documents that one block takes at least, unless the partition ends.
BLOCK_LINKS = 1_000_000
ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>"


def merge_cuts(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """How many items of the sorted ``a`` and ``b`` come before every ``piece``-th item of their merge; equal ones of ``a`` first."""
    total = len(a) + len(b)
    diagonal = np.append(np.arange(0, total, piece), total)
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while (searching := low < high).any():
        middle = (low + high) // 2
        taken = np.zeros(len(low), bool)
        taken[searching] = a[middle[searching]] <= b[(diagonal - middle - 1)[searching]]
        low, high = np.where(searching & taken, middle + 1, low), np.where(searching & ~taken, middle, high)
    return low, diagonal - low


def common_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and in ``b`` of the values that both have. Each is sorted and without repeats."""
    cut_a, cut_b = merge_cuts(a, b, piece)
    in_a, in_b = [], []
    for i, i_end, j, j_end in zip(cut_a[:-1], cut_a[1:], cut_b[:-1], cut_b[1:], strict=True):
        if i and j < len(b) and a[i - 1] == b[j]:
            # The last piece ended between the two sides of a common end.
            in_a.append(np.array([i - 1]))
            in_b.append(np.array([j]))
        mine, other = a[i:i_end], b[j:j_end]
        at = np.searchsorted(other, mine)
        same = at < len(other)
        same[same] = other[at[same]] == mine[same]
        in_a.append(i + np.flatnonzero(same))
        in_b.append(j + at[same])
    return np.concatenate([*in_a, np.zeros(0, np.int64)]).astype(np.int64), np.concatenate([*in_b, np.zeros(0, np.int64)]).astype(np.int64)


def byte_alphabet() -> dict[str, int]:
    """Letters that stand for bytes in byte-level vocabularies: visible Latin-1 characters as they are, others from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + n): b for n, b in enumerate(hidden)}


def _digits(size: int) -> np.ndarray:
    """Decimal digits of 0 to ``size`` - 1, filled up with zero bytes, and a zero byte more for a separator."""
    width = len(str(size)) + 1
    return np.array([str(i) for i in range(size)], f"S{width}").view(np.uint8).reshape(size, width)


def spelled(tokens: pa.LargeListArray, names: pa.Array, words: list[str]) -> np.ndarray:
    """Whether the bytes of each word's tokens, joined, are those of the word."""
    flat, ends = tokens.flatten(), tokens.offsets.to_numpy()
    joined, whole = names.take(flat), pa.array(words, pa.large_string())
    to_joined, to_whole = (np.frombuffer(x.buffers()[1], np.int64)[:len(x) + 1] for x in (joined, whole))
    sizes = np.diff(to_joined[ends]), np.diff(to_whole)
    same = sizes[0] == sizes[1]
    left = np.frombuffer(joined.buffers()[2] or b"", np.uint8)[:to_joined[-1]][np.repeat(same, sizes[0])]
    right = np.frombuffer(whole.buffers()[2] or b"", np.uint8)[:to_whole[-1]][np.repeat(same, sizes[1])]
    other = np.repeat(np.flatnonzero(same), sizes[0][same])[left != right]
    same[other] = False
    return same


class Aligner:
    """Aligns distinct marked words under a byte-level tokenizer (a) and a SentencePiece model (b)."""

    def __init__(self, byte_level: str, pieces: bytes):
        self.byte_level, self.pieces = Tokenizer.from_str(byte_level), pieces
        self.byte_level.encode_special_tokens = True
        letters, b = byte_alphabet(), processor(pieces)
        special = {i: t.content.encode() for i, t in self.byte_level.get_added_tokens_decoder().items()}
        names = [self.byte_level.id_to_token(i) or "" for i in range(self.byte_level.get_vocab_size())]
        bytes_a = [special[i] if i in special else bytes(letters[c] for c in name) for i, name in enumerate(names)]
        bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace(MARKER, " ").encode()
                   for i in range(b.get_piece_size())]
        self.names = [pa.array(side, pa.large_binary()) for side in (bytes_a, bytes_b)]
        self.lengths = [np.array([len(x) for x in side]) for side in (bytes_a, bytes_b)]
        self.digits = [_digits(len(side)) for side in (bytes_a, bytes_b)]
        self.table = WordTable(self.align, TABLE_WORDS)

    def align(self, words: list[str]) -> pa.Table:
        """For each word: its tokens, groups and links. ``whole`` is false, and the rest empty, if tokens don't spell the word."""
        encoded = [pa.array([e.ids for e in self.byte_level.encode_batch_fast(words[i:i + BATCH_WORDS], add_special_tokens=False)], pa.large_list(pa.int32()))
                   for i in range(0, max(1, len(words)), BATCH_WORDS)]
        tokens = [pa.concat_arrays(encoded), segmented(self.pieces, words)]
        whole = np.logical_and(*[spelled(ids, names, words) for ids, names in zip(tokens, self.names, strict=True)])
        sides, ends, last = [], [], []
        for ids, lengths in zip(tokens, self.lengths, strict=True):
            counts = np.where(whole, ids.value_lengths().to_numpy(zero_copy_only=False), 0)
            sides.append(ids.filter(pa.array(whole)).flatten().to_numpy())
            ends.append(np.cumsum(lengths[sides[-1]]))
            last.append(np.cumsum(counts))
        cut = common_ends(*ends)
        (a, b), (to_a, to_b) = sides, [np.concatenate([[0], c + 1]) for c in cut]
        n_a, n_b = np.diff(to_a), np.diff(to_b)
        # Groups up to the end of each word; every word ends one.
        groups = np.concatenate([[0], np.searchsorted(to_a, last[0])])
        links = np.concatenate([[0], np.cumsum(n_a * n_b)])
        others = np.repeat(n_b, n_a)
        step = np.arange(links[-1]) - np.repeat(np.cumsum(others) - others, others)
        pairs = np.repeat(a.astype(np.int64), others) * len(self.names[1]) + b[np.repeat(np.repeat(to_b[:-1], n_a), others) + step]
        ends_of_pairs = links[groups]
        return pa.table({
            "whole": whole, "n_a": np.diff(last[0], prepend=0), "n_b": np.diff(last[1], prepend=0), "n_groups": np.diff(groups),
            "n_links": np.diff(ends_of_pairs), "groups": self._written(a, b, to_a, to_b, groups[1:]),
            "pairs": pa.LargeListArray.from_arrays(pa.array(ends_of_pairs), pa.array(pairs))})

    def _written(self, a: np.ndarray, b: np.ndarray, to_a: np.ndarray, to_b: np.ndarray, last_groups: np.ndarray) -> pa.Array:
        """``a1,a2|b1;a3|b2,b3`` for each word: ids by comma, sides by bar, groups by semicolon."""
        width = max(d.shape[1] for d in self.digits)
        out = np.zeros((len(a) + len(b), width), np.uint8)
        for ids, digits, mine, before, between in ((a, self.digits[0], to_a, to_b[:-1], b"|"), (b, self.digits[1], to_b, to_a[1:], b";")):
            place = np.arange(len(ids)) + np.repeat(before, np.diff(mine))
            out[place, :digits.shape[1]] = digits[ids]
            out[place, -1] = ord(",")
            out[place[mine[1:] - 1], -1] = ord(between)
        tokens = (to_a + to_b)[last_groups]
        out[tokens[tokens > 0] - 1, -1] = 0
        used = out != 0
        ends = np.concatenate([[0], np.cumsum(used.sum(1))])[np.concatenate([[0], tokens])]
        return pa.Array.from_buffers(pa.large_string(), len(last_groups), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(out[used])])

    def texts(self, column: pa.Array) -> Iterator[tuple[int, pa.StructArray]]:
        """Runs of whole texts aligned: (first row, one struct a text)."""
        size = len(self.names[0]) * len(self.names[1])
        for first, words, offsets in marked_words(column, RUN_BYTES):
            rows, at = self.table.look_up(words)
            owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
            broken = np.unique(owner[~rows["whole"].to_numpy()[at]])
            at = at[~np.isin(owner, broken)]
            counts = np.diff(offsets)
            counts[broken] = 0
            owner, offsets = np.repeat(np.arange(len(counts)), counts), np.concatenate([[0], np.cumsum(counts)])
            sums = [pa.array(np.bincount(owner, rows[name].to_numpy()[at], len(counts)).astype(np.int64)) for name in ("n_a", "n_b", "n_groups", "n_links")]
            written = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), rows["groups"].combine_chunks().take(pa.array(at)).cast(pa.string()))
            held = joined_lists(rows["pairs"], at, offsets)
            links = held.values.to_numpy() + np.repeat(np.arange(len(counts)) * size, np.diff(held.offsets.to_numpy()))
            links, times = np.unique(links, return_counts=True)
            ends = pa.array(np.searchsorted(links, np.arange(len(counts) + 1) * size).astype(np.int32))
            yield first, pa.StructArray.from_arrays(
                [*sums, pc.binary_join(written, ";"), pa.ListArray.from_arrays(ends, pa.array(links % size)),
                 pa.ListArray.from_arrays(ends, pa.array(times.astype(np.int32)))],
                ["n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])


@lru_cache(maxsize=1)
def aligner(byte_level: str, pieces: bytes) -> Aligner:
    return Aligner(byte_level, pieces)


def _aligned(batches: Iterator[pa.RecordBatch], byte_level: str, pieces: bytes) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, found in aligner(byte_level, pieces).texts(batch.column("text")):
            yield pa.RecordBatch.from_arrays([batch.column("row").slice(first, len(found)), found], ["row", "aligned"])


def align(docs: DataFrame, byte_level: str, pieces: bytes, text: str = "text") -> DataFrame:
    """``docs`` without the text, with n_a, n_b, n_groups, n_links, groups, pairs and times; columns of these names are replaced.

    ``byte_level`` is the JSON of a byte-level tokenizer, which encodes a space
    and the text; ``pieces`` is a SentencePiece model, which encodes the text.
    ``groups`` lists the ids of each group. ``pairs`` are the distinct linked
    ids (a times b's vocabulary size, plus b) and ``times`` how often each is
    linked. A text that is null or empty, or that the tokens of one side don't
    spell out, has no tokens.
    """
    rows = docs.select(packed(docs, text), F.col(f"`{text}`").alias("text"))
    schema = f"row {rows.schema['row'].dataType.simpleString()}, aligned struct<{ALIGNED.replace(' ', ':').replace(',:', ',')}>"
    found = rows.mapInArrow(lambda batches: _aligned(batches, byte_level, pieces), schema)
    return unpacked(found, **{name: F.col(f"aligned.{name}") for name in found.schema["aligned"].dataType.names})


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(row, aligned) to (row, pairs, times), where row takes up the counts and a digest of the groups."""
    for batch in batches:
        names = ("n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times")
        *counts, groups, pairs, times = (batch.column("aligned").field(name) for name in names)
        digest = pa.array([hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups.to_pylist()], pa.string())
        row = pa.StructArray.from_arrays([batch.column("row"), *counts, digest], ["row", *names[:4], "groups_sha256"])
        yield pa.RecordBatch.from_arrays([row, pairs, times], ["row", "pairs", "times"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(row, pairs, times) to one row a block: its rows, its distinct pairs with the number of rows that hold each, and who holds what."""
    kept: list[pa.RecordBatch] = []

    def block() -> pa.RecordBatch:
        rows, pairs, times = (pa.concat_arrays([b.column(i) for b in kept]) for i in range(3))
        distinct, place, held = np.unique(pairs.flatten().to_numpy(), return_inverse=True, return_counts=True)
        # A row's places rise, so most steps are small and compress well.
        steps = np.diff(place.astype(np.uint32), prepend=np.uint32(0))
        uses = [pa.compress(x.tobytes(), "zstd", asbytes=True) for x in (steps, times.flatten().to_numpy())]
        counts = pairs.value_lengths().to_numpy(zero_copy_only=False)
        return pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays([0, len(rows)], rows), *[pa.array([x.tolist()], t) for x, t in (
                (counts, pa.list_(pa.int32())), (distinct, pa.list_(pa.int64())), (held, pa.list_(pa.int64())))],
             *[pa.array([x], pa.binary()) for x in uses]], ["rows", "counts", "pairs", "held", "places", "times"])

    size = 0
    for batch in batches:
        kept.append(batch)
        size += len(batch.column("pairs").flatten())
        if size >= BLOCK_LINKS:
            yield block()
            kept, size = [], 0
    if kept:
        yield block()


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks with the corpus counts of their pairs to (row, n_best, count_sum)."""
    for batch in batches:
        for i in range(batch.num_rows):
            block = batch.slice(i, 1)
            rows, counts = block.column("rows").flatten(), block.column("counts").flatten().to_numpy()
            steps, times = (np.frombuffer(pa.decompress(block.column(name)[0].as_buffer(), 4 * int(counts.sum()), "zstd"), np.uint32)
                             for name in ("places", "times"))
            found = block.column("found").flatten()
            at = found.field("place").to_numpy()
            held, best = np.zeros((2, len(at)), np.int64)
            held[at], best[at] = found.field("held").to_numpy(), found.field("best").to_numpy()
            used, owner = np.cumsum(steps, dtype=np.uint32), np.repeat(np.arange(len(rows)), counts)
            sums = [np.bincount(owner, times * x[used], len(rows)).astype(np.int64) for x in (best, held)]
            yield pa.RecordBatch.from_arrays([rows, *map(pa.array, sums)], ["row", "n_best", "count_sum"])


def with_link_counts(docs: DataFrame, byte_level: str, pieces: bytes, text: str = "text") -> DataFrame:
    """``docs`` without the text, with the counts of ``align``, groups_sha256, n_best and count_sum; columns of these names are replaced.

    A pair's count is the number of documents that link it. ``count_sum`` adds
    the counts of a document's links, ``n_best`` counts the links whose pair is
    the most common one of its first id, ties included. The groups, longer than
    the texts, stay behind as a digest, which is empty without tokens.
    """
    rows = docs.select(packed(docs, text), F.col(f"`{text}`").alias("text"))
    kind = (f"struct<row:{rows.schema['row'].dataType.simpleString()},n_a:bigint,n_b:bigint,n_groups:bigint,n_links:bigint,groups_sha256:string>")
    b_size = processor(pieces).get_piece_size()
    blocks = materialize(rows.mapInArrow(lambda batches: _blocks(_digested(_aligned(batches, byte_level, pieces))),
                                         f"rows array<{kind}>, counts array<int>, pairs array<long>, held array<long>, places binary, times binary")
                         .withColumn("block", F.monotonically_increasing_id()), "link-blocks")
    links = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "held"))).select("block", F.col("pos").alias("place"), "col.*")
    counts = materialize(links.groupBy(F.col("pairs").alias("pair")).agg(F.sum("held").alias("held")), "link-counts")
    a = F.expr(f"pair div {b_size}").alias("a")
    top = counts.groupBy(a).agg(F.max("held").alias("most"))
    judged = counts.withColumn("a", a).join(top, "a").select("pair", F.struct("held", (F.col("held") == F.col("most")).cast("int").alias("best")).alias("count"))
    found = (links.join(judged, F.col("pairs") == F.col("pair"))
             .groupBy("block").agg(F.collect_list(F.struct("place", "count.held", "count.best")).alias("found")))
    summed = (blocks.join(found, "block", "left").select("rows", "counts", "places", "times", "found")
              .mapInArrow(_summed, f"row {kind}, n_best long, count_sum long"))
    counted = summed.select("row.*", "n_best", "count_sum")
    return unpacked(counted, **{name: F.col(name) for name in counted.columns if name != "row"})
