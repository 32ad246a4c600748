"""Near duplicates: texts whose five-word runs overlap by 0.8 or more, counted as multisets.

Equal texts are one node. Nodes get weighted MinHash signatures, cut into
bands; texts that agree in a whole band meet in a bucket. Large buckets are cut
into blocks that meet two by two in tasks of bounded size. There the signatures
rule out most pairs, and what is left is verified on the whole texts, but for
pairs that earlier links connect already. So a task never gives more links than
it has texts. Groups are the connected components of the verified links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.columns import packed, unpacked
from shoplens.llm.components import connected_components
from shoplens.llm.hashing import grams, mixed, text_chunks, word_hashes
from shoplens.llm.minhash import signatures
from shoplens.session import materialize

SHINGLE_WORDS = 5
# 26 bands of 5: texts at similarity 0.8 share no band once in 30,000 pairs.
BANDS, BAND_SIZE = 26, 5
# Members of one bucket that meet as many others in one piece of work.
BLOCK = 400
PIECE = ("bucket", "x", "y")


def bags(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Distinct word runs of each text with their counts: (first row, rows, hash, count, row)."""
    for first, data, offsets in text_chunks(column):
        found, text = grams(*word_hashes(data, offsets), SHINGLE_WORDS)
        # Scrambling the hash with the text's number lets one sort count the runs of all texts.
        own = mixed(found ^ mixed(text.astype(np.uint64)))
        _, at, times = np.unique(own, return_index=True, return_counts=True)
        yield first, len(offsets) - 1, found[at], times, text[at]


def band_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, text) to (node, bands, sketch): a 64-bit hash for each band, and a byte for each signature component.

    Texts without words have no bands.
    """
    for batch in batches:
        bands = np.zeros((batch.num_rows, BANDS), np.uint64)
        sketches = np.zeros((batch.num_rows, BANDS * BAND_SIZE), np.uint8)
        filled = np.zeros(batch.num_rows, bool)
        for first, rows, found, times, text in bags(batch.column("text")):
            parts = signatures(found, times, text, rows, BANDS * BAND_SIZE).reshape(rows, BANDS, BAND_SIZE)
            value = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (rows, BANDS))
            for k in range(BAND_SIZE):
                value = mixed(value ^ parts[:, :, k])
            bands[first:first + rows] = value
            sketches[first:first + rows] = mixed(parts).reshape(rows, -1).astype(np.uint8)
            filled[first + np.unique(text)] = True
        sizes = np.concatenate([[0], np.cumsum(filled * BANDS)]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(sizes), pa.array(bands[filled].reshape(-1).view(np.int64)))
        sketch = pa.array([x.tobytes() for x in sketches], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("node"), lists, sketch], ["node", "bands", "sketch"])


def dealt(members: DataFrame) -> DataFrame:
    """(bucket, node) to (bucket, x, y, side, node): pieces of work in which up to two blocks of a bucket meet.

    A member of a bucket with n blocks takes part in n pieces.
    """
    sizes = members.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"), F.count(F.lit(1)).alias("size"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    crowded = members.join(sizes.where("size > 1"), "bucket").withColumn("own", own)
    met = crowded.select("bucket", "node", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    return met.select("bucket", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), (F.col("own") > F.col("other")).alias("side"), "node")


def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each piece of work, which come together."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if held is None else pa.concat_tables([held, rows]).combine_chunks()
        keys = [rows[name].to_numpy() for name in PIECE]
        cuts = np.flatnonzero(np.any([k[1:] != k[:-1] for k in keys], axis=0)) + 1
        starts = [0, *cuts.tolist()]
        for start, end in zip(starts, starts[1:], strict=False):
            yield rows.slice(start, end - start)
        held = rows.slice(starts[-1])
    if held is not None and len(held):
        yield held


def candidates(rows: pa.Table, least: float) -> Iterator[tuple[int, np.ndarray]]:
    """Each row with those after it that it may overlap by ``least``, judged by their sketches.

    Two texts may share several bands; they are compared in the bucket of the first.
    """
    size = BANDS * BAND_SIZE
    # A pair at ``least`` agrees in fewer components once in millions.
    enough = size * least - 6 * (size * least * (1 - least)) ** 0.5
    sketches = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint8).reshape(-1, size)
    side, split = rows["side"].to_numpy(), rows["x"][0] != rows["y"][0]
    bands = rows["bands"].combine_chunks().flatten().to_numpy().reshape(-1, BANDS)
    band = int((bands[0] == rows["bucket"][0].as_py()).argmax())
    for i in range(len(rows) - 1):
        near = (sketches[i + 1:] == sketches[i]).sum(axis=1) >= enough
        if split:
            near &= side[i + 1:] != side[i]
        at = i + 1 + np.flatnonzero(near)
        at = at[(bands[at] == bands[i]).argmax(axis=1) == band]
        if len(at):
            yield i, at


def overlaps(rows: pa.Table, least: float) -> Iterator[tuple[int, int]]:
    """Links between rows whose whole texts overlap by ``least``: enough of them to connect all that are linked."""
    parts = [(found, times, first + text) for first, _, found, times, text in bags(rows["text"].combine_chunks())]
    found, times, text = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.argsort(text, kind="stable")
    found, times, text = found[order], times[order], text[order]
    total, start = np.bincount(text, times, len(rows)), np.searchsorted(text, np.arange(len(rows) + 1))
    group = np.arange(len(rows))
    for i, others in candidates(rows, least):
        others = others[group[others] != group[i]]
        if not len(others):
            continue
        mine = slice(start[i], start[i + 1])
        by_hash = np.argsort(found[mine])
        runs, counts = found[mine][by_hash], times[mine][by_hash]
        lengths = start[others + 1] - start[others]
        at = np.repeat(start[others] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        place = np.minimum(np.searchsorted(runs, found[at]), len(runs) - 1)
        shared = np.where(runs[place] == found[at], np.minimum(counts[place], times[at]), 0)
        both = np.bincount(np.repeat(np.arange(len(others)), lengths), shared, len(others))
        for j in others[both >= least * (total[i] + total[others] - both)]:
            if group[i] != group[j]:
                group[group == group[j]] = group[i]
                yield i, int(j)


def similar_links(nodes: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Verified links (a, b) that connect all nodes of a group. ``nodes``: node, bands, sketch; ``texts``: node, text, copies included.

    Sketches meet first; only texts that may have a partner in a piece of work
    follow. Joins are by sorting at every size, so that their cost grows evenly.
    """
    def hopeful(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in pieces(batches):
            at = {k for i, others in candidates(rows, least) for k in (i, *others.tolist())}
            if at:
                yield from rows.select([*PIECE, "side", "node"]).take(pa.array(sorted(at))).combine_chunks().to_batches()

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in pieces(batches):
            node = rows["node"].to_pylist()
            if found := [sorted((node[i], node[j])) for i, j in overlaps(rows, least)]:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.binary()) for x in zip(*found, strict=True)], ["a", "b"])

    def gathered(rows: DataFrame) -> DataFrame:
        return rows.repartition(*PIECE).sortWithinPartitions(*PIECE)

    met = dealt(nodes.select("node", F.explode("bands").alias("bucket")))
    sketched = gathered(met.join(nodes.hint("merge"), "node").select(*PIECE, "side", "node", "sketch", "bands"))
    chosen = materialize(sketched.mapInArrow(hopeful, "bucket long, x int, y int, side boolean, node binary"), "duplicate-candidates")
    # Copies are dropped before the shuffle, so a text that fills a third of all rows does not fill a task.
    held = texts.groupBy("node").agg(F.first("text").alias("text")).join(chosen.select("node").distinct().hint("merge"), "node", "left_semi")
    needed = materialize(held.join(nodes.hint("merge"), "node"), "duplicate-texts")
    return gathered(chosen.join(needed.hint("merge"), "node").select(*PIECE, "side", "node", "sketch", "bands", "text")).mapInArrow(linked, "a binary, b binary").distinct()


def duplicate_classes(docs: DataFrame, least: float = 0.8, text: str = "text") -> DataFrame:
    """For every distinct text that is not null: node (its digest), class_id, and first_id.

    ``class_id`` is the smallest doc_id of the group, ``first_id`` that of the
    text; null where no document of them has an id. Texts without words are
    duplicates of equal texts only.
    """
    rows = docs.where(F.col(text).isNotNull()).select("doc_id", F.unhex(F.md5(text)).alias("node"), F.col(text).alias("text"))
    signed = rows.select("node", "text").mapInArrow(band_hashes, "node binary, bands array<bigint>, sketch binary")
    nodes = materialize(signed.groupBy("node").agg(F.first("bands").alias("bands"), F.first("sketch").alias("sketch")), "duplicate-signatures")
    firsts = rows.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(similar_links(nodes, rows.select("node", "text"), least))
    known = materialize(firsts.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node")), "duplicate-groups")
    smallest = known.groupBy("root").agg(F.min("first_id").alias("class_id"), F.min(F.struct(
        F.col("first_id").isNull(), "first_id", "node"))["node"].alias("keeper"))
    return known.join(smallest, "root").select("node", "class_id", "first_id", (F.col("node") == F.col("keeper")).alias("leads"))


def mark_duplicates(docs: DataFrame, least: float = 0.8, text: str = "text") -> DataFrame:
    """``docs`` without the text, with class_id and ``original``: whether it is the document its group keeps.

    A document with null text is alone in its class.
    """
    classes = duplicate_classes(docs, least, text)
    rows = docs.select(packed(docs, text), "doc_id", F.unhex(F.md5(text)).alias("node"))
    joined = rows.join(classes, "node", "left")
    original = F.col("node").isNull() | (F.col("leads") & F.col("doc_id").eqNullSafe(F.col("first_id")))
    class_id = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("class_id"))
    return unpacked(joined, class_id=class_id, original=original)


def drop_duplicates(docs: DataFrame, least: float = 0.8, text: str = "text") -> DataFrame:
    """One document of each group, whole; of rows with the same id and text one stays. Null texts all stay."""
    keep = duplicate_classes(docs, least, text).where("leads").select("node", "first_id")
    rows = docs.where(F.col(text).isNotNull()).select(packed(docs), "doc_id", F.unhex(F.md5(text)).alias("key"))
    kept = rows.join(keep, (F.col("key") == F.col("node")) & F.col("doc_id").eqNullSafe(F.col("first_id")))
    return unpacked(kept.dropDuplicates(["key"])).unionByName(docs.where(F.col(text).isNull()))
