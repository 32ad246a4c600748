"""SentencePiece encoding and decoding of whole texts.

The text is cut into marked words, each distinct word is segmented once, and
the ids are joined back by position. This gives the library's own ids for
models whose pieces hold white-space markers at their start only and that
leave texts as they are (identity normalisation, no white space removed).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shoplens.llm.word_tables import WordTable, joined_lists, marked_words

MARKER = "▁"
IDS = pa.list_(pa.int32())


def read_model(path: str) -> bytes:
    """A model file's bytes, which travel to the workers with the job.

    Raises ValueError if words can't be segmented apart under the model.
    """
    with open(path, "rb") as file:
        model = file.read()
    pieces = SentencePieceProcessor(model_proto=model)
    probe = " a  ① b "
    if pieces.decode(pieces.encode(probe)) != probe:
        raise ValueError(f"{path} changes texts before it segments them")
    if any(MARKER in pieces.id_to_piece(i).lstrip(MARKER) for i in range(pieces.get_piece_size())):
        raise ValueError(f"{path} has pieces that go on after a white-space marker")
    return model


@lru_cache(maxsize=2)
def processor(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


def segmented(model: bytes, words: list[str]) -> pa.Array:
    """Ids of each marked word; the library puts the marker back that is cut off here."""
    return pa.array(processor(model).encode([w[1:] for w in words], num_threads=1), pa.large_list(pa.int32()))


@lru_cache(maxsize=2)
def _table(model: bytes) -> WordTable:
    return WordTable(lambda words: pa.table({"ids": segmented(model, words)}))


def encoded(model: bytes, texts: pa.Array) -> Iterator[pa.ListArray]:
    """Ids of whole texts, an end id after each, in runs of texts that fit in memory."""
    end = processor(model).eos_id()
    for _, words, offsets in marked_words(texts):
        rows, at = _table(model).look_up(words)
        found = joined_lists(rows["ids"], at, offsets)
        ends = found.offsets.to_numpy()
        ids = np.insert(found.values.to_numpy(), ends[1:], end)
        yield pa.ListArray.from_arrays(pa.array((ends + np.arange(len(ends))).astype(np.int32)), pa.array(ids))


def decoded(model: bytes, lists: pa.ListArray) -> pa.Array:
    return pa.array(processor(model).decode(lists.fill_null([]).to_pylist()), pa.string())


def encode(model: bytes, text: Column) -> Column:
    """Column with the ids of each whole text and the end id after them; null and empty texts have the end id alone."""
    def run(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([pa.array([], IDS), *encoded(model, texts)])

    return F.arrow_udf(run, "array<int>")(text)


def decode(model: bytes, ids: Column) -> Column:
    """Column with the text that a list of ids stands for; null has an empty text."""
    return F.arrow_udf(lambda lists: decoded(model, lists), "string")(ids)


def round_trip(model: bytes, text: Column) -> Column:
    """Column with what ``encode`` and then ``decode`` give, as (ids, decoded), in one pass of the text through a worker."""
    def run(texts: pa.Array) -> pa.Array:
        parts = [pa.StructArray.from_arrays([ids, decoded(model, ids)], ["ids", "decoded"]) for ids in encoded(model, texts)]
        return pa.concat_arrays([pa.array([], pa.struct([("ids", IDS), ("decoded", pa.string())])), *parts])

    return F.arrow_udf(run, "struct<ids:array<int>,decoded:string>")(text)
