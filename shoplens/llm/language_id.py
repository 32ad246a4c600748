"""Language of a text by prediction with partial matching over byte contexts.

For each language the bytes of sample texts are counted after every context
of up to ``ORDER`` bytes. A byte's probability comes from the longest context
that was seen; if the byte is new there, an escape probability is paid and
the next shorter context asked. The counts are frozen, so a byte's code
length depends on the bytes right before it alone and can be tabulated. Only
what was seen is stored, so the tables are never larger than the samples. The
language that codes the text shortest is its language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.columns import packed, unpacked
from shoplens.llm.hashing import text_chunks

ORDER = 3
# Texts a language to learn from, and bytes of each: a bounded sample of labelled rows.
SAMPLE_TEXTS, SAMPLE_BYTES = 400, 4000
UNKNOWN = "und"
LETTER = r"\p{L}"


def simplified(text: str = "text") -> Column:
    """Lower case, with each run of anything but letters as one blank: marks and digits say nothing of a language."""
    return F.regexp_replace(F.lower(F.concat(F.lit(" "), F.coalesce(F.col(text), F.lit("")), F.lit(" "))), r"\P{L}+", " ")


def _runs(data: np.ndarray, order: int) -> np.ndarray:
    """Each byte with the ``order`` bytes before it as one number, the byte itself lowest."""
    size = max(0, len(data) - order)
    out = np.zeros(size, np.uint32)
    for k in range(order + 1):
        out = (out << np.uint32(8)) | data[k:k + size]
    return out


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each wanted value in the sorted keys, and whether it is there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class Model:
    """Code lengths, in bits, of a byte after the three before it, for each language."""

    def __init__(self, languages: list[str], samples: list[bytes]):
        self.languages = languages
        self.tables = [self._tables(np.frombuffer(s, np.uint8)) for s in samples]

    def _tables(self, data: np.ndarray) -> list[tuple[np.ndarray, ...]]:
        """For each order: seen runs and their bits, seen contexts and the bits an unseen byte pays there."""
        tables: list[tuple[np.ndarray, ...]] = []
        for order in range(min(ORDER + 1, len(data))):
            runs, counts = np.unique(_runs(data, order), return_counts=True)
            contexts, first, kinds = np.unique(runs >> np.uint32(8), return_index=True, return_counts=True)
            total = np.add.reduceat(counts, first)
            # What the shorter context gives to bytes that are new here is scaled up to the whole escape.
            left = np.maximum(1 - np.add.reduceat(np.exp2(-self._bits(tables, runs)), first), 1e-12)
            escape = np.where(kinds < 256, kinds / (total + kinds), 0.0)
            seen = -np.log2(counts / np.repeat(total, kinds) * (1 - np.repeat(escape, kinds)))
            tables.append((runs, seen, contexts, np.log2(left / np.where(escape > 0, escape, 1))))
        return tables

    @staticmethod
    def _bits(tables: list[tuple[np.ndarray, ...]], runs: np.ndarray) -> np.ndarray:
        """From the empty context to the longest: seen bytes by their count, others by escape and the shorter context."""
        bits = np.full(len(runs), 8.0)
        for order, (seen, lengths, contexts, escapes) in enumerate(tables):
            part = runs & np.uint32((1 << 8 * (order + 1)) - 1)
            at, known = _find(contexts, part >> np.uint32(8))
            bits += np.where(known, escapes[at], 0.0)
            at, known = _find(seen, part)
            bits = np.where(known, lengths[at], bits)
        return bits

    def code_lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits that each language needs for each text: (texts, languages)."""
        out = np.zeros((len(offsets) - 1, len(self.languages)))
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[ORDER:]
        # The first bytes of a text have no full context of their own.
        inner = np.arange(ORDER, len(data)) - offsets[:-1][text] >= ORDER
        runs, place = np.unique(_runs(data, ORDER)[inner], return_inverse=True)
        for i, tables in enumerate(self.tables):
            out[:, i] = np.bincount(text[inner], self._bits(tables, runs)[place], len(offsets) - 1)
        return out


def train(labelled: DataFrame, texts: int = SAMPLE_TEXTS, size: int = SAMPLE_BYTES) -> Model:
    """A model of the languages in ``labelled`` (text, lang): at most ``texts`` texts a language, chosen by hash.

    The sample's bound is the number of languages times texts times size.
    Null languages and texts without a letter teach nothing.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(LETTER))
    ticket = F.xxhash64("text")
    tickets = usable.select("lang", ticket.alias("ticket"))
    # At most ``texts`` rows a language, far less than the model that is made of them and broadcast later.
    drawn = F.broadcast(tickets.groupBy("lang", F.pmod("ticket", F.lit(texts)).alias("slot")).agg(F.min("ticket").alias("ticket")).drop("slot"))
    chosen = (usable.withColumn("ticket", ticket).join(drawn, ["lang", "ticket"])
              .select("lang", "ticket", F.substring("text", 1, size).alias("text")).dropDuplicates(["lang", "ticket"])
              .select("lang", simplified().alias("text")).groupBy("lang")
              .agg(F.array_join(F.sort_array(F.collect_list("text")), "").alias("text")).orderBy("lang"))
    rows = chosen.collect()
    return Model([r.lang for r in rows], [r.text.encode() for r in rows])


def identify(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` without the text, with lang_pred and score, the probability of that language among all.

    Null texts and texts without a letter are ``und`` with score 0. Equal code
    lengths go to the first language by name.
    """
    rows = docs.select(packed(docs, text), simplified(text).alias("letters"))
    shared = docs.sparkSession.sparkContext.broadcast(model) if model.languages else None

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, score = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows)
            for first, data, offsets in text_chunks(batch.column("letters")):
                bits = shared.value.code_lengths(data, offsets)
                rows = slice(first, first + len(bits))
                best[rows] = bits.argmin(1)
                score[rows] = 1 / np.exp2(np.clip(bits.min(1, keepdims=True) - bits, -1000, 0)).sum(1)
            known = pa.compute.not_equal(batch.column("letters"), " ").to_numpy(zero_copy_only=False)
            names = np.array([*shared.value.languages, UNKNOWN], object)
            found = names[np.where(known, best, -1)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(found, pa.string()), pa.array(np.where(known, score, 0.0))],
                                             ["row", "lang_pred", "score"])

    none = rows.select("row", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    found = none if shared is None else rows.mapInArrow(predict, none.schema)
    return unpacked(found, lang_pred=F.col("lang_pred"), score=F.col("score"))
