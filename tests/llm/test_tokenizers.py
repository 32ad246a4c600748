"""SentencePiece encoding and the alignment of two tokenizers, against the tokenizers' own results."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shoplens.llm import alignment, sentence_pieces
from shoplens.llm.word_tables import WordTable, marked_words


@pytest.fixture(scope="module")
def model():
    return sentence_pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def byte_level():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="module")
def strings():
    """Made-up texts of blanks, markers, special tokens, accents, other scripts and control characters."""
    pick = random.Random(1)
    parts = ["a", "b", " ", " ", "▁", "\n", "Á", " ", "　", "“", "1", "é", "<s>", "<|endoftext|>", "\0", "\U0001f600", "  ", "'s", "aaaaa", "中文"]
    return [None, "", " ", "  ", *["".join(pick.choices(parts, k=pick.randint(1, 12))) for _ in range(2000)]]


def plain_alignment(aligner, names, text):
    """(n_a, n_b, groups, links with their numbers) by comparing all ends."""
    a_names, b_names = names
    target = (" " + (text or "")).encode()
    a = aligner.byte_level.encode(" " + (text or ""), add_special_tokens=False).ids
    b = sentence_pieces.processor(aligner.pieces).encode(text or "")
    if not text or b"".join(a_names[i] for i in a) != target or b"".join(b_names[i] for i in b) != target:
        return 0, 0, [], Counter()
    ends = [np.cumsum([len(side[i]) for i in ids]) for side, ids in zip(names, (a, b), strict=True)]
    common = np.intersect1d(*ends)
    groups = [([], []) for _ in common]
    for side, (ids, places) in enumerate(zip((a, b), ends, strict=True)):
        for i, group in zip(ids, np.searchsorted(common, places), strict=True):
            groups[group][side].append(i)
    return len(a), len(b), groups, Counter((x, y) for left, right in groups for x in left for y in right)


def written(groups):
    return ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)


def test_words_join_to_the_text_and_full_tables_start_anew():
    texts = pa.array([None, "one two  three", "", "two one ", "one"])
    built = []
    table = WordTable(lambda words: built.extend(words) or pa.table({"word": words}), limit=3)
    (_, words, offsets), = marked_words(texts)
    assert ["".join(words.to_pylist()[i:j]) for i, j in zip(offsets[:-1], offsets[1:], strict=True)] == ["", " one two  three", "", " two one ", " one"]
    for _ in range(2):
        rows, at = table.look_up(words)
        assert rows["word"].take(pa.array(at)).to_pylist() == words.to_pylist()
    assert len(built) == 2 * len(set(words.to_pylist()))


@pytest.mark.parametrize("piece", [1, 2, 3, 7, 100, 10_000])
def test_common_ends_do_not_depend_on_the_cuts(piece):
    pick = np.random.default_rng(piece)
    a, b = (np.sort(pick.choice(3000, n, replace=False)) for n in (900, 1300))
    in_a, in_b = alignment.common_ends(a, b, piece)
    assert a[in_a].tolist() == b[in_b].tolist() == np.intersect1d(a, b).tolist()
    assert all(len(x) == 0 for x in alignment.common_ends(a[:0], b[:0], piece))
