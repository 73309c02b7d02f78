"""Best-fit packing: every token once, in few sequences."""

import collections
import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from estate.llm.best_fit import best_fit, pack_whole
from estate.llm.common import tokenizer_file
from tests.llm.cases import TEXTS, documents, nothing

SPEC = "byte_bpe_50k.json"


@pytest.mark.parametrize("window", [1 << 22, 700])
def test_documents_are_cut_only_when_longer_than_a_sequence(spark, window):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], SPEC))
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in pack_whole(documents(spark), tokenizer_file(SPEC), length=256, window=window).collect():
        pieces[r["doc_id"]].append((r["piece"], r["start"], np.frombuffer(r["ids"], "<u4").tolist()))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(TEXTS):
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        copies = 2 if i == len(TEXTS) - 1 else 1
        own = sorted(pieces[i])[::copies]
        assert len(pieces[i]) == copies * -(-len(want) // 256)
        assert [n for n, _, _ in own] == [*range(len(own))] and all(len(ids) == 256 for _, _, ids in own[1:])
        assert [t for _, _, ids in own for t in ids] == want and all(want[s : s + len(ids)] == ids for _, s, ids in own)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
    filled = [sum(n for _, n in parts) for parts in sequences.values()]
    assert sum(f <= 128 for f in filled) <= 1


def test_best_fit_takes_the_fullest_bin_that_has_room():
    bins, offsets = best_fit(np.array([6, 5, 4, 3, 2]), 10)
    assert bins.tolist() == [0, 1, 0, 1, 1] and offsets.tolist() == [0, 0, 6, 5, 8]


def test_few_sequences():
    sizes = np.random.default_rng(3).integers(1, 1025, 20_000)
    bins, _ = best_fit(sizes, 1024)
    assert np.bincount(bins, weights=sizes).max() <= 1024 and bins.max() + 1 < 1.01 * sizes.sum() / 1024


def test_no_documents(spark):
    assert pack_whole(nothing(spark), tokenizer_file(SPEC)).count() == 0
