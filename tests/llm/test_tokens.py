"""Tokenising and packing against the tokenizers library."""

import collections
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from estate.llm.chunk_encoding import ChunkEncoder, encode_documents
from estate.llm.common import tokenizer_file
from estate.llm.packing import byte_level_encoder, pack_documents, pack_group
from estate.llm.token_counts import WordCounts, count_tokens
from tests.llm.cases import TEXTS, documents, nothing


def library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_counts_equal_the_library(spark):
    tokenizer = library("byte_bpe_50k.json")
    rows = count_tokens(documents(spark), tokenizer_file("byte_bpe_50k.json")).collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        text = TEXTS[row["doc_id"]] or ""
        assert (row["n_bytes"], row["n_tokens"]) == (len(text.encode()), len(tokenizer.encode(text, add_special_tokens=False).ids)), text[:40]


def test_special_strings_among_white_space():
    spec = tokenizer_file("byte_bpe_50k.json")
    tokenizer, encode, counts = library("byte_bpe_50k.json"), byte_level_encoder(spec), WordCounts(spec)
    parts = ["a", "b.", "\n", " ", "<|endoftext|>", "<|endof", ", ", "\t", "\n\n", "é", "12", "  ", "'s", "\r\n"]
    rng = random.Random(4)
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(3000)]
    long = ("ab " * 400_000)[: 1 << 20] + "\n\n<|endoftext|>\n\nb"
    for text in ["a\n\n<|endoftext|>b", "a.\n\n<|endoftext|>\n\nb", long, *texts]:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert encode(text).tolist() == ids and counts.of(text) == len(ids), text[-40:]


def test_encoding_equals_the_library(spark):
    tokenizer = library("word_bpe_49k.json")
    for row in encode_documents(documents(spark), tokenizer_file("word_bpe_49k.json")).collect():
        ids = tokenizer.encode(TEXTS[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["ids"] == ids
        assert row["decoded"] == tokenizer.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("mean_chunk", [2, 16, 512])
def test_chunk_joins_agree_at_any_chunk_size(mean_chunk):
    encoder, tokenizer = ChunkEncoder(tokenizer_file("word_bpe_49k.json"), width=4, mean_chunk=mean_chunk), library("word_bpe_49k.json")
    for text in TEXTS:
        if text is not None:
            assert encoder.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_shared_text_is_encoded_once():
    encoder = ChunkEncoder(tokenizer_file("word_bpe_49k.json"), mean_chunk=64)
    encoder.encode(TEXTS[12])
    known = len(encoder.chunks)
    encoder.encode("new start " + TEXTS[12])
    assert known > 100 and len(encoder.chunks) <= known + 3


def test_packed_pieces_hold_every_token_once(spark):
    tokenizer, streams, sequences = library("byte_bpe_50k.json"), collections.defaultdict(dict), collections.defaultdict(list)
    for r in pack_documents(documents(spark), tokenizer_file("byte_bpe_50k.json"), length=256).collect():
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"]
        streams[r["doc_id"]].setdefault(r["start"], []).append(ids)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(TEXTS):
        copies = 2 if i == len(TEXTS) - 1 else 1
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert all(len(v) == copies for v in streams[i].values())
        assert [t for _, v in sorted(streams[i].items()) for t in v[0]] == want
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 256


def test_padding_is_small():
    tokens = np.random.default_rng(1).integers(1, 3000, 2000)
    _, _, size, sequence, _ = pack_group(tokens, 1024)
    filled = np.bincount(sequence, weights=size).astype(int)
    padding = sum(1024 - f for f in filled[filled > 0] if f & (f - 1))
    assert size.sum() == tokens.sum() and padding < 0.005 * tokens.sum()


def test_empty_tables(spark):
    for result in (
        count_tokens(nothing(spark), tokenizer_file("byte_bpe_50k.json")),
        encode_documents(nothing(spark), tokenizer_file("word_bpe_49k.json")),
        pack_documents(nothing(spark), tokenizer_file("byte_bpe_50k.json")),
    ):
        assert result.count() == 0
