"""Alignment of two tokenizers against a direct count over all links."""

import collections
import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from estate.llm import alignment
from estate.llm.common import tokenizer_file
from estate.llm.token_counts import byte_symbols
from tests.llm.cases import TEXTS, documents, nothing

BYTES, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"


def spelled(text):
    """Tokens of both sides as (id, bytes), by the libraries themselves."""
    a = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], BYTES))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECES))
    byte = {c: i for i, c in enumerate(byte_symbols())}
    found = a.encode(" " + text, add_special_tokens=False)
    pieces = [(i, b.id_to_piece(i)) for i in b.encode(text)]
    return (
        [(i, bytes(byte[c] for c in t)) for i, t in zip(found.ids, found.tokens)],
        [(i, bytes([int(p[3:5], 16)]) if p[:3] == "<0x" else p.replace("▁", " ").encode()) for i, p in pieces],
    )


def direct(texts):
    """Facts of each text and the links of all."""
    facts, links = [], []
    for text in texts:
        a, b = spelled(text or "")
        raw = (" " + (text or "")).encode()
        if not text or any(b"".join(t for _, t in side) != raw for side in (a, b)):
            facts.append((0, 0, 0, ""))
            links.append([])
            continue
        ends = [np.cumsum([len(t) for _, t in side]).tolist() for side in (a, b)]
        groups, own, last = [], [], (0, 0)
        for end in sorted({*ends[0]} & {*ends[1]}):
            i, j = ends[0].index(end) + 1, ends[1].index(end) + 1
            groups.append("|".join(",".join(str(t) for t, _ in side[x:y]) for side, x, y in ((a, last[0], i), (b, last[1], j))))
            own.append((a[i - 1][0], b[j - 1][0]))
            last = i, j
        facts.append((len(a), len(b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest()))
        links.append(own)
    return facts, links


@pytest.mark.parametrize("links", [1 << 21, 50])
def test_alignment_equals_a_direct_count(spark, links):
    texts = [t if t is None or len(t) < 9000 else t[:3000] for t in TEXTS] + ["a▁b", "<s> </s> <unk>", "tab\tand\x00 null"]
    facts, own = direct(texts)
    counts = collections.Counter(pair for i, pairs in enumerate(own) for pair in pairs * (2 if i == len(texts) - 1 else 1))
    most = collections.Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    result = alignment.align_tokens(documents(spark, texts), tokenizer_file(BYTES), alignment.pieces_file(PIECES), links=links)
    rows = result.collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        (n_a, n_b, groups, digest), pairs = facts[row["doc_id"]], own[row["doc_id"]]
        best, total = sum(counts[p] == most[p[1]] for p in pairs), sum(counts[p] for p in pairs)
        assert tuple(row)[1:] == (n_a, n_b, groups, len(pairs), best, total, digest), texts[row["doc_id"]]


def test_postings_hold_common_and_repeated_pairs(spark):
    slots = np.concatenate([np.arange(0, 60_000, 2), np.repeat([5, 6], [9, 4])])
    pairs = np.concatenate([np.full(30_000, (7 << 32) | 8), np.full(13, (7 << 32) | 9)])
    posted = alignment.postings(pairs, slots)
    found, owners = alignment.set_bits(posted.column("found"))
    assert sorted(zip(owners.tolist(), found.tolist())) == [*((0, i) for i in range(0, 60_000, 2)), (1, 5), (1, 6)]
    counts = alignment.pair_counts(spark.createDataFrame(pa.Table.from_batches([posted]))).orderBy("b").collect()
    assert [tuple(r) for r in counts] == [(7, 8, 30_000, 30_000), (7, 9, 2, 13)]


def test_no_documents(spark):
    assert alignment.align_tokens(nothing(spark), tokenizer_file(BYTES), alignment.pieces_file(PIECES)).count() == 0
