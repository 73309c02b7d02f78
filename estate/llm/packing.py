"""Packing of documents into training sequences of a fixed length.

Documents are dealt at random into groups. Each group is packed on its own:
every document is cut into full sequences and a rest, and the rests go into
bins by first-fit decreasing. A tournament tree over the bins' free room finds
the first bin that fits in logarithmic time.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from estate.llm.common import documents, text_blocks, tokenizer_file, unused, whole_text
from estate.llm.token_counts import WORDS, byte_symbols, word_starts

PIECES = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class FreeRoom:
    """Tournament tree of the room left in ``bins`` bins: each node holds the most of its two halves."""

    def __init__(self, bins: int, room: int):
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.most = [room] * (2 * self.leaves)

    def take(self, size: int) -> tuple[int, int]:
        """Put ``size`` into the first bin with room for it; the bin and what it held before."""
        node, most = 1, self.most
        while node < self.leaves:
            node *= 2
            if most[node] < size:
                node += 1
        bin_, left = node - self.leaves, most[node]
        most[node] -= size
        while node > 1:
            node //= 2
            most[node] = max(most[2 * node], most[2 * node + 1])
        return bin_, left


def first_fit_decreasing(sizes: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item; ``sizes`` lie between 1 and ``room``."""
    tree = FreeRoom(len(sizes), room)
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for i in np.argsort(-sizes, kind="stable"):
        bins[i], left = tree.take(int(sizes[i]))
        offsets[i] = room - left
    return bins, offsets


@functools.lru_cache(maxsize=2)
def byte_level_encoder(tokenizer_json: str, plain: bool = False) -> Callable[[str], np.ndarray]:
    """Encoder for the byte-level BPE vocabulary in a tokenizer file, whose ids follow the order of its merges.

    With ``plain``, the strings of special tokens are ordinary text.
    """
    spec = json.loads(tokenizer_json)
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", ())}
    byte = {c: b for b, c in enumerate(byte_symbols())}
    ranks = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    encoding = tiktoken.Encoding("byte-level", pat_str=WORDS.pattern, mergeable_ranks=ranks, special_tokens={} if plain else special)
    cut = word_starts(() if plain else special)

    def encode(text: str) -> np.ndarray:
        try:
            return np.concatenate([encoding.encode_to_numpy(b, allowed_special="all") for b in text_blocks(text, cut)])
        except ValueError:  # its pattern matcher gives up on very long runs of white space
            library = Tokenizer.from_str(tokenizer_json)
            library.encode_special_tokens = plain
            return np.array(library.encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


def pack_documents(
    docs: DataFrame, tokenizer_json: str, length: int = 1024, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text", seed: int = 17
) -> DataFrame:
    """Cut the token streams of all rows into pieces and lay the pieces into sequences.

    Every row gives its text's tokens and then ``end_id``; null counts as empty
    text, so it gives that one token. One row is returned for each piece:
    ``id_col``, ``start`` (tokens of the document before it), ``length``,
    ``ids`` (unsigned little-endian 32-bit token ids), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence. Offsets in a sequence run
    from 0 without gaps; what is missing to ``length`` at its end is padding.

    A sequence that would be padded by over a sixteenth is cut into sequences
    whose lengths are powers of two, which need no padding.
    Rows that repeat are packed each. Groups are Arrow batches of the shuffled
    rows, so their size follows ``spark.sql.execution.arrow.maxRecordsPerBatch``.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_level_encoder(tokenizer_json)
        sequence = TaskContext.get().partitionId() << 33
        for batch in batches:
            if batch.num_rows:
                streams = [np.append(encode(t.as_py()), end_id).astype("<u4") for t in batch.column(1)]
                row, start, size, seq, offset = pack_group(np.array([len(s) for s in streams]), length)
                ids = [streams[r][a : a + n].tobytes() for r, a, n in zip(row, start, size)]
                totals = np.array([len(s) for s in streams])[row]
                columns = [batch.column(0).take(pa.array(row)), start, size, pa.array(ids, pa.binary()), totals, seq + sequence, offset]
                sequence += int(seq.max()) + 1
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, pa.int64()) for c in columns], names)

    names = ["id", *(c.split()[0] for c in PIECES.split(", "))]
    rows = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    (deal,) = unused(rows, "deal")
    dealt = rows.withColumn(deal, F.rand(seed)).repartition(deal).drop(deal)
    return dealt.mapInArrow(pack, f"id {kind}, {PIECES}").withColumnRenamed("id", id_col)


def pack_group(tokens: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Pieces of one group: row, start, size, sequence (from 0) and offset of each.

    ``tokens`` holds the length of each row's stream, all at least 1.
    """
    full, rest = tokens // length, tokens % length
    row = np.repeat(np.arange(len(tokens)), full)
    start = (np.arange(len(row)) - np.repeat(np.cumsum(full) - full, full)) * length
    whole = (row, start, np.full(len(row), length), np.arange(len(row)), np.zeros(len(row), np.int64))
    tails = np.flatnonzero(rest)
    if not len(tails):
        return whole
    bins, offsets = first_fit_decreasing(rest[tails], length)
    packed = (tails, full[tails] * length, rest[tails], bins + len(row), offsets)
    pieces = tuple(np.concatenate(c) for c in zip(whole, packed))
    filled = np.bincount(bins, weights=rest[tails]).astype(np.int64)
    return _halve(pieces, np.flatnonzero((length - filled) * 16 > length) + len(row), filled, len(row), length)


def _halve(pieces: tuple[np.ndarray, ...], thin: np.ndarray, filled: np.ndarray, base: int, length: int) -> tuple[np.ndarray, ...]:
    """Cut the sequences ``thin`` into parts whose lengths are the powers of two in their sum."""
    chosen = np.isin(pieces[3], thin)
    out, spare = [], base + len(filled)
    for row, start, size, seq, offset in zip(*(c[chosen] for c in pieces)):
        total, at = int(filled[seq - base]), 0
        for bit in reversed(range(length.bit_length())):
            if part := total & (1 << bit):
                a, b = max(offset, at), min(offset + size, at + part)
                if a < b:
                    out.append((row, start + a - offset, b - a, spare + (seq - base) * length.bit_length() + bit, a - at))
                at += part
    kept = [c[~chosen] for c in pieces]
    return tuple(np.concatenate([c, np.array([o[i] for o in out], np.int64)]) for i, c in enumerate(kept))


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens, with a checksum of each piece's ids."""
    packed = pack_documents(documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
