"""Alignment of two tokenizers over a corpus, with counts of the token pairs that end together.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte,
the two are linked, and the tokens since the last such place form a group.

How often each pair of ids is linked is counted by an inverted index. Documents
are numbered within blocks, and each pair has one posting for each block: a bitmap
of the documents that link it, and bitmaps for the binary digits of how many
further links each has. Bits set, weighted by digit, are links. Corpus-wide
counts then go back through the postings to the documents they came from.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estate.llm.common import documents, slices, tokenizer_file, whole_text
from estate.llm.packing import byte_level_encoder
from estate.llm.token_counts import byte_symbols
from estate.session import run_dir

#: Documents in a block at most, so that a 16-bit number tells them apart.
BLOCK = 1 << 16
#: A bitmap with fewer documents than this is a list of their 16-bit numbers; others hold one bit for each of a block.
SPARSE = BLOCK // 16
#: What is known of a document, and a posting.
FACTS = "id {kind}, slot int, n_a long, n_b long, n_groups long, groups_sha256 string"
POSTING = "a int, b int, found binary, digits array<binary>"


class Aligner:
    """Cuts texts by a byte-level vocabulary (A) and a SentencePiece model (B) and lines the two up.

    A reads a space and the text, since B puts a space before each text itself.
    """

    def __init__(self, bytes_json: str, pieces_model: bytes):
        self.encode = byte_level_encoder(bytes_json, plain=True)
        byte = {c: b for b, c in enumerate(byte_symbols())}
        vocab = json.loads(bytes_json)["model"]["vocab"]
        self.size_a = np.zeros(max(vocab.values()) + 1, np.int64)
        for token, i in vocab.items():
            self.size_a[i] = sum(c in byte for c in token)
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=pieces_model)
        self.bytes_b = [self._bytes(self.pieces.id_to_piece(i)) for i in range(self.pieces.get_piece_size())]
        self.size_b = np.array([len(b) for b in self.bytes_b])
        # The written ids: each with the mark that follows it inside its side of a group, and at that side's end.
        self.written = [f"{i}{mark}" for n, marks in ((len(self.size_a), ",|"), (len(self.size_b), ",;")) for i in range(n) for mark in marks]

    @staticmethod
    def _bytes(piece: str) -> bytes:
        single = re.fullmatch(r"<0x([0-9A-Fa-f]{2})>", piece)
        return bytes.fromhex(single[1]) if single else piece.replace("▁", " ").encode()

    def align(self, text: str) -> tuple[np.ndarray, ...] | None:
        """Ids of A and of B, and the places in each where a group ends; None if B's tokens don't spell the text."""
        if not text:
            return None
        b = self.pieces.encode(text)
        if b"".join(map(self.bytes_b.__getitem__, b)) != b" " + text.encode():
            return None
        a, b = self.encode(" " + text).astype(np.int64), np.array(b, np.int64)
        end_a, end_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        if end_a[-1] != end_b[-1]:
            return None
        cut = np.zeros(end_a[-1] + 1, np.int8)
        cut[end_a] = 1
        cut[end_b] += 1
        return a, b, np.flatnonzero(cut[end_a] == 2), np.flatnonzero(cut[end_b] == 2)

    def spell(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> str:
        """The groups as text: ids with commas, a bar between the sides and semicolons between groups."""
        code_a, code_b = 2 * a, 2 * (b + len(self.size_a))
        code_a[last_a] += 1
        code_b[last_b] += 1
        side_a = 2 * np.repeat(np.arange(len(last_a)), np.diff(last_a, prepend=-1))
        side_b = 2 * np.repeat(np.arange(len(last_b)), np.diff(last_b, prepend=-1)) + 1
        order = np.argsort(np.concatenate([side_a, side_b]), kind="stable")
        return "".join(map(self.written.__getitem__, np.concatenate([code_a, code_b])[order].tolist()))[:-1]


@functools.lru_cache(maxsize=1)
def aligner(bytes_json: str, pieces_model: bytes) -> Aligner:
    """One aligner for each Python worker."""
    return Aligner(bytes_json, pieces_model)


def bitmaps(keys: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """The distinct ``keys`` and for each the bitmap of its ``slots``; both arrays are sorted by key, then slot."""
    if not len(keys):
        return keys, []
    starts = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1))
    data, out = slots.astype("<u2").tobytes(), []
    for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(keys)]):
        if end - start < SPARSE:
            out.append(data[2 * start : 2 * end])
        else:
            bits = np.zeros(BLOCK, np.uint8)
            bits[slots[start:end]] = 1
            out.append(np.packbits(bits).tobytes())
    return keys[starts], out


def set_bits(found: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All documents of the given bitmaps, with the number of the bitmap that each stands in."""
    sizes = pc.binary_length(found).to_numpy(zero_copy_only=False).astype(np.int64)
    dense = np.flatnonzero(sizes == BLOCK // 8)
    sparse = np.flatnonzero(sizes != BLOCK // 8)
    slots = [np.frombuffer(b"".join(found.take(pa.array(sparse)).to_pylist()), "<u2")]
    owners = [np.repeat(sparse, sizes[sparse] // 2)]
    for i in dense.tolist():
        slots.append(np.flatnonzero(np.unpackbits(np.frombuffer(found[i].as_py(), np.uint8))))
        owners.append(np.full(len(slots[-1]), i))
    return np.concatenate(slots).astype(np.int64), np.concatenate(owners)


def postings(pairs: np.ndarray, slots: np.ndarray) -> pa.RecordBatch:
    """One posting for each of the linked ``pairs`` (a * 2^32 + b) of a block; ``slots`` are their documents."""
    order = np.lexsort((slots, pairs))
    pairs, slots = pairs[order], slots[order]
    new = np.flatnonzero((np.diff(pairs, prepend=-1) != 0) | (np.diff(slots, prepend=-1) != 0))
    more = np.diff(new, append=len(pairs)) - 1  # links of the pair in the document besides the first
    pairs, slots = pairs[new], slots[new]
    keys, found = bitmaps(pairs, slots)
    digits: list[list[bytes]] = [[] for _ in keys]
    for digit in range(int(more.max(initial=0)).bit_length()):
        on = (more >> digit) & 1 == 1
        some, marked = bitmaps(pairs[on], slots[on])
        for i, bits in zip(np.searchsorted(keys, some).tolist(), marked):
            digits[i] += [b""] * (digit - len(digits[i])) + [bits]
    columns = [pa.array(keys >> 32, pa.int32()), pa.array(keys & 0xFFFFFFFF, pa.int32()), pa.array(found, pa.binary()), pa.array(digits, pa.list_(pa.binary()))]
    return pa.RecordBatch.from_arrays(columns, ["a", "b", "found", "digits"])


def bits_set(found: Column) -> Column:
    """How many documents a bitmap holds."""
    return F.when(F.octet_length(found) == BLOCK // 8, F.bitmap_count(found)).otherwise(F.octet_length(found) / 2).cast("long")


def index_links(docs: DataFrame, bytes_json: str, pieces_model: bytes, id_col: str = "doc_id", text_col: str = "text", links: int = 1 << 21) -> DataFrame:
    """Align every row's text; documents and postings come as rows of one written table, told apart by null columns.

    A block ends at 65,536 documents or after the document that brings it to ``links`` links.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(bytes_json, pieces_model)
        block, facts, pairs, held = TaskContext.get().partitionId() << 32, [], [], 0

        def close() -> Iterator[pa.RecordBatch]:
            ids = pa.concat_arrays([f[0] for f in facts])
            columns = [ids, *(pa.array(c, t) for c, t in zip(zip(*(f[1:] for f in facts)), (f.type for f in list(schema)[2:7])))]
            yield rows_of(pa.RecordBatch.from_arrays(columns, schema.names[1:7]))
            if held:
                slots = np.repeat(np.arange(len(pairs)), [len(p) for p in pairs])
                yield from map(rows_of, slices(iter([postings(np.concatenate(pairs), slots)]), 20_000))

        def rows_of(part: pa.RecordBatch) -> pa.RecordBatch:
            n = part.num_rows
            have = set(part.schema.names)
            columns = [part.column(f.name) if f.name in have else pa.nulls(n, f.type) for f in schema]
            return pa.RecordBatch.from_arrays([pa.array(np.full(n, block)), *columns[1:]], schema=schema)

        schema = None
        for batch in batches:
            if schema is None:
                plain = [("slot", pa.int32()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("groups_sha256", pa.string())]
                post = [("a", pa.int32()), ("b", pa.int32()), ("found", pa.binary()), ("digits", pa.list_(pa.binary()))]
                schema = pa.schema([("block", pa.int64()), ("id", batch.schema.field(0).type), *plain, *post])
            for i, text in enumerate(batch.column(1)):
                found = both.align(text.as_py())
                if found is None:
                    fact, linked = (0, 0, 0, ""), np.empty(0, np.int64)
                else:
                    a, b, last_a, last_b = found
                    fact = (len(a), len(b), len(last_a), hashlib.sha256(both.spell(*found).encode()).hexdigest())
                    linked = (a[last_a] << 32) | b[last_b]
                facts.append((batch.column(0).slice(i, 1), len(facts), *fact))
                pairs.append(linked)
                held += len(linked)
                if held >= links or len(facts) == BLOCK:
                    yield from close()
                    block, facts, pairs, held = block + 1, [], [], 0
        if facts:
            yield from close()

    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "alignment")
    rows = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
    columns = f"block long, {FACTS.format(kind=rows.schema['id'].dataType.simpleString())}, {POSTING}"
    rows.mapInArrow(index, columns).write.parquet(folder)
    return spark.read.schema(columns).parquet(folder)


def pair_counts(index: DataFrame) -> DataFrame:
    """For each pair of ids that is linked anywhere: ``a``, ``b``, ``documents`` and ``links``."""
    digits = F.transform("digits", lambda bits, i: F.pow(F.lit(2), i).cast("long") * bits_set(bits))
    more = F.aggregate(digits, F.lit(0).cast("long"), lambda x, y: x + y)
    posted = index.where("a is not null").select("a", "b", bits_set(F.col("found")).alias("documents"), more.alias("more"))
    return posted.groupBy("a", "b").agg(F.sum("documents").alias("documents"), F.sum(F.col("documents") + F.col("more")).alias("links"))


def align_tokens(docs: DataFrame, bytes_json: str, pieces_model: bytes, id_col: str = "doc_id", text_col: str = "text", links: int = 1 << 21) -> DataFrame:
    """How the tokens of a byte-level vocabulary (A) and a SentencePiece model (B) line up in every row's text.

    One row is returned for each row: ``id_col``, ``n_a`` and ``n_b`` tokens,
    ``n_groups``, ``n_links``, ``n_best`` (links whose pair is linked as often
    in all rows as any pair with the same B id), ``count_sum`` (over its links,
    how often their pairs are linked in all rows) and ``groups_sha256``.

    Null and empty texts, and texts whose B tokens don't spell them, have zeros
    and an empty digest. Rows that repeat count each. ``links`` bounds what a
    task holds; beyond it only one document's links are added.
    """
    index = index_links(docs, bytes_json, pieces_model, id_col, text_col, links)
    counts = pair_counts(index).select("a", "b", F.col("links").alias("count"))
    most = counts.groupBy("b").agg(F.max("count").alias("most"))
    scores = counts.join(most, "b").select("a", "b", "count", (F.col("count") == F.col("most")).alias("best"))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums of one block's documents; each set bit brings its pair's count, times the digit it stands for."""
        sums = np.zeros((2, BLOCK), np.int64)
        block = None
        for batch in batches:
            if batch.num_rows:
                block = batch.column(0)[0].as_py()
                digits = batch.column("digits")
                owner = np.repeat(np.arange(batch.num_rows), pc.list_value_length(digits).to_numpy(zero_copy_only=False))
                first = np.flatnonzero(np.diff(owner, prepend=-1))
                place = np.arange(len(owner)) - np.repeat(first, np.diff(first, append=len(owner)))
                weight = np.concatenate([np.ones(batch.num_rows, np.int64), np.left_shift(1, place)])
                row = np.concatenate([np.arange(batch.num_rows), owner]).astype(np.int64)
                slots, bitmap = set_bits(pa.concat_arrays([batch.column("found"), digits.flatten()]))
                count = batch.column("count").to_numpy()[row] * weight
                best = batch.column("best").to_numpy(zero_copy_only=False)[row] * weight
                np.add.at(sums[0], slots, best[bitmap])
                np.add.at(sums[1], slots, count[bitmap])
        some = np.flatnonzero(sums[1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(some), block)), pa.array(some, pa.int32()), pa.array(sums[0][some]), pa.array(sums[1][some])], ["block", "slot", "n_best", "count_sum"]
        )

    posted = index.where("a is not null").select("block", "a", "b", "found", "digits").join(scores, ["a", "b"])
    sums = posted.select("block", "found", "digits", "count", "best").groupBy("block").applyInArrow(add_up, "block long, slot int, n_best long, count_sum long")
    facts = index.where("slot is not null").select("block", "slot", F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "groups_sha256")
    zero = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")]
    joined = facts.join(sums, ["block", "slot"], "left")
    return joined.select(id_col, "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), *zero, "groups_sha256")


def pieces_file(name: str, folder: str | None = None) -> bytes:
    """Contents of the SentencePiece model ``name`` in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two public tokenizers line up in each document."""
    return align_tokens(documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"), pieces_file("piece_bpe_32k.model"))
