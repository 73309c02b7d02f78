"""Packing of whole documents into as few sequences as possible, by best fit in rounds.

Documents are packed where they are read, some millions of tokens at a time.
Sequences that are nearly full are done. The others are items of the next round:
they are dealt anew and merged by best fit again, until none would fit another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate.llm.common import documents, slices, tokenizer_file, whole_text
from estate.llm.packing import byte_level_encoder
from estate.session import run_dir

PIECE = ["id", "piece", "start", "length", "ids", "offset"]


def best_fit(sizes: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item, largest first, each into the fullest bin that has room for it.

    Bins wait in one stack for each amount of free room. The amounts that have
    any are bits of one number, so the best bin is found by two operations.
    """
    waiting: list[list[int]] = [[] for _ in range(room + 1)]
    amounts = opened = 0
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    order = np.argsort(-sizes, kind="stable")
    for i, size in zip(order.tolist(), sizes[order].tolist()):
        if fits := amounts >> size:
            free = size + (fits & -fits).bit_length() - 1
            bin_ = waiting[free].pop()
            if not waiting[free]:
                amounts ^= 1 << free
        else:
            free, bin_, opened = room, opened, opened + 1
        bins[i], offsets[i] = bin_, room - free
        if free := free - size:
            waiting[free].append(bin_)
            amounts |= 1 << free
    return bins, offsets


def cut_documents(ids: pa.Array, streams: list[np.ndarray], length: int) -> pa.RecordBatch:
    """One sequence for each piece: streams longer than ``length`` are cut so that only the first piece may be shorter."""
    sizes = np.array([len(s) for s in streams])
    pieces = -(-sizes // length)
    row = np.repeat(np.arange(len(sizes)), pieces)
    piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    first = sizes - (pieces - 1) * length
    start = np.where(piece == 0, 0, first[row] + (piece - 1) * length)
    size = np.where(piece == 0, first[row], length)
    bounds = np.concatenate([[0], np.cumsum(size) * 4]).astype(np.int32)
    data = np.concatenate(streams).astype("<u4")
    tokens = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
    parts = [ids.take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(size), tokens, pa.array(np.zeros(len(row), np.int64))]
    one_each = pa.array(np.arange(len(row) + 1), pa.int32())
    return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(one_each, pa.StructArray.from_arrays(parts, PIECE)), pa.array(size)], ["pieces", "filled"])


def merge_sequences(batches: list[pa.RecordBatch], length: int) -> pa.RecordBatch:
    """The same pieces in as few sequences as best fit needs; pieces of one sequence stay together."""
    rows = pa.Table.from_batches(batches).combine_chunks().to_batches()[0]
    bins, offsets = best_fit(rows.column("filled").to_numpy(), length)
    order = np.lexsort((offsets, bins))
    lists = rows.column("pieces").take(pa.array(order))
    counts = pc.list_value_length(lists).to_numpy()
    flat = lists.flatten()
    shifted = pc.add(flat.field("offset"), pa.array(np.repeat(offsets[order], counts)))
    pieces = pa.StructArray.from_arrays([flat.field(c) for c in PIECE[:-1]] + [shifted], PIECE)
    members = np.bincount(bins[order], weights=counts).astype(np.int64)
    filled = np.bincount(bins, weights=rows.column("filled").to_numpy()).astype(np.int64)
    bounds = pa.array(np.concatenate([[0], np.cumsum(members)]), pa.int32())
    return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(bounds, pieces), pa.array(filled)], ["pieces", "filled"])


def merge_windows(batches: Iterator[pa.RecordBatch], length: int, window: int) -> Iterator[pa.RecordBatch]:
    """Merge the sequences in ``batches``, about ``window`` tokens at a time."""
    held, tokens = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            tokens += pc.sum(batch.column("filled")).as_py()
        if tokens >= window:
            yield from slices(iter([merge_sequences(held, length)]), 2048)
            held, tokens = [], 0
    if held:
        yield from slices(iter([merge_sequences(held, length)]), 2048)


def pack_whole(
    docs: DataFrame, tokenizer_json: str, length: int = 1024, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text", window: int = 1 << 22
) -> DataFrame:
    """Pack the token streams of all rows into sequences of at most ``length`` tokens, cutting only longer ones.

    Every row gives its text's tokens and then ``end_id``; null counts as empty
    text, so it gives that one token. A stream longer than ``length`` is cut
    into pieces of ``length`` tokens, of which the first may be shorter. One row
    is returned for each piece: ``id_col``, ``piece`` (from 0), ``start``
    (tokens of the document before it), ``length``, ``ids`` (unsigned
    little-endian 32-bit token ids), ``offset`` in the sequence and
    ``sequence_id``. Rows that repeat are packed each.

    The first round needs no shuffle. Later ones move only sequences with over
    1/64 of their room free, and from the third on only those at most half full,
    of which a round leaves one for each ``window`` tokens. Each round is
    written to the shared folder, so a lost executor costs a part of one round.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "best-fit")

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_level_encoder(tokenizer_json)
        for batch in slices(batches, 512):
            if batch.num_rows:
                yield cut_documents(batch.column(0), [np.append(encode(t.as_py()), end_id) for t in batch.column(1)], length)

    rows = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
    piece = f"id: {rows.schema['id'].dataType.simpleString()}, piece: int, start: bigint, length: bigint, ids: binary, offset: bigint"
    schema = f"pieces array<struct<{piece}>>, filled bigint"

    def save(packed: DataFrame, step: int) -> DataFrame:
        packed.write.parquet(f"{folder}/{step}")
        return spark.read.schema(schema).parquet(f"{folder}/{step}")

    packed = save(rows.mapInArrow(lambda b: merge_windows(tokens(b), length, window), schema), 0)
    done, step, most, before = [], 0, length - length // 64, float("inf")
    while True:
        open_ = F.col("filled") <= most
        left = packed.where(open_).agg(F.count("*").alias("n"), F.sum("filled").alias("tokens")).first()
        if left["n"] < 2 or left["n"] >= before:
            break
        before = left["n"]
        done.append(packed.where(~open_))
        dealt = packed.where(open_).repartition(-(-left["tokens"] // window))
        step, most = step + 1, length // 2
        packed = save(dealt.mapInArrow(lambda b: merge_windows(b, length, 2 * window), schema), step)
    for part in done:
        packed = packed.unionByName(part)
    numbered = packed.withColumn("sequence_id", F.monotonically_increasing_id())
    return numbered.select("sequence_id", F.inline("pieces")).select(F.col("id").alias(id_col), *PIECE[1:], "sequence_id")


def document_whole_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in as few sequences of at most 1024 tokens as best fit finds, with a checksum of each piece's ids."""
    packed = pack_whole(documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
