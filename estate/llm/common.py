"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estate.sources.tables import read_table

def slices(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The batches in parts of at most ``rows`` rows; unused Arrow memory goes back to the system at the end.

    Python workers outlive their task, so what one keeps is missing to the next stage.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
    pa.default_memory_pool().release_unused()


#: Multiplier of the rolling hash, and the random value that stands for each byte.
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table under ``tables_dir``."""
    return read_table(spark, tables_dir, "documents")


def whole_text(column: str) -> Column:
    """The text column with null read as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def unused(df: DataFrame, *stems: str) -> list[str]:
    """Column names close to ``stems`` that ``df`` doesn't have, whatever its letter case."""
    taken = {c.lower() for c in df.columns}
    out = []
    for stem in stems:
        name = stem
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        out.append(name)
    return out


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Contents of the tokenizer file ``name`` in ``folder`` (default: ``$TOKENIZER_DIR``).

    The file is read where the job is submitted and travels with the tasks, so
    executors need no copy; public tokenizer files hold a few megabytes.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def _slot(key: Column, bits: int, hashed: bool) -> Column:
    """Place of ``key`` among ``bits``, a power of two; a key that is a hash already gives the place itself."""
    return (F.shiftright(key, 20) if hashed else F.xxhash64(F.lit(7), key)).bitwiseAND(F.lit(bits - 1))


def _filled(keys: DataFrame, key: str, bits: int, hashed: bool = False) -> DataFrame:
    return (
        keys.select(_slot(F.col(key), bits, hashed).alias("slot"))
        .groupBy(F.shiftright("slot", 6).alias("id"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits"))
    )


def bit_set(keys: DataFrame, key: str, bits: int) -> Column:
    """A fixed-size bit set of the hashed values in column ``key``, as an array of 64-bit words.

    Its size depends on ``bits`` alone, so it may go to every task at any
    corpus size. ``in_bit_set`` is true for every key, and by chance for others.
    """
    every = keys.sparkSession.range(bits // 64).join(_filled(keys, key, bits), "id", "left")
    return every.agg(
        F.transform(F.array_sort(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits")))), lambda w: w["bits"])
    ).scalar()


def bit_literal(keys: DataFrame, key: str, bits: int, hashed: bool = False) -> Column:
    """The same bit set as a constant, which functions over arrays can use; it is computed at once."""
    words = ["0"] * (bits // 64)
    for row in _filled(keys, key, bits, hashed).toLocalIterator():
        words[row["id"]] = str(row["bits"])
    return F.split(F.lit(",".join(words)), ",").cast("array<bigint>")


def in_bit_set(found: Column, key: Column, bits: int, hashed: bool = False) -> Column:
    """Whether ``key`` may be in the set made by ``bit_set`` or ``bit_literal`` with the same settings."""
    slot = _slot(key, bits, hashed)
    return F.getbit(F.get(found, F.shiftright(slot, 6).cast("int")), slot.bitwiseAND(F.lit(63)).cast("int")) == 1


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """64-bit polynomial hash of every ``width`` consecutive bytes of ``data``.

    Built by doubling: the hash of 2m bytes is made of those of two neighbouring
    m-byte strings, so the work is a few vector operations whatever the width.
    """
    if len(data) < width:
        return np.empty(0, np.uint64)
    block, size = _BYTE_VALUES[data], 1
    out, done = None, 0
    while True:
        if width & size:
            if out is None:
                out = block
            else:
                n = len(block) - done
                out = out[:n] * _power(size) + block[done:]
            done += size
        if done == width:
            return out[: len(data) - width + 1]
        block = block[:-size] * _power(size) + block[size:]
        size *= 2


def _power(n: int) -> np.uint64:
    return np.uint64(pow(int(_BASE), n, 2**64))


def text_blocks(text: str, cut, size: int = 1 << 20) -> Iterator[str]:
    """Pieces of at least ``size`` characters, each starting where the pattern ``cut`` matches."""
    start = 0
    while len(text) - start > size:
        found = cut.search(text, start + size)
        if not found:
            break
        yield text[start : found.start()]
        start = found.start()
    yield text[start:] if start else text
