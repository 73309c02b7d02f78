"""Checksums of whole files from those of their blocks, so that copies with other block sizes can be compared."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Polynomials of the two 32-bit cyclic checksums in use, lowest power first in the highest bit.
CRC32, CRC32C = 0xEDB88320, 0x82F63B78


def multiply(a: np.ndarray, b: int, polynomial: int) -> np.ndarray:
    """Product of the polynomials in ``a`` with ``b``, modulo ``polynomial``."""
    out, a = np.zeros_like(a), a.copy()
    for bit in range(31, -1, -1):
        if b >> bit & 1:
            out ^= a
        a = (a >> 1) ^ np.where(a & 1, np.uint64(polynomial), np.uint64(0))
    return out


def followed_by(checksums: np.ndarray, lengths: np.ndarray, polynomial: int = CRC32C) -> np.ndarray:
    """What each checksum contributes to that of a file in which so many more bytes follow.

    Following bytes multiply a checksum by a power of x, which is put together
    from the powers for 1, 2, 4, ... bytes.
    """
    out, power = checksums.astype(np.uint64), 1 << 23  # x to the 8th: one byte
    for bit in range(int(lengths.max(initial=0)).bit_length()):
        out = np.where(lengths >> bit & 1, multiply(out, power, polynomial), out)
        power = int(multiply(np.array([power], np.uint64), power, polynomial)[0])
    return out


def file_checksums(blocks: DataFrame, polynomial: int = CRC32C) -> DataFrame:
    """``checksum`` of each file (bundle_id, cluster, path), as if it had been read as a whole.

    ``blocks`` has one row per block: its ``offset``, ``length`` and ``crc``.
    Repeated rows count once. A file whose blocks have a gap, overlap or lack a
    checksum gets null. Blocks are combined by exclusive or, in any order.
    """
    key = ["bundle_id", "cluster", "path"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            crc = batch.column("crc").fill_null(0).to_numpy().astype(np.uint64)
            part = followed_by(crc, batch.column("after").to_numpy(), polynomial).astype(np.int64)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in (*key, "length", "end", "whole")), pa.array(part)], [*key, "length", "end", "whole", "part"])

    end = F.col("offset") + F.col("length")
    rows = blocks.select(*key, "offset", "length", "crc").distinct().withColumn("end", F.max(end).over(Window.partitionBy(*key)))
    placed = rows.select(*key, "length", "crc", "end", (F.col("end") - end).alias("after"), F.col("crc").isNotNull().alias("whole"))
    schema = "bundle_id string, cluster string, path string, length long, end long, whole boolean, part long"
    whole = F.min("whole") & (F.sum("length") == F.max("end"))
    return placed.mapInArrow(place, schema).groupBy(*key).agg(F.when(whole, F.bit_xor("part")).alias("checksum"))
