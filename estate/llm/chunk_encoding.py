"""Encoding with reuse of text that documents share.

A rolling hash cuts each text into chunks at places that depend on the nearby
bytes alone, so a passage that stands in many documents gives the same chunks
in each. A chunk is encoded once and looked up afterwards. Tokens next to a
chunk's ends may be wrong, since a word can reach across: the join of two
chunks is encoded anew from the last certain word start of the one to the
first of the other, where both encodings agree with that of the whole text.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from estate.llm.common import documents, text_blocks, tokenizer_file, whole_text, window_hashes
from estate.llm.token_counts import CUT, ends_in_mark


class WordIds(dict):
    """Token ids, as 32-bit integers in bytes, by piece of text between two certain word starts."""

    def __init__(self, tokenizer: Tokenizer, most: int = 800_000):
        self.tokenizer, self.most = tokenizer, most

    def __missing__(self, piece: str) -> bytes:
        if ends_in_mark(piece):
            ids = self[piece[:-1]] + self[piece[-1]]
        else:
            ids = np.array(self.tokenizer.encode(piece, add_special_tokens=False).ids, np.int32).tobytes()
        if len(self) >= self.most:
            self.clear()
        self[piece] = ids
        return ids


class ChunkEncoder:
    """Encodes texts by way of a dictionary of chunks, which holds at most about ``most_bytes`` of text."""

    def __init__(self, tokenizer_json: str, width: int = 32, mean_chunk: int = 512, most_bytes: int = 1 << 26):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words = WordIds(self.tokenizer)
        self.width, self.mask = width, np.uint64(mean_chunk - 1 << 40)
        self.chunks: dict[bytes, tuple[str, bytes | None, str]] = {}
        self.held, self.most_bytes = 0, most_bytes
        size = self.tokenizer.get_vocab_size()
        self.tokens = [self.tokenizer.id_to_token(i) or "" for i in range(size)]

    def plain(self, text: str) -> bytes:
        """Ids of ``text`` without chunks."""
        return b"".join(map(self.words.__getitem__, CUT.split(text)))

    def chunk(self, raw: bytes) -> tuple[str, bytes | None, str]:
        """Text before the first certain word start, ids up to the last one, text after it; no ids if there are none between."""
        found = self.chunks.get(raw)
        if found is None:
            first, *rest = CUT.split(raw.decode())
            if rest:
                found = first, b"".join(map(self.words.__getitem__, rest[:-1])), rest[-1]
            else:
                found = first, None, ""
            if self.held > self.most_bytes:
                self.chunks.clear()
                self.held = 0
            self.chunks[raw] = found
            self.held += len(raw)
        return found

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text."""
        out: list[bytes] = []
        for block in text_blocks(text, CUT):
            raw = block.encode()
            data = np.frombuffer(raw, np.uint8)
            ends = np.flatnonzero(window_hashes(data, self.width) & self.mask == 0) + self.width
            ends = ends[ends < len(data)]
            ends = ends[data[ends] & 0xC0 != 0x80]  # never inside a character
            between: list[str] = []
            start = 0
            for end in [*ends.tolist(), len(raw)]:
                head, ids, tail = self.chunk(raw[start:end])
                between.append(head)
                if ids is not None:
                    out += self.plain("".join(between)), ids
                    between = [tail]
                start = end
            out.append(self.plain("".join(between)))
        return np.frombuffer(b"".join(out), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """Text of token ids, special tokens included."""
        if self.tokenizer.decoder is None:  # then it is the tokens themselves, joined by spaces
            return " ".join(map(self.tokens.__getitem__, ids.tolist()))
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)


@functools.lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> ChunkEncoder:
    return ChunkEncoder(tokenizer_json)


def encode_documents(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``ids`` and ``decoded`` (the text that the ids stand for) of each row's whole text.

    ``tokenizer_json`` is the content of a tokenizer file whose words don't reach
    across white space. Null counts as empty and has no ids; repeated rows are
    encoded each. The dictionary of chunks belongs to the process that encodes
    and is bounded, so nothing is shuffled and a lost executor costs its own
    tasks alone.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_json)
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                ids = [encoder.encode(t.as_py()) for t in part.column(1)]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                values = pa.array(np.concatenate(ids), pa.int32())
                decoded = pa.array([encoder.decode(i) for i in ids], pa.large_string()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(pa.array(ends), values), decoded], ["id", "ids", "decoded"])

    rows = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {kind}, ids array<int>, decoded string").withColumnRenamed("id", id_col)


def document_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of each document, and digests of its ids and of the text decoded from them."""
    encoded = encode_documents(documents(spark, tables_dir), tokenizer_file("word_bpe_49k.json"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
