"""Token counts by byte-pair merging, without making token ids.

A word starts as one symbol for each of its bytes. A heap holds the adjacent
pairs that can merge, lowest rank first, and a linked list the symbols that are
left. Each merge removes one symbol, so a word's count is its bytes minus the
merges made. Counts are remembered by word, since words repeat.
"""

from __future__ import annotations

import functools
import heapq
import json
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate.llm.common import documents, text_blocks, tokenizer_file, whole_text

#: How byte-level vocabularies split a text into words before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def word_starts(special: Iterable[str] = ()) -> re.Pattern:
    """Pattern of the places where a text can be cut without changing its tokens.

    A space or line feed right before a visible character always starts a new
    word. Not so before a ``special`` string: that is taken out of the text
    first, and the white space before it then stays together.
    """
    barred = "|".join(map(re.escape, special))
    return re.compile(rf"(?=[ \n](?!{barred})\S)" if barred else r"(?=[ \n]\S)")


CUT = word_starts()


def byte_symbols() -> list[str]:
    """The character that byte-level vocabularies write for each byte.

    Printable Latin-1 bytes stand for themselves; the others take the
    characters from U+0100 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


def ends_in_mark(piece: str) -> bool:
    """Whether ``piece`` is a word with one comma or full stop after it, which is a word of its own."""
    return piece[-1:] in (".", ",") and piece[-2:-1].isalpha()


class WordCounts(dict):
    """Number of tokens by piece of text; unknown pieces are counted when first asked for."""

    def __init__(self, tokenizer_json: str, most: int = 1_000_000):
        spec = json.loads(tokenizer_json)
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.ranks = {(left, right): rank for rank, (left, right) in enumerate(pairs)}
        self.symbols = byte_symbols()
        special = sorted((t["content"] for t in spec.get("added_tokens", ())), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")
        self.cut = word_starts(special)
        self.most = most

    def __missing__(self, piece: str) -> int:
        if ends_in_mark(piece):
            count = self[piece[:-1]] + 1
        else:
            plain = self.special.split(piece)
            count = len(plain) - 1 + sum(self.merged(word) for part in plain for word in WORDS.findall(part))
        if len(self) >= self.most:
            self.clear()
        self[piece] = count
        return count

    def merged(self, word: str) -> int:
        """Symbols that are left of ``word`` when no pair can merge any more."""
        symbols: list = [self.symbols[b] for b in word.encode()]
        count = last = len(symbols)
        ranks = self.ranks
        heap = [(ranks[p], i, i + 1, p) for i, p in enumerate(zip(symbols, symbols[1:])) if p in ranks]
        heapq.heapify(heap)
        before, after = list(range(-1, last - 1)), list(range(1, last + 1))
        while heap:
            _, i, j, (left, right) = heapq.heappop(heap)
            if symbols[i] != left or symbols[j] != right or after[i] != j:
                continue  # one of the two has merged meanwhile
            symbols[i], symbols[j] = left + right, None
            count -= 1
            after[i] = k = after[j]
            if k < last:
                before[k] = i
                if (p := (symbols[i], symbols[k])) in ranks:
                    heapq.heappush(heap, (ranks[p], i, k, p))
            if (h := before[i]) >= 0 and (p := (symbols[h], symbols[i])) in ranks:
                heapq.heappush(heap, (ranks[p], h, i, p))
        return count

    def of(self, text: str) -> int:
        """Tokens of a whole text."""
        total = 0
        for block in text_blocks(text, self.cut):
            total += sum(map(self.__getitem__, self.cut.split(block)))
        return total


@functools.lru_cache(maxsize=2)
def _counts(tokenizer_json: str) -> WordCounts:
    return WordCounts(tokenizer_json)


def count_tokens(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_bytes`` and ``n_tokens`` of each row's whole text.

    ``tokenizer_json`` is the content of a byte-level BPE tokenizer file. The
    file's added tokens count as one wherever they stand in a text. Null and
    empty texts have no tokens; repeated rows are counted each. There is no
    shuffle: rows are counted where they are read.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _counts(tokenizer_json)
        for batch in batches:
            tokens = [counts.of(text.as_py()) for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(tokens, pa.int64())], ["id", "n_bytes", "n_tokens"])

    text = whole_text(text_col)
    rows = docs.select(F.col(id_col).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long").withColumnRenamed("id", id_col)


def document_token_counts(spark: SparkSession, tables_dir: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of ``limit`` tokens."""
    counts = count_tokens(documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
