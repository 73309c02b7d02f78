"""Removal of long passages that occur more than once, exact to the byte.

Every string of ``length`` bytes is a suffix to look up. Neighbouring strings with
the same smallest k-mer form a run. Runs that occur several times as a whole are
found by counting their hashes. Where runs differ around the same k-mer, one of
each kind is sent to the task that is responsible for the k-mer, so equal strings
meet there. Each task keeps a logarithmic family of suffix arrays: what a new batch
brings is sorted, scanned against the arrays that exist, and added; arrays of
similar size are merged. Suffixes are ordered by the hash of their first
``length`` bytes, since a match of that length is all that counts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate.llm.common import bit_set, documents, in_bit_set, slices, whole_text, window_hashes
from estate.session import run_dir

KMER = 48
#: A position in at most 256 MB of text, below the leading bits of a k-mer's hash.
_PLACE = np.uint64((1 << 28) - 1)
_FILTER_SHIFT = 38
_MIX = np.uint64(0x9FB21C651E98DF25)
#: Strings that one suffix index takes on average, at most.
_TASK_STRINGS = 4_000_000


class SuffixArrays:
    """Sorted arrays of suffixes whose sizes fall geometrically; ``repeated`` tells which suffixes have an equal."""

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.repeated = np.zeros(0, bool)

    def add(self, suffixes: np.ndarray) -> None:
        """Sort a batch, scan it against all levels for matches, and add it to them."""
        order = np.argsort(suffixes, kind="stable")
        keys, owners = suffixes[order], order + len(self.repeated)
        self.repeated = np.append(self.repeated, np.zeros(len(keys), bool))
        keys, owners = self._distinct(keys, owners)
        for level, known in self.levels:
            at = np.minimum(np.searchsorted(level, keys), len(level) - 1)
            same = level[at] == keys
            self.repeated[owners[same]] = True
            self.repeated[known[at[same]]] = True
        if len(keys):
            self.levels.append((keys, owners))
        while len(self.levels) > 1 and len(self.levels[-2][0]) < 2 * len(self.levels[-1][0]):
            (a, own_a), (b, own_b) = self.levels.pop(), self.levels.pop()
            both = np.concatenate([a, b])
            order = np.argsort(both, kind="stable")
            self.levels.append(self._distinct(both[order], np.concatenate([own_a, own_b])[order]))

    def _distinct(self, keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One suffix of each kind; where there were several, all are marked."""
        same = keys[1:] == keys[:-1]
        self.repeated[owners[1:][same]] = True
        self.repeated[owners[:-1][same]] = True
        first = np.append(True, ~same)[: len(keys)]
        return keys[first], owners[first]


def _runs(texts: list[bytes], length: int) -> Iterator[tuple[bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of neighbouring strings that have the same smallest k-mer.

    Yields joined texts with the runs in them: hash of the k-mer, first and last
    start of its strings, number of the text, and where that text begins.
    """
    long = [i for i, t in enumerate(texts) if len(t) >= length]
    part, size = [], 0
    for i in long:
        part.append(i)
        size += len(texts[i])
        if size > 1 << 21 or i == long[-1]:
            data = b"".join(texts[j] for j in part)
            kmers = window_hashes(np.frombuffer(data, np.uint8), KMER)
            kmers ^= kmers >> np.uint64(29)
            kmers *= np.uint64(0xBF58476D1CE4E5B9)
            kmers ^= kmers >> np.uint64(32)
            least = (kmers & ~_PLACE) | np.arange(len(kmers), dtype=np.uint64)
            width, reach = length - KMER + 1, 1
            while 2 * reach <= width:
                least = np.minimum(least[:-reach], least[reach:])
                reach *= 2
            if width > reach:
                least = np.minimum(least[: reach - width], least[width - reach :])
            place = (least & _PLACE).astype(np.int64)
            ends = np.cumsum([len(texts[j]) for j in part])
            inside = np.ones(len(place), bool)
            for end in ends[:-1]:  # strings that begin in one text and end in the next
                inside[max(0, end - length + 1) : end] = False
            first = np.flatnonzero(inside & np.append(True, (place[1:] != place[:-1]) | ~inside[:-1]))
            last = np.flatnonzero(inside & np.append((place[1:] != place[:-1]) | ~inside[1:], True))
            text = np.searchsorted(ends, first, side="right")
            yield data, kmers[place[first]], first, last, np.array(part)[text], np.append(0, ends)[text]
            part, size = [], 0


def _kmers(length: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, kmer, *_ in _runs([t.as_py() for t in batch.column(0)], length):
                keys, n = np.unique(kmer, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n, pa.int64())], ["kmer", "n"])

    return count


def _shared_runs(texts: list[bytes], length: int, shared: np.ndarray) -> Iterator[tuple[bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """What ``_runs`` yields, without the runs whose k-mer is not in the filter ``shared``."""
    for data, kmer, *places in _runs(texts, length):
        slot = kmer >> np.uint64(_FILTER_SHIFT)
        chosen = shared[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63)) & np.uint64(1) == 1
        yield data, kmer[chosen], *(c[chosen] for c in places)


def _passages(length: int, shared: np.ndarray):
    """Runs with a shared k-mer, without their text: k-mer, hash of the run, key of its text, first and last start."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 5000):
            text_keys = batch.column(1).to_numpy(zero_copy_only=False)
            for data, kmer, first, last, text, begin in _shared_runs([t.as_py() for t in batch.column(0)], length, shared):
                strings = window_hashes(np.frombuffer(data, np.uint8), length)
                # The first and the last string overlap, so together they are the whole run.
                run = (strings[first] * _MIX ^ strings[last]) * _MIX + (last - first).astype(np.uint64)
                columns = kmer.view(np.int64), run.view(np.int64), text_keys[text], first - begin, last - begin
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["kmer", "run", "text_key", "first", "last"])

    return find


def _send(length: int, tasks: int):
    """The text of chosen runs, in one parcel for each batch and task; copies of a text are passed over."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = set()
        for batch in slices(batches, 5000):
            parcels = defaultdict(list)
            for text, key, runs in zip(*batch.columns):
                if key.as_py() in done:
                    continue
                done.add(key.as_py())
                raw = text.as_py()
                for run in runs.as_py():
                    first, last = run["first"], run["last"]
                    parcels[run["kmer"] % tasks].append((raw[first : last + length], key.as_py(), first, last - first + 1))
            rows = []
            for task, parcel in parcels.items():
                content, *owners = zip(*parcel)
                content = b"".join(content)
                fields = b"".join(np.array(c, t).tobytes() for c, t in zip(owners, (np.int64, np.int32, np.int32)))
                rows.append((task, len(content), len(parcel), *(pa.compress(c, "zstd", asbytes=True) for c in (content, fields))))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(kinds)], ["task", "size", "runs", "content", "owners"])

    return send


def _places(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``count`` numbers from each ``first`` on, one run after the other."""
    return np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())


def _find(length: int):
    def find(parcels: pa.Table) -> pa.Table:
        """Places of repeated strings among those that one task is responsible for."""
        index, sent = SuffixArrays(), []
        for size, runs, content, owners in zip(*(parcels[c] for c in ("size", "runs", "content", "owners"))):
            n = runs.as_py()
            fields = pa.decompress(owners.as_buffer(), 16 * n, "zstd", asbytes=True)
            text, start, count = np.frombuffer(fields, np.int64, n), np.frombuffer(fields, np.int32, n, 8 * n), np.frombuffer(fields, np.int32, n, 12 * n)
            data = pa.decompress(content.as_buffer(), size.as_py(), "zstd", asbytes=True)
            before = np.cumsum(count + length - 1) - count - length + 1  # strings that reach from one passage into the next are left out
            index.add(window_hashes(np.frombuffer(data, np.uint8), length)[_places(before, count)])
            sent.append((np.repeat(text, count), _places(start, count)))
        text, place = (np.concatenate(c)[index.repeated] for c in zip(*sent))
        first = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (place[1:] != place[:-1] + 1))[: len(text)])
        last = np.append(first[1:], len(text))[: len(first)] - 1
        return pa.table({"text_key": text[first], "first": place[first].astype(np.int64), "last": place[last].astype(np.int64)})

    return find


def _cut(length: int, shared: np.ndarray, columns: list[str]):
    """Takes out all shared runs but those that a text lists as single (``last`` is null), and the ranges that it lists."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 5000):
            texts, ranges = [t.as_py() for t in batch.column(1)], [[] for _ in range(batch.num_rows)]
            listed = [r.as_py() or [] for r in batch.column(2)]
            single = [{r["first"] for r in runs if r["last"] is None} for runs in listed]
            for _, _, first, last, text, begin in _shared_runs(texts, length, shared):
                for i, a, b in zip(text.tolist(), (first - begin).tolist(), (last - begin).tolist()):
                    if a not in single[i]:
                        ranges[i].append((a, b))
            kept, removed, spans = [], [], []
            for raw, runs, more in zip(texts, ranges, listed):
                out, at, n = [], 0, 0
                for first, last in sorted(runs + [(r["first"], r["last"]) for r in more if r["last"] is not None]):
                    if first > at or not n:
                        out.append(raw[at:first])
                        n += 1
                    at = max(at, last + length)
                out.append(raw[at:])
                kept.append(b"".join(out))
                removed.append(len(raw) - len(kept[-1]))
                spans.append(n)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())], columns)

    return cut


def remove_repeats(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``kept`` (the bytes that stay), ``n_removed`` and ``n_spans`` of every row of ``docs``.

    A byte goes if it lies in a string of ``length`` bytes that starts anywhere
    else too, in the same text or another. Texts are judged as they come in, in
    UTF-8, so all places of a repeated passage lose it. Null counts as empty;
    shorter texts keep everything. Repeated rows are copies of each other.

    A run that occurs as a whole elsewhere is known by its hash; only runs that
    occur once are listed by text. Text is sent only where runs differ around one
    k-mer, once for each different run. Unique
    k-mers are recognised by a filter of 2^26 bits, which lists a few runs in
    vain; the result doesn't depend on it.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "repeats")
    text = whole_text(text_col)
    rows = docs.select(F.col(id_col).alias("id"), text.cast("binary").alias("text"), F.xxhash64(text, F.octet_length(text)).alias("text_key"))
    kind = rows.schema["id"].dataType.simpleString()

    rows.select("text").mapInArrow(_kmers(length), "kmer long, n long").groupBy("kmer").agg(F.sum("n").alias("n")).where("n > 1").write.parquet(f"{folder}/kmers")
    kmers = spark.read.parquet(f"{folder}/kmers")
    slot = F.shiftrightunsigned("kmer", _FILTER_SHIFT)
    words = kmers.groupBy((slot / 64).cast("int").alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(kmer, {_FILTER_SHIFT}) % 64 as int))")).alias("bits")).toArrow()
    shared = np.zeros(1 << 64 - _FILTER_SHIFT - 6, np.uint64)
    shared[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)

    places = rows.select("text", "text_key").mapInArrow(_passages(length, shared), "kmer long, run long, text_key long, first long, last long")
    holder = [F.min(F.struct("text_key", "first", "last")).alias("holder"), F.count(F.lit(1)).alias("n")]
    places.groupBy("kmer", "run").agg(*holder).write.parquet(f"{folder}/passages")
    passages = spark.read.parquet(f"{folder}/passages")

    differing = passages.groupBy("kmer").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select("kmer")
    chosen = passages.join(differing, "kmer").select("kmer", "holder.*")
    chosen.groupBy("text_key").agg(F.collect_list(F.struct("kmer", "first", "last")).alias("runs")).write.parquet(f"{folder}/chosen")
    chosen = spark.read.parquet(f"{folder}/chosen")
    strings = chosen.agg(F.sum(F.aggregate("runs", F.lit(0).cast("long"), lambda n, r: n + r["last"] - r["first"] + 1))).first()[0] or 0
    tasks = 4 * int(spark.conf.get("spark.sql.shuffle.partitions")) + strings // _TASK_STRINGS
    sent = rows.join(chosen, "text_key").select("text", "text_key", "runs").mapInArrow(
        _send(length, tasks), "task long, size long, runs long, content binary, owners binary"
    )
    found = sent.groupBy("task").applyInArrow(_find(length), "text_key long, first long, last long")
    single = passages.where("n = 1").select("holder.text_key", "holder.first", F.lit(None).cast("long").alias("last"))
    found.unionByName(single).groupBy("text_key").agg(F.collect_list(F.struct("first", "last")).alias("runs")).write.parquet(f"{folder}/runs")
    runs = spark.read.parquet(f"{folder}/runs")
    hit = in_bit_set(bit_set(runs, "text_key", 1 << 22), F.col("text_key"), 1 << 22)
    listed = rows.where(hit).join(runs, "text_key", "left").select("id", "text", "runs")
    rest = rows.where(~hit).select("id", "text", F.lit(None).cast(runs.schema["runs"].dataType).alias("runs"))
    columns = ["id", "kept", "n_removed", "n_spans"]
    left = rest.unionByName(listed).mapInArrow(_cut(length, shared, columns), f"id {kind}, kept binary, n_removed long, n_spans long")
    return left.withColumnRenamed("id", id_col)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the passages of 200 bytes or more that occur elsewhere too."""
    left = remove_repeats(documents(spark, tables_dir))
    return left.select("doc_id", (F.octet_length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
