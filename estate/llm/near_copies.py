"""Near copies: documents whose word shingles overlap by a given share, found without comparing all pairs.

All shingles have one global order, rarest first. The order is cut into
fragments, and each fragment is handled by a task of its own, which finds the
shingles that more than one document holds. What a pair has in common is counted
from the whole lists of both documents.

Two sets that overlap enough must share one of their first few shingles in the
global order. Documents that could link there are compared with one document
for each such shingle, the one with the smallest share of shingles of its own.
Pairs that are in no common component after that are compared too, unless what
each has in common with that one document rules out a link.
Documents with equal sets are one node throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate.llm.common import bit_set, documents, in_bit_set, slices, unused, whole_text
from estate.operators.components import connected_components
from estate.session import run_dir

_RANDOM = np.random.default_rng(415)
_LETTER = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_PLACE = _RANDOM.integers(1, 2**63, 1 << 16, dtype=np.uint64) | np.uint64(1)
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], np.uint8)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(texts: list[bytes], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every run of ``words`` words; a shorter text is one run as a whole.

    Words are what white space (U+0009 to U+000D and U+0020) separates, with A to Z in lower case.
    """
    data = _LOWER[np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)]
    blank = _SPACE[data]
    starts = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
    if not len(starts):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    lengths = np.flatnonzero(~blank[:-1] & blank[1:]) + 1 - starts
    begins = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(begins, lengths)
    word = _mix(np.add.reduceat(_LETTER[data[~blank]] * _PLACE[place & 0xFFFF], begins) + lengths.astype(np.uint64))
    ends = np.cumsum([len(t) + 1 for t in texts])
    text = np.searchsorted(ends, starts - 1, side="right")
    count = np.bincount(text, minlength=len(texts))
    first = np.cumsum(count) - count
    padded = np.append(word, np.zeros(words, np.uint64))
    window = sum((padded[i : i + len(word)] * _PLACE[i] for i in range(words)), np.uint64(0))
    left = count[text] - (np.arange(len(word)) - first[text])  # words from here to the text's end
    short = np.flatnonzero((count > 0) & (count < words))
    for t in short:
        own = word[first[t] : first[t] + count[t]]
        window[first[t]] = (own * _PLACE[: len(own)]).sum() + np.uint64(len(own))
    keep = left >= words
    keep[first[short]] = True
    return _mix(window[keep]), text[keep]


def _pack(keys: np.ndarray) -> bytes:
    """48-bit keys byte by byte of equal weight, which compresses well when they are sorted."""
    return keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].T.tobytes()


def _unpack(raw: bytes) -> np.ndarray:
    out = np.zeros((len(raw) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(raw, np.uint8).reshape(6, -1).T
    return out.view("<u8").ravel()


#: What one batch of documents sends: for each fragment the keys that one of its
#: documents holds (kind 0, ``more``: which) and those that several hold (kind 1,
#: ``more``: how many), and to itself the latter's documents (kind 2).
_PARCEL = "batch long, kind int, keys binary, more binary, found binary, ids array<{id}>, sizes binary, sets binary"


def _send(fragments: int, words: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in slices(batches, 2500):
            yield _parcels(batch, number, fragments, words)
            number += 1

    return send


def _parcels(batch: pa.RecordBatch, number: int, fragments: int, words: int) -> pa.RecordBatch:
    texts = [t.as_py() for t in batch.column(1)]
    hashes, docs, start, size = [], [], 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size > 1 << 19 or i == len(texts) - 1:
            h, d = shingle_hashes(texts[start : i + 1], words)
            hashes.append(h)
            docs.append((d + start).astype(np.uint16))
            start, size = i + 1, 0
    key, doc = np.concatenate(hashes), np.concatenate(docs)
    del hashes, docs, h, d
    order = np.argsort(key, kind="stable")
    key, doc = key[order], doc[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (doc[1:] != doc[:-1])
    key, doc = key[new], doc[new]
    sizes = np.bincount(doc, minlength=len(texts)).astype(np.int32)
    by_doc = np.argsort(doc, kind="stable")
    sets = np.zeros((len(texts), 2), np.uint64)
    if len(key):
        held = np.flatnonzero(sizes)
        at = (np.cumsum(sizes) - sizes)[held]
        for side in (0, 1):
            sets[held, side] = np.add.reduceat(_mix(key[by_doc] + np.uint64(side + 1)), at)
    key >>= np.uint64(16)
    begin = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
    many = np.diff(np.append(begin, len(key)))
    edges = np.array([(f << 48) // fragments for f in range(fragments + 1)], np.uint64)
    rows = []
    for kind, chosen in ((0, many == 1), (1, many > 1)):
        k = key[begin[chosen]]
        more = doc[begin[chosen]] if kind == 0 else many[chosen].astype(np.uint16)
        cuts = np.searchsorted(k, edges)
        rows += [(f, kind, _pack(k[a:b]), more[a:b].tobytes(), None, None, None) for f, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
    several = np.repeat(many > 1, many)
    rows.append((number % fragments, 2, _pack(key[several]), doc[several].tobytes(), batch.column(0), sizes.tobytes(), sets.tobytes()))
    n = len(rows)
    ids = pa.ListArray.from_arrays(pa.array([None] * (n - 1) + [0, len(texts)], pa.int32()), batch.column(0))
    binary = lambda i: pa.array([r[i] for r in rows], pa.binary())
    columns = [
        pa.array([r[0] for r in rows], pa.int32()), pa.array([number] * n, pa.int64()), pa.array([r[1] for r in rows], pa.int32()),
        binary(2), binary(3), pa.nulls(n, pa.binary()), ids, binary(5), binary(6),
    ]
    return pa.RecordBatch.from_arrays(columns, ["fragment", "batch", "kind", "keys", "more", "found", "ids", "sizes", "sets"])


def _shared(parcels: pa.Table) -> pa.Table:
    """Of one fragment's keys those that more than one document holds, with how many (``found``), back to their batches."""
    kinds = parcels["kind"].to_pylist()
    keys = [_unpack(k) for k in parcels["keys"].to_pylist()]
    more = [np.frombuffer(m, np.uint16) for m in parcels["more"].to_pylist()]
    sent = [i for i, kind in enumerate(kinds) if kind < 2]
    found: list[bytes | None] = [None] * len(kinds)
    if sent:
        distinct, where = np.unique(np.concatenate([keys[i] for i in sent]), return_inverse=True)
        times = np.concatenate([more[i] if kinds[i] else np.ones(len(keys[i]), np.uint16) for i in sent])
        total = np.bincount(where, weights=times, minlength=len(distinct)).astype(np.uint32)[where]
        at = 0
        for i in sent:
            own = total[at : at + len(keys[i])]
            at += len(keys[i])
            keys[i], more[i], found[i] = keys[i][own > 1], more[i][own > 1], own[own > 1].tobytes()
    columns = {"keys": [_pack(k) for k in keys], "more": [m.tobytes() for m in more], "found": found}
    out = parcels.drop_columns(["fragment"])
    for name, values in columns.items():
        out = out.set_column(out.schema.get_field_index(name), name, pa.array(values, pa.binary()))
    return out


def _gather(percent: int):
    def gather(parcels: pa.Table) -> pa.Table:
        """Documents of one batch: how many shingles each has, and the shared ones of those that can have a near copy."""
        part = {kind: [r for r in parcels.select(["kind", "keys", "more", "found"]).to_pylist() if r["kind"] == kind] for kind in (0, 1, 2)}
        keys = {kind: np.concatenate([_unpack(r["keys"]) for r in rows] or [np.empty(0, np.uint64)]) for kind, rows in part.items()}
        docs = {kind: np.frombuffer(b"".join(r["more"] for r in rows), np.uint16) for kind, rows in part.items()}
        found = {kind: np.frombuffer(b"".join(r["found"] or b"" for r in rows), np.uint32) for kind, rows in part.items()}
        order = np.argsort(keys[1])
        times = found[1][order][np.searchsorted(keys[1][order], keys[2])] if len(keys[2]) else np.empty(0, np.uint32)
        key, doc, times = np.concatenate([keys[0], keys[2]]), np.concatenate([docs[0], docs[2]]), np.concatenate([found[0], times])
        own = parcels.filter(pc.equal(parcels["kind"], 2))
        sizes = np.frombuffer(own["sizes"][0].as_py(), np.int32).astype(np.int64)
        sets = own["sets"][0].as_py()
        shared = np.bincount(doc, minlength=len(sizes))
        able = (sizes > 0) & (100 * shared >= percent * sizes)
        chosen = able[doc]
        key, doc, times = key[chosen], doc[chosen], times[chosen]
        order = np.lexsort((key, times, doc))
        key = key[order].astype(np.int64)
        ends = np.append(0, np.cumsum(np.where(able, shared, 0)))
        # A pair that overlaps enough has one of its first shingles in common; those that no other document holds come first.
        first = sizes - -(-percent * sizes // 100) + 1 - (sizes - shared)
        lists = lambda length: [key[a : a + n] if ok else None for a, n, ok in zip(ends[:-1], length, able)]
        return pa.table({
            "id": own["ids"].combine_chunks().flatten(),
            "size": sizes,
            "node": pa.array([sets[16 * i : 16 * i + 16] if ok else None for i, ok in enumerate(able)], pa.binary()),
            "keys": pa.array(lists(shared), pa.list_(pa.int64())),
            "first": pa.array(lists(first), pa.list_(pa.int64())),
        })

    return gather


def _overlaps(pairs: DataFrame, nodes: DataFrame, percent: int, fragments: int = 4) -> DataFrame:
    """The ``pairs`` with ``common``, their shingles in common, and ``linked``, whether these are enough.

    The common shingles are counted in ranges of their hashes, which keeps the single comparisons small.
    """
    width = (1 << 48) // fragments

    def part(keys, i: int):
        return F.filter(keys, lambda key: (key >= i * width) & (key < (i + 1) * width))

    a = nodes.select(F.col("node").alias("a"), F.col("size").alias("size_a"), F.col("keys").alias("keys_a"))
    b = nodes.select(F.col("node").alias("b"), F.col("size").alias("size_b"), F.col("keys").alias("keys_b"))
    counts = [F.size(F.array_intersect(part("keys_a", i), part("keys_b", i))) for i in range(fragments)]
    counted = pairs.join(a, "a").join(b, "b").select("a", "b", "size_a", "size_b", sum(counts[1:], counts[0]).alias("common"))
    enough = 100 * F.col("common") >= percent * (F.col("size_a") + F.col("size_b") - F.col("common"))
    return counted.select("a", "b", "common", enough.alias("linked"))


def near_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """``id_col``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Two texts link when their sets of ``words``-word shingles have at least
    ``percent`` of a hundred of their union in common. ``component_id`` is the
    smallest id that links reach, the row's own included. A text with fewer words
    is one shingle as a whole. Null and empty texts, and texts of white space,
    have no shingles and no links. Rows that repeat are linked like any others; a
    repeated id may so stand in several groups. Ids of null never name a group
    that has another id.

    Every link counts: none is dropped, however large a group or common a shingle.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "near-copies")
    rows = docs.select(F.col(id_col).alias("id"), whole_text(text_col).cast("binary").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    parcel = _PARCEL.format(id=kind)
    fragments = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    sent = rows.mapInArrow(_send(fragments, words), f"fragment int, {parcel}")
    shared = sent.groupBy("fragment").applyInArrow(_shared, parcel)
    found = shared.groupBy("batch").applyInArrow(_gather(percent), f"id {kind}, size long, node binary, keys array<long>, first array<long>")
    found.write.parquet(f"{folder}/documents")
    found = spark.read.parquet(f"{folder}/documents")

    able = found.where("node is not null")
    able.groupBy("node").agg(
        F.min("id").alias("id"), F.any_value("size").alias("size"), F.any_value("keys").alias("keys"), F.any_value("first").alias("first")
    ).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")

    firsts = nodes.select("node", "size", F.size("keys").alias("shared"), F.explode("first").alias("key"))
    central = F.max_by("node", F.struct(F.col("shared") / F.col("size"), "node"))
    hubs = firsts.groupBy("key").agg(central.alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    pairs = firsts.join(hubs, "key").where("node <> hub").select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct()
    _overlaps(pairs, nodes, percent).write.parquet(f"{folder}/compared")
    compared = spark.read.parquet(f"{folder}/compared")
    links = compared.where("linked").select("a", "b")
    roots = connected_components(links)

    placed = nodes.select("node", "size", F.size("keys").alias("shared")).join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    near = compared.select(F.col("a").alias("hub"), F.col("b").alias("node"), "common").join(placed, "node")
    near = near.join(placed.select(F.col("node").alias("hub"), F.col("root").alias("hub_root")), "hub")
    x = near.where("root <> hub_root").select("hub", *[F.col(c).alias(f"{c}_x") for c in ("node", "size", "shared", "root", "common")])
    y = near.select("hub", *[F.col(c).alias(f"{c}_y") for c in ("node", "size", "shared", "root", "common", "hub_root")])
    # What two documents have in common is at most this much within their hub, and this much outside it.
    most = F.least("common_x", "common_y") + F.least(F.expr("shared_x - common_x"), F.expr("shared_y - common_y"))
    rest = x.join(y, "hub").where(
        (F.col("root_x") != F.col("root_y"))
        & ((F.col("root_y") == F.col("hub_root_y")) | (F.col("node_x") < F.col("node_y")))
        & (100 * most >= percent * (F.col("size_x") + F.col("size_y") - most))
    ).select(F.col("node_x").alias("a"), F.col("node_y").alias("b")).distinct()
    rest.write.parquet(f"{folder}/rest")
    _overlaps(spark.read.parquet(f"{folder}/rest"), nodes, percent).where("linked").select("a", "b").write.parquet(f"{folder}/more-links")
    more = spark.read.parquet(f"{folder}/more-links")
    if more.take(1):
        roots = connected_components(links.unionByName(more))

    groups = nodes.select("node", "id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = groups.groupBy("root").agg(F.min("id").alias("component_id"))
    groups.join(names, "root").select("node", "component_id").write.parquet(f"{folder}/groups")
    named = spark.read.parquet(f"{folder}/groups")
    alone = found.where("node is null").withColumn("component_id", F.col("id"))
    grouped = found.where("node is not null").join(named, "node")
    return (
        alone.select("id", "size", "component_id").unionByName(grouped.select("id", "size", "component_id"))
        .withColumnsRenamed({"id": id_col, "size": "n_shingles"})
    )


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near copies: the one with the smallest ``id_col``.

    Documents without near copies stay, and so do rows whose id is null. Rows with
    one id and different texts are judged each for themselves.
    """
    row, suspect = unused(docs, "row", "suspect")
    marked = docs.withColumn(row, F.struct(F.col(id_col).isNull().alias("last"), F.col(id_col).alias("id"), F.xxhash64(whole_text(text_col)).alias("text")))
    groups = near_copy_groups(marked, row, text_col, words, percent)
    drop = groups.where((F.col(row) != F.col("component_id")) & F.col(row)["id"].isNotNull()).select(F.col(row).alias("gone")).distinct()
    bits = 1 << 22
    marked = marked.withColumn(suspect, in_bit_set(bit_set(drop, "gone", bits), F.col(row), bits))
    kept = marked.where(suspect).join(drop, F.col(row) == F.col("gone"), "left_anti")
    return marked.where(~F.col(suspect)).unionByName(kept).drop(row, suspect)


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's number of 4-word shingles and its group at a similarity of 0.85."""
    return near_copy_groups(documents(spark, tables_dir), words=4, percent=85)
