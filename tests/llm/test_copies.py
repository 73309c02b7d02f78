"""Exact copies, near copies and repeated passages against brute force."""

import collections
import itertools
import re

import numpy as np

from estate.llm import exact_copies
from estate.llm.exact_copies import drop_copies, mark_copies
from estate.llm.near_copies import _PARCEL, _send, drop_near_copies, near_copy_groups
from estate.llm.repeats import SuffixArrays, remove_repeats
from estate.operators.components import connected_components
from tests.llm.cases import BASE, TEXTS, documents, nothing, words
from tests.support import assert_same_rows, duck_rows, tables_dir


def test_copies_match_sql(spark):
    for scale in ("0.01", "odd"):
        assert_same_rows(exact_copies.document_copies(spark, tables_dir(scale)), duck_rows(exact_copies.EXACT_COPIES_SQL, tables_dir(scale)))


def test_one_row_stays_for_each_text(spark):
    docs = documents(spark)
    kept = drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({t or "": i for i, t in enumerate(TEXTS)}.values())
    marks = {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in mark_copies(docs).collect()}
    assert marks[3] == marks[4] == (4, 2) and marks[0] == marks[1] == (1, 2)
    # A filter so small that it lets every row pass changes nothing.
    assert {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in mark_copies(docs, filter_bits=64).collect()} == marks


def shingles(text, n):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + n]) for i in range(max(1, len(found) - n + 1))} if found else set()


def groups(texts, n, percent):
    sets, group = [shingles(t, n) for t in texts], list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            a, b = group[i], group[j]
            group = [min(a, b) if g in (a, b) else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_near_copies_match_brute_force(spark):
    edits = []
    for i in range(40):  # copies of copies with more and more changed words, so that links form chains
        changed = BASE.split()
        for j in range(i % 9 + 1):
            changed[(i * 7 + j * 13) % len(changed)] = f"edit{i % 5}x{j}"
        edits.append(" ".join(changed))
    texts = TEXTS + edits + [words(50 + i, 30) + " " + BASE[:200] for i in range(10)]
    for n, percent in ((4, 85), (5, 80), (2, 60)):
        got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_copy_groups(documents(spark, texts), words=n, percent=percent).collect()}
        assert got == groups(texts, n, percent)


def test_one_near_copy_stays(spark):
    docs = documents(spark, [BASE, BASE + " more", None, None, words(9, 40)])
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 2, 3, 4, 4]


def test_rows_that_share_an_id_are_judged_by_their_text(spark):
    clean = words(9, 40)
    docs = spark.createDataFrame([(1, BASE), (2, BASE + " more"), (2, clean), (None, BASE + " again")], "doc_id long, text string")
    assert {(r["doc_id"], r["text"]) for r in drop_near_copies(docs).collect()} == {(1, BASE), (2, clean), (None, BASE + " again")}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    roots = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert roots == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


def test_repeats_match_brute_force(spark):
    texts = TEXTS[:12] + TEXTS[13:]
    for length in (60, 200):
        starts = collections.Counter(b[i : i + length] for t in texts + texts[-1:] for b in [(t or "").encode()] for i in range(len(b) - length + 1))
        got = {r["doc_id"]: (bytes(r["kept"]), r["n_removed"], r["n_spans"]) for r in remove_repeats(documents(spark, texts), length).collect()}
        for i, text in enumerate(texts):
            raw = (text or "").encode()
            gone = bytearray(len(raw))
            for j in range(len(raw) - length + 1):
                if starts[raw[j : j + length]] > 1:
                    gone[j : j + length] = b"\1" * length
            spans = len(re.findall(b"\1+", bytes(gone)))
            assert got[i] == (bytes(b for b, g in zip(raw, gone) if not g), sum(gone), spans), i


def test_suffix_arrays_find_matches_across_batches():
    rng, index, every = np.random.default_rng(3), SuffixArrays(), []
    for _ in range(40):
        every.append(rng.integers(0, 3000, rng.integers(0, 60)).astype(np.uint64))
        index.add(every[-1])
    keys = np.concatenate(every)
    values, count = np.unique(keys, return_counts=True)
    assert (index.repeated == (count[np.searchsorted(values, keys)] > 1)).all()
    assert len(index.levels) <= 12


def test_empty_tables(spark):
    for operator in (mark_copies, drop_copies, near_copy_groups, drop_near_copies, remove_repeats):
        assert operator(nothing(spark)).count() == 0


def test_texts_are_shingled_in_small_batches(spark):
    texts = spark.range(6000).selectExpr("id", "cast(concat('text number ', id) as binary) AS text").coalesce(1)
    sent = texts.mapInArrow(_send(4, 3), f"fragment int, {_PARCEL.format(id='long')}").where("kind = 2")
    sizes = [r[0] for r in sent.selectExpr("size(ids)").collect()]
    assert sum(sizes) == 6000 and max(sizes) <= 2500
