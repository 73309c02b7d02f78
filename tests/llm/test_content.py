"""Toxicity, secrets, personal data, fingerprints and the pipeline on made-up texts."""

import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

import corpus_pipeline
from estate.llm.fingerprints import band_lexicon, document_fingerprints, fingerprint_documents, likeness, with_next
from estate.llm.personal_data import find_personal_data
from estate.llm.secrets import RULES, WIDTH, _smallest, character_codes, find_secrets, find_spans, fit_secrets, long_tokens, pattern_spans, redact_secrets, train, window
from estate.llm.toxicity import ToxicityModel, _judge, _sum_counts, document_toxicity, drop_toxic, fit_toxicity, score_toxicity, split_words, toxic_evidence
from tests.llm.cases import TEXTS, documents, nothing, words
from tests.support import tables_dir


def test_toxicity_on_held_out_documents(spark):
    scored = document_toxicity(spark, tables_dir("0.1")).where("held_out")
    labels = spark.read.parquet(tables_dir("0.1") + "/labels.parquet")
    counts = scored.join(labels, "doc_id").groupBy("toxic", "predicted").count().collect()
    table = {(r["toxic"], r["predicted"]): r["count"] for r in counts}
    hits = table.get((1, 1), 0)
    assert hits / (hits + table.get((1, 0), 0)) > 0.9
    assert hits / (hits + table.get((0, 1), 0)) > 0.95


def test_toxicity_learns_beginnings_of_words(spark):
    texts = [words(i, 40) + (" vexbrute" + "abcdefghij"[i % 10] if i % 3 == 0 else "") for i in range(90)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(90)] + [(5, None), (None, 1)], "doc_id long, toxic int")
    model = fit_toxicity(documents(spark, texts), labels)
    new = documents(spark, ["a vexbrutezz here", words(200, 40), None, ""])
    scores = {r["doc_id"]: r["s"] for r in score_toxicity(new, model, name="s").collect()}
    assert scores[0] > 0.5 > max(scores[1], scores[2], scores[3]) >= 0
    assert {r["doc_id"] for r in drop_toxic(documents(spark, texts), labels).collect()} == {i for i in range(90) if i % 3}
    without = fit_toxicity(new, labels.where("toxic = 0"))
    assert score_toxicity(new, without, name="s").where("s > 0").count() == 0


def test_toxicity_models_match_a_direct_computation(spark):
    texts = ["sun moon", "sun star", "moon star sun", "stale vex", "vex sun", "vexing stale", "vex stale moon", "star"]
    marks = [0, 0, 0, 1, 1, 1, 1, 0]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame(list(enumerate(marks)), "doc_id long, toxic int")
    vocabulary = sorted({w for t in texts for w in t.split()})
    share, discount = 0.1, 0.75

    def count(mark, start):
        return sum((w + " ").startswith(start) for t, m in zip(texts, marks) if m == mark for w in set(t.split()))

    def kinds(start):
        return sum((w + " ").startswith(start) for w in vocabulary)

    def probability(mark, start):
        after = sorted({(w + " ")[: len(start)] for w in vocabulary if (w + " ").startswith(start[:-1]) and len(w) + 1 >= len(start)})
        own = {s: max(count(mark, s) - mark - discount, 0) for s in after}
        total, going_on = count(mark, start[:-1]), kinds(start) / kinds(start[:-1])
        return (own[start] + (total - sum(own.values())) * going_on) / total if total else going_on

    def weight(word):
        ratio = 0.0
        for k in range(1, len(word) + 2):
            start = (word + " ")[:k]
            if not kinds(start) or kinds(start[:-1]) < 2 or (count(0, start) < 2 and count(1, start) < 3):
                break
            ratio += np.log(probability(1, start) / probability(0, start))
        return np.log(1 - share + share * np.exp(ratio))

    model = fit_toxicity(docs, labels, share=share, discount=discount)
    new = [*texts, "vexed stars", "zebra", "", None]
    for row in toxic_evidence(documents(spark, new), model, "text", "e").collect():
        words_ = (new[row["doc_id"]] or "").split()
        assert row["e"] == pytest.approx(sum(map(weight, words_)) / max(1, len(words_)))


def test_counts_of_beginnings_are_shuffled_once(spark):
    rows = [(1, 0, 1, 2, 0, 1), (1, 0, 1, 3, 1, 1), (2, 0, 1, 1, 0, 4), (3, 1, 2, 5, 1, 2)]
    counted = spark.createDataFrame(rows + rows[-1:], "key long, shorter long, size int, ordinary long, toxic long, kinds long")
    compared = _sum_counts(counted).withColumn("together", F.sum("kinds").over(Window.partitionBy("shorter")))
    assert compared._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted(map(tuple, compared.collect())) == [(0, 1, 1, 5, 1, 2, 6), (0, 2, 1, 1, 0, 4, 6), (1, 3, 2, 10, 2, 4, 4)]
    assert _sum_counts(counted.where("false")).count() == 0


def test_long_runs_of_letters_are_judged_whole():
    assert split_words("Ab " + "xyz" * 3, 4) == ["ab", "xyzx", "yzxy", "z"]


def test_texts_are_judged_in_little_memory():
    texts = pa.record_batch([pa.array([words(i, 300) for i in range(2500)])], ["text"])
    model = ToxicityModel(np.array([1], np.uint64), np.zeros(1), 16, 1.0)
    tracemalloc.start()
    try:
        assert sum(b.num_rows for b in _judge(model, 0, ["text", "e"])(iter([texts]))) == 2500
        assert tracemalloc.get_traced_memory()[1] < 30_000_000
    finally:
        tracemalloc.stop()


def made_up_secrets():
    rng = np.random.default_rng(2)
    letters = np.array(list("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnpqrstuvwxyz23456789"))
    value = lambda: "".join(rng.choice(letters, 32))
    return [f"{words(i, 20)} api_key = '{value()}' {words(i + 500, 9)}" for i in range(150)], value


def test_network_finds_what_no_pattern_describes(spark):
    keyed, value = made_up_secrets()
    plain = [words(i, 10) + " " + "".join(words(i + 900, 4).split()) + " tail" for i in range(300)]
    network = fit_secrets(documents(spark, keyed + plain))
    hidden = [f"{words(i, 8)} {value()} {words(i + 40, 8)}" for i in range(50)]
    assert np.mean([bool(more) for _, more in find_spans(hidden, network)]) >= 0.8
    fresh = [words(i, 10) + " " + "".join(words(i + 7000, 4).split()) for i in range(100)]
    assert np.mean([bool(more) for _, more in find_spans(fresh, network)]) <= 0.05


def test_rare_secrets_of_a_large_table_are_learned(spark):
    keyed, _ = made_up_secrets()
    plain = spark.range(600_000).selectExpr("if(id % 1000 = 0, concat('plain ', repeat(substring('abcdefghijk', 1 + id % 7, 4), 3 + id % 9)), concat('text ', id)) as text")
    network = fit_secrets(spark.createDataFrame([(t,) for t in keyed[:25]], "text string").unionByName(plain))
    assert network.threshold <= 1


def test_all_examples_train_the_network(spark):
    _, value = made_up_secrets()
    keyed = [f"{words(i, 6)} api_key = '{value()}' {words(i + 500, 6)}" for i in range(2500)]
    plain = [words(i, 5) + " " + "".join(words(i + 900, 4).split()) + " tail" for i in range(2500)]
    network = fit_secrets(documents(spark, keyed + plain), most_examples=40)
    assert network.precision > 0.97
    hidden = [f"{words(i, 8)} {value()} {words(i + 40, 8)}" for i in range(200)]
    fresh = [words(i, 10) + " " + "".join(words(i + 7000, 4).split()) for i in range(200)]
    found = [np.mean([bool(more) for _, more in find_spans(texts, network)]) for texts in (hidden, fresh)]
    assert found[0] > 0.95 and found[1] < 0.03


def test_examples_with_the_smallest_checksums_are_chosen(spark):
    codes = [bytes([i % 251, i // 251]) for i in range(3000)]
    rows = spark.createDataFrame([(bytearray(c),) for c in codes], "codes binary")
    for most in (1, 700, 5000):
        want = sorted(codes, key=lambda c: (zlib.crc32(c), c))[:most]
        assert sorted(bytes(r["codes"]) for r in _smallest(rows, most).collect()) == sorted(want)
    assert _smallest(rows.where("false"), 5).count() == 0


def test_short_and_punctuated_tokens_are_judged():
    # Both credentials are made up.
    network = train(np.ones((10, WIDTH), np.uint8), np.zeros(10))._replace(threshold=0.0)
    text = "the password is Xk29fjQ8aLmZ. or Vt7!mQ2@xR9.bK4 now"
    ((_, found),) = find_spans([text], network)
    assert [text[start:end] for start, end, _ in found] == ["Xk29fjQ8aLmZ", "Vt7!mQ2@xR9.bK4"]


def test_threshold_keeps_the_recall_where_classes_overlap():
    rng = np.random.default_rng(8)
    network = train(rng.integers(1, 90, (1000, WIDTH)).astype(np.uint8), rng.integers(0, 2, 1000))
    assert network.threshold < 0.5 and 0.3 < network.precision < 0.7


def test_secrets_are_redacted(spark):
    docs = documents(spark)
    rows = {r["doc_id"]: r["text"] for r in redact_secrets(docs).collect()}
    assert "0123abcd" not in rows[13] and "[secret]" in rows[13] and "a.b@mail.example.com" in rows[13]
    assert rows[0] is None and rows[3] == TEXTS[3]
    spans = {r["doc_id"]: r["spans"] for r in find_secrets(docs, fit_secrets(docs)).collect()}
    assert [(s["kind"], TEXTS[13][s["start"] : s["end"]]) for s in spans[13]] == [
        ("assign", 'token = "0123abcd0123abcd0123'), ("hex", "0123abcd0123abcd0123")]


def test_patterns_find_the_same_in_tokens_as_in_whole_texts():
    # Random strings around made-up credentials.
    rng = np.random.default_rng(7)
    pieces = [*"abcdef0123456789" * 3, *"ZKIA.=: \"'_é日😀\n\0", "password", "secret ", "token: ", "API_KEY=", "AKIA", "0123456789abcdef", "." * 12]
    for text in ["", ".", *("".join(rng.choice(pieces, n % 150)) for n in range(1500))]:
        want = sorted((m.start(), rank, m.end(), kind) for rank, (kind, (p, group, least)) in enumerate(RULES.items()) for m in p.finditer(text) if len(m[group]) >= least)
        assert pattern_spans(text, long_tokens(text)) == [(start, end, kind) for start, _, end, kind in want]


def test_windows_are_coded_together():
    text = "é\x7f~\n " + "k" * 60 + " 日😀"
    parts = [window(text, 5, 65), window(text, 53, 65), window("", 0, 0)] * 700
    assert character_codes(parts).tolist() == [[96 if c > "~" else max(ord(c), 31) - 31 for c in part] for part in parts]
    assert parts[1] == text[29:65] + " " * 36 + " 日😀" + " " * 5
    assert character_codes([]).shape == (0, WIDTH)


def test_every_row_is_searched_for_secrets(spark):
    # The credential is made up.
    texts = [None, "", "token = 0123abcd0123abcd0123"]
    docs = spark.createDataFrame([(i, t) for i in (1, None) for t in texts + texts[2:]], "doc_id long, text string")
    found = [(r["doc_id"], len(r["spans"])) for r in find_secrets(docs, fit_secrets(docs)).collect()]
    assert sorted(found, key=str) == sorted([(i, n) for i in (1, None) for n in (0, 0, 2, 2)], key=str)


# The plain forms of the patterns, with what a match must fulfil.
def luhn(value):
    digits = [int(c) for c in reversed(re.sub(r"\D", "", value))]
    return 12 <= len(digits) <= 19 and sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0


PLAIN = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", luhn),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(re.sub("[^0-9]", "", v)) <= 15),
]


def test_personal_data_matches_plain_patterns(spark):
    rng = np.random.default_rng(4)
    texts = ["".join(rng.choice(list(a), 50)) for a in ("a1@.-_ ", "0123456789.-  ", "+0123 ().-", "ab@.c", "12345. ", "é1@.+ 5😀") for _ in range(60)]
    texts += ["9" * 20000, "a" * 20000, "1 " * 5000, "4111 1111 1111 1111, +1 (212) 555-0100", None, ""]
    for row in find_personal_data(documents(spark, texts)).collect():
        text = texts[row["doc_id"]] or ""
        want = sorted((m.start(), rank, m.end(), kind) for rank, (kind, p, ok) in enumerate(PLAIN) for m in re.finditer(p, text) if ok(m[0]))
        assert [tuple(s) for s in row["spans"]] == want, text[:60]


def test_contexts_of_known_data_find_unknown_identifiers(spark):
    texts = [f"{words(i, 5)} write to user{i}@mail.example.com {words(i + 50, 5)}" for i in range(20)]
    texts += ["please write to jdoe77 today", "flight jdoe78 today"]
    rows = {r["doc_id"]: r["learned"] for r in find_personal_data(documents(spark, texts)).collect()}
    assert [(s["kind"], texts[20][s["start"] : s["end"]]) for s in rows[20]] == [("email", "jdoe77")]
    assert not rows[21] and not rows[0]


def test_addresses_without_digits_are_seeds_too(spark):
    texts = [f"{words(i, 5)} write to {words(i, 1)}{'abcdefghij'[i % 10]}@mail.example.com {words(i + 50, 5)}" for i in range(20)]
    texts += ["please write to jdoe@intranet today"]
    rows = {r["doc_id"]: r["learned"] for r in find_personal_data(documents(spark, texts)).collect()}
    assert [(s["kind"], texts[20][s["start"] : s["end"]]) for s in rows[20]] == [("email", "jdoe@intranet")]


def test_places_in_a_long_text_full_of_numbers(spark):
    text = "call from 10.0.0.7 é " * 20_000
    (row,) = find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert [(s["start"], s["end"]) for s in row["spans"]] == [(21 * i + 10, 21 * i + 18) for i in range(20_000)]


def test_fingerprints_tell_edits_from_other_documents(spark):
    rows = document_fingerprints(spark, tables_dir("0.01")).agg(
        F.avg("near_edited"), F.avg("near_next"), F.avg((F.col("near_edited") > F.col("near_next")).cast("int")), F.count("*")).first()
    assert rows[0] > 0.5 and rows[1] < 0.05 and rows[2] > 0.95 and rows[3] == 1000


def test_equal_texts_have_equal_fingerprints(spark):
    rows = {r["doc_id"]: r["f"] for r in fingerprint_documents(documents(spark), name="f").collect()}
    assert rows[3] == rows[4] and rows[0] == rows[1] and len(set(rows.values())) > 8
    same = fingerprint_documents(documents(spark), name="f", lexicon=band_lexicon(documents(spark))).select(likeness(F.col("f"), F.col("f")))
    assert {r[0] for r in same.collect()} == {1.0}


def test_copied_and_rare_texts_resemble_their_edits(spark):
    copied, rare = words(700, 80), words(701, 80)
    edit = lambda text: text.replace(text.split()[40], "changed")
    docs = documents(spark, [copied] * 40 + [edit(copied)] + [words(800 + i, 60) for i in range(60)])
    pairs = spark.createDataFrame([(t, edit(t)) for t in (copied, rare)], "a string, b string")
    lexicon = band_lexicon(docs)
    for name in ("a", "b"):
        pairs = fingerprint_documents(pairs, name, f"{name}_print", lexicon)
    assert all(r[0] > 0.7 for r in pairs.select(likeness(F.col("a_print"), F.col("b_print"))).collect())


def test_next_row_wraps_around(spark):
    docs = spark.createDataFrame([(i * 3, f"t{i}") for i in range(50)], "doc_id long, text string").repartition(5)
    rows = {r["doc_id"]: r["next_text"] for r in with_next(docs, "doc_id", ["text"]).collect()}
    assert rows == {i * 3: f"t{(i + 1) % 50}" for i in range(50)}


@pytest.mark.parametrize("operator", [find_personal_data, fingerprint_documents, redact_secrets])
def test_empty_tables(spark, operator):
    assert operator(nothing(spark)).count() == 0


def test_pipeline_stages(spark):
    docs = spark.read.parquet(tables_dir("odd") + "/documents.parquet")
    assert [name for name, _ in corpus_pipeline.STAGES] == ["toxicity", "exact copies", "near copies", "secrets", "packing"]
    packed = corpus_pipeline.run(spark, tables_dir("odd"))
    kept = packed.select("doc_id").distinct()
    assert 0.5 * docs.count() < kept.count() < docs.count()
    assert kept.join(docs, "doc_id", "left_anti").count() == 0
