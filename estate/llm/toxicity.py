"""Toxicity by two language models: one of toxic documents, one of ordinary ones.

Both models spell a word letter by letter: each letter has a probability given
the word's beginning, with Kneser-Ney smoothing. A fixed discount is taken from
each class's own counts and handed out by backoff counts that the classes share,
namely with how many different words a beginning goes on that way. Inflected and
compound forms that no label covers are so judged as far as their beginning is
known, and beginnings too rare to tell the classes apart weigh the same in both
models.

Even a toxic text consists mostly of ordinary words. It is therefore taken as a
mixture, in which a small share of the words comes from the toxic model. A
document's evidence is the log-likelihood of this mixture less that of the
ordinary model, by word.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from estate.llm.common import documents, slices, unused, whole_text
from estate.sources.tables import read_table

WORD = re.compile(r"\w+")
_BASE = np.uint64(0xD6E8FEB86659FD93)


class ToxicityModel(NamedTuple):
    """What a word adds to a document's evidence, by the hash of its longest known beginning, and the evidence at which a document counts as toxic."""

    beginnings: np.ndarray
    weights: np.ndarray
    letters: int
    threshold: float


def split_words(text: str, letters: int) -> list[str]:
    """The words of ``text`` in lower case; longer ones in pieces of ``letters`` letters."""
    words = WORD.findall(text.lower())
    if max(map(len, words), default=0) <= letters:
        return words
    return [w[i : i + letters] for w in words for i in range(0, len(w), letters)]


def beginning_hashes(words: list[str], letters: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length from 1 on the words that have it, and hashes of their beginnings; a word's end counts as a letter."""
    codes = np.array([w + " " for w in words], f"U{letters + 1}").view(np.uint32).reshape(len(words), letters + 1)
    alive, hashes = np.arange(len(words)), np.zeros(len(words), np.uint64)
    for k in range(letters + 1):
        going = codes[alive, k] > 0
        alive = alive[going]
        hashes[alive] = (hashes[alive] + codes[alive, k]) * _BASE
        hashes[alive] ^= hashes[alive] >> np.uint64(32)
        yield alive, hashes[alive]


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a row is kept for tests: a fifth of all ids, by the checksum of the id as text."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def _labelled(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, most: int) -> DataFrame:
    """Text and label (0 or 1) of the rows with a label.

    Of more than ``most`` labels about that many are taken, by the hash of the
    id. This bounds what is sent to all tasks, and no text is shuffled.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    share = int(min(1.0, most / max(1, known.count())) * 1_000_000)
    known = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share).groupBy("id").agg(F.max("label").alias("label"))
    texts = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
    return texts.join(F.broadcast(known), "id").select("text", "label")


def _count_words(letters: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Documents of either class that hold each word, summed over a part of a batch."""
        for batch in slices(batches, 2500):
            counts = Counter(), Counter()
            for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
                counts[label].update(set(split_words(text.as_py(), letters)))
            words = list(counts[0].keys() | counts[1].keys())
            columns = [pa.array(words, pa.string()), *(pa.array([c[w] for w in words], pa.int64()) for c in counts)]
            yield pa.RecordBatch.from_arrays(columns, ["word", "ordinary", "toxic"])

    return count


def _count_beginnings(letters: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each beginning of the words with the one that is a letter shorter, the counts of both classes and the number of words."""
        for batch in slices(batches, 50_000):
            counts = [batch.column(i).to_numpy() for i in (1, 2)]
            shorter = np.zeros(batch.num_rows, np.uint64)
            for size, (alive, hashes) in enumerate(beginning_hashes(batch.column(0).to_pylist(), letters), 1):
                distinct, first, where = np.unique(hashes, return_index=True, return_inverse=True)
                sums = [np.bincount(where, c[alive], len(distinct)).astype(np.int64) for c in counts]
                columns = [distinct.view(np.int64), shorter[alive][first].view(np.int64), np.full(len(distinct), size, np.int32), *sums]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(np.bincount(where, minlength=len(distinct)))], _COUNTED)
                shorter[alive] = hashes

    return count


_COUNTED = ["key", "shorter", "size", "ordinary", "toxic", "kinds"]


def _sum_counts(counted: DataFrame) -> DataFrame:
    """One row for each beginning; those that go on from the same shorter one share a partition, so comparing them needs no second shuffle."""
    return counted.repartition("shorter").groupBy("shorter", "key", "size").agg(*[F.sum(c).alias(c) for c in ("ordinary", "toxic", "kinds")])


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    letters: int = 16, discount: float = 0.75, share: float = 0.01, most_labels: int = 500_000,
) -> ToxicityModel:
    """Train on the rows of ``docs`` that ``labels`` marks 0 or 1; an id marked both ways counts as toxic.

    All labels are used up to ``most_labels``, beyond that a sample of about that size.
    ``share`` is the part of a toxic text's words that the toxic model explains.

    Toxic counts are taken one lower than they are, so that a training document
    isn't judged by a word that it alone contributed; this allows the threshold
    to be set on the training documents. Without toxic or without ordinary
    examples the model finds nothing toxic.
    """
    known = _labelled(docs, labels, id_col, text_col, label_col, most_labels)
    words = known.mapInArrow(_count_words(letters), "word string, ordinary long, toxic long")
    words = words.groupBy("word").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))
    counted = words.mapInArrow(_count_beginnings(letters), "key long, shorter long, size int, ordinary long, toxic long, kinds long")
    letter = _sum_counts(counted)
    own = {"ordinary": F.greatest(F.col("ordinary") - discount, F.lit(0.0)), "toxic": F.greatest(F.col("toxic") - 1 - discount, F.lit(0.0))}
    letter = letter.select("*", *[value.alias(f"own_{c}") for c, value in own.items()])
    after = Window.partitionBy("shorter")
    going_on = F.col("kinds") / F.sum("kinds").over(after)

    def probability(column: str) -> Column:
        total = F.sum(column).over(after)
        smoothed = (F.col(f"own_{column}") + (total - F.sum(f"own_{column}").over(after)) * going_on) / total
        return F.when(total > 0, smoothed).otherwise(going_on)

    # A beginning with a single word tells nothing more with its further letters, nor does one that hardly any document has.
    telling = (F.col("choices") > 1) & ((F.col("ordinary") > 1) | (F.col("toxic") > 2))
    ratio = F.log(probability("toxic") / probability("ordinary"))
    steps = letter.select("*", F.sum("kinds").over(after).alias("choices"), ratio.alias("step")).where(telling)
    model = _add_up(steps.select("key", "shorter", "size", "step").toArrow(), letters, share)
    evidence = toxic_evidence(known, model, "text", "evidence").groupBy(F.round("evidence", 5).alias("evidence"))
    table = evidence.agg(F.sum(1 - F.col("label")).alias("ordinary"), F.sum("label").alias("toxic")).orderBy("evidence").collect()
    if not sum(r["ordinary"] for r in table) or not sum(r["toxic"] for r in table):
        return model
    return model._replace(threshold=max(_least_errors(table), 1e-5))


def _add_up(steps: pa.Table, letters: int, share: float) -> ToxicityModel:
    """The model whose log-likelihood ratio for each beginning is the sum of its letters' ratios."""
    key, shorter = (steps[c].to_numpy().view(np.uint64) for c in ("key", "shorter"))
    size, ratio = steps["size"].to_numpy(), steps["step"].to_numpy().copy()
    order = np.argsort(key)
    for n in range(2, letters + 2):
        at = np.flatnonzero(size == n)
        ratio[at] += ratio[order[np.searchsorted(key, shorter[at], sorter=order)]]
    return ToxicityModel(key[order], np.log1p(share * np.expm1(ratio[order])), letters, float("inf"))


def _least_errors(table: list) -> float:
    """Midpoint between the two steps of evidence that divide the classes with the fewest errors."""
    evidence = np.array([r["evidence"] for r in table] + [table[-1]["evidence"] + 1.0])
    ordinary, toxic = (np.array([r[c] for r in table] + [0]) for c in ("ordinary", "toxic"))
    errors = ordinary[::-1].cumsum()[::-1] + toxic.cumsum() - toxic  # if all from this step on are called toxic
    best = max(1, int(errors[1:].argmin()) + 1)
    return float(evidence[best - 1] + evidence[best]) / 2


def _word_weights(words: list[str], model: ToxicityModel) -> np.ndarray:
    """What each word adds to the evidence; 0 where not even its first letter is known."""
    out, known = np.zeros(len(words)), np.ones(len(words), bool)
    for alive, hashes in beginning_hashes(words, model.letters):
        alive, hashes = alive[known[alive]], hashes[known[alive]]
        at = np.minimum(np.searchsorted(model.beginnings, hashes), len(model.beginnings) - 1)
        found = model.beginnings[at] == hashes
        out[alive[found]] = model.weights[at[found]]
        known[alive[~found]] = False
    return out


def _judge(model: ToxicityModel, at: int, names: list[str]):
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The batches with the evidence of the texts in column ``at``; few at a time, since a text's words take many times its own memory."""
        for batch in slices(batches, 250):
            texts = [split_words(text.as_py() or "", model.letters) for text in batch.column(at)]
            distinct = list(set().union(*texts))
            weights = dict(zip(distinct, _word_weights(distinct, model).tolist())) if len(model.weights) else dict.fromkeys(distinct, 0.0)
            evidence = [sum(map(weights.__getitem__, words)) / max(1, len(words)) for words in texts]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(evidence, pa.float64())], names)

    return judge


def toxic_evidence(docs: DataFrame, model: ToxicityModel, text_col: str, name: str) -> DataFrame:
    """``docs`` with the column ``name``: mean log-likelihood ratio over the words of the whole text; 0 without words."""
    judge = _judge(model, docs.columns.index(text_col), [*docs.columns, name])
    return docs.mapInArrow(judge, StructType([*docs.schema.fields, StructField(name, DoubleType())]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with the column ``name`` from 0 to 1; 0.5 is where the model calls a text toxic.

    Null counts as empty text, which holds no evidence. Repeated rows are scored each.
    """
    (evidence,) = unused(docs, "evidence")
    scored = toxic_evidence(docs, model, text_col, evidence)
    if model.threshold == float("inf"):
        return scored.withColumn(name, F.lit(0.0)).drop(evidence)
    return scored.withColumn(name, 1 / (1 + F.exp(4 - 4 * F.col(evidence) / model.threshold))).drop(evidence)


def drop_toxic(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that a model trained on ``labels`` calls toxic."""
    (score,) = unused(docs, "score")
    scored = score_toxicity(docs, fit_toxicity(docs, labels, id_col, text_col), text_col, score)
    return scored.where(F.col(score) < 0.5).drop(score)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document, from a model that hasn't seen the held-out fifth's labels."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(~held_out())
    scored = score_toxicity(docs, fit_toxicity(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
