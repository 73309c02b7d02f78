"""Secrets in texts: fixed patterns, and a character network for what they don't describe.

A small convolutional network reads every long token with its surroundings. It
is trained on what the patterns find: their keyed values are examples of
secrets, other tokens examples of none. Three quarters of the examples get the
text around another example's token, so that the token itself must tell. The
threshold is set on examples kept apart: the highest one that still finds the
asked share.

Every example of the table counts. Where one process can't take them all, it
only makes a first network. All tasks then train that on their own examples, and
the mean of their networks goes into the next round.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from estate.llm.common import documents, slices, whole_text

#: Patterns by kind, with the group whose length counts and the least length.
RULES = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
#: What may be a credential: as short as keyed values may be, with the punctuation of passwords, but without a full stop at the end.
TOKEN = re.compile(r"[A-Za-z0-9!@#$%^&*+/_=.?~-]{11,}[A-Za-z0-9!@#$%^&*+/_=?~-]")
BEFORE, INSIDE, AFTER = 24, 48, 8
WIDTH = BEFORE + INSIDE + AFTER

Span = tuple[int, int, str]


def long_tokens(text: str) -> list[tuple[int, int]]:
    """Start and end of everything in ``text`` that may be a credential."""
    return [m.span() for m in TOKEN.finditer(text)]


def pattern_spans(text: str, tokens: list[tuple[int, int]]) -> list[Span]:
    """Start, end and kind of all matches of the patterns, in the order of start and then of ``RULES``.

    ``tokens`` are the text's long tokens. Hexadecimal values are always part of one.
    """
    found = []
    for rank, (kind, (pattern, group, least)) in enumerate(RULES.items()):
        if kind == "assign" and ":" not in text and "=" not in text:
            continue
        parts = tokens if kind == "hex" else [(0, len(text))]
        found += [(m.start(), rank, m.end(), kind) for part in parts for m in pattern.finditer(text, *part) if len(m[group]) >= least]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def window(text: str, start: int, end: int) -> str:
    """The first ``INSIDE`` characters of the token in ``text[start:end]`` with their surroundings, filled up with spaces."""
    end = min(end, start + INSIDE)
    return text[max(0, start - BEFORE) : start].rjust(BEFORE) + text[start:end].ljust(INSIDE) + text[end : end + AFTER].ljust(AFTER)


def character_codes(windows: list[str]) -> np.ndarray:
    """A row of character codes for each window; all that isn't ASCII has the same code."""
    codes = np.empty((len(windows), WIDTH), np.uint8)
    for i in range(0, len(windows), 1000):
        characters = np.frombuffer("".join(windows[i : i + 1000]).encode("utf-32-le"), "<u4")
        codes[i : i + 1000] = (np.clip(characters, 31, 127) - 31).reshape(-1, WIDTH)
    return codes


class Network(NamedTuple):
    """One convolution over embedded characters, its maxima before and in the token, and a logistic output.

    ``precision`` is the share of secrets among the examples kept apart that reach ``threshold``.
    """

    letters: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    threshold: float
    precision: float = float("nan")

    def layers(self, codes: np.ndarray) -> tuple[np.ndarray, ...]:
        embedded = self.letters.take(codes, 0)
        patches = np.empty((*embedded[:, 4:].shape, 5), embedded.dtype)
        for k in range(5):
            patches[..., k] = embedded[:, k : k + patches.shape[1]]
        patches = patches.reshape(*patches.shape[:2], -1)
        active = patches @ self.filters
        active += self.bias
        at = np.stack([active[:, :BEFORE].argmax(1), active[:, BEFORE:].argmax(1) + BEFORE])
        best = np.maximum(np.take_along_axis(active, at.transpose(1, 0, 2), 1), 0).reshape(len(codes), -1)
        return patches, at, best, best @ self.output[:-1] + self.output[-1]

    def score(self, codes: np.ndarray) -> np.ndarray:
        """Probability of a secret for each window."""
        parts = [self.layers(codes[i : i + 256])[-1] for i in range(0, len(codes), 256)]
        return 1 / (1 + np.exp(-np.clip(np.concatenate(parts), -30, 30))) if parts else np.empty(0)


def _mixed(codes: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """The windows, three quarters of them with the surroundings of another one's token."""
    moved, other = rng.random(len(codes)) < 0.75, codes[rng.permutation(len(codes))]
    codes = codes.copy()
    codes[moved, :BEFORE], codes[moved, BEFORE + INSIDE :] = other[moved, :BEFORE], other[moved, BEFORE + INSIDE :]
    return codes


def _descend(net: Network, codes: np.ndarray, labels: np.ndarray, weight: np.ndarray, epochs: int, rng: np.random.Generator, rate: float = 0.01) -> None:
    """Fit the network's parameters in place by Adam."""
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in net[:4]]
    filters = len(net.bias)
    step = 0
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(codes)), max(1, len(codes) // 128)):
            patches, at, best, out = net.layers(codes[batch])
            error = (1 / (1 + np.exp(-np.clip(out, -30, 30))) - labels[batch]) * weight[batch] / len(batch)
            back = (error[:, None] * net.output[:-1] * (best > 0)).reshape(len(batch), 2, filters)
            rows, places = np.arange(len(batch))[:, None, None], at.transpose(1, 0, 2)
            chosen = patches[rows, places]  # the patch behind each maximum
            to_letters = np.zeros_like(net.letters)
            spread = (back[..., None] * net.filters.T).reshape(*back.shape, 8, 5)
            for k in range(5):
                # NumPy adds at places of a flat array much faster than at rows of a table.
                cells = 8 * codes[batch[:, None, None], places + k].astype(int)[..., None] + np.arange(8)
                np.add.at(to_letters.reshape(-1), cells.reshape(-1), spread[..., k].reshape(-1))
            slopes = [to_letters, np.einsum("nzfp,nzf->pf", chosen, back), back.sum((0, 1)), np.append(best.T @ error, error.sum())]
            step += 1
            for p, g, (m, v) in zip(net[:4], slopes, moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)


def _balance(labels: np.ndarray) -> np.ndarray:
    """Weights that make both classes count the same."""
    return np.where(labels == 1, len(labels) / max(1, labels.sum()), len(labels) / max(1, (1 - labels).sum())) / 2


def train(codes: np.ndarray, labels: np.ndarray, recall: float = 0.98, filters: int = 16, epochs: int = 12, seed: int = 5) -> Network:
    """Fit the network on four fifths of the examples and set its threshold on the others.

    With no examples of one of the classes, the network finds nothing.
    """
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(codes))
    codes, labels = _mixed(codes[order], rng), labels[order].astype(float)
    tested = np.arange(len(codes)) % 5 == 0
    net = Network(rng.normal(0, 0.5, (97, 8)), rng.normal(0, 0.2, (40, filters)), np.zeros(filters), np.append(rng.normal(0, 0.2, 2 * filters), 0.0), 2.0)
    if not all((labels[part] == c).any() for part in (tested, ~tested) for c in (0, 1)):
        return net
    _descend(net, codes[~tested], labels[~tested], _balance(labels)[~tested], epochs, rng)
    scores, secret = net.score(codes[tested]), labels[tested] == 1
    found = np.sort(scores[secret])
    threshold = float(found[int((1 - recall) * len(found))])
    return net._replace(threshold=threshold, precision=float(secret[scores >= threshold].mean()))


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows of long tokens: 1 for the values of keyed findings, 0 for tokens outside all findings."""
    for batch in slices(batches, 250):
        found: dict[tuple[str, int], None] = {}
        for text in batch.column(0).to_pylist():
            tokens = long_tokens(text)
            spans = pattern_spans(text, tokens)
            values = [RULES[kind][0].match(text, start).span(RULES[kind][1]) for start, _, kind in spans if kind != "hex"]
            for first, last in tokens:
                value = [start for start, end in values if start < last and first < end]
                if value or not any(start < last and first < end for start, end, _ in spans):
                    found[window(text, max([first, *value[:1]]), last), int(bool(value))] = None
        codes = character_codes([part for part, _ in found])
        columns = [pa.array(map(bytes, codes), pa.binary()), pa.array([label for _, label in found], pa.int32())]
        yield pa.RecordBatch.from_arrays(columns, ["codes", "label"])


def _smallest(examples: DataFrame, most: int) -> DataFrame:
    """The ``most`` rows with the smallest checksums.

    Counts by range of the checksum, 65,536 at most, tell up to where they reach,
    so that only these rows and the rest of the last range are sorted in one task.
    """
    part = F.shiftright(F.crc32("codes"), 16)
    total = last = 0
    for row in examples.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).orderBy("part").collect():
        total, last = total + row["n"], row["part"]
        if total >= most:
            break
    return examples.where(part <= last).orderBy(F.crc32("codes"), "codes").limit(most)


def _first_network(examples: DataFrame, most: int, recall: float) -> Network:
    """A network trained in this process on at most ``most`` examples of each class."""
    first = [_smallest(examples.where(F.col("label") == label), most) for label in (0, 1)]
    rows = [r for chosen in first for r in chosen.orderBy(F.xxhash64("codes"), "codes").collect()]
    codes = np.frombuffer(b"".join(bytes(r["codes"]) for r in rows), np.uint8).reshape(-1, WIDTH)
    return train(codes, np.array([r["label"] for r in rows], int), recall)


def _windows_of(part: pa.Table, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Mixed windows and labels of one part, whatever order its rows arrive in."""
    rows = sorted(zip(part["codes"].to_pylist(), part["label"].to_pylist()))
    codes = np.frombuffer(b"".join(code for code, _ in rows), np.uint8).reshape(-1, WIDTH)
    return _mixed(codes, rng), np.array([label for _, label in rows], float)


def _learn(network: Network, number: int):
    def learn(part: pa.Table) -> pa.Table:
        """The network's parameters after a pass over a part of the examples, or up to six over a small one."""
        rng = np.random.default_rng(number)
        codes, labels = _windows_of(part, rng)
        passes = max(1, min(6, 40_000 // len(codes)))
        own = network._replace(**{name: getattr(network, name).astype(np.float32) for name in Network._fields[:4]})
        _descend(own, codes, labels.astype(np.float32), _balance(labels).astype(np.float32), passes, rng, 0.01 / (1 + number))
        values = np.concatenate([p.ravel() for p in own[:4]]).astype(float)
        return pa.table({"place": np.arange(len(values), dtype=np.int32), "value": values})

    return learn


def _judge(network: Network):
    def judge(part: pa.Table) -> pa.Table:
        """How many examples of each class reach each hundredth of the log odds."""
        codes, labels = _windows_of(part, np.random.default_rng(0))
        score = network.score(codes)
        steps, where = np.unique(np.floor(100 * (np.log(score) - np.log1p(-score))).astype(np.int64), return_inverse=True)
        secret = np.bincount(where, labels, len(steps)).astype(np.int64)
        return pa.table({"step": steps, "secret": secret, "other": np.bincount(where, minlength=len(steps)) - secret})

    return judge


def _train_on_all(examples: DataFrame, counts: dict[int, int], network: Network, recall: float, size: int = 50_000, rounds: int = 2) -> Network:
    """Train ``network`` on all ``examples`` in parts of about ``size``, and set its threshold on all that are ``apart``."""
    parts = -(-sum(counts.values()) // size)
    # Examples of a rare class go to several parts, so that none has to do with a handful.
    copies = [min(parts, -(-200 * parts // counts[label])) for label in (0, 1)]
    copy = F.explode(F.sequence(F.lit(0), F.when(F.col("label") == 1, copies[1] - 1).otherwise(copies[0] - 1)))
    dealt = examples.select("*", copy.alias("copy")).withColumn("part", F.pmod(F.xxhash64("codes") + F.col("copy"), F.lit(parts)))
    for number in range(rounds):
        learned = dealt.where("not apart").select("part", "codes", "label").groupBy("part").applyInArrow(_learn(network, number), "place int, value double")
        # Decimals add up to the same sum in any order.
        mean = learned.groupBy("place").agg(F.avg(F.col("value").cast("decimal(28,14)")).cast("double").alias("value")).orderBy("place").collect()
        ends = np.cumsum([p.size for p in network[:4]])[:-1]
        values = np.split(np.array([r["value"] for r in mean]), ends)
        network = Network(*[v.reshape(p.shape) for v, p in zip(values, network)], network.threshold)
    judged = dealt.where("apart and copy = 0").select("part", "codes", "label").groupBy("part").applyInArrow(_judge(network), "step long, secret long, other long")
    table = judged.groupBy("step").agg(F.sum("secret").alias("secret"), F.sum("other").alias("other")).orderBy(F.desc("step")).collect()
    secret, other = (np.cumsum([r[c] for r in table]) for c in ("secret", "other"))
    last = int(np.searchsorted(secret, secret[-1] - int((1 - recall) * secret[-1])))
    return network._replace(threshold=float(1 / (1 + np.exp(-table[last]["step"] / 100))), precision=float(secret[last] / (secret[last] + other[last])))


def fit_secrets(docs: DataFrame, text_col: str = "text", most_examples: int = 20_000, recall: float = 0.98) -> Network:
    """Train the network on all different examples from all rows.

    Up to ``most_examples`` of each class are trained on in this process. If there
    are more, that only gives the network with which the tasks start on all of them.
    """
    texts = docs.select(whole_text(text_col).alias("text"))
    examples = texts.mapInArrow(_examples, "codes binary, label int").distinct().persist()
    try:
        counts = {r["label"]: r["count"] for r in examples.groupBy("label").count().collect()}
        if max(counts.values(), default=0) <= most_examples:
            return _first_network(examples, most_examples, recall)
        marked = examples.withColumn("apart", F.crc32("codes") % 5 == 0)
        network = _first_network(marked.where("not apart"), most_examples, recall)
        if not marked.where("apart and label = 1").take(1) or network.threshold > 1:
            return network
        return _train_on_all(marked, counts, network, recall)
    finally:
        examples.unpersist()


def find_spans(texts: list[str], network: Network) -> list[tuple[list[Span], list[Span]]]:
    """For each text the spans of the patterns, and those that only the network finds."""
    known, tokens, windows = [], [], []
    for i, text in enumerate(texts):
        found = long_tokens(text)
        known.append(pattern_spans(text, found))
        for first, last in found:
            if not any(start < last and first < end for start, end, _ in known[i]):
                for at in range(first, last, INSIDE):
                    tokens.append((i, first, last))
                    windows.append(window(text, at, last))
    more: list[list[Span]] = [[] for _ in texts]
    for i, start, end in dict.fromkeys(t for t, s in zip(tokens, network.score(character_codes(windows))) if s >= network.threshold):
        more[i].append((start, end, "learned"))
    return list(zip(known, more))


SPANS = "array<struct<start:int,end:int,kind:string>>"


def find_secrets(docs: DataFrame, network: Network, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``spans`` (of the patterns) and ``learned`` (of the network) for the whole text of every row.

    Positions count code points; ends are exclusive. Null and empty texts hold nothing.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
        for batch in slices(batches, 1000):
            found = find_spans(batch.column(1).to_pylist(), network)
            spans = (pa.array([[dict(zip(("start", "end", "kind"), s)) for s in f[i]] for f in found], kind) for i in (0, 1))
            yield pa.RecordBatch.from_arrays([batch.column(0), *spans], ["id", "spans", "learned"])

    rows = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(find, f"id {kind}, spans {SPANS}, learned {SPANS}").withColumnRenamed("id", id_col)


def redact_secrets(docs: DataFrame, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text_col`` replaced by ``mark``; null texts stay null."""
    network, columns = fit_secrets(docs, text_col), docs.columns
    at = columns.index(text_col)

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1000):
            texts = batch.column(at).to_pylist()
            for i, spans in enumerate(find_spans([t or "" for t in texts], network)):
                out, done = [], 0
                for start, end, _ in sorted(spans[0] + spans[1]):
                    if start >= done:
                        out += texts[i][done:start], mark
                    done = max(done, end)
                if out:
                    texts[i] = "".join(out) + texts[i][done:]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(redact, StructType(docs.schema.fields))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each document's secrets by pattern, a digest of their places, and all places including learned ones."""
    docs = documents(spark, tables_dir)
    found = find_secrets(docs, fit_secrets(docs))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    # Learned spans never overlap the others, so no two of them start together.
    by_start = F.array_sort(F.concat("spans", "learned"), lambda a, b: a["start"] - b["start"])
    return found.select("doc_id", *map(count, RULES), F.sha2(joined(F.col("spans")), 256).alias("base_sha256"), joined(by_start).alias("spans"))
