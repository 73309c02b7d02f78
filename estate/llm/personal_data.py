"""Personal data in texts: fixed patterns, and identifiers that stand where known ones stand.

What the patterns find is the seed. The words before a seed are a lexical
pattern, and every token with a digit or an @ that follows the same words is an
instance of it. Patterns and instances form a graph that is scored in rounds: a pattern
is as good as its instances are known, an instance as good as its best
pattern. Instances of good patterns are found although no fixed pattern
describes them. Everything is expressed in built-in functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estate.llm.common import documents, whole_text
from estate.session import run_dir

#: Patterns by kind. Possessive repeats and the looks behind keep them linear on
#: long runs of one character class; they find the same as the plain forms.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must hold for a pattern to be tried.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9]", "phone": r"\+[0-9]"}
#: A token with a digit or an @, as everything has that the patterns find.
CANDIDATE = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+"
#: Matches whose places are added up together, and characters whose tokens are compared with the spans near them.
_GROUP, _BLOCK = 256, 2048
#: Characters looked at before a token, and the longest token that can be an identifier.
_BEFORE, _LONGEST = 80, 500
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _places(text: Column, pattern: str, hint: str) -> Column:
    """Start, end (exclusive) and value of all matches, in code points: the texts between matches tell where they are.

    Lengths are added up in groups, and then over the groups, since every step copies the list that it extends.
    """
    spans = "array<struct<start:int,end:int,value:string>>"
    pairs = F.arrays_zip(F.split(text, pattern).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))

    def span(start: Column, end: Column, value: Column) -> Column:
        return F.struct(start.alias("start"), end.alias("end"), value.alias("value"))

    def step(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span(start, end, pair["value"]))).alias("spans"))

    def grouped(found: Column) -> Column:
        nothing = F.struct(F.lit(0).alias("at"), F.array().cast(spans).alias("spans"))
        numbers = F.sequence(F.lit(0), F.floor(F.size(found) / _GROUP).cast("int"))
        return F.transform(numbers, lambda i: F.aggregate(F.slice(found, i * _GROUP + 1, _GROUP), nothing, step))

    def shifted(groups: Column) -> Column:
        starts = F.aggregate(groups, F.array(F.lit(0)), lambda s, g: F.concat(s, F.array(F.element_at(s, -1) + g["at"])))
        moved = lambda g, by: F.transform(g["spans"], lambda s: span(s["start"] + by, s["end"] + by, s["value"]))
        return _with(starts, lambda by: F.flatten(F.transform(groups, lambda g, i: moved(g, F.get(by, i)))))

    found = _with(_with(F.filter(pairs, lambda p: p["value"].isNotNull()), grouped), shifted)
    return F.when(text.rlike(hint), found).otherwise(F.array().cast(spans))


def _luhn(digits: Column) -> Column:
    """Whether the check digit at the end is right: every second digit from the right counts double, less 9 if over 9."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(values, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
        "card": F.length(digits).between(12, 19) & _luhn(digits),
        "phone": F.length(digits).between(9, 15),
    }[kind]


def pattern_spans(text: Column) -> Column:
    """All valid matches of the fixed patterns, by start and then in the order of ``PATTERNS``."""
    kinds = []
    for rank, kind in enumerate(PATTERNS):
        valid = F.filter(_places(text, PATTERNS[kind], HINTS[kind]), lambda s: _valid(kind, s["value"]))
        kinds.append(F.transform(valid, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind"))))
    return F.array_sort(F.concat(*kinds))


def _tokens(text: Column, spans: Column, context_words: int) -> Column:
    """Candidate tokens with their place, the words before them, and the kind of the first span that they overlap.

    A text is looked at in blocks, so that no token is compared with all spans of a long text.
    """

    def before(piece: Column, start: Column) -> Column:
        near = F.substring(piece, F.greatest(start - _BEFORE + 1, F.lit(1)), F.least(start, F.lit(_BEFORE)))
        return F.regexp_extract(F.lower(near), rf"((?:\S+\s+){{{context_words}}})$", 1)

    def block(i: Column) -> Column:
        first = i * _BLOCK
        begin = F.greatest(first - _BEFORE, F.lit(0))
        piece = F.substring(text, begin + 1, F.lit(_BEFORE + _BLOCK + _LONGEST + 1))
        near = F.filter(spans, lambda s: (s["end"] > first) & (s["start"] < first + _BLOCK + _LONGEST))

        def judged(b: Column) -> Column:
            inside = F.filter(_places(b["piece"], CANDIDATE, "[0-9@]"), lambda t: (
                (t["start"] + begin >= first) & (t["start"] + begin < first + _BLOCK) & (t["end"] - t["start"] <= _LONGEST)))
            return F.transform(inside, lambda t: F.struct(
                (t["start"] + begin).alias("start"), (t["end"] + begin).alias("end"), t["value"].alias("value"), before(b["piece"], t["start"]).alias("words"),
                F.get(F.filter(b["near"], lambda s: (s["start"] < t["end"] + begin) & (t["start"] + begin < s["end"])), F.lit(0))["kind"].alias("kind"),
            ))

        return _with(F.struct(piece.alias("piece"), near.alias("near")), judged)

    return F.flatten(F.transform(F.sequence(F.lit(0), F.floor(F.length(text) / _BLOCK).cast("int")), block))


def find_personal_data(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", context_words: int = 2, rounds: int = 3, least_values: int = 5, confidence: float = 0.8
) -> DataFrame:
    """``id_col``, ``spans`` and ``learned`` for the whole text of every row of ``docs``.

    ``spans`` are those of the fixed patterns. ``learned`` are tokens that no
    pattern covers but that follow the same ``context_words`` words as at least
    ``least_values`` different known values, if ``confidence`` of all different
    values after these words are known; their kind is that of the known ones.
    They have a digit or an @ and at most 500 characters.
    Positions count code points; ends are exclusive. Null and empty texts hold
    nothing, repeated rows get equal results.
    """
    spark, text = docs.sparkSession, whole_text(text_col)
    folder = run_dir(spark, "personal-data")
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(F.col(id_col), text).alias("row"))
    rows = rows.select("id", "row", "text", pattern_spans(F.col("text")).alias("spans"))
    rows.select("id", "row", "spans", _tokens(F.col("text"), F.col("spans"), context_words).alias("tokens")).write.parquet(f"{folder}/spans")
    found = spark.read.parquet(f"{folder}/spans")

    seen = found.select("row", F.explode("tokens").alias("token")).select("row", "token.*").where("words <> ''")
    # A value is known as a kind for good where a fixed pattern found it, and otherwise as far as its patterns are trusted.
    edges = seen.groupBy("words", "value").agg(F.max("kind").alias("kind")).persist()
    try:
        known = edges.where("kind is not null").groupBy("value", "kind").agg(F.lit(1.0).alias("trust"))
        patterns = None
        for _ in range(rounds):
            sizes = edges.groupBy("words").agg(F.count(F.lit(1)).alias("values"))
            votes = edges.select("words", "value").join(known, "value").groupBy("words", "kind").agg(F.sum("trust").alias("trust"))
            patterns = votes.join(sizes, "words").where(F.col("trust") >= least_values).select("words", "kind", (F.col("trust") / F.col("values")).alias("trust"))
            learned = edges.where("kind is null").select("words", "value").join(patterns.where(F.col("trust") >= confidence), "words")
            known = known.unionByName(learned.select("value", "kind", "trust")).groupBy("value", "kind").agg(F.max("trust").alias("trust"))
        best = patterns.where(F.col("trust") >= confidence).groupBy("words").agg(F.max_by("kind", F.struct("trust", "kind")).alias("kind"))
        more = seen.where("kind is null").drop("kind").join(best, "words")
        more.groupBy("row").agg(F.array_sort(F.collect_set(F.struct("start", F.lit(len(PATTERNS)).alias("rank"), "end", "kind"))).alias("learned")).write.parquet(f"{folder}/learned")
    finally:
        edges.unpersist()
    none = F.array().cast(found.schema["spans"].dataType)
    joined = found.join(spark.read.parquet(f"{folder}/learned"), "row", "left")
    return joined.select(F.col("id").alias(id_col), "spans", F.coalesce("learned", none).alias("learned"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each document's personal data by kind, a digest of their places, and all places including learned ones."""
    found = find_personal_data(documents(spark, tables_dir))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    every = joined(F.array_sort(F.concat("spans", "learned")))
    return found.select("doc_id", *map(count, PATTERNS), F.sha2(joined(F.col("spans")), 256).alias("base_sha256"), every.alias("spans"))
