"""Document fingerprints from randomised lexicons (I-Match).

The lexicon holds the terms whose inverse document frequency lies in a band:
neither so common that every text has them, nor so rare that a small edit
changes them. It is dealt at random into subsets, and a text's distinct terms in
each subset are sorted and hashed. An edit changes the hashes of the subsets
that its terms belong to and leaves the others. Long texts have many terms in
every subset, so further families of subsets take only an eighth and a
sixty-fourth of the lexicon. A text without any term of the lexicon is hashed in
the same way from all its terms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estate.llm.common import bit_literal, documents, in_bit_set, whole_text
from estate.llm.exact_copies import drop_copies

SUBSETS = 64
FAMILIES = 3
LEXICON_BITS = 1 << 22
#: What stands for a subset in which a text has no terms: the hash of an empty list.
NOTHING = "002A"


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` evaluated once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def terms(text: Column) -> Column:
    """Hashes of the distinct lower-case words of ``text``."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.array_distinct(F.transform(words, lambda w: F.xxhash64(w)))


def band_lexicon(docs: DataFrame, text_col: str = "text", least: float = 0.001, most: float = 0.1) -> Column:
    """The terms that between ``least`` and ``most`` of all distinct texts hold, at least two of them, as a bit set.

    Copies count once, so the terms of a text that fills much of the table stay in the band.
    No more terms can reach the least share than an average text has terms,
    divided by that share, so the set stays small at any corpus size.
    """
    texts = drop_copies(docs.select(whole_text(text_col).alias("text")), "text", "text")
    counts = texts.select(F.explode(terms(F.col("text"))).alias("term")).groupBy("term").count()
    number = texts.count()
    band = counts.where((F.col("count") >= max(2.0, least * number)) & (F.col("count") <= max(2.0, most * number)))
    return bit_literal(band, "term", LEXICON_BITS, hashed=True)


def fingerprint(text: Column, lexicon: Column) -> Column:
    """Four hexadecimal digits for each subset of each family; a digest of the text if it has no terms at all."""

    eight = F.sequence(F.lit(0), F.lit(7))

    def digits(subset: Column) -> Column:
        return F.lpad(F.hex(F.xxhash64(subset).bitwiseAND(F.lit(0xFFFF))), 4, "0")

    def family(known: Column) -> Column:  # terms are dealt by three bits, then by three more
        def parts(part: Column) -> Column:
            return F.array_join(F.transform(eight, lambda j: digits(F.filter(part, lambda t: F.shiftright(t, 3).bitwiseAND(F.lit(7)) == j))), "")

        return F.array_join(F.transform(eight, lambda i: _bound(F.filter(known, lambda t: t.bitwiseAND(F.lit(7)) == i), parts)), "")

    def thinned(known: Column, times: int) -> Column:
        return F.filter(known, lambda t: F.shiftright(t, 32).bitwiseAND(F.lit(8**times - 1)) == 0)

    def hashed(known: Column) -> Column:
        families = F.concat(*[family(thinned(known, i) if i else known) for i in range(FAMILIES)])
        return F.when(F.size(known) > 0, families).otherwise(F.sha2(text, 256))

    def chosen(every: Column) -> Column:
        known = F.filter(every, lambda t: in_bit_set(lexicon, t, LEXICON_BITS, hashed=True))
        return _bound(_bound(known, lambda k: F.when(F.size(k) > 0, k).otherwise(every)), hashed)

    return _bound(F.array_sort(terms(text)), chosen)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal subsets among those in which either text has terms, in the family where it is highest; 0 to 1."""

    def family(i: int) -> Column:
        places = F.sequence(F.lit(4 * SUBSETS * i + 1), F.lit(4 * SUBSETS * (i + 1)), F.lit(4))
        digits = lambda text, p: F.substring(text, p, F.lit(4))  # of bytes, where any place is found at once

        def share(both: Column) -> Column:
            used = F.filter(places, lambda p: (digits(both["a"], p) != nothing) | (digits(both["b"], p) != nothing))
            return _bound(used, lambda u: F.coalesce(
                F.try_divide(F.size(F.filter(u, lambda p: digits(both["a"], p) == digits(both["b"], p))), F.size(u)), F.lit(0.0)))

        return _bound(F.struct(a.cast("binary").alias("a"), b.cast("binary").alias("b")), share)

    nothing = F.lit(NOTHING).cast("binary")
    comparable = (F.length(a) == F.length(b)) & (F.length(a) == 4 * SUBSETS * FAMILIES)
    return F.when(a == b, 1.0).when(comparable, F.greatest(*map(family, range(FAMILIES)))).otherwise(0.0)


def fingerprint_documents(docs: DataFrame, text_col: str = "text", name: str = "fingerprint", lexicon: Column | None = None) -> DataFrame:
    """``docs`` with the column ``name``: the fingerprint of each row's whole text.

    Equal texts get equal fingerprints; null counts as empty. ``likeness``
    compares two of them. A ``lexicon`` from ``band_lexicon`` may be given, for
    instance to compare with another corpus.
    """
    return docs.withColumn(name, fingerprint(whole_text(text_col), band_lexicon(docs, text_col) if lexicon is None else lexicon))


def with_next(docs: DataFrame, id_col: str, columns: list[str]) -> DataFrame:
    """``docs`` with ``next_<column>`` from the row that follows in the order of the numeric ``id_col``; the first row follows the last.

    Rows are dealt into ranges of ids, so no task sees all of them. Of a range's
    last row the successor is the first row of the next range.
    """
    count = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edges = docs.agg(F.percentile_approx(id_col, [i / count for i in range(1, count)] or [1.0], 10_000)).first()[0] or []
    edges = sorted(set(edges))
    placed = docs.withColumn("range_", F.size(F.filter(F.lit(edges) if edges else F.array().cast("array<bigint>"), lambda e: e < F.col(id_col))))
    order = F.struct(id_col, *columns)
    starts = placed.groupBy("range_").agg(F.min(order).alias("first_")).orderBy("range_")
    after = Window.orderBy("range_")  # one row for each range
    starts = starts.select("range_", F.coalesce(F.lead("first_").over(after), F.min("first_").over(Window.partitionBy())).alias("first_"))
    inside = Window.partitionBy("range_").orderBy(order)
    led = placed.withColumn("next_", F.lead(order).over(inside))
    last = led.where("next_ is null").join(starts, "range_").withColumn("next_", F.col("first_")).drop("first_")
    both = led.where("next_ is not null").unionByName(last)
    return both.select(*docs.columns, *[F.col(f"next_.{c}").alias(f"next_{c}") for c in columns])


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of each document and of its text with the last quarter replaced, and how alike they and the next document's are."""
    docs = documents(spark, tables_dir).select("doc_id", whole_text("text").alias("text"))
    lexicon = band_lexicon(docs)
    near = with_next(fingerprint_documents(docs, lexicon=lexicon), "doc_id", ["text", "fingerprint"])
    length = F.length("text")
    quarter = F.floor(length / 4).cast("int")
    edited = near.withColumn("edited", F.concat(F.substring("text", F.lit(1), length - quarter), F.substring("next_text", F.lit(1), quarter)))
    edited = edited.withColumn("edited_fingerprint", fingerprint(F.col("edited"), lexicon))
    return edited.select(
        "doc_id", length.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )
