"""Exact copies by progressive refinement: length, then the hash of a prefix, then the hash of the whole text.

Each round hashes only rows whose group in the round before has more than one
member, so texts that are alone at their length or prefix are never hashed
whole. What a round passes on is a fixed-size bit set: false hits cost a hash,
never a wrong result. Only rows that survive to the last round are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estate.llm.common import bit_set, documents, in_bit_set, unused, whole_text

#: What each document's group of equal texts is and which row of it stays.
EXACT_COPIES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def _suspects(docs: DataFrame, text: Column, head_chars: int, bits: int) -> Column:
    """Condition that holds for every row whose length and prefix occur more than once."""
    length, head = F.octet_length(text), F.xxhash64(F.octet_length(text), F.substring(text, 1, head_chars))
    lengths = docs.groupBy(length.alias("k")).count().where("count > 1")
    same_length = in_bit_set(bit_set(lengths, "k", bits), length, bits)
    heads = docs.where(same_length).groupBy(head.alias("k")).count().where("count > 1")
    return F.coalesce(in_bit_set(bit_set(heads, "k", bits), head, bits), F.lit(False))


def mark_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", head_chars: int = 64, filter_bits: int = 1 << 22
) -> DataFrame:
    """Every row of ``docs`` with ``keep_id``, ``group_size`` and ``kept``.

    Of rows with equal texts the one with the largest ``id_col`` is kept. Null
    counts as empty text; an id of null loses to any other. Rows that repeat both
    id and text are one document: all of them carry the same decision. An
    empty table gives an empty result. The three columns replace columns of
    ``docs`` of the same names.

    ``filter_bits`` sizes the filters between rounds; a larger corpus is served
    better by more bits, but the result is the same with any number.
    """
    docs = docs.drop("keep_id", "group_size", "kept")
    text = whole_text(text_col)
    suspect = _suspects(docs, text, head_chars, filter_bits)
    (full,) = unused(docs, "full_hash")
    hashed = docs.where(suspect).withColumn(full, F.sha2(text, 256))
    groups = hashed.groupBy(full).agg(F.max(id_col).alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    grouped = hashed.join(groups, full).drop(full)
    alone = docs.where(~suspect).withColumns({"keep_id": F.col(id_col), "group_size": F.lit(1).cast("long")})
    return alone.unionByName(grouped).withColumn("kept", F.col("keep_id").eqNullSafe(F.col(id_col)))


def drop_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", head_chars: int = 64, filter_bits: int = 1 << 22
) -> DataFrame:
    """One row for each distinct text of ``docs``: the one with the largest ``id_col``.

    Columns are those of ``docs``. Null counts as empty text; rows that repeat
    both id and text leave one row. Groups are reduced before they are
    shuffled, so a text that fills a third of the table is no burden.
    """
    text = whole_text(text_col)
    suspect = _suspects(docs, text, head_chars, filter_bits)
    best = F.max_by(F.struct(*docs.columns), F.struct(F.col(id_col).isNotNull(), F.col(id_col)))
    survivors = docs.where(suspect).groupBy(F.sha2(text, 256).alias("k")).agg(best.alias("row")).select("row.*")
    return docs.where(~suspect).unionByName(survivors)


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document with the id that stays for its text, the size of its group and its text's digest."""
    docs = documents(spark, tables_dir).select("doc_id", "text", F.sha2(whole_text("text"), 256).alias("text_sha256"))
    return mark_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
