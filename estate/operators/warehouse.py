"""Warehouse jobs over order and document tables: filters, views, grouping, windows,
histograms, top-k and word counts.

The orders table carries ``o_orderkey``, ``o_custkey``, ``o_orderstatus``,
``o_totalprice``, ``o_orderdate`` and ``o_orderpriority``; customers carry
``c_custkey`` and ``c_name``. Per-customer figures are computed by aggregating
first and joining the per-key result back, so a customer that owns a large
share of the orders is folded by partial aggregation instead of being sorted
whole inside one window task; running totals and ranks split large groups by
day or by value buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estate.operators.ranking import rank_by_value
from estate.plans.strategy import join_null_safe, spread_over_cores

# ------------------------------------------------------------------ filters


def filter_rows(orders: DataFrame, status: str = "O", low: float = 100000, high: float = 300000, priority_like: str = "1%") -> DataFrame:
    """Orders with an equality, a closed range and a LIKE predicate; all reach the Parquet scan."""
    return orders.where(
        (F.col("o_orderstatus") == status)
        & (F.col("o_totalprice") >= low)
        & (F.col("o_totalprice") <= high)
        & F.col("o_orderpriority").like(priority_like)
    ).select("o_orderkey", "o_custkey", "o_totalprice", "o_orderpriority")


FILTER_ROWS_SQL = """
SELECT o_orderkey, o_custkey, o_totalprice, o_orderpriority FROM orders
WHERE o_orderstatus = 'O' AND o_totalprice BETWEEN 100000 AND 300000 AND o_orderpriority LIKE '1%'
"""


def grep_lines(documents: DataFrame, pattern: str = "error") -> DataFrame:
    """Lines of each document text that contain ``pattern`` literally (case-sensitive).

    Texts are split at '\\n' (a '\\r' before it stays in the line); lines are
    numbered from 1. Documents without the pattern are dropped before the split.
    """
    hit = documents.where(F.col("text").contains(pattern))
    lines = hit.select("doc_id", F.posexplode(F.split(F.col("text"), "\n", -1)).alias("pos", "line"))
    return lines.where(F.col("line").contains(pattern)).select(
        "doc_id", (F.col("pos") + 1).cast("int").alias("line_number"), "line"
    )


GREP_LINES_SQL = """
SELECT doc_id, CAST(n AS INTEGER) AS line_number, line
FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line,
             generate_subscripts(string_split(text, chr(10)), 1) AS n FROM documents WHERE text IS NOT NULL)
WHERE contains(line, 'error')
"""


def year_view(spark: SparkSession, orders: DataFrame, year: int = 1998, name: str | None = None) -> DataFrame:
    """Register a temporary view of one calendar year's orders and return it.

    The year is expressed as a half-open date range so it prunes Parquet row
    groups by statistics.
    """
    view = name or f"orders_{year}"
    d = F.col("o_orderdate")
    start = F.lit(f"{year:04d}-01-01 00:00:00").cast("timestamp_ntz")
    end = F.lit(f"{year + 1:04d}-01-01 00:00:00").cast("timestamp_ntz")
    orders.where((d >= start) & (d < end)).select(
        "o_orderkey", "o_custkey", "o_orderdate", "o_totalprice"
    ).createOrReplaceTempView(view)
    return spark.table(view)


YEAR_VIEW_SQL = """
SELECT o_orderkey, o_custkey, o_orderdate, o_totalprice FROM orders WHERE year(o_orderdate) = 1998
"""

# ---------------------------------------------------------------- grouping


def count_by(df: DataFrame, keys: list, name: str = "rows") -> DataFrame:
    """Rows per key, ordered by key; a null key value forms its own group (first in order),
    so the counts always add up to the table count. With no keys it is the table count."""
    if not keys:
        return df.agg(F.count(F.lit(1)).alias(name))
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    return counted.orderBy(*[F.col(c).asc_nulls_first() for c in counted.columns[: len(keys)]])


def count_by_year(orders: DataFrame) -> DataFrame:
    """Orders per calendar year of ``o_orderdate``, ordered by year; orders without a date
    count under a null year."""
    return count_by(orders.select(F.year("o_orderdate").alias("year")), ["year"])


COUNT_BY_SQL = """
SELECT CAST(year(o_orderdate) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS rows
FROM orders GROUP BY 1 ORDER BY 1 NULLS FIRST
"""


def write_delimited(df: DataFrame, path: str, sep: str = ",", header: bool = False, mode: str = "errorifexists") -> None:
    """Write ``df`` as delimited text, keeping the row order of a sorted input; an existing
    folder is an error unless another save ``mode`` is given."""
    df.write.mode(mode).option("sep", sep).option("header", header).option(
        "ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)


def grouped_totals(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Total, largest and number of orders per customer, with the customer's name.

    Orders are aggregated per customer before the join (partial aggregation
    absorbs a dominant customer), and customers are reduced to one row per key
    with their multiplicity, so the result equals the aggregate over the inner
    join row for row.
    """
    o = orders.groupBy(F.col("o_custkey").alias("userid")).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("o_totalprice").alias("sum_price"),
        F.max("o_totalprice").alias("max_order"),
    )
    c = customers.groupBy(F.col("c_custkey").alias("userid")).agg(
        F.count(F.lit(1)).alias("n_cust"), F.min("c_name").alias("username")
    )
    j = o.join(c, "userid", "inner")
    return j.select(
        "userid",
        "username",
        (F.col("n_orders") * F.col("n_cust")).alias("orders"),
        (F.col("sum_price") * F.col("n_cust")).alias("total"),
        "max_order",
    )


GROUPED_TOTALS_SQL = """
SELECT o_custkey AS userid, min(c_name) AS username, CAST(count(*) AS BIGINT) AS orders,
       sum(o_totalprice) AS total, max(o_totalprice) AS max_order
FROM orders JOIN customer ON o_custkey = c_custkey GROUP BY o_custkey
"""


def rows_at_group_max(orders: DataFrame) -> DataFrame:
    """Each customer's largest orders, ties kept.

    The per-customer maximum is aggregated (skew-safe) and joined back on both
    the customer and the price, so even a dominant customer's rows spread over
    many join partitions by price. The maxima grow with the number of
    customers, so the join strategy is left to adaptive execution, which
    broadcasts them only when their measured size is small.
    """
    mx = orders.groupBy("o_custkey").agg(F.max("o_totalprice").alias("o_totalprice")).where(
        F.col("o_totalprice").isNotNull()
    )
    return orders.join(mx, ["o_custkey", "o_totalprice"], "inner").select(
        "o_custkey", "o_orderkey", "o_orderdate", "o_totalprice"
    )


ROWS_AT_GROUP_MAX_SQL = """
SELECT o.o_custkey, o.o_orderkey, o.o_orderdate, o.o_totalprice
FROM orders o JOIN (SELECT o_custkey, max(o_totalprice) AS m FROM orders GROUP BY 1) x
  ON o.o_custkey = x.o_custkey AND o.o_totalprice = x.m
"""


def partition_total(orders: DataFrame) -> DataFrame:
    """Every order with its customer's total order value.

    The totals are aggregated per customer (partial aggregation absorbs a
    dominant customer) and joined back. Adaptive execution broadcasts the
    totals when their measured size is small, and otherwise splits a skewed
    customer's partition of the orders side at join time.
    """
    tot = orders.groupBy("o_custkey").agg(F.sum("o_totalprice").alias("customer_total"))
    return join_null_safe(orders, tot, ["o_custkey"], "left").select(
        "o_orderkey", "o_custkey", "o_totalprice", "customer_total"
    )


PARTITION_TOTAL_SQL = """
SELECT o_orderkey, o_custkey, o_totalprice, sum(o_totalprice) OVER (PARTITION BY o_custkey) AS customer_total FROM orders
"""


def running_total(orders: DataFrame) -> DataFrame:
    """Running sum of order value per customer in (date, order key) order.

    Two levels keep a dominant customer from becoming one window task: the
    window runs per (customer, day), and each row adds the total of the
    customer's earlier days, taken from a per-day aggregate whose window per
    customer holds at most one row per calendar day. Null values are skipped;
    the sum is null until the first non-null value. Null dates sort last.
    """
    day = F.to_date("o_orderdate").alias("day")
    o = orders.select("o_orderkey", "o_custkey", "o_orderdate", "o_totalprice", day)
    per_day = o.groupBy("o_custkey", "day").agg(
        F.sum("o_totalprice").alias("d_total"), F.count("o_totalprice").alias("d_n")
    )
    earlier = Window.partitionBy("o_custkey").orderBy(F.col("day").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    before = per_day.select(
        "o_custkey", "day",
        F.sum("d_total").over(earlier).alias("earlier"),
        F.sum("d_n").over(earlier).alias("earlier_n"),
    )
    w = (
        Window.partitionBy("o_custkey", "day")
        .orderBy(F.col("o_orderdate").asc_nulls_last(), F.col("o_orderkey").asc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    inner = o.withColumn("within", F.sum("o_totalprice").over(w)).withColumn("within_n", F.count("o_totalprice").over(w))
    j = join_null_safe(inner, before, ["o_custkey", "day"], "left")
    seen = F.coalesce(F.col("earlier_n"), F.lit(0)) + F.col("within_n")
    total = F.coalesce(F.col("earlier"), F.lit(0.0)) + F.coalesce(F.col("within"), F.lit(0.0))
    return j.select(
        "o_orderkey", "o_custkey", "o_orderdate", "o_totalprice",
        F.when(seen > 0, total).alias("running_total"),
    )


RUNNING_TOTAL_SQL = """
SELECT o_orderkey, o_custkey, o_orderdate, o_totalprice,
       sum(o_totalprice) OVER (PARTITION BY o_custkey ORDER BY o_orderdate, o_orderkey
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
FROM orders
"""


def rank_within(orders: DataFrame) -> DataFrame:
    """Rank of each order's value within its calendar day and month (gaps after ties;
    null values rank 1). Ranks come from value counts (see :mod:`estate.operators.ranking`),
    so a busy month is never sorted in one task."""
    o = orders.select(
        "o_orderkey", "o_orderdate", "o_totalprice",
        F.to_date("o_orderdate").alias("_day"), F.date_trunc("month", F.col("o_orderdate")).alias("_month"),
    )
    ranked = rank_by_value(rank_by_value(o, ["_day"], "o_totalprice", "day_rank"), ["_month"], "o_totalprice", "month_rank")
    return ranked.select("o_orderkey", "o_orderdate", "o_totalprice", "day_rank", "month_rank")


RANK_WITHIN_SQL = """
SELECT o_orderkey, o_orderdate, o_totalprice,
       CAST(CASE WHEN o_totalprice IS NULL THEN 1 ELSE rank() OVER (PARTITION BY CAST(o_orderdate AS DATE) ORDER BY o_totalprice NULLS LAST) END AS INTEGER) AS day_rank,
       CAST(CASE WHEN o_totalprice IS NULL THEN 1 ELSE rank() OVER (PARTITION BY date_trunc('month', o_orderdate) ORDER BY o_totalprice NULLS LAST) END AS INTEGER) AS month_rank
FROM orders
"""


def top_k(orders: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest orders by value, ties by order key; null values rank last.

    ``orderBy().limit()`` plans a per-partition top-k followed by a merge of at
    most ``k`` rows per partition, so no task sees the whole table.
    """
    order = [F.col("o_totalprice").desc_nulls_last(), F.col("o_orderkey").asc_nulls_last()]
    top = orders.select("o_orderkey", "o_custkey", "o_totalprice").orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "o_orderkey", "o_custkey", "o_totalprice"
    )


TOP_K_SQL = """
SELECT CAST(row_number() OVER (ORDER BY o_totalprice DESC NULLS LAST, o_orderkey) AS INTEGER) AS rank,
       o_orderkey, o_custkey, o_totalprice
FROM orders ORDER BY o_totalprice DESC NULLS LAST, o_orderkey LIMIT 10
"""

# -------------------------------------------------------------- histograms


def numeric_histogram_exact(values: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """Counts in ``bins`` equal-width bins between the column's minimum and maximum.

    The maximum falls in the last bin; when all values are equal they all fall
    in bin 1. Empty bins are listed with count 0. Only the two bounds reach the
    driver.
    """
    v = values.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    lo, hi = v.agg(F.min("v"), F.max("v")).first()
    spark = values.sparkSession
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return all_bins.select("bin", F.lit(None).cast("double").alias("bin_lo"), F.lit(None).cast("double").alias("bin_hi"), F.lit(0).cast("long").alias("count"))
    width = (hi - lo) / bins
    if width > 0:
        b = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)) + 1, F.lit(bins)).cast("int")
    else:
        b = F.lit(1)
    counts = v.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    return all_bins.join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("bin_lo"),
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(width) + F.lit(width)).alias("bin_hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


NUMERIC_HISTOGRAM_EXACT_SQL = """
WITH v AS (SELECT o_totalprice AS v FROM orders WHERE o_orderstatus = 'F' AND o_totalprice IS NOT NULL),
s AS (SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 10 AS width FROM v),
c AS (SELECT CASE WHEN s.width > 0 THEN least(CAST(floor((v.v - s.lo) / s.width) AS INTEGER) + 1, 10) ELSE 1 END AS bin,
             count(*) AS n FROM v, s GROUP BY 1),
b AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 11))
SELECT b.bin, s.lo + (b.bin - 1) * s.width AS bin_lo, s.lo + (b.bin - 1) * s.width + s.width AS bin_hi,
       CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM b CROSS JOIN s LEFT JOIN c ON c.bin = b.bin
"""


def numeric_histogram_approx(values: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """Approximate histogram of at most ``bins`` (centre, weight) pairs, as the warehouse's
    numeric histogram gives, in ascending order of centre.

    Bins merge partially per partition, then finally. The final merge can leave
    two bins on the same centre (equal values seen in different partitions);
    those are summed, so centres are strictly ascending and, with at most
    ``bins`` distinct values, the bins are exactly the values and their counts.
    """
    h = values.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull()).agg(
        F.histogram_numeric(F.col("v"), F.lit(bins)).alias("h")
    )
    pairs = h.select(F.inline("h")).select(F.col("x").cast("double").alias("x"), F.col("y").cast("double").alias("y"))
    return pairs.groupBy("x").agg(F.sum("y").alias("y")).orderBy("x")


def numeric_histogram(values: DataFrame, column: str, bins: int = 10, exact: bool = True) -> DataFrame:
    """Histogram of ``column`` in ``bins`` bins: exact equal-width counts
    (:func:`numeric_histogram_exact`) or the approximate centre/weight form
    (:func:`numeric_histogram_approx`)."""
    return numeric_histogram_exact(values, column, bins) if exact else numeric_histogram_approx(values, column, bins)


# --------------------------------------------------------------- word counts

WHITESPACE_RUNS = r"(?U)\s+"


def word_count(documents: DataFrame, column: str = "text") -> DataFrame:
    """Occurrences of each maximal run of non-whitespace characters (Unicode whitespace).

    Tokens are compared exactly. Frequent words are pre-counted per partition
    before the shuffle. Splitting is CPU-bound, so texts are spread over at
    least as many tasks as there are cores.
    """
    tokens = spread_over_cores(documents.where(F.col(column).isNotNull()).select(column)).select(F.explode(F.split(F.col(column), WHITESPACE_RUNS, -1)).alias("word"))
    return tokens.where(F.col("word") != "").groupBy("word").agg(F.count(F.lit(1)).alias("count"))


WORD_COUNT_SQL = """
SELECT word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT unnest(regexp_split_to_array(text, '\\s+')) AS word FROM documents WHERE text IS NOT NULL)
WHERE word <> '' GROUP BY word
"""


def word_count_spaces(documents: DataFrame, column: str = "text") -> DataFrame:
    """Occurrences of tokens split at every single space, empty tokens included, sorted by word."""
    tokens = spread_over_cores(documents.where(F.col(column).isNotNull()).select(column)).select(F.explode(F.split(F.col(column), " ", -1)).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count")).orderBy("word")


WORD_COUNT_SPACES_SQL = """
SELECT word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT unnest(string_split(text, ' ')) AS word FROM documents WHERE text IS NOT NULL)
GROUP BY word ORDER BY word
"""
