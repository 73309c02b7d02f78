"""Ranking by value within groups, without holding a whole group in one task.

``rank() OVER (PARTITION BY g ORDER BY v)`` sorts every group in a single task,
so one large group (a busy month, a dominant customer) becomes one huge sort.
Here rows are first counted per group and value. The counts are dealt into
ranges of (group, value), running sums are taken within each range, and the
totals of a group's earlier ranges are added. A row's rank is one more than the
rows of smaller values, joined back by value. The plan is the same at any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from estate.plans.strategy import join_null_safe
from estate.session import run_dir


def rank_by_value(df: DataFrame, groups: list[str], value: str, name: str) -> DataFrame:
    """``df`` with column ``name``: one more than the rows of the same group with a smaller ``value``.

    Equal values share a rank and the next rank skips. Nothing is smaller than
    null, so null values rank 1 and count for no other row. Null is a group like any other.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_n"))
    # Ranges are drawn from a sample, so they are written once and read by both uses.
    path = run_dir(df.sparkSession, "ranks")
    counts.repartitionByRange(*groups, value).withColumn("_range", F.spark_partition_id()).write.parquet(path)
    ranges = df.sparkSession.read.parquet(path)
    
    def before(*keys: str) -> WindowSpec:
        return Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)

    within = ranges.withColumn("_within", F.sum("_n").over(before("_range", *groups).orderBy(value)))
    totals = ranges.groupBy("_range", *groups).agg(F.sum("_n").alias("_total"))
    earlier = totals.withColumn("_earlier", F.sum("_total").over(before(*groups).orderBy("_range"))).drop("_total")
    smaller = F.coalesce("_within", F.lit(0)) + F.coalesce("_earlier", F.lit(0))
    ranks = join_null_safe(within, earlier, ["_range", *groups]).select(*groups, value, smaller.alias("_smaller"))
    out = join_null_safe(df, ranks, [*groups, value], "left")
    return out.select(*df.columns, (F.coalesce("_smaller", F.lit(0)) + 1).cast("int").alias(name))
