"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estate.session import run_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node that links reach) for every node in ``links``.

    ``links`` has the columns ``a`` and ``b``, in either order. Two steps
    alternate until nothing changes: every node hands its larger neighbours to
    its smallest neighbour, then its smaller ones. Rounds grow with the
    logarithm of a component's size. Each round is written to the shared folder,
    so a lost executor never repeats earlier rounds.
    """
    spark = links.sparkSession
    folder = run_dir(spark, "components")
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    before, turn = None, 0
    while True:
        edges.write.parquet(f"{folder}/{turn}")
        edges = spark.read.parquet(f"{folder}/{turn}")
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots).write.parquet(f"{folder}/roots")
            return spark.read.parquet(f"{folder}/roots")
        before, turn = state, turn + 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        handed = large.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = handed.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct()
