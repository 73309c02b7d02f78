"""Join helpers. Whether a side is broadcast is left to adaptive execution, which measures it at runtime."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating null as an ordinary key value (``<=>``), keeping one copy of each key.

    Spark still plans this as a hash or sort-merge equi-join on the keys.
    """
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])


def spread_over_cores(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's default parallelism when it has fewer partitions.

    For CPU-heavy per-row work (regular expressions over text) on an input that
    arrives in few partitions; an input already split that finely is left as it is.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
