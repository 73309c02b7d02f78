"""Table and report sinks: partitioned and bucketed tables, and per-report folders."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_partitioned(df: DataFrame, path: str, by: list[str], mode: str = "append") -> None:
    """Insert rows into a Parquet table partitioned by ``by``; null values go to the default partition."""
    df.write.mode(mode).partitionBy(*by).parquet(path)


WRITE_PARTITIONED_SQL = "SELECT c_custkey, c_name, c_acctbal, c_mktsegment FROM customer WHERE c_acctbal > 0"


def one_row_per_key(df: DataFrame, key: list[str], order: list) -> DataFrame:
    """Keep one row per ``key``: the first by ``order`` (a list of column orderings).

    Done as an aggregation of a struct whose leading fields are the ordering
    values, so a repeated key is resolved by partial aggregation rather than by
    sorting all its rows in one task.
    """
    fields = []
    for i, o in enumerate(order):
        fields.append(o.alias(f"_o{i}"))
    rest = [c for c in df.columns if c not in key]
    packed = df.select(*key, F.struct(*fields, *[F.col(c) for c in rest]).alias("_r"))
    best = packed.groupBy(*key).agg(F.min("_r").alias("_r"))
    return best.select(*key, *[F.col(f"_r.{c}").alias(c) for c in rest])


def write_keyed(
    spark: SparkSession, df: DataFrame, name: str, path: str, key: list[str], buckets: int, replace: bool = False
) -> DataFrame:
    """Create table ``name`` at ``path``, hash-bucketed and sorted on ``key``; returns it.

    An existing table of that name is an error unless ``replace`` is set.
    """
    mode = "overwrite" if replace else "errorifexists"
    df.write.mode(mode).format("parquet").option("path", path).bucketBy(buckets, *key).sortBy(*key).saveAsTable(name)
    return spark.table(name)


WRITE_KEYED_SQL = """
SELECT l_orderkey, l_linenumber, l_partkey, l_suppkey, l_quantity, l_extendedprice, l_discount, l_shipdate
FROM (SELECT *, row_number() OVER (PARTITION BY l_orderkey, l_linenumber
                                   ORDER BY l_extendedprice DESC NULLS LAST, l_partkey NULLS LAST, l_suppkey NULLS LAST,
                                            l_shipdate NULLS LAST) AS rn FROM lineitem)
WHERE rn = 1
"""


def write_reports(
    reports: dict[str, DataFrame], root: str, fmt: str = "parquet", by: str = "cluster", replace: bool = False
) -> dict[str, str]:
    """Write each named report to ``<root>/<name>`` partitioned by ``by``.

    With ``replace`` a report folder written before is replaced rather than
    added to; without it an existing report folder is an error, so the sink
    never removes output it did not make unless told to.
    """
    out = {}
    for name, df in reports.items():
        path = os.path.join(root, name)
        w = df.write.mode("overwrite" if replace else "errorifexists").format(fmt)
        if by in df.columns:
            w = w.partitionBy(by)
        w.save(path)
        out[name] = path
    return out


def report_catalog(
    spark: SparkSession, written: dict[str, str], reports: dict[str, DataFrame], fmt: str = "parquet", by: str = "cluster"
) -> DataFrame:
    """Rows per report and cluster, read back from the written folders with the reports' own types.

    Types are never guessed from folder names, so cluster '007' stays '007'. A
    report without rows has no row here.
    """
    parts = []
    for name, path in written.items():
        df = spark.read.schema(reports[name].schema).format(fmt).load(path)
        key = F.col(by) if by in df.columns else F.lit(None).cast("string")
        parts.append(df.groupBy(key.cast("string").alias("cluster")).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), "cluster", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

