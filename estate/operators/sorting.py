"""Distributed sort into ordered parts and its validation.

The sort range-partitions on the key, so each output file holds a contiguous
key range, and sorts within files; no task sees more than its range. The
validation reads the parts back with each row's position in its file, checks
order where the rows are read, and stitches the checked runs on a small table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estate.plans.strategy import join_null_safe
from estate.session import shared_dir

SORT_KEY = ["l_orderkey", "l_linenumber", "l_partkey", "l_suppkey"]


def global_sort(df: DataFrame, keys: list[str], n: int, path: str, mode: str = "errorifexists", file_rows: int = 1_000_000) -> None:
    """Write ``df`` as ``n`` parts in key order, the folders part=0, part=1 and so on: part i holds keys <= those of part i+1.

    A part is one Parquet file or several, ordered by their numbers, of about
    ``file_rows`` rows each, so a task sorts that many rows whatever the size of ``df``.
    ``mode`` is the save mode; by default an existing folder is an error rather than replaced.
    """
    files = max(1, -(-df.count() // (n * file_rows)))
    if files > 1:  # equal keys stay together, so few different keys can't fill more files
        distinct = df.agg(F.approx_count_distinct(F.xxhash64(*keys))).first()[0]
        files = max(1, min(files, distinct // (100 * n)))
    ranges = df.repartitionByRange(n * files, *keys).withColumn("part", F.floor(F.spark_partition_id() / files).cast("int"))
    ranges.sortWithinPartitions("part", *keys).write.mode(mode).partitionBy("part").parquet(path)


def _sorted_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the sorted output with their file's number, which follows the order of all parts, and 1-based row in the file."""
    number = F.regexp_extract(F.col("_metadata.file_name"), r"^part-([0-9]+)", 1).try_cast("int")
    return spark.read.parquet(path).select("*", number.alias("file"), (F.col("_metadata.row_index") + 1).alias("row_in_file"))


def read_sorted_parts(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Rows of the sorted output with their part number and 1-based row in part. Without folders each file is a part."""
    rows = _sorted_files(spark, path)
    part = F.col("part" if "part" in rows.columns else "file").cast("int")
    rows = rows.withColumn("part", part)
    earlier = Window.partitionBy("part").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("part", "file").agg(F.count(F.lit(1)).alias("n"))
    files = files.select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))
    placed = join_null_safe(rows, F.broadcast(files), ["file"])
    return placed.withColumn("row_in_part", F.col("row_in_file") + F.col("earlier")).drop("file", "row_in_file", "earlier")


def _key_struct(keys: list[str], prefix: str = "") -> F.Column:
    return F.struct(*[F.col(prefix + k).alias(k) for k in keys])


def _decreasing(prev_null, prev_val, cur_null, cur_val) -> np.ndarray:
    """Row-wise: is the current key smaller than the previous one? Keys compare field by
    field, a null field sorting before any value (Spark's ascending order)."""
    smaller = np.zeros(len(cur_val[0]), dtype=bool)
    decided = np.zeros(len(cur_val[0]), dtype=bool)
    for pn, pv, cn, cv in zip(prev_null, prev_val, cur_null, cur_val):
        lt = (cn & ~pn) | (~cn & ~pn & (cv < pv))
        ne = (cn != pn) | (~cn & ~pn & (cv != pv))
        smaller |= ~decided & lt
        decided |= ne
    return smaller


def _order_runs(keys: list[str]):
    """Per Arrow batch of (part, row_in_part, keys, term) in file order: one summary row per
    run of consecutive rows of one part, with its bounds, row count, decreasing pairs,
    checksum and first and last keys."""

    def summarize(batches):
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            part = pc.fill_null(batch.column("part"), -1).to_numpy(zero_copy_only=False)
            row = batch.column("row_in_part").to_numpy(zero_copy_only=False)
            term = pc.fill_null(batch.column("term"), 0).to_numpy(zero_copy_only=False)
            nulls = [pc.is_null(batch.column(k)).to_numpy(zero_copy_only=False) for k in keys]
            vals = [pc.fill_null(batch.column(k), 0).to_numpy(zero_copy_only=False) for k in keys]
            starts_run = np.ones(n, dtype=bool)
            starts_run[1:] = (part[1:] != part[:-1]) | (row[1:] != row[:-1] + 1)
            drop = np.zeros(n, dtype=bool)
            drop[1:] = _decreasing([a[:-1] for a in nulls], [a[:-1] for a in vals], [a[1:] for a in nulls], [a[1:] for a in vals])
            drop &= ~starts_run
            first = np.flatnonzero(starts_run)
            last = np.append(first[1:] - 1, n - 1)
            cols = {
                "part": pa.array(part[first], pa.int32()),
                "first_row": pa.array(row[first], pa.int64()),
                "last_row": pa.array(row[last], pa.int64()),
                "n": pa.array(last - first + 1, pa.int64()),
                "v": pa.array(np.add.reduceat(drop.astype(np.int64), first), pa.int64()),
                # in halves of 32 bits, whose sums can't overflow
                "high": pa.array(np.add.reduceat(term.astype(np.int64) >> 32, first), pa.int64()),
                "low": pa.array(np.add.reduceat(term.astype(np.int64) & 0xFFFFFFFF, first), pa.int64()),
            }
            for k in keys:
                col = batch.column(k)
                cols[f"first_{k}"] = col.take(pa.array(first))
                cols[f"last_{k}"] = col.take(pa.array(last))
            yield pa.RecordBatch.from_pydict(cols)

    return summarize


def _as_long(total: Column) -> Column:
    """An exact sum as a 64-bit integer; beyond 64 bits it wraps around, as adding 64-bit integers does."""
    turn = F.lit(str(2**64)).cast("decimal(20,0)")
    wrapped = F.pmod(total.cast("decimal(38,0)"), turn)
    return F.when(wrapped >= F.lit(str(2**63)).cast("decimal(20,0)"), wrapped - turn).otherwise(wrapped).cast("long")


def validate_sorted(spark: SparkSession, path: str, keys: list[str] = SORT_KEY) -> DataFrame:
    """One row: total rows, adjacent pairs whose key decreases, and the checksum
    sum(l_orderkey * 1000 + l_linenumber) as a 64-bit integer, wrapped around if it is larger.

    The parts are read in file order and checked where they are read, without
    a shuffle: each Arrow batch is cut into runs of consecutive rows of one part
    and reduced to one summary row per run (bounds, rows, decreasing pairs,
    checksum, first and last key). The runs are then stitched: a run meets the
    run of the same part that starts right after it (an equi-join on the row
    number), and the last key of each non-empty part meets the first key of the
    next one (a table of one row per part).
    """
    rows = _sorted_files(spark, path)
    term = F.col("l_orderkey").cast("long") * 1000 + F.col("l_linenumber").cast("long")
    # A part's files follow each other like parts, so every file is checked as one.
    scan = rows.select(F.col("file").alias("part"), F.col("row_in_file").alias("row_in_part"), *keys, term.alias("term"))
    key_types = {f.name: f.dataType.simpleString() for f in scan.schema.fields}
    schema = ", ".join(
        ["part int", "first_row long", "last_row long", "n long", "v long", "high long", "low long"]
        + [f"first_{k} {key_types[k]}, last_{k} {key_types[k]}" for k in keys]
    )
    runs = scan.mapInArrow(_order_runs(keys), schema)
    first_key, last_key = _key_struct(keys, "first_"), _key_struct(keys, "last_")
    checksum = F.col("high").cast("decimal(38,0)") * F.lit(2**32).cast("decimal(11,0)") + F.col("low")
    runs = runs.select("part", "first_row", "last_row", "n", "v", checksum.cast("decimal(38,0)").alias("cs"), first_key.alias("fk"), last_key.alias("lk"))
    # the run table feeds three branches: materialise it once in the shared checkpoint folder
    shared_dir(spark)
    runs = runs.checkpoint(eager=True)
    zero = F.lit(0).cast("long")
    within = runs.select(F.col("n").alias("rows"), F.col("v").alias("drops"), F.col("cs").alias("checksum"))
    nxt = runs.select(F.col("part").alias("p2"), F.col("first_row").alias("r2"), F.col("fk").alias("fk2"))
    seams = runs.join(nxt, (F.col("part") == F.col("p2")) & (F.col("r2") == F.col("last_row") + 1)).select(
        zero.alias("rows"), F.when(F.col("fk2") < F.col("lk"), 1).otherwise(0).cast("long").alias("drops"), zero.alias("checksum")
    )
    parts = runs.groupBy("part").agg(F.min_by("fk", "first_row").alias("first"), F.max_by("lk", "last_row").alias("last"))
    boundaries = parts.select("first", F.lag("last").over(Window.orderBy("part")).alias("prev_last")).select(
        zero.alias("rows"),
        F.when(F.col("prev_last").isNotNull() & (F.col("first") < F.col("prev_last")), 1).otherwise(0).cast("long").alias("drops"),
        zero.alias("checksum"),
    )
    return within.unionByName(seams).unionByName(boundaries).agg(
        F.coalesce(F.sum("rows"), zero).cast("long").alias("rows"),
        F.coalesce(F.sum("drops"), zero).cast("long").alias("violations"),
        _as_long(F.coalesce(F.sum("checksum"), zero)).alias("checksum"),
    )


VALIDATE_SORTED_SQL = """
SELECT CAST(count(*) AS BIGINT) AS rows, CAST(0 AS BIGINT) AS violations,
       CAST(sum(CAST(l_orderkey AS BIGINT) * 1000 + l_linenumber) AS BIGINT) AS checksum
FROM lineitem
"""

