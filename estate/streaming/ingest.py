"""Incremental, restartable ingest of metric points into a day-partitioned history table."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from estate.functions.timecols import utc_date
from estate.plans.strategy import join_null_safe

POINT_COLUMNS = [
    "bundle_id", "cluster", "metric", "service_name", "hostname", "role_type", "ts",
    "value", "min_value", "mean_value", "max_value", "unit",
]
HISTORY_COLUMNS = POINT_COLUMNS[:7] + ["day"] + POINT_COLUMNS[7:]


def _existing(spark: SparkSession, table: str, schema) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(table)
    except AnalysisException:
        return None


def ingest_batch(batch: DataFrame, batch_id: int, table: str, quarantine: str) -> None:
    """Write one batch: invalid rows to quarantine (replaced per batch id), new distinct rows appended.

    Rows already in the table for the batch's days are dropped, so replaying a
    batch after a failure, or rerunning over the same input, adds nothing twice.
    """
    spark = batch.sparkSession
    batch = batch.persist()
    bad = batch.where(F.col("ts").isNull() | F.col("metric").isNull())
    bad.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(os.path.join(quarantine, f"batch_id={batch_id}"))
    good = batch.where(F.col("ts").isNotNull() & F.col("metric").isNotNull()).select(*POINT_COLUMNS).distinct()
    good = good.withColumn("day", utc_date(F.col("ts"))).select(*HISTORY_COLUMNS)
    old = _existing(spark, table, good.schema)
    if old is not None:
        days = good.select("day").distinct()
        old = old.join(days, "day", "left_semi").select(*HISTORY_COLUMNS)
        good = join_null_safe(good, old, HISTORY_COLUMNS, "left_anti")
    good.write.mode("append").partitionBy("day").parquet(table)
    batch.unpersist()


def ingest_metric_points(
    spark: SparkSession, source_dir: str, table: str, quarantine: str, checkpoint: str,
    pattern: str | None = None, schema: str | None = None, max_files_per_trigger: int | None = 1000,
) -> DataFrame:
    """Stream Parquet point files from ``source_dir`` into the history table and return the table.

    The query runs until everything available is processed (``availableNow``)
    and keeps its progress in ``checkpoint``, so a later run only reads new
    files and a stopped run resumes where it left off.
    """
    reader = spark.readStream
    if schema is None:
        sample = spark.read.option("pathGlobFilter", pattern).parquet(source_dir) if pattern else spark.read.parquet(source_dir)
        reader = reader.schema(sample.schema)
    else:
        reader = reader.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)
    # Batch ids start at 0 with every new checkpoint, so each has its own part of the quarantine.
    quarantine = os.path.join(quarantine, f"run={hashlib.sha256(checkpoint.encode()).hexdigest()[:12]}")
    q = (
        stream.writeStream.foreachBatch(lambda df, bid: ingest_batch(df, bid, table, quarantine))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    q.awaitTermination()
    return read_history(spark, table)


def read_history(spark: SparkSession, table: str) -> DataFrame:
    """The history table with its columns in report order."""
    schema = (
        "bundle_id string, cluster string, metric string, service_name string, hostname string, role_type string, "
        "ts timestamp, value double, min_value double, mean_value double, max_value double, unit string, day date"
    )
    return spark.read.schema(schema).parquet(table).select(*HISTORY_COLUMNS)


METRIC_POINTS_INGEST_SQL = """
SELECT DISTINCT bundle_id, cluster, metric, service_name, hostname, role_type, ts, CAST(timezone('UTC', ts) AS DATE) AS day,
       value, min_value, mean_value, max_value, unit
FROM metric_points WHERE ts IS NOT NULL AND metric IS NOT NULL
"""
