"""Per-cluster extract files merged into one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estate.sources.bundle_json import path_part

METASTORE_EXTRACT_SCHEMA = (
    "tbl_id bigint, db_name string, tbl_name string, tbl_type string, owner string, location string, db_location string"
)


def merge_extracts(spark: SparkSession, root: str, name: str, schema: str = METASTORE_EXTRACT_SCHEMA) -> DataFrame:
    """Concatenate ``<root>/<bundle_id>/<cluster>/<name>`` CSV extracts with headers (the folders
    may also be ``bundle_id=<id>/cluster=<name>``).

    One multi-file read; each file's header is dropped, empty cells read as
    null, doubled quotes inside quoted cells stand for a quote, and bundle and
    cluster come from the path.
    """
    df = (
        spark.read.schema(schema).option("header", True).option("quote", '"').option("escape", '"')
        .option("multiLine", True).option("recursiveFileLookup", True).option("pathGlobFilter", name).csv(root)
    )
    return df.select(path_part(3, "bundle_id").alias("bundle_id"), path_part(2, "cluster").alias("cluster"), *df.columns)
