"""Access to the captured tables, stored one Parquet dataset per table under a root folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

ESTATE_TABLES = (
    "fs_entries", "dir_quotas", "cluster_nodes", "host_cmd_output", "svc_configs",
    "metric_points", "yarn_apps", "hql_scripts", "hms_tables", "hms_partitions",
    "sentry_grants", "access_log",
)
WAREHOUSE_TABLES = ("region", "nation", "customer", "supplier", "part", "orders", "lineitem", "documents")


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under ``root`` (``<root>/<name>.parquet``)."""
    return os.path.join(root, f"{name}.parquet")


def stream_path(root: str, name: str) -> str:
    """Table ``name`` under ``root`` as a source for streams, which take a single file only by a pattern.

    The pattern matches the table alone, whether it is one file or a folder of files.
    """
    return os.path.join(root, f"{{{name}.parquet}}")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one captured table. Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(root, name))
