"""JSON documents of capture bundles, found recursively under a root folder.

Bundle, cluster and other scope names are folder names on the document's path,
so readers add them from ``_metadata.file_path`` (URL-decoded). Every reader
takes an explicit schema: JSON keys are case-sensitive and absent keys read as
null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def percent_decode(text: Column) -> Column:
    """``text`` with every %XX decoded; a plus sign stands for itself, as in file paths."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def folder_value(segment: Column, name: str | None = None) -> Column:
    """A scope value from one folder name of a file path (URL-decoded).

    Folders are either plain names (``prod-core``) or, as Spark's
    ``partitionBy`` writes them, ``name=value`` folders (``cluster=prod-core``);
    the ``name=`` prefix is removed only when it spells the scope's own name,
    and the placeholder Spark writes for a null value reads as null.
    """
    decoded = percent_decode(segment)
    if name is None:
        return decoded
    prefix = name + "="
    # partitionBy writes special characters as %XX itself, so its values are encoded twice
    value = percent_decode(F.substring(decoded, len(prefix) + 1, 1 << 30))
    # partitionBy writes a null value as this placeholder folder name
    value = F.when(value != "__HIVE_DEFAULT_PARTITION__", value)
    return F.when(decoded.startswith(prefix), value).otherwise(decoded)


def path_part(index_from_end: int, name: str | None = None, path: Column | None = None) -> Column:
    """Scope value from the folder ``index_from_end`` levels up from a file (1 = the file name)."""
    p = F.col("_metadata.file_path") if path is None else path
    return folder_value(F.element_at(F.split(p, "/", -1), -index_from_end), name)


def read_bundle_json(
    spark: SparkSession, root: str, schema: str, pattern: str = "*.json", scopes: tuple[str, ...] = ("bundle_id", "cluster"),
    multiline: bool = True,
) -> DataFrame:
    """Documents matching ``pattern`` anywhere under ``root`` with their scope columns.

    ``scopes`` names the folders directly above each file, outermost first: for
    ``<root>/<bundle>/<cluster>/doc.json`` and the default scopes, bundle_id is
    the folder two levels up and cluster the folder one level up. Folders may
    also be ``bundle_id=<bundle>/cluster=<cluster>`` as ``partitionBy`` writes them.
    """
    df = spark.read.schema(schema).option("multiLine", multiline).option("recursiveFileLookup", True).option(
        "pathGlobFilter", pattern
    ).json(root)
    cols = [path_part(len(scopes) - i + 1, name).alias(name) for i, name in enumerate(scopes)]
    return df.select(*cols, "*")


# Schemas of the nested metric documents.
CM_TIMESERIES_SCHEMA = (
    "items array<struct<timeSeries: array<struct<"
    "metadata: struct<metricName: string, attributes: struct<hostname: string, roleType: string, serviceName: string>,"
    " unitNumerators: array<string>>,"
    " data: array<struct<timestamp: string, value: double, aggregateStatistics: struct<min: double, mean: double, max: double>>>"
    ">>>>"
)
AMBARI_METRICS_SCHEMA = "metrics array<struct<metricname: string, hostname: string, metrics: map<string, double>>>"
POLICY_EXPORT_SCHEMA = (
    "policies array<struct<id: bigint, guid: string, isEnabled: boolean, version: bigint, service: string, name: string, serviceType: string>>"
)

# Per-host documents of the second manager dialect: host facts and the components it runs.
HOST_DOCUMENT_SCHEMA = (
    "Hosts struct<host_name: string, ip: string, rack_info: string, cpu_count: int, ph_cpu_count: int,"
    " total_mem: bigint, os_type: string, disk_info: array<struct<available: string, used: string>>>,"
    " host_components array<struct<HostRoles: struct<component_name: string, service_name: string>>>"
)

# Configuration documents of the second manager dialect: properties are maps with any names.
CONFIG_DOCUMENT_SCHEMA = (
    "items array<struct<service_name: string, configurations: array<struct<type: string, Config: struct<cluster_name: string>,"
    " properties: map<string, string>>>>>"
)
