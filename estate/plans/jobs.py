"""Runnable jobs: each reads the captured tables under a folder and returns its report.

Every function takes ``(spark, tables_dir)`` where ``tables_dir`` holds one
Parquet dataset per captured table (``<tables_dir>/<name>.parquet``). Jobs that
write files put them in a fresh folder under the cluster's shared
``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate.operators import catalog as cat
from estate.operators import codescan as cs
from estate.operators import configs as cfg
from estate.operators import metrics as mx
from estate.operators import migration as mig
from estate.operators import namespace as ns
from estate.operators import probes
from estate.operators import readiness as rd
from estate.operators import sorting as srt
from estate.operators import topology as topo
from estate.operators import warehouse as wh
from estate.operators import weblogs as wl
from estate.plans.strategy import join_null_safe
from estate.session import run_dir
from estate.sources import listing, sinks
from estate.sources.tables import read_table, stream_path
from estate.streaming import ingest


# ---------------------------------------------------------------- namespace


def classify_entries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing entries tagged with parent, depth, directory flag and small-file flags."""
    return ns.classify_entries(read_table(spark, tables_dir, "fs_entries"))


def directory_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals beneath every directory down to depth 3."""
    return ns.directory_rollup(read_table(spark, tables_dir, "fs_entries"), max_depth=3)


def small_file_hotspots_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 directories with the most small files per cluster."""
    return ns.small_file_hotspots(read_table(spark, tables_dir, "fs_entries"))


def modification_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing entries per cluster and modification day."""
    return ns.modification_histogram(read_table(spark, tables_dir, "fs_entries"))


def storage_growth_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and bytes per cluster and month of last modification, with running totals."""
    return ns.storage_growth(read_table(spark, tables_dir, "fs_entries"))


def storage_by_owner_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, bytes, replicated bytes and small files per owner and cluster."""
    return ns.storage_by_owner(read_table(spark, tables_dir, "fs_entries"))


def cold_data_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and bytes per top-level directory not accessed in the 180 days before the capture."""
    return ns.cold_data_report(read_table(spark, tables_dir, "fs_entries"))


def quota_usage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quota use and remainder per quota directory."""
    return ns.quota_usage(read_table(spark, tables_dir, "dir_quotas"), read_table(spark, tables_dir, "fs_entries"))


def largest_paths_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten largest depth-3 paths per cluster."""
    return ns.largest_paths(read_table(spark, tables_dir, "fs_entries"), k=10, depth=3)


def plan_incremental_copy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files to copy from the production cluster to its replica."""
    return ns.plan_incremental_copy(read_table(spark, tables_dir, "fs_entries"), "prod-core", "dr-replica")


def select_history_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job-history files of the 30 days ending 2026-11-30."""
    return ns.select_history_files(read_table(spark, tables_dir, "fs_entries"))


def stale_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metastore tables with no file accessed in the 180 days before the capture."""
    return ns.stale_tables(read_table(spark, tables_dir, "hms_tables"), read_table(spark, tables_dir, "fs_entries"))


def table_storage_footprint_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and bytes beneath each metastore table's location."""
    return ns.table_storage_footprint(read_table(spark, tables_dir, "hms_tables"), read_table(spark, tables_dir, "fs_entries"))


# ---------------------------------------------------------------- warehouse


def filter_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open orders between 100,000 and 300,000 with a priority starting '1'."""
    return wh.filter_rows(read_table(spark, tables_dir, "orders"))


def grep_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document lines containing 'error'."""
    return wh.grep_lines(read_table(spark, tables_dir, "documents"), "error")


def year_view_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registered view of 1998's orders."""
    return wh.year_view(spark, read_table(spark, tables_dir, "orders"), 1998)


def count_by_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per year, written as comma-separated text in year order and read back."""
    out = run_dir(spark, "count_by")
    wh.write_delimited(wh.count_by_year(read_table(spark, tables_dir, "orders")), out, sep=",")
    return spark.read.schema("year int, rows bigint").csv(out).orderBy(F.col("year").asc_nulls_first())


def grouped_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total and largest order per customer with the customer's name."""
    return wh.grouped_totals(read_table(spark, tables_dir, "orders"), read_table(spark, tables_dir, "customer"))


def rows_at_group_max_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's largest orders, ties kept."""
    return wh.rows_at_group_max(read_table(spark, tables_dir, "orders"))


def partition_total_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders with their customer's total."""
    return wh.partition_total(read_table(spark, tables_dir, "orders"))


def running_total_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running order value per customer in date order."""
    return wh.running_total(read_table(spark, tables_dir, "orders"))


def rank_within_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order value ranks within day and month."""
    return wh.rank_within(read_table(spark, tables_dir, "orders"))


def top_k_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten largest orders."""
    return wh.top_k(read_table(spark, tables_dir, "orders"), 10)


def _finished_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "orders").where(F.col("o_orderstatus") == "F")


def numeric_histogram_exact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten equal-width bins of finished orders' values."""
    return wh.numeric_histogram_exact(_finished_orders(spark, tables_dir), "o_totalprice", 10)


def numeric_histogram_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate ten-bin histogram of finished orders' values."""
    return wh.numeric_histogram_approx(_finished_orders(spark, tables_dir), "o_totalprice", 10)


def word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitespace-separated token counts over all document texts."""
    return wh.word_count(read_table(spark, tables_dir, "documents"))


def word_count_spaces_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single-space token counts, written as JSON-lines text sorted by word and read back in order."""
    out = run_dir(spark, "word_count_spaces")
    wh.word_count_spaces(read_table(spark, tables_dir, "documents")).write.mode("overwrite").json(out)
    return spark.read.schema("word string, count bigint").json(out).orderBy("word")


# ------------------------------------------------------------------ catalog


def metastore_inventory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per metastore table and partition key with partition counts."""
    return cat.metastore_inventory(read_table(spark, tables_dir, "hms_tables"), read_table(spark, tables_dir, "hms_partitions"))


def catalog_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Managed, external and view counts per cluster."""
    return cat.catalog_counts(read_table(spark, tables_dir, "hms_tables"))


def partition_sprawl_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partitioned tables ranked by partition count per cluster."""
    return cat.partition_sprawl(read_table(spark, tables_dir, "hms_tables"), read_table(spark, tables_dir, "hms_partitions"))


def resolve_grants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Privileges resolved to the users and groups that hold them."""
    return cat.resolved_grants_report(read_table(spark, tables_dir, "sentry_grants"))


def grant_hygiene_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grants to review: roles no group holds, direct user grants, all-action and server-wide grants."""
    return cat.grant_hygiene(read_table(spark, tables_dir, "sentry_grants"))


def privilege_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three privilege paths stacked into one report."""
    return cat.privilege_report(read_table(spark, tables_dir, "sentry_grants"))


# ----------------------------------------------------------------- codescan


def read_script_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbered lines of every script and properties file."""
    return cs.read_script_lines(read_table(spark, tables_dir, "hql_scripts"))


def set_statements_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every SET key and value in the script corpus."""
    return cs.set_statements(cs.read_script_lines(read_table(spark, tables_dir, "hql_scripts")))


def scan_table_ddl_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table DDL statements on unquoted db.table names with their starting line."""
    return cs.scan_table_ddl(read_table(spark, tables_dir, "hql_scripts"))


def scan_settings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SET lines using renamed, removed or changed-default settings."""
    return cs.scan_settings(cs.read_script_lines(read_table(spark, tables_dir, "hql_scripts")))


def scan_expressions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reserved words and changed expressions anywhere in a line."""
    return cs.scan_expressions(cs.read_script_lines(read_table(spark, tables_dir, "hql_scripts")))


def script_scan_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All findings written as a four-column CSV findings file with a header, read back."""
    out = run_dir(spark, "script_scan_report")
    findings = cs.script_findings(read_table(spark, tables_dir, "hql_scripts"))
    findings.orderBy("file_name", "line_number", "problematic_search").write.mode("overwrite").option("header", True).option(
        "escape", '"'
    ).csv(out)
    return spark.read.schema("file_name string, line_number int, problematic_search string, recommendation string").option(
        "header", True
    ).option("escape", '"').csv(out)


# ------------------------------------------------------------------ metrics


def select_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HDFS CPU series of a week for hosts matching a name pattern."""
    return mx.select_metrics(read_table(spark, tables_dir, "metric_points"))


def classify_workloads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resource use per application and workload class."""
    return mx.classify_workloads(read_table(spark, tables_dir, "yarn_apps"))


def queue_usage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applications and resource use per cluster, queue, user and day."""
    return mx.queue_usage(read_table(spark, tables_dir, "yarn_apps"))


def hourly_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly min, mean and max per series over 45 days before the capture."""
    return mx.hourly_rollup(read_table(spark, tables_dir, "metric_points"))


def latest_capacity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest file-system capacity and use per cluster."""
    return mx.latest_capacity(read_table(spark, tables_dir, "metric_points"))


def role_cpu_percent_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly CPU use of host roles as a percentage of cores."""
    return mx.role_cpu_percent(read_table(spark, tables_dir, "metric_points"), read_table(spark, tables_dir, "cluster_nodes"))


# ----------------------------------------------------------------- topology


def role_placement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per role instance with host and cluster."""
    return topo.role_placement(read_table(spark, tables_dir, "cluster_nodes"))


def service_inventory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Services per cluster with role and host counts."""
    return topo.service_inventory(read_table(spark, tables_dir, "cluster_nodes"))


def host_tiers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct hosts per cluster and tier."""
    return topo.host_tiers(read_table(spark, tables_dir, "cluster_nodes"))


def host_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inventory groups of hosts by service and role tokens."""
    return topo.host_groups(read_table(spark, tables_dir, "cluster_nodes"))


def missing_services_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Required service types each cluster lacks."""
    return topo.missing_services(read_table(spark, tables_dir, "cluster_nodes"))


def extract_host_facts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CPU clock, Java and OS facts per captured host."""
    return topo.host_facts_report(read_table(spark, tables_dir, "host_cmd_output"))


def disk_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disk totals per host in GiB."""
    return topo.disk_totals(read_table(spark, tables_dir, "host_cmd_output"))


def node_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per host with facts, disk and roles."""
    return topo.node_report(read_table(spark, tables_dir, "cluster_nodes"), read_table(spark, tables_dir, "host_cmd_output"))


def host_inventory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Role labels, cores and memory per host."""
    return topo.host_inventory(read_table(spark, tables_dir, "cluster_nodes"))


def cluster_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per cluster with host, worker, catalog and capacity totals."""
    return topo.cluster_summary(
        read_table(spark, tables_dir, "cluster_nodes"),
        cat.catalog_counts(read_table(spark, tables_dir, "hms_tables")),
        mx.latest_capacity(read_table(spark, tables_dir, "metric_points")),
    )


# ------------------------------------------------------------------ configs


def flatten_configs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct configuration rows with effective values."""
    return cfg.flatten_configs(read_table(spark, tables_dir, "svc_configs"))


def redact_configs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Configuration with secret values masked."""
    return cfg.redact_configs(read_table(spark, tables_dir, "svc_configs"))


def expand_xml_properties_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Property rows held in XML snippets inside configuration values."""
    return cfg.expand_xml_properties(read_table(spark, tables_dir, "svc_configs"))


def history_done_dir_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job-history directory per cluster."""
    return cfg.history_done_dir(read_table(spark, tables_dir, "svc_configs"))


def security_settings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TLS and Kerberos settings per service family."""
    return cfg.security_settings(read_table(spark, tables_dir, "svc_configs"))


def security_posture_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manager security posture per capture, from the manager's own settings or, without them, from service configurations."""
    managers = cfg.manager_posture(read_table(spark, tables_dir, "manager_settings"))
    others = cfg.security_posture(read_table(spark, tables_dir, "svc_configs")).join(managers, "bundle_id", "left_anti")
    return managers.unionByName(others)


# ---------------------------------------------------------------- readiness


def normalize_versions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comparable Java and OS versions per host."""
    return rd.normalize_versions(read_table(spark, tables_dir, "host_cmd_output"))


def unsupported_versions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hosts whose OS, Java or Python version is unsupported."""
    return rd.unsupported_versions(read_table(spark, tables_dir, "host_cmd_output"), read_table(spark, tables_dir, "cluster_nodes"))


def check_prerequisites_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prerequisite checks per host."""
    return rd.check_prerequisites(read_table(spark, tables_dir, "host_cmd_output"), read_table(spark, tables_dir, "cluster_nodes"))


def readiness_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cluster and check: hosts, failures and whether all passed."""
    return rd.readiness_summary(check_prerequisites_job(spark, tables_dir))


def readiness_check_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole pre-install check as error rows with a per-cluster yes/no verdict per check family."""
    nodes = read_table(spark, tables_dir, "cluster_nodes")
    outputs = read_table(spark, tables_dir, "host_cmd_output")
    configs = read_table(spark, tables_dir, "svc_configs")
    errors = rd.readiness_errors(outputs, nodes, topo.missing_services(nodes), cfg.security_settings(configs))
    # hosts without a cluster are checked too, as a group of their own
    clusters = nodes.select("bundle_id", "cluster").distinct()
    verdicts = rd.readiness_verdicts(errors, clusters)
    tagged = errors.withColumn("family", rd.check_family(F.col("check")))
    return join_null_safe(verdicts, tagged, ["bundle_id", "cluster", "family"], "left").select(
        "bundle_id", "cluster", "family", "ready", "errors", "subject", "check", "observed"
    )


# ------------------------------------------------------------------ weblogs


def parse_weblogs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed access-log lines with a parse flag."""
    return wl.parse_weblogs(read_table(spark, tables_dir, "access_log"))


def traffic_by_hour_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and bytes per hour and status."""
    return wl.traffic_by_hour(read_table(spark, tables_dir, "access_log"))


def session_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-session request summary."""
    return wl.session_summary(read_table(spark, tables_dir, "access_log"))


# -------------------------------------------------------- writers and loads


def global_sort_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line items sorted by key into eight ordered Parquet parts, read back with part and row."""
    out = run_dir(spark, "global_sort")
    srt.global_sort(read_table(spark, tables_dir, "lineitem"), srt.SORT_KEY, 8, out)
    return srt.read_sorted_parts(spark, out, srt.SORT_KEY).select(
        "part", F.col("row_in_part").cast("long"), "l_orderkey", "l_linenumber", "l_partkey", "l_suppkey", "l_extendedprice"
    )


def validate_sorted_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sort the line items into parts, then check the parts and write the validation report."""
    out = run_dir(spark, "validate_sorted")
    srt.global_sort(read_table(spark, tables_dir, "lineitem"), srt.SORT_KEY, 8, os.path.join(out, "parts"))
    report = srt.validate_sorted(spark, os.path.join(out, "parts"))
    report.write.mode("overwrite").json(os.path.join(out, "report"))
    return spark.read.schema("rows long, violations long, checksum long").json(os.path.join(out, "report"))


def write_partitioned_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with a positive balance inserted into a table partitioned by market segment."""
    out = run_dir(spark, "write_partitioned")
    rows = read_table(spark, tables_dir, "customer").where(F.col("c_acctbal") > 0).select(
        "c_custkey", "c_name", "c_acctbal", "c_mktsegment"
    )
    sinks.write_partitioned(rows, out, ["c_mktsegment"])
    return spark.read.schema("c_custkey long, c_name string, c_acctbal double, c_mktsegment string").parquet(out)


def write_keyed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line items keyed on (order, line number) in 16 hash buckets, read back from the table."""
    li = read_table(spark, tables_dir, "lineitem").select(
        "l_orderkey", "l_linenumber", "l_partkey", "l_suppkey", "l_quantity", "l_extendedprice", "l_discount", "l_shipdate"
    )
    order = [
        F.col("l_extendedprice").isNull(), -F.col("l_extendedprice"), F.col("l_partkey").isNull(), F.col("l_partkey"),
        F.col("l_suppkey").isNull(), F.col("l_suppkey"), F.col("l_shipdate").isNull(), F.col("l_shipdate"),
    ]
    keyed = sinks.one_row_per_key(li, ["l_orderkey", "l_linenumber"], order)
    out = run_dir(spark, "write_keyed")
    name = "lineitem_keyed_" + os.path.basename(out).replace("-", "_")
    return sinks.write_keyed(spark, keyed, name, out, ["l_orderkey", "l_linenumber"], 16)


def fs_listing_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing captures loaded into a clean entry table partitioned by bundle and cluster."""
    out = run_dir(spark, "fs_listing_ingest")
    return listing.fs_listing_ingest(read_table(spark, tables_dir, "fs_entries"), os.path.join(out, "entries"), os.path.join(out, "quarantine"))


def metric_points_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metric points streamed into a day-partitioned history table without repeats."""
    out = run_dir(spark, "metric_points_ingest")
    return ingest.ingest_metric_points(
        spark, stream_path(tables_dir, "metric_points"),
        os.path.join(out, "history"), os.path.join(out, "quarantine"), os.path.join(out, "checkpoint"),
    )


def clean_listing(spark: SparkSession, tables_dir: str, buckets: int | None = None) -> DataFrame:
    """fs_entries without copies, stored once in the shared folder as a table bucketed on
    (bundle_id, cluster, path).

    Every listing report removes copies on that key; reading the bucketed table
    lets Spark do it inside each bucket, so a report set shuffles the listing
    once instead of once per report.
    """
    out = run_dir(spark, "clean_listing")
    name = "clean_listing_" + os.path.basename(out).replace("-", "_")
    if buckets is None:
        setting = spark.conf.get("spark.sql.shuffle.partitions", "200")
        buckets = int(setting) if setting.isdigit() else spark.sparkContext.defaultParallelism
    entries = ns.distinct_entries(read_table(spark, tables_dir, "fs_entries"))
    return sinks.write_keyed(spark, entries, name, out, ns.ENTRY_KEY, buckets)


def _listing_reports(fs: DataFrame) -> dict[str, DataFrame]:
    return {
        "directory_rollup": ns.directory_rollup(fs),
        "modification_histogram": ns.modification_histogram(fs),
        "storage_by_owner": ns.storage_by_owner(fs),
    }


def write_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directory, modification and owner reports written per cluster; rows per report and cluster,
    read back from the written folders."""
    out = run_dir(spark, "write_reports")
    # the run's own folder; a rerun of the sink over it replaces each report rather than adding to it
    reports = _listing_reports(clean_listing(spark, tables_dir))
    return sinks.report_catalog(spark, sinks.write_reports(reports, out, replace=True), reports)


def discovery_reports(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Every estate report of a capture bundle, by report name."""
    t = {name: read_table(spark, tables_dir, name) for name in (
        "cluster_nodes", "host_cmd_output", "svc_configs", "metric_points", "yarn_apps",
        "hms_tables", "hms_partitions", "sentry_grants",
    )}
    t["fs_entries"] = clean_listing(spark, tables_dir)
    catalog = cat.catalog_counts(t["hms_tables"])
    capacity = mx.latest_capacity(t["metric_points"])
    reports = _listing_reports(t["fs_entries"])
    reports.update({
        "nodes": topo.node_report(t["cluster_nodes"], t["host_cmd_output"]),
        "services": topo.service_inventory(t["cluster_nodes"]),
        "role_placement": topo.role_placement(t["cluster_nodes"]),
        "configs": cfg.redact_configs(t["svc_configs"]),
        "metrics_hourly": mx.hourly_rollup(t["metric_points"]),
        "workloads": mx.classify_workloads(t["yarn_apps"]),
        "metastore": cat.metastore_inventory(t["hms_tables"], t["hms_partitions"]),
        "grants": cat.privilege_report(t["sentry_grants"]),
        "capacity": capacity,
        "security": cfg.security_settings(t["svc_configs"]),
        "clusters": topo.cluster_summary(t["cluster_nodes"], catalog, capacity),
        "queues": mx.queue_usage(t["yarn_apps"]),
        "stale_tables": ns.stale_tables(t["hms_tables"], t["fs_entries"]),
        "small_file_hotspots": ns.small_file_hotspots(t["fs_entries"]),
        "storage_growth": ns.storage_growth(t["fs_entries"]),
        "grant_review": cat.grant_hygiene(t["sentry_grants"]),
    })
    return reports


def discovery_report_build_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and write the whole estate report set; rows per report and cluster."""
    out = run_dir(spark, "discovery_reports")
    reports = discovery_reports(spark, tables_dir)
    return sinks.report_catalog(spark, sinks.write_reports(reports, out), reports)


# ---------------------------------------------------------------- migration


def install_space_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Free space for the installation on every host."""
    return mig.install_space_check(read_table(spark, tables_dir, "cluster_nodes"), read_table(spark, tables_dir, "host_cmd_output"))


def service_health_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State, failing checks and health of every service."""
    return mig.service_health(read_table(spark, tables_dir, "services"))


def service_security_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TLS and Kerberos per service, with the settings that are off."""
    return mig.service_security_check(read_table(spark, tables_dir, "service_settings"))


def replication_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose replication differs from their cluster's default."""
    return mig.replication_audit(read_table(spark, tables_dir, "fs_entries"), read_table(spark, tables_dir, "service_settings"))


def workload_peaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily peaks of running applications and their memory per cluster."""
    return mig.workload_peaks(read_table(spark, tables_dir, "yarn_apps"))


def migration_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scripts that share tables and so move together."""
    return mig.migration_groups(read_table(spark, tables_dir, "hql_scripts"))


def partition_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partitions without a directory, and partition directories without a partition."""
    return mig.partition_drift(
        read_table(spark, tables_dir, "hms_tables"),
        read_table(spark, tables_dir, "hms_partitions"),
        read_table(spark, tables_dir, "fs_entries"),
    )


def table_migration_sheet_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What moving each table involves."""
    return mig.table_migration_sheet(
        read_table(spark, tables_dir, "hms_tables"),
        read_table(spark, tables_dir, "hms_partitions"),
        read_table(spark, tables_dir, "fs_entries"),
        read_table(spark, tables_dir, "hql_scripts"),
        read_table(spark, tables_dir, "sentry_grants"),
    )


def metric_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The service, host, role and workload metric reports, each written as its own dataset and read back."""
    reports = mig.metric_reports(*(read_table(spark, tables_dir, name) for name in ("metric_points", "cluster_nodes", "yarn_apps")))
    written = sinks.write_reports(reports, run_dir(spark, "metric_reports"), by="report")
    parts = [spark.read.schema(reports[name].schema).parquet(path).select(F.lit(name).alias("report"), "*") for name, path in written.items()]
    return reduce(DataFrame.unionByName, parts)


def compute_host_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packet filter, disks, file systems and NFS tools of every host."""
    return probes.compute_host_check(read_table(spark, tables_dir, "cluster_nodes"), read_table(spark, tables_dir, "host_probes"))


def database_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Version and encryption of every cluster manager's database."""
    return probes.database_check(read_table(spark, tables_dir, "manager_settings"), read_table(spark, tables_dir, "host_probes"))


def service_outages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each service was down or in bad health."""
    return mig.service_outages(read_table(spark, tables_dir, "services"))


def config_differences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Properties that differ between the source and the target cluster."""
    return cfg.config_differences(read_table(spark, tables_dir, "svc_configs"))


def copy_task_lists_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File lists of eight copy tasks per cluster, written as one folder for each bundle, cluster and task."""
    out = run_dir(spark, "copy_task_lists")
    lists = ns.copy_task_lists(read_table(spark, tables_dir, "fs_entries"))
    lists.write.partitionBy("bundle_id", "cluster", "task").parquet(out)
    schema = "path string, size long, bundle_id string, cluster string, task int"
    return spark.read.schema(schema).parquet(out).select("bundle_id", "cluster", "path", "size", "task")
