"""Physical-plan checks: no Python evaluation in the reports, bounded shuffles where the
design promises them, and filters and column pruning that reach the Parquet scan."""

import pytest

from estate.operators import codescan as cs
from estate.operators import namespace as ns
from estate.plans import jobs
from tests.support import tables_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

TABLE_JOBS = [
    jobs.classify_entries_job, jobs.directory_rollup_job, jobs.modification_histogram_job, jobs.storage_by_owner_job,
    jobs.cold_data_report_job, jobs.quota_usage_job, jobs.largest_paths_job, jobs.plan_incremental_copy_job,
    jobs.select_history_files_job, jobs.table_storage_footprint_job, jobs.stale_tables_job, jobs.small_file_hotspots_job,
    jobs.storage_growth_job,
    jobs.filter_rows_job, jobs.grep_lines_job, jobs.grouped_totals_job, jobs.rows_at_group_max_job,
    jobs.partition_total_job, jobs.running_total_job, jobs.rank_within_job, jobs.top_k_job, jobs.word_count_job,
    jobs.metastore_inventory_job, jobs.catalog_counts_job, jobs.partition_sprawl_job, jobs.resolve_grants_job,
    jobs.privilege_report_job, jobs.grant_hygiene_job, jobs.read_script_lines_job, jobs.scan_settings_job, jobs.scan_expressions_job,
    jobs.scan_table_ddl_job, jobs.select_metrics_job, jobs.classify_workloads_job, jobs.queue_usage_job,
    jobs.hourly_rollup_job, jobs.latest_capacity_job, jobs.role_cpu_percent_job, jobs.role_placement_job,
    jobs.service_inventory_job, jobs.host_tiers_job, jobs.host_groups_job, jobs.missing_services_job,
    jobs.extract_host_facts_job, jobs.disk_totals_job, jobs.node_report_job, jobs.host_inventory_job,
    jobs.cluster_summary_job, jobs.flatten_configs_job, jobs.redact_configs_job, jobs.expand_xml_properties_job,
    jobs.history_done_dir_job, jobs.security_settings_job, jobs.security_posture_job, jobs.normalize_versions_job,
    jobs.unsupported_versions_job, jobs.check_prerequisites_job, jobs.readiness_summary_job,
    jobs.parse_weblogs_job, jobs.traffic_by_hour_job, jobs.session_summary_job,
    jobs.compute_host_check_job, jobs.database_check_job, jobs.service_outages_job, jobs.config_differences_job,
]


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("job", TABLE_JOBS, ids=[j.__name__ for j in TABLE_JOBS])
def test_reports_evaluate_no_python(spark, capsys, job):
    plan = _plan(job(spark, tables_dir("0.001")), capsys)
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_directory_rollup_shuffles_entries_once_then_partial_totals(spark, capsys):
    plan = _plan(ns.directory_rollup(spark.read.parquet(tables_dir("0.001") + "/fs_entries.parquet")), capsys)
    assert plan.count("Exchange (") == 2
    # the second shuffle carries partial sums per directory, not exploded entries
    assert "partial_sum" in plan
    assert "ReadSchema: struct<bundle_id:string,cluster:string,path:string,replication:int,block_size:bigint,blocks:bigint,size:bigint>" in plan


def test_script_scan_has_no_keyed_shuffle(spark, capsys):
    scripts = spark.read.parquet(tables_dir("0.001") + "/hql_scripts.parquet")
    plan = _plan(cs.scan_expressions(cs.read_script_lines(scripts)), capsys)
    assert "hashpartitioning" not in plan and "Join" not in plan


def test_cluster_filters_reach_the_scan(spark, capsys):
    plan = _plan(jobs.plan_incremental_copy_job(spark, tables_dir("0.001")), capsys)
    assert "PushedFilters: [IsNotNull(cluster), EqualTo(cluster,prod-core)" in plan


def test_bucketed_listing_saves_the_copy_shuffle(spark, capsys):
    clean = jobs.clean_listing(spark, tables_dir("0.001"), buckets=4)
    for report in (ns.directory_rollup, ns.storage_by_owner, ns.modification_histogram):
        plan = _plan(report(clean), capsys)
        assert plan.count("Exchange (") == 1, plan
    assert clean.count() == spark.read.parquet(tables_dir("0.001") + "/fs_entries.parquet").dropDuplicates(
        ["bundle_id", "cluster", "path"]
    ).count()


def test_spread_over_cores_only_when_too_few_partitions(spark):
    from estate.plans.strategy import spread_over_cores

    cores = spark.sparkContext.defaultParallelism
    few = spark.range(100).coalesce(1)
    assert spread_over_cores(few).rdd.getNumPartitions() == cores
    many = spark.range(100).repartition(cores + 3)
    assert spread_over_cores(many).rdd.getNumPartitions() == cores + 3
    assert sorted(r[0] for r in spread_over_cores(few).collect()) == list(range(100))
