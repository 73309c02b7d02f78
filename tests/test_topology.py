import pytest
from pyspark.sql import Row

from estate.operators import topology as topo
from estate.plans import jobs
from tests.support import assert_same_rows, duck_rows, spark_rows, tables_dir

CASES = [
    (jobs.role_placement_job, topo.ROLE_PLACEMENT_SQL),
    (jobs.service_inventory_job, topo.SERVICE_INVENTORY_SQL),
    (jobs.host_tiers_job, topo.HOST_TIERS_SQL),
    (jobs.missing_services_job, topo.MISSING_SERVICES_SQL),
    (jobs.extract_host_facts_job, topo.EXTRACT_HOST_FACTS_SQL),
    (jobs.disk_totals_job, topo.DISK_TOTALS_SQL),
    (jobs.node_report_job, topo.NODE_REPORT_SQL),
    (jobs.host_inventory_job, topo.HOST_INVENTORY_SQL),
    (jobs.cluster_summary_job, topo.CLUSTER_SUMMARY_SQL),
]


@pytest.mark.parametrize("scale", ["0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, job, sql, scale):
    folder = tables_dir(scale)
    assert_same_rows(job(spark, folder), duck_rows(sql, folder))


ROLE = "struct<role_name:string,service_name:string,service_type:string,role_type:string,role_config_group:string>"


def _nodes(spark, rows):
    return spark.createDataFrame(rows, f"host_id string, hostname string, bundle_id string, cluster string, cores int, memory_bytes long, os_type string, roles array<{ROLE}>")


def test_host_groups_and_labels(spark):
    suffix = "-" + "0123456789abcdef0123456789abcdef"  # 33 characters removed from labels
    nodes = _nodes(spark, [
        ("h1", "n1", "b", "c", 8, 1_250_000_000, "linux", [
            Row(role_name="yarn-NODEMANAGER" + suffix, service_name="yarn", service_type="YARN", role_type="NODEMANAGER", role_config_group=None),
            Row(role_name="spark_on_yarn-GATEWAY" + suffix, service_name="spark", service_type="SPARK_ON_YARN", role_type="GATEWAY", role_config_group=None),
        ]),
        ("h2", "n2", "b", None, None, 349_999_999, "linux", []),
    ])
    groups = {(r["group"], r["hostname"]) for r in topo.host_groups(nodes).collect()}
    # 'spark_on_yarn-GATEWAY' holds the tokens of yarn_gateway as well, but spark roles are left out there
    assert groups == {("node_manager", "n1"), ("spark_gateway", "n1"), ("all_hosts", "n1"), ("all_hosts", "n2")}
    lower = [("nodes", "yarn", "nodemanager", None), ("masters", "yarn", "NODE", "MANAGER")]
    assert {r["group"] for r in topo.host_groups(nodes, lower).collect()} == {"all_hosts"}
    inv = {r["host_id"]: r for r in spark_rows(topo.host_inventory(nodes)).to_dict("records")}
    assert inv["h1"]["role_labels"] == ["spark on yarn GATEWAY", "yarn NODEMANAGER"]
    assert str(inv["h1"]["memory_gb"]) == "1.3" and str(inv["h2"]["memory_gb"]) == "0.3"
    assert inv["h2"]["role_count"] == 0


def test_missing_services_hand_case(spark):
    nodes = _nodes(spark, [
        ("h1", "n1", "b", "c", 8, 1, "linux", [Row(role_name="r", service_name="s", service_type=t, role_type="X", role_config_group=None)
                                              for t in topo.REQUIRED_SERVICES if t != "ATLAS"]),
        ("h2", "n2", "b", None, 8, 1, "linux", []),
    ])
    assert [(r["cluster"], r["service_type"]) for r in topo.missing_services(nodes).collect()] == [("c", "ATLAS")]


def test_disk_totals_from_disk_arrays(spark):
    from estate.operators import topology as topo

    hosts = spark.createDataFrame(
        [("h1", [("1048576", "2097152"), ("1048576", None)]), ("h2", [])],
        "hostname string, disk_info array<struct<used: string, available: string>>",
    )
    got = {r["hostname"]: (r["total_gib"], r["used_gib"], r["free_gib"]) for r in topo.disk_totals_from_arrays(hosts).collect()}
    assert got == {"h1": (4.0, 2.0, 2.0), "h2": (0.0, 0.0, 0.0)}


def test_nodes_from_host_documents(spark, scratch):
    import json
    import os

    from estate.operators import topology as topo
    from estate.sources.bundle_json import HOST_DOCUMENT_SCHEMA, read_bundle_json

    # made-up host documents for the test
    docs = {
        ("b1", "c1"): {"Hosts": {"host_name": "h1.example", "cpu_count": 8, "total_mem": 1024, "os_type": "centos7"},
                       "host_components": [{"HostRoles": {"component_name": "DATANODE", "service_name": "HDFS"}}]},
        ("b1", "__HIVE_DEFAULT_PARTITION__"): {"Hosts": {"host_name": "spare", "total_mem": 2, "os_type": "centos7"}},
    }
    for (b, c), doc in docs.items():
        folder = os.path.join(scratch, f"bundle_id={b}", f"cluster={c}")
        os.makedirs(folder)
        with open(os.path.join(folder, "part-0.txt"), "w") as f:
            f.write(json.dumps(doc) + "\n")
    nodes = topo.nodes_from_host_documents(read_bundle_json(spark, scratch, HOST_DOCUMENT_SCHEMA, pattern="*.txt", multiline=False))
    got = {r["hostname"]: r for r in nodes.collect()}
    assert got["h1.example"]["cluster"] == "c1" and got["h1.example"]["memory_bytes"] == 1024 * 1024
    assert [(x["role_type"], x["service_type"]) for x in got["h1.example"]["roles"]] == [("DATANODE", "HDFS")]
    assert got["spare"]["cluster"] is None and got["spare"]["roles"] == [] and got["spare"]["cores"] is None
    placement = topo.role_placement(nodes).collect()
    assert [(r["hostname"], r["role_type"]) for r in placement] == [("h1.example", "DATANODE")]
