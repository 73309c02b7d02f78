import pytest
from pyspark.sql import Row

from estate.operators import catalog as cat
from estate.plans import jobs
from tests.support import assert_same_rows, duck_rows, spark_rows, tables_dir

CASES = [
    (jobs.metastore_inventory_job, cat.METASTORE_INVENTORY_SQL),
    (jobs.catalog_counts_job, cat.CATALOG_COUNTS_SQL),
    (jobs.partition_sprawl_job, cat.PARTITION_SPRAWL_SQL),
    (jobs.resolve_grants_job, cat.RESOLVE_GRANTS_SQL),
    (jobs.privilege_report_job, cat.PRIVILEGE_REPORT_SQL),
    (jobs.grant_hygiene_job, cat.GRANT_HYGIENE_SQL),
]


@pytest.mark.parametrize("scale", ["0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, job, sql, scale):
    folder = tables_dir(scale)
    assert_same_rows(job(spark, folder), duck_rows(sql, folder))


def test_inventory_edge_cases(spark):
    tables = spark.createDataFrame([
        Row(tbl_id=1, bundle_id="b", cluster="c", db_name="d", tbl_name="t1", tbl_type="MANAGED_TABLE", location="hdfs://n/w/t1", db_location=None, partition_keys=[]),
        Row(tbl_id=2, bundle_id="b", cluster="c", db_name="d", tbl_name="T2", tbl_type="EXTERNAL_TABLE", location="hdfs://n/w/t2", db_location="hdfs://n/w", partition_keys=["dt", "region"]),
        Row(tbl_id=3, bundle_id="b", cluster="c", db_name="d", tbl_name="t3", tbl_type="MANAGED_TABLE", location="hdfs://n/w/t3", db_location=None, partition_keys=["dt"]),
        Row(tbl_id=4, bundle_id="b", cluster="c", db_name="d", tbl_name="v", tbl_type="VIRTUAL_VIEW", location=None, db_location=None, partition_keys=[]),
    ], "tbl_id long, bundle_id string, cluster string, db_name string, tbl_name string, tbl_type string, location string, db_location string, partition_keys array<string>")
    parts = spark.createDataFrame([Row(part_id=i, tbl_id=2, part_name=f"dt={i}/region=x") for i in range(3)])
    rows = {(r["tbl_id"], r["partition_key"]): (r["partition_count"], r["is_partitioned"]) for r in spark_rows(cat.metastore_inventory(tables, parts)).to_dict("records")}
    assert rows == {(1, None): (0, False), (2, "dt"): (3, True), (2, "region"): (3, True), (3, "dt"): (0, False), (4, None): (0, False)}
    counts = spark_rows(cat.catalog_counts(tables)).to_dict("records")
    assert counts == [{"bundle_id": "b", "cluster": "c", "tables": 3, "managed_tables": 2, "external_tables": 1, "views": 1}]


def test_role_without_group_gives_no_row(spark):
    grants = spark.createDataFrame([
        Row(grant_id=1, bundle_id="b", cluster="c", principal_type="ROLE", principal_name="r", groups=[], privilege_type="DB", scope="DATABASE",
            server_name="s", db_name="d", table_name=None, column_name=None, uri=None, component=None, resources=[], action="select", with_grant=False),
        Row(grant_id=2, bundle_id="b", cluster="c", principal_type="ROLE", principal_name="r2", groups=["g1", "g2"], privilege_type="GENERIC", scope=None,
            server_name=None, db_name=None, table_name=None, column_name=None, uri=None, component="kafka", resources=[Row(type="topic", name="t")], action="*", with_grant=False),
    ], "grant_id long, bundle_id string, cluster string, principal_type string, principal_name string, groups array<string>, privilege_type string, scope string, server_name string, db_name string, table_name string, column_name string, uri string, component string, resources array<struct<type:string,name:string>>, action string, with_grant boolean")
    rows = spark_rows(cat.privilege_report(grants)).to_dict("records")
    assert sorted(r["holder"] for r in rows) == ["g1", "g2"]
    assert all(r["path"] == "group_role_generic" and r["component"] == "KAFKA" and r["resource_name_0"] == "t" and r["resource_type_1"] is None for r in rows)
