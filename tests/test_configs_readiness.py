import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from estate.operators import readiness as rd
from estate.plans import jobs
from tests.support import  spark_rows, tables_dir


CFG = "bundle_id string, cluster string, service string, service_type string, scope string, name string, value string, default_value string, sensitive boolean"


def _configs(spark, rows):
    return spark.createDataFrame(rows, CFG)


def test_prerequisites_missing_capture_fails(spark):
    nodes = spark.createDataFrame([("h1", "N1.x", "b", "c"), ("h2", "n2.x", "b", "c")], "host_id string, hostname string, bundle_id string, cluster string")
    import datetime as dt
    outs = spark.createDataFrame([
        ("n1.x", "cat /proc/sys/vm/swappiness", "10\n", "", 0, dt.datetime(2026, 1, 1)),
        ("n1.x", "cat /proc/sys/vm/swappiness", " 1\n", "", 0, dt.datetime(2026, 1, 2)),
        ("n1.x", "getenforce", "Enforcing\n", "", 0, dt.datetime(2026, 1, 1)),
    ], "hostname string, command string, stdout string, stderr string, exit_code int, captured_at timestamp")
    got = {(r["host_id"], r["check"]): (r["observed"], r["passed"]) for r in rd.check_prerequisites(outs, nodes).collect()}
    assert got[("h1", "swappiness")] == ("1", True)
    assert got[("h1", "selinux")] == ("Enforcing", False)
    assert got[("h2", "swappiness")] == (None, False)
    assert len(got) == 8
    summary = {r["check"]: (r["hosts"], r["failed"], r["all_passed"]) for r in rd.readiness_summary(rd.check_prerequisites(outs, nodes)).collect()}
    assert summary["swappiness"] == (2, 1, False)


def test_versions_hand_case(spark):
    import datetime as dt
    ts = dt.datetime(2026, 1, 1)
    # made-up banners for the test
    outs = spark.createDataFrame([
        ("a", "java -version", "", 'openjdk version "11.0.19" 2023-04-18\n', 0, ts),
        ("a", "lsb_release -a", "Description:\tCentOS Linux release 7.9.2009 (Core)\nRelease:\t7.9.2009\n", "", 0, ts),
        ("b", "java -version", 'java version "1.8.0_181"\n', "", 0, ts),
        ("b", "lsb_release -a", "Description:\tUbuntu 20.04\nRelease:\t20.04\n", "", 0, ts),
        ("b", "python --version", "", "Python 2.7.5\n", 0, ts),
        ("c", "java -version", "", 'java version "11"\n', 0, ts),
    ], "hostname string, command string, stdout string, stderr string, exit_code int, captured_at timestamp")
    nodes = spark.createDataFrame([("h1", "A", [Row(role_name="hue-x", service_name="hue", service_type="HUE", role_type="HUE_SERVER", role_config_group=None)])],
                                  "host_id string, hostname string, roles array<struct<role_name:string,service_name:string,service_type:string,role_type:string,role_config_group:string>>")
    norm = {r["hostname"]: (r["java_vendor"], r["java_version"], r["java_major"], r["os_release"]) for r in rd.normalize_versions(outs).collect()}
    assert norm == {"a": ("openjdk", "11", 11, "7.9.2009"), "b": ("oracle", "1.8", 8, "20.04"), "c": ("oracle", "11", 11, None)}
    bad = sorted((r["hostname"], r["check"], r["observed"]) for r in rd.unsupported_versions(outs, nodes).collect())
    assert bad == [("a", "python", None), ("b", "os", "Ubuntu 20.04"), ("c", "java", "11"), ("c", "os", None)]


def test_check_run_and_security_have_rows(spark):
    folder = tables_dir("0.01")
    sec = spark_rows(jobs.security_settings_job(spark, folder))
    assert len(sec) > 0 and set(sec["category"]) <= {"TLS", "KERBEROS", "RPC_PROTECTION"}
    run = spark_rows(jobs.readiness_check_run_job(spark, folder))
    assert set(run["ready"]) <= {"yes", "no"} and len(run) > 0
    posture = spark_rows(jobs.security_posture_job(spark, folder))
    assert posture["bundle_id"].is_unique


def test_verdicts_cover_every_family_of_every_cluster(spark):
    errors = spark.createDataFrame(
        [("b1", "c1", "h1", "swappiness", "60"), ("b1", "c1", "h2", "swappiness", "30"), ("b1", "c1", "h1", "version_java", "11")],
        "bundle_id string, cluster string, subject string, check string, observed string",
    )
    clusters = spark.createDataFrame([("b1", "c1"), ("b1", "c2")], "bundle_id string, cluster string")
    got = {(r["cluster"], r["family"]): (r["errors"], r["ready"]) for r in rd.readiness_verdicts(errors, clusters).collect()}
    assert len(got) == 2 * len(rd.READINESS_FAMILIES)
    assert got[("c1", "swappiness")] == (2, "no") and got[("c1", "version")] == (1, "no")
    assert got[("c1", "selinux")] == (0, "yes") and all(v == (0, "yes") for (c, _), v in got.items() if c == "c2")


def test_check_run_rows_belong_to_their_family(spark):
    run = spark_rows(jobs.readiness_check_run_job(spark, tables_dir("odd")))
    with_check = run[run["check"].notna()]
    assert all(c.startswith(f) for c, f in zip(with_check["check"], with_check["family"]))
    per = with_check.groupby(["bundle_id", "cluster", "family"]).size().to_dict()
    for key, n in per.items():
        row = run[(run["bundle_id"] == key[0]) & (run["cluster"] == key[1]) & (run["family"] == key[2])].iloc[0]
        assert row["errors"] == n and row["ready"] == "no"


def test_database_version_banners(spark):
    banners = [
        "psql (PostgreSQL) 12.4",
        "PostgreSQL 9.6.20 on x86_64-pc-linux-gnu",
        "mysql  Ver 14.14 Distrib 5.7.33, for Linux (x86_64) using  EditLine wrapper",
        "mysql  Ver 8.0.26 for Linux on x86_64 (MySQL Community Server - GPL)",
        "mysql  Ver 15.1 Distrib 10.3.28-MariaDB, for Linux (x86_64) using readline 5.1",
        "sqlite 3.31",
    ]
    df = spark.createDataFrame([(b,) for b in banners], "banner string")
    got = [(r["v"]["vendor"], r["v"]["version"]) for r in df.select(rd.database_version(F.col("banner")).alias("v")).collect()]
    assert got == [("postgresql", "12"), ("postgresql", "9.6"), ("mysql", "5.7"), ("mysql", "8.0"), ("mariadb", "10.3"), (None, None)]
