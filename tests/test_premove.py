"""Checks and plans made before a move: probes, databases, outages, differences, copy tasks and checksums.

Captures, hosts and outputs are made up for the tests.
"""

import datetime as dt
import zlib

import pytest
from pyspark.sql import functions as F

from estate.operators import checksums, namespace, probes
NOON = dt.datetime(2026, 1, 1, 12)
PROBE = "hostname string, command string, exit_code int, stdout string, captured_at timestamp"


def test_host_probes_are_judged(spark):
    chains = "Chain INPUT (policy ACCEPT)\ntarget  prot\n\nChain FORWARD (policy ACCEPT) \r\nChain OUTPUT (policy ACCEPT)\n"
    outputs = [
        ("N1", "iptables -L", 0, chains, NOON), ("n1", "xfs_info", 0, "naming ftype=1\nnaming ftype=0", NOON),
        ("n1", "rpm -qa", 0, "nfs-utils-1.3", NOON), ("n1", "rpm -qa", 0, "other", NOON), ("n1", "rpm -qa", 0, "nfs-utils", NOON - dt.timedelta(1)),
        ("n1", "lshw -c storage -c disk", 0, "disk", NOON), ("n1", "lshw -c storage -c disk", 1, "", NOON + dt.timedelta(1)),
        ("n2", "iptables -L", 0, chains + "DROP all", NOON), ("n2", "xfs_info", 0, "", NOON), ("n2", "lshw -c storage -c disk", 0, "an NFS mount", NOON),
    ]
    nodes = spark.createDataFrame([("1", "b", "c", "n1"), ("2", "b", None, "N2")], "host_id string, bundle_id string, cluster string, hostname string")
    found = probes.compute_host_check(nodes, spark.createDataFrame(outputs, PROBE)).where("passed").collect()
    assert {(r["host_id"], r["check"]) for r in found} == {("1", "packet_filter"), ("1", "disks"), ("2", "ftype")}


def test_database_banners_are_judged(spark):
    managers = {"a": ("POSTGRESQL", "P"), "b": ("MYSQL", "m"), "c": ("ORACLE", "m"), "d": ("POSTGRESQL", "none"), "e": (None, None)}
    settings = [(b, n, v, None) for b, both in managers.items() for n, v in zip(("DATABASE_TYPE", "DATABASE_HOST"), both)]
    outputs = [
        ("p", "postgres --version", 0, "postgres (PostgreSQL) 14.2", NOON), ("p", "grep ssl postgresql.conf", 0, "#ssl = off\n ssl = on ", NOON),
        ("m", "mysql -V", 0, "mysql  Ver 15.1 Distrib 10.6.5-MariaDB", NOON), ("m", "mysql -V", 0, "mysql  Ver 8.0.26 for Linux", NOON + dt.timedelta(1)),
    ]
    rows = probes.database_check(
        spark.createDataFrame(settings, "bundle_id string, name string, value string, default_value string"), spark.createDataFrame(outputs, PROBE)
    ).orderBy("bundle_id").collect()
    assert [tuple(r)[3:] for r in rows] == [("14", True, True), ("8.0", True, None), (None, None, None), (None, False, False), (None, None, None)]


def test_copy_tasks_share_bytes_evenly(spark):
    sizes = [0, 1, 5000, 3, 3, *range(400)]
    files = [("b", "c", f"/f{i}", 1, n) for i, n in enumerate(sizes)] + [("b", "c", "/f2", 1, 5000), ("b", "c", "/", 0, 0), ("b", "empty", "/x", 1, 0)]
    listing = spark.createDataFrame(files, "bundle_id string, cluster string, path string, block_size long, size long")
    for buckets in (1, 64):
        found = namespace.copy_task_lists(listing, buckets=buckets)
        assert found.count() == len(sizes) + 1 and found.where("task not between 1 and 8").count() == 0
        totals = {r["task"]: r["bytes"] for r in found.where("cluster = 'c'").groupBy("task").agg(F.sum("size").alias("bytes")).collect()}
        assert all(abs(totals.get(t, 0) - sum(sizes) / 8) <= 5000 for t in range(1, 9))


def test_file_checksums_do_not_depend_on_block_size(spark):
    data = bytes(range(256)) * 40 + b"end"
    cut = lambda size: [(i, data[i : i + size]) for i in range(0, len(data), size)]
    rows = [("b", f"c{size}", "/f", at, len(part), zlib.crc32(part)) for size in (1000, 4096, 20_000) for at, part in cut(size)]
    rows += [rows[0], ("b", "gap", "/f", 5, 3, 1), ("b", "unknown", "/f", 0, 3, None)]
    blocks = spark.createDataFrame(rows, "bundle_id string, cluster string, path string, offset long, length long, crc long")
    found = {r["cluster"]: r["checksum"] for r in checksums.file_checksums(blocks, checksums.CRC32).collect()}
    assert found == dict.fromkeys(["c1000", "c4096", "c20000"], zlib.crc32(data)) | {"gap": None, "unknown": None}


def test_files_of_equal_size_are_copied_if_checksums_differ(spark):
    rows = [("prod-core", "/same", 7), ("dr-replica", "/same", 7), ("prod-core", "/other", 7), ("dr-replica", "/other", 8),
            ("prod-core", "/unknown", 7), ("dr-replica", "/unknown", None)]
    listing = spark.createDataFrame([("b", c, p, 3, 100, k) for c, p, k in rows], "bundle_id string, cluster string, path string, replication int, size long, checksum long")
    assert [tuple(r) for r in namespace.plan_incremental_copy(listing).collect()] == [("b", "/other", 100, "changed")]
    assert namespace.plan_incremental_copy(listing.drop("checksum")).count() == 0
