"""Hand-built cases for captures that are truncated, reloaded, oddly named or very large."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from estate.operators import catalog, readiness
from estate.operators.sorting import _as_long
from estate.operators.warehouse import write_delimited
from estate.sources import listing, sinks
from estate.sources.bundle_json import read_bundle_json



def test_short_and_blank_listing_lines_are_counted(spark, tmp_path):
    folder = tmp_path / "b1" / "c1"
    folder.mkdir(parents=True)
    whole = "/a,3,2026-01-01 00:00:00.000000,2026-01-01 00:00:00.000000,1,1,5,rw,o,g"
    (folder / "part.csv").write_text(f"{listing.LISTING_HEADER}\n{whole}\n\n/b,3\n/c,d,3{whole[4:]}\n")
    rows = listing.read_fs_listing_checked(spark, str(tmp_path))
    assert listing.count_unparsed_lines(rows) == 2
    assert sorted(r["path"] for r in rows.where("not bad_cells").collect()) == ["/a", "/c,d"]


def entry(cluster, path, size=1):
    now = dt.datetime(2026, 1, 1)
    return ("b", cluster, path, 1, now, now, 1, 1, size, None, None, None)


def test_reload_replaces_the_whole_bundle(spark, scratch):
    schema = "bundle_id string, cluster string, path string, replication int, mtime timestamp, atime timestamp, block_size long, blocks long, size long, owner string, grp string, permission string"
    table, quarantine = scratch + "/table", scratch + "/quarantine"
    other = spark.createDataFrame([("x'y", *entry("c1", "/o")[1:])], schema)
    listing.fs_listing_ingest(other, table, quarantine)
    first = spark.createDataFrame([entry("c1", "/a"), entry("c2", "/b"), entry("c1", "bad", 5)], schema)
    assert listing.fs_listing_ingest(first, table, quarantine).count() == 3
    assert spark.read.parquet(quarantine).count() == 1
    again = listing.fs_listing_ingest(spark.createDataFrame([entry("c1", "/new")], schema), table, quarantine)
    assert sorted((r["bundle_id"], r["cluster"], r["path"]) for r in again.collect()) == [("b", "c1", "/new"), ("x'y", "c1", "/o")]
    assert spark.read.schema("path string").parquet(quarantine).count() == 0
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("listing_")]


def test_reports_keep_names_and_may_be_empty(spark, scratch):
    rows = spark.createDataFrame([("007", 1), ("1e3", 2), ("1e3", 3)], "cluster string, n int")
    reports = {"full": rows, "empty": rows.where("n > 9")}
    found = sinks.report_catalog(spark, sinks.write_reports(reports, scratch), reports).collect()
    assert sorted(tuple(r) for r in found) == [("full", "007", 1), ("full", "1e3", 2)]


@pytest.mark.parametrize("name", ["a+b", "p:q", "x y", "50%", "ü"])
def test_folder_names_are_read_exactly(spark, tmp_path, name):
    spark.createDataFrame([("b", name, 1)], "bundle_id string, cluster string, n int").write.partitionBy("bundle_id", "cluster").json(str(tmp_path / "hive"))
    (tmp_path / "plain" / "b" / name).mkdir(parents=True)
    (tmp_path / "plain" / "b" / name / "doc.json").write_text('{"n": 1}')
    for kind in ("hive", "plain"):
        assert [tuple(r) for r in read_bundle_json(spark, str(tmp_path / kind), "n int").collect()] == [("b", name, 1)]


def test_delimited_text_keeps_outer_spaces(spark, scratch):
    write_delimited(spark.createDataFrame([(" x ",)], "t string"), scratch + "/out")
    assert [r["value"] for r in spark.read.text(scratch + "/out").collect() if "x" in r["value"]] == [" x "]


def test_checksum_wraps_like_64_bit_addition(spark):
    totals = [0, -5, 2**63 - 1, 2**63, 2**64 + 7, 3 * 2**64 - 1]
    rows = spark.createDataFrame([(str(t),) for t in totals], "t string").select(_as_long(F.col("t").cast("decimal(38,0)")).alias("v")).collect()
    assert [r["v"] for r in rows] == [(t + 2**63) % 2**64 - 2**63 for t in totals]


def test_generic_grant_to_a_user_shows_its_resources(spark):
    grant = (1, "b", "c", "USER", "ann", [], "GENERIC", "TOPIC", "s", "d", "t", None, None, "kafka", [("topic", "logs")], "read", False)
    schema = ("grant_id long, bundle_id string, cluster string, principal_type string, principal_name string, groups array<string>, privilege_type string,"
              " scope string, server_name string, db_name string, table_name string, column_name string, uri string, component string,"
              " resources array<struct<type string, name string>>, action string, with_grant boolean")
    row = catalog.privilege_report(spark.createDataFrame([grant], schema)).first()
    assert (row["path"], row["resource_type_0"], row["resource_name_0"], row["db_name"]) == ("user_db", "topic", "logs", None)


# A line that each rewritten rule must find, and one that it must leave.
LINES = {
    "date with a zero part": ["'2020-00-10'", "'0000-00-00 00:00:00'", "'2020-10-00'", "!'2020-10-10'", "!'2020-10-01'"],
    "integer text with outer spaces": ["cast(' 12' as int)", "CAST('7 ' AS BIGINT)", "!cast('12' as int)", "!cast(' a ' as int)"],
    "decimal as text": ["cast(cast(1.5 as decimal(5, 3)) as string)", "!cast(1.5 as decimal(5, 3))"],
    "cast numeric to timestamp": ["cast(5 as timestamp)", "!cast(x as timestamp)"],
    "length of double": ["length(1.5)", "!length(a)"],
}


def test_findings_without_a_cluster_are_kept(spark):
    errors = spark.createDataFrame([("b", None, "h", "firewall", "on")], "bundle_id string, cluster string, subject string, check string, observed string")
    verdicts = readiness.readiness_verdicts(errors, errors.select("bundle_id", "cluster"))
    assert {r["family"]: r["errors"] for r in verdicts.collect() if r["errors"]} == {"firewall": 1}
