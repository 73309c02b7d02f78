import os

import pytest
from pyspark.sql import functions as F

from estate.operators import sorting as srt
from estate.plans import jobs
from estate.sources import listing, sinks
from estate.streaming import ingest
from tests.support import assert_same_rows, duck_rows, spark_rows, tables_dir

@pytest.mark.parametrize("scale", ["0.01", "odd"])
def test_sort_and_validate(spark, scale):
    folder = tables_dir(scale)
    parts = spark_rows(jobs.global_sort_job(spark, folder))
    n = duck_rows("SELECT count(*) AS n FROM lineitem", folder)["n"][0]
    assert len(parts) == n
    assert set(parts["part"]) <= set(range(8))
    key = ["l_orderkey", "l_linenumber", "l_partkey", "l_suppkey"]
    ordered = parts.sort_values(["part", "row_in_part"])
    tuples = [tuple(-1 if v is None else v for v in t) for t in ordered[key].itertuples(index=False, name=None)]
    assert tuples == sorted(tuples)
    assert_same_rows(jobs.validate_sorted_job(spark, folder), duck_rows(srt.VALIDATE_SORTED_SQL, folder))


def test_large_parts_are_sorted_in_several_files(spark, scratch):
    path = os.path.join(scratch, "p")
    rows = spark.range(20_000).selectExpr("id * 7919 % 5000 AS k", "id AS v")
    srt.global_sort(rows, ["k"], 2, path, file_rows=1000)
    files = spark.read.parquet(path).groupBy("_metadata.file_path").count().collect()
    assert len(files) == 20 and max(r["count"] for r in files) < 3000
    parts = [tuple(r) for r in srt.read_sorted_parts(spark, path, ["k"]).select("part", "row_in_part", "k", "v").orderBy("part", "row_in_part").collect()]
    assert [r[2] for r in parts] == sorted(i * 7919 % 5000 for i in range(20_000)) and len({r[3] for r in parts}) == 20_000
    sizes = [sum(r[0] == i for r in parts) for i in (0, 1)]
    assert [r[:2] for r in parts] == [(i, row) for i in (0, 1) for row in range(1, sizes[i] + 1)] and min(sizes) > 5000


def test_validation_counts_violations(spark, scratch):
    rows = [(1, 1, 1, 1, 1.0), (3, 1, 1, 1, 1.0), (2, 1, 1, 1, 1.0)]
    df = spark.createDataFrame(rows, "l_orderkey long, l_linenumber int, l_partkey long, l_suppkey long, l_extendedprice double")
    df.coalesce(1).write.parquet(os.path.join(scratch, "p"))
    got = spark_rows(srt.validate_sorted(spark, os.path.join(scratch, "p"))).to_dict("records")[0]
    assert got == {"rows": 3, "violations": 1, "checksum": 6003}


def test_validation_covers_parts_of_several_files(spark, scratch):
    rows = spark.range(9000).selectExpr("id % 3000 AS l_orderkey", "1 AS l_linenumber", "id AS l_partkey", "id AS l_suppkey")
    total = sum(i % 3000 * 1000 + 1 for i in range(9000))
    srt.global_sort(rows, srt.SORT_KEY, 2, os.path.join(scratch, "p"), file_rows=500)
    assert spark.read.parquet(os.path.join(scratch, "p")).select("_metadata.file_path").distinct().count() > 10
    assert tuple(srt.validate_sorted(spark, os.path.join(scratch, "p")).first()) == (9000, 0, total)
    # the same rows in files by falling key: every seam between two files is a violation
    falling = rows.repartitionByRange(6, F.desc("l_orderkey")).withColumn("part", F.floor(F.spark_partition_id() / 3))
    falling.sortWithinPartitions("part", *srt.SORT_KEY).write.partitionBy("part").parquet(os.path.join(scratch, "q"))
    assert tuple(srt.validate_sorted(spark, os.path.join(scratch, "q")).first()) == (9000, 5, total)


@pytest.mark.parametrize("split_bytes", [1024, 128 * 1024 * 1024])
def test_validation_is_the_same_for_any_split(spark, scratch, split_bytes):
    # part 0 is (1, 3, 2, 2, ...), part 1 is (1, 5, 4, ...): drops inside parts and across the part
    # boundary count whether a pair falls inside one read split or across two
    head = [(1, 1, 1, 1, 1.0), (3, 1, 1, 1, 1.0), (2, 1, 1, 1, 1.0)] + [(2, 1, 1, 1, 1.0)] * 300
    tail = [(1, 1, 1, 1, 1.0), (5, 1, None, 1, 1.0), (4, 2, 1, 1, 1.0)] + [(6, 1, 1, 1, 1.0)] * 300
    schema = "l_orderkey long, l_linenumber int, l_partkey long, l_suppkey long, l_extendedprice double"
    path = os.path.join(scratch, "p")
    df = spark.createDataFrame(spark.sparkContext.parallelize(head + tail, 2), schema)
    df.write.option("parquet.block.size", 2048).option("parquet.page.size", 512).parquet(path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    try:
        got = spark_rows(srt.validate_sorted(spark, path)).to_dict("records")[0]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == {"rows": 606, "violations": 3, "checksum": sum(k * 1000 + n for k, n, *_ in head + tail)}


@pytest.mark.parametrize("scale", ["0.01", "odd"])
def test_partitioned_keyed_ingest(spark, scale):
    folder = tables_dir(scale)
    assert_same_rows(jobs.write_partitioned_job(spark, folder), duck_rows(sinks.WRITE_PARTITIONED_SQL, folder))
    assert_same_rows(jobs.write_keyed_job(spark, folder), duck_rows(sinks.WRITE_KEYED_SQL, folder))
    assert_same_rows(jobs.fs_listing_ingest_job(spark, folder), duck_rows(listing.FS_LISTING_INGEST_SQL, folder))
    assert_same_rows(jobs.metric_points_ingest_job(spark, folder), duck_rows(ingest.METRIC_POINTS_INGEST_SQL, folder))


def test_ingest_rerun_adds_nothing(spark, scratch):
    folder = tables_dir("odd")
    table, quarantine = os.path.join(scratch, "h"), os.path.join(scratch, "q")
    first = ingest.ingest_metric_points(spark, folder, table, quarantine, os.path.join(scratch, "c1"), pattern="metric_points.parquet").count()
    # a fresh checkpoint re-reads the same files; existing rows are not added again
    again = ingest.ingest_metric_points(spark, folder, table, quarantine, os.path.join(scratch, "c2"), pattern="metric_points.parquet").count()
    assert first == again


def test_points_in_several_files_are_ingested(spark, scratch):
    points = spark.read.parquet(os.path.join(tables_dir("odd"), "metric_points.parquet"))
    points.repartition(3).write.parquet(os.path.join(scratch, "metric_points.parquet"))
    assert_same_rows(jobs.metric_points_ingest_job(spark, scratch), duck_rows(ingest.METRIC_POINTS_INGEST_SQL, tables_dir("odd")))


def test_listing_reload_replaces_bundle(spark, scratch):
    fs = spark.read.parquet(os.path.join(tables_dir("0.01"), "fs_entries.parquet"))
    table = os.path.join(scratch, "t")
    n1 = listing.fs_listing_ingest(fs, table, os.path.join(scratch, "q")).count()
    n2 = listing.fs_listing_ingest(fs, table, os.path.join(scratch, "q")).count()
    assert n1 == n2


def test_reports_overwrite(spark):
    folder = tables_dir("0.01")
    cat = spark_rows(jobs.write_reports_job(spark, folder))
    assert set(cat["report"]) == {"directory_rollup", "modification_histogram", "storage_by_owner"}
    expected = spark_rows(jobs.storage_by_owner_job(spark, folder)).groupby("cluster").size().to_dict()
    got = {r["cluster"]: r["rows"] for r in cat.to_dict("records") if r["report"] == "storage_by_owner"}
    assert got == expected
    built = spark_rows(jobs.discovery_report_build_job(spark, folder))
    assert {"nodes", "configs", "grants", "clusters", "metastore"} <= set(built["report"])


def test_listing_quarantine_is_replaced_on_reload(spark, scratch):
    from pyspark.sql import Row

    # made-up listing rows for the test: one valid, two invalid
    rows = [
        Row(bundle_id="b", cluster="c", path="/ok", replication=3, mtime=None, atime=None, block_size=1, blocks=1, size=1, owner="u", grp="g", permission="p"),
        Row(bundle_id="b", cluster="c", path="rel", replication=3, mtime=None, atime=None, block_size=1, blocks=1, size=1, owner="u", grp="g", permission="p"),
        Row(bundle_id="b", cluster="c", path="/neg", replication=3, mtime=None, atime=None, block_size=1, blocks=1, size=-5, owner="u", grp="g", permission="p"),
    ]
    schema = ("bundle_id string, cluster string, path string, replication int, mtime timestamp, atime timestamp, "
              "block_size long, blocks long, size long, owner string, grp string, permission string")
    df = spark.createDataFrame(rows, schema)
    table, quarantine = os.path.join(scratch, "t"), os.path.join(scratch, "q")
    for _ in range(2):
        assert [r["path"] for r in listing.fs_listing_ingest(df, table, quarantine).collect()] == ["/ok"]
    reasons = sorted(r["reason"] for r in spark.read.parquet(quarantine).collect())
    assert reasons == ["negative size", "path not absolute"]


def test_command_line_runner(spark, scratch):
    from estate.plans import run

    assert "directory_rollup" in run.job_names() and "discovery_report_build" in run.job_names()
    out = os.path.join(scratch, "rollup")
    assert run.main(["--job", "directory_rollup", "--tables", tables_dir("0.001"), "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.count() == jobs.directory_rollup_job(spark, tables_dir("0.001")).count()
    with pytest.raises(Exception):
        run.main(["--job", "directory_rollup", "--tables", tables_dir("0.001"), "--out", out])


def test_report_sink_replaces_only_when_asked(spark, scratch):
    df = spark.createDataFrame([("c1", 1), ("c2", 2)], "cluster string, n int")
    first = sinks.write_reports({"r": df}, scratch)
    with pytest.raises(Exception):
        sinks.write_reports({"r": df}, scratch)
    again = sinks.write_reports({"r": df.where("n = 1")}, scratch, replace=True)
    assert first == again
    assert [(r["report"], r["cluster"], r["rows"]) for r in sinks.report_catalog(spark, again, {"r": df}).collect()] == [("r", "c1", 1)]
