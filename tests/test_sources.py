import gzip
import os

from pyspark.sql import functions as F

from estate.sources import bundle_json, extracts, listing


def _write(path, text, compress=False):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = text.encode("utf-8")
    if compress:
        with gzip.open(path, "wb") as f:
            f.write(data)
    else:
        with open(path, "wb") as f:
            f.write(data)


def test_folder_value_plain_and_partition_style(spark):
    df = spark.createDataFrame([("cluster=prod",), ("prod",), ("bundle_id=x",), ("a%20b",)], "seg string")
    got = [r[0] for r in df.select(bundle_json.folder_value(F.col("seg"), "cluster")).collect()]
    assert got == ["prod", "prod", "bundle_id=x", "a b"]


def test_listing_merges_commas_into_the_path(spark, scratch):
    # made-up listing lines for the test
    lines = [
        listing.LISTING_HEADER,
        "/data/a,b,c.csv,3,2026-01-02 03:04:05.000000,2026-01-02 03:04:05.123456,134217728,1,10,-rw-r--r--,alice,staff",
        "/data/plain,0,2026-01-02 03:04:05.000000,2026-01-02 03:04:05.000000,0,0,0,drwxr-xr-x,,",
        "/data/bad,x,2026-01-02 03:04:05.000000,2026-01-02 03:04:05.000000,0,0,0,drwxr-xr-x,bob,staff",
    ]
    _write(os.path.join(scratch, "b1", "c1", "part-0.txt"), "\n".join(lines) + "\n")
    _write(os.path.join(scratch, "bundle_id=b2", "cluster=c2", "part-0.txt"), "\n".join(lines[:2]) + "\n")
    checked = listing.read_fs_listing_checked(spark, scratch)
    assert listing.count_unparsed_lines(checked) == 1
    rows = {(r["bundle_id"], r["cluster"], r["path"]): r for r in listing.read_fs_listing(spark, scratch).collect()}
    assert set(rows) == {("b1", "c1", "/data/a,b,c.csv"), ("b1", "c1", "/data/plain"), ("b1", "c1", "/data/bad"), ("b2", "c2", "/data/a,b,c.csv")}
    first = rows[("b1", "c1", "/data/a,b,c.csv")]
    assert first["replication"] == 3 and first["size"] == 10 and first["owner"] == "alice" and first["atime"].microsecond == 123456
    assert rows[("b1", "c1", "/data/plain")]["owner"] is None and rows[("b1", "c1", "/data/bad")]["replication"] is None


def test_extracts_take_scope_from_the_path_and_drop_headers(spark, scratch):
    # made-up metastore extract for the test
    head = "tbl_id,db_name,tbl_name,tbl_type,owner,location,db_location\n"
    _write(os.path.join(scratch, "b1", "c1", "metastore.csv"), head + '1,db,"t,1",MANAGED_TABLE,hive,,/wh\n')
    _write(os.path.join(scratch, "bundle_id=b1", "cluster=c2", "metastore.csv"), head + '2,db,"say ""hi""",VIRTUAL_VIEW,ann,,\n')
    got = sorted(tuple(r) for r in extracts.merge_extracts(spark, scratch, "*.csv").select("bundle_id", "cluster", "tbl_id", "tbl_name", "location", "db_location").collect())
    assert got == [("b1", "c1", 1, "t,1", None, "/wh"), ("b1", "c2", 2, 'say "hi"', None, None)]


def test_listing_can_skip_lines_with_surplus_cells(spark, scratch):
    # made-up listing lines for the test
    lines = [
        "/a,b,1,2026-01-02 03:04:05.000000,2026-01-02 03:04:05.000000,1,1,1,-rw-r--r--,u,g",
        "/c,1,2026-01-02 03:04:05.000000,2026-01-02 03:04:05.000000,1,1,1,-rw-r--r--,u,g",
    ]
    _write(os.path.join(scratch, "b", "c", "part-0.txt"), "\n".join(lines) + "\n")
    assert sorted(r["path"] for r in listing.read_fs_listing(spark, scratch).collect()) == ["/a,b", "/c"]
    assert [r["path"] for r in listing.read_fs_listing(spark, scratch, on_surplus="skip").collect()] == ["/c"]


def test_listing_lines_are_split_once(spark, scratch):
    # made-up listing lines for the test: one twice, one empty, one too short, one with a bad time
    good = "/a,1,2026-01-02 03:04:05.000000,2026-01-02 03:04:05.000000,1,1,1,-rw-r--r--,u,g"
    lines = [listing.LISTING_HEADER, good, good, "", "/b,1", good.replace("2026-01-02", "soon", 1)]
    _write(os.path.join(scratch, "b", "c", "part-0.txt"), "\n".join(lines) + "\n")
    rows = listing.read_fs_listing(spark, scratch)
    assert sorted((str(r["path"]), r["mtime"] is None) for r in rows.collect()) == [
        ("/a", False), ("/a", False), ("/a", True), ("None", True), ("None", True)]
    checked = listing.read_fs_listing_checked(spark, scratch)
    assert listing.count_unparsed_lines(checked) == 3 and listing.count_unparsed_lines(checked.where("false")) == 0
    for df in (rows, checked):
        assert df._jdf.queryExecution().optimizedPlan().toString().count("split(value") == 1
