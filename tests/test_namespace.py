import datetime as dt

import pytest
from pyspark.sql import Row

from estate.operators import namespace as ns
from estate.plans import jobs
from tests.support import assert_same_rows, duck_rows, spark_rows, tables_dir

CASES = [
    (jobs.classify_entries_job, ns.CLASSIFY_ENTRIES_SQL),
    (jobs.directory_rollup_job, ns.DIRECTORY_ROLLUP_SQL),
    (jobs.modification_histogram_job, ns.MODIFICATION_HISTOGRAM_SQL),
    (jobs.storage_by_owner_job, ns.STORAGE_BY_OWNER_SQL),
    (jobs.cold_data_report_job, ns.COLD_DATA_REPORT_SQL),
    (jobs.quota_usage_job, ns.QUOTA_USAGE_SQL),
    (jobs.largest_paths_job, ns.LARGEST_PATHS_SQL),
    (jobs.plan_incremental_copy_job, ns.PLAN_INCREMENTAL_COPY_SQL),
    (jobs.select_history_files_job, ns.SELECT_HISTORY_FILES_SQL),
    (jobs.table_storage_footprint_job, ns.TABLE_STORAGE_FOOTPRINT_SQL),
    (jobs.stale_tables_job, ns.STALE_TABLES_SQL),
    (jobs.small_file_hotspots_job, ns.SMALL_FILE_HOTSPOTS_SQL),
    (jobs.storage_growth_job, ns.STORAGE_GROWTH_SQL),
]


@pytest.mark.parametrize("scale", ["0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, job, sql, scale):
    folder = tables_dir(scale)
    assert_same_rows(job(spark, folder), duck_rows(sql, folder))


def _listing(spark, rows):
    return spark.createDataFrame(
        [Row(bundle_id="b", cluster="c", path=p, replication=r, mtime=dt.datetime(2026, 1, 1), atime=dt.datetime(2026, 1, 1),
             block_size=bs, blocks=bl, size=s, owner="o", grp="g", permission="x") for p, r, bs, bl, s in rows]
    )


def test_rollup_hand_case(spark):
    listing = _listing(spark, [
        ("/", 0, 0, 0, 0), ("/a", 0, 0, 0, 0), ("/a/b", 0, 0, 0, 0), ("/e", 0, 0, 0, 0),
        ("/a/x", 3, 1000, 1, 1000), ("/a/b/y", 3, 1000, 1, 50), ("/a/b/z", 3, 1000, 0, 0),
        ("/a/x", 3, 1000, 1, 1000),  # a repeated capture row counts once
    ])
    got = {r["path"]: r for r in spark_rows(ns.directory_rollup(listing, 3)).to_dict("records")}
    assert set(got) == {"/", "/a", "/a/b", "/e"}
    assert (got["/"]["total_bytes"], got["/"]["file_count"], got["/"]["dir_count"], got["/"]["small_files"],
            got["/"]["small_files_10"], got["/"]["small_files_1000"], got["/"]["avg_file_size"]) == (1050, 3, 3, 2, 2, 1, 350.0)
    assert (got["/a"]["total_blocks"], got["/a"]["dir_count"]) == (2, 1)
    assert got["/e"]["file_count"] == 0 and got["/e"]["avg_file_size"] != got["/e"]["avg_file_size"] or got["/e"]["avg_file_size"] is None
    assert (got["/a/b"]["depth"], got["/a/b"]["total_bytes"], got["/a/b"]["file_count"], got["/a/b"]["avg_file_size"]) == (2, 50, 2, 25.0)
    shallow = {r["path"] for r in spark_rows(ns.directory_rollup(listing, 1)).to_dict("records")}
    assert shallow == {"/", "/a", "/e"}


def test_rollup_prefix_siblings_are_not_descendants(spark):
    listing = _listing(spark, [
        ("/", 0, 0, 0, 0), ("/feed1", 0, 0, 0, 0), ("/feed10", 0, 0, 0, 0),
        ("/feed10/f", 3, 100, 1, 7), ("/feed1/g, h", 3, 100, 1, 5),
    ])
    got = {r["path"]: r["total_bytes"] for r in spark_rows(ns.directory_rollup(listing, 3)).to_dict("records")}
    assert got == {"/": 12, "/feed1": 5, "/feed10": 7}


def test_rollup_does_not_depend_on_partitioning(spark):
    listing = spark.read.parquet(tables_dir("0.01") + "/fs_entries.parquet")
    a = spark_rows(ns.directory_rollup(listing.repartition(1)))
    b = spark_rows(ns.directory_rollup(listing.repartition(13)))
    from tests.support import canonical_rows, same_rows
    assert same_rows(canonical_rows(a), canonical_rows(b))


def test_history_manifest_for_every_engine(spark):
    import datetime as dt

    from estate.operators import namespace as ns

    # made-up listing rows for the test
    rows = [
        ("/mr-history/done/2026/11/30/job_1.jhist", 3, 10), ("/mr-history/done/2026/10/01/job_2.jhist", 3, 10),
        ("/mr-history/done/2026/02/30/job_3.jhist", 3, 10), ("/mr-history/done/2026/11/30", 0, 0),
        ("/tez/dag_data/date=2026-11-29/d1", 3, 5), ("/tez/other/date=2026-11-29/d2", 3, 5),
        ("/hive/date=2026-11-02/q1", 3, 7), ("/hive/date=2026-10-31/q2", 3, 7),
        ("/spark/app-1", 3, 0), ("/impala/profile-1", 3, 0), ("/impala/profile-2", 3, 9),
    ]
    df = spark.createDataFrame([("b", "c", p, r, s) for p, r, s in rows], "bundle_id string, cluster string, path string, replication int, size long")
    got = ns.select_history_files(
        df, as_of=dt.date(2026, 11, 30), days=30, tez_root="/tez", hive_root="/hive", spark_root="/spark", impala_root="/impala/"
    )
    found = sorted((r["path"], r["engine"], r["folder_date"]) for r in got.collect())
    assert found == [
        ("/hive/date=2026-11-02/q1", "hive", dt.date(2026, 11, 2)),
        ("/impala/profile-2", "impala", None),
        ("/mr-history/done/2026/11/30/job_1.jhist", "mapreduce", dt.date(2026, 11, 30)),
        ("/spark/app-1", "spark", None),
        ("/tez/dag_data/date=2026-11-29/d1", "tez", dt.date(2026, 11, 29)),
    ]
    every = ns.select_history_files(df, days=None).select("path").collect()
    assert sorted(r[0] for r in every) == ["/mr-history/done/2026/10/01/job_2.jhist", "/mr-history/done/2026/11/30/job_1.jhist"]


@pytest.mark.parametrize("scale", ["0.01", "odd"])
def test_rollup_laws(spark, scale):
    folder = tables_dir(scale)
    r = spark_rows(jobs.directory_rollup_job(spark, folder))
    files = duck_rows(
        "SELECT bundle_id, cluster, count(*) AS n FROM (SELECT DISTINCT ON (bundle_id, cluster, path) * FROM fs_entries) "
        "WHERE replication > 0 GROUP BY ALL", folder,
    )
    roots = r[r["path"] == "/"].set_index(["bundle_id", "cluster"])["file_count"].to_dict()
    assert roots == {(b, c): n for b, c, n in files.itertuples(index=False)}
    # a directory's totals are its direct children's totals plus the children themselves
    by_path = r.set_index(["bundle_id", "cluster", "path"])
    kids = r[r["depth"] == 3].copy()
    kids["parent"] = kids["path"].str.rsplit("/", n=1).str[0]
    for (b, c, parent), g in list(kids.groupby(["bundle_id", "cluster", "parent"]))[:50]:
        total = by_path.loc[(b, c, parent)]
        assert total["dir_count"] >= len(g) + g["dir_count"].sum()
        assert total["total_bytes"] >= g["total_bytes"].sum()
