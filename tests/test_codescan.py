import pytest
from pyspark.sql import Row

from estate.operators import codescan as cs
from estate.plans import jobs
from tests.support import assert_same_rows, duck_rows, spark_rows, tables_dir

CASES = [
    (jobs.read_script_lines_job, cs.READ_SCRIPT_LINES_SQL),
    (jobs.set_statements_job, cs.SET_STATEMENTS_SQL),
    (jobs.scan_table_ddl_job, cs.SCAN_TABLE_DDL_SQL),
]


@pytest.mark.parametrize("scale", ["0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, job, sql, scale):
    folder = tables_dir(scale)
    assert_same_rows(job(spark, folder), duck_rows(sql, folder))


def _scripts(spark, texts):
    return spark.createDataFrame([Row(script_path=p, text=t) for p, t in texts])


def test_lines_edge_cases(spark):
    s = _scripts(spark, [("a.hql", "x\r\ny\n\nz\n"), ("b.properties", "k=v"), ("c.hql", ""), ("d.txt", "ignored\n")])
    got = sorted((r["script_path"], r["line_number"], r["line"]) for r in cs.read_script_lines(s).collect())
    assert got == [("a.hql", 1, "x"), ("a.hql", 2, "y"), ("a.hql", 3, ""), ("a.hql", 4, "z"), ("b.properties", 1, "k=v")]


def test_set_statements(spark):
    s = _scripts(spark, [("a.hql", "SET a.b = 1;\nset c=d\n  SET e=f;\ng=h\nSeT  k  =  v w ;;\nSET x\n")])
    got = sorted((r["line_number"], r["key"], r["value"]) for r in cs.set_statements(cs.read_script_lines(s)).collect())
    assert got == [(1, "a.b", "1"), (2, "c", "d"), (5, "k", "v w ;")]


def test_table_ddl_across_lines(spark):
    text = "-- CREATE TABLE a.b in a comment\nCREATE EXTERNAL\n  TABLE IF NOT EXISTS db1.t1 (\n x int);\ndrop table if exists db2.t2;\nALTER TABLE `db3`.`t3` ADD x;\nalter\ttable db4.t4 rename;"
    got = sorted((r["line_number"], r["operation"], r["table_name"]) for r in cs.scan_table_ddl(_scripts(spark, [("a.hql", text)])).collect())
    assert got == [(1, "CREATE", "`a.b`"), (2, "CREATE", "`db1.t1`"), (5, "DROP", "`db2.t2`"), (7, "ALTER", "`db4.t4`")]


def test_report_has_all_passes(spark):
    folder = tables_dir("0.01")
    rep = spark_rows(jobs.script_scan_report_job(spark, folder))
    assert list(rep.columns) == ["file_name", "line_number", "problematic_search", "recommendation"]
    n_lines = spark_rows(jobs.scan_settings_job(spark, folder)).shape[0] + spark_rows(jobs.scan_expressions_job(spark, folder)).shape[0]
    n_ddl = spark_rows(jobs.scan_table_ddl_job(spark, folder)).shape[0]
    assert rep.shape[0] == n_lines + n_ddl


def test_many_statements_in_one_script(spark):
    text = "\n".join(["-- note", "drop table if exists a.b; ALTER\nTABLE c.d", "create\x01 table x.y", "CREATE external table e.f_1 (n int)"] * 20_000)
    rows = spark.createDataFrame([("big", text), ("none", ""), ("null", None)], "script_path string, text string")
    found = cs.scan_table_ddl(rows).orderBy("line_number", "operation").collect()
    assert len(found) == 60_000
    assert [tuple(r)[1:] for r in found[:3]] == [(2, "ALTER", "`c.d`"), (2, "DROP", "`a.b`"), (5, "CREATE", "`e.f_1`")]
    assert found[-1]["line_number"] == 100_000
