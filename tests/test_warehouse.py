import pytest
from pyspark.sql import Row

from estate.operators import warehouse as wh
from estate.plans import jobs
from tests.support import assert_same_rows, duck_rows, spark_rows, tables_dir

CASES = [
    (jobs.filter_rows_job, wh.FILTER_ROWS_SQL),
    (jobs.grep_lines_job, wh.GREP_LINES_SQL),
    (jobs.year_view_job, wh.YEAR_VIEW_SQL),
    (jobs.count_by_job, wh.COUNT_BY_SQL),
    (jobs.grouped_totals_job, wh.GROUPED_TOTALS_SQL),
    (jobs.rows_at_group_max_job, wh.ROWS_AT_GROUP_MAX_SQL),
    (jobs.partition_total_job, wh.PARTITION_TOTAL_SQL),
    (jobs.running_total_job, wh.RUNNING_TOTAL_SQL),
    (jobs.rank_within_job, wh.RANK_WITHIN_SQL),
    (jobs.top_k_job, wh.TOP_K_SQL),
    (jobs.numeric_histogram_exact_job, wh.NUMERIC_HISTOGRAM_EXACT_SQL),
    (jobs.word_count_job, wh.WORD_COUNT_SQL),
    (jobs.word_count_spaces_job, wh.WORD_COUNT_SPACES_SQL),
]


@pytest.mark.parametrize("scale", ["0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, job, sql, scale):
    folder = tables_dir(scale)
    assert_same_rows(job(spark, folder), duck_rows(sql, folder))


def test_sorted_outputs_keep_order(spark):
    folder = tables_dir("0.01")
    years = [r["year"] for r in jobs.count_by_job(spark, folder).collect()]
    assert years == sorted(years)
    words = [r["word"] for r in jobs.word_count_spaces_job(spark, folder).collect()]
    assert words == sorted(words, key=lambda w: w.encode("utf-8"))


@pytest.mark.parametrize("scale", ["0.01", "odd"])
def test_approximate_histogram_invariants(spark, scale):
    folder = tables_dir(scale)
    got = spark_rows(jobs.numeric_histogram_approx_job(spark, folder))
    vals = duck_rows("SELECT o_totalprice AS v FROM orders WHERE o_orderstatus = 'F' AND o_totalprice IS NOT NULL", folder)["v"].astype(float)
    xs, ys = list(got["x"].astype(float)), list(got["y"].astype(float))
    assert 0 < len(xs) <= 10
    assert all(vals.min() <= x <= vals.max() for x in xs)
    assert all(a < b for a, b in zip(xs, xs[1:]))
    assert all(y > 0 for y in ys)
    assert abs(sum(ys) - len(vals)) <= 1e-9 * len(vals)
    mean = sum(x * y for x, y in zip(xs, ys)) / sum(ys)
    assert abs(mean - vals.mean()) <= 1e-6 * abs(vals.mean())


def test_word_count_unicode_whitespace(spark):
    # made-up text for the test: no-break space, ideographic space and tabs separate words
    docs = spark.createDataFrame([Row(doc_id=1, text="a b　a\t\tÉ é"), Row(doc_id=2, text=None), Row(doc_id=3, text="  a  ")])
    got = {r["word"]: r["count"] for r in wh.word_count(docs).collect()}
    assert got == {"a": 3, "b": 1, "É": 1, "é": 1}


def test_word_count_spaces_keeps_empty_tokens(spark):
    docs = spark.createDataFrame([Row(doc_id=1, text=" a  b\tc "), Row(doc_id=2, text=None)])
    got = {r["word"]: r["count"] for r in wh.word_count_spaces(docs).collect()}
    assert got == {"": 3, "a": 1, "b\tc": 1}


def test_running_total_hand_case(spark):
    import datetime as dt
    rows = [Row(o_orderkey=k, o_custkey=c, o_orderdate=d, o_totalprice=p) for k, c, d, p in [
        (1, 7, dt.datetime(2020, 1, 31), 1.0), (2, 7, dt.datetime(2020, 2, 1), 2.0), (3, 7, dt.datetime(2020, 1, 31), 4.0),
        (4, 8, dt.datetime(2021, 5, 5), 8.0),
    ]]
    got = {r["o_orderkey"]: r["running_total"] for r in wh.running_total(spark.createDataFrame(rows)).collect()}
    assert got == {1: 1.0, 3: 5.0, 2: 7.0, 4: 8.0}


def test_count_by_keeps_null_keys_and_adds_up(spark):
    folder = tables_dir("odd")
    got = spark_rows(jobs.count_by_job(spark, folder))
    total = duck_rows("SELECT count(*) AS n FROM orders", folder)["n"][0]
    assert got["rows"].sum() == total
    assert got["year"].iloc[0] is None and list(got["year"].iloc[1:]) == sorted(got["year"].iloc[1:])
    assert spark_rows(wh.count_by(spark.read.parquet(folder + "/orders.parquet"), []))["rows"][0] == total


def test_numeric_histogram_modes(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 2, 3, 10]], "v double")
    exact = spark_rows(wh.numeric_histogram(df, "v", bins=3))
    assert list(exact["count"]) == [4, 0, 1]
    # equal values in different partitions still give one bin per distinct value
    approx = spark_rows(wh.numeric_histogram(df.repartition(3), "v", bins=10, exact=False))
    assert list(zip(approx["x"], approx["y"])) == [(1.0, 1.0), (2.0, 2.0), (3.0, 1.0), (10.0, 1.0)]
