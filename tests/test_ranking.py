import random

from estate.operators.ranking import rank_by_value
from tests.support import spark_rows


def brute_rank(rows):
    """rank() with gaps, ascending, nulls 1, per group, computed row by row."""
    out = {}
    for i, (g, v) in enumerate(rows):
        same = [w for h, w in rows if h == g]
        if v is None:
            out[i] = 1
        else:
            out[i] = 1 + sum(w is not None and w < v for w in same)
    return out


def test_rank_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(400):
        # one group holds most rows; values repeat and some are null
        g = "hot" if i % 5 else rnd.choice(["a", "b", None])
        v = None if rnd.random() < 0.05 else float(rnd.randint(0, 40))
        rows.append((g, v))
    df = spark.createDataFrame([(i, g, v) for i, (g, v) in enumerate(rows)], "id int, g string, v double")
    got = spark_rows(rank_by_value(df, ["g"], "v", "r"))
    expected = brute_rank(rows)
    assert len(got) == len(rows)
    assert {int(i): int(r) for i, r in zip(got["id"], got["r"])} == expected


def test_rank_of_an_all_null_group(spark):
    df = spark.createDataFrame([(1, "x", None), (2, "x", None), (3, "y", 2.0)], "id int, g string, v double")
    got = spark_rows(rank_by_value(df, ["g"], "v", "r")).sort_values("id")
    assert list(got["r"]) == [1, 1, 1]
