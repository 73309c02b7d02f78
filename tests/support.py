"""Helpers for the tests: table folders, DuckDB oracles and result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str) -> str:
    """Folder of the captured tables at ``scale`` ('0.001', '0.01', '0.1' or 'odd')."""
    if scale == "odd":
        return os.path.join(DATA_ROOT, "odd")
    return os.path.join(DATA_ROOT, f"sf{scale}")


def duck_rows(sql: str, folder: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with every Parquet table of ``folder`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in sorted(os.listdir(folder)):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}')")
    table = con.sql(sql).to_arrow_table()
    return pd.DataFrame(table.to_pylist(), columns=table.column_names, dtype=object)


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime().isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        items = v.tolist() if hasattr(v, "tolist") else v
        return tuple(_canon(x) for x in items)
    if isinstance(v, dict):
        return tuple(sorted((k, _canon(x)) for k, x in v.items()))
    if hasattr(v, "item"):
        return _canon(v.item())
    if v is pd.NA or v is pd.NaT:
        return None
    return v


def _coarse(v):
    if isinstance(v, float):
        return ("f", float(f"{v:.5g}"))
    if isinstance(v, tuple):
        return ("t", tuple(_coarse(x) for x in v))
    if v is None:
        return ("0", "")
    return (type(v).__name__, v)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def canonical_rows(pdf: pd.DataFrame) -> list:
    """Rows with times in UTC and decimals as floats, sorted by a coarse key for tolerant comparison."""
    rows = [tuple(_canon(x) for x in rec) for rec in pdf.astype(object).itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple(_coarse(x) for x in r))


def same_rows(a: list, b: list) -> bool:
    return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))


def spark_rows(df) -> pd.DataFrame:
    """Collect a Spark DataFrame to pandas, keeping timestamps as UTC wall times."""
    return pd.DataFrame([r.asDict(recursive=True) for r in df.collect()], columns=df.columns, dtype=object)


def assert_same_rows(spark_df, expected: pd.DataFrame) -> None:
    """Assert that a Spark result equals the expected rows as a multiset, column by column."""
    got = spark_rows(spark_df)
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = canonical_rows(got), canonical_rows(expected)
    if not same_rows(a, b):
        bad = [(x, y) for x, y in zip(a, b) if not _close(x, y)][:3]
        raise AssertionError(f"rows differ: {len(a)} vs {len(b)}; first differences (got, expected): {bad}")
