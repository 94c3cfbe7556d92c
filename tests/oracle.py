"""Compare a Spark result with DuckDB running the SQL that states the expected result."""

import datetime
import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("samples", "bank_calls", "uploads", "file_blobs", "jobs", "job_updates", "run_results")


def duck(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def norm(v):
    """Plain Python values: None for missing, floats, tuples for arrays, naive datetimes."""
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(norm(x) for x in list(v))
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        v = v.replace(tzinfo=None)
        # Dates arrive as midnight timestamps from one engine and as dates from the other.
        return v.date() if v.time() == datetime.time(0) else v
    if isinstance(v, (np.generic,)):
        v = v.item()
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, float):
        return v
    if isinstance(v, (int, bool, str, bytes, datetime.date, dict)):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _key(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return f"{v:.4g}"
    if isinstance(v, tuple):
        return tuple(_key(x) for x in v)
    return repr(v)


def close(a, b, rel=1e-6, abs_tol=1e-6):
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, datetime.datetime) and isinstance(b, datetime.date) and not isinstance(b, datetime.datetime):
        return a.date() == b
    return a == b


def table_rows(records):
    rows = [tuple(norm(v) for v in rec) for rec in records]
    return sorted(rows, key=lambda r: tuple(_key(v) for v in r))


def assert_rows_equal(got, want, rel=1e-6):
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert close(g, w, rel), (g, w)


def assert_same(spark_df, duck_result, rel=1e-6):
    columns, records = duck_result
    assert columns == list(spark_df.columns), (columns, spark_df.columns)
    got = table_rows([tuple(r) for r in spark_df.collect()])
    want = table_rows(records)
    assert_rows_equal(got, want, rel)
