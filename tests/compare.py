"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import numbers
import os

import duckdb
import pandas as pd

TABLES = ("readings", "messages", "csv_lines", "stored_rollups")


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = out[c].astype("datetime64[us]")
    return out


def _missing(v) -> bool:
    if v is None or v is pd.NA or v is pd.NaT:
        return True
    return isinstance(v, float) and math.isnan(v)


def _key(v):
    if _missing(v):
        return (0, "")
    if isinstance(v, (int, float, numbers.Number)) and not isinstance(v, bool):
        return (1, f"{round(float(v), 6):.6f}")
    return (1, str(v))


def _value(x):
    if _missing(x):
        return None
    if isinstance(x, datetime.date) and not isinstance(x, datetime.datetime):
        return pd.Timestamp(x)
    return x


def _rows(df: pd.DataFrame) -> list[tuple]:
    df = _normalize(df)
    rows = [tuple(_value(x) for x in r) for r in df.astype(object).itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple(_key(v) for v in r))


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, numbers.Number)) and isinstance(b, (float, numbers.Number)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if hasattr(a, "to_pydatetime"):
        a = a.to_pydatetime()
    if hasattr(b, "to_pydatetime"):
        b = b.to_pydatetime()
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, columns=None) -> None:
    """Multiset equality with a float tolerance; columns matched by name."""
    actual = spark_df.toPandas()
    columns = list(columns or actual.columns)
    assert list(actual.columns) == columns, (list(actual.columns), columns)
    expected = expected[columns]
    a, e = _rows(actual), _rows(expected)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for i, (ra, re_) in enumerate(zip(a, e)):
        if not all(_same(x, y) for x, y in zip(ra, re_)):
            raise AssertionError(f"row {i} differs:\n  spark : {ra}\n  sql   : {re_}")


def assert_matches_sql(spark_df, sql: str, data_dir: str) -> None:
    assert_same_rows(spark_df, duckdb_frame(sql, data_dir))
