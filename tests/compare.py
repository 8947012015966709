"""Order-insensitive comparison of a Spark result with a DuckDB reference."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ["trip_records", "legacy_trip_records", "source_files", "raw_listing", "catalog_partitions"]


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    """The result for calculations with pandas, which takes NULL and NaN alike."""
    names, rows = duckdb_rows(data_dir, sql)
    return pd.DataFrame(rows, columns=names)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows as Python values: NULL is None, NaN stays NaN."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", round(v, 6))
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        return ("ts", v.replace(tzinfo=None))
    if isinstance(v, datetime.date):
        return ("ts", datetime.datetime(v.year, v.month, v.day))
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, int) and not isinstance(v, bool):
        return ("num", float(v))
    return ("v", v)


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        row = []
        for v in rec:
            if v is pd.NaT:
                v = None
            elif not isinstance(v, (list, tuple)) and not hasattr(v, "tolist") and v is not None:
                try:
                    if pd.isna(v) and not isinstance(v, float):
                        v = None
                except (TypeError, ValueError):
                    pass
            row.append(_norm(v))
        out.append(tuple(row))
    return sorted(out, key=repr)


def spark_frame(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([r.asDict() for r in rows], columns=df.columns, dtype=object)


def assert_same(spark_df, data_dir: str, sql: str, float_tol: float = 1e-6) -> None:
    got = spark_frame(spark_df)
    names, rows = duckdb_rows(data_dir, sql)
    want = pd.DataFrame(rows, columns=names, dtype=object)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    a, b = rows_of(got, list(got.columns)), rows_of(want, names)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs reference {len(b)}"
    mismatches = [(x, y) for x, y in zip(a, b) if x != y]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[:3]}"
