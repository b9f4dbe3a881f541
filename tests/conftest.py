"""Shared fixtures: a local Spark session, the test-data folders and a DuckDB oracle."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import pytest

from tourspark.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(DATA_ROOT, sf)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tourspark-tests-", dir="/tmp")
    session = build_session("local[4]", 8, "tourspark-tests",
                            extra={"spark.checkpoint.dir": os.path.join(scratch, "shared"),
                                   "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
                                   "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck_views(folder: str):
    import duckdb
    con = duckdb.connect()
    for name in sorted(os.listdir(folder)):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}')")
    return con


def canon(v):
    """A comparable form of one value, so Spark and DuckDB results compare by value."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v.to_integral_value() else format(v.normalize(), "f")
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):  # a struct: Spark gives these as tuples
        return tuple(canon(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if hasattr(v, "tolist"):
        return canon(v.tolist())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return format(decimal.Decimal(v), "f")
    return v


def rows_of_spark(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(canon(r[c]) for c in cols) for r in df.select(*cols).collect()), key=repr)


def rows_of_duck(con, sql, cols):
    rel = con.sql(sql)
    table = rel.to_arrow_table()
    out = []
    for rec in table.to_pylist():
        out.append(tuple(canon(rec[c]) for c in cols))
    return sorted(out, key=repr)


def assert_same(df, con, sql, cols=None):
    cols = cols or df.columns
    got = rows_of_spark(df, cols)
    want = rows_of_duck(con, sql, cols)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if g != w]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
