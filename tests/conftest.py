"""Shared fixtures: one local Spark session and the test tables.

The folder holding the scale-factor folders (sf0.001, sf0.01, sf0.1) is read
from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest

from casetrail.session import local_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = local_session(4, shuffle_partitions=8, app="casetrail-tests")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="casetrail-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return tables_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return tables_dir("sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((v is None, "" if v is None else str(v)) for v in row)


def rows_of(df, columns=None):
    """All rows of a Spark DataFrame as sorted tuples."""
    cols = columns or df.columns
    table = df.select(*cols).toArrow()
    out = [tuple(_norm(r[c]) for c in cols) for r in table.to_pylist()]
    return sorted(out, key=_sort_key)


def duck_rows(sql: str, folder: str, columns):
    """Rows of a DuckDB query over the Parquet tables of ``folder``."""
    import duckdb

    con = duckdb.connect()
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    rel = con.sql(sql)
    names = rel.columns
    table = rel.arrow()
    if hasattr(table, "read_all"):
        table = table.read_all()
    out = [tuple(_norm(r[c]) for c in columns) for r in table.to_pylist()]
    assert set(columns) <= set(names), (columns, names)
    return sorted(out, key=_sort_key)


def assert_same_rows(got, want, label=""):
    assert len(got) == len(want), f"{label}: {len(got)} rows, expected {len(want)}"
    for i, (a, b) in enumerate(zip(got, want)):
        assert a == b, f"{label}: row {i} differs\n got  {a}\n want {b}"
