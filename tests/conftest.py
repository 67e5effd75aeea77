import datetime
import math
import os
import tempfile

import duckdb
import pytest

from insightflow.plans.retention import student_term_aggregates
from insightflow.session import build_session
from insightflow.sources.tables import RAW_TABLES


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, app="insightflow-tests")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="insightflow-test-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def base():
    return os.path.join(_data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_base():
    return os.path.join(_data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_base():
    return os.path.join(_data_root(), "odd")


def duck_connection(spark, base: str):
    """The raw tables as views, and the student-term aggregates, which have hand-worked tests of their own."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in (*RAW_TABLES, "attribute", "checkin"):
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    con.register("student_terms", student_term_aggregates(spark, base).toArrow())
    return con


@pytest.fixture(scope="session")
def duck(spark, base):
    return duck_connection(spark, base)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    return v


def _sort_key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", v if v is not None else 0)
                 for v in (round(x, 6) if isinstance(x, float) else x for x in row))


def assert_rows_match(spark_rows, duck_rows, rel=1e-9, abs_tol=1e-9, ordered=False):
    """Compares two row lists (tuples) value by value, floats within tolerance."""
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in duck_rows]
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    if not ordered:
        left, right = sorted(left, key=_sort_key), sorted(right, key=_sort_key)
    for a, b in zip(left, right):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, (a, b)
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (a, b)
            else:
                assert x == y, (a, b)


def match_sql(df, con, sql, **kw):
    """Runs ``sql`` on DuckDB and compares it with the DataFrame, column names included."""
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    rows = res.fetchall()
    assert [n.lower() for n in df.columns] == [n.lower() for n in names], (df.columns, names)
    assert_rows_match([tuple(r) for r in df.collect()], rows, **kw)
