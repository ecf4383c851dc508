"""Shared fixtures: one local Spark session, the test-table folders and a DuckDB reference runner."""

from __future__ import annotations

import math
import os
import tempfile

import pytest

from boxdata.session import build_session

PROJECT_TABLES = ("annotation_pages", "version_tags", "label_map", "labelled_boxes",
                  "image_blobs", "detections", "training_requests", "checkpoints",
                  "metric_events", "status_updates", "deployments")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="boxdata-test-ckpt-")
    warehouse = tempfile.mkdtemp(prefix="boxdata-test-warehouse-")
    session = build_session("local[8]", "boxdata-tests", 8,
                            {"spark.checkpoint.dir": ckpt, "spark.driver.memory": "8g",
                             "spark.sql.warehouse.dir": warehouse})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return os.path.join(data_root(), "sf0.01")


def duckdb_query(tables_dir: str, sql: str):
    """Run reference SQL in DuckDB over views named after the Parquet tables of ``tables_dir``."""
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(tables_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{name}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return RefRows(cols, cur.fetchall())


class RefRows:
    """Reference result: column names and Python row tuples."""

    def __init__(self, columns, rows):
        self.columns = columns
        self.rows = rows

    def select(self, cols):
        idx = [self.columns.index(c) for c in cols]
        return [tuple(r[i] for i in idx) for r in self.rows]


def _norm(v):
    import datetime as dt

    import numpy as np
    import pandas as pd
    if v is None:
        return None
    if isinstance(v, float) or isinstance(v, np.floating):
        if math.isnan(v):
            return "NaN"
        return round(float(v), 6)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, dict) and set(v) == {"key", "value"}:
        return tuple(sorted((str(k), _norm(x)) for k, x in zip(v["key"], v["value"])))
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple, np.ndarray)):
        if len(v) and isinstance(v[0], tuple) and len(v[0]) == 2 and not isinstance(v, np.ndarray):
            return tuple(sorted((str(k), _norm(x)) for k, x in v))
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def normalized_rows(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in row) for row in rows), key=repr)


def spark_rows(df, cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def assert_same_rows(spark_df, ref: "RefRows", columns=None):
    """Compare a Spark result with reference rows as multisets, doubles to six places."""
    cols = columns or list(spark_df.columns)
    assert list(spark_df.columns) == cols
    g, r = normalized_rows(spark_rows(spark_df, cols)), normalized_rows(ref.select(cols))
    assert len(g) == len(r), f"row count {len(g)} != reference {len(r)}"
    diff = [(a, b) for a, b in zip(g, r) if a != b]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"
