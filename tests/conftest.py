import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from kilnmart.schemas import FEEDS, WAREHOUSE_COLUMNS

DATA_DIR = os.environ["TEST_DATA_DIR"]
TABLES = list(WAREHOUSE_COLUMNS) + FEEDS


def scale_dir(sf: str) -> str:
    return os.path.join(DATA_DIR, f"sf{sf}")


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("kilnmart-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="kilnmart-test-ckpt-"))
    yield session


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v.to_integral_value() else format(v, "f").rstrip("0")
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def sql_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    rel = duck(folder).sql(sql)
    return rel.columns, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def assert_same_rows(spark_df, folder: str, sql: str, ignore: tuple[str, ...] = ()):
    cols, got = rows_of(spark_df)
    exp_cols, expected = sql_rows(folder, sql)
    assert cols == exp_cols, f"columns differ: {cols} vs {exp_cols}"
    keep = [i for i, c in enumerate(cols) if c not in ignore]
    got = sorted((tuple(r[i] for i in keep) for r in got), key=repr)
    expected = sorted((tuple(r[i] for i in keep) for r in expected), key=repr)
    assert len(got) == len(expected), f"{len(got)} rows vs {len(expected)} expected"
    diff = [(a, b) for a, b in zip(got, expected) if a != b]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"
