"""Each query with reference SQL gives the same rows in Spark and in DuckDB."""

import datetime
import math
import os

import duckdb
import pytest

from hirelens import queries as Q
from hirelens.sql_checks import REFERENCE_SQL

TABLES = ("listings", "job_details", "posting_store", "page_snapshots", "job_searches",
          "crawl_progress")


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime.datetime):
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x) for x in row)


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def _duck(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    return con.execute(sql).fetchall()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, data_dir, name):
    spark_df = getattr(Q, name)(spark, data_dir)
    got = _rows(tuple(r) for r in spark_df.collect())
    want = _rows(_duck(data_dir, REFERENCE_SQL[name]))
    assert len(got) > 0
    assert len(got) == len(want)
    assert got == want
