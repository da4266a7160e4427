"""Every query that has reference SQL must return the same rows as DuckDB over the raw tables."""

import glob
import math
import os
from datetime import date

import duckdb
import pandas as pd
import pytest

from flowlex.plans import console, conversations, discussion, hosts, jobs, text, traffic
from flowlex.streaming import incremental, replies, silence
from flowlex.streaming import text as text_streams
from flowlex.streaming import traffic as traffic_streams

CASES = [(module, name[:-4].lower()) for module in (traffic, text, discussion, conversations, hosts, jobs, console, incremental,
                                           text_streams, traffic_streams, silence, replies)
         for name in dir(module)
         if name.endswith("_SQL") and not name.startswith("_") and hasattr(module, name[:-4].lower())]


def _value(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, date):
        return int(pd.Timestamp(v).timestamp()) * 1_000_000
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer():
            return int(v)
    return v


def _rows(df: pd.DataFrame):
    df = df.copy()
    for c in df.columns:
        if str(df[c].dtype).startswith("datetime"):
            df[c] = df[c].astype("datetime64[us]").astype("int64").where(df[c].notna(), None)
    return sorted((tuple(_value(v) for v in r) for r in df.itertuples(index=False)), key=repr)


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for f in glob.glob(f"{sf001}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM '{f}'")
    return con


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_matches_reference_sql(spark, sf001, duck, module, name):
    query = getattr(module, name)
    ours = query(spark, sf001).toPandas()
    expected = duck.execute(getattr(module, f"{name.upper()}_SQL")).df()
    assert list(ours.columns) == list(expected.columns)
    assert _rows(ours) == _rows(expected)


def test_distinct_hosts_estimate_within_five_percent(spark, sf001, duck):
    estimate = traffic.approx_distinct_hosts(spark, sf001).first().distinct_hosts
    exact = duck.execute(traffic.DISTINCT_HOSTS_SQL).fetchone()[0]
    assert abs(estimate - exact) <= 0.05 * exact
