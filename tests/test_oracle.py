"""Each query against its reference SQL (DuckDB over the same Parquet tables)."""

import glob
import math
import os
from decimal import Decimal

import duckdb
import pytest

from statline.operators import accounts, names, quality
from statline.plans import jobs


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, (Decimal, float)):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def run_sql(folder, sql):
    con = duckdb.connect()
    for p in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(p)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{p}')")
    res = con.sql(sql)
    return res.columns, res.fetchall()


def test_ordered_listings(spark, small_dir):
    rows = jobs.list_teams(spark, small_dir).collect()
    assert [(r.team_id, r.name) for r in rows] == sorted((r.team_id, r.name) for r in rows)
    saved = [r.type_stat for r in jobs.list_saved_reports(spark, small_dir).collect()]
    assert saved == sorted(saved)
