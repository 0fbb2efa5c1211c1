"""Every query that has an SQL statement of its result must return exactly the rows DuckDB
computes from the same raw tables (the small scale and the odd-rows copy)."""

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb
import pytest

from spendtrail.plans import audits, gold, ingest, legs, load, payments, quality, questions, tickets, trips, upsert
from spendtrail.plans.sql import expected_queries

MODULES = [audits, gold, questions, load, trips, payments, legs, tickets, quality, upsert, ingest]
RAW = ("raw_viagem", "raw_trecho", "raw_passagem", "raw_pagamento", "raw_viagem_delta")
EXPECTED = expected_queries()


def plan_for(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


def _norm(v):
    if isinstance(v, float):
        return ("f", round(v, 9)) if not math.isnan(v) else ("nan",)
    if isinstance(v, decimal.Decimal):
        return ("d", str(v.normalize()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (dt.date, dt.datetime)):
        return ("t", v.isoformat())
    return v


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_matches_expected_sql(spark, folder, duck, name):
    df = plan_for(name)(spark, folder)
    got = df.collect()
    cur = duck.execute(EXPECTED[name])
    cols = [d[0] for d in cur.description]
    want = cur.fetchall()
    assert list(df.columns) == cols
    assert Counter(tuple(_norm(x) for x in r) for r in got) == Counter(tuple(_norm(x) for x in r) for r in want)
