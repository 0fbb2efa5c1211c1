"""Properties: format/parse round trips, conservation laws, partitioning invariance."""

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spendtrail.functions.parse import br_date, br_decimal
from spendtrail.operators.silver import SilverLayer
from spendtrail.plans.gold import payments_by_agency
from spendtrail.plans.load import SILVER_TABLES, load_counts, shared_layer
from spendtrail.sources.tables import read_raw


def brazilian(d: Decimal) -> str:
    sign = "-" if d < 0 else ""
    whole, cents = f"{abs(d):.2f}".split(".")
    groups = []
    while whole:
        groups.insert(0, whole[-3:])
        whole = whole[:-3]
    return f"{sign}{'.'.join(groups)},{cents}"


amounts = st.decimals(min_value=Decimal("-99999999.99"), max_value=Decimal("99999999.99"), places=2,
                      allow_nan=False, allow_infinity=False)


@settings(max_examples=60, deadline=None)
@given(st.lists(amounts, min_size=1, max_size=40))
def test_amount_round_trip(spark, values):
    df = spark.createDataFrame([(brazilian(v),) for v in values], "s string")
    value, invalid = br_decimal("s")
    got = [(r.v, r.bad) for r in df.select(value.alias("v"), invalid.alias("bad")).collect()]
    assert got == [(v, False) for v in values]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.dates(min_value=dt.date(1, 1, 1)), min_size=1, max_size=30))
def test_date_round_trip(spark, values):
    texts = [f"{d.day}/{d.month}/{d.year:04d}" for d in values]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    value, invalid = br_date("s")
    assert [(r.v, r.bad) for r in df.select(value.alias("v"), invalid.alias("bad")).collect()] == \
        [(d, False) for d in values]


def test_load_law_on_dirty_sample(spark, data_root):
    silver = shared_layer(spark, str(data_root / "odd"))
    report = load_counts(silver, {name: silver.table(name) for name in SILVER_TABLES.values()}).collect()
    for r in report:
        assert r.raw_rows == r.orphans + r.quarantined + r.written


def test_gold_totals_equal_silver_totals(spark, data_root):
    silver = SilverLayer(read_raw(spark, str(data_root / "odd")))
    gold = payments_by_agency(silver.payments).agg(F.sum("qtd_pagamentos"), F.sum("valor_total_pago")).first()
    direct = silver.payments.agg(F.count(F.lit(1)), F.sum("valor")).first()
    assert gold[0] == direct[0]
    assert Decimal(gold[1]) == Decimal(direct[1])


def test_results_survive_repartitioning(spark, data_root):
    raw = read_raw(spark, str(data_root / "sf0.001"))
    results = []
    for n in (1, 13):
        shuffled = {t: raw[t].repartition(n) for t in raw}
        results.append(sorted(tuple(r) for r in payments_by_agency(SilverLayer(shuffled).payments).collect()))
        results.append(sorted(tuple(r) for r in SilverLayer(shuffled).keyed("raw_trecho").collect()))
    assert results[0] == results[2] and results[1] == results[3]
