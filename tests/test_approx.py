"""Approximate answers stay inside their stated error bounds."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from spendtrail.functions.text import collated_key
from spendtrail.plans import approx
from spendtrail.plans.common import layer
from spendtrail.plans.legs import destination_cities


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


def _rank_ok(values, q, reported):
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(sorted(values)) if v == reported]
    return any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_trip_cost_quantiles(spark, folder):
    trips = layer(spark, folder).trips.select(collated_key("nome_orgao_superior").alias("g"), "valor_total")
    groups = defaultdict(list)
    for r in trips.collect():
        groups[r.g].append(r.valor_total)
    out = approx.approx_trip_cost_quantiles(spark, folder).withColumn("g", collated_key("orgao")).collect()
    assert len(out) == len(groups)
    for r in out:
        vals = groups[r.g]
        assert r.qtd_viagens == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, q, v)


def test_distinct_travellers_within_five_percent(spark, folder):
    trips = layer(spark, folder).trips
    exact = {r.g: r.n for r in trips.groupBy(collated_key("nome_orgao_superior").alias("g"))
             .agg(F.count_distinct(collated_key("nome_viajante")).alias("n")).collect()}
    for r in approx.approx_distinct_travelers_by_agency(spark, folder).withColumn("g", collated_key("orgao")).collect():
        assert abs(r.viajantes_estimados - exact[r.g]) <= 0.05 * exact[r.g]


def test_heavy_hitter_cities(spark, folder):
    legs = layer(spark, folder, "raw_trecho").legs
    exact = Counter((r.a, r.b) for r in legs.select(collated_key("destino_uf").alias("a"),
                                                     collated_key("destino_cidade").alias("b")).collect())
    n = sum(exact.values())
    got = {(r.a, r.b): r.qtd_trechos_estimada for r in approx.approx_top_destination_cities(spark, folder)
           .select(collated_key("destino_uf").alias("a"), collated_key("destino_cidade").alias("b"),
                   "qtd_trechos_estimada").collect()}
    for key, count in exact.items():
        if count >= 0.02 * n:
            assert key in got
        if count < 0.01 * n:
            assert key not in got
    for key, est in got.items():
        assert abs(est - exact[key]) <= 0.005 * n


def test_heavy_hitter_cities_are_labelled_as_in_the_exact_report(spark, folder):
    exact = {(r.destino_uf, r.destino_cidade) for r in destination_cities(layer(spark, folder, "raw_trecho").legs).collect()}
    found = {(r.destino_uf, r.destino_cidade) for r in approx.approx_top_destination_cities(spark, folder).collect()}
    assert found and found <= exact
