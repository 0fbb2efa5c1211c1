"""Approximate aggregates with stated error bounds.

* quantiles: ``percentile_approx`` (a mergeable sketch, combined map-side) with
  accuracy 10,000, i.e. rank error at most n/10,000, well inside 1% of n;
* distinct travellers: HyperLogLog++ (``approx_count_distinct``) at 1% relative
  standard deviation, so the 5% bound holds with a five-sigma margin;
* heavy-hitter cities: ``approx_top_k``, a mergeable sketch of the most frequent
  items.  With 10,000 items tracked an estimate is off by under 0.1% of all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendtrail.functions.text import collated_key, text_or_empty
from spendtrail.operators.grouping import count_of, direct_value, grouped, per_group, rows
from spendtrail.plans.common import layer
from spendtrail.session import checkpoint_dir

QUANTILE_ACCURACY = 10_000


def approx_trip_cost_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50, p90 and p99 of trip cost per parent agency, exact trip counts."""
    trips = layer(spark, folder).trips
    q = per_group("q", F.percentile_approx("valor_total", [0.5, 0.9, 0.99], QUANTILE_ACCURACY))
    out = grouped(trips, [("orgao", "nome_orgao_superior")], [rows("qtd_viagens"), q])
    return out.select("orgao", "qtd_viagens", *[F.col("q")[i].cast("decimal(12,2)").alias(n)
                                                 for i, n in enumerate(("p50", "p90", "p99"))])


def approx_payment_quantiles_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of non-null payment amounts per payment type."""
    payments = layer(spark, folder, "raw_pagamento").payments.filter(F.col("valor").isNotNull())
    q = per_group("q", F.percentile_approx("valor", [0.25, 0.5, 0.75], QUANTILE_ACCURACY))
    out = grouped(payments, [("tipo_pagamento", "tipo_pagamento")], [count_of("qtd_pagamentos", "valor"), q])
    return out.select("tipo_pagamento", "qtd_pagamentos", *[F.col("q")[i].cast("decimal(10,2)").alias(n)
                                                             for i, n in enumerate(("p25", "p50", "p75"))])


def approx_distinct_travelers_by_agency(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct traveller names (collated) per parent agency."""
    trips = layer(spark, folder).trips
    est = per_group("viajantes_estimados", F.approx_count_distinct(collated_key("nome_viajante"), rsd),
                    direct_value("viajantes_estimados").cast("double").alias("viajantes_estimados"))
    return grouped(trips, [("orgao", "nome_orgao_superior")], [rows("qtd_viagens"), est])


def heavy_hitters(df: DataFrame, keys: list[Column], share: float, tracked: int = 10_000) -> DataFrame:
    """Groups of ``keys`` that hold about ``share`` of all rows or more: ``k0``,
    ``k1``, …, and ``n``, their estimated number of rows."""
    item = F.concat_ws("\0", *keys)
    found = df.select(item.alias("item")).agg(
        F.expr(f"approx_top_k(item, {int(2 / share)}, {tracked})").alias("top"), F.count(F.lit(1)).alias("total"))
    parts = F.split("t.item", "\0")
    return found.select("total", F.explode("top").alias("t")).where(F.col("t.count") >= share * F.col("total")).select(
        *[parts[i].alias(f"k{i}") for i in range(len(keys))], F.col("t.count").alias("n"))


def approx_top_destination_cities(spark: SparkSession, folder: str, share: float = 0.015) -> DataFrame:
    """Destination cities that hold about ``share`` of all legs or more.

    Estimates are off by under 0.1% of the legs.  Only the legs' destinations are
    stored; states and cities are then shown by their smallest spelling there, the
    same on every row, as in the exact report."""
    checkpoint_dir(spark)
    names = ("destino_uf", "destino_cidade")
    places = layer(spark, folder, "raw_trecho").legs.select(*[text_or_empty(c).alias(c) for c in names]).checkpoint(eager=True)
    found = heavy_hitters(places, [collated_key(c) for c in names], share).checkpoint(eager=True)
    for i, name in enumerate(names):
        frequent = F.broadcast(found.select(f"k{i}").distinct())  # at most 2 / share rows
        spellings = places.select(collated_key(name).alias(f"k{i}"), name).join(frequent, f"k{i}", "left_semi").distinct()
        found = found.join(spellings.groupBy(f"k{i}").agg(F.min(name).alias(name)), f"k{i}")
    return found.select(*names, F.col("n").alias("qtd_trechos_estimada"))
