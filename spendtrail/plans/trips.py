"""Trip analytics: cost by agency, traveller, destination, status and period."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendtrail.functions.text import collated_key
from spendtrail.operators.grouping import count_if, grouped, mean, rows, total
from spendtrail.operators.keys import top_k
from spendtrail.operators.silver import KEY
from spendtrail.plans.common import layer
from spendtrail.schemas import EXPORT_YEAR


def _trips(spark: SparkSession, folder: str) -> DataFrame:
    return layer(spark, folder).trips


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0).cast("decimal(10,2)"))


# ---- destinations ---------------------------------------------------------------

def destination_items(trips: DataFrame) -> DataFrame:
    """One row per (trip, distinct destination item) of the packed ``destinos`` text.

    The text splits at ',' into items trimmed of blanks, empty items dropped;
    items equal under collation count once per trip.  Each row carries the
    item's smallest spelling within the trip, the item's position among the
    trip's distinct items and their number.  All of this is per-row array work
    (a row's items are bounded by its text), so nothing is shuffled.
    """
    items = F.filter(F.transform(F.split(F.col("destinos"), ","), lambda x: F.trim(x)), lambda x: x != "")
    pairs = F.transform(items, lambda x: F.struct(collated_key(x).alias("k"), x.alias("s")))
    with_items = trips.select(KEY, "valor_total", pairs.alias("__pairs")).withColumn(
        "__keys", F.array_distinct(F.transform("__pairs", lambda p: p["k"])))
    exploded = with_items.select(
        KEY, "valor_total", "__pairs", F.size("__keys").alias("__n"),
        F.posexplode("__keys").alias("__pos", "__k"))
    spelling = F.array_min(F.transform(F.filter("__pairs", lambda p: p["k"] == F.col("__k")),
                                       lambda p: p["s"]))
    return exploded.select(KEY, "valor_total", "__n", "__pos", spelling.alias("destino"))


def trips_by_single_destination(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per individual destination item of the packed destination text."""
    items = destination_items(_trips(spark, folder))
    return grouped(items, [("destino", "destino")], [rows("qtd_viagens")])


def cost_by_single_destination(spark: SparkSession, folder: str) -> DataFrame:
    """Each trip's total cost shared equally among its distinct destination items.

    Shares are whole cents: every item gets ``floor(cents / n)`` and the first
    ``cents mod n`` items one cent more, so the shares of a trip add up exactly
    to its total (negative totals included).
    """
    items = destination_items(_trips(spark, folder))
    cents = "CAST(valor_total * 100 AS BIGINT)"
    share = F.expr(
        f"CAST(CAST((({cents} - pmod({cents}, __n)) div __n) + "
        f"IF(__pos < pmod({cents}, __n), 1, 0) AS DECIMAL(20,0)) / 100 AS DECIMAL(12,2))")
    shared = items.withColumn("__share", share)
    return grouped(shared, [("destino", "destino")],
                   [rows("qtd_viagens"), total("custo_atribuido", "__share", "decimal(22,2)")])


# ---- agencies and travellers ------------------------------------------------------

def top_travelers_by_cost(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The traveller names with the highest total trip cost."""
    by_name = grouped(_trips(spark, folder), [("nome_viajante", "nome_viajante")],
                      [rows("qtd_viagens"), total("custo_total", "valor_total", "decimal(22,2)")])
    return top_k(by_name, "custo_total", k, ["nome_viajante"])


def urgent_trip_share_by_agency(spark: SparkSession, folder: str) -> DataFrame:
    """Share of trips flagged urgent per parent agency."""
    urgent = collated_key(F.trim(F.col("viagem_urgente"))) == collated_key(F.lit("SIM"))
    out = grouped(_trips(spark, folder), [("orgao", "nome_orgao_superior")],
                  [rows("qtd_viagens"), count_if("qtd_urgentes", urgent)])
    return out.withColumn("participacao", F.col("qtd_urgentes") / F.col("qtd_viagens"))


def trip_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and cost per trip status."""
    return grouped(_trips(spark, folder), [("situacao", "situacao")],
                   [rows("qtd_viagens"), total("custo_total", "valor_total", "decimal(22,2)")])


def refund_share_by_agency(spark: SparkSession, folder: str) -> DataFrame:
    """Refunds relative to gross spending (per diems + fares + other) per parent agency."""
    trips = _trips(spark, folder).withColumn(
        "__bruto", _zero("valor_diarias") + _zero("valor_passagens") + _zero("valor_outros_gastos"))
    out = grouped(trips, [("orgao", "nome_orgao_superior")],
                  [total("devolucao", _zero("valor_devolucao"), "decimal(22,2)"),
                   total("bruto", "__bruto", "decimal(24,2)")])
    return out.withColumn("participacao", F.when(
        F.col("bruto") != 0, F.col("devolucao").cast("double") / F.col("bruto").cast("double")))


def cost_components_by_agency(spark: SparkSession, folder: str) -> DataFrame:
    """Per parent agency: per diems, fares, refunds, other costs and total."""
    return grouped(_trips(spark, folder), [("orgao", "nome_orgao_superior")],
                   [total("diarias", _zero("valor_diarias"), "decimal(20,2)"),
                    total("passagens", _zero("valor_passagens"), "decimal(20,2)"),
                    total("devolucao", _zero("valor_devolucao"), "decimal(20,2)"),
                    total("outros", _zero("valor_outros_gastos"), "decimal(20,2)"),
                    total("total", "valor_total", "decimal(22,2)")])


# ---- status, duration and periods ---------------------------------------------------

def duration_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and mean cost per duration in days (null and negative durations included)."""
    return grouped(_trips(spark, folder), [], [rows("qtd_viagens"),
                                               mean("custo_medio", "valor_total", "decimal(16,6)")],
                   keys=[("duracao_dias", "duracao_dias")])


def monthly_spending_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and cost per start month, next to the previous calendar month."""
    started = _trips(spark, folder).filter(F.col("data_inicio").isNotNull())
    monthly = started.groupBy(F.trunc("data_inicio", "month").alias("mes")).agg(
        F.count(F.lit(1)).alias("qtd_viagens"),
        F.sum("valor_total").cast("decimal(22,2)").alias("custo_total"))
    prev = monthly.select(F.add_months("mes", 1).alias("mes"),
                          F.col("custo_total").alias("custo_mes_anterior"))
    out = monthly.join(prev, "mes", "left")
    return out.withColumn("variacao", (F.col("custo_total") - F.col("custo_mes_anterior"))
                          .cast("decimal(23,2)"))


def agency_quarter_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Cost per (parent agency, start quarter) next to the agency's previous quarter."""
    started = _trips(spark, folder).filter(F.col("data_inicio").isNotNull())
    quarterly = grouped(started, [("orgao", "nome_orgao_superior")],
                        [rows("qtd_viagens"), total("custo_total", "valor_total", "decimal(22,2)")],
                        keys=[("trimestre", F.trunc("data_inicio", "quarter"))], keep_keys=True)
    prev = quarterly.select(F.col("__g0").alias("__pg"), F.add_months("trimestre", 3).alias("__pq"),
                            F.col("custo_total").alias("custo_anterior"))
    joined = quarterly.join(prev, (F.col("__g0") == F.col("__pg")) & (F.col("trimestre") == F.col("__pq")),
                            "left")
    return joined.select("orgao", "trimestre", "qtd_viagens", "custo_total", "custo_anterior")


def out_of_year_trips(spark: SparkSession, folder: str, year: int = EXPORT_YEAR) -> DataFrame:
    """Trips of a yearly export whose period starts or ends outside that year."""
    first, last = F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31))
    trips = _trips(spark, folder)
    starts_before = F.coalesce(F.col("data_inicio") < first, F.lit(False))
    ends_after = F.coalesce(F.col("data_fim") > last, F.lit(False))

    def outside(c: str) -> Column:
        return F.coalesce((F.col(c) < first) | (F.col(c) > last), F.lit(False))

    return trips.filter(outside("data_inicio") | outside("data_fim")).select(
        "id_viagem", "data_inicio", "data_fim", starts_before.alias("starts_before"),
        ends_after.alias("ends_after"))


def negative_duration_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Trips whose end date precedes their start date."""
    return _trips(spark, folder).filter(F.col("duracao_dias") < 0).select(
        "id_viagem", "data_inicio", "data_fim", "duracao_dias")


def cost_by_job_title(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, total and mean cost per traveller job title (collated)."""
    return grouped(_trips(spark, folder), [("cargo", "cargo")],
                   [rows("qtd_viagens"), total("custo_total", "valor_total", "decimal(22,2)"),
                    mean("custo_medio", "valor_total", "decimal(16,6)")])
