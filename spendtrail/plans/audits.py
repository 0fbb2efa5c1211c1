"""Audits of single trips against the traveller's and the agency's other trips."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendtrail.functions.stats import exact_mean
from spendtrail.functions.text import collated_key
from spendtrail.operators.grouping import grouped, rows
from spendtrail.operators.ranks import exact_quantiles
from spendtrail.operators.silver import KEY
from spendtrail.plans.common import layer

UNNAMED = ("", "Informações protegidas por sigilo")  # names that stand for nobody


def travels(trips: DataFrame) -> DataFrame:
    """Trips of named travellers that cover at least a day, with the collated name ``who``."""
    named = trips.withColumn("who", collated_key("nome_viajante"))
    return named.where("data_inicio <= data_fim").where(~F.col("who").isin([collated_key(F.lit(name)) for name in UNNAMED]))


def overlap_counts(trips: DataFrame) -> DataFrame:
    """Add ``viagens_sobrepostas``: other trips of the traveller with a day in common.

    They are those that start by the trip's last day, without those that end
    before its first.  Both follow from running totals of starts and ends per
    traveller and day, so trips are never paired, however many a traveller has."""
    events = F.array(F.struct(F.col("data_inicio").alias("day"), F.lit(1).alias("starts"), F.lit(0).alias("ends")),
                     F.struct(F.col("data_fim").alias("day"), F.lit(0).alias("starts"), F.lit(1).alias("ends")))
    days = trips.select("who", F.inline(events)).groupBy("who", "day").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
    by_day = Window.partitionBy("who").orderBy("day")
    totals = days.select("who", "day", F.sum("starts").over(by_day).alias("started"), (F.sum("ends").over(by_day) - F.col("ends")).alias("ended"))
    begun = totals.select("who", F.col("day").alias("data_fim"), "started")
    over = totals.select("who", F.col("day").alias("data_inicio"), "ended")
    counted = trips.join(begun, ["who", "data_fim"]).join(over, ["who", "data_inicio"])
    return counted.select(*trips.columns, (F.col("started") - F.col("ended") - 1).alias("viagens_sobrepostas"))


def overlapping_trips_by_traveler(spark: SparkSession, folder: str) -> DataFrame:
    """Trips during which the same traveller is recorded on another trip."""
    trips = travels(layer(spark, folder).trips).select("who", "id_viagem", "nome_viajante", "data_inicio", "data_fim", "valor_diarias")
    return overlap_counts(trips).where("viagens_sobrepostas > 0").drop("who")


def unusual_trip_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Trips whose cost per day is far above what the parent agency's trips usually cost.

    The limit lies three times the distance between the quartiles above the upper
    one; the quartiles are exact and over all of the agency's trips with a cost."""
    trips = layer(spark, folder).trips.where("valor_total > 0 and duracao_dias >= 0").withColumn("agency", collated_key("nome_orgao_superior"))
    cents = F.expr("(2 * CAST(valor_total * 100 AS BIGINT) + duracao_dias + 1) div (2 * (duracao_dias + 1))")  # halves go up
    quartiles = exact_quantiles(trips, "agency", cents, (Fraction(1, 4), Fraction(3, 4)))
    limits = quartiles.select("agency", (4 * F.col("quantiles")[1] - 3 * F.col("quantiles")[0]).alias("limit"))
    unusual = trips.withColumn("cents", cents).join(limits, "agency").where("cents > limit")
    return unusual.select("id_viagem", "nome_orgao_superior", "duracao_dias", "valor_total", F.expr("CAST(CAST(cents AS DECIMAL(12,0)) / 100 AS DECIMAL(12,2))").alias("custo_diario"),
                          F.expr("CAST(CAST(limit AS DECIMAL(14,0)) / 100 AS DECIMAL(14,2))").alias("limite"))


def urgent_trip_cost_premium(spark: SparkSession, folder: str) -> DataFrame:
    """Mean cost of urgent and of regular trips per parent agency and transport mode.

    A trip counts once under each mode that its legs use."""
    silver = layer(spark, folder, "raw_trecho")
    trips, legs = silver.trips, silver.legs
    agencies = grouped(trips, [("orgao", "nome_orgao_superior")], [rows("trips")], keep_keys=True).select("orgao", F.col("__g0").alias("agency"))
    modes = grouped(legs, [("meio_transporte", "meio_transporte")], [rows("legs")], keep_keys=True).select("meio_transporte", F.col("__g0").alias("mode"))
    urgent = collated_key(F.trim("viagem_urgente")) == "SIM"
    used = legs.select(KEY, collated_key("meio_transporte").alias("mode")).distinct()
    costs = trips.select(KEY, collated_key("nome_orgao_superior").alias("agency"), "valor_total", urgent.alias("urgent")).join(used, KEY)
    of = lambda flag, column: F.when(F.col("urgent") == flag, column)
    sums = costs.groupBy("agency", "mode").agg(
        F.count(of(True, F.lit(1))).alias("qtd_urgentes"), F.count(of(False, F.lit(1))).alias("qtd_regulares"),
        F.sum(of(True, F.col("valor_total"))).alias("urgent_sum"), F.sum(of(False, F.col("valor_total"))).alias("regular_sum"))
    means = sums.join(agencies, "agency").join(modes, "mode").select(
        "orgao", "meio_transporte", "qtd_urgentes", "qtd_regulares", exact_mean("urgent_sum", "qtd_urgentes", "decimal(16,6)").alias("custo_medio_urgente"),
        exact_mean("regular_sum", "qtd_regulares", "decimal(16,6)").alias("custo_medio_regular"))
    return means.withColumn("diferenca", (F.col("custo_medio_urgente") - F.col("custo_medio_regular")).cast("decimal(17,6)"))
