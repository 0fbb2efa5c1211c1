"""Ticket analytics: routes, fares and how far ahead tickets are bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendtrail.operators.grouping import count_of, float_mean, grouped, maximum, mean, minimum, rows, total
from spendtrail.operators.keys import top_k
from spendtrail.operators.silver import KEY
from spendtrail.plans.common import layer


def _tickets(spark: SparkSession, folder: str) -> DataFrame:
    return layer(spark, folder, "raw_passagem").tickets


def top_ticket_routes(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Outbound routes (origin city to destination city) with the most tickets."""
    routes = grouped(_tickets(spark, folder),
                     [("cidade_origem_ida", "cidade_origem_ida"), ("cidade_destino_ida", "cidade_destino_ida")],
                     [rows("qtd_bilhetes"), mean("tarifa_media", "valor_passagem", "decimal(14,6)")])
    return top_k(routes, "qtd_bilhetes", k, ["cidade_origem_ida", "cidade_destino_ida"])


def ticket_cost_by_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Ticket counts, fares and service fees per transport mode."""
    return grouped(_tickets(spark, folder), [("meio_transporte", "meio_transporte")],
                   [rows("qtd_bilhetes"), total("tarifas", "valor_passagem", "decimal(20,2)"),
                    total("taxas", "taxa_servico", "decimal(20,2)"),
                    mean("tarifa_media", "valor_passagem", "decimal(14,6)")])


def ticket_purchase_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    """Days from ticket issue to trip start, per transport mode."""
    silver = layer(spark, folder, "raw_passagem")
    joined = silver.tickets.join(silver.trips.select(KEY, "data_inicio"), KEY, "inner")
    lead = joined.withColumn("__lead", F.datediff("data_inicio", "data_emissao")).filter(
        F.col("__lead").isNotNull())
    return grouped(lead, [("meio_transporte", "meio_transporte")],
                   [count_of("qtd_bilhetes", "__lead"), float_mean("antecedencia_media", "__lead"),
                    minimum("antecedencia_minima", F.col("__lead").cast("int")),
                    maximum("antecedencia_maxima", F.col("__lead").cast("int"))])


def ticket_amount_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Trips whose recorded fares differ from their tickets' fares plus fees."""
    silver = layer(spark, folder, "raw_passagem")
    zero = F.lit(0).cast("decimal(10,2)")
    billed = silver.tickets.groupBy(KEY).agg(
        F.sum(F.coalesce("valor_passagem", zero) + F.coalesce("taxa_servico", zero)).alias("__b"))
    joined = silver.trips.select(KEY, "id_viagem", "valor_passagens").join(billed, KEY, "left")
    out = joined.select(
        "id_viagem", F.coalesce("valor_passagens", zero).alias("valor_passagens"),
        F.coalesce("__b", zero).cast("decimal(21,2)").alias("bilhetes"))
    out = out.withColumn("diferenca", (F.col("valor_passagens") - F.col("bilhetes")).cast("decimal(22,2)"))
    return out.filter(F.col("diferenca") != 0)
