"""The project's business questions over the silver layer, with and without cut-offs.

Groups are collated labels shown under their smallest spelling; top-k cut-offs
rank null metrics last and break ties by the smaller label in binary order.
Cut-offs plan as a bounded top-k (only k rows per task reach the final merge).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendtrail.operators.grouping import grouped, mean, rows, total
from spendtrail.operators.keys import competition_rank, top_k
from spendtrail.plans.common import layer
from spendtrail.plans.gold import GOLD_TABLE
from spendtrail.sinks.tables import TableStore


def cost_by_agency(trips: DataFrame) -> DataFrame:
    return grouped(trips, [("orgao", "nome_orgao_superior")],
                   [rows("qtd_viagens"), total("custo_total", "valor_total", "decimal(22,2)")])


def top_agencies_by_cost(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Question 1: the parent agencies with the highest total trip cost."""
    by_agency = cost_by_agency(layer(spark, folder).trips).select("orgao", "custo_total")
    return top_k(by_agency, "custo_total", k, ["orgao"])


def agency_cost_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Question 1 without a cut-off: every parent agency with trips, cost and rank."""
    return competition_rank(cost_by_agency(layer(spark, folder).trips), "custo_total", "posicao")


def top_destinations_by_avg_cost(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Question 2: destination texts (unsplit) with the highest mean trip cost."""
    by_dest = grouped(layer(spark, folder).trips, [("destinos", "destinos")],
                      [rows("qtd_viagens"), mean("custo_medio", "valor_total", "decimal(16,6)")])
    return top_k(by_dest, "custo_medio", k, ["destinos"])


def trips_with_cost_rows(trips: DataFrame) -> DataFrame:
    """Trips with a recorded total cost (greater than zero)."""
    return trips.filter(F.col("valor_total") > 0)


def trips_with_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Silver trips whose total cost is greater than zero."""
    return trips_with_cost_rows(layer(spark, folder).trips).select(
        "id_viagem", "nome_orgao_superior", "data_inicio", "data_fim", "valor_total", "duracao_dias")


def longest_costed_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Question 3: the longest trip with a recorded cost, its cost and agency."""
    costed = trips_with_cost_rows(layer(spark, folder).trips).select(
        "id_viagem", F.col("nome_orgao_superior").alias("orgao"), "duracao_dias", "valor_total")
    return top_k(costed, "duracao_dias", 1, ["id_viagem"])


def payment_types(payments: DataFrame) -> DataFrame:
    return grouped(payments, [("tipo_pagamento", "tipo_pagamento")],
                   [rows("qtd_pagamentos"), total("valor_total", "valor", "decimal(20,2)"),
                    mean("valor_medio", "valor", "decimal(14,6)")])


def top_payment_type_by_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Question 4: the payment type with the highest mean amount."""
    types = payment_types(layer(spark, folder, "raw_pagamento").payments)
    return top_k(types.select("tipo_pagamento", "qtd_pagamentos", "valor_medio"), "valor_medio", 1,
                 ["tipo_pagamento"])


def payment_type_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Question 4 without a cut-off: count, total and mean per payment type."""
    return payment_types(layer(spark, folder, "raw_pagamento").payments)


def legs_by_mode(legs: DataFrame) -> DataFrame:
    return grouped(legs, [("meio_transporte", "meio_transporte")], [rows("qtd_trechos")])


def legs_by_state(legs: DataFrame) -> DataFrame:
    return grouped(legs, [("destino_uf", "destino_uf")], [rows("qtd_trechos")])


def top_transport_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Question 5: the transport mode used on the most legs."""
    return top_k(legs_by_mode(layer(spark, folder, "raw_trecho").legs), "qtd_trechos", 1,
                 ["meio_transporte"])


def top_destination_state(spark: SparkSession, folder: str) -> DataFrame:
    """Question 6: the destination state of the most legs."""
    return top_k(legs_by_state(layer(spark, folder, "raw_trecho").legs), "qtd_trechos", 1,
                 ["destino_uf"])


def legs_by_destination_state(spark: SparkSession, folder: str) -> DataFrame:
    """Question 6 without a cut-off: every destination state, legs and rank."""
    return competition_rank(legs_by_state(layer(spark, folder, "raw_trecho").legs), "qtd_trechos",
                            "posicao")


def questions_report(spark: SparkSession, store: TableStore) -> DataFrame:
    """All seven business questions, answered from the tables that a run published.

    One row per answer: the question's number, the answer's place from 1, its
    label, and its amount and count where it has them.  All tables are those of
    the store's last release when it was opened."""
    paid = store.read(GOLD_TABLE)
    questions = [  # answers, their label, amount, count and the column that ranks them
        (top_agencies_by_cost(spark, store), "orgao", "custo_total", None, "custo_total"),
        (top_destinations_by_avg_cost(spark, store), "destinos", "custo_medio", "qtd_viagens", "custo_medio"),
        (longest_costed_trip(spark, store), "id_viagem", "valor_total", "duracao_dias", "duracao_dias"),
        (top_payment_type_by_avg(spark, store), "tipo_pagamento", "valor_medio", "qtd_pagamentos", "valor_medio"),
        (top_transport_mode(spark, store), "meio_transporte", None, "qtd_trechos", "qtd_trechos"),
        (top_destination_state(spark, store), "destino_uf", None, "qtd_trechos", "qtd_trechos"),
        (top_k(paid, "valor_total_pago", 1, ["orgao_pagador"]), "orgao_pagador", "valor_total_pago", "qtd_pagamentos", "valor_total_pago")]
    parts = []
    for number, (answers, label, amount, count, metric) in enumerate(questions, 1):
        value = (F.col(amount) if amount else F.lit(None)).cast("decimal(26,6)")
        quantity = (F.col(count) if count else F.lit(None)).cast("bigint")
        row = F.struct(F.col(metric).isNull().alias("last"), (-F.col(metric)).alias("metric"), F.col(label).alias("rotulo"), value.alias("valor"), quantity.alias("quantidade"))
        ranked = answers.agg(F.sort_array(F.collect_list(row)).alias("rows")).select(F.posexplode("rows").alias("place", "row"))  # a handful of rows
        parts.append(ranked.select(F.lit(number).alias("pergunta"), (F.col("place") + 1).alias("posicao"), "row.rotulo", "row.valor", "row.quantidade"))
    return reduce(DataFrame.unionByName, parts)
