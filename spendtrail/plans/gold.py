"""The gold layer: payments per paying agency, as a stored table and as a view.

One row per paying agency name (collated; '' is a group), labelled by its
smallest spelling: distinct trips, payment rows (null amounts and repeats
included), total paid (null when every amount is null) and the exact mean of the
non-null amounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendtrail.functions.stats import exact_mean_sql
from spendtrail.operators.grouping import distinct_count, grouped, mean, rows, total
from spendtrail.operators.keys import top_k
from spendtrail.operators.silver import KEY, SilverLayer
from spendtrail.operators.validate import ROW_OK
from spendtrail.plans.common import layer
from spendtrail.sinks.tables import TableStore

GOLD_TABLE = "gold_pagamentos_por_orgao"
FACTS_TABLE = "gold_fatos_viagem"
GOLD_VIEW = "vw_gold_pagamentos_por_orgao"
GOLD_COLUMNS = ["orgao_pagador", "qtd_viagens", "qtd_pagamentos", "valor_total_pago",
                "valor_medio_pagamento"]


def payments_by_agency(payments: DataFrame) -> DataFrame:
    """Gold aggregate over silver payments that carry the collated trip key ``_k``."""
    return grouped(
        payments,
        [("orgao_pagador", "nome_orgao_pagador")],
        [
            distinct_count("qtd_viagens", KEY),
            rows("qtd_pagamentos"),
            total("valor_total_pago", "valor", "decimal(20,2)"),
            mean("valor_medio_pagamento", "valor", "decimal(14,6)"),
        ],
    )


# The view joins the published tables itself, so it follows any later change to them.  Tables are written as ``{name}``.
GOLD_VIEW_SQL = """
SELECT
  min(p.nome_orgao_pagador) AS orgao_pagador,
  count(DISTINCT v.k) AS qtd_viagens,
  count(1) AS qtd_pagamentos,
  CAST(sum(p.valor) AS DECIMAL(20,2)) AS valor_total_pago,
  {mean} AS valor_medio_pagamento
FROM (SELECT *, {pkey} AS k, {agency} AS a FROM {payments}) p
JOIN (SELECT {tkey} AS k FROM {trips}) v ON v.k = p.k
GROUP BY p.a
"""


def _collation_sql(column: str) -> str:
    from spendtrail.functions.text import ACCENTED, UNACCENTED
    return f"upper(translate(rtrim(coalesce({column}, '')), '{ACCENTED}', '{UNACCENTED}'))"


def gold_view_sql(payments: str = "silver_pagamento", trips: str = "silver_viagem") -> str:
    """The payer aggregate as a query over two tables of a store."""
    return GOLD_VIEW_SQL.format(
        pkey=_collation_sql("id_viagem"), agency=_collation_sql("nome_orgao_pagador"),
        tkey=_collation_sql("id_viagem"), mean=exact_mean_sql("sum(p.valor)", "count(p.valor)"),
        payments=f"{{{payments}}}", trips=f"{{{trips}}}")


def gold_payments_by_agency(spark: SparkSession, folder: str) -> DataFrame:
    """Gold table: payer aggregate over the silver layer, stored by full overwrite."""
    silver = layer(spark, folder, "raw_pagamento")
    store = TableStore(spark)
    return store.write(payments_by_agency(silver.payments), GOLD_TABLE)


def gold_view(spark: SparkSession, folder: str) -> DataFrame:
    """Publish silver trips and payments, then read the payer view defined over them."""
    silver = layer(spark, folder, "raw_pagamento")
    store = TableStore(spark)
    with store.release(views={GOLD_VIEW: gold_view_sql()}) as write:
        write(silver.table("silver_viagem"), "silver_viagem")
        write(silver.table("silver_pagamento"), "silver_pagamento")
    return spark.table(store.qualified(GOLD_VIEW))


def trip_facts(silver: SilverLayer) -> DataFrame:
    """One row per silver trip, with totals of its legs, tickets and payments.

    Children are added up by trip before they are joined, so they neither multiply
    each other nor need to be told from orphans first: each table is shuffled by
    trip, in most cases once, and already summed up as far as one task can."""
    money = lambda column: F.coalesce(F.col(column), F.lit(0).cast("decimal(10,2)"))
    ok = lambda table: silver.checked_alone(table).where(ROW_OK)
    number = "sequencia_trecho"
    numbered = silver.checked_alone("raw_trecho").groupBy(KEY, number).agg(
        F.count("*").alias("all"), F.count(F.when(F.col(ROW_OK), 1)).alias("legs"), F.sum(F.when(F.col(ROW_OK), F.col("numero_diarias"))).alias("days"))
    legs = numbered.where(F.col(number).isNull() | (F.col("all") == 1)).groupBy(KEY).agg(F.sum("legs").alias("qtd_trechos"), F.sum("days").alias("numero_diarias"))
    tickets = ok("raw_passagem").groupBy(KEY).agg(F.count("*").alias("qtd_bilhetes"), F.sum(money("valor_passagem") + money("taxa_servico")).alias("valor_bilhetes"))
    payments = ok("raw_pagamento").groupBy(KEY).agg(F.count("*").alias("qtd_pagamentos"), F.sum("valor").alias("valor_pago"))
    facts = silver.trips.select(KEY, "id_viagem", "nome_orgao_superior", "data_inicio", "duracao_dias", "valor_total")
    for totals in (legs, tickets, payments):
        facts = facts.join(totals, KEY, "left")
    zero = lambda name, dtype: F.coalesce(F.col(name), F.lit(0)).cast(dtype).alias(name)
    return facts.select("id_viagem", "nome_orgao_superior", "data_inicio", "duracao_dias", "valor_total", zero("qtd_trechos", "bigint"), zero("numero_diarias", "decimal(20,2)"),
                        zero("qtd_bilhetes", "bigint"), zero("valor_bilhetes", "decimal(21,2)"), zero("qtd_pagamentos", "bigint"), zero("valor_pago", "decimal(20,2)"))


def gold_trip_facts(spark: SparkSession, folder: str) -> DataFrame:
    """One analysis-ready row per trip: its cost next to totals of its legs, tickets and payments; stored by full overwrite."""
    return TableStore(spark).write(trip_facts(layer(spark, folder)), FACTS_TABLE)


def top_paying_agency(spark: SparkSession, folder: str) -> DataFrame:
    """Question 7: the paying agency that paid the most, with its gold row."""
    silver = layer(spark, folder, "raw_pagamento")
    return top_k(payments_by_agency(silver.payments), "valor_total_pago", 1, ["orgao_pagador"])
