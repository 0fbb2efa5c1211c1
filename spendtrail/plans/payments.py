"""Payment analytics: who pays, for whose trips, of which type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendtrail.functions.parse import br_date
from spendtrail.functions.text import collated_key, text_or_empty
from spendtrail.operators.grouping import distinct_count, grouped, mean, rows, total
from spendtrail.operators.silver import KEY
from spendtrail.plans.common import layer
from spendtrail.schemas import TRIP_ID

PER_DIEM_TYPE = "DIÁRIAS"


def payer_by_superior_agency(spark: SparkSession, folder: str) -> DataFrame:
    """Payment totals per (parent agency of the trip, paying agency)."""
    silver = layer(spark, folder, "raw_pagamento")
    joined = silver.payments.join(silver.trips.select(KEY, "nome_orgao_superior"), KEY, "inner")
    return grouped(joined,
                   [("orgao_superior", "nome_orgao_superior"), ("orgao_pagador", "nome_orgao_pagador")],
                   [rows("qtd_pagamentos"), total("valor_total", "valor", "decimal(20,2)")])


def payment_type_mix_by_agency(spark: SparkSession, folder: str) -> DataFrame:
    """Per paying agency, count and amount of each payment type."""
    payments = layer(spark, folder, "raw_pagamento").payments
    return grouped(payments,
                   [("orgao_pagador", "nome_orgao_pagador"), ("tipo_pagamento", "tipo_pagamento")],
                   [rows("qtd_pagamentos"), total("valor_total", "valor", "decimal(20,2)")])


def payments_by_agency_and_unit(spark: SparkSession, folder: str) -> DataFrame:
    """The gold measures per paying agency and paying managing unit."""
    payments = layer(spark, folder, "raw_pagamento").payments
    return grouped(payments,
                   [("orgao_pagador", "nome_orgao_pagador"), ("ug_pagadora", "nome_ug_pagadora")],
                   [distinct_count("qtd_viagens", KEY), rows("qtd_pagamentos"),
                    total("valor_total_pago", "valor", "decimal(20,2)"),
                    mean("valor_medio_pagamento", "valor", "decimal(14,6)")])


def rank_agencies_within_payment_type(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """For each payment type, the ``k`` paying agencies that paid the most of it.

    The window runs over the (type, payer) aggregate, one small group per type.
    """
    payments = layer(spark, folder, "raw_pagamento").payments
    sums = grouped(payments,
                   [("tipo_pagamento", "tipo_pagamento"), ("orgao_pagador", "nome_orgao_pagador")],
                   [total("valor_total", "valor", "decimal(20,2)")])
    w = Window.partitionBy("tipo_pagamento").orderBy(F.col("valor_total").desc_nulls_last(),
                                                     F.col("orgao_pagador").asc())
    ranked = sums.withColumn("posicao", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("posicao") <= k).select(
        "tipo_pagamento", "posicao", "orgao_pagador", "valor_total")


def payments_with_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Each silver payment with its trip's agency, start date and total."""
    silver = layer(spark, folder, "raw_pagamento")
    keyed = silver.keyed("raw_pagamento")
    trips = silver.trips.select(KEY, "nome_orgao_superior", "data_inicio", "valor_total")
    return keyed.join(trips, KEY, "inner").select(
        "id_pagamento", "id_viagem", "nome_orgao_pagador", "tipo_pagamento", "valor",
        "nome_orgao_superior", "data_inicio", "valor_total")


def trips_without_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Silver trips that no silver payment refers to."""
    silver = layer(spark, folder, "raw_pagamento")
    return silver.trips.join(silver.payments.select(KEY), KEY, "left_anti").select(
        "id_viagem", "nome_orgao_superior", "valor_total")


def trip_payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Trips whose recorded per diems differ from the per-diem payments made for them."""
    silver = layer(spark, folder, "raw_pagamento")
    per_diem = collated_key(F.lit(PER_DIEM_TYPE))
    paid = (silver.payments.filter(collated_key("tipo_pagamento") == per_diem)
            .groupBy(KEY).agg(F.sum(F.coalesce("valor", F.lit(0).cast("decimal(10,2)"))).alias("pago")))
    zero = F.lit(0).cast("decimal(10,2)")
    joined = silver.trips.select(KEY, "id_viagem", "valor_diarias").join(paid, KEY, "left")
    out = joined.select(
        "id_viagem",
        F.coalesce("valor_diarias", zero).alias("valor_diarias"),
        F.coalesce("pago", zero).cast("decimal(20,2)").alias("diarias_pagas"))
    out = out.withColumn("diferenca", (F.col("valor_diarias") - F.col("diarias_pagas")).cast("decimal(21,2)"))
    return out.filter(F.col("diferenca") != 0)


def agency_payment_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per parent agency: recorded cost of its trips next to the payments made
    for them (amounts null as 0) and the difference."""
    silver = layer(spark, folder, "raw_pagamento")
    zero = F.lit(0).cast("decimal(10,2)")
    paid = silver.payments.groupBy(KEY).agg(F.sum(F.coalesce("valor", zero)).alias("__pago"))
    trips = silver.trips.select(KEY, "nome_orgao_superior", "valor_total").join(paid, KEY, "left") \
        .withColumn("__pago", F.coalesce("__pago", zero))
    out = grouped(trips, [("orgao", "nome_orgao_superior")],
                  [rows("qtd_viagens"), total("custo_registrado", "valor_total", "decimal(22,2)"),
                   total("valor_pago", "__pago", "decimal(22,2)")])
    return out.withColumn("diferenca", (F.col("custo_registrado") - F.col("valor_pago")).cast("decimal(23,2)"))


def payer_concentration_by_agency(spark: SparkSession, folder: str) -> DataFrame:
    """Per parent agency of the trips, its payments, those made by other payers,
    and the largest of these payers with its share."""
    silver = layer(spark, folder, "raw_pagamento")
    joined = silver.payments.join(silver.trips.select(KEY, "nome_orgao_superior"), KEY)
    paid = F.coalesce("valor", F.lit(0).cast("decimal(10,2)"))
    pairs = grouped(joined, [("orgao_superior", "nome_orgao_superior"), ("pagador", "nome_orgao_pagador")],
                    [total("valor", paid, "decimal(20,2)")], keep_keys=True)
    outside = F.col("__g0") != F.col("__g1")
    largest = F.min(F.when(outside, F.struct((-F.col("valor")).alias("minus"), "pagador")))
    sums = pairs.groupBy("__g0", "orgao_superior").agg(
        F.sum("valor").cast("decimal(20,2)").alias("valor_total"),
        F.coalesce(F.sum(F.when(outside, F.col("valor"))), F.lit(0)).cast("decimal(20,2)").alias("valor_externo"),
        largest.alias("largest"))
    payer_sum = (-F.col("largest.minus")).cast("decimal(20,2)")
    share = F.when(F.col("valor_total") != 0, payer_sum.cast("double") / F.col("valor_total").cast("double"))
    return sums.select("orgao_superior", "valor_total", "valor_externo", F.col("largest.pagador").alias("maior_financiador"),
                       payer_sum.alias("valor_financiador"), share.alias("participacao"))


def payment_lag_by_agency(spark: SparkSession, folder: str) -> DataFrame:
    """Days from a trip's end to the payment of its bills, per paying agency and payment type.

    Orders are counted per lag first, so means and percentiles are exact and
    come from a table of a few rows per group."""
    paid_on, _ = br_date("data_do_pagamento")
    orders = spark.read.parquet(f"{folder}/ordem_bancaria.parquet").select(
        collated_key(TRIP_ID).alias(KEY), text_or_empty("nome_do_orgao_pagador").alias("pagador"),
        text_or_empty("tipo_de_pagamento").alias("tipo"), paid_on.alias("paid_on"))
    ended = layer(spark, folder, "raw_viagem").trips.select(KEY, "data_fim")
    lags = orders.join(ended, KEY).withColumn("lag", F.datediff("paid_on", "data_fim")).where("lag is not null")
    counts = grouped(lags, [("orgao_pagador", "pagador"), ("tipo_pagamento", "tipo")], [rows("n")], keys=[("lag", "lag")])
    group = Window.partitionBy("orgao_pagador", "tipo_pagamento")
    counts = counts.withColumns({"up_to": F.sum("n").over(group.orderBy("lag")), "all": F.sum("n").over(group)})
    return counts.groupBy("orgao_pagador", "tipo_pagamento").agg(
        F.sum("n").alias("qtd_ordens"), (F.sum(F.col("lag") * F.col("n")) / F.sum("n")).alias("atraso_medio"),
        F.min(F.when(10 * F.col("up_to") >= 9 * F.col("all"), F.col("lag"))).alias("atraso_p90"), F.max("lag").alias("atraso_maximo"))


def per_diem_rate_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per-diem money paid per day of allowance, per destination state.

    A trip's paid per diems are shared among its legs by their number of per
    diems; trips without either do not count."""
    silver = layer(spark, folder, "raw_pagamento", "raw_trecho")
    is_per_diem = collated_key("tipo_pagamento") == collated_key(F.lit(PER_DIEM_TYPE))
    paid = silver.payments.where(is_per_diem & F.col("valor").isNotNull()).groupBy(KEY).agg(F.sum("valor").alias("paid"))
    legs = silver.legs.select(KEY, "destino_uf", "numero_diarias")
    trips = legs.groupBy(KEY).agg(F.sum("numero_diarias").alias("days")).where("days > 0").join(paid, KEY)
    shared = legs.join(trips, KEY, "left")
    days = F.when(F.col("paid").isNotNull() & (F.col("numero_diarias") > 0), F.col("numero_diarias"))
    share = F.col("paid").cast("double") * days.cast("double") / F.col("days").cast("double")
    states = grouped(shared, [("destino_uf", "destino_uf")], [total("numero_diarias", days, "decimal(20,2)"), total("valor_pago", share, "double")])
    return states.where("numero_diarias is not null").withColumn("valor_por_diaria", F.col("valor_pago") / F.col("numero_diarias").cast("double"))
