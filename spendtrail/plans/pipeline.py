"""The whole run as one job: archives -> raw -> silver -> gold table and view.

Raw tables from the archives, the four silver tables with their quarantine and
load report, the gold aggregate and the view of it make up one release, each read back as the
next one's input.  A failure in any stage leaves the previously published tables
unchanged.  A rerun on the same archives publishes identical tables, surrogate
keys included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spendtrail.functions.text import collated_key
from spendtrail.operators.silver import KEY, SilverLayer
from spendtrail.plans.gold import GOLD_TABLE, GOLD_VIEW, gold_view_sql, payments_by_agency
from spendtrail.plans.ingest import write_raw
from spendtrail.plans.load import write_silver
from spendtrail.schemas import EXPORT_YEAR
from spendtrail.sinks.tables import TableStore


def run_pipeline(spark: SparkSession, archives: Sequence[str], store: TableStore,
                 year: int = EXPORT_YEAR) -> DataFrame:
    """Load the archives end to end and return the published gold table."""
    with store.release(views={GOLD_VIEW: gold_view_sql()}) as write:
        raw, _ = write_raw(spark, archives, write, year)
        silver, _ = write_silver(SilverLayer(raw, reuse=True), write)
        payments = silver["silver_pagamento"].withColumn(KEY, collated_key("id_viagem"))
        gold = write(payments_by_agency(payments), GOLD_TABLE)
    return gold
