"""Shared entry helpers of the query plans."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendtrail.functions.text import collated_key
from spendtrail.operators.silver import KEY, SilverLayer
from spendtrail.operators.validate import ROW_OK
from spendtrail.schemas import LOAD_TABLES, SPECS
from spendtrail.sinks.tables import TableStore
from spendtrail.sources.tables import read_raw


class PublishedLayer(SilverLayer):
    """The silver layer as a load published it: rows are read, not validated again."""

    def __init__(self, store: TableStore):
        super().__init__(read_raw(store.spark, store, LOAD_TABLES))
        self.store = store

    def _published(self, raw_table: str) -> DataFrame:
        return self.store.read(SPECS[raw_table].table).withColumn(KEY, collated_key("id_viagem"))

    @cached_property
    def trips(self) -> DataFrame:
        return self._published("raw_viagem")

    def child(self, table: str) -> DataFrame:
        return self._published(table).select(KEY, *SPECS[table].names)

    def checked_alone(self, table: str) -> DataFrame:
        return self.child(table).withColumn(ROW_OK, F.lit(True))

    def keyed(self, table: str) -> DataFrame:
        return self._published(table)


def layer(spark: SparkSession, folder: str | TableStore, *tables: str) -> SilverLayer:
    """The silver layer over the raw tables in ``folder`` (trips always included),
    or, given a ``TableStore``, the one published there."""
    if isinstance(folder, TableStore):
        return PublishedLayer(folder)
    wanted = ("raw_viagem", *[t for t in tables if t != "raw_viagem"]) if tables else LOAD_TABLES
    return SilverLayer(read_raw(spark, folder, wanted))
