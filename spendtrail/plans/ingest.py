"""The extract stage: export archives (or CSV files) to all-text raw tables.

Full refresh: the four CSV members of the archives are read by position and
published in one release, so a missing member or a malformed line leaves the
published raw tables as they were.  Rows loaded per table are recorded with a
Spark ``Observation`` while they are written, without a second scan, and kept as
an audit table.

Incremental: archives are loaded in batches.  The rows of a batch and its entries
in the ledger of loaded archives are one release that adds to the tables, so a
load interrupted at any point and started again goes on with the first batch
that was not complete.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from spendtrail.schemas import LOAD_TABLES, EXPORT_YEAR, member_name
from spendtrail.sinks.tables import TableStore
from spendtrail.sources.tables import read_raw_table
from spendtrail.sources.zipcsv import read_zip_member

LEDGER = "raw_ingest_ledger"


def write_raw(spark: SparkSession, archives: Sequence[str], write: Callable[[DataFrame, str], DataFrame],
              year: int = EXPORT_YEAR) -> tuple[dict[str, DataFrame], DataFrame]:
    """Write the four raw tables and their row counts to a release; returns both."""
    tables, counts = {}, []
    for table in LOAD_TABLES:
        loaded = Observation(f"loaded_{table}")
        df = read_zip_member(spark, archives, member_name(table, year), table)
        tables[table] = write(df.observe(loaded, F.count(F.lit(1)).alias("rows")), table)
        counts.append((table, loaded.get["rows"]))
    return tables, write(spark.createDataFrame(counts, "table string, rows bigint"), "audit_raw_load")


def ingest_archives(spark: SparkSession, archives: Sequence[str], store: TableStore,
                    year: int = EXPORT_YEAR) -> DataFrame:
    """Full refresh of the four raw tables from the archives; returns rows per table."""
    with store.release() as write:
        return write_raw(spark, archives, write, year)[1]


def ingest_incremental(spark: SparkSession, archives: Sequence[str], store: TableStore,
                       year: int = EXPORT_YEAR, batch: int | None = None, max_batches: int | None = None) -> DataFrame:
    """Append archives not yet loaded, ``batch`` archives per release (as many as
    the cluster has task slots, unless given).

    Archives are told apart by their full path, so those of different folders may
    share a file name.  Returns the ledger of loaded archives.  ``max_batches``
    stops after that many batches (a planned stop; an unplanned one behaves the
    same on restart)."""
    done = {r.archive for r in store.read(LEDGER).collect()} if store.has(LEDGER) else set()
    todo = [a for a in archives if a not in done]
    batch = batch or spark.sparkContext.defaultParallelism
    batches = [todo[i:i + batch] for i in range(0, len(todo), batch)]
    for group in batches[:max_batches]:
        with store.release(append=True) as write:
            for table in LOAD_TABLES:
                write(read_zip_member(spark, group, member_name(table, year), table), table)
            write(spark.createDataFrame([(a,) for a in group], "archive string"), LEDGER)
    return store.read(LEDGER)


def raw_counts(store: TableStore) -> DataFrame:
    """Rows per raw table as stored."""
    parts = [read_raw_table(store.spark, store, t).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table"), "rows")
             for t in LOAD_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
