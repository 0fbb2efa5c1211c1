"""Running totals of a stream, as a folder of snapshots.

Each micro-batch adds its changes to the totals before it and writes the sums as
a new snapshot, so a reader needs only the last one, however long the stream has
run.  A batch that is replayed after a failure starts from the same totals as
the first time.  Text columns are what totals are kept for, integers what is
summed.  A ledger belongs to one stream checkpoint.

Some totals depend on all rows of a trip, whenever they arrive.  For these the
checkpoint also keeps counts by trip: each micro-batch stores its own, and looks
up the earlier ones of the trips it has rows of.  What those trips added to the
totals before and what they add now gives the changes.  Stored counts are merged
now and then, so that they stay few files.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendtrail.session import matching_paths

BEFORE = "_before"  # ends the names of counts as they were before a batch
MERGE_EVERY = 16  # batches


def _totals(rows: DataFrame) -> DataFrame:
    keys = [name for name, kind in rows.dtypes if kind == "string"]
    return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in rows.columns if c not in keys])


def ledger_sink(path: str, schema: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that adds batches of ``schema`` to a ledger."""
    def write(batch: DataFrame, batch_id: int) -> None:
        before = read_ledger(batch.sparkSession, path, schema, batch_id)
        _totals(before.unionByName(_totals(batch))).write.parquet(f"{path}/{batch_id}-{time.time_ns()}")
    return write


def _snapshots(spark: SparkSession, path: str, before_batch: int | None = None) -> dict[int, str]:
    """The last complete snapshot that each batch wrote."""
    complete = [p.split("/")[-2] for p in matching_paths(spark, f"{path}/*/_SUCCESS")]
    snapshots = sorted(tuple(map(int, name.split("-"))) for name in complete)
    return {batch: f"{path}/{batch}-{written}" for batch, written in snapshots if before_batch is None or batch < before_batch}


def read_ledger(spark: SparkSession, path: str, schema: str, before_batch: int | None = None) -> DataFrame:
    """The totals after the last batch (or the last one before ``before_batch``);
    none if nothing was written yet."""
    snapshots = _snapshots(spark, path, before_batch)
    if not snapshots:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(snapshots[max(snapshots)])


def counts_sink(ledger: str, schema: str, checkpoint: str, key: str,
                changes: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function for totals that depend on all rows of a ``key``.

    Batches hold counts (integers) by ``key`` and other text columns.  ``changes``
    gets all counts of the keys in a batch, with those before it in columns named
    ``..._before``, and returns what to add to the ledger.  The rows of a key are
    in one partition."""
    add, parts, merged = ledger_sink(ledger, schema), f"{checkpoint}/counts/parts", f"{checkpoint}/counts/merged"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, name = batch.sparkSession, f"{batch_id}-{time.time_ns()}"
        read = spark.read.schema(batch.schema)
        _totals(batch).write.parquet(f"{parts}/{name}")
        new = read.parquet(f"{parts}/{name}")
        whole = _snapshots(spark, merged, batch_id)
        earlier = [whole[max(whole)]] if whole else []
        earlier += [path for b, path in _snapshots(spark, parts, batch_id).items() if b > max(whole, default=-1)]
        groups = [c for c, kind in new.dtypes if kind == "string"]
        counts = [c for c in new.columns if c not in groups]
        both = new.select("*", *[F.lit(0).cast("long").alias(c + BEFORE) for c in counts])
        if earlier:
            old = read.parquet(*earlier)
            if batch_id % MERGE_EVERY == MERGE_EVERY - 1:
                _totals(old.unionByName(new)).write.parquet(f"{merged}/{name}")
            known = old.join(new.select(key), key, "left_semi")
            both = both.unionByName(known.select("*", *[F.col(c).alias(c + BEFORE) for c in counts]))
        add(changes(_totals(both.repartition(key))), batch_id)
    return write
