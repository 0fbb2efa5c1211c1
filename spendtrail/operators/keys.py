"""Dense integer keys and ranks computed across the cluster.

A global ``row_number()`` over an ordered window would pull every row into one
task.  ``dense_index`` instead range-partitions the rows on the ordering, sorts
each partition, records each row's position in its partition and stores that
layout as Parquet, which takes a fraction of a checkpoint's room; then it only needs the row count of every partition, a table of one
small row each, to turn positions into global numbers 1..n.

Rows that tie on every ordering column are spread by where they are stored, so
even a group of identical copies holding a third of the table splits over many
partitions.  For that the rows are stored before they are dealt out: a task that
has to run again after an executor is lost finds every row in its old place, and
deals none of them twice or to nobody.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendtrail.functions.text import as_col
from spendtrail.session import checkpoint_dir, scratch_path, stored

_LOCAL_BITS = (1 << 33) - 1  # monotonically_increasing_id keeps the row number in its low 33 bits


def dense_index(df: DataFrame, order: Sequence[Column | str], name: str, is_stored: bool = False) -> DataFrame:
    """Add ``name``: 1..n, dense, following ``order`` (ties in arbitrary order).

    ``is_stored`` says that ``df`` only selects from stored files, so that it
    need not be stored once more."""
    spark = df.sparkSession
    checkpoint_dir(spark)  # is set, if it was not
    order_cols = [as_col(c) for c in order]
    laid_out = (
        (df if is_stored else df.checkpoint(eager=True)).withColumn("__spread", F.monotonically_increasing_id())
        .repartitionByRange(*order_cols, F.col("__spread"))
        .sortWithinPartitions(*order_cols, F.col("__spread"))
        .withColumn("__part", F.spark_partition_id())
        .withColumn("__pos", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOCAL_BITS)))
        .drop("__spread")
    )
    laid_out = stored(laid_out, scratch_path(spark, "dense-index"))
    sizes = sorted(laid_out.groupBy("__part").count().collect())
    starts = accumulate((size for _, size in sizes), initial=1)
    offsets = spark.createDataFrame([(part, start) for (part, _), start in zip(sizes, starts)], "__part int, __start bigint")
    numbered = laid_out.join(F.broadcast(offsets), "__part")  # one row per partition
    return numbered.select(*df.columns, (F.col("__start") + F.col("__pos")).alias(name))


def with_surrogate_key(df: DataFrame, name: str, order: Sequence[str] | None = None, is_stored: bool = False) -> DataFrame:
    """Number rows 1..n in ascending order of ``order`` (default: all columns,
    in schema order, nulls first); the key becomes the first column."""
    cols = list(order) if order is not None else list(df.columns)
    numbered = dense_index(df, [F.col(c).asc_nulls_first() for c in cols], name, is_stored)
    return numbered.select(name, *df.columns)


def competition_rank(df: DataFrame, metric: str, name: str, descending: bool = True) -> DataFrame:
    """Add ``name`` = 1 + number of rows with a strictly better ``metric``
    (equal metrics share a rank; null metrics rank last)."""
    direction = F.col(metric).desc_nulls_last() if descending else F.col(metric).asc_nulls_last()
    indexed = dense_index(df, [direction], "__idx")
    firsts = indexed.groupBy(F.col(metric).alias("__metric")).agg(F.min("__idx").alias("__first"))
    joined = indexed.join(firsts, F.col(metric).eqNullSafe(F.col("__metric")), "inner")
    return joined.select(*df.columns, F.col("__first").cast("int").alias(name))


def top_k(df: DataFrame, metric: str, k: int, tiebreak: Sequence[str], descending: bool = True) -> DataFrame:
    """The ``k`` rows with the largest ``metric`` (null last); ties go to the
    smaller ``tiebreak`` values in binary order.  Plans as a bounded top-k."""
    m = F.col(metric).desc_nulls_last() if descending else F.col(metric).asc_nulls_last()
    return df.orderBy(m, *[F.col(c).asc_nulls_first() for c in tiebreak]).limit(k)
