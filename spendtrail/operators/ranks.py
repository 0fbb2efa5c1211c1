"""Exact quantiles of large groups.

Sorting a group to pick a value by its rank would pull it into one task.  Ranks
are narrowed down digit by digit instead: counts by the leading digits tell which
of them the wanted value begins with, then only values that begin so are counted
by their next digits.  No task sees more than ``STEP`` counts of a group.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendtrail.session import checkpoint_dir

STEP = 10_000


def exact_quantiles(df: DataFrame, group: str, value: Column, quantiles: Sequence[Fraction], digits: int = 12) -> DataFrame:
    """For each ``group``, an array of the smallest values that at least the given
    shares of its rows do not exceed (``quantiles``).

    ``value`` is a whole number from 0 to below ten to the ``digits``; null ones do
    not count.  Null groups are left out."""
    checkpoint_dir(df.sparkSession)
    counts = df.select(F.col(group).alias("group"), value.cast("bigint").alias("value")).dropna().groupBy("group", "value").agg(F.count("*").alias("n")).checkpoint()
    shares = F.array(*[F.struct(F.lit(i).alias("nth"), F.lit(q.numerator).alias("over"), F.lit(q.denominator).alias("under")) for i, q in enumerate(quantiles)])
    wanted = counts.groupBy("group").agg(F.sum("n").alias("rows")).select("group", "rows", F.inline(shares)).select(
        "group", "nth", F.expr("greatest(1, (rows * over + under - 1) div under)").alias("rank"), F.lit(0).cast("bigint").alias("start"))
    unit = STEP ** -(-digits // 4)
    while unit > 1:
        above, unit = unit, unit // STEP
        part = counts.join(wanted, "group").where(F.expr(f"value div {above} = start"))
        sizes = part.groupBy("group", "nth", "rank", F.expr(f"value div {unit}").alias("start")).agg(F.sum("n").alias("n"))
        so_far = F.sum("n").over(Window.partitionBy("group", "nth").orderBy("start"))
        wanted = sizes.withColumn("so_far", so_far).where("so_far >= rank and so_far - n < rank").select(
            "group", "nth", (F.col("rank") - F.col("so_far") + F.col("n")).alias("rank"), "start").checkpoint()
    found = F.sort_array(F.collect_list(F.struct("nth", "start")))
    return wanted.groupBy(F.col("group").alias(group)).agg(F.transform(found, lambda x: x["start"]).alias("quantiles"))
