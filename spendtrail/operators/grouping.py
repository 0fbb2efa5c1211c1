"""Grouping on collated labels.

Every report in this domain groups text labels *collated* (case, accents and
trailing blanks ignored) and shows each group under its smallest spelling in
binary order.  ``min`` over strings has no fixed-width aggregation buffer, so a
direct ``groupBy(key).agg(min(label), ...)`` plans as a sort-based aggregate that
sorts the whole input on the map side.  ``grouped`` avoids that with two levels:

1. hash-aggregate by (collated key, exact spelling) computing partial measures;
   map-side combining shrinks the input to one row per spelling per task, so a
   hot label never concentrates raw rows in one task;
2. merge the (small) per-spelling partials by collated key, taking the minimum
   spelling as the label.

A distinct count adds its column to the first level, which then has a row per
spelling and distinct value, and counts the values in the second; the input is
scanned once.  Such rows hardly combine, so a task would have to hold almost all of
its input: rows are first dealt by value into partitions of limited size.  Sketches,
and distinct counts beyond the first, cannot be merged that way: they run as a separate aggregation over the collated key and are
joined to the small grouped result.

With several labels, the first level is checkpointed: each label's smallest
spelling and the totals are all derived from it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendtrail.functions.stats import exact_mean
from spendtrail.functions.text import as_col, collated_key, text_or_empty
from spendtrail.session import checkpoint_dir


@dataclass
class Measure:
    """An aggregate split into partial (per spelling), merge and finishing steps."""

    name: str
    partial: list[Column] = field(default_factory=list)
    merge: list[Column] = field(default_factory=list)
    finish: Column | None = None
    direct: Column | None = None
    distinct: Column | None = None


def _p(name: str, tag: str) -> str:
    return f"__{name}__{tag}"


def rows(name: str) -> Measure:
    """Number of rows, nulls and repeats included."""
    p = _p(name, "n")
    return Measure(name, [F.count(F.lit(1)).alias(p)], [F.sum(p).alias(p)], F.col(p).alias(name))


def count_of(name: str, c: str | Column) -> Measure:
    """Number of non-null values."""
    p = _p(name, "n")
    return Measure(name, [F.count(as_col(c)).alias(p)], [F.sum(p).alias(p)], F.col(p).alias(name))


def count_if(name: str, cond: Column) -> Measure:
    p = _p(name, "n")
    return Measure(name, [F.count(F.when(cond, F.lit(1))).alias(p)], [F.sum(p).alias(p)],
                   F.col(p).alias(name))


def total(name: str, c: str | Column, dtype: str) -> Measure:
    """Exact sum; null when every value is null."""
    p = _p(name, "s")
    return Measure(name, [F.sum(as_col(c)).alias(p)], [F.sum(p).alias(p)],
                   F.col(p).cast(dtype).alias(name))


def mean(name: str, c: str | Column, dtype: str = "decimal(14,6)") -> Measure:
    """Exact mean of the non-null values, rounded half up to 6 places."""
    s, n = _p(name, "s"), _p(name, "c")
    value = as_col(c)
    return Measure(name, [F.sum(value).alias(s), F.count(value).alias(n)],
                   [F.sum(s).alias(s), F.sum(n).alias(n)], exact_mean(s, n, dtype).alias(name))


def float_mean(name: str, c: str | Column) -> Measure:
    s, n = _p(name, "s"), _p(name, "c")
    value = as_col(c).cast("double")
    return Measure(name, [F.sum(value).alias(s), F.count(value).alias(n)],
                   [F.sum(s).alias(s), F.sum(n).alias(n)], (F.col(s) / F.col(n)).alias(name))


def minimum(name: str, c: str | Column) -> Measure:
    p = _p(name, "min")
    return Measure(name, [F.min(as_col(c)).alias(p)], [F.min(p).alias(p)], F.col(p).alias(name))


def maximum(name: str, c: str | Column) -> Measure:
    p = _p(name, "max")
    return Measure(name, [F.max(as_col(c)).alias(p)], [F.max(p).alias(p)], F.col(p).alias(name))


def distinct_count(name: str, c: str | Column) -> Measure:
    """Exact number of distinct values (give a collated key to count collated)."""
    return Measure(name, direct=F.count_distinct(as_col(c)), distinct=as_col(c),
                   finish=F.coalesce(F.col(_p(name, "d")), F.lit(0)).alias(name))


def per_group(name: str, aggregate: Column, finish: Column | None = None) -> Measure:
    """Any aggregate evaluated once per collated group (sketches, percentiles).

    ``finish`` may refer to the aggregate's value as ``direct_value(name)``."""
    return Measure(name, direct=aggregate,
                   finish=finish if finish is not None else F.col(_p(name, "d")).alias(name))


def direct_value(name: str) -> Column:
    return F.col(_p(name, "d"))


def grouped(
    df: DataFrame,
    labels: Sequence[tuple[str, str | Column]],
    measures: Sequence[Measure],
    keys: Sequence[tuple[str, str | Column]] = (),
    keep_keys: bool = False,
) -> DataFrame:
    """Group ``df`` by collated ``labels`` (and exact ``keys``) and compute ``measures``.

    ``labels`` and ``keys`` are ``(output name, column)`` pairs.  Each label
    column's collated group is shown under its binary-smallest spelling in the
    whole input (so a label is the same on every row); null text reads as ''.
    Output columns: labels, keys, then measures, in the given order; with
    ``keep_keys`` also the collated keys ``__g0``, ``__g1``, ... of the labels.
    """
    gk = [f"__g{i}" for i in range(len(labels))]
    lk = [f"__l{i}" for i in range(len(labels))]
    kk = [f"__k{i}" for i in range(len(keys))]
    inputs = [text_or_empty(c).alias(lab) for (_, c), lab in zip(labels, lk)]
    inputs += [as_col(c).alias(k) for (_, c), k in zip(keys, kk)]

    plain = [m for m in measures if m.direct is None]
    counted = next((m for m in measures if m.distinct is not None), None)
    separate = [m for m in measures if m.direct is not None and m is not counted]
    dk = ["__d"] if counted else []
    if counted:
        inputs.append(counted.distinct.alias("__d"))
    needed = [F.col(c) for c in df.columns]
    base = df.select(*inputs, *needed)
    group_cols = gk + kk

    if counted:
        base = base.hint("rebalance", "__d")
    base = base.withColumns({g: collated_key(lab) for g, lab in zip(gk, lk)})  # not moved with the rows
    per_spelling = base.groupBy(*group_cols, *lk, *dk).agg(
        *[p for m in plain for p in m.partial], F.count(F.lit(1)).alias("__rows"))
    merges = [p for m in plain for p in m.merge]
    if counted:
        merges.append(F.count_distinct("__d").alias(_p(counted.name, "d")))
    if len(labels) > 1:
        checkpoint_dir(df.sparkSession)
        per_spelling = per_spelling.checkpoint(eager=True)
    if len(labels) == 1 and not keys:
        merged = per_spelling.groupBy(*group_cols).agg(
            F.min(lk[0]).alias(lk[0]), *merges)
    elif labels:
        # Each label column is a group of its own: its label is the smallest
        # spelling over the whole input, the same on every row it appears in.
        merged = per_spelling.groupBy(*group_cols).agg(
            F.count(F.lit(1)).alias("__spellings"), *merges)
        for g, lab in zip(gk, lk):
            names = per_spelling.groupBy(g).agg(F.min(lab).alias(lab))
            merged = merged.join(names, g, "left")
    else:
        merged = per_spelling.groupBy(*group_cols).agg(*merges)

    if separate:
        counts = base.groupBy(*group_cols).agg(
            *[m.direct.alias(_p(m.name, "d")) for m in separate])
        cond = reduce(lambda a, b: a & b,
                      [merged[c].eqNullSafe(counts[c]) for c in group_cols]) if group_cols else F.lit(True)
        merged = merged.join(counts, cond, "left").select(
            *[merged[c] for c in merged.columns], *[counts[_p(m.name, "d")] for m in separate])

    outputs: list[Column] = [F.col(lab).alias(name) for (name, _), lab in zip(labels, lk)]
    outputs += [F.col(k).alias(name) for (name, _), k in zip(keys, kk)]
    outputs += [m.finish for m in measures]
    if keep_keys:
        outputs += [F.col(g) for g in gk]
    return merged.select(*outputs)
