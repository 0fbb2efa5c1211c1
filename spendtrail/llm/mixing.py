"""Mixing sources to target weights, to the word.

Documents are counted by source and exact length.  For each source, the words
its target asks for are met by whole copies of the source and, for the rest, by
a choice of lengths: first each length in proportion, then a bounded knapsack
over the lengths left that fills the remaining budget exactly if it can.  Which
documents of a length are chosen is drawn from a seeded hash.

Only lengths and their counts are ever brought together, not documents.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendtrail.llm.tables import read_table, stored, text_key, text_or_empty
from spendtrail.operators.keys import dense_index

WEIGHTS = (1, 2, 3)
MAX_COPIES = 3
SEED = 17
KNAPSACK_WORDS = 8192


def knapsack(budget: int, sizes: Sequence[int], counts: Sequence[int]) -> list[int]:
    """How many items of each size to take for the largest sum up to ``budget``.

    ``sizes`` are different and positive.  Reachable sums are the bits of one
    number; a count is split into powers of two, each an item of its own.
    """
    reachable, steps = 1, []
    within = (1 << (budget + 1)) - 1
    for i, (size, count) in enumerate(zip(sizes, counts)):
        part, left = 1, min(count, budget // size)
        while left and not reachable >> budget & 1:
            part = min(part, left)
            steps.append((i, part, reachable))
            reachable |= reachable << part * size & within
            left, part = left - part, part * 2
    taken, at = [0] * len(sizes), reachable.bit_length() - 1
    for i, part, before in reversed(steps):
        if not before >> at & 1:
            taken[i] += part
            at -= part * sizes[i]
    return taken


def _filled(left: int, sizes: np.ndarray, free: np.ndarray, unit: int = 1, shorten: bool = False) -> np.ndarray:
    """How many of the ``free`` documents of each length fill ``left`` words, with
    lengths counted in ``unit`` words: rounded up, or down to ``shorten`` them,
    which can go beyond ``left`` by less than a unit for each document."""
    scaled = sizes // unit if shorten else -(-sizes // unit)
    fits, taken = np.flatnonzero((scaled > 0) & (scaled <= left // unit) & (free > 0)), np.zeros(len(sizes), np.int64)
    if len(fits):
        taken[fits] = knapsack(left // unit, scaled[fits].tolist(), free[fits].tolist())
    return taken


def _greedy(left: int, sizes: np.ndarray, free: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` of each length, in ``order``, until the rest is small enough for an exact choice."""
    taken = np.zeros(len(sizes), np.int64)
    for i in order:
        if left <= KNAPSACK_WORDS:
            break
        taken[i] = min(int(free[i]), left // int(sizes[i]), most)
        left -= int(taken[i] * sizes[i])
    return taken


def chosen_counts(budget: int, sizes: np.ndarray, counts: np.ndarray, copies: int) -> np.ndarray:
    """How many times documents of each length are taken to add up to ``budget``
    words, which is less than all have, or nearly.

    Each length is taken in proportion first.  What is left is filled by several
    choices: whole lengths in turn, and a knapsack over lengths in coarser units,
    of which there are ``KNAPSACK_WORDS`` in the rest.  The last words of each are
    filled by an exact knapsack, and the choice that comes nearest to the budget
    is taken.  No more than one copy of each document is taken unless the budget
    cannot be met otherwise, as when most of a source is one long document; then
    up to ``copies``.
    """
    exact = counts * (budget / int((sizes * counts).sum()))
    start = np.floor(exact).astype(np.int64)
    missed = lambda taken: abs(budget - int((taken * sizes).sum()))
    best = np.zeros(len(sizes), np.int64)
    for most in (counts, counts * copies):
        left, free = budget - int((start * sizes).sum()), most - start
        unit = left // KNAPSACK_WORDS + 1
        once = _greedy(left, sizes, free, np.argsort(start - exact, kind="stable"), 1)
        once += _greedy(left - int((once * sizes).sum()), sizes, free - once, np.argsort(-sizes, kind="stable"), budget)
        for more in (once, _filled(left, sizes, free, unit), _filled(left, sizes, free, unit, shorten=True)):
            taken = start + more
            rest = budget - int((taken * sizes).sum())
            if 0 < rest <= KNAPSACK_WORDS:
                taken = taken + _filled(rest, sizes, most - taken)
            if missed(taken) < missed(best):
                best = taken
        if missed(best) * KNAPSACK_WORDS <= budget:
            break
    return best


def source_targets(sources: DataFrame, weights: Sequence[int] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Add ``target`` to ``source``, ``source_size``.

    Weights repeat over the sources in code point order, null last.  Together
    the targets make up the size of all sources; none exceeds ``max_copies``
    times its own, and what that cuts off goes to the others by weight.
    """
    ranked = dense_index(sources, [F.col("source").asc_nulls_last()], "rank")
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.col("rank") - 1) % len(weights) + 1).cast("int"))
    ranked = stored(ranked.select("source", "source_size", weight.cast("double").alias("weight"), (F.col("source_size") * max_copies).alias("most")), "source-weights")
    total, free = ranked.agg(F.sum("source_size"), F.sum("weight")).first()
    level, before = (total or 0) / (free or 1), None
    while level != before:  # ends: sources only ever join those at their limit
        capped = F.col("weight") * level > F.col("most")
        full, free = ranked.agg(F.sum(F.when(capped, F.col("most"))), F.sum(F.when(~capped, F.col("weight")))).first()
        before, level = level, ((total or 0) - (full or 0)) / free if free else level
    return ranked.select("source", "source_size", F.least(F.col("weight") * level, F.col("most").cast("double")).alias("target"))


def mixed(documents: DataFrame, weights: Sequence[int] = WEIGHTS, max_copies: int = MAX_COPIES, seed: int = SEED) -> DataFrame:
    """How many copies of each document the mix takes.

    A document's size is its number of words (runs of non-blank characters);
    null and empty texts have size 0 and add nothing.  Returns a row per
    document row: ``doc_id``, ``text_key``, ``size``, ``source_size``,
    ``target`` and ``copies``, between 0 and ``max_copies``.  A rerun over the
    same rows gives the same result.
    """
    size = F.regexp_count(text_or_empty(), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    rows = documents.select("doc_id", text_key().alias("text_key"), "source", size.alias("size"))
    rows = stored(rows.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "text_key")), "document-sizes")
    rows = dense_index(rows, [F.col(c).asc_nulls_last() for c in ("source", "size", "draw", "doc_id")], "number", is_stored=True)
    lengths = stored(rows.groupBy("source", "size").agg(F.count("*").alias("n"), F.min("number").alias("first")), "length-counts")
    targets = source_targets(lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")), weights, max_copies)
    targets = stored(targets, "source-targets").withColumnRenamed("source", "of")

    def planned(group: pd.DataFrame) -> pd.DataFrame:
        """``each``: copies of every document of a length; ``more``: how many of them get one more."""
        source_size = int(group["source_size"].iloc[0])
        budget = min(round(group["target"].iloc[0]), max_copies * source_size)
        each, rest = divmod(budget, source_size) if source_size else (0, 0)
        sizes, n, taken = group["size"].to_numpy(), group["n"].to_numpy(), np.zeros(len(group), np.int64)
        if rest:
            taken[sizes > 0] = chosen_counts(rest, sizes[sizes > 0], n[sizes > 0], max_copies - each)
        return group.assign(each=each + taken // n, more=taken % n)[["source", "size", "first", "source_size", "target", "each", "more"]]

    plan = lengths.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of").groupBy("source").applyInPandas(
        planned, "source: string, size: long, first: long, source_size: long, target: double, each: long, more: long")
    plan = stored(plan, "length-plan").withColumnsRenamed({"source": "of", "size": "length"})
    copies = F.col("each") + (F.col("number") - F.col("first") < F.col("more")).cast("long")
    return rows.join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("length"))).select(
        "doc_id", "text_key", "size", "source_size", "target", copies.alias("copies"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the words that a mix of all sources takes from it."""
    mix = mixed(read_table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The documents that the mix takes, all columns, with ``copies`` (at least 1)."""
    copies = stored(mixed(documents).select("doc_id", "text_key", "copies"), "copies").toDF("__id", "__key", "copies")
    copies = copies.withColumn("__nth", F.row_number().over(Window.partitionBy("__id", "__key").orderBy("copies")))
    columns = [c for c in documents.columns if c != "copies"]
    keyed = documents.select(*columns, F.col("doc_id").alias("__doc"), text_key().alias("__text"))
    keyed = keyed.withColumn("__row", F.row_number().over(Window.partitionBy("__doc", "__text").orderBy("__doc")))
    same = F.col("__doc").eqNullSafe(F.col("__id")) & (F.col("__text") == F.col("__key")) & (F.col("__row") == F.col("__nth"))
    return keyed.join(copies, same).where("copies > 0").select(*columns, "copies")
