"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is 64 bits; similar texts differ in few of them.  Finding all
fingerprints within ``max_bits`` of each other uses a hierarchical index:

* The 64 bits are cut into blocks.  Two fingerprints that differ in at most
  ``max_bits`` bits agree on all but that many blocks, so each choice of blocks
  is a mask, and each masked pattern an upper node that holds every fingerprint
  with that pattern.  Only fingerprints below one upper node are compared.  The
  bits a mask leaves open bound what a node can hold, whatever the corpus.
* Below an upper node, fingerprints are sorted by Gray rank, which puts those
  with common bits side by side, and grouped level by level.  Each group keeps
  the bits its members share; two groups whose shared bits already differ too
  much are dropped as a whole.

Equal fingerprints are one entry, so copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from spendtrail.llm.components import components
from spendtrail.llm.tables import read_table, stored, text_key, text_or_empty

SHINGLE_WORDS = 3
MAX_BITS = 2
SPARE_BLOCKS = 4
FAN_OUT = 8
SEED = 42
_CHUNK = 1 << 16


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text: a bit is set if over half of the hashes of its
    word shingles (A-Z lower-cased, repeats included) have it set."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    begins = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle_words, len(words))
    begins, ends = begins[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist()
    ones = np.zeros(64, np.int64)
    for lo in range(0, len(begins), _CHUNK):
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(begins[lo : lo + _CHUNK], ends[lo : lo + _CHUNK])], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(begins), bitorder="little").view(np.int64)[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``text_key`` and ``fingerprint`` (a signed 64-bit integer) of every row."""
    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], pa.int64())
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "text_key": batch.column("text_key"), "fingerprint": found})

    texts = documents.select("doc_id", text_key().alias("text_key"), text_or_empty().alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(hashed, f"doc_id: {id_type}, text_key: bigint, fingerprint: bigint")


def block_masks(max_bits: int) -> list[int]:
    """Masks of whole blocks such that numbers within ``max_bits`` agree on one."""
    n = max_bits + SPARE_BLOCKS
    cuts = [64 * i // n for i in range(n + 1)]
    blocks = [(1 << hi) - (1 << lo) for lo, hi in zip(cuts, cuts[1:])]
    return [sum(chosen) for chosen in combinations(blocks, SPARE_BLOCKS)]


def gray_rank(codes: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


def close_pairs(codes: np.ndarray, groups: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of codes of one group that differ in at most ``max_bits`` bits.

    ``codes`` are sorted by group, then Gray rank.  Builds the levels of nodes
    bottom-up, ``FAN_OUT`` nodes to a parent, until each group has one root,
    then descends from each root paired with itself.
    """
    all_set, any_set, group, levels = codes, codes, groups, []
    while True:
        levels.append((all_set, any_set))
        start = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        if len(start) == len(group):
            break
        size = np.diff(np.append(start, len(group)))
        within = np.arange(len(group)) - np.repeat(start, size)
        first = np.flatnonzero(within % FAN_OUT == 0)
        levels[-1] += (np.append(first, len(group)),)
        all_set, any_set, group = np.bitwise_and.reduceat(all_set, first), np.bitwise_or.reduceat(any_set, first), group[first]
    roots = np.arange(len(group))
    waiting = [(len(levels) - 1, roots[i : i + _CHUNK], roots[i : i + _CHUNK]) for i in range(0, len(roots), _CHUNK)]
    while waiting:
        level, left, right = waiting.pop()
        if level == 0:
            yield left[left < right], right[left < right]
            continue
        all_set, any_set, children = levels[level - 1]
        n_left, n_right = np.diff(children)[left], np.diff(children)[right]
        pair = np.repeat(np.arange(len(left)), n_left * n_right)
        within = np.arange(len(pair)) - np.repeat(np.cumsum(n_left * n_right) - n_left * n_right, n_left * n_right)
        left, right = children[left][pair] + within // n_right[pair], children[right][pair] + within % n_right[pair]
        shared = ~(all_set ^ any_set)
        differ = np.bitwise_count((all_set[left] ^ all_set[right]) & shared[left] & shared[right])
        near = (differ <= max_bits) & (left <= right)
        left, right = left[near], right[near]
        waiting += [(level - 1, left[i : i + _CHUNK], right[i : i + _CHUNK]) for i in range(0, len(left), _CHUNK)]


def _to_least(n: int, pairs: Iterable[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``n`` positions, the smallest one it is linked to, directly or not."""
    least = np.arange(n)
    for left, right in pairs:
        while True:
            a, b = least[left], least[right]
            if (a == b).all():
                break
            np.minimum.at(least, np.maximum(a, b), np.minimum(a, b))
            while (least != (jumped := least[least])).any():
                least = jumped
    return least


def _links(batches: Iterable[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links within each upper node.  Rows come sorted by node; a node is
    handled once its last row is in."""
    def linked(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        codes = rows["fingerprint"].to_numpy().view(np.uint64)
        mask, pattern = rows["mask"].to_numpy(), rows["pattern"].to_numpy()
        group = np.cumsum(np.concatenate([[False], (np.diff(mask) != 0) | (pattern[1:] != pattern[:-1])]))
        order = np.lexsort([gray_rank(codes), group])
        codes, group = codes[order], group[order]
        least = _to_least(len(codes), close_pairs(codes, group, max_bits))
        moved = np.flatnonzero(least != np.arange(len(codes)))
        yield pa.RecordBatch.from_pydict({"node": as_signed(codes[moved]), "near": as_signed(codes[least[moved]])})

    def as_signed(codes):
        return pa.array(codes.view(np.int64))

    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        mask, pattern = batch.column("mask").to_numpy(), batch.column("pattern").to_numpy()
        last = int(np.flatnonzero((mask == mask[-1]) & (pattern == pattern[-1]))[0])
        if last or rest and (rest[-1].column("mask")[-1].as_py(), rest[-1].column("pattern")[-1].as_py()) != (mask[0], pattern[0]):
            if done := [*rest, *([batch.slice(0, last)] if last else [])]:
                yield from linked(pa.Table.from_batches(done))
            rest = []
        rest.append(batch.slice(last))
    if rest:
        yield from linked(pa.Table.from_batches(rest))


def close_fingerprints(codes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links between different values of ``fingerprint`` within ``max_bits``:
    enough of them that whatever is linked directly is also connected here."""
    masks = F.explode(F.array(*[F.struct(F.lit(i).alias("mask"), F.lit(m - (1 << 64) if m >> 63 else m).cast("long").alias("bits")) for i, m in enumerate(block_masks(max_bits))]))
    nodes = codes.select("fingerprint", masks.alias("m")).select("fingerprint", "m.mask", F.col("fingerprint").bitwiseAND(F.col("m.bits")).alias("pattern"))
    return (
        nodes.repartition("mask", "pattern").sortWithinPartitions("mask", "pattern")
        .mapInArrow(lambda b: _links(b, max_bits), "node: bigint, near: bigint"))


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Groups of documents connected by fingerprints at most ``max_bits`` apart.

    Returns a row per document row: ``doc_id``, ``text_key``, ``fingerprint``
    and ``component_id``, the smallest id in the group.  Null, empty and blank
    texts have fingerprint 0 and group like any other; ids that are null name a
    group only if it has no other.
    """
    rows = stored(fingerprints(documents, shingle_words), "fingerprints")
    codes = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = stored(components(close_fingerprints(codes, max_bits)).withColumnRenamed("node", "fingerprint"), "roots")
    placed = stored(codes.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint")), "placed")
    named = stored(placed.groupBy("root").agg(F.min("first").alias("component_id")), "component-ids")
    named = stored(placed.join(named, "root").select("fingerprint", "component_id"), "named")
    return rows.join(named, "fingerprint").select("doc_id", "text_key", "fingerprint", "component_id")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint, in hexadecimal, and group."""
    return near_duplicates(read_table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group, with all its columns: that with the smallest id."""
    groups = near_duplicates(documents, shingle_words, max_bits).where("doc_id <=> component_id")
    chosen = stored(groups.groupBy("component_id").agg(F.min("text_key").alias("key")), "kept-documents").toDF("__id", "__key")
    kept = documents.join(chosen, F.col("doc_id").eqNullSafe(F.col("__id")) & (text_key() == F.col("__key")))
    copy = F.row_number().over(Window.partitionBy("__id", "__key").orderBy("__id"))  # a row can be there twice
    return kept.withColumn("__copy", copy).where("__copy = 1").select(*documents.columns)
