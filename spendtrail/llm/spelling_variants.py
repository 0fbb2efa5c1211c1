"""Grouping the spelling variants of a corpus's words.

Words that one letter tells apart are found in a trie kept as a table of edges.
Words go down it level by level, as rows of (word, position, node, edits): along
their own letters without an edit, and at each fork also down the other edges,
which uses up the one edit.  The words reached with it are neighbours.

Two words first differ at a fork, so an edge holds all letters up to the next
one, and there are as many levels as forks on a path, however long the words are.
The edit lies in the second half of a word read forwards or read backwards.  Each
way has a trie that begins where half of the word is read: near its root every
word would have to follow every letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendtrail.llm.tables import stored, text_or_empty
from spendtrail.llm.words import Sequences, as_long, mixed

END = "\n"  # closes each word; comes before all letters
COUNTED_AT_ONCE = 1 << 19


def word_counts(documents: DataFrame, least_letters: int = 6) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts.

    Words are longest runs of the letters A-Z, a-z and U+00C0 to U+00FF with at
    least ``least_letters`` of them; only A-Z are lower-cased."""
    letters = re.compile(rb"[a-z\xc0-\xff]{%d,}" % max(1, least_letters))

    def table(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"word": pa.array([w.decode("latin-1") for w in counts], pa.string()), "n": pa.array(counts.values(), pa.int64())})

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch.column(0):
                # One byte a character, "?" for those beyond Latin-1; lower() of bytes leaves all but A-Z alone.
                counts.update(letters.findall(text.as_py().encode("latin-1", "replace").lower()))
                if len(counts) > COUNTED_AT_ONCE:
                    yield table(counts)
                    counts = Counter()
        yield table(counts)

    return documents.select(text_or_empty().alias("text")).mapInArrow(counted, "word: string, n: bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _steps(words: DataFrame) -> DataFrame:
    """For each word (``key``) and each number of first letters from about half of
    them on (``at``): their hash (``node``) and the character after them (``then``)."""

    def steps(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [word + END for word in batch.column("word").to_pylist()]
            codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
            sizes = np.array([len(text) for text in texts], np.int64)
            first = np.repeat(np.cumsum(sizes) - sizes, sizes)
            here = np.flatnonzero(np.arange(len(codes)) - first >= np.repeat((sizes - 2) // 2, sizes))  # a word may meet one that is a letter longer
            nodes = Sequences(mixed(codes.astype(np.uint64) + np.uint64(1))).hashes(first[here], here)
            yield pa.RecordBatch.from_pydict({"key": pa.array(np.repeat(batch.column("key").to_numpy(), sizes)[here]), "at": pa.array((here - first[here]).astype(np.int32)),
                                              "node": as_long(nodes), "then": pa.array(codes[here].astype(np.int32))})

    return words.select("key", "word").mapInArrow(steps, "key: bigint, at: int, node: bigint, then: int")


def _paths(words: DataFrame) -> DataFrame:
    """``word`` (with its end mark), ``n`` and ``forks``: the nodes where other words
    leave its path, as (``at``, ``node``) in order."""
    steps = stored(_steps(words), "trie-steps")
    forks = stored(steps.groupBy("node").agg(F.min("then").alias("low"), F.max("then").alias("high")).where("low < high").select("node"), "trie-forks")
    passed = steps.join(forks, "node").groupBy("key").agg(F.sort_array(F.collect_list(F.struct("at", "node"))).alias("forks"))
    return stored(words.join(passed, "key").select(F.concat("word", F.lit(END)).alias("word"), "n", "forks"), "trie-paths")


def _edges(paths: DataFrame) -> DataFrame:
    """The trie: from each ``node`` with the letter ``first``, the ``label`` up to the
    next fork, ``child``, or to the end of the word ``target``."""
    edges = paths.select("word", "n", "forks", F.posexplode("forks").alias("i", "fork")).withColumn("next", F.get("forks", F.col("i") + 1))
    last = F.col("next").isNull()
    label = F.substring("word", F.col("fork.at") + 1, F.coalesce(F.col("next.at"), F.length("word")) - F.col("fork.at"))
    return edges.select(F.col("fork.node").alias("node"), F.substring(label, 1, 1).alias("first"), label.alias("label"), F.col("next.node").alias("child"),
                        F.when(last, F.col("word")).alias("target"), F.when(last, F.col("n")).alias("target_n")).dropDuplicates(["node", "first"])


def _reads(at: Column, label: Column) -> Column:
    """Whether the word goes on with ``label`` at position ``at``."""
    return F.substring("word", at + 1, F.length(label)) == label


def _walk(paths: DataFrame) -> DataFrame:
    """Pairs of words, the second with a later letter than the first in one place
    or with a letter more, that differ in their second half: ``word``, ``n``,
    ``target``, ``target_n``."""
    edges = stored(_edges(paths), "trie-edges")
    half = F.filter("forks", lambda fork: fork["at"] >= F.floor((F.length("word") - 1) / 2))
    states = paths.select("word", "n", F.get(half, F.lit(0)).alias("fork")).where("fork is not null").select(
        "word", "n", F.col("fork.at").alias("at"), F.col("fork.node").alias("node"), F.lit(0).alias("edits"))
    found = []
    while True:
        at, letter, rest = F.col("at"), F.expr("substring(word, at + 1, 1)"), F.expr("substring(label, 2)")
        own, size = F.col("first") == letter, F.length("label")
        after = lambda allowed, position, edits: F.when(allowed, F.struct(position.alias("at"), F.lit(edits).alias("edits")))
        ways = F.array_compact(F.array(
            after(own, at + size, 0),
            after((F.col("first") > letter) & (letter != END) & _reads(at + 1, rest), at + size, 1),
            after(~own & (F.col("first") != END) & _reads(at, rest), at + size - 1, 1)))
        ahead = ["word", "n", "at", "child", "edits", "target", "target_n"]
        forked = states.where("edits = 0").join(edges, "node").withColumn("way", F.explode(ways)).withColumns({"at": F.col("way.at"), "edits": F.col("way.edits")}).select(ahead)
        edited = states.where("edits = 1").withColumn("first", letter).join(edges, ["node", "first"]).where(_reads(at, F.col("label"))).withColumn("at", at + size).select(ahead)
        reached = stored(forked.unionByName(edited), "trie-states")
        found.append(reached.where("edits = 1 and target is not null").select("word", "n", "target", "target_n"))
        states = reached.where("child is not null").select("word", "n", "at", F.col("child").alias("node"), "edits")
        if states.isEmpty():
            return reduce(DataFrame.unionByName, found)


def neighbours(words: DataFrame) -> DataFrame:
    """Every two of the distinct ``words`` (with a count ``n``) that differ by exactly
    one inserted, deleted or replaced letter: ``word``, ``n``, ``near``, ``near_n``, both ways round."""
    words = stored(words.select("word", "n", F.xxhash64("word").alias("key")), "words")
    forwards = _walk(_paths(words))
    backwards = _walk(_paths(words.withColumn("word", F.reverse("word"))))
    plain = lambda column: F.rtrim(F.col(column), F.lit(END))
    pairs = forwards.select(plain("word").alias("word"), "n", plain("target").alias("near"), F.col("target_n").alias("near_n")).unionByName(
        backwards.select(F.reverse(plain("word")).alias("word"), "n", F.reverse(plain("target")).alias("near"), F.col("target_n").alias("near_n")))
    both = F.array(F.struct("word", "n", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(both)).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and the ``root`` that its forms lead to.  Each turn doubles the steps
    taken, and a form is several times as frequent as its word, so few turns do."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        roots = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(documents: DataFrame, least_letters: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """The frequent words of all texts, and which of them are variants of others.

    Words have ``least_letters`` letters and ``least_count`` occurrences or more.
    A word's ``form`` is the most frequent word one letter away from it (of equal
    ones, the first in code-point order) if that is at least ``times`` as frequent,
    else null; its ``root`` is where its form, that one's form and so on end, or
    the word itself.  ``n`` counts occurrences, ``n_near`` the words one letter
    away, and ``form_n`` the form's occurrences.  Null and empty texts have no
    words; repeated rows count each time; without words there are no rows.
    """
    if times < 2:
        raise ValueError("a form must be at least twice as frequent as its variants")
    words = stored(word_counts(documents, least_letters).where(F.col("n") >= least_count), "frequent-words")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = stored(neighbours(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.when(-F.col("best.rank") >= F.col("n") * times, F.struct(F.col("best.near").alias("form"), (-F.col("best.rank")).alias("form_n"))).alias("best")), "near-words")
    roots = _roots(near.where("best is not null").select("word", "best.form"))
    return words.join(near, "word", "left").join(roots, "word", "left").select(
        "word", F.col("best.form").alias("form"), F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"), F.col("best.form_n").alias("form_n"))
