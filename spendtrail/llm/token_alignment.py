"""Aligning the tokens of two tokenizers over a corpus.

Both tokenizers cut the same bytes, so wherever both have a token end, the text
can be cut for both.  For each, a dictionary leads from the byte at which a token
ends to the token's number; the ends that both dictionaries hold, in order, slice
the two lists of ids into groups, and every token of a group is linked to every
token of the other tokenizer in it.  How many documents link a pair of ids tells
which tokens of the two vocabularies stand for each other.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendtrail.llm.tables import read_table, stored, text_or_empty
from spendtrail.llm.words import text_slices

BYTE_BPE = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"

# How byte-level BPE splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_BLANK = re.compile(r"\s{100000}")  # the fast encoder's pattern engine gives up on blanks of about a million characters
# From a blank to the next blank that follows something else; blanks at the end stay with what they follow.
STRETCH = re.compile(r" \s*(?:\S+(?:[^\S ]\s*\S+)*(?:\s+\Z)?)?")
KNOWN_CHARACTERS = 8 << 20
LARGE_GROUP = 1 << 12


def byte_symbols() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte: itself if
    it is visible, else the next one from U+0100."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class ByteTokenizer:
    """Byte-level BPE from the text of a ``tokenizers`` file; ``pieces`` has each id's bytes."""

    def __init__(self, definition: str):
        model, symbols = json.loads(definition)["model"], byte_symbols()
        known = {token: i for token, i in model["vocab"].items() if all(c in symbols for c in token)}
        self.pieces = [b""] * (max(model["vocab"].values(), default=0) + 1)
        for token, i in known.items():
            self.pieces[i] = bytes(map(symbols.__getitem__, token))
        merged = [known.get("".join(m if isinstance(m, list) else m.split(" "))) for m in model["merges"]]
        self._definition, self._slow, self._fast = definition, None, None
        if merged == list(range(256, 256 + len(merged))):  # ids in merge order are ranks
            import tiktoken
            ranks = {self.pieces[i]: i for i in range(256 + len(merged))}
            self._fast = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        if self._fast and not (len(text) > 100_000 and LONG_BLANK.search(text)):
            return self._fast.encode_ordinary(text)
        if self._slow is None:
            from tokenizers import Tokenizer
            self._slow = Tokenizer.from_str(self._definition)
            self._slow.encode_special_tokens = True
        return self._slow.encode(text, add_special_tokens=False).ids


class PieceTokenizer:
    """A SentencePiece model, which puts a blank before each text."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        self._model = m = SentencePieceProcessor(model_proto=model)
        self.pieces = [bytes([int(m.id_to_piece(i)[3:5], 16)]) if m.is_byte(i) else
                       b"" if m.is_control(i) or m.is_unknown(i) else m.id_to_piece(i).replace("▁", " ").encode()
                       for i in range(m.get_piece_size())]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)


def _joined(ids: list[list[int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(ids), np.int64, sum(map(len, ids)))


class Stretches:
    """Alignments of stretches of text, numbered from 0: arrays of their numbers
    of tokens, groups and links, their groups as written out, and the different
    pairs of linked ids (``pairs[first[i]:first[i + 1]]``) with how often each occurs."""

    COUNTS = ("n_a", "n_b", "n_groups", "n_links")

    def __init__(self, counts: np.ndarray, written: list[str], first: np.ndarray, pairs: np.ndarray, times: np.ndarray):
        self.counts, self.written, self.first, self.pairs, self.times = counts, written, first, pairs, times

    @classmethod
    def none(cls) -> Stretches:
        empty = np.zeros(0, np.int64)
        return cls(np.zeros((4, 0), np.int64), [], np.zeros(1, np.int64), empty, empty)

    def __add__(self, other: Stretches) -> Stretches:
        return Stretches(np.hstack([self.counts, other.counts]), self.written + other.written, np.concatenate([self.first, self.first[-1] + other.first[1:]]),
                         np.concatenate([self.pairs, other.pairs]), np.concatenate([self.times, other.times]))


def _added_up(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in order, and the sum of each one's times."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    at = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[at], np.add.reduceat(times[order], at) if len(at) else times[:0]


def _runs(first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """``first[i]``, ``first[i] + 1``, … (``length[i]`` numbers) for every i."""
    return np.arange(length.sum()) + np.repeat(first - np.cumsum(length) + length, length)


class Aligner:
    """Groups and links of texts under two tokenizers.

    Neither tokenizer joins a blank to what stands before it.  So a text falls
    into stretches, mostly single words, that can be aligned by themselves, and
    each different stretch is aligned once.  When the stretches known take up
    ``KNOWN_CHARACTERS`` they are forgotten, which changes no result.
    """

    def __init__(self, definition: str, model: bytes):
        self.a, self.b = ByteTokenizer(definition), PieceTokenizer(model)
        self._sizes = [np.array([len(p) for p in t.pieces], np.int64) for t in (self.a, self.b)]
        self._written = [f"{i}{end}" for i in range(len(self.a.pieces)) for end in ",|"] + [f"{i}{end}" for i in range(len(self.b.pieces)) for end in ",;"]
        self.width = len(self.a.pieces) * len(self.b.pieces)
        self._whole = any(re.search(r"\S ", piece.decode(errors="replace")) for t in (self.a, self.b) for piece in t.pieces)
        self._forget()

    def _forget(self) -> None:
        self._numbers, self._size, self._known = {}, 0, Stretches.none()

    def _encode(self, stretches: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Both tokenizers' ids of stretches that start with a blank; none where they don't give back its bytes."""
        all_a, all_b = [self.a.encode(text) for text in stretches], self.b.encode([text[1:] for text in stretches])
        for i, text in enumerate(stretches):
            whole = text.encode()
            if any(b"".join(map(t.pieces.__getitem__, ids[i])) != whole for t, ids in ((self.a, all_a), (self.b, all_b))):
                all_a[i], all_b[i] = [], []
        return all_a, all_b

    def _align(self, stretches: list[str]) -> Stretches:
        all_a, all_b = self._encode(stretches)
        a, b = _joined(all_a), _joined(all_b)
        ends_a, ends_b = (dict(zip(np.cumsum(sizes[ids]).tolist(), range(1, len(ids) + 1))) for sizes, ids in zip(self._sizes, (a, b)))
        shared = sorted(ends_a.keys() & ends_b.keys())
        cut_a, cut_b = (np.fromiter(map(ends.__getitem__, shared), np.int64, len(shared)) for ends in (ends_a, ends_b))
        size_a, size_b = np.diff(cut_a, prepend=0), np.diff(cut_b, prepend=0)
        n_a, n_b = (np.array([len(ids) for ids in side], np.int64) for side in (all_a, all_b))
        stretch = np.searchsorted(np.cumsum(n_a), cut_a)

        order = np.empty(len(a) + len(b), np.int64)  # the ids as written out, group by group
        final_a, final_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        final_a[cut_a - 1] = final_b[cut_b - 1] = 1
        order[np.arange(len(a)) + np.repeat(cut_b - size_b, size_a)] = 2 * a + final_a
        order[np.arange(len(b)) + np.repeat(cut_a, size_b)] = 2 * (len(self.a.pieces) + b) + final_b
        ids, start, written = list(map(self._written.__getitem__, order.tolist())), 0, []
        for stop in np.cumsum(n_a + n_b).tolist():
            written.append("".join(ids[start:stop])[:-1])
            start = stop

        pairs, times = self._links(a, b, cut_a - size_a, cut_b - size_b, size_a, size_b, stretch * self.width)
        counts = [n_a, n_b, np.bincount(stretch, minlength=len(n_a)), np.bincount(stretch, size_a * size_b, len(n_a)).astype(np.int64)]
        return Stretches(np.array(counts), written, np.searchsorted(pairs, np.arange(len(n_a) + 1) * self.width), pairs % self.width, times)

    def _links(self, a, b, start_a, start_b, size_a, size_b, base) -> tuple[np.ndarray, np.ndarray]:
        """Different (stretch, id, id) of all links, as one sorted number each, and how often they occur."""
        count, many = size_a * size_b, len(self.b.pieces)
        small = count <= LARGE_GROUP
        group = np.repeat(np.flatnonzero(small), count[small])
        within = _runs(np.zeros(small.sum(), np.int64), count[small])
        pairs = [base[group] + a[start_a[group] + within // size_b[group]] * many + b[start_b[group] + within % size_b[group]]]
        times = [np.ones(len(group), np.int64)]
        for g in np.flatnonzero(~small):  # long groups repeat few ids
            ids_a, n_a = np.unique(a[start_a[g] : start_a[g] + size_a[g]], return_counts=True)
            ids_b, n_b = np.unique(b[start_b[g] : start_b[g] + size_b[g]], return_counts=True)
            pairs.append((base[g] + ids_a[:, None] * many + ids_b).ravel())
            times.append((n_a[:, None] * n_b).ravel())
        return _added_up(np.concatenate(pairs), np.concatenate(times))

    def align(self, texts: list[str]) -> dict[str, pa.Array]:
        """Per text: its numbers of tokens, groups and links, a digest of the
        groups, and the different pairs of linked ids with how often each occurs."""
        if self._size > KNOWN_CHARACTERS:
            self._forget()
        split = [([" " + text] if self._whole else STRETCH.findall(" " + text)) if text else [] for text in texts]
        new = sorted(set().union(*split).difference(self._numbers))
        if new:
            self._numbers.update(zip(new, range(len(self._numbers), len(self._numbers) + len(new))))
            self._size += sum(map(len, new))
            self._known += self._align(new)
        known, n = self._known, len(texts)
        numbers = [list(map(self._numbers.__getitem__, stretches)) for stretches in split]
        stretch, row = _joined(numbers), np.repeat(np.arange(n), [len(s) for s in numbers])
        faulty = np.bincount(row, known.counts[0][stretch] == 0, n) > 0
        for i in np.flatnonzero(faulty):
            numbers[i] = []
        stretch, row = stretch[~faulty[row]], row[~faulty[row]]

        digests = [hashlib.sha256(";".join(map(known.written.__getitem__, s)).encode()).hexdigest() if s else "" for s in numbers]
        used, repeats = np.unique(row * len(known.written) + stretch, return_counts=True)
        row_used, used = np.divmod(used, max(1, len(known.written)))
        length = np.diff(known.first)[used]
        at = _runs(known.first[used], length)
        pairs, times = _added_up(np.repeat(row_used * self.width, length) + known.pairs[at], np.repeat(repeats, length) * known.times[at])
        links = pa.StructArray.from_arrays([pa.array(pairs % self.width), pa.array(times)], ["pair", "times"])
        bounds = pa.array(np.searchsorted(pairs, np.arange(n + 1) * self.width), pa.int32())
        counts = {name: pa.array(np.bincount(row, count[stretch], n).astype(np.int64)) for name, count in zip(Stretches.COUNTS, known.counts)}
        return {**counts, "groups_sha256": pa.array(digests, pa.string()), "links": pa.ListArray.from_arrays(bounds, links)}


@lru_cache(maxsize=1)
def _aligner(definition: str, model: bytes) -> Aligner:
    """Kept by a Python worker from one task to the next."""
    return Aligner(definition, model)


def aligned_texts(documents: DataFrame, byte_bpe: str, pieces: str) -> tuple[DataFrame, int]:
    """What ``Aligner.align`` finds in every document row, stored, with a number
    of its own for each ``row``; and the size of the second vocabulary, by which a
    pair is divided into its two ids."""
    with open(byte_bpe, encoding="utf-8") as definition, open(pieces, "rb") as model:
        files = documents.sparkSession.sparkContext.broadcast((definition.read(), model.read()))

    def aligned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files.value)
        for batch in batches:
            for rows, _, _ in text_slices(batch, "text"):
                found = aligner.align(rows.column("text").to_pylist())
                yield pa.RecordBatch.from_pydict({"doc_id": rows.column("doc_id"), **found})

    texts = documents.select("doc_id", text_or_empty().alias("text"))
    found = texts.mapInArrow(aligned, f"doc_id: {texts.schema['doc_id'].dataType.simpleString()}, n_a: bigint, n_b: bigint, n_groups: bigint, "
                             "n_links: bigint, groups_sha256: string, links: array<struct<pair: bigint, times: bigint>>")
    return stored(found.withColumn("row", F.monotonically_increasing_id()), "aligned-texts"), len(PieceTokenizer(files.value[1]).pieces)


def pair_counts(links: DataFrame, second_size: int) -> DataFrame:
    """``pair``, the number of ``documents`` that link its ids, and whether no
    other pair of its first id has more (``best``).  Stored: there are at most as
    many as the vocabularies have pairs, in practice about as many as ids."""
    counts = stored(links.groupBy("pair").agg(F.count("*").alias("documents")).withColumn("first", F.expr(f"pair div {second_size}")), "pair-counts")
    highest = counts.groupBy("first").agg(F.max("documents").alias("highest"))
    return stored(counts.join(highest, "first").select("pair", "documents", (F.col("documents") == F.col("highest")).alias("best")), "pair-counts")


def token_alignment(documents: DataFrame, byte_bpe: str | None = None, pieces: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers correspond in each document row.

    Returns ``doc_id``, the numbers of tokens (``n_a``, ``n_b``), of groups and of
    links; ``n_best``, the links whose pair of ids as many documents hold as any
    pair of its first id; ``count_sum``, those numbers of documents added up over
    the links; and ``groups_sha256``, a digest of the groups' ids, written like
    ``1,2|7;3|8,9``.  Texts that are null or empty, or that a tokenizer does not
    give back byte by byte, have no tokens: zeros, and an empty digest.  Rows that
    repeat an id are documents of their own.

    ``byte_bpe`` is a byte-level BPE file of the ``tokenizers`` library and
    ``pieces`` a SentencePiece model; both default to files in the folder that
    ``TOKENIZER_DIR`` names.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    texts, second_size = aligned_texts(documents, byte_bpe or os.path.join(folder, BYTE_BPE), pieces or os.path.join(folder, PIECES))
    links = texts.select("row", F.inline("links"))
    sums = links.join(pair_counts(links, second_size), "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"), F.sum(F.col("times") * F.col("documents")).alias("count_sum"))
    none = F.lit(0).cast("bigint")
    return texts.drop("links").join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", none).alias("n_best"), F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256")


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Alignment of the two default tokenizers over all documents."""
    return token_alignment(read_table(spark, folder, "documents"))
