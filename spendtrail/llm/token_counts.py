"""Counting tokens under a unigram vocabulary.

A word's best segmentation into vocabulary pieces is found by dynamic
programming over its prefixes, and a prefix scores the same in every word that
starts with it.  So the distinct words of a stretch of texts form a trie, walked
depth first by taking them in order: the scores of the prefix that a word shares
with the last one are still there, and the count at its end is kept.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendtrail.llm.tables import read_table, text_or_empty
from spendtrail.llm.words import text_slices

VOCABULARY = "piece_bpe_32k.model"
SPACE = "▁"
KNOWN_BYTES = 16 << 20


def piece_scores(path: str) -> dict[str, float]:
    """Log-probability of each piece of a vocabulary file.

    The file lists pieces from most to least frequent; Zipf's law turns ranks
    into probabilities.  Control and byte pieces are left out.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ranked = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    ranked.sort(key=lambda i: -model.get_score(i))
    total = math.log(sum(1 / rank for rank in range(1, len(ranked) + 1)))
    return {model.id_to_piece(i): -math.log(rank) - total for rank, i in enumerate(ranked, 1)}


class WordCounts:
    """Tokens of words (as UTF-8 bytes), each worked out once.

    A character that no piece covers costs a token per byte.  When the words
    known take up ``KNOWN_BYTES`` they are forgotten, which changes no count.
    """

    def __init__(self, scores: dict[str, float]):
        self._unknown = min(scores.values(), default=0.0) - 10
        self._endings: dict = {}  # pieces by their characters from the last to the first; the score under ""
        for piece, score in scores.items():
            node = self._endings
            for char in reversed(piece):
                node = node.setdefault(char, {})
            node[""] = score
        self._tokens: dict[bytes, int] = {}
        self._size = 0

    def totals(self, texts: list[list[bytes]]) -> list[int]:
        """The tokens of each text, given as its words."""
        if self._size > KNOWN_BYTES:
            self._tokens, self._size = {}, 0
        self._learn(sorted(set().union(*texts).difference(self._tokens)))
        return [sum(map(self._tokens.__getitem__, words)) for words in texts]

    def _learn(self, words: list[bytes]) -> None:
        scores, tokens, before = [0.0], [0], ""  # of each prefix of the current word
        for word in words:
            text, shared = SPACE + word.decode(), 0
            for a, b in zip(text, before):
                if a != b:
                    break
                shared += 1
            del scores[shared + 1 :], tokens[shared + 1 :]
            for end in range(shared, len(text)):
                size = len(text[end].encode())
                best, count = scores[end] + size * self._unknown, tokens[end] + size
                node, start = self._endings.get(text[end]), end
                while node is not None:
                    if "" in node and scores[start] + node[""] > best:
                        best, count = scores[start] + node[""], tokens[start] + 1
                    start -= 1
                    node = node.get(text[start]) if start >= 0 else None
                scores.append(best)
                tokens.append(count)
            self._tokens[word] = tokens[-1]
            self._size += len(word)
            before = text


def token_counts(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of each document row.

    Words are runs of non-blank characters and carry the blank before them;
    other blanks are not counted.  Null and empty texts have no tokens.
    ``vocabulary`` is the path of a SentencePiece model, by default
    ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names.
    """
    scores = documents.sparkSession.sparkContext.broadcast(piece_scores(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)))

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = WordCounts(scores.value)
        for batch in batches:
            for rows, _, _ in text_slices(batch, "text"):
                words = [text.as_py().encode().split() for text in rows.column("text")]
                n_words, n_tokens = pa.array(map(len, words), pa.int64()), pa.array(counts.totals(words), pa.int64())
                yield pa.RecordBatch.from_pydict({"doc_id": rows.column("doc_id"), "n_words": n_words, "n_tokens": n_tokens})

    texts = documents.select("doc_id", text_or_empty().alias("text"))
    return texts.mapInArrow(counted, f"doc_id: {texts.schema['doc_id'].dataType.simpleString()}, n_words: bigint, n_tokens: bigint")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Words and tokens of each document."""
    return token_counts(read_table(spark, folder, "documents"))
