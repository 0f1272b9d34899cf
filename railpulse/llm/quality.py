"""Quality of texts: a factorisation machine over hashed words, structure and length.

The structure of a text (share of symbols, capitals, digits and line ends, word
length, repetition, number of words) enters as one term for each measure and
step, so that it takes part in pairs like any word.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.llm import classifiers, texts
from railpulse.storage import table_path

KEEP_FROM = 0.3
TRAINING_ROWS = 10_000

_CODES = np.arange(256)
_CAPITAL = (_CODES >= ord("A")) & (_CODES <= ord("Z"))
_DIGIT = (_CODES >= ord("0")) & (_CODES <= ord("9"))
_SMALL = (_CODES >= ord("a")) & (_CODES <= ord("z"))
_SYMBOL = (_CODES > 32) & (_CODES < 127) & ~_CAPITAL & ~_DIGIT & ~_SMALL
_LINE_END = _CODES == ord("\n")


def _structure(data: np.ndarray, bounds: np.ndarray, words: np.ndarray, distinct: np.ndarray) -> np.ndarray:
    """A hashed term for each text and measure; shares go by steps of their square root."""
    size, words = np.maximum(np.diff(bounds), 1), np.maximum(words, 1)

    def share(kind: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(kind[data])])[bounds]) / size

    measures = [2 * np.log2(words), 10 * distinct / words, 2 * np.minimum(size / words, 200)]
    measures += [20 * np.sqrt(share(kind)) for kind in (_SYMBOL, _CAPITAL, _DIGIT, _LINE_END)]
    return np.concatenate([texts.mix((1000 * i + m.astype(np.int64)).astype(np.uint64), 7) for i, m in enumerate(measures)])


def _terms(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    rows, hashes = classifiers.word_terms(data, bounds, stems=(4,))
    n, half = len(bounds) - 1, len(rows) // 2
    words = np.bincount(rows[:half], minlength=n)
    order = np.lexsort((hashes[:half], rows[:half]))
    row, word = rows[:half][order], hashes[:half][order]
    new = np.ones(half, bool)
    new[1:] = (row[1:] != row[:-1]) | (word[1:] != word[:-1])
    more = _structure(data, bounds, words, np.bincount(row[new], minlength=n))
    return np.concatenate([rows, np.tile(np.arange(n), len(more) // n)]), np.concatenate([hashes, more])


def quality(docs: DataFrame, labels: DataFrame, text: Column, training_rows: int = TRAINING_ROWS) -> Column:
    """Score of ``text`` from 0 to 1, learned from ``labels.quality`` of at most ``training_rows`` documents.

    A null text counts as an empty one. If nothing tells the
    labels apart, every score is 1, so that nothing is rejected.
    """
    model = classifiers.train(classifiers.training_rows(docs, labels, "quality", training_rows), _terms)
    return classifiers.score(text, model, _terms, unknown=1.0)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: doc_id, held_out (kept from training), score, predicted (1 from a score of 0.3)."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    labels = spark.read.parquet(table_path(folder, "labels"))
    scored = docs.select(
        "doc_id",
        classifiers.is_held_out(F.col("doc_id"), 5).alias("held_out"),
        quality(docs, labels, F.col("text")).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int"))


def of_good_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score 0.3 or more, with all their columns."""
    return docs.where(quality(docs, labels, docs["text"]) >= KEEP_FROM)
