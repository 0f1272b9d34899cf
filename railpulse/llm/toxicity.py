"""Toxicity of texts: a factorisation machine over hashed words and word beginnings.

Pairs of terms have weights of their own, so that an insult beside the mention
of a group can count for more than the two apart.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.llm import classifiers
from railpulse.storage import table_path

REJECT_FROM = 0.5
TRAINING_ROWS = 10_000

_terms = partial(classifiers.word_terms, stems=(4, 6))


def toxicity(docs: DataFrame, labels: DataFrame, text: Column, training_rows: int = TRAINING_ROWS) -> Column:
    """Score of ``text`` from 0 to 1, learned from ``labels.toxic`` of at most ``training_rows`` documents.

    A null or empty text gets the score of a text without known words. If
    nothing tells the labels apart, every score is 0.
    """
    model = classifiers.train(classifiers.training_rows(docs, labels, "toxic", training_rows), _terms)
    return classifiers.score(text, model, _terms, unknown=0.0)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: doc_id, held_out (kept from training), score, predicted (1 from a score of 0.5)."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    labels = spark.read.parquet(table_path(folder, "labels"))
    scored = docs.select(
        "doc_id",
        classifiers.is_held_out(F.col("doc_id"), 5).alias("held_out"),
        toxicity(docs, labels, F.col("text")).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= REJECT_FROM).cast("int"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below 0.5, with all their columns."""
    return docs.where(toxicity(docs, labels, docs["text"]) < REJECT_FROM)
