"""Language of texts: averaged embeddings of hashed subwords under a linear softmax.

Subwords are runs of two to four bytes within a word, with the blank before and
after it. Both layers are learned by stochastic gradient descent; since they are
linear, they are multiplied out into one row of language scores per subword, and
a text's score is the mean of these rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.llm import classifiers, texts
from railpulse.storage import table_path

SUBWORDS = (2, 3, 4)
BUCKET_BITS = 16
TRAINING_ROWS = 3_000
UNKNOWN = "und"


def _subwords(data: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """Bucket of the subword that starts at each byte; 0, which no subword has, where it leaves the word or text."""
    blank = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    data = np.where(blank, 0x20, texts.lowered(data)).astype(np.uint64)
    n = max(len(data) - size + 1, 0)
    code, broken = np.zeros(n, np.uint64), np.zeros(n, bool)
    for i in range(size):
        code = code << np.uint64(8) | data[i : i + n]
        if 0 < i < size - 1:
            broken |= blank[i : i + n]
    buckets = 1 + (texts.mix(code, size) % np.uint64((1 << BUCKET_BITS) - 1)).astype(np.int32)
    buckets[broken] = 0
    out = np.zeros(len(data), np.int32)
    out[:n] = buckets
    for i in range(1, size):
        out[(bounds[1:] - i)[np.diff(bounds) >= i]] = 0
    return out


@dataclass
class LanguageModel:
    """``table`` has the scores of each subword bucket by language; texts below ``sure_from`` are doubtful."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    sure_from: float = 0.0

    def scores(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        total, count = 0.0, 0.0
        for size in SUBWORDS:
            buckets = _subwords(data, bounds, size)
            sums = np.zeros((len(data) + 1, len(self.languages)))
            np.cumsum(self.table[buckets], axis=0, out=sums[1:], dtype=np.float64)
            total = total + np.diff(sums[bounds], axis=0)
            count = count + np.diff(np.concatenate([[0], np.cumsum(buckets > 0)])[bounds])
        return _softmax(total / np.maximum(count, 1)[:, None] + self.bias)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def fit(column: pa.Array, names: list[str], width: int = 12, epochs: int = 6, rate: float = 0.5, seed: int = 1) -> LanguageModel:
    """Learn from texts and the names of their languages.

    A fifth of the texts is kept back. On it the scores are calibrated by one
    temperature, and ``sure_from`` is set to the lowest score from which at most
    one text in a hundred is wrong.
    """
    random = np.random.default_rng(seed)
    languages = sorted(set(names))
    labels = np.array([languages.index(x) for x in names])
    docs = []
    for data, bounds in texts.pieces(column):
        buckets = [_subwords(data, bounds, size) for size in SUBWORDS]
        docs += [np.unique(np.concatenate([b[i:j] for b in buckets]), return_counts=True) for i, j in zip(bounds, bounds[1:])]
    docs = [(b[b > 0], n[b > 0] / max(n[b > 0].sum(), 1)) for b, n in docs]
    embeddings, output = random.normal(0, 0.1, (1 << BUCKET_BITS, width)), np.zeros((width, len(languages)))
    bias, past = np.zeros(len(languages)), np.full(1 << BUCKET_BITS, 1e-8)
    kept_back = np.arange(len(docs)) % 5 == 4
    for _ in range(epochs):
        for i in random.permutation(np.flatnonzero(~kept_back)):
            buckets, share = docs[i]
            hidden = share @ embeddings[buckets]
            error = _softmax((hidden @ output + bias)[None])[0]
            error[labels[i]] -= 1
            back = output @ error
            past[buckets] += (share * np.sqrt((back**2).sum())) ** 2
            output -= rate * np.outer(hidden, error)
            bias -= 0.1 * rate * error
            embeddings[buckets] -= (0.1 * rate * share / np.sqrt(past[buckets]))[:, None] * back
    table = embeddings @ output
    table[0] = 0
    tests = [i for i in np.flatnonzero(kept_back) if len(docs[i][0])]
    if not tests:
        return LanguageModel(languages, table.astype(np.float32), bias)
    margins, right = np.array([docs[i][1] @ table[docs[i][0]] + bias for i in tests]), labels[tests]
    losses = {t: -np.log(_softmax(margins / t)[np.arange(len(right)), right] + 1e-9).mean() for t in np.geomspace(0.05, 20, 40)}
    heat = min(losses, key=losses.get)
    scores = _softmax(margins / heat)
    order = np.argsort(-scores.max(axis=1))
    wrong = np.cumsum(scores.argmax(axis=1)[order] != right[order])
    sure = np.flatnonzero(wrong <= 0.01 * np.arange(1, len(order) + 1))
    sure_from = float(scores.max(axis=1)[order][sure[-1]]) if len(sure) else 1.0
    return LanguageModel(languages, (table / heat).astype(np.float32), bias / heat, sure_from)


def detect_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``sure`` to doc_id and text.

    A text that is null or has no letter is ``und`` with score 0. Without a
    model every text is.
    """
    if model is None:
        found = F.struct(F.lit(UNKNOWN).alias("name"), F.lit(0.0).alias("score"))
    else:

        def predict(column: pa.Array) -> pa.Array:
            scores = [model.scores(data, bounds) for data, bounds in texts.pieces(column)]
            scores = np.concatenate(scores) if scores else np.zeros((0, len(model.languages)))
            names = pa.array([model.languages[i] for i in scores.argmax(axis=1)], pa.string())
            return pa.StructArray.from_arrays([names, pa.array(scores.max(axis=1))], ["name", "score"])

        found = F.arrow_udf(predict, "name string, score double")(F.col("text"))
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    sure_from = model.sure_from if model else 1.0
    return docs.select("doc_id", letters.alias("letters"), found.alias("found")).select(
        "doc_id",
        F.when(F.col("letters"), F.col("found.name")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("letters"), F.col("found.score")).otherwise(0.0).alias("score"),
        (F.col("letters") & (F.col("found.score") >= sure_from)).alias("sure"),
    )


def learn_languages(docs: DataFrame, training_rows: int = TRAINING_ROWS) -> LanguageModel | None:
    """Learn on the driver from at most ``training_rows`` documents with text and language, outside the held-out third."""
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & F.col("doc_id").isNotNull())
    known = known.where(~classifiers.is_held_out(F.col("doc_id"), 3, 1))
    chosen = known.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)
    rows = known.select("doc_id", "text", "lang").join(F.broadcast(chosen), "doc_id")  # bounded by the limit above
    rows = rows.groupBy("doc_id").agg(F.min(F.struct("text", "lang")).alias("row"))
    sample = rows.select("row.text", "row.lang", "doc_id").orderBy("doc_id").toArrow()
    if not sample.num_rows:
        return None
    return fit(pa.concat_arrays(sample["text"].chunks), sample["lang"].to_pylist())


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: doc_id, held_out (kept from training), lang_pred, score, sure."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    found = detect_language(docs, learn_languages(docs))
    return found.withColumn("held_out", classifiers.is_held_out(F.col("doc_id"), 3, 1))
