"""Train a factorisation machine on labelled documents and score texts with it."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railpulse.llm import factorization, texts

TERM_BITS = 18

#: From the bytes and bounds of some texts to the row and the 64-bit hash of each of their terms.
Terms = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def word_terms(data: np.ndarray, bounds: np.ndarray, stems: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words, and their first bytes for each length in ``stems``, which join inflected forms."""
    data = texts.lowered(data)
    starts, ends, first = texts.words(data, bounds)
    rows = texts.row_of(first)
    hashes = [texts.word_hashes(data, starts, ends)]
    hashes += [texts.mix(texts.word_hashes(data, starts, np.minimum(starts + n, ends)), n) for n in stems]
    return np.tile(rows, len(hashes)), np.concatenate(hashes)


def _numbers(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - TERM_BITS)).astype(np.int64)


def is_held_out(doc_id: Column, parts: int, part: int = 0) -> Column:
    """Whether the CRC-32 of the id's text leaves ``part`` when divided by ``parts``."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """(text, label) of at most ``most`` labelled documents outside the held-out fifth, chosen by a hash of the id.

    Rows without a label are no examples. Of repeated ids the largest label and one text count.
    """
    chosen = (
        labels.select(F.col("doc_id").alias("id"), F.col(label).cast("int").alias("label"))
        .where(F.col("label").isNotNull() & F.col("id").isNotNull() & ~is_held_out(F.col("id"), 5))
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(most)
    )
    found = docs.select(F.col("doc_id").alias("id"), F.col("text").alias("text"))
    # The chosen rows are bounded by their limit: 16 bytes each.
    return found.join(F.broadcast(chosen), "id").groupBy("id").agg(F.min("text").alias("text"), F.max("label").alias("label"))


def train(rows: DataFrame, terms: Terms) -> factorization.FactorizationMachine | None:
    """Fit on the driver, from the bounded sample that ``training_rows`` gives; None if nothing in it tells the labels apart."""
    sample = rows.select("text", "label", "id").orderBy("id").toArrow().combine_chunks()
    labels = sample["label"].to_numpy()
    if len(set(labels.tolist())) < 2:
        return None
    keys, row = [], 0
    for data, bounds in texts.pieces(_one(sample["text"])):
        rows_, hashes = terms(data, bounds)
        keys.append(np.unique((rows_ + row) << TERM_BITS | _numbers(hashes)))
        row += len(bounds) - 1
    keys = np.concatenate(keys)
    model = factorization.fit(keys >> TERM_BITS, keys & ((1 << TERM_BITS) - 1), labels, 1 << TERM_BITS)
    return model if len(model.weights) else None


def _one(column: pa.ChunkedArray) -> pa.Array:
    return pa.concat_arrays(column.chunks) if column.num_chunks != 1 else column.chunk(0)


def score(text: Column, model: factorization.FactorizationMachine | None, terms: Terms, unknown: float) -> Column:
    """Probability of label 1 of each whole text; ``unknown`` for all of them where there was nothing to learn."""
    if model is None:
        return F.lit(float(unknown))

    def scores(column: pa.Array) -> pa.Array:
        out = [
            model.scores(rows, _numbers(hashes), len(bounds) - 1)
            for data, bounds in texts.pieces(column)
            for rows, hashes in [terms(data, bounds)]
        ]
        return pa.array(np.concatenate(out) if out else np.zeros(0))

    return F.arrow_udf(scores, "double")(text.cast("string"))
