"""Pack tokenised documents into sequences by harmonic classes.

Class j has the pieces of which exactly j fit into a sequence, and each of its
sequences takes j of them, so that workers fill theirs without knowing of each
other. Documents are cut so that pieces nearly fill their share: whole sequences
first, then one share that divides the sequence, then the rest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railpulse.llm.stages import stored
from railpulse.llm.tokens import byte_bpe
from railpulse.storage import table_path

CAPACITY = 1024
GROUP_PIECES = 100_000
#: A rest is left whole if it leaves no more tokens of its share empty.
SPARE = 16


def cuts(tokens: int, capacity: int = CAPACITY) -> list[int]:
    """Lengths of the pieces of a document: full sequences, then at most two for the rest."""
    whole, rest = divmod(tokens, capacity)
    pieces = [capacity] * whole
    if rest:
        share = capacity // (capacity // rest)
        if share - rest > SPARE:
            first = capacity // (capacity // rest + 1)
            pieces.append(first)
            rest -= first
        if rest:
            pieces.append(rest)
    return pieces


def token_pieces(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise whole texts (null: empty), end each with id 0 and cut it.

    Returns a row per piece: doc_id, start, length, ids (little-endian unsigned
    32-bit numbers), doc_tokens. The folder of the vocabulary defaults to
    TOKENIZER_DIR, which every executor must have.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(tokenizer_dir)
        names = ["doc_id", "start", "length", "ids", "doc_tokens"]
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = []
                part = batch.slice(at, 256)
                for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"]):
                    ids = np.array([*bpe.encode(text.as_py() or ""), 0], "<u4")
                    start = 0
                    for length in cuts(len(ids), capacity):
                        rows.append((doc_id, start, length, ids[start : start + length].tobytes(), len(ids)))
                        start += length
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(encode, "doc_id long, start long, length long, ids binary, doc_tokens long")


def pack(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with doc_id, start and a length of at most ``capacity``.

    Pieces are dealt by hash into groups of about ``group_pieces``; each group
    packs its classes alone. Of a repeated document every row is packed.
    """
    groups = max(1, math.ceil(pieces.count() / group_pieces))
    piece, size = F.struct(*[F.col(f"`{c}`") for c in pieces.columns]), F.col("length")
    group = F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups))
    rows = pieces.select(piece.alias("piece"), group.alias("group"), F.floor(F.lit(capacity) / size).alias("fit"))
    own = Window.partitionBy("group", "fit").orderBy(F.desc("piece.length"), "piece.doc_id", "piece.start")
    rows = rows.withColumn("number", F.row_number().over(own) - 1)
    rows = rows.withColumn("bin", F.floor(F.col("number") / F.col("fit")))
    before = Window.partitionBy("group", "fit", "bin").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    sequence = (F.col("group") * (capacity + 1) + F.col("fit")) * (1 << 32) + F.col("bin")
    offset = F.coalesce(F.sum("piece.length").over(before), F.lit(0))
    return rows.select("piece.*", sequence.alias("sequence_id"), offset.alias("offset"))


def packed(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenise, cut and pack ``docs``: a row per piece with the CRC-32 of its ids and its place in a sequence."""
    pieces = token_pieces(docs, tokenizer_dir)
    placed = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return pack(stored(placed, "token-pieces"))


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens: a row per piece."""
    return packed(spark.read.parquet(table_path(folder, "documents")))
