"""How the tokens of two tokenizers lie against each other, and how often corpus-wide.

Two tokens of a text are linked if they end at the same byte. To count each pair
of token ids over all documents, tasks deal their links by the second id into
parts and write each part as a compressed run, in order of the second id, then
the first. A k-way heap merge of the runs' totals counts each pair; in this order
the highest count of a second id is known as soon as the id ends. The counts then
go back through the runs to the documents.
"""

from __future__ import annotations

import hashlib
import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.llm import tokens
from railpulse.llm.stages import stored
from railpulse.storage import table_path

PARTS = 16
#: A run has about so many links. Documents are numbered within it by 16 bits.
RUN_LINKS = 1 << 21
RUN_ROWS = 1 << 16
#: So many runs are merged at once; more take further rounds.
FAN_IN = 128

FACTS = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
RUNS = f"run long, place int, {FACTS}, part int, pairs binary, totals binary, holders binary, places binary, times binary"


def _squeezed(values: np.ndarray, kind: str) -> bytes:
    return zstandard.compress(values.astype(kind).tobytes(), 3)


def _expanded(data: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind)


class _Aligner:
    """Links the tokens of a text and writes its groups of tokens as text."""

    def __init__(self, folder: str | None):
        self.first = tokens.byte_bpe(folder, special=False)
        self.second, self.pieces = tokens.piece_bpe(folder)
        self.sizes = [np.array([len(t) for t in table]) for table in (self.first.tokens, self.pieces)]
        most = max(map(len, self.sizes))
        self.written = [f"{i}{mark}" for i in range(most) for mark in ",|;"]

    def align(self, text: str, second: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
        """Both tokens' ids and the places of those that end together; None unless both spell a blank and the text."""
        whole = b" " + text.encode()
        first = self.first.encode(" " + text)
        if b"".join([self.pieces[i] for i in second]) != whole or b"".join([self.first.tokens[i] for i in first]) != whole:
            return None
        a, b = np.array(first), np.array(second)
        ends_a, ends_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        at = np.searchsorted(ends_b, ends_a)
        last_a = np.flatnonzero(ends_b[at] == ends_a)
        return a, b, last_a, at[last_a]

    def groups(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> str:
        """SHA-256 of the ids as ``a1,a2|b1;a3|b2,b3``: the groups between bytes where tokens of both end."""
        codes = np.empty(len(a) + len(b), np.int64)
        mark_a, mark_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        mark_a[last_a], mark_b[last_b] = 1, 2
        # A group has its first tokens before its second ones, and follows all tokens of the groups before.
        group_a, group_b = np.cumsum(mark_a) - mark_a, np.cumsum(mark_b // 2) - mark_b // 2
        codes[np.arange(len(a)) + np.append(0, last_b + 1)[group_a]] = 3 * a + mark_a
        codes[np.arange(len(b)) + (last_a + 1)[group_b]] = 3 * b + mark_b
        return hashlib.sha256("".join([self.written[c] for c in codes.tolist()])[:-1].encode()).hexdigest()


def _run_rows(run: int, facts: list[tuple], links: list[np.ndarray]) -> pa.RecordBatch:
    """The facts of some documents, and their links by part: sorted pairs with totals, and who has each how often."""
    rows = [(run, place, *fact, None, None, None, None, None, None) for place, fact in enumerate(facts)]
    sizes = [len(x) for x in links]
    keys = np.concatenate(links) << 16 | np.repeat(np.arange(len(links)), sizes)
    keys, times = np.unique(keys, return_counts=True)
    part = (keys >> 32) % PARTS
    for i in range(PARTS):
        own, n = keys[part == i], times[part == i]
        if len(own):
            pairs, at = np.unique(own >> 16, return_index=True)
            totals, holders = np.add.reduceat(n, at), np.diff(np.append(at, len(own)))
            blobs = [(pairs, "<u4"), (totals, "<i8"), (holders, "<u4"), (own & 0xFFFF, "<u2"), (n, "<u4")]
            rows.append((run, *(None,) * 7, i, *(_squeezed(*blob) for blob in blobs)))
    kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 5, pa.string(), pa.int32(), *[pa.binary()] * 5]
    names = [field.split()[0] for field in RUNS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def _encode(folder: str | None, run_links: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _Aligner(folder)
        run, facts, links, held = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                texts = [text or "" for text in part["text"].to_pylist()]
                for doc_id, text, second in zip(part["doc_id"].to_pylist(), texts, aligner.second.encode(texts, num_threads=1)):
                    found = aligner.align(text, second) if text else None
                    if found is None:
                        facts.append((doc_id, 0, 0, 0, 0, ""))
                        links.append(np.zeros(0, np.int64))
                        continue
                    a, b, last_a, last_b = found
                    facts.append((doc_id, len(a), len(b), len(last_a), len(last_a), aligner.groups(*found)))
                    links.append(b[last_b] << 16 | a[last_a])
                    held += len(last_a)
                    if held >= run_links or len(facts) == RUN_ROWS:
                        yield _run_rows(run, facts, links)
                        run, facts, links, held = run + 1, [], [], 0
        if facts:
            yield _run_rows(run, facts, links)

    return encode


def _merge(runs: pa.Table) -> pa.Table:
    """Merge the sorted totals of some runs into one, and mark the pairs with the highest count of their second id."""
    heads = [
        zip(_expanded(pairs, "<u4").tolist(), _expanded(totals, "<i8").tolist())
        for pairs, totals in zip(runs["pairs"].to_pylist(), runs["totals"].to_pylist())
    ]
    pairs, counts, last = [], [], -1
    for pair, total in heapq.merge(*heads):
        if pair == last:
            counts[-1] += total
        else:
            pairs.append(pair)
            counts.append(total)
            last = pair
    pairs, counts = np.array(pairs), np.array(counts)
    second, at = np.unique(pairs >> 16, return_index=True)
    highest = np.repeat(np.maximum.reduceat(counts, at), np.diff(np.append(at, len(pairs))))
    blobs = {"pairs": (pairs, "<u4"), "totals": (counts, "<i8"), "is_best": (counts == highest, "u1")}
    own = {"part": runs["part"][:1], "run": runs["merged"][:1]}
    return pa.table(own | {name: pa.array([_squeezed(*blob)], pa.binary()) for name, blob in blobs.items()})


def pair_counts(runs: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """One row for each part of ``runs``: its pairs in order, their counts and whether each is its second id's highest."""
    left = runs.select("run").distinct().count()
    merged = runs.select("part", "run", "pairs", "totals")
    while True:
        left = math.ceil(left / fan_in)
        dealt = merged.select("part", "pairs", "totals", F.pmod(F.xxhash64("run"), F.lit(max(left, 1))).alias("merged"))
        merged = dealt.groupBy("part", "merged").applyInArrow(_merge, "part int, run long, pairs binary, totals binary, is_best binary")
        merged = stored(merged, "pair-counts")
        if left <= 1:
            return merged


def _contribute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document of a run and part: its links with the highest count of their second id, and the sum of its links' counts."""
    for batch in batches:
        for row in batch.to_pylist():
            known = np.searchsorted(_expanded(row["known"], "<u4"), _expanded(row["pairs"], "<u4"))
            holders, place, times = _expanded(row["holders"], "<u4"), _expanded(row["places"], "<u2"), _expanded(row["times"], "<u4").astype(np.int64)
            best = np.repeat(_expanded(row["is_best"], "u1")[known], holders)
            count = np.repeat(_expanded(row["counts"], "<i8")[known], holders)
            sums = np.zeros((2, int(place.max()) + 1), np.int64)
            np.add.at(sums[0], place, times * best)
            np.add.at(sums[1], place, times * count)
            at = np.unique(place)
            columns = [np.full(len(at), row["run"]), at.astype(np.int32), sums[0][at], sums[1][at]]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["run", "place", "n_best", "count_sum"])


def aligned(docs: DataFrame, tokenizer_dir: str | None = None, run_links: int = RUN_LINKS, fan_in: int = FAN_IN) -> DataFrame:
    """Align the tokens of each text of ``docs`` (doc_id, text) by two tokenizers, the first given a blank before it.

    Returns a row per row of ``docs``: doc_id, the numbers of first and second
    tokens, of groups between bytes where tokens of both end, and of links; n_best
    and count_sum, which tell how common the links are in all of ``docs``; and the
    groups' digest. Null and empty texts, and texts that a tokenizer doesn't spell
    exactly, count as without tokens. Each repeated row counts.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = stored(docs.mapInArrow(_encode(tokenizer_dir, run_links), RUNS), "aligned-runs")
    runs = rows.where(F.col("part").isNotNull())
    counts = pair_counts(runs, fan_in)
    # Parts are few, so each part's counts are dealt to several tasks.
    copies = 1 + runs.count() // (PARTS * fan_in)
    counts = counts.select("part", F.col("pairs").alias("known"), F.col("totals").alias("counts"), "is_best", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long"))).alias("copy"))
    runs = runs.select("run", "part", "pairs", "holders", "places", "times", F.pmod(F.xxhash64("run"), F.lit(copies)).alias("copy"))
    found = runs.join(counts, ["part", "copy"]).drop("part", "copy")
    found = found.mapInArrow(_contribute, "run long, place int, n_best long, count_sum long")
    sums = found.groupBy("run", "place").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    facts = rows.where(F.col("part").isNull()).select("run", "place", *[field.split()[0] for field in FACTS.split(", ")])
    joined = facts.join(sums, ["run", "place"], "left").fillna(0, ["n_best", "count_sum"])
    return joined.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens of all documents by byte-level and sentence-piece BPE, aligned."""
    return aligned(spark.read.parquet(table_path(folder, "documents")))
