"""Exact top-k search by inner product, term at a time.

A vector is a sparse row: its terms are the positions with a value other than 0.
Candidates and queries are dealt into blocks of bounded size, and every block of
queries meets every block of candidates once. There, each term has a list of
postings (rows and values); a query adds the weighted postings of its terms to a
dense array of scores, from which the best rows are selected. The best of all
blocks are merged per query.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railpulse.storage import table_path

BLOCK_ROWS = 4096


def _sparse(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and value of everything that isn't 0."""
    lists = pa.concat_arrays(column.chunks)
    size = np.diff(lists.offsets.to_numpy())
    values = lists.flatten().to_numpy()
    rows = np.repeat(np.arange(len(size)), size)
    terms = np.arange(len(values)) - np.repeat(np.cumsum(size) - size, size)
    kept = values != 0
    return rows[kept], terms[kept], values[kept]


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, of equal ones the first."""
    if len(scores) <= k:
        return np.arange(len(scores))
    least = np.partition(scores, len(scores) - k)[len(scores) - k]
    above = np.flatnonzero(scores > least)
    return np.concatenate([above, np.flatnonzero(scores == least)[: k - len(above)]])


def _search_block(k: int):
    def search(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if candidates.num_rows and queries.num_rows:
            candidates = candidates.sort_by("id")
            ids = candidates["id"].to_numpy()
            rows, terms, values = _sparse(candidates["vector"])
            order = np.argsort(terms, kind="stable")
            rows, values = rows[order], values[order]
            postings = np.searchsorted(terms[order], np.arange(terms.max(initial=-1) + 2))
            q_rows, q_terms, q_values = _sparse(queries["vector"])
            q_bounds = np.searchsorted(q_rows, np.arange(queries.num_rows + 1))
            for query, at, end in zip(queries["id"].to_pylist(), q_bounds, q_bounds[1:]):
                scores = np.zeros(len(ids), np.int64)
                for term, weight in zip(q_terms[at:end], q_values[at:end]):
                    if term + 1 < len(postings):
                        own = slice(postings[term], postings[term + 1])
                        scores[rows[own]] += weight * values[own]
                others = np.flatnonzero(ids != query)
                best = others[_best(scores[others], k)]
                found.append((np.full(len(best), query), ids[best], scores[best]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "id", "score"), columns)))

    return search


def top_k(vectors: DataFrame, is_query: Column, k: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query, without the query's own id.

    ``vectors`` has ``id`` (long) and ``vector`` (array of long); a missing
    position counts as 0. Rows without an id or vector take no part; of rows that
    share an id, the smallest vector does. Equal scores rank by id. Sums must fit
    a long. Returns query_id, rank (from 1), id, score.
    """
    vectors = vectors.where(F.col("id").isNotNull() & F.col("vector").isNotNull())
    vectors = vectors.groupBy("id").agg(F.min("vector").alias("vector"))
    n, n_queries = vectors.agg(F.count("*"), F.count(F.when(is_query, 1))).first()
    blocks, query_blocks = (max(1, math.ceil(x / block_rows)) for x in (n, n_queries))

    def dealt(rows: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return rows.select(
            "id",
            "vector",
            F.pmod(F.xxhash64("id"), F.lit(own_blocks)).alias(own),
            F.explode(F.sequence(*[F.lit(i).cast("long") for i in (0, other_blocks - 1)])).alias(other),
        )

    candidates = dealt(vectors, "block", blocks, "query_block", query_blocks)
    queries = dealt(vectors.where(is_query), "query_block", query_blocks, "block", blocks)
    found = (
        candidates.groupBy("block", "query_block")
        .cogroup(queries.groupBy("block", "query_block"))
        .applyInArrow(_search_block(k), "query_id long, id long, score long")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def whole_steps(vector: Column, steps: int = 256) -> Column:
    """Each component in whole steps, rounded down; null where a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * steps)))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest embeddings of every fiftieth: query_id, rank, vec_id, score."""
    rows = spark.read.parquet(table_path(folder, "embeddings"))
    vectors = rows.select(F.col("vec_id").cast("long").alias("id"), whole_steps(F.col("embedding")).alias("vector"))
    return top_k(vectors, F.col("id") % 50 == 0, 5).withColumnRenamed("id", "vec_id")
