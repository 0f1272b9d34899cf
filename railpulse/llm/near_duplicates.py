"""Near-duplicate documents by a chosen-path set similarity join.

A document is its set of word shingles. In each of several independent trees it
follows paths that its own minwise tokens choose, so that like documents often
reach the same node. Small nodes are compared exhaustively on full sets. Documents of
crowded nodes are compared block against block, or, if they are very many, first
take longer paths in more trees. Documents with equal sets go through this as one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.llm import shingles, texts
from railpulse.llm.components import components
from railpulse.llm.stages import stored
from railpulse.storage import table_path

#: Documents, and shingles of all of them, that are compared as one group at most.
NODE_ROWS = 4096
NODE_SHINGLES = 1 << 23
#: Shingles that a comparison copies at a time, but for one longer document.
RUN_SHINGLES = 1 << 19
#: Levels of the trees that all documents go through, and of those for documents that are crowded there.
DEPTHS = (2, 4)
#: So many blocks of unconnected documents are compared at once instead of sent to deeper trees.
BLOCKS = 16
RECALL = 0.999999


def _survival(similarity: float, equal: float, depth: int) -> float:
    """Probability that documents with this share of equal tokens have a node at ``depth`` of one tree in common."""
    found = 1.0
    for _ in range(depth):
        agreed = equal * found
        found = 1 - (1 - agreed) * (1 - (1 / similarity - 1) * agreed)
    return found


def _trees(similarity: float, depth: int) -> int:
    """Trees in which two documents of this similarity share a node at ``depth`` with probability RECALL.

    All trees use the same tokens, of which such a pair has more or fewer in common by chance.
    """
    n = shingles.TOKENS
    chance = [math.comb(n, k) * similarity**k * (1 - similarity) ** (n - k) for k in range(n + 1)]
    apart = [1 - _survival(similarity, k / n, depth) for k in range(n + 1)]
    trees = 1
    while sum(c * a**trees for c, a in zip(chance, apart)) > 1 - RECALL:
        trees += 1
    return trees


def _walk(similarity: float, depth: int):
    """Paths (id, size, path) of ``depth`` levels that documents (id, size, tokens) take in each tree."""
    # Trees of another depth have other numbers, and so choose other tokens.
    trees = np.arange(1, _trees(similarity, depth) + 1, dtype=np.uint64) + np.uint64(depth << 32)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, sizes = batch["id"].to_numpy(), batch["size"].to_numpy()
            tokens = np.frombuffer(b"".join(batch["tokens"].to_pylist()), np.uint32).reshape(-1, shingles.TOKENS)
            rows, paths = np.tile(np.arange(len(ids)), len(trees)), np.repeat(trees, len(ids))
            for _ in range(depth):
                rows, paths = shingles.branch(rows, paths, tokens, 1 / similarity - 1)
            columns = [pa.array(x) for x in (ids[rows], sizes[rows], paths.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "size", "path"])

    return walk


def _parts(rows: Column, shingles: Column, node_rows: int, node_shingles: int) -> Column:
    """Parts into which documents are dealt so that each has about so many documents and shingles at most."""
    return F.least(F.greatest(F.ceil(rows / node_rows), F.ceil(shingles / node_shingles)), rows)


def _nodes(
    sets: DataFrame, similarity: float, depth: int, node_rows: int, node_shingles: int
) -> tuple[DataFrame, DataFrame | None]:
    """(id, node) of groups of two documents or more, and no more than fit in memory, to compare; and crowded documents.

    Nodes with the same documents count once. At the first depth, a larger node is
    dealt at random into parts that all have its smallest id, which ties a large
    group of near copies together at once. The documents of larger nodes are also
    returned as (id, cluster, size); those of nodes that overlap have the same cluster.
    """
    rows = stored(sets.mapInArrow(_walk(similarity, depth), "id long, size long, path long").distinct(), "paths")
    held = rows.groupBy("path").agg(
        F.count("*").alias("n"), F.sum("size").alias("total"), F.min("id").alias("least"), F.expr("bit_xor(xxhash64(id))").alias("who")
    )
    held = held.where("n > 1").groupBy("n", "total", "least", "who").agg(F.min("path").alias("path"))
    # Two documents are compared whatever their size.
    parts = F.when(F.col("n") > 2, _parts(F.col("n"), F.col("total"), node_rows, node_shingles)).otherwise(1)
    held = stored(held.select("path", "least", parts.alias("parts")), "nodes")
    leaves = rows.join(held.where("parts = 1").select("path"), "path").select("id", F.col("path").alias("node"))
    large = held.where("parts > 1")
    if large.isEmpty():
        return leaves, None
    crowded = stored(rows.join(large, "path"), "crowded")
    if depth == DEPTHS[0]:
        split = crowded.select("id", "path", F.pmod(F.xxhash64("id", "path"), "parts").alias("part"))
        every = F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
        hubs = large.select(F.col("least").alias("id"), "path", F.explode(every).alias("part"))
        split = split.unionByName(hubs).distinct()
        leaves = leaves.unionByName(split.select("id", F.xxhash64("path", "part").alias("node")))
    clusters = components(crowded.select(F.col("least").alias("a"), F.col("id").alias("b")))
    named = clusters.select("component").distinct().select(F.col("component").alias("id"), "component")
    clusters = clusters.unionByName(named).withColumnRenamed("component", "cluster")
    return leaves, clusters.join(sets.select("id", "size"), "id")


def _blocks(crowded: DataFrame, found: DataFrame, node_rows: int, node_shingles: int) -> DataFrame:
    """(id, component, outer, node) of groups in which all unconnected documents of a cluster meet.

    Those outside the cluster's main component, its strays, are dealt into
    ``outer`` blocks, and so is the main component. Each block of strays meets every other block.
    """
    rows = crowded.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
    sizes = rows.groupBy("cluster", "component").agg(F.count("*").alias("n"), F.sum("size").alias("total"))
    largest = F.max(F.struct("n", "component", "total"))
    main = sizes.groupBy("cluster").agg(largest.alias("main"), F.sum("n").alias("n"), F.sum("total").alias("total"))
    main = main.where(F.col("n") > F.col("main.n")).select(
        "cluster",
        F.col("main.component").alias("main"),
        _parts(F.col("n") - F.col("main.n"), F.col("total") - F.col("main.total"), node_rows, node_shingles).alias("outer"),
        _parts(F.col("main.n"), F.col("main.total"), node_rows, node_shingles).alias("inner"),
    )
    rows = rows.join(stored(main, "clusters"), "cluster")
    outer, inner, stray = F.col("outer"), F.col("inner"), F.col("component") != F.col("main")
    own = F.when(stray, F.pmod(F.xxhash64("id"), outer)).otherwise(outer + F.pmod(F.xxhash64("id"), inner))
    rows = rows.withColumn("own", own).withColumn("blocks", F.when(stray, outer + inner).otherwise(outer))
    rows = rows.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")).where("own != other")
    node = F.xxhash64("cluster", F.least("own", "other"), F.greatest("own", "other"))
    return rows.select("id", "component", "outer", node.alias("node"))


def _runs(sets: list[np.ndarray]) -> Iterator[list[np.ndarray]]:
    """The sets in runs of about RUN_SHINGLES, to bound what is copied at a time."""
    run = np.cumsum([len(s) for s in sets]) // RUN_SHINGLES
    bounds = [0, *np.flatnonzero(np.diff(run)) + 1, len(sets)]
    return (sets[i:j] for i, j in zip(bounds, bounds[1:]))


def _tokens(sets: list[np.ndarray]) -> np.ndarray:
    flat, first = np.concatenate(sets), np.cumsum([0] + [len(s) for s in sets[:-1]])
    return np.stack([np.minimum.reduceat(flat * f, first) for f in shingles._FACTORS], axis=1)


def _linked(ids: np.ndarray, sets: list[np.ndarray], label: np.ndarray, percent: int) -> np.ndarray:
    """For each document the smallest id that it is connected with through these documents.

    All pairs are compared but those already connected, which is those of equal
    ``label`` at first. Tokens rule out pairs
    whose similarity is five standard deviations too low.
    """
    n, size = len(ids), np.array([len(s) for s in sets])
    tokens = np.concatenate([_tokens(part) for part in _runs(sets)])
    share = percent / 100
    least_equal = shingles.TOKENS * share - 5 * math.sqrt(shingles.TOKENS * share * (1 - share))
    for i in range(n):
        others = i + 1 + np.flatnonzero(label[i + 1 :] != label[i])
        others = others[100 * np.minimum(size[others], size[i]) >= percent * np.maximum(size[others], size[i])]
        equal = (tokens[others] == tokens[i]).sum(axis=1)
        likely = equal >= least_equal
        others = others[likely][np.argsort(-equal[likely], kind="stable")]
        while len(others):
            fit = max(1, int(np.searchsorted(np.cumsum(size[others[:128]]), RUN_SHINGLES, "right")))
            some, others = others[:fit], others[fit:]
            values = np.concatenate([sets[j] for j in some])
            at = np.minimum(np.searchsorted(sets[i], values), size[i] - 1)
            common = np.add.reduceat((sets[i][at] == values).astype(np.int64), np.cumsum(size[some]) - size[some])
            for j in some[100 * common >= percent * (size[i] + size[some] - common)]:
                label[label == label[j]] = label[i]
            others = others[label[others] != label[i]]
    least = np.full(n, np.iinfo(np.int64).max)
    np.minimum.at(least, label, ids)
    return least[label]


def _compare(percent: int):
    def compare(node: pa.Table) -> pa.Table:
        ids = node["id"].to_numpy()
        label = np.unique(node["component"].to_numpy(), return_inverse=True)[1]
        # The sets are read where they are, not copied.
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in node["shingles"]]
        least = _linked(ids, sets, label, percent)
        linked = least != ids
        return pa.table({"a": least[linked], "b": ids[linked]})

    return compare


def _sets(words: int):
    def sets(column: pa.Array) -> pa.Array:
        out = []
        for data, bounds in texts.pieces(column):
            values, first = shingles.shingle_sets(data, bounds, words)
            out += [values[i:j].tobytes() for i, j in zip(first, first[1:])]
        return pa.array(out, pa.binary())

    return sets


def _links(docs: DataFrame, nodes: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) within the groups of ``nodes`` (id, component, node), from full sets of whole texts."""
    wanted = nodes.groupBy("id").agg(F.min("component").alias("component"), F.collect_set("node").alias("nodes"))
    sets = F.arrow_udf(_sets(words), "binary")(F.col("text")).alias("shingles")
    members = docs.join(wanted, "id").select("id", "component", "nodes", sets).where(F.length("shingles") > 0)
    members = members.select("id", "component", "shingles", F.explode("nodes").alias("node"))
    return members.groupBy("node").applyInArrow(_compare(percent), "a long, b long")


def _connected(docs: DataFrame, sets: DataFrame, words: int, percent: int, node_rows: int, node_shingles: int) -> DataFrame:
    """(id, component) of all documents of ``sets`` (id, size, tokens) that are linked with one of a smaller id."""
    links = None
    for depth in DEPTHS:
        nodes, crowded = _nodes(sets, percent / 100, depth, node_rows, node_shingles)
        new = stored(_links(docs, nodes.withColumn("component", F.col("id")), words, percent), "links")
        links = new if links is None else links.unionByName(new)
        found = components(links)
        if crowded is None:
            return found
        blocks = _blocks(crowded, found, node_rows, node_shingles)
        few = F.lit(True) if depth == DEPTHS[-1] else F.col("outer") <= BLOCKS
        links = links.unionByName(stored(_links(docs, blocks.where(few), words, percent), "links"))
        sets = stored(sets.join(blocks.where(~few).select("id").distinct(), "id", "left_semi"), "sets")
        if sets.isEmpty():
            break
    return components(links)


def near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80, node_rows: int = NODE_ROWS, node_shingles: int = NODE_SHINGLES
) -> DataFrame:
    """Group documents whose shingle sets share ``percent`` of their union, and those so connected.

    Returns a row per row of ``docs`` (doc_id, text): doc_id, n_shingles,
    component_id (the smallest id of the group) and kept (whether this is it).
    Null and wordless texts have no shingles and no links. Rows that share an id
    count as connected; rows without one are kept, alone and without component.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    sketch = F.arrow_udf(shingles.sketch(words), shingles.SKETCH)(F.col("text"))
    sketched = stored(docs.select("id", sketch.alias("s")).select("id", "s.*"), "sketches")
    digest = ["size", "digest_a", "digest_b"]
    whole = sketched.where((F.col("size") > 0) & F.col("id").isNotNull())
    classes = whole.groupBy(*digest).agg(F.min(F.struct("id", "tokens")).alias("first"))
    classes = stored(classes.select(*digest, "first.*"), "classes")
    found = _connected(docs, classes.select("id", "size", "tokens"), words, percent, node_rows, node_shingles)
    grouped = classes.select(*digest, F.col("id").alias("class")).join(found.withColumnRenamed("id", "class"), "class", "left")
    grouped = grouped.select(*digest, F.coalesce("component", "class").alias("component"))
    rows = sketched.drop("tokens").join(grouped, digest, "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return rows.select(
        F.col("id").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of all documents that share 85 % of their three-word shingles."""
    return near_duplicates(spark.read.parquet(table_path(folder, "documents")), words=3, percent=85)


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each group, with all columns: the one with the smallest id, and one without an id only if none has one.

    Rows are told apart by a number of their own, as ids may be missing or stand
    on several texts. It is stored with them, so that it stays the same throughout.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "rows")
    groups = near_duplicates(rows.select(F.col("row").alias("doc_id"), F.col("doc.text").alias("text")))
    groups = stored(groups.select(F.col("doc_id").alias("row"), F.col("component_id").alias("component")), "groups")
    several = groups.where(F.col("row") != F.col("component"))
    several = several.unionByName(several.select(F.col("component").alias("row"), "component").distinct())
    several = several.join(rows.select("row", F.col("doc.doc_id").cast("long").alias("id")), "row")
    order = F.struct(F.col("id").isNull(), "id", "row")
    first = several.groupBy("component").agg(F.min(order)["row"].alias("row"))
    dropped = several.select("row").join(first, "row", "left_anti")
    return rows.join(dropped, "row", "left_anti").select("doc.*")
