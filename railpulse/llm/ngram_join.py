"""Documents with like sets of word n-grams, joined by vertical partitioning.

The global order of the n-grams (that of their hashes) is cut into fragments. Of
two sets that share 90 % of their union, some fragment of their order holds the
same few n-grams of both, and at least one: the share of the whole is a mean of
the shares of its halves, so one half always has as much as the whole. Sets that
agree in such a fragment are candidates. Their overlaps are counted in wide
fragments separately, each by its own tasks, and summed per pair.

Candidates of a fragment are first compared with one of them, the hub, which ties
large groups of near copies together at once. Only documents that are still in
different groups are then compared with each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railpulse.llm import shingles, texts
from railpulse.llm.components import components
from railpulse.llm.stages import stored
from railpulse.storage import table_path

WORDS = 3
PERCENT = 90
#: Overlaps are counted in two to this power fragments of the global order.
FRAGMENT_BITS = 3
#: A task gets about so many n-grams at a time.
GROUP_SHINGLES = 1 << 19
#: A set's parities: for each of so many bits, whether an odd number of its n-grams falls on it.
PARITY_BITS = 512

SKETCH = "size long, digest_a long, digest_b long, parities array<long>, segments array<long>"


def _segments(sets: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and 64-bit key of each fragment in which a like set must agree once at least.

    Fragments are halved as long as a like set may still differ there. ``most``
    n-grams or fewer in the union leave no room for a difference, and both sets
    have ``least`` or more in the half above.
    """
    most = -(-100 // (100 - percent)) - 1
    least = -(-percent * (most + 1) // 100)
    row, marks = texts.row_of(first), texts.mix(sets, 31)
    go = np.diff(first)[row] >= least
    rows, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for depth in range(1, 65):
        row, sets, marks = row[go], sets[go], marks[go]
        if not len(row):
            break
        half = sets >> np.uint64(64 - depth)
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (half[1:] != half[:-1])
        at = np.flatnonzero(new)
        size = np.diff(np.append(at, len(row)))
        small = at[size <= most]
        rows.append(row[small])
        keys.append(texts.mix(np.add.reduceat(marks, at)[size <= most] + texts.mix(half[small], depth)))
        go = np.repeat(size >= least, size)
    row, key = np.concatenate(rows), np.concatenate(keys)
    order = np.argsort(row, kind="stable")
    return row[order], key[order]


def _sketch(words: int, percent: int):
    """A function from texts to the size, two-part digest, parities and segments of their sets."""

    def of(column: pa.Array) -> pa.Array:
        parts = [(np.zeros(0, np.int64),) * 3 + (np.zeros((0, PARITY_BITS // 64), np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for data, bounds in texts.pieces(column):
            sets, first = shingles.shingle_sets(data, bounds, words)
            size, n = np.diff(first), len(bounds) - 1
            sums, full = np.zeros((2, n), np.int64), np.flatnonzero(size)
            for i in range(2 if len(full) else 0):
                sums[i, full] = np.add.reduceat(texts.mix(sets, 21 + i), first[full]).view(np.int64)
            bits = texts.row_of(first) * PARITY_BITS + (texts.mix(sets, 33) % np.uint64(PARITY_BITS)).astype(np.int64)
            odd = (np.bincount(bits, minlength=n * PARITY_BITS) & 1).astype(np.uint8).reshape(n, PARITY_BITS)
            row, key = _segments(sets, first, percent)
            parts.append((size, *sums, np.packbits(odd, axis=1).view(np.int64), np.bincount(row, minlength=n), key.view(np.int64)))
        size, a, b, parities, count, keys = map(np.concatenate, zip(*parts))
        ends = np.arange(len(size) + 1, dtype=np.int32) * np.int32(PARITY_BITS // 64)
        columns = [pa.array(size, pa.int64()), pa.array(a), pa.array(b), pa.ListArray.from_arrays(pa.array(ends), pa.array(parities.ravel()))]
        columns.append(pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(count)).astype(np.int32)), pa.array(keys)))
        return pa.StructArray.from_arrays(columns, ["size", "digest_a", "digest_b", "parities", "segments"])

    return of


def _fragments(words: int):
    """A function from texts and digests to the n-grams of the texts' sets in each fragment of the order.

    It gives null where the set has another digest, as several texts may have the same id.
    """

    def of(column: pa.Array, wanted: pa.Array) -> pa.Array:
        out, wanted = [], wanted.to_numpy()
        edges = np.arange(1, 1 << FRAGMENT_BITS, dtype=np.uint64) << np.uint64(64 - FRAGMENT_BITS)
        for data, bounds in texts.pieces(column):
            sets, first = shingles.shingle_sets(data, bounds, words)
            for i, j in zip(first, first[1:]):
                own = int(texts.mix(sets[i:j], 21).sum().view(np.int64)) == wanted[len(out)]
                out.append([part.tobytes() for part in np.split(sets[i:j], np.searchsorted(sets[i:j], edges))] if own else None)
        return pa.array(out, pa.list_(pa.binary()))

    return of


def _count(group: pa.Table) -> pa.Table:
    """Common n-grams of each document of a star with the star's hub, within one fragment."""
    star, is_hub = group["star"].to_numpy().view(np.uint64), group["is_hub"].to_numpy(zero_copy_only=False)
    tokens = [np.frombuffer(t, np.uint64) for t in group["tokens"].to_pylist()]
    size = np.array([len(t) for t in tokens])
    # An n-gram counts for its own star only.
    flat = texts.mix(np.concatenate(tokens) + np.repeat(texts.mix(star, 41), size))
    of_hub = np.repeat(is_hub, size)
    hubs, others = np.unique(flat[of_hub]), flat[~of_hub]
    found = np.zeros(len(others), bool)
    if len(hubs):
        found = hubs[np.minimum(np.searchsorted(hubs, others), len(hubs) - 1)] == others
    common = np.bincount(np.repeat(np.arange(len(size)), size)[~of_hub][found], minlength=len(size))
    # A repeated row of the table counts once.
    pairs = np.stack([group["hub"].to_numpy(), group["number"].to_numpy()], axis=1)
    kept = np.flatnonzero((common > 0) & ~is_hub)
    kept = kept[np.unique(pairs[kept], axis=0, return_index=True)[1]]
    names = ["hub", "number", "hub_size", "size"]
    return pa.table({name: group[name].take(pa.array(kept)) for name in names} | {"common": common[kept]})


COUNTS = "hub long, number long, hub_size long, size long, common long"


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether sizes and parities of two sets allow them to be alike. Each bit that differs stands for an n-gram that one lacks."""
    both = F.col(f"{a}.size") + F.col(f"{b}.size")
    differ = sum(F.bit_count(F.col(f"{a}.parities")[i].bitwiseXOR(F.col(f"{b}.parities")[i])) for i in range(PARITY_BITS // 64))
    sizes = F.least(f"{a}.size", f"{b}.size") * 100 >= F.greatest(f"{a}.size", f"{b}.size") * percent
    return sizes & (differ * (100 + percent) <= both * (100 - percent))


def _links(docs: DataFrame, classes: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (hub, number) whose sets are alike, as (a, b): overlaps are counted by fragment and summed.

    The documents of a hub form a star. Large stars are dealt into parts, each with the hub.
    """
    sizes = classes.select("number", "size")
    pairs = pairs.join(sizes, "number").join(sizes.select(F.col("number").alias("hub"), F.col("size").alias("hub_size")), "hub")
    pairs = stored(pairs, "pairs")
    stars = pairs.groupBy("hub", "hub_size").agg(F.ceil(F.sum("size") / GROUP_SHINGLES).alias("parts"))
    part = F.pmod(F.xxhash64("number"), F.col("parts"))
    seats = pairs.join(stars.select("hub", "parts"), "hub").select("hub", "hub_size", "number", "size", part.alias("part"), F.lit(False).alias("is_hub"))
    own = stars.select("hub", "hub_size", F.col("hub").alias("number"), F.col("hub_size").alias("size"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), F.lit(True).alias("is_hub"))
    seats = seats.unionByName(own)
    total = (pairs.agg(F.sum("size")).first()[0] or 0) >> FRAGMENT_BITS
    star = F.xxhash64("hub", "part")
    seat = F.struct("hub", "hub_size", "is_hub", star.alias("star"), F.pmod(star, F.lit(1 + total // GROUP_SHINGLES)).alias("group"))
    seats = seats.groupBy("number", "size").agg(F.collect_list(seat).alias("seats"))
    seats = seats.join(classes.select("number", "id", "digest_a"), "number")
    parts = F.arrow_udf(_fragments(words), "array<binary>")("text", "digest_a")
    found = docs.join(seats, "id").select("number", "size", "seats", F.posexplode(parts).alias("fragment", "tokens"))
    found = found.select("number", "size", "fragment", "tokens", F.explode("seats").alias("seat")).select("*", "seat.*")
    counted = found.groupBy("fragment", "group").applyInArrow(_count, COUNTS)
    common = F.sum("common")
    summed = counted.groupBy("hub", "number", "hub_size", "size").agg(common.alias("common"))
    alike = F.col("common") * 100 >= (F.col("hub_size") + F.col("size") - F.col("common")) * percent
    return summed.where(alike).select(F.col("hub").alias("a"), F.col("number").alias("b"))


def _hub_pairs(shared: DataFrame) -> DataFrame:
    """(hub, number): for each segment the document that agrees most often with others, with all others that have it."""
    weight = shared.groupBy("number").agg(F.sum("n").alias("weight"))
    hub = F.max_by("number", F.struct("weight", "number")).over(Window.partitionBy("segment"))
    return shared.join(weight, "number").select(hub.alias("hub"), "number").where("hub != number").distinct()


def _open_pairs(shared: DataFrame, classes: DataFrame, groups: DataFrame, done: DataFrame, percent: int) -> DataFrame:
    """(hub, number) of documents that share a segment, are in different groups and were not compared yet."""
    rows = shared.join(groups.withColumnRenamed("id", "number"), "number", "left")
    rows = rows.select("segment", "number", F.coalesce("component", "number").alias("component"))
    mixed = rows.groupBy("segment").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    rows = rows.join(mixed.select("segment"), "segment").join(classes.select("number", "size", "parities"), "number")
    a, b = rows.alias("a"), rows.alias("b")
    apart = (F.col("a.segment") == F.col("b.segment")) & (F.col("a.number") < F.col("b.number")) & (F.col("a.component") != F.col("b.component"))
    pairs = a.join(b, apart & _may_link("a", "b", percent)).select(F.col("a.number").alias("a"), F.col("b.number").alias("b")).distinct()
    pairs = stored(pairs.join(done.select(F.least("hub", "number").alias("a"), F.greatest("hub", "number").alias("b")), ["a", "b"], "left_anti"), "open")
    # The one with more partners is the hub, so that its n-grams are sent once for all of them.
    often = pairs.select(F.explode(F.array("a", "b")).alias("number")).groupBy("number").count()
    pairs = pairs.join(often.select(F.col("number").alias("a"), F.col("count").alias("n_a")), "a")
    pairs = pairs.join(often.select(F.col("number").alias("b"), F.col("count").alias("n_b")), "b")
    first = F.col("n_a") >= F.col("n_b")
    return pairs.select(F.when(first, F.col("a")).otherwise(F.col("b")).alias("hub"), F.when(first, F.col("b")).otherwise(F.col("a")).alias("number"))


def ngram_groups(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Groups of documents whose sets of ``words``-word n-grams share ``percent`` (60 to 99) of their union.

    Returns a row per row of ``docs`` (doc_id, text): doc_id, n_shingles and
    component_id, the smallest id that is reachable by such links. A shorter text
    has one n-gram, of all its words. Null and wordless texts have none and no
    links. Rows that share an id are grouped by their own texts. Rows without one
    link nothing and have no component.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    sketch = F.arrow_udf(_sketch(words, percent), SKETCH)("text")
    rows = stored(docs.select("id", sketch.alias("s")).select("id", "s.*"), "ngram-sketches")
    digest = ["size", "digest_a", "digest_b"]
    whole = rows.where((F.col("size") > 0) & F.col("id").isNotNull())
    classes = whole.groupBy(*digest).agg(F.min(F.struct("id", "parities", "segments")).alias("first"))
    # Documents with equal sets go through the join as one, by a number of its own.
    classes = stored(classes.select(F.monotonically_increasing_id().alias("number"), *digest, "first.*"), "ngram-classes")
    segments = classes.select("number", F.explode("segments").alias("segment"))
    n = F.count("*").over(Window.partitionBy("segment"))
    shared = stored(segments.select("segment", "number", n.alias("n")).where("n > 1"), "ngram-segments")
    pairs = stored(_hub_pairs(shared), "hub-pairs")
    links = stored(_links(docs, classes, pairs, words, percent), "hub-links")
    rest = _open_pairs(shared, classes, components(links), pairs, percent)
    groups = components(links.unionByName(stored(_links(docs, classes, rest, words, percent), "open-links")))
    named = classes.join(groups.withColumnRenamed("id", "number"), "number", "left")
    named = named.select(*digest, "id", F.coalesce("component", "number").alias("component"))
    least = named.groupBy("component").agg(F.min("id").alias("least"))
    named = named.join(least, "component").select(*digest, "least")
    component = F.when(F.col("id").isNotNull(), F.coalesce("least", "id"))
    grouped = rows.select("id", *digest).join(named, digest, "left")
    return grouped.select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), component.alias("component_id"))


def document_ngram_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of all documents that share 90 % of their three-word shingles."""
    return ngram_groups(spark.read.parquet(table_path(folder, "documents")))
