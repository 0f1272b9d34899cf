"""Mix sources to target weights by systematic sampling.

Within a source every document has the same expected number of copies. Their
running sum, over documents in order of size, starts at a random offset, and a
document is taken once for each whole number that the sum passes. Neighbours in
this order have like sizes, so the words taken come near the target. The few
documents that hold much of their source go first, and what they take too much or
too little changes the expected copies of those after them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railpulse.llm.stages import stored
from railpulse.storage import table_path

WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
STRATUM_ROWS = 1_000_000
#: Expected copies are counted in these parts of one, so that running sums are exact.
UNIT_BITS = 26
UNIT = 1 << UNIT_BITS
#: A document is large if it holds more than one part in so many of its source's words.
LARGE_PARTS = 1000


def word_count(text: Column) -> Column:
    """Number of runs without space or the controls tab to carriage return; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Add ``target`` to (source, source_size): shares of the total size by weight, none above ``most`` times its size.

    Sources take the weights in turn, by code point with null last. What a
    source can't take goes to the others by weight. The water level at which all
    is dealt out follows from running sums over the sources by the level at which
    each is full.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weight = F.element_at(F.array(*map(F.lit, weights)), turn + 1)
    cap = F.col("source_size") * most
    rows = sources.withColumn("weight", weight.cast("double")).withColumn("full_at", cap / F.col("weight"))
    by_level = Window.orderBy("full_at", F.col("source").isNull(), "source")
    before = F.coalesce(F.sum(cap).over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("weight").over(by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy()
    rows = rows.withColumn("level", (F.sum("source_size").over(everything) - before) / rest)
    level = F.max(F.when(F.col("full_at") >= F.col("level"), F.col("level"))).over(everything)
    target = F.least(cap.cast("double"), F.col("weight") * level)
    return rows.withColumn("target", F.coalesce(target, F.lit(0.0))).select("source", "source_size", "target")


def _large_copies(sizes: Column, source_size: Column, target: Column, offset: Column, most: int) -> Column:
    """Copies of a source's large documents, given by falling size, and the share left to its other documents.

    Each document expects the share that the rest of the source still needs, so
    that smaller documents make up for what larger ones took too much or too little.
    """
    start = F.struct(
        target.alias("wanted"), source_size.cast("double").alias("left"), offset.alias("sum"), F.array().cast("array<long>").alias("copies")
    )

    def share(state: Column) -> Column:
        expected = F.when(state["left"] > 0, state["wanted"] / state["left"]).otherwise(0)
        return F.round(F.greatest(F.lit(0.0), F.least(F.lit(float(most)), expected)) * UNIT).cast("long")

    def take(state: Column, size: Column) -> Column:
        passed = state["sum"] + share(state)
        copies = F.shiftright(passed, UNIT_BITS)
        return F.struct(
            (state["wanted"] - copies * size).alias("wanted"),
            (state["left"] - size).alias("left"),
            F.pmod(passed, F.lit(UNIT)).alias("sum"),
            F.array_append(state["copies"], copies).alias("copies"),
        )

    return F.aggregate(sizes, start, take, lambda state: F.struct(state["copies"].alias("copies"), share(state).alias("step")))


def mix(
    docs: DataFrame, source: Column, size: Column, seed: int = 11, stratum_rows: int = STRATUM_ROWS, most: int = MOST_COPIES
) -> DataFrame:
    """Give each row, of ``size`` words, its number of copies in the mix, as a struct ``mix`` beside the struct ``row`` of its own columns.

    ``mix`` holds size (words), source_size, target and copies. Rows are numbered
    within strata of a source, like size and hash, so that no task gets a whole
    source; sums of the strata before give the running sum. Documents that hold
    more than one part in LARGE_PARTS of their source, of which there are fewer than
    that, go first. Rows without words count like all others. An empty table gives no rows.
    """
    parts = max(1, math.ceil(docs.count() / stratum_rows))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    source = source.cast("string")
    rows = docs.select(
        row.alias("row"), source.isNull().alias("unnamed"), F.coalesce(source, F.lit("")).alias("source"), size.alias("size")
    )
    rows = rows.withColumn("band", F.floor(8 * F.log2(F.col("size") + 1.0)))
    rows = rows.withColumn("order", F.xxhash64(F.lit(seed), *[F.col(f"row.`{c}`") for c in docs.columns if c in ("doc_id", "text")]))
    rows = rows.withColumn("part", F.pmod("order", F.lit(parts)))
    key, stratum = ["unnamed", "source"], ["unnamed", "source", "band", "part"]
    sizes = stored(rows.groupBy(*stratum, "size").agg(F.count("*").alias("n")), "mix-sizes")
    name = F.when(~F.col("unnamed"), F.col("source"))
    words = F.sum(F.col("size") * F.col("n"))
    wanted = targets(sizes.groupBy(name.alias("source")).agg(words.alias("source_size")), most=most)
    wanted = wanted.select(
        F.col("source").isNull().alias("unnamed"), F.coalesce("source", F.lit("")).alias("source"), "source_size", "target"
    )
    # Whole bands are large, from the first that has only such documents.
    wanted = wanted.withColumn("large_from", F.floor(8 * F.log2(F.col("source_size") / LARGE_PARTS + 1.0)) + 1)
    large = sizes.join(wanted.select(*key, "large_from"), key).where("band >= large_from")
    large = large.groupBy(*key).agg(F.reverse(F.array_sort(F.collect_list(F.struct("band", "part", "size", "n")))).alias("large"))
    each = F.flatten(F.transform("large", lambda same: F.array_repeat(same["size"], same["n"].cast("int"))))
    wanted = wanted.join(large.select(*key, each.alias("large")), key, "left")
    none = F.array().cast("array<long>")
    offset = F.pmod(F.xxhash64(F.lit(seed), name), F.lit(UNIT))
    plan = _large_copies(F.coalesce("large", none), F.col("source_size"), F.col("target"), offset, most)
    wanted = stored(wanted.select(*key, "source_size", "target", "large_from", offset.alias("offset"), plan.alias("plan")), "mix-sources")

    strata = sizes.groupBy(*stratum).agg(F.sum("n").alias("n"))
    later = Window.partitionBy(*key).orderBy(F.desc("band"), F.desc("part")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    strata = strata.withColumn("from_end", F.sum("n").over(later)).join(wanted, key)
    # Only the few large documents carry their source's plan.
    planned = F.when(F.col("band") >= F.col("large_from"), F.col("plan.copies"))
    strata = strata.select(*stratum, "from_end", "source_size", "target", "offset", "plan.step", planned.alias("planned"))
    within = Window.partitionBy(*stratum).orderBy("size", "order")
    rows = rows.withColumn("number", F.row_number().over(within)).join(strata, stratum)
    # Places count from the largest document, as the plan does.
    place = F.col("from_end") - F.col("number") + 1
    sum_to = F.col("offset") + F.col("step") * place
    passed = F.shiftright(sum_to, UNIT_BITS) - F.shiftright(sum_to - F.col("step"), UNIT_BITS)
    copies = F.when(F.col("planned").isNull(), passed).otherwise(F.get("planned", place.cast("int") - 1))
    return rows.select("row", F.struct("size", "source_size", "target", copies.cast("long").alias("copies")).alias("mix"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: doc_id, source, size, source_size, target of its source, copies and words taken."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    docs = docs.select("doc_id", "source", word_count(F.col("text")).alias("words"))
    sized = mix(docs, F.col("source"), F.col("words"))
    return sized.select(
        "row.doc_id", "row.source", "mix.*", (F.col("mix.size") * F.col("mix.copies")).alias("taken")
    )


def mixed(docs: DataFrame) -> DataFrame:
    """The documents with all their columns, each as often as the mix takes it.

    Only ids, sources and sizes are put in order. The stored rows have numbers, by
    which they then get their copies, so their texts are shuffled once and not sorted by source.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("doc")), "mix-rows")
    # The text's hash stands for it in the order of documents.
    narrow = rows.select("number", "doc.doc_id", F.xxhash64("doc.text").alias("text"), "doc.source", word_count(F.col("doc.text")).alias("words"))
    copies = mix(narrow, F.col("source"), F.col("words")).where(F.col("mix.copies") > 0).select("row.number", "mix.copies")
    taken = rows.join(copies, "number")
    return taken.select("doc", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))).select("doc.*")
