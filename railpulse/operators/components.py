"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.storage import stored


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or the smaller) neighbours of each id, and for the latter itself, to its smallest neighbour."""
    if larger:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        links = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    least = links.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    linked = links.join(least, "a")
    if larger:
        linked = linked.where(F.col("b") > F.col("a"))
        return linked.select(F.col("least").alias("a"), "b").where("a < b").distinct()
    own = least.select(F.col("least").alias("a"), F.col("a").alias("b"))
    return linked.select(F.col("least").alias("a"), "b").unionByName(own).where("a < b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b) but the smallest of each component, which names it.

    Large-star and small-star steps in turn pull all ids of a component towards
    its smallest until nothing changes. No step needs a component in one place.
    """
    ordered = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    links = stored(ordered.where("a < b").distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            return links.select(F.col("b").alias("id"), F.col("a").alias("component"))
        state = now
        links = stored(_stars(_stars(links, larger=True), larger=False), "links")
