"""Shuffle documents into shards in two passes, by DataFrame functions alone.

The first pass scatters rows by seeded hashes: a document's shard is the one
with the highest hash of its id and the shard's number, so one more shard only
takes rows and moves none between the others; a second hash deals each shard
into buckets that fit in memory. The second pass shuffles each bucket (Spark's
``shuffle`` is a Fisher-Yates shuffle) and writes it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railpulse.storage import fresh_folder, table_path

SHARDS = 16
BUCKET_BYTES = 8 << 20


def shard_of(doc_id: Column, shards: int, seed: int = 5) -> Column:
    """The shard of an id among ``shards``; a null id has one like any other."""
    hashes = [F.struct(F.xxhash64(doc_id, F.lit(seed), F.lit(i)).alias("hash"), F.lit(i).alias("shard")) for i in range(shards)]
    return (F.greatest(*hashes) if shards > 1 else hashes[0])["shard"]


def byte_size(text: Column) -> Column:
    """UTF-8 bytes of the text and one for its end; null counts as empty."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def write_shards(docs: DataFrame, folder: str, shards: int = SHARDS, bucket_bytes: int = BUCKET_BYTES, seed: int = 5) -> DataFrame:
    """Write ``docs`` (doc_id, text and any others that can be sorted) below ``folder``, a part per shard, and return them.

    The returned table has the documents as the struct ``row``, beside ``shard``
    and ``slot``, the row's place in its shard from 0 without gaps. Shards depend
    on ids alone. Buckets also depend on the text, so that a repeated or missing
    id doesn't fill one. The order within a bucket is fixed once written.
    """
    size = docs.agg(F.sum(byte_size(F.col("text")))).first()[0] or 0
    buckets = max(1, math.ceil(size / shards / bucket_bytes))
    place = [
        shard_of(F.col("doc_id"), shards, seed).alias("shard"),
        F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")), F.lit(buckets)).alias("bucket"),
    ]
    earlier = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = docs.select(*place).groupBy("shard", "bucket").count()
    starts = starts.select("shard", "bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    # Each bucket's first slot travels with its rows, so that texts are shuffled once and joined with nothing.
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    scattered = docs.select(*place, row).unionByName(starts, allowMissingColumns=True).repartition("shard", "bucket")
    shuffled = scattered.groupBy("shard", "bucket").agg(
        F.max("start").alias("start"), F.shuffle(F.array_sort(F.collect_list("row")), F.lit(seed)).alias("rows")
    )
    written = shuffled.select("shard", "start", F.posexplode("rows").alias("position", "row"))
    written = written.select("shard", "row", (F.col("start") + F.col("position")).alias("slot"))
    written.write.partitionBy("shard").parquet(folder)
    return docs.sparkSession.read.schema(written.schema).parquet(folder).select("row", "shard", "slot")


def document_shards(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write all documents into 16 shards and list them from there.

    Returns doc_id, size, text_crc32, law ("key": id and number of shards
    decide), shard, slot and grown_shard, the shard if there were one more.
    """
    docs = spark.read.parquet(table_path(folder, "documents"))
    rows = write_shards(docs, target or fresh_folder(spark, "shards"))
    return rows.select(
        "row.doc_id",
        byte_size(F.col("row.text")).alias("size"),
        F.crc32(F.coalesce(F.col("row.text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_of(F.col("row.doc_id"), SHARDS + 1).alias("grown_shard"),
    )
