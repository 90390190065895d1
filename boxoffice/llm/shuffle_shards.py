"""Shuffling a corpus of any size and writing it as equal shards.

Two passes: rows are scattered uniformly into buckets small enough for memory by a seeded hash of their
content, then every bucket is permuted on its own (Spark's ``shuffle`` is a Fisher-Yates shuffle of an array)
and written. Buckets follow one another, which gives every row a place in one global random order; shards are
equal runs of that order, so their row counts differ by at most one.

Null ids and texts scatter like any other value. Repeated rows each keep a place of their own. An empty table
gives no rows. Columns of the input named ``shard`` or ``slot`` are replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxoffice.llm.working import working_folder

ROW_BYTES = 8


def text_bytes(text: str = "text"):
    """Size of a row: the UTF-8 bytes of its text, plus eight for its id."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def shuffled(docs: DataFrame, shards: int, seed: int = 17, key: str = "doc_id", text: str = "text",
             bucket_bytes: int = 16 << 20) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (the place in the shard, gapless from 0) in a random order."""
    docs = docs.drop("shard", "slot")
    total = docs.agg(F.count("*").alias("n"), F.sum(text_bytes(text)).alias("bytes")).first()
    if not total["n"]:
        return docs.withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")})
    buckets = -(-total["bytes"] // bucket_bytes)
    order = F.xxhash64(F.lit(seed), F.col(key), F.col(text))
    scattered = docs.select(F.struct(order.alias("order"), F.struct(*docs.columns).alias("columns")).alias("row"),
                            F.pmod(F.xxhash64(F.lit(seed + 1), order), F.lit(buckets)).alias("bucket"))

    # One small row per bucket, so the running total of their sizes fits one task at any corpus size.
    counts = scattered.groupBy("bucket").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("bucket", F.coalesce(before, F.lit(0)).alias("offset"))

    # Sorting first makes the permutation depend on the rows alone, not on the order in which they arrive.
    bucketed = scattered.groupBy("bucket").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    permuted = bucketed.sortWithinPartitions("bucket").select(
        "bucket", F.posexplode(F.shuffle("rows", seed)).alias("place", "row"))
    placed = permuted.join(F.broadcast(offsets), "bucket").withColumn("position", F.col("offset") + F.col("place"))
    placed = placed.withColumn("shard", F.expr(f"position * {shards} div {total['n']}"))
    # A shard begins at the smallest position that maps to it.
    slot = F.expr(f"position - (shard * {total['n']} + {shards - 1}) div {shards}")
    return placed.select("row.columns.*", F.col("shard").cast("int").alias("shard"), slot.alias("slot"))


def write_shards(docs: DataFrame, folder: str, shards: int, seed: int = 17, **options) -> None:
    """Shuffle ``docs`` and write them as Parquet, one subfolder ``shard=N`` for each shard.

    ``slot`` gives the order inside a shard, over all of its files.
    """
    shuffled(docs, shards, seed, **options).write.partitionBy("shard").parquet(folder)


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The written shards as one table."""
    return spark.read.parquet(folder)


def document_shards(spark: SparkSession, base: str, shards: int = 24) -> DataFrame:
    """Write all documents as shuffled shards and report from the files where each document lies."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    folder = working_folder(spark, "shards")
    write_shards(docs, folder, shards)
    return read_shards(spark, folder).select(
        "doc_id", text_bytes().alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"), "slot",
        F.lit(None).cast("int").alias("grown_shard"))
