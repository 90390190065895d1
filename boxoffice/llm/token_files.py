"""Token ids of a corpus as Parquet files that allow selective reads.

Documents lie in ascending id order. Their ids are a list column under dictionary encoding (two bytes an id);
the columns beside it are delta-encoded. Row groups and pages are small, and Parquet's page indexes let a
reader fetch a range of documents, or the columns without the ids, alone.

A null or empty text has only the end id. Null document ids come first. Rows that repeat a document id are
written each, next to one another. An empty table gives files without rows.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxoffice.llm.tokens import WordEncoder, encoded, tokenizer_text
from boxoffice.llm.working import working_folder

FILE_SCHEMA = "doc_id bigint, start_in_part bigint, n_tokens bigint, ids array<int>"
FILE_OPTIONS = {
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#start_in_part": "false",
    "parquet.enable.dictionary#n_tokens": "false",
}


def write_tokens(docs: DataFrame, folder: str, tokenizer_json: str) -> None:
    """Encode the whole texts of ``docs`` (doc_id, text) and write them in ascending doc_id order.

    ``start_in_part`` counts the ids before a document in its part, so that a document's place in the whole
    corpus needs only one total per part.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before = WordEncoder(tokenizer_json), 0
        for batch in batches:
            row = 0
            for ids, bounds in encoded(batch["text"], encoder):
                rows = len(bounds) - 1
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.view(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(row, rows), pa.array(before + bounds[:-1]), pa.array(np.diff(bounds)), lists],
                    ["doc_id", "start_in_part", "n_tokens", "ids"])
                row, before = row + rows, before + int(bounds[-1])

    # Texts are sorted before they are encoded, as they are smaller than their ids.
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    ordered = ordered.sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(encode, FILE_SCHEMA).write.options(**FILE_OPTIONS).parquet(folder)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Written documents: doc_id, start (ids of all documents before it), n_tokens and ids."""
    files = spark.read.schema(FILE_SCHEMA).parquet(folder)
    part = F.regexp_extract("_metadata.file_name", "part-([0-9]+)", 1).cast("long")
    files = files.withColumn("part", part)
    totals = files.groupBy("part").agg(F.max(F.col("start_in_part") + F.col("n_tokens")).alias("tokens"))
    before = F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select("part", F.coalesce(before, F.lit(0)).alias("offset"))  # one row for each part
    return files.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("offset") + F.col("start_in_part")).alias("start"), "n_tokens", "ids")


def id_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, the checksum of the ids as little-endian 32-bit integers."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["ids"]
            ids, bounds = lists.values.to_numpy(zero_copy_only=False).astype("<u4"), lists.offsets.to_pylist()
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["start"], batch["n_tokens"], pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.select("doc_id", "start", "n_tokens", "ids").mapInArrow(
        check, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def document_tokens(spark: SparkSession, base: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Write all documents as token files and report each document's place, length and checksum from them."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    folder = working_folder(spark, "tokens")
    write_tokens(docs, folder, tokenizer_text(tokenizer_folder or os.environ["TOKENIZER_DIR"]))
    return id_checksums(read_tokens(spark, folder))
