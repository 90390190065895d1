"""Packing documents into token sequences of a fixed length by bulk-synchronous best fit.

Documents are dealt to tasks, and all tasks sweep over theirs at once, from the longest down. Each document looks for
its successor among the gaps, the smallest gap that holds it, and opens a new sequence if there is none. Each task
then gives up its emptiest new sequence. Its documents are dealt anew with the gaps left by all tasks, and the next
sweep begins, over far fewer rows, until one task can hold them or their number no longer falls.

A task has a bounded number of documents and gaps, whatever the size of the corpus. Only counts reach the driver.

A null or empty text is one end id. Repeated rows are separate documents. An empty table gives no rows.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxoffice.llm.tokens import WordEncoder, encoded, tokenizer_text
from boxoffice.llm.working import kept

SEQUENCE_TOKENS = 4096
TASK_ROWS = 1 << 14


def token_pieces(docs: DataFrame, tokenizer_json: str, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """Encode the texts of ``docs`` (doc_id, text) and cut those longer than ``most`` ids.

    Returns doc_id, piece (from 0), start (the document's ids before it), length, and ids as little-endian
    unsigned 32-bit integers. Only a document's last piece may be shorter than ``most``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_json)
        for batch in batches:
            row = 0
            for ids, bounds in encoded(batch["text"], encoder):
                lengths = np.diff(bounds)
                pieces = -(-lengths // most)
                owner = np.repeat(np.arange(len(lengths)), pieces)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * most
                length = np.minimum(lengths[owner] - start, most)
                data, first = ids.astype("<u4"), bounds[owner] + start
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(row + owner)), pa.array(piece, pa.int32()), pa.array(start),
                     pa.array(length), pa.array([data[a:b].tobytes() for a, b in zip(first, first + length, strict=True)], pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids"])
                row += len(lengths)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id bigint, piece int, start bigint, length bigint, ids binary")


def best_fit(lengths: np.ndarray, gaps: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Put every document into the smallest gap that holds it, the longest first, or into a new sequence.

    ``gaps`` are those of the sequences already there. Returns each document's sequence (a position among these,
    followed by the new ones), the gap it found there, and the gaps left in all sequences.
    """
    left = gaps.tolist()
    by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    for sequence, gap in enumerate(left):
        by_gap[gap].append(sequence)
    is_open = np.array([bool(found) for found in by_gap])
    sequences, found = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for document in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[document])
        gap = length + int(np.argmax(is_open[length:]))
        if not is_open[gap]:
            gap = capacity
            by_gap[gap].append(len(left))
            left.append(gap)
        sequence = by_gap[gap].pop()
        is_open[gap] = bool(by_gap[gap])
        left[sequence] = gap - length
        by_gap[gap - length].append(sequence)
        is_open[gap - length] = True
        sequences[document], found[document] = sequence, gap
    return sequences, found, np.array(left, np.int64)


def swept(rows: DataFrame, tasks: int, capacity: int, last: bool) -> DataFrame:
    """One sweep of documents over gaps, dealt to ``tasks`` groups.

    A document has its ``row`` and ``length``, and afterwards its ``sequence`` and the ``gap`` at whose start it was
    put; a sequence has row -1 and the gap that is left. Documents given up have sequence -1; the last sweep has none.
    A sequence is named after its first document.
    """

    def sweep(group: pd.DataFrame) -> pd.DataFrame:
        docs, there = group[group["row"] >= 0], group[group["row"] < 0]
        row, length = docs["row"].to_numpy(), docs["length"].to_numpy()
        own, found, left = best_fit(length, there["gap"].to_numpy(), capacity)
        names = np.concatenate([there["sequence"].to_numpy(), np.zeros(len(left) - len(there), np.int64)])
        first = found == capacity
        names[own[first]] = row[first]
        if not last and len(left) > len(there):
            emptiest = len(there) + int(np.argmax(left[len(there):]))
            names[emptiest], left[emptiest] = -1, 0
        gaps = left > 0
        ends = pd.DataFrame({"row": -1, "length": 0, "sequence": names[gaps], "gap": left[gaps]})
        return pd.concat([pd.DataFrame({"row": row, "length": length, "sequence": names[own], "gap": found}), ends])

    group = F.pmod(F.xxhash64("row", "sequence"), F.lit(tasks))
    return rows.groupBy(group).applyInPandas(sweep, "row bigint, length bigint, sequence bigint, gap bigint")


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, most: int = TASK_ROWS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    Columns of these names are replaced. The pieces are computed once; carry only what is small. A task sweeps over
    about ``most`` documents and gaps.
    """
    pieces = kept(pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("piece"), F.monotonically_increasing_id().alias("row"), F.col("length").cast("long").alias("length")))
    none = F.lit(-1).cast("long")
    rows = pieces.select("row", "length", none.alias("sequence"), none.alias("gap"))
    tasks, before, places = -(-pieces.count() // most), None, []
    while tasks:
        last = tasks == 1 or tasks == before
        state = kept(swept(rows, tasks, capacity, last))
        places.append(state.where("row >= 0 and sequence >= 0"))
        waiting = state.where("sequence < 0")
        shortest = waiting.agg(F.min("length")).first()[0]
        rows = waiting.unionByName(state.where((F.col("row") < 0) & (F.col("gap") >= shortest)))
        before, tasks = tasks, 0 if last else min(tasks, -(-rows.count() // most))
    placed = reduce(DataFrame.unionByName, places, rows.limit(0)).select(
        "row", F.col("sequence").alias("sequence_id"), (capacity - F.col("gap")).alias("offset"))
    return pieces.join(placed, "row").select("piece.*", "sequence_id", "offset")


def packed_documents(docs: DataFrame, tokenizer_folder: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack the token ids of ``docs`` and return every piece's checksum and place, without the ids."""
    pieces = token_pieces(docs, tokenizer_text(tokenizer_folder or os.environ["TOKENIZER_DIR"]), capacity)
    checked = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(checked, capacity)


def sequences(pieces: DataFrame) -> DataFrame:
    """Put packed pieces that carry ``ids`` together: one row per sequence with its ids and documents."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "piece", "ids")))
    joined = pieces.groupBy("sequence_id").agg(parts.alias("parts"))
    ids = F.aggregate("parts", F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    return joined.select("sequence_id", F.col("parts.doc_id").alias("doc_ids"), ids.alias("ids"))


def document_packing(spark: SparkSession, base: str) -> DataFrame:
    """Every document's pieces and their places in sequences of at most 4096 tokens."""
    return packed_documents(spark.read.parquet(f"{base}/documents.parquet"))
