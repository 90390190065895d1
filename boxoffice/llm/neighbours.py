"""Approximate nearest neighbours by cross-polytope hashing.

A table of the index rotates unit vectors pseudo-randomly (sign flips and fast Hadamard transforms) and puts
each into the cell of its nearest signed axis. A query looks into the cells of its nearest axes in every table,
and all vectors found there are ranked by their exact cosine.

How many cells a query looks into is fitted on a bounded sample of vectors, so that the sample's neighbours are
found with the wanted recall; a denser full index finds at least as many. Queries that find too few vectors there
look into more cells, up to all. Every vector is indexed. Large cells are dealt into blocks of vectors and of
queries, so no task holds a whole cell, and nothing is dropped.

Vectors that are null, zero or hold null or non-finite components take no part. Shorter vectors count as padded
with zeros. Equal vectors are separate candidates, and ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxoffice.llm.working import kept

TABLES = 4
SAMPLE_VECTORS = 20_000
SAMPLE_QUERIES = 300
BLOCK_VECTORS = 4_000
BLOCK_QUERIES = 2_000


def usable(vectors: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector can be compared, with it as an array of doubles."""
    value = F.col(vector).cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(value.isNotNull() & finite & F.exists(value, lambda x: x != 0)).withColumn(vector, value)


def _matrix(values: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(values), width))
    for row, value in zip(out, values, strict=True):
        row[: len(value)] = value
    return out


def _unit(matrix: np.ndarray) -> np.ndarray:
    # Scaling by the largest component first keeps the squares of huge or tiny vectors in range.
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))


def axis_scores(units: np.ndarray, table: int) -> np.ndarray:
    """Components of the rotated vectors along every signed axis, the positive axes first."""
    size = 1 << max(0, units.shape[1] - 1).bit_length()
    signs = np.random.default_rng((table, size)).choice([-1.0, 1.0], (3, size))
    rotated = np.zeros((len(units), size))
    rotated[:, : units.shape[1]] = units
    for flips in signs:
        rotated *= flips
        half = 1
        while half < size:
            pairs = rotated.reshape(len(units), -1, 2, half)
            rotated = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2)
            rotated = rotated.reshape(len(units), size) / np.sqrt(2)
            half *= 2
    return np.concatenate((rotated, -rotated), axis=1)


def fitted_probes(sample: np.ndarray, count: int, recall: float) -> int:
    """The fewest cells per table with which the sample's vectors find ``recall`` of their neighbours."""
    queries = np.arange(0, len(sample), max(1, len(sample) // SAMPLE_QUERIES))
    cosines = sample[queries] @ sample.T
    cosines[np.arange(len(queries)), queries] = -2
    nearest = np.argsort(-cosines, axis=1)[:, : min(count, len(sample) - 1)]
    needed = np.full(nearest.shape, np.iinfo(np.int64).max)
    for table in range(TABLES):
        scores = axis_scores(sample, table)
        places = np.argsort(np.argsort(-scores[queries], axis=1), axis=1)
        needed = np.minimum(needed, np.take_along_axis(places, scores.argmax(axis=1)[nearest], axis=1))
    return int(np.quantile(needed, recall, method="higher")) + 1 if needed.size else 1


def nearest(index: DataFrame, queries: DataFrame, key: str, vector: str, count: int = 5, recall: float = 0.96) -> DataFrame:
    """The ``count`` nearest rows of ``index`` found for each row of ``queries``, other than one of the same key.

    Returns query_id, rank (from 1), the neighbour's ``key`` and score, its cosine.
    """
    index, queries = (usable(rows.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")), "vector")
                      for rows in (index, queries))
    total, width = index.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    width = max(width, queries.agg(F.coalesce(F.max(F.size("vector")), F.lit(1))).first()[0])
    share = min(1.0, SAMPLE_VECTORS / max(1, total))
    chosen = index.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(share * (1 << 20))).select("vector").limit(2 * SAMPLE_VECTORS)
    sample = chosen.toPandas()["vector"]
    probes = fitted_probes(_unit(_matrix(sample, width)), count, recall) if len(sample) else 1

    def cells(cells_per_table: int):
        rows = max(1, 100_000 // cells_per_table)

        def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in (whole.iloc[k : k + rows] for whole in batches for k in range(0, len(whole), rows)):
                units = _unit(_matrix(batch["vector"], width)) if len(batch) else np.zeros((0, width))
                data = [row.tobytes() for row in units]
                for table in range(TABLES):
                    scores = axis_scores(units, table)
                    near = np.argsort(-scores, axis=1, kind="stable")[:, :cells_per_table]
                    yield pd.DataFrame({"id": np.repeat(batch["id"].to_numpy(), near.shape[1]),
                                        "cell": table * scores.shape[1] + near.ravel(),
                                        "unit": np.repeat(np.array(data, dtype=object), near.shape[1])})
        return hashed

    schema = "id bigint, cell bigint, unit binary"

    def dealt(own: str, other: str):
        return F.pmod(F.xxhash64("id"), F.col(own)).alias(own), F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other)

    def rank(asking: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        left, right = (np.frombuffer(b"".join(rows["unit"]), dtype=np.float64).reshape(-1, width) for rows in (asking, found))
        ids, out = found["id"].to_numpy(), []
        for first in range(0, len(left), 256) if len(right) else ():
            cosines = left[first : first + 256] @ right.T
            for query, vector, row in zip(asking["id"].iloc[first : first + 256], left[first:], cosines, strict=False):
                row[ids == query] = -2
                least = np.partition(row, -count)[-count] if len(row) > count else -2
                close = np.flatnonzero((row >= least - 1e-9) & (row > -2))
                # Products row by row, so that equal vectors get equal scores wherever they stand.
                exact = (right[close] * vector).sum(axis=1)
                best = np.lexsort((ids[close], -exact))[:count]
                out.append(pd.DataFrame({"query_id": query, "id": ids[close][best], "score": exact[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "id": [], "score": []})

    def search(queries: DataFrame, cells_per_table: int) -> DataFrame:
        filed, asked = index.mapInPandas(cells(1), schema), queries.mapInPandas(cells(cells_per_table), schema)
        # One row per cell; a table has two cells for each dimension.
        blocks = filed.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("vector_blocks")).join(
            asked.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_QUERIES).alias("query_blocks")), "cell")
        blocks = F.broadcast(blocks)
        filed = filed.join(blocks, "cell").select("id", "cell", "unit", *dealt("vector_blocks", "query_blocks"))
        asked = asked.join(blocks, "cell").select("id", "cell", "unit", *dealt("query_blocks", "vector_blocks"))
        keys = ["cell", "vector_blocks", "query_blocks"]
        found = asked.groupBy(keys).cogroup(filed.groupBy(keys)).applyInPandas(rank, "query_id bigint, id bigint, score double")
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
        ranked = found.dropDuplicates(["query_id", "id"]).withColumn("rank", F.row_number().over(order))
        return kept(ranked.where(F.col("rank") <= count).select("query_id", "rank", F.col("id").alias(key), "score"))

    def short(queries: DataFrame, found: DataFrame) -> DataFrame:
        full = found.where(F.col("rank") == count).select(F.col("query_id").alias("id"))
        return kept(queries.where("id is not null").join(full, "id", "left_anti"))

    every_cell = 2 << max(0, width - 1).bit_length()
    found = search(queries, probes)
    while probes < every_cell and not (missing := short(queries, found)).isEmpty():
        probes = min(4 * probes, every_cell)
        others = found.join(missing.select(F.col("id").alias("query_id")).distinct(), "query_id", "left_anti")
        found = others.unionByName(search(missing, probes))
    return found.select("query_id", "rank", key, "score")


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, searched among all vectors."""
    vectors = spark.read.parquet(f"{base}/embeddings.parquet").select("vec_id", "embedding")
    return nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0), "vec_id", "embedding")
