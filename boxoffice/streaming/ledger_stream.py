"""Keep the daily ledger current as snapshot files arrive.

Snapshot files are read as a file stream with a declared schema. A show's ledger rows
depend only on its day closings (the last snapshot of each business day), so the
stream keeps the closings as its state, one row per show and day, in a table
partitioned by a hash bucket of the show. Each micro-batch (``foreachBatch``):

1. reduces the batch to its own day closings (a partial aggregate);
2. merges them with the stored closings of the buckets it touched, keeping the last
   closing per show and day (associative and idempotent: a repeated file or a
   replayed batch changes nothing), and rewrites only those buckets;
3. recomputes the touched shows' ledger rows from their closings (a late snapshot
   changes its own day and the next observed day, so the show is recomputed whole,
   from days rather than from snapshots) and merges them with the stored ledger rows
   of those shows;
4. publishes the ledger version with only the touched buckets rewritten.

The work of a batch grows with the batch and the days of the shows it touches, never
with the number of snapshots seen before. No watermark is used: late rows are
corrections, never dropped. Progress lives in the stream checkpoint; every step is
idempotent, so a batch replayed after a failure or a restart leaves the same tables.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ledger as L
from ..sinks.store import VersionedTable
from ..sources.tables import SCHEMAS

LEDGER_BUCKETS = 16

CLOSINGS_SCHEMA = ("show_id STRING, sale_date DATE, captured_at TIMESTAMP, ingested_at TIMESTAMP, "
                   "capture_id STRING, cum_sold BIGINT, cum_revenue DECIMAL(18,2), capacity BIGINT, "
                   "vendor STRING, currency STRING, bucket INT")


def _bucket(col: str = "show_id"):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(LEDGER_BUCKETS))


class LedgerStream:
    """The stores behind a streaming ledger under one folder."""

    def __init__(self, spark: SparkSession, root: str, shows: DataFrame, daily_sales: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self.shows = shows
        self.daily_sales = daily_sales
        self.closings = VersionedTable(spark, f"{self.root}/closings")
        self.ledger = VersionedTable(spark, f"{self.root}/daily_sales")

    def stored_closings(self, buckets: list[str]) -> DataFrame:
        if not self.closings.exists():
            return self.spark.createDataFrame([], CLOSINGS_SCHEMA)
        return self.closings.read(CLOSINGS_SCHEMA, parts=buckets)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        new = L.day_closings(batch).withColumn("bucket", _bucket().cast("int")) \
            .persist(StorageLevel.MEMORY_AND_DISK)
        # The touched buckets are at most LEDGER_BUCKETS values.
        buckets = sorted(str(r[0]) for r in new.select("bucket").distinct().collect())
        if not buckets:
            new.unpersist()
            return
        touched = new.select("show_id").distinct()
        merged = L.merge_closings(self.stored_closings(buckets).drop("bucket")
                                  .unionByName(new.drop("bucket")))
        self.closings.replace_partitions(merged.withColumn("bucket", _bucket().cast("int")),
                                         partition_by="bucket")
        closings = self.closings.read(CLOSINGS_SCHEMA, parts=buckets).join(touched, "show_id", "left_semi")
        computed = L.closing_ledger_rows(closings.drop("bucket"), self.shows)
        stored = self.daily_sales.join(touched, "show_id", "left_semi")
        fresh = L.merge_ledger(stored, computed)
        if self.ledger.exists():
            keep = (self.ledger.read(parts=buckets)
                    .join(touched, "show_id", "left_anti"))
            out = keep.unionByName(fresh.withColumn("bucket", _bucket().cast("int")))
            self.ledger.replace_partitions(out, partition_by="bucket")
        else:
            untouched = L.latest_stored_rows(self.daily_sales).join(touched, "show_id", "left_anti")
            base = L.merge_ledger(untouched, computed.limit(0))
            out = base.unionByName(fresh).withColumn("bucket", _bucket().cast("int"))
            self.ledger.overwrite(out, partition_by="bucket")
        new.unpersist()

    def read_ledger(self) -> DataFrame:
        if not self.ledger.exists():
            return L.merge_ledger(self.daily_sales, self.spark.createDataFrame([], _computed_schema()))
        return self.ledger.read()


def _computed_schema() -> str:
    return ("show_id STRING, sale_date DATE, vendor STRING, captured_at TIMESTAMP, sold BIGINT, "
            "revenue DECIMAL(18,2), cum_sold BIGINT, cum_revenue DECIMAL(18,2), available BIGINT, "
            "occupancy_pct DECIMAL(9,2), currency STRING")


def run_ledger_stream(spark: SparkSession, landing: str, shows: DataFrame, daily_sales: DataFrame,
                      root: str, max_files_per_trigger: int = 8, max_batches: int | None = None) -> LedgerStream:
    """Consume the snapshot files under ``landing`` that are available now.

    ``root`` holds the stores and the checkpoint; starting again with the same root
    resumes after the last committed batch. ``max_batches`` stops the query after that
    many micro-batches in this run (the rest is picked up by the next run).
    """
    state = LedgerStream(spark, root, shows, daily_sales)
    stream = (spark.readStream.schema(SCHEMAS["snapshots"])
              .option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(landing))
    seen = {"n": 0}

    def handle(batch: DataFrame, batch_id: int) -> None:
        state.process(batch, batch_id)
        seen["n"] += 1

    query = (stream.writeStream.foreachBatch(handle)
             .option("checkpointLocation", f"{state.root}/_checkpoint")
             .trigger(availableNow=True).start())
    if max_batches is None:
        query.awaitTermination()
    else:
        while query.isActive and seen["n"] < max_batches:
            query.awaitTermination(0.5)
        query.stop()
    return state
