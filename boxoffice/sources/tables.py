"""Declared schemas of the stored tables and readers that apply them.

Every read names its schema, so Spark never samples files to infer one and a
changed file fails loudly instead of silently changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS: dict[str, str] = {
    "shows": (
        "show_id STRING, vendor STRING, event_code STRING, artist STRING, venue STRING, "
        "show_ts TIMESTAMP_NTZ, city STRING, country STRING, status STRING, capacity BIGINT, "
        "created_at TIMESTAMP, updated_at TIMESTAMP"
    ),
    "snapshots": (
        "capture_id STRING, show_id STRING, vendor STRING, title STRING, captured_at TIMESTAMP, "
        "refresh_date DATE, cum_sold BIGINT, cum_revenue DECIMAL(18,2), capacity BIGINT, "
        "currency STRING, ingested_at TIMESTAMP"
    ),
    "sectors": (
        "capture_id STRING, show_id STRING, vendor STRING, sector STRING, capacity BIGINT, "
        "sold BIGINT, available BIGINT, held BIGINT, comps BIGINT, pending BIGINT, "
        "in_progress BIGINT, price DECIMAL(18,2), revenue DECIMAL(18,2), captured_at TIMESTAMP"
    ),
    "captures": (
        "capture_id STRING, vendor STRING, kind STRING, source_url STRING, "
        "captured_at TIMESTAMP, body STRING"
    ),
    "report_rows": (
        "capture_id STRING, vendor STRING, page_title STRING, captured_at TIMESTAMP, "
        "table_no INT, row_no INT, section STRING, headers ARRAY<STRING>, cells ARRAY<STRING>"
    ),
    "channel_series": (
        "capture_id STRING, show_id STRING, captured_at TIMESTAMP, labels ARRAY<STRING>, "
        "online ARRAY<BIGINT>, box_office ARRAY<BIGINT>"
    ),
    "daily_sales": (
        "row_id BIGINT, show_id STRING, sale_date DATE, vendor STRING, captured_at TIMESTAMP, "
        "sold BIGINT, revenue DECIMAL(18,2), cum_sold BIGINT, cum_revenue DECIMAL(18,2), "
        "available BIGINT, occupancy_pct DECIMAL(9,2), avg_price DECIMAL(18,2), "
        "final_sold BIGINT, final_revenue DECIMAL(18,2), currency STRING, source_file STRING, "
        "source_url STRING, created_at TIMESTAMP, updated_at TIMESTAMP"
    ),
    "performance_rows": (
        "capture_id STRING, vendor STRING, page_title STRING, captured_at TIMESTAMP, "
        "table_no INT, row_no INT, cells ARRAY<STRING>"
    ),
    "wide_rows": (
        "capture_id STRING, vendor STRING, captured_at TIMESTAMP, table_no INT, row_no INT, section STRING, "
        "top_headers ARRAY<STRING>, headers ARRAY<STRING>, cells ARRAY<STRING>"
    ),
    "dashboard_pages": (
        "capture_id STRING, vendor STRING, kind STRING, source_url STRING, "
        "captured_at TIMESTAMP, body STRING"
    ),
    "artist_codes": "code STRING, name STRING",
    "artists": "position INT, name STRING",
    "exclusions": "phrase STRING",
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one stored table under ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, base).snapshots``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)


# Columns ordering the rows that share a capture_id; the greatest row represents it.
CAPTURE_RANK = ["captured_at", "kind", "vendor", "source_url", "body_hash"]


def with_body_hash(captures: DataFrame) -> DataFrame:
    """Add ``body_hash`` (xxhash64 of the body), computed where the row is read."""
    return captures.withColumn("body_hash", F.xxhash64("body"))


def one_per_capture(rows: DataFrame) -> DataFrame:
    """One row per capture_id among rows carrying the CAPTURE_RANK columns: the latest
    captured_at, then the greatest kind, vendor, source_url and body hash, so a
    capture_id stored more than once (even with differing copies) resolves the same way
    in every job. A partial aggregation: each task sends one candidate per capture_id."""
    cols = [c for c in rows.columns if c != "capture_id"]
    pick = F.max_by(F.struct(*cols), F.struct(*CAPTURE_RANK)).alias("r")
    return rows.groupBy("capture_id").agg(pick).select("capture_id", *[F.col(f"r.{c}").alias(c) for c in cols])
