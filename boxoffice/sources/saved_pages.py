"""Saved pages and payloads as files, one page each.

A file holds nothing but the page. What else is known of it stands in its path:
``from-<vendor>/as-<kind>/at-<microseconds since 1970>-<capture id>.page``. Letters, digits, dots,
hyphens and underscores stand for themselves; other characters are written as ``~`` and the two
hexadecimal digits of each of their UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import boxoffice

# Ship this package's functions by value, so executors need not have it installed.
cloudpickle.register_pickle_by_value(boxoffice)

PAGE_PATH = "from-([^/]*)/as-([^/]*)/at-(-?[0-9]+)-([^/]*)[.]page$"


def written_name(text: Column) -> Column:
    """URL encoding without the characters that have a meaning in paths."""
    encoded = F.url_encode(text)
    for sign, code in (("+", "%20"), ("*", "%2A"), ("%", "~")):
        encoded = F.replace(encoded, F.lit(sign), F.lit(code))
    return encoded


def page_path() -> Column:
    """The relative path of a capture's file."""
    vendor, kind, capture = (written_name(F.col(name)) for name in ("vendor", "kind", "capture_id"))
    return F.concat(F.lit("from-"), vendor, F.lit("/as-"), kind, F.lit("/at-"), F.unix_micros("captured_at"), F.lit("-"), capture, F.lit(".page"))


def store_of(uri: str):
    """The file system of a full path, through pyarrow, and the path within it."""
    from pyarrow import fs
    return fs.FileSystem.from_uri(uri.replace("file:/", "file:///", 1) if uri.startswith("file:/") and not uri.startswith("file://") else uri)


def shared_path(spark: SparkSession, root: str) -> str:
    """``root`` with its file system named: a path without one belongs to the cluster's default
    store, not to the disk of the worker that writes."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString().rstrip("/")


def read_saved_pages(spark: SparkSession, root: str) -> DataFrame:
    """All saved pages below ``root``: capture_id, vendor, kind, captured_at and body.

    DataFrame sources pass over empty files, so whole files are read by their paths. Tasks list the folders and
    read the files, so the driver never holds the names of all pages.
    """
    target = shared_path(spark, root)

    def listed(batches: Iterator[pa.RecordBatch], start: str, many: int = 10_000) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs
        store = store_of(target)[0]
        for batch in batches:
            for folder in batch["path"].to_pylist():
                found = [file.path for file in store.get_file_info(fs.FileSelector(folder)) if file.base_name.startswith(start)]
                for first in range(0, len(found), many):
                    yield pa.RecordBatch.from_arrays([pa.array(found[first : first + many], pa.string())], ["path"])

    def read(batches: Iterator[pa.RecordBatch], most: int = 1 << 24) -> Iterator[pa.RecordBatch]:
        store = store_of(target)[0]

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array(pages, pa.binary())], ["path", "content"])

        for batch in batches:
            paths, pages, held = [], [], 0
            for path in batch["path"].to_pylist():
                with store.open_input_stream(path) as file:
                    pages.append(file.read())
                paths.append(path)
                held += len(pages[-1])
                if held > most:
                    yield rows()
                    paths, pages, held = [], [], 0
            if paths:
                yield rows()

    tasks = 4 * spark.sparkContext.defaultParallelism
    names = spark.createDataFrame([(store_of(target)[1],)], "path string")
    for start in ("from-", "as-", "at-"):
        names = names.mapInArrow(lambda batches, start=start: listed(batches, start), "path string").repartition(tasks)
    files = names.where(F.col("path").rlike(PAGE_PATH)).mapInArrow(read, "path string, content binary")
    vendor, kind, time, capture = (F.regexp_extract("path", PAGE_PATH, group) for group in (1, 2, 3, 4))

    def name(text: Column) -> Column:
        return F.url_decode(F.replace(text, F.lit("~"), F.lit("%")))

    return files.select(name(capture).alias("capture_id"), name(vendor).alias("vendor"), name(kind).alias("kind"),
                        F.timestamp_micros(time.cast("long")).alias("captured_at"), F.col("content").cast("string").alias("body"))
