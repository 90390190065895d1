"""Writing one file per document from the executors.

Spark's writers put many rows in each part file. Where one file per document is the
product (a JSON export per report page), each task writes its own documents through
pyarrow's file-system layer, which resolves local paths as well as cluster stores
(hdfs://, s3://, gs://). A retried task rewrites the same files with the same bytes,
so a lost executor cannot leave a partial or duplicated export behind.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import boxoffice

from ..sources.saved_pages import page_path, shared_path, store_of
from .store import VersionedTable

# Ship this package's functions by value, so executors need not have it installed.
cloudpickle.register_pickle_by_value(boxoffice)


def written_files(files: DataFrame, root: str) -> DataFrame:
    """Write each row's ``body`` to ``<root>/<path>`` as UTF-8 when the result is computed.

    The result has the other columns and the whole path.
    """
    target = shared_path(files.sparkSession, root)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = store_of(target)
        made: set[str] = set()
        for rows in batches:
            rows["path"] = f"{base}/" + rows["path"]
            for path, body in zip(rows["path"], rows.pop("body"), strict=True):
                folder = path.rpartition("/")[0]
                if folder not in made:
                    store.create_dir(folder, recursive=True)
                    made.add(folder)
                with store.open_output_stream(path) as out:
                    out.write(body.encode("utf-8"))
            yield rows

    return files.mapInPandas(write, files.drop("body").schema)


def write_documents(docs: DataFrame, root: str) -> DataFrame:
    """Write each row's ``body`` to ``<root>/<vendor>/<file_name>``.

    The files are written by one Spark job whose output, the index of written
    documents, is stored as a table under ``<root>/_index`` and returned read back.
    """
    folder = F.regexp_replace(F.coalesce(F.nullif("vendor", F.lit("")), F.lit("unknown")), r"[^\p{L}\p{N}_-]", "_")
    files = docs.select("capture_id", "vendor", "records", "file_name", F.concat_ws("/", folder, "file_name").alias("path"), "body")
    index = VersionedTable(docs.sparkSession, f"{root.rstrip('/')}/_index")
    index.overwrite(written_files(files, root))
    return index.read()


def write_pages(captures: DataFrame, root: str) -> DataFrame:
    """Save each capture's body as a file of its own, under the name that ``read_saved_pages`` reads.

    Returns an index of the written files.
    """
    index = VersionedTable(captures.sparkSession, f"{root.rstrip('/')}/_index")
    # Making a file costs far more than its bytes, so pages are dealt out by number, not by size.
    pages = captures.select("capture_id", page_path().alias("path"), "body").repartition(4 * captures.sparkSession.sparkContext.defaultParallelism)
    index.overwrite(written_files(pages, root))
    return index.read()
