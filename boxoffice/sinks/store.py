"""Parquet tables that readers only ever see as whole versions.

No table format (Delta, Iceberg) is assumed to be installed, so a table is a folder of
immutable version folders plus numbered manifests:

    <table>/v00000003-<id>/_part=<value>/part-*.parquet    data written by version 3
    <table>/_manifests/00000003.json                 which folders make up version 3

A writer writes its data first and publishes the manifest last (written under a
temporary name, then renamed), so a reader never sees half a write and a path that is
being read is never overwritten. Partition-level writes copy the untouched entries of
the previous manifest, so only affected partitions are rewritten. One writer per table
is assumed.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PART = "_part"
NULL_PART = "__HIVE_DEFAULT_PARTITION__"
ALL = "*"


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # -- manifests ---------------------------------------------------------------
    def _manifest_dir(self) -> str:
        return f"{self.path}/_manifests"

    def manifest(self) -> dict | None:
        mdir = self._Path(self._manifest_dir())
        if not self._fs.exists(mdir):
            return None
        names = sorted(s.getPath().getName() for s in self._fs.listStatus(mdir)
                       if s.getPath().getName().endswith(".json"))
        if not names:
            return None
        stream = self._fs.open(self._Path(f"{self._manifest_dir()}/{names[-1]}"))
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
        finally:
            stream.close()
        return json.loads("\n".join(lines))

    def _publish(self, version: int, parts: dict[str, list[str]]) -> None:
        body = json.dumps({"version": version, "parts": parts}, sort_keys=True)
        tmp = self._Path(f"{self._manifest_dir()}/.{version:08d}.json.tmp")
        final = self._Path(f"{self._manifest_dir()}/{version:08d}.json")
        out = self._fs.create(tmp, True)
        try:
            out.write(bytearray(body.encode("utf-8")))
        finally:
            out.close()
        if not self._fs.rename(tmp, final):
            raise RuntimeError(f"could not publish {final}")

    def version(self) -> int:
        m = self.manifest()
        return m["version"] if m else 0

    # -- reading -----------------------------------------------------------------
    def exists(self) -> bool:
        return self.manifest() is not None

    def read(self, schema=None, parts: list[str] | None = None) -> DataFrame:
        """The published version; ``parts`` limits the read to those partition values'
        folders (the manifest lists them, so nothing else is listed or opened)."""
        m = self.manifest()
        if m is None:
            raise FileNotFoundError(f"no published version of {self.path}")
        wanted = m["parts"] if parts is None else {k: v for k, v in m["parts"].items() if k in set(parts)}
        dirs = [f"{self.path}/{d}" for ds in wanted.values() for d in ds]
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        if not dirs and parts is not None and schema is None and m["parts"]:
            return self.read().where(F.lit(False))
        if not dirs:
            if schema is None:
                raise FileNotFoundError(f"{self.path} is empty and no schema was given")
            return self.spark.createDataFrame([], schema)
        return reader.parquet(*dirs)

    # -- writing -----------------------------------------------------------------
    def _write_version(self, df: DataFrame, partition_by: str | None) -> tuple[int, dict[str, list[str]]]:
        version = self.version() + 1
        # A unique folder per attempt: a write that failed before publishing leaves an
        # unreferenced folder, and the retry never collides with it.
        folder = f"v{version:08d}-{uuid.uuid4().hex[:12]}"
        target = f"{self.path}/{folder}"
        if partition_by:
            # Rebalance on the partition value: AQE gathers each value's rows into few
            # files and splits a value too large for one task, instead of every task
            # writing a small file for every value it happens to hold.
            (df.withColumn(PART, F.col(partition_by).cast("string"))
               .hint("rebalance", PART)
               .write.mode("errorifexists").partitionBy(PART).parquet(target))
            parts = {}
            for status in self._fs.listStatus(self._Path(target)):
                name = status.getPath().getName()
                if status.isDirectory() and name.startswith(PART + "="):
                    parts[name[len(PART) + 1:]] = [f"{folder}/{name}"]
        else:
            df.write.mode("errorifexists").parquet(target)
            parts = {ALL: [folder]}
        return version, parts

    def overwrite(self, df: DataFrame, partition_by: str | None = None) -> int:
        """Publish ``df`` as the whole new version."""
        version, parts = self._write_version(df, partition_by)
        self._publish(version, parts)
        return version

    def replace_partitions(self, df: DataFrame, partition_by: str) -> int:
        """Rewrite only the partitions present in ``df``; keep the others as they are."""
        old = (self.manifest() or {"parts": {}})["parts"]
        version, parts = self._write_version(df, partition_by)
        merged = dict(old)
        merged.update(parts)
        self._publish(version, merged)
        return version

    def append(self, df: DataFrame, partition_by: str | None = None) -> int:
        """Add the rows of ``df`` as new files of each partition."""
        old = (self.manifest() or {"parts": {}})["parts"]
        version, parts = self._write_version(df, partition_by)
        merged = {k: list(v) for k, v in old.items()}
        for key, dirs in parts.items():
            merged.setdefault(key, []).extend(dirs)
        self._publish(version, merged)
        return version

    def append_new(self, df: DataFrame, keys: list[str] | None, partition_by: str | None = None) -> int:
        """Append only rows whose key is not stored yet, so a replayed batch adds nothing.

        Without ``keys``, distinct whole rows are compared, nulls as equal. In a partitioned
        table only the batch's own partitions are read, so a key must stay in one partition.
        """
        if self.exists():
            parts = None
            if partition_by:
                values = df.select(F.col(partition_by).cast("string")).distinct().collect()
                parts = [NULL_PART if value is None else value for (value,) in values]
            stored = self.read(parts=parts)
            if keys is None:
                df = df.subtract(stored.select(*df.columns))
            else:
                df = df.join(stored.select(*keys).distinct(), on=keys, how="left_anti")
        return self.append(df, partition_by)
