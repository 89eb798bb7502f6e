"""Layered tables (staging, warehouse, mart) stored as versioned Parquet.

Each write of a table puts its data in a new folder
``<root>/<layer>/<table>/v=<n>`` and then commits it by creating a small
manifest ``_manifests/<n>.json`` (written to a temporary name and renamed,
so it appears whole or not at all).  Readers follow the newest manifest:

* a write that died before its manifest (a lost driver, a failed job) is
  invisible, and the next write simply takes a new number;
* computing the next version while reading the current one is safe, because
  no version is ever overwritten;
* a partitioned table can replace only some partitions: the manifest maps
  every partition folder to the version that holds it, so a daily upsert that
  touches three months rewrites three months, not the table;
* a partition that a rewrite leaves empty is dropped from the manifest, so
  nothing has to be deleted.

The manifest also records the source files applied so far, so a restarted
load knows exactly what the committed table holds.  Writes are
single-writer: two jobs must not write the same table at once.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

MANIFESTS = "_manifests"
DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def partition_dir(column: str, value) -> str:
    """Folder name Spark gives the partition ``column = value``."""
    return f"{column}={DEFAULT_PARTITION if value is None else value}"


class TableStore:
    """Versioned Parquet tables under one shared root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._Path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    # -- paths -----------------------------------------------------------
    def table_path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def _version_path(self, layer: str, table: str, version: int) -> str:
        return f"{self.table_path(layer, table)}/v={version:08d}"

    def _manifest_path(self, layer: str, table: str, version: int) -> str:
        return f"{self.table_path(layer, table)}/{MANIFESTS}/{version:08d}.json"

    def _list(self, path: str) -> list:
        p = self._Path(path)
        return list(self._fs.listStatus(p)) if self._fs.exists(p) else []

    # -- manifests -------------------------------------------------------
    def versions(self, layer: str, table: str) -> list[int]:
        """Committed versions, oldest first."""
        names = [s.getPath().getName() for s in self._list(f"{self.table_path(layer, table)}/{MANIFESTS}")]
        return sorted(int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit())

    def manifest(self, layer: str, table: str) -> dict | None:
        versions = self.versions(layer, table)
        if not versions:
            return None
        stream = self._fs.open(self._Path(self._manifest_path(layer, table, versions[-1])))
        try:
            data = bytearray()
            buf = self.spark._jvm.java.io.ByteArrayOutputStream()
            self.spark._jvm.org.apache.commons.io.IOUtils.copy(stream, buf)
            data.extend(bytes(buf.toByteArray()))
        finally:
            stream.close()
        return json.loads(data.decode("utf-8"))

    def _commit(self, layer: str, table: str, version: int, manifest: dict) -> None:
        final = self._Path(self._manifest_path(layer, table, version))
        tmp = self._Path(f"{self.table_path(layer, table)}/{MANIFESTS}/.{version:08d}.json.tmp")
        out = self._fs.create(tmp, True)
        try:
            out.write(bytearray(json.dumps(manifest).encode("utf-8")))
        finally:
            out.close()
        if not self._fs.rename(tmp, final):
            raise RuntimeError(f"could not commit version {version} of {layer}.{table}")

    def _next_version(self, layer: str, table: str) -> int:
        seen = [int(s.getPath().getName()[2:]) for s in self._list(self.table_path(layer, table))
                if s.getPath().getName().startswith("v=")]
        return max(seen + self.versions(layer, table) + [0]) + 1

    # -- reads -----------------------------------------------------------
    def exists(self, layer: str, table: str) -> bool:
        return bool(self.versions(layer, table))

    def read(self, layer: str, table: str) -> DataFrame | None:
        """The latest committed version, or ``None`` for a table never written."""
        m = self.manifest(layer, table)
        if m is None:
            return None
        schema = StructType.fromJson(json.loads(m["schema"]))
        reader = self.spark.read.schema(schema)
        if m.get("partitions") is None:
            return reader.parquet(self._version_path(layer, table, m["version"]))
        by_version: dict[int, list[str]] = {}
        for folder, version in m["partitions"].items():
            by_version.setdefault(version, []).append(folder)
        if not by_version:
            return self.spark.createDataFrame([], schema)
        parts = []
        for version, folders in sorted(by_version.items()):
            base = self._version_path(layer, table, version)
            parts.append(reader.option("basePath", base).parquet(*[f"{base}/{f}" for f in folders]))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def partitions(self, layer: str, table: str) -> dict[str, int]:
        """Partition folder -> version holding it, for a partitioned table."""
        m = self.manifest(layer, table)
        return dict(m.get("partitions") or {}) if m else {}

    def applied_files(self, layer: str, table: str) -> set[str]:
        """Source files recorded with the latest committed version."""
        m = self.manifest(layer, table)
        return set(m.get("files") or []) if m else set()

    # -- writes ----------------------------------------------------------
    def write(self, layer: str, table: str, df: DataFrame,
              partition_by: Sequence[str] = (),
              applied_files: Iterable[str] | None = None) -> int:
        """Write ``df`` as the whole next version and commit it; return its
        number.  ``applied_files`` replaces the recorded file list."""
        version = self._next_version(layer, table)
        path = self._version_path(layer, table, version)
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        partitions = None
        if len(partition_by) == 1:
            partitions = {f: version for f in self._partition_folders(path, partition_by[0])}
        files = sorted(set(applied_files)) if applied_files is not None else None
        self._commit(layer, table, version, {
            "version": version, "schema": df.schema.json(), "partition_by": list(partition_by),
            "partitions": partitions, "files": files})
        return version

    def write_partitions(self, layer: str, table: str, df: DataFrame, column: str,
                         replaced: Iterable[str], applied_files: Iterable[str] | None = None) -> int:
        """Commit a version that rewrites some partitions of a table
        partitioned by ``column``: ``replaced`` are the partition folders
        whose complete new content is ``df`` (a replaced partition with no
        rows in ``df`` disappears); all other partitions are kept from the
        versions that hold them."""
        current = self.manifest(layer, table)
        if current is None:
            return self.write(layer, table, df, (column,), applied_files)
        if current.get("partition_by") != [column]:
            raise ValueError(f"{layer}.{table} is not partitioned by {column}")
        version = self._next_version(layer, table)
        path = self._version_path(layer, table, version)
        df.write.mode("overwrite").partitionBy(column).parquet(path)
        partitions = {f: v for f, v in current["partitions"].items() if f not in set(replaced)}
        partitions.update({f: version for f in self._partition_folders(path, column)})
        files = sorted(set(applied_files)) if applied_files is not None else current.get("files")
        self._commit(layer, table, version, {
            "version": version, "schema": current["schema"], "partition_by": [column],
            "partitions": partitions, "files": files})
        return version

    def _partition_folders(self, path: str, column: str) -> list[str]:
        return [s.getPath().getName() for s in self._list(path)
                if s.isDirectory() and s.getPath().getName().startswith(f"{column}=")]

    def write_once(self, layer: str, table: str, df: DataFrame,
                   partition_by: Sequence[str] = ()) -> DataFrame:
        """Write a version and return it read back (cuts the lineage)."""
        self.write(layer, table, df, partition_by)
        return self.read(layer, table)
