"""A Parquet table updated by writing whole new versions.

Each update writes ``<path>/version=<n>``; Spark's committer writes the
``_SUCCESS`` marker only once every task of the write has committed, so a
reader that takes the highest version with a marker never sees a half-written
table, and a job that fails mid-write leaves the previous version current.
Readers and writers find versions through the Hadoop file system of the path,
so the table works the same on local disk and on cluster storage.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^version=(\d+)$")


class SnapshotTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def versions(self) -> list[int]:
        """Committed versions, oldest first."""
        root, fs = self._fs()
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            m = _VERSION.match(status.getPath().getName())
            if m and status.isDirectory() and fs.exists(
                self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            ):
                found.append(int(m.group(1)))
        return sorted(found)

    def current_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def version_path(self, version: int) -> str:
        return f"{self.path}/version={version:08d}"

    def read(self, version: int | None = None) -> DataFrame | None:
        v = self.current_version() if version is None else version
        return None if v is None else self.spark.read.parquet(self.version_path(v))

    def write(self, df: DataFrame, version: int | None = None) -> int:
        """Write ``df`` as the next version (or as ``version``, replacing an
        uncommitted attempt at it) and return its number."""
        v = (self.current_version() or 0) + 1 if version is None else version
        df.write.mode("overwrite").parquet(self.version_path(v))
        return v
