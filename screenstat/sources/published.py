"""Tables that are published together.

Every write goes to a new folder.  A commit then names the folders of all
tables in one small manifest, itself a ``SnapshotTable``: readers see either
all tables of a commit or none of them, a failed run changes nothing, and
earlier commits stay readable.  Appending adds a folder to a table's list, so
what is published already is neither read nor written again.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from screenstat.sources.snapshots import SnapshotTable

MODES = ("replace", "append", "fail")


class PublishedTables:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.commits = SnapshotTable(spark, os.path.join(root, "_commits"))

    def folders(self, version: int | None = None) -> dict[str, list[str]]:
        """Each table's folders as of a commit, the last one by default."""
        manifest = self.commits.read(version)
        if manifest is None:
            return {}
        return {r.table_name: [os.path.join(self.root, f) for f in r.folders] for r in manifest.collect()}

    def read(self, name: str, version: int | None = None) -> DataFrame:
        folders = self.folders(version)
        if name not in folders:
            raise FileNotFoundError(f"{name} is not published under {self.root}")
        return self.spark.read.parquet(*folders[name])

    def publish(self, tables: dict[str, DataFrame], mode: str | dict[str, str] = "replace") -> dict[str, int]:
        """Write ``tables`` and commit them together; returns the rows written
        for each, counted while writing.

        ``replace`` puts them in place of tables of the same names, ``append``
        adds rows to those, ``fail`` refuses names that are taken.  Each table
        can have a mode of its own.  Other tables stay as they are.
        """
        modes = {name: mode if isinstance(mode, str) else mode[name] for name in tables}
        if not set(modes.values()) <= set(MODES):
            raise ValueError(f"mode must be one of {sorted(MODES)}")
        current = {name: [os.path.relpath(f, self.root) for f in folders] for name, folders in self.folders().items()}
        if taken := sorted(name for name in current if modes.get(name) == "fail"):
            raise FileExistsError(f"already published: {taken}")
        rows = {}
        for name, df in tables.items():
            folder, counted = os.path.join(name, uuid.uuid4().hex), Observation()
            df.observe(counted, F.count(F.lit(1)).alias("rows")).write.parquet(os.path.join(self.root, folder))
            rows[name] = counted.get["rows"]
            current[name] = [*(current.get(name, []) if modes[name] == "append" else []), folder]
        self.commits.write(self.spark.createDataFrame(sorted(current.items()), "table_name string, folders array<string>").coalesce(1))
        return rows

    def register(self, database: str, version: int | None = None) -> str:
        """Make a commit's tables available to SQL by name, as views in a
        catalog database of their own, and return its name.

        The database carries the commit's number, so a session that uses it
        reads the same commit until it moves on.
        """
        version = version or self.commits.current_version()
        name = f"{database}_{version}"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`")
        for table, folders in self.folders(version).items():
            parts = " UNION ALL ".join(f"SELECT * FROM parquet.`{f}`" for f in folders)
            self.spark.sql(f"CREATE OR REPLACE VIEW `{name}`.`{table}` AS {parts}")
        return name
