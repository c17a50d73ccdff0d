"""Where jobs put their outputs and checkpoints.

Nothing here changes the session's own settings.  Outputs go under
``spark.screenstat.outputDir`` when the cluster names one, else under the
session's warehouse directory; checkpoints go to ``spark.checkpoint.dir``,
the shared folder a cluster names for that purpose.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.screenstat.outputDir"
CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        v = spark.conf.get(key, None)
    except Exception:
        v = None
    return v or None


def data_slug(data_dir: str) -> str:
    """A folder name for a data folder; the hash of the full path keeps folders
    apart whose last parts are the same."""
    path = os.path.normpath(data_dir)
    base = re.sub(r"[^A-Za-z0-9._-]+", "_", os.path.basename(path) or "data")
    return f"{base}-{hashlib.sha256(path.encode()).hexdigest()[:12]}"


def output_root(spark: SparkSession, data_dir: str) -> str:
    """A new output folder for one run over a data folder, so that runs at the
    same time never write to each other's files."""
    base = _conf(spark, OUTPUT_DIR_CONF)
    if base is None:
        base = os.path.join(_conf(spark, "spark.sql.warehouse.dir") or "spark-warehouse", "screenstat")
    return os.path.join(base, data_slug(data_dir), uuid.uuid4().hex)


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    It is read from the session; only when the session names none does the
    library fall back to a folder under the warehouse directory.
    """
    d = _conf(spark, CHECKPOINT_DIR_CONF)
    if d is None:
        d = os.path.join(_conf(spark, "spark.sql.warehouse.dir") or "spark-warehouse", "_checkpoints")
    return d


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint`` at the shared checkpoint folder."""
    d = checkpoint_root(spark)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(d)
    return d


def checkpointed(df):
    """``df`` written once as a Parquet table in the shared checkpoint folder
    and read back, so its lineage is cut.

    Used for small intermediate results that several branches of one plan
    read, so the large input behind them is scanned once.  A written table is
    computed once (``DataFrame.checkpoint`` on an uncached plan computes it
    twice) and is read back column-wise; a lost executor re-reads it instead
    of recomputing from the source.  Each call writes a new folder.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_root(spark), "screenstat-tables", uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.parquet(path)
