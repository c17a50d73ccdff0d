"""Structured Streaming jobs over the rating feed.

* ``run_latest_ratings``: an upsert of each title's latest observation into a
  current-ratings table.  Every micro-batch is reduced to one row per title
  and merged into the table by writing its next version; the version number
  is tied to the batch id, so a batch replayed after a restart finds its
  version already committed and is skipped, never applied twice.  The merge
  keeps the newer observation by (observed_at, received_at, votes, rating),
  so late rows never replace newer ones and arrival order does not matter.

* ``run_vote_velocity``: daily vote gain per title.  Rows late by the feed's
  rule (received more than two days after their UTC day ended) go to a
  quarantine sink.  The others are kept by day in the query's checkpoint
  folder.  A day is emitted once its allowance has passed.  Spark's own
  watermark isn't used here: it would drop rows that were received in time
  but are read after newer ones, as when files are read out of order.  Such
  rows make their day's result appear again, complete, and readers take the
  newest (``emitted_days``).
"""

from __future__ import annotations

import os
import uuid
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenstat.operators import feed as fd
from screenstat.session import checkpoint_root, data_slug, output_root
from screenstat.sources.snapshots import SnapshotTable
from screenstat.sources.tables import RAW_SCHEMAS, table_path

LATEST_COLUMNS = ("tconst", "averageRating", "numVotes", "observed_at", "received_at")
VELOCITY_COLUMNS = ("tconst", "day", "observations", "min_votes", "max_votes", "votes_gained")
VOTES_SCHEMA = "tconst string, observed_at timestamp_ntz, numVotes bigint, day date"
VELOCITY_SCHEMA = (
    "tconst string, day date, observations bigint, min_votes bigint, max_votes bigint, votes_gained bigint"
)


def table_glob(data_dir: str, name: str) -> str:
    """A streaming source path for a table stored as one file or a folder."""
    return table_path(data_dir, name) + "*"


def feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RAW_SCHEMAS["rating_feed"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def merge_latest(state: DataFrame | None, rows: DataFrame) -> DataFrame:
    """Newest usable observation per title over the stored state and new rows."""
    incoming = fd.latest_per_title(rows).select(*LATEST_COLUMNS)
    both = incoming if state is None else state.select(*LATEST_COLUMNS).unionByName(incoming)
    return fd.latest_per_title(both).select(*LATEST_COLUMNS)


def run_latest_ratings(
    spark: SparkSession, source: str, table: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
):
    """Start (or resume) the latest-ratings upsert; returns the query handle."""
    snapshots = SnapshotTable(spark, table)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if version <= (snapshots.current_version() or 0):
            return
        snapshots.write(merge_latest(snapshots.read(), batch), version=version)

    writer = feed_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(merge_batch).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _last_closed_day(newest: datetime | None, days: int = fd.LATENESS_DAYS) -> Column:
    """The last UTC day whose allowance has passed when ``newest`` was observed."""
    day = date.min if newest is None else (newest - timedelta(days=days + 1, microseconds=1)).date()
    return F.lit(day.isoformat()).cast("date")


def _stored_votes(spark: SparkSession, checkpoint: str) -> tuple[DataFrame, SnapshotTable]:
    """The stream's on-time rows by day, and the newest observed_at it has seen."""
    state = os.path.join(checkpoint, "vote_velocity_days")
    votes = spark.read.schema(VOTES_SCHEMA).parquet(os.path.join(state, "votes"))
    return votes, SnapshotTable(spark, os.path.join(state, "newest"))


def run_vote_velocity(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
):
    """Start (or resume) the velocity and late-row sinks; returns both handles.

    A micro-batch first stores its rows, then emits days, then commits the
    newest observed_at under its own number.  A batch replayed after a stop is
    skipped if it got that far; else it stores and emits equal rows again,
    which change no result.
    """
    state = os.path.join(checkpoint, "vote_velocity_days")
    newest = SnapshotTable(spark, os.path.join(state, "newest"))

    def take(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if version <= (newest.current_version() or 0):
            return
        stored = newest.read()
        before = stored.first()["newest"] if stored is not None else None
        seen = batch.agg(F.max("observed_at").alias("newest")).first()["newest"]
        now = max((t for t in (before, seen) if t is not None), default=None)
        votes = fd.on_time_votes(batch)
        # A day may hold any share of the rows, so days are split and merged into files by size.
        votes.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(os.path.join(state, "votes"))
        closed_before, closed = _last_closed_day(before), _last_closed_day(now)
        again = [row["day"] for row in votes.where(F.col("day") <= closed_before).select("day").distinct().collect()]
        due = (F.col("day") <= closed) & ((F.col("day") > closed_before) | F.col("day").isin(again))
        emitted = fd.daily_velocity(_stored_votes(spark, checkpoint)[0].where(due))
        emitted.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(os.path.join(out_dir, "vote_velocity"))
        newest.write(spark.range(1).select(F.lit(None if now is None else str(now)).cast("timestamp_ntz").alias("newest")), version=version)

    def start(writer, name: str):
        writer = writer.option("checkpointLocation", os.path.join(checkpoint, name))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    feed = feed_stream(spark, source, max_files_per_trigger)
    late = fd.late_feed_rows(feed).writeStream.format("parquet").outputMode("append")
    return (
        start(feed.writeStream.foreachBatch(take), "vote_velocity"),
        start(late.option("path", os.path.join(out_dir, "late_feed_rows")), "late_feed_rows"),
    )


def emitted_days(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest result of every (title, day) that the velocity stream emitted."""
    rows = spark.read.schema(VELOCITY_SCHEMA + ", batch_id bigint").parquet(os.path.join(out_dir, "vote_velocity"))
    values = F.struct("batch_id", *VELOCITY_COLUMNS[2:])
    return rows.groupBy("tconst", "day").agg(F.max(values).alias("last")).select("tconst", "day", *(f"last.{c}" for c in VELOCITY_COLUMNS[2:]))


def open_days(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Days whose allowance has not passed yet, with their counts so far.
    Reading them leaves the stream's state as it is."""
    votes, newest = _stored_votes(spark, checkpoint)
    seen = newest.read()
    closed = _last_closed_day(seen.first()["newest"] if seen is not None else None)
    return fd.daily_velocity(votes.where(F.col("day") > closed))


def _run_dirs(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    run = uuid.uuid4().hex[:12]
    out = os.path.join(output_root(spark, data_dir), "streams", name, run)
    cp = os.path.join(checkpoint_root(spark), "screenstat", data_slug(data_dir), name, run)
    return out, cp


def stream_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the whole feed as a stream into a fresh state table and return it."""
    out, cp = _run_dirs(spark, data_dir, "latest_ratings")
    table = os.path.join(out, "current")
    q = run_latest_ratings(spark, table_glob(data_dir, "rating_feed"), table, cp)
    q.awaitTermination()
    state = SnapshotTable(spark, table).read()
    if state is None:
        return spark.createDataFrame([], "tconst string, averageRating double, numVotes bigint, observed_at timestamp_ntz")
    return state.select("tconst", "averageRating", "numVotes", "observed_at")


def _consumed_velocity(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Run the velocity stream over the whole feed; its output and checkpoint folders."""
    out, cp = _run_dirs(spark, data_dir, "vote_velocity")
    for query in run_vote_velocity(spark, table_glob(data_dir, "rating_feed"), out, cp):
        query.awaitTermination()
    return out, cp


def stream_vote_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the whole feed as a stream and return the daily velocity: the
    emitted days, and those still open at the end of the input."""
    out, cp = _consumed_velocity(spark, data_dir)
    return emitted_days(spark, out).unionByName(open_days(spark, cp))


def stream_vote_velocity_open_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the whole feed as a stream and return the days it leaves open."""
    return open_days(spark, _consumed_velocity(spark, data_dir)[1])
