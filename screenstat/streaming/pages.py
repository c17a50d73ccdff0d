"""Structured Streaming jobs over saved API pages.

Both jobs read ``api_pages`` as a stream and handle each micro-batch with
``foreachBatch``.  A batch is stored under ``batch_id=<n>`` (overwriting any
earlier attempt at the same batch), so a batch replayed after a restart
rewrites exactly what it wrote before: nothing is lost or repeated.

* Page ingest stores each batch's distinct pages and their parsed rows.  A
  page stored again resolves as in batch processing (latest fetched_at, then
  greatest payload), so once the whole table is consumed the resolved items
  equal the batch extraction row for row, and unreadable pages form the
  quarantine.
* Crawl assembly additionally checks, after each batch, the crawls the batch
  touched: a crawl is complete when pages 1..p are present and page p is
  terminal or the title limit is reached by page p.  A completed crawl's list
  is written once, by the batch that completed it; later stray pages are
  ignored, and a status table names the crawls still incomplete.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screenstat.operators import pages as pg
from screenstat.session import checkpoint_root, data_slug, output_root
from screenstat.sources.tables import RAW_SCHEMAS, read_crawls, table_path

PAGE_SCHEMA = "crawl_id bigint, page_no int, request_after string, fetched_at timestamp_ntz, payload string, batch_id bigint"


def pages_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RAW_SCHEMAS["api_pages"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


class PageStore:
    """Distinct pages and parsed rows of every batch, under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _path(self, kind: str, batch_id: int | None = None) -> str:
        base = os.path.join(self.root, kind)
        return base if batch_id is None else os.path.join(base, f"batch_id={batch_id}")

    def add(self, batch: DataFrame, batch_id: int) -> None:
        distinct = pg.distinct_pages(batch)
        distinct.write.mode("overwrite").parquet(self._path("pages", batch_id))
        stored = self.spark.read.parquet(self._path("pages", batch_id))
        pg.read_pages(stored).write.mode("overwrite").parquet(self._path("parsed", batch_id))

    def _read(self, kind: str, schema=None) -> DataFrame | None:
        path = self._path(kind)
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        if not p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
            return None
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(path)

    def winners(self, upto_batch: int | None = None, crawls: DataFrame | None = None) -> DataFrame | None:
        """The resolved version of every page: latest fetched_at, then greatest
        payload; an identical copy stored again resolves to its first batch.

        ``crawls`` (a frame of crawl ids) restricts the resolution to those
        crawls before anything is shuffled.
        """
        pages = self._read("pages", PAGE_SCHEMA)
        if pages is None:
            return None
        if upto_batch is not None:
            pages = pages.where(F.col("batch_id") <= upto_batch)
        if crawls is not None:
            pages = pages.join(crawls, "crawl_id", "left_semi")
        best = pages.groupBy("crawl_id", "page_no").agg(
            F.max(F.struct("fetched_at", "payload", "request_after", (-F.col("batch_id")).alias("_b"))).alias("_w")
        )
        return best.select("crawl_id", "page_no", (-F.col("_w._b")).alias("batch_id"))

    def parsed(self, upto_batch: int | None = None, crawls: DataFrame | None = None) -> DataFrame | None:
        """Parsed rows of the resolved page versions (of ``crawls`` when given)."""
        win = self.winners(upto_batch, crawls)
        rows = self._read("parsed")
        if win is None or rows is None:
            return None
        if crawls is not None:
            rows = rows.join(crawls, "crawl_id", "left_semi")
        return rows.join(win, ["crawl_id", "page_no", "batch_id"], "left_semi").drop("batch_id")

    def raw_pages(self) -> DataFrame | None:
        win = self.winners()
        pages = self._read("pages", PAGE_SCHEMA)
        if win is None or pages is None:
            return None
        return pages.join(win, ["crawl_id", "page_no", "batch_id"], "left_semi")


def run_page_ingest(spark: SparkSession, source: str, store_root: str, checkpoint: str,
                    max_files_per_trigger: int | None = None, available_now: bool = True):
    store = PageStore(spark, store_root)

    def ingest(batch: DataFrame, batch_id: int) -> None:
        store.add(batch, batch_id)

    w = pages_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(ingest).option(
        "checkpointLocation", checkpoint
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def ingested_items(spark: SparkSession, store_root: str) -> DataFrame:
    parsed = PageStore(spark, store_root).parsed()
    return pg.extract_page_items(parsed) if parsed is not None else None


def quarantine(spark: SparkSession, store_root: str) -> DataFrame | None:
    """Unreadable resolved pages with their reason and raw payload."""
    store = PageStore(spark, store_root)
    parsed, raw = store.parsed(), store.raw_pages()
    if parsed is None:
        return None
    return pg.invalid_pages(parsed).join(raw.select("crawl_id", "page_no", "payload"), ["crawl_id", "page_no"])


def completed_lists(parsed: DataFrame, crawls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(ranked lists of complete crawls, status of every crawl) over parsed pages.

    The prefix 1..m of consecutive page numbers is found with a per-crawl
    window over page summaries; the crawl completes at the first prefix page
    that is terminal or by which the title limit is reached.
    """
    info = pg.page_info(parsed)
    w = Window.partitionBy("crawl_id").orderBy("page_no")
    prefix = info.withColumn("_rn", F.row_number().over(w)).where(F.col("page_no") == F.col("_rn")).drop("_rn")
    terminal = (F.col("valid_items") == 0) | F.col("end_cursor").isNull() | (F.col("has_next_page") == F.lit(False))
    items = pg.extract_page_items(parsed).join(prefix.select("crawl_id", "page_no"), ["crawl_id", "page_no"], "left_semi")
    everything = prefix.select("crawl_id", "page_no", F.lit(None).cast("string").alias("stop_reason"), "valid_items")
    firsts = pg.first_appearances(items, everything, crawls)
    new = firsts.groupBy("crawl_id", "page_no").agg(F.count("*").alias("_new"))
    run = Window.partitionBy("crawl_id").orderBy("page_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    p = prefix.join(new, ["crawl_id", "page_no"], "left").join(crawls.select("crawl_id", "title_limit"), "crawl_id", "left")
    p = p.withColumn("_cum", F.sum(F.coalesce("_new", F.lit(0))).over(run))
    done = terminal | (F.col("title_limit").isNotNull() & (F.col("_cum") >= F.col("title_limit")))
    status = p.groupBy("crawl_id").agg(
        F.min(F.when(done, F.col("page_no"))).alias("complete_at"), F.max("page_no").alias("pages_in_prefix")
    )
    # Crawls whose first page hasn't arrived have no prefix, but are seen.
    status = info.select("crawl_id").distinct().join(status, "crawl_id", "left").withColumn("pages_in_prefix", F.coalesce("pages_in_prefix", F.lit(0)))
    complete = status.where(F.col("complete_at").isNotNull())
    upto = prefix.join(complete.select("crawl_id", "complete_at"), "crawl_id").where(F.col("page_no") <= F.col("complete_at"))
    used = pg.usable_pages(upto.drop("complete_at"))
    lists = pg.pages_to_ranked_list(pg.extract_page_items(parsed), used, crawls)
    return lists, status


def run_ranked_lists(spark: SparkSession, source: str, out_dir: str, checkpoint: str, crawls: DataFrame,
                     max_files_per_trigger: int | None = None, available_now: bool = True):
    store = PageStore(spark, os.path.join(out_dir, "store"))
    lists_root = os.path.join(out_dir, "lists")

    def assemble(batch: DataFrame, batch_id: int) -> None:
        store.add(batch, batch_id)
        touched = spark.read.parquet(store._path("pages", batch_id)).select("crawl_id").distinct()
        earlier = _emitted_before(spark, lists_root, batch_id)
        pending = touched if earlier is None else touched.join(earlier, "crawl_id", "left_anti")
        parsed = store.parsed(upto_batch=batch_id, crawls=pending)
        lists, status = completed_lists(parsed, crawls)
        lists.write.mode("overwrite").parquet(os.path.join(lists_root, f"batch_id={batch_id}"))
        status.write.mode("overwrite").parquet(os.path.join(out_dir, "status", f"batch_id={batch_id}"))

    w = pages_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(assemble).option(
        "checkpointLocation", checkpoint
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def _emitted_before(spark: SparkSession, lists_root: str, batch_id: int) -> DataFrame | None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(lists_root)
    if not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        return None
    return spark.read.parquet(lists_root).where(F.col("batch_id") < batch_id).select("crawl_id").distinct()


def incomplete_crawls(spark: SparkSession, out_dir: str) -> DataFrame:
    """Crawls of which pages have arrived, but not all up to a stop page, with
    the number of pages from the first on."""
    status = spark.read.parquet(os.path.join(out_dir, "status"))
    latest = status.groupBy("crawl_id").agg(F.max("complete_at").alias("complete_at"), F.max(F.struct("batch_id", "pages_in_prefix")).alias("_s"))
    return latest.where("complete_at is null").select("crawl_id", F.col("_s.pages_in_prefix").alias("pages_in_prefix"))


def _run_dirs(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    run = uuid.uuid4().hex[:12]
    out = os.path.join(output_root(spark, data_dir), "streams", name, run)
    cp = os.path.join(checkpoint_root(spark), "screenstat", data_slug(data_dir), name, run)
    return out, cp


def stream_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the whole page table as a stream; return the resolved items."""
    out, cp = _run_dirs(spark, data_dir, "page_ingest")
    store = os.path.join(out, "store")
    run_page_ingest(spark, table_path(data_dir, "api_pages") + "*", store, cp).awaitTermination()
    bad = quarantine(spark, store)
    if bad is not None:
        bad.write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    return ingested_items(spark, store)


def stream_ranked_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble crawls from the page table consumed as a stream; return the lists."""
    out, cp = _run_dirs(spark, data_dir, "ranked_lists")
    crawls = read_crawls(spark, data_dir)
    run_ranked_lists(spark, table_path(data_dir, "api_pages") + "*", out, cp, crawls).awaitTermination()
    return spark.read.parquet(os.path.join(out, "lists")).select(*pg.RANKED_COLUMNS)
