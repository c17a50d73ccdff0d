"""Saved search responses (api_pages) to ranked lists, with their audits.

The crawler fetched a search page by page, following cursors, until a page
ended the crawl; here the saved pages of all crawls are processed at once.
Pages are deduplicated per (crawl_id, page_no), each page is read once by the
per-page helper in :mod:`screenstat.functions.pagejson` inside Arrow-batched
tasks, and everything after that (stop rules, first appearances, the title
limit, ranks, audits) is ordinary DataFrame work partitioned by crawl.
"""

from __future__ import annotations

import sys

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from screenstat.functions import pagejson
from screenstat.functions.shipping import ship_with_tasks
from screenstat.functions.text import title_url

ship_with_tasks(pagejson, sys.modules[__name__])

ITEM_FIELDS = (
    "tconst", "title", "titleType", "year", "runtimeMinutes", "genres", "averageRating", "numVotes",
)
ITEM_COLUMNS = ("crawl_id", "page_no", "edge_pos", "cursor") + ITEM_FIELDS
PAGE_COLUMNS = ("crawl_id", "page_no", "request_after", "fetched_at", "payload")
RANKED_COLUMNS = (
    "crawl_id", "rank", "tconst", "title", "titleType", "year", "runtimeMinutes", "genres",
    "averageRating", "numVotes", "title_url",
)

# Parsed rows that a task holds before it passes them on.
ROWS_AT_ONCE = 2000

PARSED_SCHEMA = StructType([
    StructField("crawl_id", LongType()),
    StructField("page_no", IntegerType()),
    StructField("request_after", StringType()),
    StructField("fetched_at", TimestampNTZType()),
    StructField("status", StringType()),
    StructField("end_cursor", StringType()),
    StructField("has_next_page", BooleanType()),
    StructField("valid_items", LongType()),
    StructField("edge_pos", IntegerType()),
    StructField("cursor", StringType()),
    StructField("tconst", StringType()),
    StructField("title", StringType()),
    StructField("titleType", StringType()),
    StructField("year", IntegerType()),
    StructField("runtimeMinutes", IntegerType()),
    StructField("genres", StringType()),
    StructField("averageRating", DoubleType()),
    StructField("numVotes", LongType()),
    StructField("node_paths", ArrayType(StringType())),
])

_ARROW_SCHEMA = pa.schema([
    ("crawl_id", pa.int64()), ("page_no", pa.int32()), ("request_after", pa.string()),
    ("fetched_at", pa.timestamp("us")), ("status", pa.string()), ("end_cursor", pa.string()),
    ("has_next_page", pa.bool_()), ("valid_items", pa.int64()), ("edge_pos", pa.int32()),
    ("cursor", pa.string()), ("tconst", pa.string()), ("title", pa.string()), ("titleType", pa.string()),
    ("year", pa.int32()), ("runtimeMinutes", pa.int32()), ("genres", pa.string()),
    ("averageRating", pa.float64()), ("numVotes", pa.int64()), ("node_paths", pa.list_(pa.string())),
])


def distinct_pages(pages: DataFrame) -> DataFrame:
    """One row per (crawl_id, page_no): identical copies collapse; of differing
    copies the latest fetched_at, then the greatest payload, wins.  A ``max``
    over a struct combines map-side, so a page stored many times costs one row
    per task in the shuffle."""
    best = pages.groupBy("crawl_id", "page_no").agg(
        F.max(F.struct("fetched_at", "payload", "request_after")).alias("_p")
    )
    return best.select("crawl_id", "page_no", "_p.request_after", "_p.fetched_at", "_p.payload")


def _reader(with_paths: bool):
    names = _ARROW_SCHEMA.names

    def read_batches(batches):
        for batch in batches:
            out = {n: [] for n in names}

            def emit(row):
                for n in names:
                    out[n].append(row.get(n))

            # One page at a time becomes Python objects, and its rows leave soon after.
            for at in range(batch.num_rows):
                crawl_id, page_no, after, fetched, payload = (batch.column(c)[at].as_py() for c in PAGE_COLUMNS)
                status, end_cursor, has_next, items = pagejson.read_page(payload, with_paths)
                if end_cursor is None and items and items[-1]["cursor"]:
                    end_cursor = items[-1]["cursor"]
                page = {
                    "crawl_id": crawl_id, "page_no": page_no, "request_after": after, "fetched_at": fetched,
                    "status": status, "end_cursor": end_cursor, "has_next_page": has_next,
                    "valid_items": len(items),
                }
                emit(page)
                for item in items:
                    emit({**page, **item})
                if len(out["crawl_id"]) >= ROWS_AT_ONCE:
                    yield pa.RecordBatch.from_pydict(out, schema=_ARROW_SCHEMA)
                    out = {n: [] for n in names}
            yield pa.RecordBatch.from_pydict(out, schema=_ARROW_SCHEMA)

    return read_batches


def read_pages(distinct: DataFrame, with_paths: bool = False) -> DataFrame:
    """Each distinct page as one page row (``edge_pos`` null) followed by one
    row per valid item.  Page rows carry the page's status, its end cursor
    (falling back to the last valid item's non-empty cursor), its has-next
    flag and its number of valid items."""
    return distinct.select(*PAGE_COLUMNS).mapInArrow(_reader(with_paths), PARSED_SCHEMA)


def extract_page_items(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("edge_pos").isNotNull()).select(*ITEM_COLUMNS)


def page_info(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("edge_pos").isNull()).select(
        "crawl_id", "page_no", "end_cursor", "has_next_page", "valid_items"
    )


def usable_pages(info: DataFrame) -> DataFrame:
    """Each crawl's pages from the first through the first terminal one.

    Terminal: no valid items, else no end cursor, else has-next false (a null
    flag continues).  The first terminal page per crawl is a grouped ``min``
    (combined map-side), joined back to the page summaries.
    """
    reason = (
        F.when(F.col("valid_items") == 0, F.lit("no_items"))
        .when(F.col("end_cursor").isNull(), F.lit("no_cursor"))
        .when(F.col("has_next_page") == F.lit(False), F.lit("no_next_page"))
    )
    p = info.withColumn("_reason", reason)
    stops = p.groupBy("crawl_id").agg(F.min(F.when(F.col("_reason").isNotNull(), F.col("page_no"))).alias("_stop"))
    j = p.join(stops, "crawl_id")
    used = j.where(F.col("_stop").isNull() | (F.col("page_no") <= F.col("_stop")))
    return used.select(
        "crawl_id", "page_no",
        F.when(F.col("page_no") == F.col("_stop"), F.col("_reason")).alias("stop_reason"),
        "valid_items",
    )


def first_appearances(items: DataFrame, used: DataFrame, crawls: DataFrame) -> DataFrame:
    """Each title's first appearance in its crawl's used pages, numbered in
    (page_no, edge_pos) order, with ``kept`` marking the first title_limit.

    Titles are numbered within their page, from the number of titles new on
    the crawl's earlier pages.  So only page counts are ordered per crawl, and
    the titles of a long crawl never gather in one task.
    """
    on_used = items.join(used.select("crawl_id", "page_no"), ["crawl_id", "page_no"], "left_semi")
    fields = [F.col(c) for c in ITEM_FIELDS if c != "tconst"]
    first = on_used.groupBy("crawl_id", "tconst").agg(
        F.min(F.struct("page_no", "edge_pos", *fields)).alias("_f")
    )
    flat = first.select("crawl_id", "tconst", *[F.col(f"_f.{c}").alias(c) for c in ("page_no", "edge_pos") + tuple(
        c for c in ITEM_FIELDS if c != "tconst")])
    earlier = Window.partitionBy("crawl_id").orderBy("page_no").rowsBetween(Window.unboundedPreceding, -1)
    before = flat.groupBy("crawl_id", "page_no").agg(F.count("*").alias("_new")).select(
        "crawl_id", "page_no", F.coalesce(F.sum("_new").over(earlier), F.lit(0)).alias("_before")
    )
    on_page = Window.partitionBy("crawl_id", "page_no").orderBy("edge_pos")
    numbered = flat.join(before, ["crawl_id", "page_no"]).withColumn("_n", F.col("_before") + F.row_number().over(on_page))
    j = numbered.join(crawls.select("crawl_id", "title_limit"), "crawl_id", "left")
    return j.withColumn("kept", F.col("title_limit").isNull() | (F.col("_n") <= F.col("title_limit")))


def pages_to_ranked_list(items: DataFrame, used: DataFrame, crawls: DataFrame,
                         url_base: str = "https://titles.example.org/title/") -> DataFrame:
    """Each crawl's raw ranked list: first appearances over the used pages,
    cut at the crawl's title limit, ranked 1..n in page order."""
    firsts = first_appearances(items, used, crawls).where("kept")
    return firsts.select(
        "crawl_id",
        F.col("_n").cast("bigint").alias("rank"),
        *ITEM_FIELDS,
        title_url("tconst", url_base).alias("title_url"),
    ).select(*RANKED_COLUMNS)


def page_audit(items: DataFrame, used: DataFrame, crawls: DataFrame) -> DataFrame:
    """Per crawl and used page: valid rows, rows newly added to the list and the
    running total; pages after the one that reaches the title limit drop."""
    firsts = first_appearances(items, used, crawls).where("kept")
    new = firsts.groupBy("crawl_id", "page_no").agg(F.count("*").alias("_new"))
    p = used.join(new, ["crawl_id", "page_no"], "left").join(crawls.select("crawl_id", "title_limit"), "crawl_id", "left")
    w = Window.partitionBy("crawl_id").orderBy("page_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    p = p.withColumn("new_rows", F.coalesce("_new", F.lit(0)).cast("bigint")).withColumn(
        "cumulative_rows", F.sum("new_rows").over(w).cast("bigint")
    )
    full = Window.partitionBy("crawl_id")
    p = p.withColumn(
        "_full_at",
        F.min(F.when(F.col("cumulative_rows") >= F.col("title_limit"), F.col("page_no"))).over(full),
    )
    kept = p.where(F.col("_full_at").isNull() | (F.col("page_no") <= F.col("_full_at")))
    return kept.select(
        "crawl_id", "page_no",
        F.col("valid_items").cast("bigint").alias("valid_rows"),
        "new_rows", "cumulative_rows",
    ).orderBy("crawl_id", "page_no")


def json_key_paths(parsed_with_paths: DataFrame) -> DataFrame:
    """Every dotted key path of valid edge nodes, with the number of item rows
    whose node has it (all distinct pages, used or not)."""
    items = parsed_with_paths.where(F.col("edge_pos").isNotNull())
    return items.select(F.explode("node_paths").alias("path")).groupBy("path").agg(
        F.count("*").cast("bigint").alias("nodes")
    ).orderBy("path")


def invalid_pages(parsed: DataFrame) -> DataFrame:
    pages = parsed.where(F.col("edge_pos").isNull() & (F.col("status") != pagejson.READABLE))
    return pages.select("crawl_id", "page_no", "fetched_at", F.col("status").alias("reason"))


_CHAIN_SCHEMA = "crawl_id bigint, page_no int, chain_pos int, in_order boolean"


def _walk_chain(pdf: pd.DataFrame) -> pd.DataFrame:
    """Follow one crawl's cursors: start at the lowest page without a request
    cursor, then repeatedly to the lowest unvisited page requested with the
    current page's end cursor."""
    pdf = pdf.sort_values("page_no", kind="stable")
    by_after: dict[str, list[int]] = {}
    for no, after in zip(pdf["page_no"], pdf["request_after"]):
        if after is not None and not (isinstance(after, float) and pd.isna(after)):
            by_after.setdefault(after, []).append(int(no))
    cursor_of = {int(no): ec for no, ec in zip(pdf["page_no"], pdf["end_cursor"])}
    starts = [int(no) for no, after in zip(pdf["page_no"], pdf["request_after"]) if after is None or (
        isinstance(after, float) and pd.isna(after))]
    pos: dict[int, int] = {}
    current = starts[0] if starts else None
    while current is not None:
        pos[current] = len(pos) + 1
        ec = cursor_of.get(current)
        nxt = None
        if isinstance(ec, str):
            for candidate in by_after.get(ec, []):
                if candidate not in pos:
                    nxt = candidate
                    break
        current = nxt
    chain = [pos.get(int(no)) for no in pdf["page_no"]]
    return pd.DataFrame({
        "crawl_id": pdf["crawl_id"].astype("int64").values,
        "page_no": pdf["page_no"].astype("int32").values,
        "chain_pos": pd.array(chain, dtype="Int32"),
        "in_order": [c is not None and c == int(no) for c, no in zip(chain, pdf["page_no"])],
    })


def cursor_chain_order(parsed: DataFrame) -> DataFrame:
    """Each crawl's page order rebuilt by following request cursors.

    The walk is sequential by nature (each step needs the previous page's
    cursor and the set already visited), so it runs per crawl over the
    crawl's page summaries only: page number and two cursors per page, never
    the payloads.
    """
    meta = parsed.where(F.col("edge_pos").isNull()).select("crawl_id", "page_no", "request_after", "end_cursor")
    return meta.groupBy("crawl_id").applyInPandas(_walk_chain, _CHAIN_SCHEMA)
