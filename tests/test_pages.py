"""Page queries on a few hand-written crawls, with results worked out by hand."""

from __future__ import annotations

import json
import os
from datetime import datetime

import pyarrow as pa
import pytest

from screenstat.operators import pages as pg
from screenstat.sources.tables import RAW_SCHEMAS

EARLY, LATE = datetime(2024, 1, 1), datetime(2024, 1, 2)


def response(ids: str, end=None, more=None, cursor=None) -> str:
    """A made-up response that lists the titles with these ids."""
    edges = [{"cursor": cursor, "node": {"id": i}} for i in ids.split()]
    return json.dumps({"data": {"search": {"edges": edges, "pageInfo": {"endCursor": end, "hasNextPage": more}}}})


RICH = {"title": {"id": "tt44", "parts": [{"a": 1}, {"b": [2]}, 3, {"never": 4}]}}
PAGES = [
    # crawl_id, page_no, request_after, fetched_at, payload
    (1, 1, None, EARLY, response("tt9", "old", True)),  # replaced by the next
    (1, 1, None, LATE, response("tt1 tt2", "a", True)),
    (1, 1, None, LATE, response("tt1 tt2", "a", True)),
    (1, 2, "a", LATE, response("tt2 person5 tt3 tt4", "", None, "b")),
    (1, 3, "b", LATE, response("tt5", "c", False)),
    (1, 4, "c", LATE, response("tt6", "d", True)),
    (2, 1, None, LATE, response("tt7")),
    (2, 2, "x", LATE, '{"data": {"search": {"edges": []}}'),
    (3, 1, None, LATE, '{"data": []}'),
    (3, 2, "x", LATE, '{"data": {"search": {"edges": {}}}}'),
    (4, 1, None, LATE, response("tt41", "x")),
    (4, 2, "y", LATE, response("tt42 tt41", "z")),
    (4, 3, "x", LATE, json.dumps({"data": {"edges": [{"node": RICH}], "pageInfo": {"endCursor": "y"}}})),
    (5, 1, None, LATE, r'{"data": {"edges": [{"node": {"id": "tt50", "titleText": {"text": "😀 \ud800"}}}]}}'),
]
LIMITS = [(1, 3), (2, None), (3, 5), (4, 10)]


@pytest.fixture(scope="module")
def saved(spark, scratch) -> str:
    folder = os.path.join(scratch, "hand-written-pages")
    spark.createDataFrame(PAGES, RAW_SCHEMAS["api_pages"]).write.parquet(f"{folder}/api_pages.parquet")
    crawls = RAW_SCHEMAS["crawl_requests"]
    rows = [{"crawl_id": crawl, "title_limit": limit} for crawl, limit in LIMITS]
    spark.createDataFrame([tuple(row.get(name) for name in crawls.names) for row in rows], crawls).write.parquet(f"{folder}/crawl_requests.parquet")
    return folder


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


def test_parsed_rows_leave_a_task_in_small_batches():
    # Made-up responses of 40 titles each.
    edges = [{"node": {"id": f"tt{i}"}} for i in range(40)]
    payload = json.dumps({"data": {"titles": {"edges": edges}}})
    n = 300
    pages = pa.RecordBatch.from_pydict({
        "crawl_id": [1] * n, "page_no": list(range(n)), "request_after": [None] * n, "fetched_at": [None] * n, "payload": [payload] * n,
    })
    sizes = [batch.num_rows for batch in pg._reader(with_paths=True)([pages])]
    assert sum(sizes) == n * 41
    assert max(sizes) < pg.ROWS_AT_ONCE + 41
