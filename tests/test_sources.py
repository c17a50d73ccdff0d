"""Readers and writers by round trip through a fresh folder, and the row helpers."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from screenstat.operators import catalogue as cat
from screenstat.operators import rows
from screenstat.sources import dumps
from screenstat.sources.tables import BASICS_COLUMNS


def _write_text(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)


def test_tsv_dump_keeps_lines_with_stray_quotes(spark, scratch):
    folder = tempfile.mkdtemp(prefix="tsv-", dir=scratch)
    header = "\t".join(BASICS_COLUMNS)
    # Made-up catalogue lines: an unclosed quote, a doubled quote, an NA title and a \N runtime.
    lines = [
        "tt0000001\tmovie\t\"Unclosed title\tSame\t0\t1994\t\\N\t90\tDrama",
        "tt0000002\tshort\tSay \"\"hi\"\"\tSay\t0\t2001\t\\N\t\\N\tComedy,Drama",
        "tt0000003\tmovie\tNA\tNA\t0\t1990\t\\N\t 12.0 \t\\N",
    ]
    _write_text(folder, "basics.tsv", header + "\n" + "\n".join(lines) + "\n")
    raw = dumps.read_tsv_dump(spark, folder, BASICS_COLUMNS)
    assert raw.count() == 3
    clean = {r.tconst: r for r in cat.clean_basics(raw).collect()}
    assert clean["tt0000001"].primaryTitle == '"Unclosed title' and clean["tt0000001"].runtimeMinutes == 90
    assert clean["tt0000002"].runtimeMinutes is None and clean["tt0000002"].genres == "Comedy,Drama"
    assert clean["tt0000003"].primaryTitle == "NA" and clean["tt0000003"].runtimeMinutes == 12
    assert clean["tt0000003"].genres is None


def test_saved_pages_folder(spark, scratch):
    folder = tempfile.mkdtemp(prefix="pages-", dir=scratch)
    # Made-up saved responses.
    _write_text(folder, "page_0002.json", json.dumps({"data": {"s": {"edges": []}}}))
    _write_text(folder, "page_0001.json", json.dumps({"data": {"s": {"edges": [{"node": {"id": "tt1"}}]}}}))
    pages = dumps.read_saved_pages(spark, folder, crawl_id=7).orderBy("page_no").collect()
    assert [p.page_no for p in pages] == [1, 2] and pages[0].crawl_id == 7
    assert json.loads(pages[0].payload)["data"]["s"]["edges"][0]["node"]["id"] == "tt1"


def test_row_helpers(spark):
    df = spark.createDataFrame(
        [(" tt1 ", 5, 10), ("nm2", 3, None), ("tt3", None, 2000), (None, 1, 1)],
        "tconst string, r int, numVotes bigint",
    )
    assert [r.tconst for r in rows.filter_valid_ids(df).collect()] == ["tt1", "tt3"]
    assert rows.require_values(df, ["r", "numVotes"]).count() == 2
    assert [r.numVotes for r in rows.high_confidence(df).collect()] == [2000]
    assert [r.r for r in rows.head_rows(df, 2, ["r"], descending=["r"]).collect()] == [5, 3]
    assert [r.r for r in rows.sort_rows(df, ["r"]).collect()][-1] is None
    assert rows.head_rows(df, 0, ["r"]).count() == 4
    assert df.where(F.col("tconst").isNull()).count() == 1
