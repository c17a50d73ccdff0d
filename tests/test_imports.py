"""Reading text files as they are delivered, and numbering rows without gathering them."""

from __future__ import annotations

import gzip
import random

import pytest
from pyspark.sql import functions as F

from screenstat.operators.numbering import numbered
from screenstat.plans import imports


@pytest.fixture()
def files(tmp_path):
    """Small files made up for the tests, with stray quotes, padding and short lines."""
    for name in ("basics", "ratings", "lists", "pages"):
        (tmp_path / name).mkdir()
    basics = "tconst\ttitleType\tprimaryTitle\textra\n" + "".join(f'tt{i}\tmovie\t{t}\tx\n' for i, t in enumerate(['"open', " pad ", "a,b", "\\N", ""]))
    (tmp_path / "basics" / "a.tsv.gz").write_bytes(gzip.compress(basics.encode()))
    (tmp_path / "ratings" / "r.tsv").write_text("numVotes\ttconst\n7\ttt1\n8\n")
    (tmp_path / "lists" / "1.csv").write_text('﻿rank,title,tconst\n1,"A ""b"", c",tt1\n2,,tt2\n')
    (tmp_path / "lists" / "2.csv").write_text('tconst,rank\n tt3,1\ntt4,"2"\n')
    (tmp_path / "pages" / "page_1.json").write_text('{"data": {}}\n')
    (tmp_path / "pages" / "page_2.json").write_text("{\n}\n\n")
    names = {"title_basics": "basics", "title_ratings": "ratings", "ranked_lists": "lists", "api_pages": "pages"}
    return {source: str(tmp_path / folder) for source, folder in names.items()}


def test_records_keep_fields_file_and_place(spark, files, tmp_path):
    tables = imports.run_import(spark, files, str(tmp_path / "out"))
    read = lambda name, *columns: [tuple(r) for r in tables.read(name).orderBy("file", "place").select(*columns).collect()]
    assert read("title_basics", "tconst", "primaryTitle", "genres", "place") == [
        ("tt0", '"open', None, 1), ("tt1", " pad ", None, 2), ("tt2", "a,b", None, 3), ("tt3", "\\N", None, 4), ("tt4", "", None, 5)
    ]
    assert read("title_ratings", "tconst", "numVotes") == [("tt1", "7"), (None, "8")]
    assert read("ranked_lists", "rank", "tconst", "title", "place") == [("1", "tt1", 'A "b", c', 1), ("2", "tt2", "", 2), ("1", " tt3", None, 1), ("2", "tt4", None, 2)]
    assert read("api_pages", "payload") == [('{"data": {}}',), ("{\n}\n",)]
    assert [r.tconst for r in imports.first_records(tables, "title_basics", 2).collect()] == ["tt0", "tt1"]


def test_missing_files_are_named_before_reading(spark, files, tmp_path):
    files |= {"ranked_lists": str(tmp_path / "nowhere"), "api_pages": str(tmp_path / "*.none")}
    with pytest.raises(imports.MissingFiles, match="ranked_lists.*api_pages"):
        imports.run_import(spark, files, str(tmp_path / "none"))
    assert not (tmp_path / "none").exists()


def test_places_in_a_file_of_many_blocks(spark, tmp_path):
    lines = [f"tt{i}" for i in range(20_000)]
    (tmp_path / "long.tsv").write_text("tconst\n" + "\n".join(lines) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        found = imports.read_records(spark, str(tmp_path / "long.tsv"), ("tconst",), imports.tab_fields).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert {r.place: r.tconst for r in found} == dict(enumerate(lines, 1))


def test_numbers_by_group_and_order(spark):
    draw = random.Random(2)
    # One group, made up for the test, has most rows.
    rows = [("hot" if i % 9 else draw.choice(["a", None]), draw.randrange(50), i) for i in range(5000)]
    found = numbered(spark.createDataFrame(rows, "list string, score int, id int").repartition(9), "n", [F.desc("score"), F.col("id")], ("list",)).collect()
    assert len(found) == 5000
    for group in ("hot", "a", None):
        own = sorted((r for r in rows if r[0] == group), key=lambda r: (-r[1], r[2]))
        assert [r.id for r in sorted((r for r in found if r.list == group), key=lambda r: r.n)] == [r[2] for r in own]
        assert sorted(r.n for r in found if r.list == group) == list(range(1, len(own) + 1))
