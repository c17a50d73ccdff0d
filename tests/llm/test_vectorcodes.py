"""Vector codes against plain integer arithmetic."""

from __future__ import annotations

import math
import random

import pytest

from screenstat.llm import vectorcodes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def brute(vectors: list[tuple[int, list[float]]], parts: int, entries: int, rounds: int):
    whole = [[math.floor(4096 * x) for x in v] for _, v in vectors]
    width = len(whole[0]) // parts
    codes, errors, books = [""] * len(whole), [0] * len(whole), []
    for p in range(parts):
        own = [tuple(v[p * width : (p + 1) * width]) for v in whole]
        book = [x for _, x in sorted(zip([i for i, _ in vectors], own))[:entries]]
        apart = lambda x, e: sum((a - b) ** 2 for a, b in zip(x, e))
        nearest = lambda x: min(range(len(book)), key=lambda k: (apart(x, book[k]), k))
        for _ in range(rounds):
            at = [nearest(x) for x in own]
            for k in set(at):
                members = [x for x, i in zip(own, at) if i == k]
                book[k] = tuple(sum(column) // len(members) for column in zip(*members))
        for i, x in enumerate(own):
            codes[i] += f"{nearest(x):02x}"
            errors[i] += apart(x, book[nearest(x)])
        books.append(book)
    return {i: (c, e) for (i, _), c, e in zip(vectors, codes, errors)}, books


@pytest.mark.parametrize("n", [5, 300])
def test_codes_match_plain_arithmetic(spark, n):
    draw = random.Random(n)
    single = lambda: draw.randrange(-9000, 9000) / 8192  # exact as a float
    vectors = [(3 * i - 40, [single() for _ in range(16)]) for i in range(n)]
    vectors[2] = (vectors[2][0], vectors[1][1])  # equal vectors, so ties
    odd = [(1, None, 1, ""), (4, [0.5] * 15 + [None], 1, ""), (7, [float("nan")] * 16, 1, ""), (10, [float("inf")] + [0.0] * 15, 1, ""), (13, [1e9] * 16, 1, ""), (9999, [0.5] * 8, 1, "")]
    rows = [(i, v, None if i % 4 else i % 3, "") for i, v in vectors]
    draw.shuffle(rows)
    coded, books = vectorcodes.compress_vectors(spark.createDataFrame(rows + odd, SCHEMA).repartition(5))
    expected, expected_books = brute(vectors, 8, 16, 6)
    assert {r.vec_id: (r.code, r.error) for r in coded.collect()} == expected
    assert [[tuple(e) for e in book.tolist()] for book in books] == expected_books


def test_repeated_and_missing_ids(spark):
    rows = [(1, [0.25] * 8, 1, ""), (1, [0.25] * 8, 1, ""), (None, [0.75] * 8, None, "")]
    coded, books = vectorcodes.compress_vectors(spark.createDataFrame(rows, SCHEMA), rounds=0)
    assert [len(b) for b in books] == [2] * 8
    assert sorted((r.vec_id or 0, r.code, r.error) for r in coded.collect()) == [(0, "00" * 8, 8 * 2048**2), (1, "00" * 8, 0), (1, "00" * 8, 0)]


def test_no_usable_vectors(spark):
    coded, books = vectorcodes.compress_vectors(spark.createDataFrame([(1, None, 1, "")], SCHEMA))
    assert coded.count() == 0 and [b.size for b in books] == [0] * 8


def test_errors_by_label(spark, tmp_path):
    rows = [(i, [i / 64] * 8, None if i % 3 == 0 else i % 2, "") for i in range(40)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    found = vectorcodes.vector_codes(spark, str(tmp_path)).collect()
    label = {r[0]: r[2] for r in rows}
    assert len(found) == 40 and len({r.codebooks_sha256 for r in found}) == 1
    for r in found:
        assert r.label_error == sum(x.error for x in found if label[x.vec_id] == label[r.vec_id])
