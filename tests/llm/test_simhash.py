"""SimHash groups against comparing all fingerprints one by one."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from screenstat.llm import simhash


def brute_fingerprint(text: str | None) -> int:
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[a : a + 3]) for a in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest_reachable(fingerprints: dict[int, int], radius: int) -> dict[int, int]:
    root = {i: i for i in fingerprints}
    changed = True
    while changed:
        changed = False
        for a in root:
            for b in root:
                if root[b] < root[a] and (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius:
                    root[a], changed = root[b], True
    return root


def test_groups_match_brute_force(spark):
    draw = random.Random(5)
    prose = lambda n: " ".join(draw.choice(["alpha", "Beta", "GAMMA", "délta", "É"]) + str(draw.randrange(60)) for _ in range(n))
    base = prose(400)
    # Made-up texts: copies, near copies in a chain, short texts, texts without words, one of many runs.
    texts = {9: base, 2: base, 3: base + " more", 4: "x " + base + " more", 5: None, 6: "", 7: " \n\t", 8: "two words", 10: "two\vwords", 11: "One", 12: prose(30000)}
    texts |= {20 + i: prose(draw.randrange(1, 40)) for i in range(30)}
    rows = [(i, t, 1, "x") for i, t in texts.items()] + [(None, "no id", 1, "x"), (9, base, 1, "x")]
    found = simhash.simhash_groups(spark.createDataFrame(rows, "doc_id long, text string, fingerprint int, node string")).collect()
    prints = {i: brute_fingerprint(t) for i, t in texts.items()}
    root = smallest_reachable(prints, 3)
    assert len(found) == len(texts) + 1
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {i: (f"{prints[i]:016x}", root[i]) for i in texts}
    assert root[9] == 2 and root[7] == 5


@pytest.mark.parametrize(("radius", "part_rows", "file_rows"), [(3, 8192, 64), (3, 7, 64), (1, 8192, 1), (5, 30, 1 << 60)])
def test_links_connect_the_same_fingerprints(spark, monkeypatch, radius, part_rows, file_rows):
    """Whatever the number of files and the size of their parts."""
    monkeypatch.setattr(simhash, "PART_ROWS", part_rows)
    monkeypatch.setattr(simhash, "FILE_ROWS", file_rows)
    draw = random.Random(radius)
    prints = [draw.getrandbits(64) for _ in range(40)]
    for _ in range(260):
        changed = draw.choice(prints)
        for bit in draw.sample(range(64), draw.randrange(1, 7)):
            changed ^= 1 << bit
        prints.append(changed)
    prints = dict(enumerate(sorted(set(prints))))
    rows = [(i, x - (1 << 64) if x >> 63 else x) for i, x in prints.items()]
    links = simhash.near_fingerprints(spark.createDataFrame(rows, "doc_id long, fingerprint long"), radius).collect()
    assert all((prints[r.a] ^ prints[r.b]).bit_count() for r in links)
    root = {i: i for i in prints}
    for _ in prints:
        for r in links:
            root[r.a] = root[r.b] = min(root[r.a], root[r.b])
    assert root == smallest_reachable(prints, radius)


def test_agreeing_masks_miss_no_pair():
    draw = random.Random(1)
    for rows in (10, 10**6, 10**10):
        masks = simhash.agreeing_masks(rows, 3)
        for _ in range(300):
            difference = sum(1 << bit for bit in draw.sample(range(64), 3))
            assert any(not mask & difference for mask in masks)


def test_majority_needs_more_than_half():
    # The first bit is set in three of four hashes, the second in just half of them.
    hashes = np.array([0b11, 0b01, 0b11, 0b00] * 200, np.uint64)
    assert simhash.majority_bits(hashes, np.array([0, 2, 2, 4, 800])).tolist() == [0b01, 0, 0, 0b01]


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.simhash_groups(empty).count() == 0
    assert simhash.simhash_groups(spark.createDataFrame([(4, None)], "doc_id long, text string").withColumn("key", F.lit(1))).collect()[0].component_id == 4
