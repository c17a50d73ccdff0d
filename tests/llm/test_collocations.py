"""Phrase collocations against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from screenstat.llm import collocations


def brute(rows, longest: int, least: int, top: int) -> set[tuple]:
    counts, words = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall("[^\x20\x09]+", piece)
            words[lang] += len(w)
            counts[lang].update(tuple(w[a : a + k]) for k in range(1, longest + 1) for a in range(len(w) - k + 1))
    out = set()
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = lambda p, q: len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
        ranked = []
        for p, a in found.items():
            if any(inside(p, q) and 100 * b >= 50 * a for q, b in found.items()):
                continue
            score, k = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out |= {(lang, i, p.decode(), -a, l, r, words[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:top], 1)}
    return out


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(8)
    word = lambda: draw.choice(["the", "The", "of", "New", "york", "city", "é", "a b", "x-y"]) if draw.random() < 0.8 else f"w{draw.randrange(30)}"
    text = lambda n: "".join(word() + draw.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", " ; "]) for _ in range(n))
    made = [(i, text(draw.randrange(0, 120)), draw.choice(["en", "de", None, "a\tb", ""])) for i in range(60)]
    return [*made, (90, None, "en"), (91, "", "fr"), (92, " .,\n", None), (None, "the new york city " * 12, "en"), (93, text(20000), "long"), made[0]]


@pytest.mark.parametrize(("longest", "least", "top"), [(3, 10, 2000), (2, 3, 5), (4, 4, 50)])
def test_phrases_match_plain_counting(spark, rows, longest, least, top):
    documents = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, lang string, n int, phrase int").repartition(7)
    found = [tuple(r) for r in collocations.collocations(documents, longest, least, top=top).collect()]
    expected = brute(rows, longest, least, top)
    assert len(found) == len(expected) > 20
    assert set(found) == expected


def test_scores_of_counts_beyond_64_bits(spark, monkeypatch):
    """Counts made up for the test, so large that products of two need over 64 bits."""
    big = 3 * 10**12 + 1
    counts = [("en", "a", 1, big), ("en", "b", 1, big + 5), ("en", "a b", 2, big - 7), ("en", "", 0, 9 * 10**12)]
    monkeypatch.setattr(collocations, "phrase_counts", lambda *_: spark.createDataFrame(counts, "lang string, phrase string, n_words int, n long"))
    (found,) = collocations.collocations(spark.createDataFrame([], "text string, lang string"), 2).collect()
    assert found.score == 1000000 * (big - 7) ** 2 // (big * (big + 5)) == 999999


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0
