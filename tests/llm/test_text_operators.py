"""Text operators against brute-force versions on small made-up tables with odd rows."""

from __future__ import annotations

import os
import random
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from screenstat.llm import chat, components, decontaminate, licences, lines, mixing, passages, quality, similarity, substrings, tokens

WORD = "[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Texts made up for the tests: copies, near copies, shared passages, odd rows."""
    draw = random.Random(4)
    prose = lambda n: " ".join(draw.choice("alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi pi rho".split()) + str(draw.randrange(40)) for _ in range(n))
    base, shared = prose(120), prose(60)
    out: dict[int, str | None] = {1: base, 2: base, 3: base.replace("alpha", "omega", 1), 4: shared + "\n" + prose(80), 5: prose(50) + "\n" + shared}
    out |= {6: None, 7: "", 8: "  \n ", 9: "a" * 1500, 10: "short text", 11: "Short  text", 12: "ab" * 700 + " é€ " * 50, 13: prose(9000) + " " + shared}
    out |= {20 + i: prose(draw.randrange(1, 200)) for i in range(20)}
    return out


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "x", f"host{i % 3}" if i % 5 else None) for i, t in texts.items()]
    # Columns whose names the operators use themselves, and a row without an id.
    return spark.createDataFrame([*rows, (None, "no id", "x", "host1")], "doc_id long, text string, home string, source string").withColumn("component", F.lit(1))


def test_repeated_strings(documents, texts):
    raw = {i: (t or "").encode() for i, t in texts.items()}
    seen: dict[bytes, int] = {}
    for t in raw.values():
        for a in range(len(t) - 399):
            seen[t[a : a + 400]] = seen.get(t[a : a + 400], 0) + 1
    expected = {}
    for i, t in raw.items():
        gone = bytearray(len(t))
        for a in range(len(t) - 399):
            if seen[t[a : a + 400]] > 1:
                gone[a : a + 400] = b"\1" * 400
        expected[i] = (len(t), sum(gone), len(re.findall(b"\1+", bytes(gone))), bytes(c for c, g in zip(t, gone) if not g))
    found = substrings.remove_repeated_strings(documents).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == expected
    assert sum(x[1] for x in expected.values()) > 1000


def test_sorting_suffixes_takes_little_memory():
    data = np.random.default_rng(3).integers(0, 256, 4_000_000, np.uint8)
    data[3_000_000:3_000_500] = data[1_000_000:1_000_500]
    starts = np.arange(0, len(data) - 400, 50)
    tracemalloc.start()
    found = substrings.repeated_suffixes(data, starts, 400)
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert sorted(found) == [1_000_000, 1_000_050, 1_000_100, 3_000_000, 3_000_050, 3_000_100]
    assert most < 20 * len(data)


@pytest.mark.parametrize("length", [13, 50])
def test_repeated_passages(documents, texts, length):
    words = {i: re.findall(WORD, t or "") for i, t in sorted(texts.items())}
    first: dict[tuple, int] = {}
    for i, w in words.items():
        for a in range(len(w) - length + 1):
            first.setdefault(tuple(w[a : a + length]), i)
    expected = {}
    for i, w in words.items():
        gone = {b for a in range(len(w) - length + 1) if first[tuple(w[a : a + length])] < i for b in range(a, a + length)}
        expected[i] = (len(w), len(gone), " ".join(x for b, x in enumerate(w) if b not in gone))
    found = passages.remove_repeated_passages(documents, length).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found} == expected
    assert expected[2][1] and expected[5][1]


def test_near_duplicates(documents, texts):
    sets = {}
    for i, t in texts.items():
        w = re.findall(WORD, (t or "").lower())
        sets[i] = {tuple(w[a : a + 5]) for a in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {k: new if v == old else v for k, v in root.items()}
    found = similarity.similar_documents(documents).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), root[i]) for i in sets}
    assert root[3] == 1


def test_quality_counts(documents, texts):
    found = {r.doc_id: r for r in quality.judge_quality(documents).collect()}
    assert found.keys() == texts.keys()
    for i, t in texts.items():
        words = re.findall(WORD, t or "")
        assert (found[i].n_words, found[i].word_chars) == (len(words), sum(map(len, words)))
        assert not (found[i].base_failed and found[i].kept)
    assert found[6].base_failed and found[4].kept


def test_junk_goes_on_any_host(spark):
    # Texts made up for the test: clean ones, ones just beyond the limit for symbols, junk full of symbols, Chinese without spaces.
    draw = random.Random(6)
    prose = lambda marks: " ".join("".join(draw.choices("abcdefgh", k=5)) + "#" * (i < marks) for i in range(100))
    rows = [(i, prose(0), "clean") for i in range(200)] + [(1000 + i, prose(15), "odd") for i in range(200)]
    rows += [(500, prose(15), "clean"), (501, prose(60), "clean"), (502, "\n".join("\u4e2d\u6587" * (30 + i) for i in range(30)), "clean")]
    rows += [(503, " ".join("".join(draw.choices("abcdefgh", k=80)) for _ in range(30)), "clean"), (1500, prose(0), "odd")]
    found = quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r.doc_id for r in found.where("not kept").collect()} == {501, 503, *range(1000, 1200)}


def test_a_hosts_only_page_is_judged_by_the_average_host(spark):
    """Texts made up for the test; a tenth of them just breaks the symbol rule."""
    draw = random.Random(9)
    prose = lambda marks: " ".join("".join(draw.choices("abcdefgh", k=5)) + "#" * (i < marks) for i in range(100))
    texts = [(i, prose(11 if i % 10 == 0 else 0)) for i in range(600)]
    for hosts in (600, 299, 4):
        rows = [(i, t, f"host{(i // 10 if hosts == 4 else i) % hosts}") for i, t in texts]
        found = quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, source string"))
        assert found.where("kept").count() == 600, hosts


def test_prior_weight():
    draw = random.Random(1)
    for alpha, beta in ((2.0, 18.0), (0.5, 2.0)):
        hosts = [(n, sum(draw.random() < p for _ in range(n))) for n, p in ((draw.choice([1, 2, 5, 40]), draw.betavariate(alpha, beta)) for _ in range(20000))]
        weight = quality.prior_weight(len(hosts), sum(n for n, _ in hosts), sum(n * n for n, _ in hosts), sum(c for _, c in hosts), sum(c * c / n for n, c in hosts))
        assert weight == pytest.approx(alpha + beta, rel=0.15)
    assert quality.prior_weight(50, 50, 50, 5, 5) == 1000


def test_quality_counts_match_plain_counting(spark, documents, texts):
    symbols, found = set("#*$%&|<>"), quality.judge_quality(documents).collect()
    for r in found:
        text = texts[r.doc_id] or ""
        words = re.findall(WORD, text)
        windows = [tuple(words[a : a + 5]) for a in range(len(words) - 4)]
        counts = {w: windows.count(w) for w in set(windows)} if len(windows) < 500 else {w: 1 for w in windows}
        again = {b for a, w in enumerate(windows) if counts[w] > 1 for b in range(a, a + 5)}
        lines = [line for line in text.split("\n") if re.search(WORD, line)]
        expected = (len(words), sum(map(len, words)), sum(c in symbols for c in text), len(lines) - len(set(lines)), len(again))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, r.doc_id
        assert r.base_failed == (len(words) < 10 or 100 * len(again) > 20 * len(words))


def test_benchmark_matches_reordered_passages(spark, documents, texts):
    item = texts[4].split()[:40]
    moved = " ".join(texts[20 + 3].split()[:5] + item[20:] + ["between"] + item[:20])
    docs = documents.select("doc_id", "text").unionAll(spark.createDataFrame([(99, moved)], "doc_id long, text string"))
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (None, "x"), (9, "one two")], "item_id long, text string")
    found = decontaminate.benchmark_matches(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.n_covered) for r in found} == {(4, 7, 40), (5, 7, 40), (13, 7, 40), (99, 7, 40)}
    assert decontaminate.benchmark_matches(docs, benchmark.limit(0)).count() == 0


def test_tiles_match_plain_greedy_tiling():
    """Made-up texts of few words, so that runs repeat, overlap and tie."""
    draw = random.Random(11)
    for _ in range(300):
        item, text = ([draw.randrange(draw.choice([2, 3, 9])) for _ in range(draw.randrange(1, n))] for n in (40, 80))
        expected, used, seen = [], set(), set()
        while True:
            runs = []
            for i in range(len(item)):
                for j in range(len(text)):
                    n = 0
                    while i + n < len(item) and j + n < len(text) and item[i + n] == text[j + n] and i + n not in used and j + n not in seen:
                        n += 1
                    runs.append((-n, i, j))
            n, i, j = min(runs)
            if -n < 5:
                break
            expected.append((i, j, -n))
            used |= set(range(i, i - n))
            seen |= set(range(j, j - n))
        windows = {tuple(item[i : i + 5]) for i in range(len(item) - 4)}
        places = [j for j in range(len(text) - 4) if tuple(text[j : j + 5]) in windows]
        codes = np.random.default_rng(1).integers(1, 2**63, 10, dtype=np.uint64)
        assert decontaminate.greedy_tiles(codes[item], codes[text], places, 5) == expected


def test_an_item_of_one_repeated_word(spark):
    docs = spark.createDataFrame([(1, "la " * 50_000), (2, "la la " * 3), (3, "other words")], "doc_id long, text string")
    found = decontaminate.benchmark_matches(docs, spark.createDataFrame([(1, "la " * 5000), (2, "la " * 7)], "item_id long, text string")).collect()
    assert sorted(tuple(r) for r in found) == [(1, 1, 5000, 5000, 1), (1, 2, 7, 7, 1), (2, 2, 7, 6, 1)]


def test_token_round_trip(spark, documents, texts, scratch):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = os.path.join(scratch, "token-blocks")
    tokens.write_tokens(documents, path, file, 2)
    encode, start = Tokenizer.from_file(file).encode, 0
    found = {r.doc_id: r for r in tokens.read_tokens(spark, path).collect()}
    assert found.keys() == texts.keys()
    for i in sorted(texts):
        ids = [*encode(texts[i] or "", add_special_tokens=False).ids, 2]
        assert (found[i].start, found[i].n_tokens) == (start, len(ids))
        assert bytes(found[i].ids) == b"".join(x.to_bytes(4, "little") for x in ids)
        start += len(ids)
    block = spark.read.parquet(path).where("n_tokens > 1000").first()
    levels = [row.asDict() for row in block.levels]
    everything = tokens.decoded(levels)
    assert all(tokens.id_at(levels, p) == everything[p] for p in range(0, len(everything), 37))


def test_mixing_respects_balance_and_repeats(spark):
    rows = [(i, "word " * 50, "big" if i % 10 else "small") for i in range(1000)] + [(2000, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    used = {r.source: r.n for r in mixing.mix_sources(docs, balance=1.0, most_repeats=3.0).groupBy("source").agg(F.sum("n_tokens").alias("n")).collect()}
    assert used["small"] == pytest.approx(3 * 5000, rel=0.02)
    assert used["big"] == pytest.approx(35000, rel=0.02)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_balancing_keeps_every_document(spark):
    # One source has a third of all words, twenty others have the rest.
    rows = [(i, "word " * 50, "big" if i < 500 else f"small{i % 20}") for i in range(1500)]
    used = corpus_pipeline.balance_sources(spark, spark.createDataFrame(rows, "doc_id long, text string, source string"), "")
    uses = {r.doc_id: r["count"] for r in used.groupBy("doc_id").count().collect()}
    assert uses.keys() == set(range(1500))
    assert {uses[i] for i in range(500)} == {1}
    assert 2 <= min(uses[i] for i in range(500, 1500)) and max(uses.values()) <= 4


def test_repeated_documents_are_written_once(spark):
    rows = [(1, "one two"), (2, None), (1, "one two"), (3, "three"), (1, "one two"), (1, "another text under the same id")]
    found = corpus_pipeline.write_token_ids(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((r.doc_id, r.epoch) for r in found) == [(1, 1), (1, 1), (1, 2), (1, 3), (2, 1), (3, 1)]
    places = {(r.doc_id, r.start, r.n_tokens, r.ids_crc32) for r in found}
    assert len(places) == 4 and max(start + n for _, start, n, _ in places) == sum(n for _, _, n, _ in places)
    turns = [r.turn for r in found if r.doc_id == 1]
    assert len(set(turns)) == 3


def test_sources_without_words_stay(spark):
    rows = [(1, "some words", "a"), (2, None, "b"), (3, " ", "b"), (4, "", None)]
    used = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), use_all=True).collect()
    assert sorted((r.doc_id, r.source, r.epoch) for r in used) == [(1, "a", 1), (2, "b", 1), (3, "b", 1), (4, None, 1)]


def test_later_line_runs_go(spark):
    rows = [(1, "a\nb\nc\nd\ne"), (2, "x\nb\nc\nd\ne\ny"), (3, "b\nx"), (4, None), (5, ""), (6, "p\nq\nr\ns\np\nq\nr\ns")]
    found = {r.doc_id: (r.n_removed, r.kept_text) for r in lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: (0, "a\nb\nc\nd\ne"), 2: (4, "x\ny"), 3: (0, "b\nx"), 4: (0, None), 5: (0, ""), 6: (4, "p\nq\nr\ns")}


def test_long_repeats_of_few_lines_go(spark):
    # Paragraphs made up for the test.
    long, other, half, rest = ("".join(random.Random(i).choices("abcdefg ", k=n)).strip() + "." for i, n in enumerate((300, 300, 70, 70)))
    rows = [(1, long), (2, f"{half}\n{rest}\nend"), (3, f"new\n{long} \n{half}\nmore"), (4, f"{half}\n{rest}"), (5, long), (6, "short"), (7, "short"), (8, "short\nnew")]
    rows += [(9, f"{other}\nx\n{other}"), (10, " \n"), (11, " \n"), (12, f"{half}\nsolo"), (13, f"{long}\n{other}\ny")]
    found = {r.doc_id: (r.n_removed, r.kept_text) for r in lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    changed = {3: (1, f"new\n{half}\nmore"), 4: (2, ""), 5: (1, ""), 7: (1, ""), 9: (1, f"{other}\nx"), 13: (2, "y")}
    assert found == {i: (0, t) for i, t in rows} | changed


def test_copies_of_a_text_of_many_lines(spark):
    text = "\n".join(f"line {i * 7919 % 100003}" for i in range(100_000))
    rows = [(1, text), (2, text), (3, "new\n" + text + "\nend")]
    found = {r.doc_id: r for r in lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (found[1].n_removed, found[2].n_removed, found[3].n_removed) == (0, 100_000, 100_000)
    assert found[1].kept_text == text and found[2].kept_text == "" and found[3].kept_text == "new\nend"


def test_snapshots_collapse(spark):
    # Chat turns made up for the test; 2 is an early snapshot of 1, 3 a copy of it.
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (1, 1, "assistant", "hello"), (2, 0, "user", "hi"), (3, 0, "user", "hi"), (3, 1, "assistant", "hello"), (4, 0, "user", None)]
    found = chat.render_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), "%s: %s\n").collect()
    assert {r.conv_id: r.text for r in found} == {1: "user: hi\nassistant: hello\n", 4: "user: \n"}


def test_maximal_conversations_match_plain_search(spark):
    """Chat turns made up for the test: few texts, so that many are prefixes, and one very long chat with a snapshot."""
    draw = random.Random(2)
    chats = {i: [draw.choice(["a", "b"]) for _ in range(draw.randrange(1, 7))] for i in range(80)}
    chats |= {900: [str(i) for i in range(20_000)], 901: [str(i) for i in range(19_999)]}
    rows = [(i, n, "user", t) for i, texts in chats.items() for n, t in enumerate(texts)]
    found = {r.conv_id for r in chat.maximal_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).select("conv_id").collect()}
    inner = lambda i, t: any(o[: len(t)] == t and (len(o) > len(t) or k < i) for k, o in chats.items() if k != i)
    assert found == {i for i, t in chats.items() if not inner(i, t)}


def test_licence_families(spark, documents):
    notices = [(100, "intro\nReleased under the MIT License."), (101, "Licensed under the Apache License, Version 2.0."), (102, "No license needed to drive here."), (103, None)]
    docs = documents.select("doc_id", "text").unionAll(spark.createDataFrame(notices, "doc_id long, text string"))
    assert {(r.doc_id, r.paragraph, r.family) for r in licences.find_licences(docs).collect()} == {(100, 1, "mit"), (101, 0, "apache"), (102, 0, "unknown")}


def test_wrapped_and_short_licence_notices(spark, documents):
    # Usual notices, as headers and short names have them, and prose made up for the test.
    header = "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\nthe Free Software Foundation, either version 3 of the License, or\n(at your option) any later version."
    comment = "/*\n * Licensed under the Apache License, Version 2.0 (the \"License\");\n * you may not use this file except in compliance with the License.\n */\nint main() {}"
    expected = {"gpl": [header, "\n".join("# " + x for x in header.split("\n")), "GNU GPL v2 or later", "Distributed under the GPL, version 3"], "cc-by": ["CC BY 4.0"], "cc-by-nc": ["Text: CC BY-NC 4.0"], "apache": [comment], "mit": ["x\n\nMIT License\n"]}
    rows = [(f, t) for f, texts in expected.items() for t in texts]
    prose = ["Er kam mit dem Zug und ging mit ihr nach Hause.", "The commons are open to all.", "An apache helicopter flew by.", "", None]
    docs = spark.createDataFrame([*((1000 + i, t) for i, (_, t) in enumerate(rows)), *((2000 + i, t) for i, t in enumerate(prose))], "doc_id long, text string")
    found = {}
    for r in licences.find_licences(docs, licences.train(documents.select("doc_id", "text").unionAll(docs.where("doc_id >= 2000")))).collect():
        found.setdefault(r.doc_id, set()).add(r.family)
    assert found.keys() == {1000 + i for i in range(len(rows))}
    assert [found[1000 + i] - {"unknown"} for i in range(len(rows))] == [{f} for f, _ in rows]
    assert licences.find_licences(docs.limit(0)).count() == 0


def test_licence_model_learns_from_every_ordinary_paragraph(spark):
    # Prose made up for the test: which paragraphs come first must not matter.
    rows = [(i, f"the story of number {i} goes on\nand ends here {i}") for i in range(200)]
    models = [licences.train(spark.createDataFrame(r, "doc_id long, text string"), ordinary=20) for r in (rows, rows[::-1])]
    weights = [m.classifier.coefficientMatrix.toArray() for m in models]
    assert abs(weights[0] - weights[1]).max() < 1e-3
    assert models[0].least == pytest.approx(models[1].least, abs=1e-3)


def test_empty_table(spark, documents):
    none = documents.limit(0)
    for operator in (substrings.remove_repeated_strings, passages.remove_repeated_passages, similarity.similar_documents, quality.judge_quality, lines.remove_repeated_lines):
        assert operator(none).count() == 0


def test_connected_components(spark):
    draw = random.Random(5)
    # Made-up graphs: a long path, a hub, a ring, random links, repeats and a link of a node to itself.
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(200 + i, 200 + (i + 1) % 9) for i in range(9)]
    edges += [(draw.randrange(300, 400), draw.randrange(300, 400)) for _ in range(60)] + [(1, 0), (500, 500)]
    root = {n: n for e in edges for n in e if e[0] != e[1]}
    for _ in root:
        for a, b in edges:
            if a != b:
                root[a] = root[b] = min(root[a], root[b])
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted((r.node, r.component) for r in found) == sorted(root.items())
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
