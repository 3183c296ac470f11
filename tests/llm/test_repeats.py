"""Removal of repeated passages and grouping of near copies, against brute-force versions."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starweave.llm import interval_dedup, metric_join
from starweave.llm.interval_dedup import remove_repeated_bytes
from starweave.llm.line_chunks import remove_repeated_chunks
from starweave.llm.metric_join import join_similar
from starweave.llm.sketch_dedup import remove_repeated_runs

#: Columns whose names the operators use themselves.
CLASHING = {"id": 1, "code": "x", "n": 2, "component": 3, "pivot": 4, "bucket": 5, "pack_id": 6, "row_id": 7}


def table(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return docs.withColumns({name: F.lit(value) for name, value in CLASHING.items()})


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, shared passages, small changes, repeated ids, odd and empty rows."""
    draw = random.Random(5)
    words = [f"w{i}" for i in range(400)] + ["É", "日本", "A"]
    some = lambda n: [draw.choice(words) for _ in range(n)]
    passage, long_one = some(70), some(3000)
    rows = [(1, " ".join(some(30) + passage + some(10))), (2, " ".join(some(5) + passage)),
            (3, " ".join(passage + passage)), (4, None), (5, ""), (6, " \n\t "), (7, "one two"),
            (8, "One  two"), (9, "same " * 200), (10, "same " * 90), (10, "same " * 90),
            (11, " ".join(long_one)), (12, " ".join(long_one[:1500] + ["new"] + long_one[1500:]))]
    for group in range(6):
        base = some(80)
        for copy in range(7):
            changed = list(base)
            for _ in range(draw.randrange(4)):
                changed[draw.randrange(80)] = draw.choice(words)
            rows.append((20 + group + 10 * copy, " ".join(changed)))
    return [*rows, (20, rows[-7][1] + " more"), (20, rows[-7][1])]


def kept_after(rows, size, units, joined):
    """For each row, the units outside every run of ``size`` that also starts under a smaller id."""
    smallest = {}
    split = [(i, units(t)) for i, t in rows]
    for i, found in split:
        for k in range(len(found) - size + 1):
            run = tuple(found[k:k + size])
            smallest[run] = min(i, smallest.get(run, i))
    out = []
    for i, found in split:
        gone = set()
        for k in range(len(found) - size + 1):
            if smallest[tuple(found[k:k + size])] < i:
                gone.update(range(k, k + size))
        kept = [u for k, u in enumerate(found) if k not in gone]
        spans = sum(k - 1 not in gone for k in gone)
        out.append((i, len(found), len(gone), spans, hashlib.sha256(joined(kept)).hexdigest()))
    return sorted(out)


def test_repeated_runs_equal_brute_force(spark, texts):
    got = remove_repeated_runs(table(spark, texts), window=50).collect()
    want = kept_after(texts, 50, lambda t: (t or "").encode().split(), b" ".join)
    assert sorted(tuple(r) for r in got) == [(i, n, gone, sha) for i, n, gone, _, sha in want]
    assert any(r.n_removed for r in got)


def test_repeated_bytes_equal_brute_force(spark, texts):
    got = remove_repeated_bytes(table(spark, texts)).drop("kept").collect()
    assert sorted(tuple(r) for r in got) == kept_after(texts, 50, lambda t: (t or "").encode(), bytes)


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_similar_documents_equal_brute_force(spark, texts, size, percent, monkeypatch):
    monkeypatch.setattr(metric_join, "LINK_ROWS", 3)  # several blocks in a component
    def shingles(text):
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
        return {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()

    sets = [(i, shingles(t)) for i, t in texts]
    linked = lambda a, x, b, y: a != b and x and 100 * len(x & y) >= percent * len(x | y)
    n_links = [sum(bool(linked(a, x, b, y)) for b, y in sets) for a, x in sets]
    component = {i: i for i, _ in sets}
    for a, x in sets:
        for b, y in sets:
            if a < b and linked(a, x, b, y) and component[a] != component[b]:
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
    got = join_similar(table(spark, texts), size, percent / 100).collect()
    assert sorted(tuple(r) for r in got) == sorted(
        (i, len(s), component[i], n) for (i, s), n in zip(sets, n_links, strict=True))
    assert max(n_links) > 2
    assert len(set(component.values())) < len(component) - 5


def test_sketches_never_exceed_the_true_difference():
    draw = np.random.default_rng(3)
    for size in (5, 76, 1500, 5000):
        codes = draw.integers(0, 2**63, size + 40).astype(np.uint64)
        sets = [np.sort(codes[:size]), np.sort(codes[size // 9:size + 40])]
        sizes = np.array([len(s) for s in sets])
        found = metric_join.sketches(np.repeat([0, 1], sizes), np.concatenate(sets), sizes)
        words = metric_join.sketch_words(sizes)
        a, b = metric_join.folded(found.view(np.int64), words, np.full(2, words.min())).reshape(2, -1)
        true = len(np.setxor1d(*sets))
        assert true / 2 < np.bitwise_count(a ^ b).sum(dtype=int) <= true


@pytest.mark.parametrize("min_words", [1, 4, 10])
def test_repeated_lines_equal_brute_force(spark, min_words):
    draw = random.Random(2)
    lines = lambda n: [f"line {draw.random()}" for _ in range(n)]
    shared, two, spaced = lines(40), lines(2), ["a", "", " ", "b"]
    # Made-up texts: long and short shared passages amid other lines, single shared lines, repeated ids.
    rows = [(1, "\n".join(lines(9) + shared + lines(3))), (2, "\n".join(lines(4) + shared)), (3, "\n".join(shared)),
            (3, "\n".join(shared)), (4, None), (5, ""), (6, "\n\n"), (7, "\n\n"), (8, "one line"), (9, "one line"),
            (10, "\n".join(lines(5))), (11, "\n".join(["", *shared, "", ""])),
            (12, "\n".join(lines(3) + shared[7:8] + lines(2) + shared[30:31])), (13, "c\nd"), (13, "e\nc\nd")]
    rows += [(20 + i, "\n".join(lines(i % 3 + 1) + two + lines(2) + [""] + spaced + [""] + lines(1))) for i in range(20)]
    filled = {}
    for i, text in rows:
        at = [k for k, line in enumerate((text or "").split("\n")) if line.strip()]
        filled.setdefault(i, []).append((text, at))
    held, want = set(), []
    for i in sorted(filled):
        new = set()
        for text, at in filled[i]:
            split, gone, passage = (text or "").split("\n"), set(), []
            for a, b in [*zip(at, at[1:], strict=False), (0, -1)]:
                if a < b:
                    new.add(tuple(split[a:b + 1]))
                if a < b and tuple(split[a:b + 1]) in held:
                    passage += range(a, b + 1)
                else:
                    if len(" ".join(split[k] for k in set(passage)).split()) >= min_words:
                        gone.update(passage)
                    passage = []
            if gone and gone.issuperset(at):
                gone.update(range(len(split)))
            want.append((i, text and "\n".join(x for k, x in enumerate(split) if k not in gone), len(gone)))
        held |= new
    docs = table(spark, rows)
    found = remove_repeated_chunks(docs, min_words=min_words)
    assert found.columns == [*docs.columns, "n_removed_lines"]
    got = [(r.doc_id, r.text, r.n_removed_lines) for r in found.collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    removed = {i: n for i, _, n in got}
    assert removed[2] == removed[3] == 40 and removed[11] == 43
    assert all(removed[i] == {1: 6, 4: 2, 10: 0}[min_words] for i in range(21, 40))
    assert not any(removed[i] for i in (1, 5, 6, 7, 8, 9, 10, 12, 13, 20))


def test_closing_brackets_stay(spark):
    """Made-up source code: two functions that only end alike."""
    rows = [(1, "int one() {\n  if (a) {\n    b();\n  }\n}"), (2, "int two() {\n  for (;;) {\n    c();\n  }\n}")]
    assert [(r.doc_id, r.text) for r in remove_repeated_chunks(table(spark, rows)).orderBy("doc_id").collect()] == rows


@pytest.mark.parametrize("remove", [remove_repeated_runs, remove_repeated_bytes, remove_repeated_chunks, join_similar])
def test_empty_table_and_rows_without_id(spark, remove):
    assert remove(table(spark, [])).count() == 0
    # Made-up rows: two without an id, one without a text.
    assert remove(table(spark, [(None, "a b c\nd e f"), (None, None), (1, "a b c\nd e f")])).count() == 3


def test_bytes_around_a_phrase_in_every_text(spark):
    """Made-up texts that hold one phrase of 40 bytes each: its pieces must not meet in one group."""
    draw = random.Random(9)
    some = lambda n: "".join(draw.choice("abcdefgh") for _ in range(n))
    phrase = "(c) the example company, all rights res."
    rows = [(i, some(60) + phrase + some(60)) for i in range(600)]
    rows += [(600 + i, some(9) + rows[i][1][40:130] + some(9)) for i in range(0, 600, 3)]
    got = remove_repeated_bytes(table(spark, rows).repartition(8)).drop("kept").collect()
    assert sorted(tuple(r) for r in got) == kept_after(rows, 50, lambda t: [bytes([b]) for b in t.encode()], b"".join)

    pack = interval_dedup.P._pack([i for i, _ in rows], [t.encode() for _, t in rows])
    found = interval_dedup.pieces(pack, 50)
    assert max(Counter(found.code.tolist()).values()) > interval_dedup.FREQUENT
    split = interval_dedup.single_strings(pack, found, 50)
    assert max(Counter(split.code.tolist()).values()) <= 2
