"""Prefix tries, exact search and importance resampling, against brute-force versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starweave.llm import prefix_trie
from starweave.llm.exact_search import nearest_by_product
from starweave.llm.importance_resampling import long_checksum, resample
from starweave.llm.prefix_trie import shared_prefixes

#: Columns whose names the operators use themselves.
CLASHING = {"id": 1, "key": "x", "n": 2, "depth": 3, "lane": 4, "kind": 5, "_rank": 6, "v": 7, "rank": 8}


def table(spark, rows, schema):
    return spark.createDataFrame(rows, schema).withColumns({name: F.lit(value) for name, value in CLASHING.items()})


# --- shared prefixes -------------------------------------------------------------------

@pytest.fixture(scope="module")
def chats():
    """Made-up chat turns: shared and repeated prefixes, one long conversation, nulls and ties."""
    draw = random.Random(3)
    rows = []
    for conv in range(120):
        start = draw.choice([["hi"], ["hi", "yes", "no"], ["hi", "yes", "no", "why", "so"], ["é"], []])
        texts = start + [draw.choice("ab") for _ in range(draw.randrange(5))]
        rows += [(conv, turn, "user" if turn % 2 else "bot", text) for turn, text in enumerate(texts)]
    rows += [(500 + k, turn, "bot", "same") for k in range(3) for turn in range(300 + 40 * k)]
    return [*rows, (600, None, None, "late"), (600, 0, "bot", None), (601, None, None, "late"), (601, 4, "bot", ""),
            (None, 0, "bot", "hi")]


def nodes_of(conversations):
    """Every node's figures from lists of (role, text) by id."""
    members, below = defaultdict(list), defaultdict(set)
    for conv in sorted(conversations):
        turns = conversations[conv]
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
            if d:
                below[tuple(turns[:d - 1])].add(tuple(turns[:d]))
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        leaves[node] = sum(leaves[k] for k in below[node]) or 1
        saved[node] = own + sum(saved[k] for k in below[node])
    return sorted(
        (ids[0], len(node), members[node[:-1]][0] if node else -1, len(ids), len(below[node]), leaves[node], saved[node],
         hashlib.sha256(",".join(str(c) for c in ids if len(conversations[c]) == len(node)).encode()).hexdigest())
        for node, ids in members.items())


@pytest.mark.parametrize("trie_turns", [prefix_trie.TRIE_TURNS, 1])
def test_shared_prefixes_equal_brute_force(spark, chats, trie_turns):
    """Also with a trie for each conversation, so that all sharing is found by merging."""
    turns = table(spark, chats, "conv_id long, turn long, role string, text string").repartition(5)
    ids = table(spark, [(1,), (700,), (None,)], "conv_id long")
    got = shared_prefixes(turns, ids, trie_turns=trie_turns).fillna(-1, ["parent_conv_id"]).collect()
    conversations = {1: [], 700: []}
    for conv, turn, role, text in sorted(chats[:-1], key=lambda r: (r[0], r[1] is not None, r[1])):
        conversations.setdefault(conv, []).append((role or "", text or ""))
    assert sorted(tuple(r) for r in got) == nodes_of(conversations)


def test_shared_prefixes_of_an_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert shared_prefixes(turns).count() == 0


def test_two_fattest_depth():
    for low in range(40):
        for high in range(low + 1, 40):
            best = max(range(low + 1, high + 1), key=lambda d: d & -d)
            assert prefix_trie.two_fattest(low, high) == best


# --- exact search ----------------------------------------------------------------------

def test_search_equals_brute_force(spark):
    draw = np.random.default_rng(8)
    vectors = [[float(x) for x in draw.normal(size=12) * (draw.random(12) < share)]
               for share in [0.2] * 150 + [1.0] * 150]
    vectors += [vectors[0]] * 40 + [vectors[1][:5], []]  # ties, and arrays of other lengths
    rows = [*enumerate(vectors), (3, vectors[9]), (900, None), (901, [1.0, None]), (902, [math.nan]),
            (903, [math.inf]), (None, [1.0])]
    given = table(spark, rows, "vec_id long, embedding array<double>").repartition(4)
    got = nearest_by_product(given.where("vec_id % 10 = 0"), given, k=7).collect()
    known = [(i, [math.floor(1024 * x) for x in v]) for i, v in [*enumerate(vectors), (3, vectors[9])]]
    want = []
    for query, own in known:
        if query % 10 == 0:
            scores = sorted((-sum(a * b for a, b in zip(own, v, strict=False)), i) for i, v in known if i != query)
            want += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:7], 1)]
    assert sorted(tuple(r) for r in got) == sorted(want)


def test_search_with_few_or_no_candidates(spark):
    given = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<double>")
    got = nearest_by_product(given, given, k=10).collect()
    assert sorted(tuple(r) for r in got) == [(0, 1, 1, 2 << 20), (1, 1, 0, 2 << 20)]
    assert nearest_by_product(given, given.limit(0)).count() == nearest_by_product(given.limit(0), given).count() == 0


# --- importance resampling -------------------------------------------------------------

def runs(text):
    words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_resampling_equals_brute_force(spark):
    draw = random.Random(4)
    words = [f"w{i}" for i in range(90)] + ["É", "日本", "A-b", "x" * 300, "ÀÉ"]
    docs = [(i, " ".join(draw.choice(words) for _ in range(draw.randrange(60)))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, "?!"), (303, docs[5][1]), (303, docs[5][1]), (304, "y" * 700_000 + " z z " + "q" * 5000)]
    target = [(" ".join(draw.choice(words[:30]) for _ in range(50)),) for _ in range(20)] + [(None,)]
    got = resample(table(spark, [*docs, (None, docs[0][1])], "doc_id long, text string").repartition(3),
                   table(spark, target, "text string"), percent=10).collect()

    bucket = lambda run: zlib.crc32(run.encode()) % 10_000
    here = Counter(bucket(r) for _, text in [*docs, docs[0]] for r in runs(text)[1])
    there = Counter(bucket(r) for text, in target for r in runs(text)[1])
    s, t = here.total() + 10_000, there.total() + 10_000
    want = []
    for i, text in docs:
        n, found = runs(text)
        weight = sum(math.floor(1000 * math.log((there[b] + 1) * s / ((here[b] + 1) * t))) for b in map(bucket, found))
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        want.append([i, len(found), weight, score, None, n])
    able = sorted((w for w in want if w[5] >= 20), key=lambda w: (-w[3], w[0]))
    for rank, row in enumerate(able[:len(able) // 10], 1):
        row[4] = rank
    assert sorted((tuple(r) for r in got if r.doc_id is not None), key=repr) == sorted((tuple(w[:5]) for w in want), key=repr)
    without_id = next(r for r in got if r.doc_id is None)
    assert without_id.n_features == want[0][1] and without_id.score is None and without_id["rank"] is None


def test_resampling_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert resample(docs.limit(0), docs).count() == 0
    assert [r.n_features for r in resample(docs, docs.limit(0)).collect()] == [3]


def test_long_checksum_equals_crc32():
    draw = np.random.default_rng(2)
    for size in (0, 1, 255, 256, 257, 1023, 70_001):
        data = draw.integers(0, 256, size, dtype=np.uint8)
        if size:
            assert long_checksum(data) == zlib.crc32(data.tobytes())
