"""Shards, periodic runs and integer k-means against plain computations. All texts and vectors are made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from tarmac.llm import centroids, periodic_runs, shards

WORD = re.compile("[^\x20\x09-\x0D]+")


def _least_capacity(sizes, count):
    """The smallest capacity by trying every one."""
    capacity = max([-(-sum(sizes) // count), *sizes])
    while True:
        filled, used = 0, 1
        for size in sizes:
            filled, used = (size, used + 1) if filled + size > capacity else (filled + size, used)
        if used <= count:
            return capacity
        capacity += 1


@pytest.mark.parametrize("ranges", [4, 4096])
@pytest.mark.parametrize("copies", [1, 400])
def test_no_smaller_capacity_holds_all_groups(spark, ranges, copies):
    rng = random.Random(copies)
    texts = [None, "", *["é" * rng.randrange(90) for _ in range(60)]] + ["copied text"] * copies
    documents = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, shard string")
    rows = shards.sharded(documents, 5, ranges).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    home, loads, slots = {}, Counter(), defaultdict(list)
    for r in rows:
        text = texts[r["doc_id"]] or ""
        assert r["size"] == len(text.encode()) + 1 and home.setdefault(text, r["shard"]) == r["shard"]
        loads[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) == set(range(5))

    hashes = documents.selectExpr("coalesce(text, '') t", "shiftrightunsigned(xxhash64(coalesce(text, '')), 1) h")
    groups = Counter()
    for t, h in hashes.collect():
        groups[h] += len(t.encode()) + 1
    best = _least_capacity([groups[h] for h in sorted(groups)], 5)
    assert max(loads.values()) <= best
    sizes = spark.createDataFrame(list(groups.items()), "text_hash long, size long")
    assert shards.shard_cuts(sizes, 5, ranges)[1] == best


def test_shards_of_few_repeated_and_no_rows(spark):
    schema = "doc_id long, text string"
    assert shards.sharded(spark.createDataFrame([], schema)).count() == 0
    rows = shards.sharded(spark.createDataFrame([(1, "x"), (1, "x"), (None, None)], schema)).collect()
    assert sorted(r["slot"] for r in rows if r["doc_id"] == 1) == [0, 1] and len(rows) == 3


def _runs(words):
    """Every lag at every place."""
    found = {}
    for lag in range(1, len(words) // 4 + 1):
        start = 0
        while start + lag < len(words):
            end = start
            while end + lag < len(words) and words[end] == words[end + lag]:
                end += 1
            if end > start and end + lag - start >= max(6, 4 * lag):
                found.setdefault((start, end + lag), lag)
            start = max(end, start + 1)
    return sorted((s, e - s, p) for (s, e), p in found.items())


@pytest.mark.parametrize("short_lags", [2, 32])
def test_runs_equal_those_of_a_full_search(spark, monkeypatch, short_lags):
    monkeypatch.setattr(periodic_runs, "SHORT_LAGS", short_lags)
    rng = random.Random(5)
    texts = [None, "", " \n", "a a a a a a", "a a a a a", "a b a b a b a b", "\ta  b\n"]
    for _ in range(150):
        words, kinds = [], rng.choice([1, 2, 4, 60])
        while len(words) < 80:
            block = [f"é{rng.randrange(kinds)}" for _ in range(rng.choice([1, 2, 5, 40]))]
            words += block * rng.choice([1, 4, 6]) + block[: rng.randrange(len(block) + 1)]
            words += [f"w{rng.randrange(kinds)}" for _ in range(rng.randrange(9))]
        texts.append(rng.choice([" ", "\r\n"]).join(words) + rng.choice(["", " "]))
    for text, found in zip(texts, periodic_runs._analysed(pa.array(texts)).to_pylist()):
        words = WORD.findall(text or "")
        expected = _runs(words)
        assert [tuple(run.values()) for run in found["runs"]] == expected
        dropped = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert found["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_run_digests(spark):
    texts = [None, "so a b a b a b a b x x x x x x x x y", "one two"]
    documents = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    empty, looped, plain = sorted(periodic_runs.run_digests(documents).collect())
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(empty) == (0, 0, None, None, None, None, digest(""), digest(""))
    assert tuple(looped) == (1, 2, 9, 8, 1, 8000, digest("1,8,2\n9,8,1\n"), digest("so a b x y"))
    assert tuple(plain)[1:3] == (0, None) and plain["collapsed_sha256"] == digest("one two")
    assert periodic_runs.run_digests(documents.limit(0)).count() == 0


def test_clusters_equal_a_plain_computation(spark):
    rng = random.Random(2)
    rows = [(i, [rng.uniform(-1, 1) + 2 * (i % 3) for _ in range(3)]) for i in range(90)]
    odd = [(100, None), (101, [1.0, 2.0]), (102, [1.0, None, 2.0]), (103, [1.0, math.inf, 2.0]), (104, [math.nan] * 3), (105, [1e30] * 3)]
    rows += [rows[0], rows[1]]
    table = spark.createDataFrame([(i, v, "clash") for i, v in rows + odd], "vec_id long, embedding array<double>, x string")
    found, centers = centroids.centroid_clusters(table, clusters=4, rounds=6, dimensions=3)

    whole = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows]
    order = sorted(whole, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    expected = [v for _, v in order[:4]]
    distance = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    nearest = lambda v: min((distance(v, c), k) for k, c in enumerate(expected))
    for _ in range(6):
        members = defaultdict(list)
        for _, v in whole:
            members[nearest(v)[1]].append(v)
        expected = [[sum(x) // len(members[k]) for x in zip(*members[k])] if members[k] else c for k, c in enumerate(expected)]
    assert centers == expected
    assert sorted(map(tuple, found.collect())) == sorted((i, *nearest(v)[::-1]) for i, v in whole)


def test_clusters_of_no_vectors(spark):
    table = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    found, centers = centroids.centroid_clusters(table)
    assert found.count() == 0 and centers == []
