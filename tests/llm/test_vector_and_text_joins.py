"""Clusters, hard negatives and the document join against brute force, on rows made up here."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import centroids, components, hard_negatives, jaccard_join

VECTORS = "id long, vector array<double>, label int"
ODD = [(9000, None, 1), (9001, [1.0, None] * 32, 1), (9002, [float("nan")] * 64, 1), (9003, [], 1), (9004, [float("inf")] * 64, 2)]


def rows(n, size, spread, seed=0):
    rng = np.random.default_rng(seed)
    around = rng.integers(-spread, spread, (5, size))
    return [(i, (around[i % 5] + rng.integers(-spread, spread + 1, size)).astype(float).tolist(), i % 3) for i in range(n)]


def test_search_equals_all_distances_with_ties():
    rng = np.random.default_rng(0)
    vectors, middles = rng.integers(-3, 4, (500, 16)), rng.integers(-2, 3, (30, 16))
    middles[7] = middles[3]
    matrix = centroids.hadamard(16)
    number, distance = centroids.nearest_centroids(vectors @ matrix.T, middles @ matrix.T)
    every = ((vectors[:, None] - middles[None]) ** 2).sum(axis=2)
    assert (number == every.argmin(axis=1)).all() and (distance == 16 * every.min(axis=1)).all()


@pytest.mark.parametrize("k", [7, 700])
def test_clusters_equal_plain_k_means(spark, k):
    table = rows(400, 64, 20)
    table += table[:3]
    got = centroids.cluster_vectors(spark.createDataFrame(table + ODD, VECTORS), k, 3, "x").collect()
    vectors = np.array([v for _, v, _ in table], dtype=int)
    order = sorted(range(len(table)), key=lambda i: hashlib.sha256(f"x:{table[i][0]}".encode()).hexdigest())
    middles = vectors[order[:k]]
    for again in range(4):
        distances = ((vectors[:, None] - middles[None]) ** 2).sum(axis=2)
        near = distances.argmin(axis=1)
        if again < 3:
            middles = np.array([vectors[near == c].sum(axis=0) // (near == c).sum() if (near == c).any() else m for c, m in enumerate(middles)])
    least = distances.min(axis=1)
    want = [
        (table[i][0], int(c), int(least[i]), int(least[near == c].sum()), int(least.sum()), middles[c].tolist()) for i, c in enumerate(near)
    ]
    assert sorted(map(tuple, got)) == sorted(want)


def test_no_vectors_make_no_clusters(spark):
    assert centroids.cluster_vectors(spark.createDataFrame(ODD, VECTORS), 3, 2, "x").count() == 0


def hard_negatives_by_brute_force(table, anchors, positives, negatives):
    ids, labels = np.array([r[0] for r in table]), np.array([r[2] for r in table])
    vectors = np.array([r[1] for r in table], dtype=int)
    out = []
    for a in anchors:
        scores = vectors @ vectors[a]
        best = [i for i in np.lexsort((ids, -scores)) if i != a]
        for p in [i for i in best if labels[i] == labels[a]][:positives]:
            inside = [n for n in best if labels[n] != labels[a] and 50 * scores[p] <= 100 * scores[n] <= 95 * scores[p]]
            out += [(ids[a], ids[p], r, ids[n], scores[p], scores[n]) for r, n in enumerate(inside[:negatives], 1)]
    return sorted(tuple(map(int, r)) for r in out)


@pytest.mark.parametrize(("size", "spread"), [(3, 2), (20, 6)])
def test_hard_negatives_equal_brute_force_over_several_blocks(spark, monkeypatch, size, spread):
    monkeypatch.setattr(hard_negatives, "BLOCK", 90)
    monkeypatch.setattr(hard_negatives, "QUERIES", 16)
    table = rows(500, size, spread)
    odd = [(i, v, n) for i, v, n in ODD if i != 9001] + [(9005, table[0][1], None)]
    found = hard_negatives.mine(spark.createDataFrame(table + odd + table[:5], VECTORS), F.col("id") % 20 == 0)
    assert sorted(map(tuple, found.collect())) == hard_negatives_by_brute_force(table, range(0, 500, 20), 5, 3)


def test_few_or_no_vectors_have_few_or_no_negatives(spark):
    table = [(0, [2.0], 1), (1, [10.0], 1), (2, [7.0], 2), (3, [0.0], 2)]
    found = hard_negatives.mine(spark.createDataFrame(table, VECTORS), F.col("id") == 0)
    assert list(map(tuple, found.collect())) == [(0, 1, 1, 2, 20, 14)]
    assert hard_negatives.mine(spark.createDataFrame([], VECTORS), F.col("id") == 0).count() == 0


def components_by_brute_force(docs):
    sets = []
    for _, text in docs:
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lower)
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(docs)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {}
    for g, (i, _) in zip(group, docs):
        least[g] = min(least.get(g, i), i)
    return sorted((i, len(s), least[g]) for (i, _), s, g in zip(docs, sets, group))


def edited_copies(rng, n, length, edits):
    words = [f"w{rng.randrange(10_000)}" for _ in range(length)]
    for _ in range(n):
        copy = list(words)
        for _ in range(rng.randint(0, edits)):
            copy[rng.randrange(length)] = f"x{rng.randrange(10_000)}"
        yield " ".join(copy)


@pytest.mark.parametrize("cell", [2048, 12])
def test_documents_join_exactly_with_small_and_large_cells(spark, monkeypatch, cell):
    monkeypatch.setattr(jaccard_join, "CELL", cell)
    monkeypatch.setattr(jaccard_join, "PIVOTS", 4)
    rng = random.Random(cell)
    texts = [None, "", " \n", "one", "One", "a b c", "A b\tc", "É é", "é é"]
    for length, edits in ((60, 3), (60, 4), (200, 9), (12, 1), (30, 2)):
        texts += edited_copies(rng, 40, length, edits)
    shared = next(edited_copies(rng, 1, 50, 0))  # a passage in many texts
    texts += [f"{shared} {next(edited_copies(rng, 1, 60, 0))}" for _ in range(30)]
    # A chain in which each text links with the next only.
    texts += [" ".join(f"c{i}" for i in range(start, start + 100)) for start in range(0, 400, 9)]
    rng.shuffle(texts)
    docs = list(enumerate(texts + texts[:20]))
    found = jaccard_join.with_components(spark.createDataFrame(docs, "doc_id long, text string"))
    assert sorted(map(tuple, found.collect())) == components_by_brute_force(docs)


def test_join_of_repeated_rows_and_of_none(spark):
    table = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "A B"), (None, "z")], "doc_id long, text string")
    got = sorted(map(tuple, jaccard_join.with_components(table).collect()), key=str)
    assert got == sorted([(1, 1, 1), (1, 1, 1), (None, 1, 1), (None, 1, None)], key=str)
    assert jaccard_join.with_components(table.limit(0)).count() == 0


def test_partners_shared_by_many_nodes_are_linked_once(spark):
    # 300 nodes linked with the same 20, a chain and a node linked with itself.
    links = [(a, b) for a in range(20) for b in range(100, 400)] + [(501, 500), (501, 502), (503, 502), (600, 600)]
    frame = spark.createDataFrame(links, "a long, b long")
    assert components.thinned(frame).count() <= 300 + 20 + 4
    found = {r.node: r.group for r in components.connected(frame).collect()}
    assert found == dict.fromkeys([*range(20), *range(100, 400)], 0) | dict.fromkeys(range(500, 504), 500)
