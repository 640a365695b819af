"""Exact search for the vectors with the largest inner products, by KD-trees.

Vectors are dealt into shards of bounded size and each shard gets a tree:
median splits along the widest side, and at every node the tight box around its
vectors. The largest product a box can give, the sum over sides of
``max(q * low, q * high)``, orders a best-first traversal and ends it once no
box left can beat the k-th best score. Every query first searches one shard;
the k-th score found there goes with it to all others as the floor.
"""

from __future__ import annotations

import heapq
import io

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.storage import stored

#: Vectors in a tree and queries that meet it at once. Every block of queries meets every
#: tree, so with larger ones less is sent; a task holds one of each.
SHARD_VECTORS = QUERY_BLOCK = 65_536
LEAF = 128

_NO_ID = np.iinfo(np.int64).max


def _to_bytes(**arrays: np.ndarray) -> bytes:
    out = io.BytesIO()
    np.savez(out, **arrays)
    return out.getvalue()


def _from_bytes(data: bytes) -> dict[str, np.ndarray]:
    with np.load(io.BytesIO(data)) as arrays:
        return dict(arrays)


def build_tree(ids: np.ndarray, vectors: np.ndarray) -> dict[str, np.ndarray]:
    """Nodes in arrays; a node's vectors are the rows ``first`` to ``last``."""
    order = np.argsort(ids, kind="stable")
    first, last, left, right = [0], [len(ids)], [-1], [-1]
    low, high, least = [], [], []
    node = 0
    while node < len(first):
        a, b = first[node], last[node]
        rows = order[a:b]
        inside = vectors[rows]
        low.append(inside.min(axis=0))
        high.append(inside.max(axis=0))
        least.append(ids[rows].min())
        side = int((high[-1] - low[-1]).argmax())
        if b - a > LEAF and high[-1][side] > low[-1][side]:
            half = (b - a) // 2
            order[a:b] = rows[np.argpartition(inside[:, side], half)]
            left[node], right[node] = len(first), len(first) + 1
            first += [a, a + half]
            last += [a + half, b]
            left += [-1, -1]
            right += [-1, -1]
        node += 1
    return {
        "ids": ids[order], "vectors": vectors[order], "first": np.array(first), "last": np.array(last),
        "left": np.array(left), "right": np.array(right), "low": np.array(low), "high": np.array(high), "least": np.array(least),
    }


def search_tree(
    tree: dict[str, np.ndarray], ids: np.ndarray, queries: np.ndarray, k: int, floors: np.ndarray
) -> list[list[tuple[float, int]]]:
    """For each query the (score, id) of its best k here that reach its floor.

    Higher scores come first, then smaller ids; a query's own id is left out.
    """
    bounds = np.maximum(queries, 0) @ tree["high"].T + np.minimum(queries, 0) @ tree["low"].T
    left, right, least = tree["left"], tree["right"], tree["least"]
    found = []
    for own, query, bound, floor in zip(ids, queries, bounds, floors, strict=True):
        best: list[tuple[float, int]] = []  # a heap with the worst kept match on top, as (score, -id)
        worst = (floor, -_NO_ID)
        waiting = [(-bound[0], int(least[0]), 0)]
        while waiting:
            reach, smallest, node = heapq.heappop(waiting)
            if (-reach, -smallest) < worst:
                if -reach < worst[0]:
                    break
                continue
            if left[node] >= 0:
                for child in (left[node], right[node]):
                    if bound[child] >= worst[0]:
                        heapq.heappush(waiting, (-bound[child], int(least[child]), int(child)))
                continue
            a, b = tree["first"][node], tree["last"][node]
            scores = tree["vectors"][a:b] @ query
            near = np.flatnonzero(scores >= worst[0])
            near = near[np.lexsort((tree["ids"][a:b][near], -scores[near]))][: k + 1]  # own id may be among them
            for score, i in zip(scores[near].tolist(), tree["ids"][a:b][near].tolist(), strict=True):
                if i == own:
                    continue
                if len(best) < k:
                    heapq.heappush(best, (score, -i))
                elif (score, -i) > best[0]:
                    heapq.heapreplace(best, (score, -i))
                else:
                    break
            if len(best) == k:
                worst = max(worst, best[0])
        found.append([(score, -i) for score, i in sorted(best, reverse=True)])
    return found


def _finite(vectors: DataFrame) -> DataFrame:
    """Rows of (id, vector) whose vector is there and holds only finite numbers."""
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.filter(F.col("id").isNotNull() & (F.size("vector") > 0) & ~odd)


def nearest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """For each query the ``k`` ids with the largest inner products, as rows
    ``query_id, rank, id, score``; fewer where fewer vectors exist.

    Both tables have columns ``id`` (long, unique) and ``vector`` (array<double>
    of one length). Scores are exact for whole numbers below 2**53. Ties go to
    the smaller id, and a query never finds its own id. Rows whose vector is
    null, empty or holds null or non-finite values take no part.
    """
    vectors, queries = (_finite(x.select("id", F.col("vector").cast("array<double>").alias("vector"))) for x in (vectors, queries))
    n_shards = max(1, -(-vectors.count() // SHARD_VECTORS))
    n_blocks = max(1, -(-queries.count() // QUERY_BLOCK))

    def matrix(rows: pa.Table) -> np.ndarray:
        flat = rows["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return flat.reshape(rows.num_rows, -1)

    def one(name: str, key: tuple, data: bytes) -> pa.Table:
        return pa.table({name: pa.array([key[0].as_py()], pa.int64()), "data": pa.array([data], pa.binary())})

    def tree_of(key: tuple, rows: pa.Table) -> pa.Table:
        return one("shard", key, _to_bytes(**build_tree(rows["id"].to_numpy(), matrix(rows))))

    def block_of(key: tuple, rows: pa.Table) -> pa.Table:
        ids = rows["id"].to_numpy()
        return one("block", key, _to_bytes(ids=ids, vectors=matrix(rows), floors=np.full(len(ids), -np.inf)))

    def dealt(rows: DataFrame, name: str, parts: int) -> DataFrame:
        return rows.withColumn(name, F.pmod(F.xxhash64("id"), F.lit(parts))).groupBy(name)

    def search(tree: pa.Table, block: pa.Table) -> tuple[dict, list]:
        if not tree.num_rows or not block.num_rows:
            return {}, []
        asked = _from_bytes(block["data"][0].as_py())
        there = _from_bytes(tree["data"][0].as_py())
        return asked, search_tree(there, asked["ids"], asked["vectors"], k, asked["floors"])

    def raise_floor(key: tuple, tree: pa.Table, block: pa.Table) -> pa.Table:
        asked, found = search(tree, block)
        if not asked:
            return block.select(["block", "data"])  # a shard without vectors sets no floor
        asked["floors"] = np.array([x[k - 1][0] if len(x) == k else -np.inf for x in found])
        return one("block", (block["block"][0],), _to_bytes(**asked))

    def matches(key: tuple, tree: pa.Table, block: pa.Table) -> pa.Table:
        asked, found = search(tree, block)
        rows = [(q, i, s) for q, best in zip(asked.get("ids", np.array([])).tolist(), found, strict=True) for s, i in best]
        columns = list(zip(*rows, strict=True)) or [[], [], []]
        types = (pa.int64(), pa.int64(), pa.float64())
        return pa.table({n: pa.array(c, t) for n, c, t in zip(("query_id", "id", "score"), columns, types, strict=True)})

    trees = stored(dealt(vectors, "shard", n_shards).applyInArrow(tree_of, "shard long, data binary"), "trees")
    blocks = dealt(queries, "block", n_blocks).applyInArrow(block_of, "block long, data binary")

    # Block b starts at shard b modulo n_shards; each task holds one tree and one block.
    starts = F.explode(F.sequence(F.col("shard"), F.lit(n_blocks - 1).cast("long"), F.lit(n_shards).cast("long")))
    at_start = trees.filter(F.col("shard") < n_blocks).withColumn("block", starts)
    raised = stored(
        at_start.groupBy("block").cogroup(blocks.groupBy("block")).applyInArrow(raise_floor, "block long, data binary"),
        "queries",
    )

    def with_all(rows: DataFrame, name: str, parts: int) -> DataFrame:
        return rows.withColumn(name, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))

    found = (
        with_all(trees, "block", n_blocks)
        .groupBy("shard", "block")
        .cogroup(with_all(raised, "shard", n_shards).groupBy("shard", "block"))
        .applyInArrow(matches, "query_id long, id long, score double")
    )
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "id", "score")
