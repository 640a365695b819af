"""Hard negatives: vectors of another label that score nearly as high as a positive.

Both searches, for positives and for negatives, are threshold joins. A block of
vectors has an inverted index: for each group of dimensions, the vectors in order
of the norm that is left from there on. With a threshold, only the start of each
list is read, as the dimensions left out can't lift the other vectors to it. The
partial scores plus the norms left decide which pairs are worth an exact score.
Thresholds start high and fall until every window holds enough vectors or ends.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.storage import stored

#: Vectors and queries that meet in one task; smaller blocks serve small tables.
BLOCK, LEAST_BLOCK = 65_536, 4_096
#: Dimensions of one list of the index, and queries scored at once.
GROUP, QUERIES = 16, 128
#: Shares of the way from the top of a window to its end, one threshold each.
FALLS = (3 / 8, 1)
#: Scores of whole numbers up to this size are exact in 64-bit floats.
LARGEST = 1 << 22
NO_LIMIT = 1 << 62


def pack(**arrays: np.ndarray) -> bytes:
    out = io.BytesIO()
    np.savez(out, **arrays)
    return out.getvalue()


def unpack(data: bytes) -> dict[str, np.ndarray]:
    with np.load(io.BytesIO(data)) as arrays:
        return dict(arrays)


def _norms_left(vectors: np.ndarray) -> np.ndarray:
    """Norm of each row from each group of dimensions on; a last column of zeros."""
    squares = np.add.reduceat(vectors**2, np.arange(0, vectors.shape[1], GROUP), axis=1)
    left = np.cumsum(squares[:, ::-1], axis=1)[:, ::-1]
    return np.sqrt(np.hstack([left, np.zeros((len(left), 1))]))


class Index:
    """Lists of vectors by group of dimensions, the largest norms left first."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.dims = np.argsort(-(vectors**2).sum(axis=0), kind="stable")
        by_id = np.argsort(ids, kind="stable")  # so that ties of equal scores stay in order
        self.ids, self.labels, self.vectors = ids[by_id], labels[by_id], vectors[by_id][:, self.dims]
        self.left = _norms_left(self.vectors)
        self.order = np.argsort(-self.left[:, :-1], axis=0, kind="stable").T
        starts = range(0, vectors.shape[1], GROUP)
        self.lists = [self.vectors[rows, start : start + GROUP] for rows, start in zip(self.order, starts, strict=True)]

    def scores(self, queries: np.ndarray, lowest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The most that each vector can score for each query, and which vectors were read in full.

        For those the scores are exact. Lists end where no query can reach its ``lowest`` score.
        """
        left = _norms_left(queries)
        reach, least = left.max(axis=0), lowest.min()
        scores = np.zeros((len(self.ids), len(queries)))
        read = np.zeros(len(self.ids), dtype=int)
        for group, (rows, values) in enumerate(zip(self.order, self.lists, strict=True)):
            norms = self.left[rows, group]
            n = int(np.searchsorted(-norms * reach[group], -least * (1 - 1e-9) + 1e-6, side="right")) if least > 0 else len(rows)
            if not n:
                break
            dims = slice(group * GROUP, (group + 1) * GROUP)
            if n == len(rows):  # all of them, in the order of the scores
                scores += self.vectors[:, dims] @ queries[:, dims].T
            else:
                scores[rows[:n]] += values[:n] @ queries[:, dims].T
            read[rows[:n]] = group + 1
        for group in np.unique(read[read < len(self.lists)]):
            rows = np.flatnonzero(read == group)
            scores[rows] += self.left[rows, group, None] * left[None, :, group] * (1 + 1e-9) + 1e-6
        return np.ascontiguousarray(scores.T), read == len(self.lists)

    def best(self, asked: dict[str, np.ndarray], k: int, same: bool) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per window the ids and scores of its best ``k`` between ``low`` and ``high``.

        Only vectors of the query's label count, or with ``same=False`` only those
        of others. Higher scores come first, then smaller ids. Windows of one
        query share its scores.
        """
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(asked["ids"])
        _, first, query_of = np.unique(asked["ids"], return_index=True, return_inverse=True)
        queries = asked["vectors"][first][:, self.dims].astype(np.float64)
        largest = np.ceil(np.sqrt((queries**2).sum(axis=1)) * self.left[:, 0].max(initial=0))[query_of] + 1
        high, low = np.minimum(asked["high"], largest), np.maximum(asked["low"], -largest)
        by_query = np.argsort(query_of, kind="stable")
        for start in range(0, len(queries), QUERIES):
            waiting = by_query[slice(*np.searchsorted(query_of[by_query], [start, start + QUERIES]))]
            waiting = waiting[low[waiting] <= high[waiting]]
            for share in FALLS:
                if not len(waiting):
                    break
                thresholds = high[waiting] - np.floor((high[waiting] - low[waiting]) * share)
                used, starts = np.unique(query_of[waiting], return_index=True)
                scores, exact = self.scores(queries[used], np.minimum.reduceat(thresholds, starts))
                unfilled = []
                for q, windows in enumerate(np.split(np.arange(len(waiting)), starts[1:])):
                    own = waiting[windows[0]]
                    rows = np.flatnonzero(scores[q] >= thresholds[windows].min())
                    rows = rows[((self.labels[rows] == asked["labels"][own]) == same) & (self.ids[rows] != asked["ids"][own])]
                    values = scores[q, rows]
                    partly = np.flatnonzero(~exact[rows])
                    values[partly] = self.vectors[rows[partly]] @ queries[used[q]]
                    order = np.argsort(-values, kind="stable")
                    rows, values = rows[order], values[order]
                    for w in windows:
                        a, b = np.searchsorted(-values, [-high[waiting[w]], -thresholds[w]], side="left") if len(values) else (0, 0)
                        b += np.searchsorted(-values[b:], -thresholds[w], side="right")
                        if b - a < k and thresholds[w] > low[waiting[w]]:
                            unfilled.append(waiting[w])
                        else:
                            top = slice(a, min(b, a + k))
                            found[waiting[w]] = self.ids[rows[top]], values[top].astype(np.int64)
                waiting = np.array(unfilled, dtype=int)
        return found


def _blocks(rows: DataFrame, key: str, *columns: str) -> tuple[DataFrame, int]:
    """Rows dealt into numbered blocks, each one row of packed arrays, and how many."""
    n = rows.count()
    parallel = rows.sparkSession.sparkContext.defaultParallelism
    blocks = max(1, -(-n // BLOCK), min(parallel, -(-n // LEAST_BLOCK)))

    def block_of(number: tuple, table: pa.Table) -> pa.Table:
        arrays = {c: table[c].to_numpy() for c in columns}
        vectors = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)
        if np.abs(vectors).max(initial=0) > LARGEST:
            raise ValueError(f"components must be whole numbers of at most {LARGEST} in size")
        data = pack(vectors=vectors.astype(np.int32), **arrays)
        return pa.table({key: pa.array([number[0].as_py()], pa.int64()), "data": pa.array([data], pa.binary())})

    dealt = rows.withColumn(key, F.pmod(F.xxhash64("ids"), F.lit(blocks)))
    return stored(dealt.groupBy(key).applyInArrow(block_of, f"{key} long, data binary"), key), blocks


def _search(shards: DataFrame, n_shards: int, queries: DataFrame, k: int, same: bool) -> DataFrame:
    """The best ``k`` vectors within each query's window, as ``ids, window, rank, id, score``.

    Each block of queries first searches one shard; where that fills a window, its
    last score is the least that other shards have to offer.
    """
    blocks, n_blocks = _blocks(queries, "block", "ids", "labels", "window", "low", "high")

    def searched(shard: pa.Table, block: pa.Table) -> Iterator[tuple[dict[str, np.ndarray], list]]:
        """Each block with what the shard holds for it; nothing where the shard is empty."""
        if shard.num_rows and block.num_rows:
            arrays = unpack(shard["data"][0].as_py())
            index = Index(arrays["ids"], arrays["labels"], arrays["vectors"].astype(np.float64))
            for data in block["data"]:
                asked = unpack(data.as_py())
                yield asked, index.best(asked, k, same)

    def raise_low(key: tuple, shard: pa.Table, block: pa.Table) -> pa.Table:
        if not shard.num_rows:
            return block.select(["block", "data"])
        out = []
        for asked, found in searched(shard, block):
            lows = [scores[-1] if len(scores) == k else low for (_, scores), low in zip(found, asked["low"], strict=True)]
            out.append(pack(**{**asked, "low": np.array(lows, dtype=np.int64)}))
        return pa.table({"block": block["block"], "data": pa.array(out, pa.binary())})

    def matches(key: tuple, shard: pa.Table, block: pa.Table) -> pa.Table:
        columns = {name: [np.zeros(0, np.int64)] for name in ("ids", "window", "id", "score")}
        for asked, found in searched(shard, block):
            for query, (ids, scores) in enumerate(found):
                for name, values in (("ids", asked["ids"][query]), ("window", asked["window"][query]), ("id", ids), ("score", scores)):
                    columns[name].append(np.broadcast_to(values, len(ids)))
        return pa.table({name: np.concatenate(parts) for name, parts in columns.items()})

    def with_each(rows: DataFrame, name: str, n: int) -> DataFrame:
        return rows.withColumn(name, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))))

    first = blocks.withColumn("shard", F.pmod("block", F.lit(n_shards)).cast("long"))
    raised = stored(shards.groupBy("shard").cogroup(first.groupBy("shard")).applyInArrow(raise_low, "block long, data binary"), "windows")
    # One task holds one shard and one block of queries.
    each_shard = with_each(shards, "block", n_blocks).groupBy("shard", "block")
    found = each_shard.cogroup(with_each(raised, "shard", n_shards).groupBy("shard", "block")).applyInArrow(
        matches, "ids long, window long, id long, score long"
    )
    best = Window.partitionBy("ids", "window").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("ids", "window", "rank", "id", "score")


def mine(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """Hard negatives of every anchor and each of its positives.

    ``vectors`` has ``id``, ``label`` and ``vector``, whole numbers of at most 2**22
    in size; ``anchor`` is a condition on them. An anchor's positives are the
    ``positives`` other vectors of its label with the largest inner products, and
    the negatives of a positive the ``negatives`` best vectors of other labels that
    score ``low`` to ``high`` percent of it. Ties go to smaller ids. Returns
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``;
    a positive without negatives gives no rows, as does one with a negative
    score. Rows with a null id or label, or a vector that is null, empty or
    holds null or non-finite values, take no part. Of rows with the same id, the
    smallest by label and vector counts.
    """
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    typed = vectors.select("id", F.col("label").cast("long").alias("label"), F.col("vector").cast("array<double>").alias("vector"))
    whole = typed.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & ~odd)
    once = stored(whole.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"), "labelled")
    shards, n_shards = _blocks(once.select(F.col("id").alias("ids"), F.col("label").alias("labels"), "vector"), "shard", "ids", "labels")

    anchors = once.filter(anchor).select(F.col("id").alias("ids"), F.col("label").alias("labels"), "vector")
    everything = {"window": F.lit(0).cast("long"), "low": F.lit(-NO_LIMIT), "high": F.lit(NO_LIMIT)}
    best = stored(_search(shards, n_shards, anchors.withColumns(everything), positives, True), "positives")

    score = F.col("score")
    hundred = F.lit(100).cast("decimal(3,0)")
    window = {"window": F.col("id"), "low": F.ceil(score * low / hundred), "high": F.floor(score * high / hundred)}
    windows = anchors.join(best, "ids").withColumns({name: value.cast("long") for name, value in window.items()}).filter("low <= high")
    found = _search(shards, n_shards, windows.select(*anchors.columns, "window", "low", "high"), negatives, False)
    positive = best.select("ids", F.col("id").alias("window"), score.alias("positive_score"))
    return found.join(positive, ["ids", "window"]).select(
        F.col("ids").alias("anchor_id"), F.col("window").alias("positive_id"), "rank",
        F.col("id").alias("negative_id"), "positive_score", score.alias("negative_score"),
    )
