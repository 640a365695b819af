"""Exact join of documents by the Jaccard similarity of their word shingles.

The Jaccard distance is a metric, and links are distances of at most a fifth. The
join finds them region by region, with two kinds of pivots:

* Single shingles. Two linked documents lack at most a fifth of each other's
  shingles. So a document with more than that to itself has no link, and any
  other is in the regions of its rarest shingles only, one more than it may lack.
  Regions that share documents form a cell, so each text travels once.
* Documents. A cell too large for one task is split into the Voronoi regions of
  some of its documents. By the triangle inequality, links cross from one region
  into another only where the distances to both pivots differ by at most twice the
  threshold; such boundary documents go to both. Regions are split again until
  they are small. Where documents lie too close together to be split, most are linked
  with the same pivots already, and only the others are compared with all.

Shingles and texts are known by 64-bit checksums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerflow.llm.components import connected
from ledgerflow.llm.joins import join_by_key
from ledgerflow.llm.shingles import mixed
from ledgerflow.llm.storage import stored

WORDS = 5
#: Links share this many percent of all shingles that either document has.
PERCENT = 80
#: Documents compared with each other in one task, and pivots of a larger cell.
CELL, PIVOTS = 2048, 16
#: Documents are first judged by the shingles in this part of the range of checksums,
#: which shows for nearly all of them that they have too many to themselves.
PART = 0.3

_CHUNK = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_IS_WORD = np.array([b != 0x20 and not 0x09 <= b <= 0x0D for b in range(256)])


def shingle_sets(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The set of shingles of each text, as sorted 64-bit checksums."""
    waiting: list[bytes] = []
    size = 0
    for i, text in enumerate(texts):
        waiting.append((text or "").encode("utf-8", "surrogatepass"))
        size += len(waiting[-1])
        if size >= _CHUNK or i == len(texts) - 1:
            yield from _sets(waiting)
            waiting, size = [], 0


def _sets(texts: list[bytes]) -> Iterator[np.ndarray]:
    data = np.frombuffer(b" " + b" ".join(texts).lower() + b" ", dtype=np.uint8)
    edges = np.flatnonzero(np.diff(_IS_WORD[data].astype(np.int8))) + 1
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        yield from (np.zeros(0, np.uint64) for _ in texts)
        return
    powers = np.multiply.accumulate(np.full(lengths.max(), _BASE))
    letters = np.flatnonzero(_IS_WORD[data])
    place = np.arange(len(letters)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    words = mixed(np.add.reduceat((data[letters].astype(np.uint64) + np.uint64(1)) * powers[place], np.cumsum(lengths) - lengths))
    ends = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts]))
    rolling = np.zeros(max(0, len(words) - WORDS + 1), dtype=np.uint64)
    for i in range(WORDS):
        rolling = rolling * _BASE + words[i : i + len(rolling)]
    rolling = mixed(rolling)
    first = 0
    for end in ends.tolist():
        if end - first >= WORDS:
            yield np.unique(rolling[first : end - WORDS + 1])
        else:
            value = np.full(min(1, end - first), end - first, dtype=np.uint64)
            for word in words[first:end]:
                value = value * _BASE + word
            yield mixed(value)
        first = end


def _with_shingles(part: float) -> callable:
    """A function for ``mapInArrow`` that adds the number of shingles and those in a part of the range."""
    limit = np.uint64(int(part * (1 << 64)) - 1) if part < 1 else np.uint64(0xFFFFFFFFFFFFFFFF)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column("text").to_pylist()))
            kept = [s[: np.searchsorted(s, limit, side="right")].view(np.int64) for s in sets]
            offsets = np.cumsum([0, *map(len, kept)], dtype=np.int32)
            values = np.concatenate(kept) if kept else np.zeros(0, np.int64)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
            others = [name for name in batch.schema.names if name != "text"]
            sizes = pa.array([len(s) for s in sets], pa.int64())
            yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in others], sizes, lists], [*others, "n", "shingles"])

    return run


def _may_link(known: DataFrame) -> DataFrame:
    """Texts that don't have more shingles to themselves than a link allows.

    Rows go by their small numbers, which take less room in the shuffle than checksums.
    """
    entries = known.select("row", F.explode("shingles").alias("shingle"))
    owners = entries.groupBy("shingle").agg(F.min("row").alias("row"), F.count(F.lit(1)).alias("uses"))
    alone = owners.filter("uses = 1").groupBy("row").agg(F.count(F.lit(1)).alias("alone"))
    spare = F.coalesce("alone", F.lit(0)) * 100 <= F.col("n") * (100 - PERCENT)
    return known.filter("n > 0").join(alone, "row", "left").filter(spare).select("node").distinct()


def _cells(sets: DataFrame) -> DataFrame:
    """``node, cell``: documents whose regions overlap share a cell."""
    entries = sets.select("node", "n", F.explode("shingles").alias("shingle"))  # nodes are small numbers here
    uses = stored(entries.groupBy("shingle").agg(F.count(F.lit(1)).alias("uses")).filter("uses > 1").withColumn("df", F.col("uses")), "uses")
    shared = join_by_key(entries, uses, "shingle").groupBy("node", "n").agg(F.sort_array(F.collect_list(F.struct("df", "shingle"))).alias("rarest"))
    # The shingles it has to itself are its rarest; they take up places first.
    places = F.floor(F.col("n") * (100 - PERCENT) / 100) + 1 - (F.col("n") - F.size("rarest"))
    chosen = shared.withColumn("places", places.cast("int")).filter("places > 0")
    regions = stored(chosen.select("node", F.explode(F.slice("rarest", F.lit(1), F.col("places")).shingle).alias("region")), "regions")
    centres = stored(regions.groupBy("region").agg(F.min("node").alias("a"), F.count(F.lit(1)).alias("uses")).filter("uses > 1"), "centres")
    links = join_by_key(regions, centres, "region").select("a", F.col("node").alias("b")).filter("a != b").distinct()
    return connected(stored(links, "regions")).select("node", F.col("group").alias("cell"))


def _similar(common: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return common * (100 + PERCENT) >= (a + b) * PERCENT


def links_within(sets: list[np.ndarray]) -> np.ndarray:
    """For each set the smallest index it reaches by links among the given ones."""
    sizes = np.array([len(s) for s in sets], dtype=np.float64)
    _, shingle, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes.astype(int))
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)  # counts are exact up to 2**24
    shared = uses[shingle] > 1
    owner, shingle = owner[shared], (np.cumsum(uses > 1) - 1)[shingle[shared]]
    order = np.argsort(shingle, kind="stable")
    owner, shingle = owner[order], shingle[order]
    n_shared = int((uses > 1).sum())
    width = max(1, min(n_shared, (1 << 23) // len(sets)))
    for start in range(0, n_shared, width):
        a, b = np.searchsorted(shingle, [start, start + width])
        rows = np.zeros((len(sets), width), dtype=np.float32)
        rows[owner[a:b], shingle[a:b] - start] = 1
        common += rows @ rows.T
    linked = _similar(common, sizes[:, None], sizes[None, :])
    least = np.arange(len(sets))
    while True:
        lower = np.where(linked, least[None, :], len(sets)).min(axis=1)
        lower = np.minimum(lower, least)
        lower = lower[lower]
        if (lower == least).all():
            return least
        least = lower


def _arrays(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.asarray(x.values) for chunk in column.chunks for x in chunk]


def _link_cell(rows: pa.Table) -> pa.Table:
    nodes = rows["node"].to_numpy()
    least = links_within(_arrays(rows["shingles"]))
    other = np.flatnonzero(least != np.arange(len(least)))
    return pa.table({"a": nodes[least[other]], "b": nodes[other]})


def _near_pivots(docs: pa.Table, pivots: pa.Table) -> pa.Table:
    """For each document the regions it takes part in, and the pivots it is linked with."""
    sets = _arrays(docs["shingles"])
    if not sets or not pivots.num_rows:
        none = pa.array([], pa.list_(pa.int64()))
        return docs.select(["node", "cell", "size"]).slice(0, 0).append_column("regions", none).append_column("linked", none)
    sizes = np.array([len(s) for s in sets])
    starts, values = np.cumsum(sizes) - sizes, np.concatenate(sets)
    distance, linked = [], []
    for pivot in _arrays(pivots["shingles"]):
        common = np.add.reduceat(np.isin(values, pivot), starts, dtype=np.int64)
        distance.append(1 - common / (sizes + len(pivot) - common))
        linked.append(_similar(common, sizes, len(pivot)))
    distance, linked = np.array(distance).T, np.array(linked).T
    within = distance - distance.min(axis=1, keepdims=True) <= 2 * (1 - PERCENT / 100) + 1e-9
    names = pivots["node"].to_numpy()
    return pa.table({
        "node": docs["node"], "cell": docs["cell"], "size": docs["size"],
        "regions": pa.array([names[row].tolist() for row in within], pa.list_(pa.int64())),
        "linked": pa.array([names[row].tolist() for row in linked], pa.list_(pa.int64())),
    })


def _split(big: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Regions of cells worth splitting, pairs of blocks of the others, and links with pivots.

    ``big`` has ``cell, node, shingles`` and the ``size`` of the cell.
    """
    parts = F.ceil(F.col("size") / CELL).cast("long")
    drawn = Window.partitionBy("cell").orderBy(F.xxhash64("cell", "node"), "node")
    chosen = big.select("cell", "node").withColumn("r", F.row_number().over(drawn)).filter(F.col("r") <= PIVOTS).drop("r")
    pivots = stored(big.join(chosen, ["cell", "node"]), "pivots").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    dealt = big.withColumn("part", F.pmod(F.xxhash64("node"), parts))
    placed = stored(
        dealt.groupBy("cell", "part").cogroup(pivots.groupBy("cell", "part")).applyInArrow(
            _near_pivots, "node long, cell long, size long, regions array<long>, linked array<long>"
        ), "placed",
    )
    links = stored(placed.select(F.explode("linked").alias("a"), F.col("node").alias("b")).filter("a != b"), "links")

    # A split pays where it halves the number of pairs.
    into = placed.select("cell", "size", F.explode("regions").alias("region")).groupBy("cell", "size", "region").agg(F.count(F.lit(1)).cast("double").alias("n"))
    pairs = F.sum(F.col("n") * F.col("n")) * 2 <= F.col("size").cast("double") * F.col("size")
    pays = stored(into.groupBy("cell", "size").agg(pairs.alias("pays"), F.first("size").alias("uses")).drop("size"), "splits")
    placed = stored(join_by_key(placed, pays, "cell"), "placed")
    split = placed.filter("pays").withColumn("region", F.explode("regions"))
    regions = big.join(split.select("cell", "node", "region"), ["cell", "node"])
    regions = regions.select(F.xxhash64("cell", "region").alias("cell"), "node", "shingles")

    # Elsewhere, documents linked with the pivots of the largest group are not compared among themselves.
    dense = placed.filter("not pays").select("cell", "node", "size")
    grouped = stored(dense.join(connected(links), "node", "left").withColumn("group", F.coalesce("group", "node")), "groups")
    counted = grouped.groupBy("cell", "group").agg(F.count(F.lit(1)).alias("n"))
    main = counted.groupBy("cell").agg(F.max_by("group", F.struct("n", "group")).alias("main"), F.sum("n").alias("uses"))
    marked = join_by_key(grouped, stored(main, "groups"), "cell").withColumn("rest", F.col("group") != F.col("main"))
    block = F.pmod(F.xxhash64("node"), F.ceil(F.col("size") / CELL).cast("long"))
    marked = stored(marked.select("cell", "node", "rest", block.alias("block")), "blocks")
    rest = marked.filter("rest").select("cell", F.col("block").alias("of_rest")).distinct()
    every = marked.select("cell", "block").distinct()
    pairs = rest.join(every, "cell")  # blocks, not documents
    ours = marked.filter("rest").withColumnRenamed("block", "of_rest").join(pairs, ["cell", "of_rest"])
    theirs = marked.join(pairs, ["cell", "block"])
    names = ["cell", "node", "of_rest", "block"]
    tasks = ours.select(names).unionByName(theirs.select(names)).distinct()
    blocks = big.join(tasks, ["cell", "node"]).select(F.xxhash64("cell", "of_rest", "block").alias("cell"), "node", "shingles")
    return regions, blocks, links


def _links(cells: DataFrame) -> DataFrame:
    """Links that connect whatever is linked within the cells (``cell, node, shingles``)."""
    found = []
    while True:
        count = F.count(F.lit(1))
        sizes = stored(cells.groupBy("cell").agg(count.alias("size"), count.alias("uses")).filter(F.col("size") > CELL), "large-cells")
        small = cells.join(sizes, "cell", "left_anti")
        found.append(small.groupBy("cell").applyInArrow(_link_cell, "a long, b long"))
        if sizes.isEmpty():
            break
        regions, blocks, links = _split(join_by_key(cells, sizes, "cell"))
        found += [links, blocks.groupBy("cell").applyInArrow(_link_cell, "a long, b long")]
        cells = stored(regions, "cells")
    links = found[0]
    for more in found[1:]:
        links = links.unionByName(more)
    return stored(links, "links")


def with_components(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    ``docs`` has columns ``doc_id`` and ``text``. Words are separated by white space,
    with A-Z in lower case; a document's set holds its different runs of five words,
    or all its words if they are fewer. Documents link where they share 80% of the shingles
    that either has. ``component_id`` is the smallest ``doc_id`` that links reach, its own
    included. Null, empty and blank texts have no shingles and no links. Rows
    may repeat and ids may be null; a null id never names a component unless all are null.
    An empty table gives no rows.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("node"))
    known = texts.mapInArrow(_with_shingles(PART), "doc_id long, node long, n long, shingles array<long>")
    known = stored(known.withColumn("row", F.monotonically_increasing_id()), "shingles")
    nodes = known.groupBy("node").agg(F.min("doc_id").alias("first"), F.max("n").alias("n"), F.count(F.lit(1)).alias("uses"))
    nodes = stored(nodes, "texts")

    # Candidates are a share of all texts, too many to broadcast: both sides are shuffled at every size.
    candidates = stored(_may_link(known), "candidates").hint("merge")
    whole = texts.join(candidates, "node", "left_semi").select("node", "text").dropDuplicates(["node"])
    sets = whole.withColumnRenamed("node", "checksum").mapInArrow(_with_shingles(1), "checksum long, n long, shingles array<long>")
    sets = stored(sets.withColumn("node", F.monotonically_increasing_id()), "sets")
    cells = stored(sets.join(_cells(sets), "node").select("cell", "node", "shingles"), "cells")
    numbers = sets.select("node", "checksum")
    groups = connected(_links(cells)).join(numbers, "node").select(F.col("checksum").alias("node"), "group")
    groups = groups.join(numbers.withColumnRenamed("node", "group"), "group").select("node", F.col("checksum").alias("group"))

    named = nodes.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    least = named.groupBy("group").agg(F.min("first").alias("component_id"))
    components = stored(named.join(least, "group").select("node", "component_id", "uses"), "components")
    found = join_by_key(known.select("doc_id", "n", "node"), components, "node")
    own = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", F.col("n").alias("n_shingles"), own.alias("component_id"))
