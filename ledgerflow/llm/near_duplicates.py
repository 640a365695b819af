"""Groups of near copies by consistent weighted sampling over TF-IDF shingles.

Each text is a weighted set of five-word shingles, each weighed by its count in the
text and by the number of rows it is in. Improved consistent weighted
sampling draws samples such that two texts share each one with a probability
equal to their weighted Jaccard similarity. Texts that agree in all samples of a
band are candidates, and links are kept where the weighted Jaccard similarity,
computed from the texts, reaches the threshold. Groups are the connected
components of the links.

Nothing lists all pairs of a large group: exact copies are one node, and each
band's texts are first compared with one of them. Only texts that this leaves in
different groups are then compared with each other, by their samples.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.components import connected
from ledgerflow.llm.own_columns import brought_back, set_aside
from ledgerflow.llm.shingles import Shingler, mixed
from ledgerflow.llm.storage import stored

THRESHOLD = 0.8
#: A pair at the threshold shares no band once in 5,000 times.
BANDS, ROWS = 12, 3
SAMPLES = BANDS * ROWS
#: Shingles in this share of rows or more are known to every task; at most a hundred
#: times as many as a text has on average. How often others occur comes with each text.
COMMON = 0.01
#: Bytes of the texts whose shingles are sent together, and of those whose shingles are
#: counted by one task.
PART_BYTES, BUCKET_BYTES = 1 << 23, 1 << 24
#: Members of a band compared with one text in one task, and with each other.
FAN, BLOCK = 256, 1024

_POOL = 1 << 14


def _packed(places: np.ndarray, rows: np.ndarray) -> bytes:
    """Places of a text's shingles that are in several rows, and in how many.

    They go wherever the text goes. Steps between places and most numbers are small, so their
    first, second, third and fourth bytes are put together and compressed.
    """
    numbers = np.concatenate([np.diff(places, prepend=0), rows]).astype("<u4")
    return zlib.compress(numbers.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpacked(often: bytes) -> tuple[np.ndarray, np.ndarray]:
    numbers = np.frombuffer(zlib.decompress(often), np.uint8).reshape(4, -1).T.copy().view("<u4").reshape(2, -1)
    return np.cumsum(numbers[0], dtype=np.int64), numbers[1]


class Weights:
    """TF-IDF weights: 1 + ln(count), times 1 + ln(1 / share of rows) / ln(number of rows).

    The inverse document frequency is between 1, for a shingle in all rows, and 2, for
    one in a single row, so a text's own edits don't outweigh what it shares with many.
    """

    def __init__(self, common: dict[int, int], n_rows: int = 1):
        self.shingles = np.array(sorted(common), dtype=np.uint64)
        self.rows = np.array([common[int(s)] for s in self.shingles], dtype=float)
        self.n_rows = max(n_rows, 2)
        self.rare = 2.0

    def of(self, shingles: np.ndarray, counts: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """``rows`` has the number of rows each shingle is in; that of common ones is known."""
        if len(self.shingles):
            at = np.minimum(np.searchsorted(self.shingles, shingles), len(self.shingles) - 1)
            rows = np.where(self.shingles[at] == shingles, self.rows[at], rows)
        return (self.rare - np.log(rows) / np.log(self.n_rows)) * (1 + np.log(counts))

    def weighed(self, shingler: Shingler, table: pa.RecordBatch | pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Like ``Shingler.chunks`` for ``text`` and ``often`` of a table, with weights for counts."""
        often, done = table["often"], 0
        for n, owner, shingles, counts in shingler.chunks(table["text"].to_pylist()):
            rows = np.ones(len(shingles))
            for first, known in zip(np.searchsorted(owner, np.arange(n)), often.slice(done, n).to_pylist(), strict=True):
                if known is not None:
                    places, found = _unpacked(known)
                    rows[first + places] = found
            yield n, owner, shingles, self.of(shingles, counts, rows)
            done += n


class Sampler:
    """Improved consistent weighted sampling, for many texts at once.

    The random variables of a shingle are a row of a fixed pool, chosen by its
    hash. As most shingles have the same weight, their sampling keys are
    computed once for the whole pool.
    """

    def __init__(self, weights: Weights):
        rng = np.random.default_rng(1)
        self.weights = weights
        self.r = rng.gamma(2, 1, (_POOL, SAMPLES))
        self.log_c = np.log(rng.gamma(2, 1, (_POOL, SAMPLES)))
        self.beta = rng.random((_POOL, SAMPLES))
        self.usual = self._keys(np.arange(_POOL), np.full(_POOL, weights.rare))

    def _keys(self, rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """High half: order of ln a; low half: the quantised weight."""
        r, beta = self.r[rows], self.beta[rows]
        level = np.floor(np.log(weights)[:, None] / r + beta)
        log_a = (self.log_c[rows] - r * (level - beta) - r).astype(np.float32)
        bits = log_a.view(np.uint32)
        ordered = np.where(bits >> 31, ~bits, bits | np.uint32(1 << 31)).astype(np.uint64)
        return (ordered << np.uint64(32)) | (level.astype(np.int64).astype(np.uint64) * np.uint64(0x9E3779B1) & np.uint64(0xFFFFFFFF))

    def samples(self, n_texts: int, owner: np.ndarray, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """``n_texts`` x ``SAMPLES`` values; all zero for texts without shingles."""
        out = np.zeros((n_texts, SAMPLES), dtype=np.uint32)
        if not len(owner):
            return out
        hashed = mixed(shingles)
        rows = (hashed & np.uint64(_POOL - 1)).astype(np.int64)
        keys = self.usual[rows]
        others = np.flatnonzero(weights != self.weights.rare)
        for i in range(0, len(others), 8192):
            other = others[i : i + 8192]
            keys[other] = self._keys(rows[other], weights[other])
        keys ^= (hashed >> np.uint64(32))[:, None]
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        least = np.minimum.reduceat(keys, starts, axis=0)
        out[owner[starts]] = least.astype(np.uint32) | np.uint32(1)
        return out


def _node(text: Column) -> Column:
    """Texts are known by a checksum, so rows need no unique id; null counts as empty."""
    return F.md5(F.coalesce(text, F.lit("")).cast("binary"))


def _merged(docs: DataFrame) -> DataFrame:
    """Each ``text`` once a batch with ``n``, its rows there, so that many copies are few rows; null counts as empty."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pc.value_counts(pc.fill_null(batch["text"], ""))
            yield pa.RecordBatch.from_arrays(counts.flatten(), names=["text", "n"])

    return docs.select("text").mapInArrow(merge, "text string, n long")


def _shingled(texts: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
    """Different texts with ``n_sum``, their rows; by text and shingle the text's place; all
    different shingles in order; and by text and shingle the place among those."""
    different = texts.group_by("text").aggregate([("n", "sum")])
    owners, shingles, done = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], 0
    for n, owner, its, _ in Shingler().chunks(different["text"].to_pylist()):
        owners.append(owner + done)
        shingles.append(its)
        done += n
    found, at = np.unique(np.concatenate(shingles), return_inverse=True)
    return different, np.concatenate(owners), found, at


def _sent_shingles(dealt: DataFrame, buckets: int) -> DataFrame:
    """The shingles of each ``part`` of the texts, a row for each ``bucket`` of them.

    Shingles have 48 bits. In order, the upper 16 are told by how many shingles have each value
    (``upper``), so little more than the ``lower`` 32 is sent. ``n`` has the rows each one is in.
    """
    width = (1 << 16) // buckets

    def pack(key: tuple, texts: pa.Table) -> pa.Table:
        different, owner, found, at = _shingled(texts)
        rows = np.bincount(at, different["n_sum"].to_numpy()[owner], minlength=len(found)).astype(np.int64)
        upper = np.bincount((found >> np.uint64(32)).astype(np.int64), minlength=1 << 16)
        ends = np.cumsum(upper.reshape(buckets, width).sum(axis=1))[:-1]
        columns = {
            "part": pa.array([key[0].as_py()] * buckets, pa.int64()),
            "bucket": pa.array(range(buckets), pa.int32()),
            "upper": [u.tobytes() for u in upper.astype(np.uint32).reshape(buckets, width)],
            "lower": [x.tobytes() for x in np.split(found.astype(np.uint32), ends)],
            "n": [x.tobytes() for x in np.split(rows, ends)],
        }
        return pa.table(columns)

    return dealt.groupBy("part").applyInArrow(pack, "part long, bucket int, upper binary, lower binary, n binary")


def _counted(bucket: int, sent: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All different shingles of a bucket, the rows each is in, and the place of each one sent among them."""
    upper = np.frombuffer(b"".join(sent["upper"].to_pylist()), dtype=np.uint32).reshape(sent.num_rows, -1)
    first = bucket * upper.shape[1]
    above = np.repeat(np.tile(np.arange(first, first + upper.shape[1], dtype=np.uint64), sent.num_rows), upper.ravel())
    lower = np.frombuffer(b"".join(sent["lower"].to_pylist()), dtype=np.uint32)
    found, at = np.unique((above << np.uint64(32)) | lower, return_inverse=True)
    rows = np.frombuffer(b"".join(sent["n"].to_pylist()), dtype=np.int64)
    return found, np.bincount(at, rows, minlength=len(found)).astype(np.int64), at


def _dealt(texts: DataFrame, n_bytes: int) -> tuple[DataFrame, int]:
    """``texts`` with their ``part``, and the number of buckets for their shingles; both grow with the texts."""
    parts = n_bytes // PART_BYTES + 1
    buckets = min(1 << 16, 1 << (n_bytes // BUCKET_BYTES).bit_length())
    return texts.select("text", "n", F.pmod(F.xxhash64("text"), F.lit(parts)).alias("part")), buckets


def _size(texts: DataFrame) -> tuple[int, int]:
    """Number of rows, and bytes of text."""
    rows, n_bytes = texts.agg(F.count("*"), F.sum(F.octet_length("text"))).head()
    return rows, n_bytes or 0


def document_frequencies(texts: DataFrame) -> DataFrame:
    """Every ``shingle`` of ``texts`` with ``n``, the rows it is in; a text stands for ``n`` of them."""

    def count(key: tuple, sent: pa.Table) -> pa.Table:
        found, rows, _ = _counted(key[0].as_py(), sent)
        return pa.table({"shingle": found.astype(np.int64), "n": rows})

    return _sent_shingles(*_dealt(texts, _size(texts)[1])).groupBy("bucket").applyInArrow(count, "shingle long, n long")


def weighable(docs: DataFrame) -> tuple[DataFrame, Weights]:
    """Different texts (``node``, ``text``) with how ``often`` their shingles occur, and the weights.

    Texts are dealt into parts. The shingles of a part are sent together to be counted, and
    their counts come back to the part in the same order. Those of common ones are sent to the tasks.
    """
    n_rows, n_bytes = _size(docs)
    dealt, buckets = _dealt(_merged(docs), n_bytes)

    def answer(key: tuple, sent: pa.Table) -> pa.Table:
        _, rows, at = _counted(key[0].as_py(), sent)
        ends = np.cumsum([len(x) // 4 for x in sent["lower"].to_pylist()])[:-1]
        return pa.table({"part": sent["part"], "bucket": sent["bucket"], "n": [x.tobytes() for x in np.split(rows[at], ends)]})

    def place(texts: pa.Table, answers: pa.Table) -> pa.Table:
        different, owner, found, at = _shingled(texts)
        rows = np.frombuffer(b"".join(answers.sort_by("bucket")["n"].to_pylist()), dtype=np.int64)
        common = np.flatnonzero((rows > 1) & (rows >= COMMON * n_rows))
        its = rows[at]
        some = np.flatnonzero((its > 1) & (its < COMMON * n_rows))
        places = np.arange(len(owner)) - np.searchsorted(owner, np.arange(different.num_rows))[owner]
        ends = np.searchsorted(owner[some], np.arange(different.num_rows + 1))
        often = [_packed(places[some[a:b]], its[some[a:b]]) if a < b else None for a, b in zip(ends[:-1], ends[1:], strict=True)]
        # The first text of a part also brings the common shingles found there.
        known = pa.StructArray.from_arrays([found[common].astype(np.int64), rows[common]], names=["shingle", "n"])
        first = np.minimum(np.arange(different.num_rows + 1), 1) * len(common)
        common_there = pa.ListArray.from_arrays(first.astype(np.int32), known)
        return pa.table({"text": different["text"], "often": pa.array(often, pa.binary()), "common": common_there})

    answers = _sent_shingles(dealt, buckets).groupBy("bucket").applyInArrow(answer, "part long, bucket int, n binary")
    placed = dealt.groupBy("part").cogroup(answers.groupBy("part"))
    placed = placed.applyInArrow(place, "text string, often binary, common array<struct<shingle: bigint, n: bigint>>")
    texts = stored(placed.select(_node(F.col("text")).alias("node"), "text", "often", "common"), "texts")
    common = {row.shingle: row.n for row in texts.select(F.inline("common")).distinct().collect()}
    return texts.drop("common"), Weights(common, n_rows)


def _with_often(texts: DataFrame) -> DataFrame:
    """``texts`` with ``often``; where it is missing, no shingle is in several rows."""
    return texts if "often" in texts.columns else texts.withColumn("often", F.lit(None).cast("binary"))


def _signatures(docs: DataFrame, weights: Weights) -> DataFrame:
    """Distinct texts with any shingle: ``node``, ``bands`` and ``samples``."""

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, sampler = Shingler(), Sampler(weights)
        for batch in batches:
            done = 0
            for n, owner, shingles, value in weights.weighed(shingler, batch):
                drawn = sampler.samples(n, owner, shingles, value)
                bands = np.zeros((n, BANDS), dtype=np.uint64)
                for i in range(ROWS):
                    bands = mixed(bands * np.uint64(31) + drawn[:, i::ROWS])
                bands = mixed(bands + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
                some = np.flatnonzero(drawn.any(axis=1))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["node"].slice(done, n).take(pa.array(some)),
                        pa.array(bands[some].tolist(), pa.list_(pa.int64())),
                        pa.array([row.tobytes() for row in drawn[some]], pa.binary()),
                    ],
                    names=["node", "bands", "samples"],
                )
                done += n

    read = _with_often(docs).select(_node(F.col("text")).alias("node"), "text", "often")
    return read.mapInArrow(sample, "node string, bands array<long>, samples binary").dropDuplicates(["node"])


def similarity(a: np.ndarray, of_a: np.ndarray, b: np.ndarray, of_b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two sets, given as ordered shingles and their weights."""
    if not len(a) or not len(b):
        return 0.0
    at = np.minimum(np.searchsorted(a, b), len(a) - 1)
    both = a[at] == b
    shared = np.minimum(of_a[at[both]], of_b[both]).sum()
    return shared / (of_a.sum() + of_b.sum() - shared)


def _verified(pairs: DataFrame, texts: DataFrame, weights: Weights) -> DataFrame:
    """Those pairs (``a``, ``b``) whose weighted Jaccard similarity reaches the threshold.

    A task holds one text ``a`` at a time and reads the texts compared with it
    one after another. Texts with many partners are sent to several tasks.
    """
    sizes = pairs.groupBy("a").agg(F.ceil(F.count("*") / FAN).alias("parts"))
    dealt = pairs.join(sizes, "a").withColumn("part", F.pmod(F.xxhash64("b"), F.col("parts"))).select("a", "part", "b")
    held = dealt.select("a", "part", F.col("a").alias("node")).distinct()
    wanted = held.withColumn("first", F.lit(0)).unionByName(dealt.select("a", "part", F.col("b").alias("node")).withColumn("first", F.lit(1)))
    sent = wanted.join(texts, "node").repartition("a", "part").sortWithinPartitions("a", "part", "first")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, current = Shingler(), None
        for batch in batches:
            a, node = batch["a"].to_pylist(), batch["node"].to_pylist()
            first = batch["first"].to_pylist()
            links, done = [], 0
            for n, owner, shingles, value in weights.weighed(shingler, batch):
                ends = np.searchsorted(owner, np.arange(n + 1))
                for i in range(n):
                    own, its = shingles[ends[i] : ends[i + 1]], value[ends[i] : ends[i + 1]]
                    row = done + i
                    if not first[row]:
                        current = own, its
                        continue
                    if similarity(*current, own, its) >= THRESHOLD:
                        links.append((a[row], node[row]))
                done += n
            columns = list(zip(*links, strict=True)) or [[], []]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns], names=["a", "b"])

    return sent.select("a", "first", "node", "text", "often").mapInArrow(compare, "a string, b string")


def _own_weights(texts: DataFrame, weights: Weights) -> DataFrame:
    """By text its weight ``total``, and ``own``: that of shingles no other of ``texts`` has.

    Texts are known by ``id``, a hash of ``node``.
    """

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in batches:
            ids, done = batch["id"].to_numpy(), 0
            for n, owner, shingles, value in weights.weighed(shingler, batch):
                its = ids[done : done + n]
                # A row for each shingle, and one for the total under a key of the text's own.
                columns = {
                    "shingle": np.concatenate([shingles.astype(np.int64), its | np.int64(-(1 << 63))]),
                    "id": np.concatenate([its[owner], its]),
                    "own": np.concatenate([value, np.zeros(n)]),
                    "total": np.concatenate([np.zeros(len(value)), np.bincount(owner, value, minlength=n)]),
                }
                yield pa.RecordBatch.from_pydict({name: pa.array(x) for name, x in columns.items()})
                done += n

    read = texts.select(F.xxhash64("node").alias("id"), "text", "often").mapInArrow(weigh, "shingle long, id long, own double, total double")
    once = read.groupBy("shingle").agg(F.count("*").alias("n"), *(F.max(c).alias(c) for c in ("id", "own", "total"))).filter("n = 1")
    return once.groupBy("id").agg(F.sum("own").alias("own"), F.max("total").alias("total"))


def _links_left(members: DataFrame, groups: DataFrame, texts: DataFrame, weights: Weights) -> DataFrame:
    """Links between texts that share a band but are in different groups so far.

    What only one text of a pair has can't be shared, which bounds the pair's
    similarity from above: edited copies that are each too far from their
    original are thus known to be too far from each other. Pairs must also
    agree in half of their samples; one at the threshold falls short of that
    once in 30,000 times. The others are compared where they are, and only
    links leave the task.
    """
    labelled = members.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    by_group = labelled.groupBy("band", "group").agg(F.count("*").alias("n"))
    mixed_bands = by_group.groupBy("band").agg(F.max(F.struct("n", "group")).alias("largest"), F.sum("n").alias("n"))
    others = F.col("n") - F.col("largest.n")
    mixed_bands = mixed_bands.filter(others > 0).select(
        "band", F.col("largest.group").alias("largest"),
        F.ceil(others / BLOCK).alias("blocks"), F.ceil(F.col("largest.n") / BLOCK).alias("largest_blocks"),
    )
    dealt = stored(labelled.join(mixed_bands, "band"), "bands")
    theirs = stored(_with_often(texts).join(dealt.select("node").distinct(), "node", "left_semi"), "candidates").withColumn("id", F.xxhash64("node"))
    theirs = theirs.join(stored(_own_weights(theirs, weights), "weights"), "id")
    # A large band is cut into blocks, and a task compares two of them (or one with itself).
    # Those of its largest group come last and are not compared with each other, so a few
    # texts outside a large group are sent to its members and not its members to one another.
    inside = F.col("group") == F.col("largest")
    block = F.when(inside, F.col("blocks") + F.pmod("id", F.col("largest_blocks"))).otherwise(F.pmod("id", F.col("blocks")))
    last = F.col("blocks") - 1 + F.when(inside, 0).otherwise(F.col("largest_blocks"))
    dealt = dealt.join(theirs, "node").withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    sides = F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y")
    dealt = dealt.select("band", *sides, "block", "node", "group", "samples", "own", "total", "text", "often")

    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        _, x, y = (k.as_py() for k in key)
        block, total = rows["block"].to_numpy(), rows["total"].to_numpy()
        common = total - rows["own"].to_numpy()
        drawn = np.frombuffer(b"".join(rows["samples"].to_pylist()), dtype=np.uint32).reshape(-1, SAMPLES)
        _, group = np.unique(rows["group"].to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
        sets: list[tuple[np.ndarray, np.ndarray]] = []
        for n, owner, shingles, value in weights.weighed(Shingler(), rows):
            ends = np.searchsorted(owner, np.arange(1, n))
            sets += zip(np.split(shingles, ends), np.split(value, ends), strict=True)
        links = []
        others = np.flatnonzero(block == y)
        for i in np.flatnonzero(block == x):
            rest = others[others > i] if x == y else others
            shared = np.minimum(common[rest], common[i])
            rest = rest[shared >= (THRESHOLD - 1e-9) * (total[rest] + total[i] - shared)]
            for j in rest[(drawn[rest] == drawn[i]).sum(axis=1) >= SAMPLES // 2]:
                if group[i] != group[j] and similarity(*sets[i], *sets[j]) >= THRESHOLD:
                    links.append((i, j))
                    group[group == group[j]] = group[i]
        sides = list(zip(*links, strict=True)) or [[], []]
        return pa.table({n: rows["node"].take(pa.array(c, pa.int64())) for n, c in zip("ab", sides, strict=True)})

    return dealt.groupBy("band", "x", "y").applyInArrow(compare, "a string, b string").distinct()


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per different text in ``docs``: ``node`` (its checksum) and ``group``.

    Texts of a group are linked by similarities of 0.8 or more.
    """
    different, weights = weighable(docs)
    signatures = stored(_signatures(different, weights), "signatures")
    exploded = signatures.select("node", F.explode("bands").alias("band"))
    shared = exploded.groupBy("band").agg(F.count("*").alias("n")).filter(F.col("n") > 1)
    members = stored(exploded.join(shared, "band"), "bands")
    # The original of edited copies shares more bands with more texts than any
    # copy does, so each band's texts are first compared with the one that shares most.
    company = members.groupBy("node").agg(F.sum("n").alias("company"))
    centre = F.max(F.struct("company", "node")).getField("node").alias("a")
    centres = members.join(company, "node").groupBy("band").agg(centre)
    members = members.join(centres, "band")
    pairs = stored(members.filter("node != a").select("a", F.col("node").alias("b")).distinct(), "pairs")
    involved = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    texts = stored(different.join(involved, "node", "left_semi"), "candidates")

    links = stored(_verified(pairs, texts, weights), "links")
    groups = connected(links)
    with_samples = members.select("node", "band").join(signatures.select("node", "samples"), "node")
    new_links = stored(_links_left(with_samples, groups, texts, weights), "links")
    groups = connected(links.union(new_links))
    return different.select("node").join(groups, "node", "left").select("node", F.coalesce("group", "node").alias("group"))


def with_duplicate_class(docs: DataFrame) -> DataFrame:
    """``docs`` with ``class_id``: the smallest ``doc_id`` among its near and exact copies.

    Null and empty texts are copies of each other; other texts without words are
    copies of equal ones only. Texts with fewer than five words are compared as a whole. Rows may repeat or lack a ``doc_id``; a class
    where all lack it has a null ``class_id``. A column ``class_id`` is replaced.
    """
    rows = docs.select("doc_id", _node(F.col("text")).alias("node"))
    groups = stored(duplicate_groups(docs), "groups")
    least = rows.groupBy("node").agg(F.min("doc_id").alias("doc_id")).join(groups, "node")
    classes = least.groupBy("group").agg(F.min("doc_id").alias("class_id"))
    by_node = groups.join(classes, "group").select(F.col("node").alias("class_node"), "class_id")
    joined = set_aside(docs, "doc_id", "text").join(by_node, _node(F.col("text")) == F.col("class_node"), "left")
    return brought_back(joined, docs.columns, "doc_id", "text", added=("class_id",))


def keep_one(docs: DataFrame) -> DataFrame:
    """One row of each class, the one with the smallest ``doc_id`` (null last).

    Repeated rows are copies of each other, so one of them stays.
    """
    groups = stored(duplicate_groups(docs), "groups")
    rows = docs.select("doc_id", _node(F.col("text")).alias("node"))
    # First one row a text, summed up before anything moves, then one text a group.
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "node")
    best = rows.groupBy("node").agg(F.min(order).alias("order")).join(groups, "node")
    best = best.groupBy("group").agg(F.min("order").alias("order")).select("order.*")
    kept_id, kept_node = F.col("kept.doc_id"), F.col("kept.node")
    same = F.col("doc_id").eqNullSafe(kept_id) & (_node(F.col("text")) == kept_node)
    apart = set_aside(docs, "doc_id", "text").join(best.select(F.struct("doc_id", "node").alias("kept")), same, "left_semi")
    kept = brought_back(apart, docs.columns, "doc_id", "text")
    repeated = docs.groupBy("doc_id").count().filter("count > 1")
    return kept if repeated.isEmpty() else kept.dropDuplicates(["doc_id", "text"])
