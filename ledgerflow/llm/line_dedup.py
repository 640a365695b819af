"""Remove lines that many documents share, with an index that can be undone.

The index is a table of shards. A shard holds an exact reference count for each
of its line keys (in how many documents it occurs) and a cuckoo filter of those
keys that reached the limit. Adding or deleting documents changes the counts;
keys that cross the limit enter or leave the filter. To clean documents, their
keys go to the shards, where the filter rejects nearly all at once and the exact
counts confirm the rest.

A line's key is a 128-bit hash of the line without ASCII white space at its ends
and with A-Z in lower case. Empty lines have no key and always stay.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.cuckoo import CuckooFilter
from ledgerflow.llm.own_columns import brought_back, set_aside
from ledgerflow.llm.storage import stored

#: References to keys (distinct by document) that a shard holds on average.
SHARD_REFERENCES = 100_000
#: A key with at least this share of all references is decided where documents
#: are read. There can be no more than its inverse of them.
COMMON_SHARE = 0.001

INDEX_SCHEMA = "shard long, n_shards long, min_docs long, references long, keys binary, counts binary, filter binary"
_INDEX_TYPES = pa.schema(
    [(n, pa.int64()) for n in ("shard", "n_shards", "min_docs", "references")]
    + [(n, pa.binary()) for n in ("keys", "counts", "filter")]
)


def line_key(line: bytes) -> bytes | None:
    """The key of a UTF-8 line; None if it is empty without its white space."""
    stripped = line.strip()  # of bytes: space, tab, line feed, vertical tab, form feed, return
    return xxhash.xxh3_128_digest(stripped.lower()) if stripped else None


def _lines(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").split(b"\n")


def _keys(text: str | None) -> set[bytes]:
    return {line_key(line) for line in _lines(text)} - {None}


def _key_counts(docs: DataFrame) -> DataFrame:
    """In how many rows each key occurs, summed up before anything moves."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[bytes] = Counter()
            for text in batch["text"]:
                found.update(_keys(text.as_py()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], names=["key", "n"]
            )

    return docs.select("text").mapInArrow(count, "key binary, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _shard(key, n_shards):
    """Shard of a key; doubling the number of shards splits each in two."""
    spot = F.conv(F.hex(F.substring(key, 1, 7)), 16, 10).cast("long")
    return F.pmod(spot, n_shards)


def _spots(keys: np.ndarray) -> np.ndarray:
    """The number by which ``_shard`` deals keys (n x 16 bytes)."""
    return (keys[:, :8].copy().view(">u8").ravel() >> np.uint64(8)).astype(np.int64)


def _prints(keys: np.ndarray) -> np.ndarray:
    """The half of each key that the filter uses; shards are dealt by the other."""
    return keys[:, 8:].copy().view("<u8").ravel()


def _merged(state: pa.Table, changes: pa.Table, shard: int, n_shards: int, min_docs: int) -> pa.Table:
    """One shard after adding the (possibly negative) counts of ``changes``."""
    keys, counts = np.empty((0, 16), dtype=np.uint8), np.empty(0, dtype=np.int64)
    table = CuckooFilter.for_size(0)
    if state["keys"][0].is_valid:
        keys = np.frombuffer(state["keys"][0].as_py(), dtype=np.uint8).reshape(-1, 16)
        counts = np.frombuffer(state["counts"][0].as_py(), dtype="<i8")
        if state["n_shards"][0].as_py() == n_shards:
            table = CuckooFilter.from_bytes(state["filter"][0].as_py())
        else:
            here = _spots(keys) % n_shards == shard
            keys, counts = keys[here], counts[here]
            table = _filled(keys[counts >= min_docs])
    added = np.frombuffer(b"".join(changes["key"].to_pylist()), dtype=np.uint8).reshape(-1, 16)
    both = np.concatenate([keys, added])
    order = np.argsort(both.view("S16").ravel() if len(both) else np.empty(0), kind="stable")
    ordered = both[order]
    new = np.ones(len(ordered), dtype=bool)
    new[1:] = (ordered[1:] != ordered[:-1]).any(axis=1)
    at = np.cumsum(new) - 1
    before, change = np.zeros(int(new.sum()), dtype=np.int64), np.zeros(int(new.sum()), dtype=np.int64)
    n = np.concatenate([counts, changes["n"].to_numpy()])[order]
    old = order < len(keys)
    before[at[old]] = n[old]
    change[at[~old]] = n[~old]
    keys, after = ordered[new], before + change
    if (after < 0).any():
        raise ValueError("documents were deleted that the index doesn't hold")
    table.remove(_prints(keys[(before >= min_docs) & (after < min_docs)]))
    rise = _prints(keys[(before < min_docs) & (after >= min_docs)])
    if not table.has_room_for(len(rise)) or not table.add(rise):
        table = _filled(keys[after >= min_docs])
    keys, after = keys[after > 0], after[after > 0]
    row = [shard, n_shards, min_docs, int(after.sum()), keys.tobytes(), after.astype("<i8").tobytes(), table.to_bytes()]
    return pa.Table.from_pylist([dict(zip(_INDEX_TYPES.names, row, strict=True))], _INDEX_TYPES)


def _filled(keys: np.ndarray) -> CuckooFilter:
    size = len(keys)
    while not (table := CuckooFilter.for_size(size)).add(_prints(keys)):
        size = 2 * size + 1
    return table


def build_index(docs: DataFrame, min_docs: int) -> DataFrame:
    """An index of all lines of ``docs``; lines in ``min_docs`` rows or more are repeated."""
    changes = stored(_key_counts(docs), "line-counts")
    return _updated(None, changes, min_docs)


def add_documents(index: DataFrame, docs: DataFrame) -> DataFrame:
    """The index after documents arrived."""
    return _updated(index, stored(_key_counts(docs), "line-counts"), None)


def delete_documents(index: DataFrame, docs: DataFrame) -> DataFrame:
    """The index after documents, given with the text they were added with, are gone."""
    changes = _key_counts(docs).withColumn("n", -F.col("n"))
    return _updated(index, stored(changes, "line-counts"), None)


def _updated(index: DataFrame | None, changes: DataFrame, min_docs: int | None) -> DataFrame:
    spark = changes.sparkSession
    n_shards, references = 1, changes.agg(F.sum("n")).first()[0] or 0
    if index is None:
        index = spark.createDataFrame([(0, 1, min_docs, 0, None, None, None)], INDEX_SCHEMA)
    else:
        n_shards, min_docs, held = index.agg(F.max("n_shards"), F.max("min_docs"), F.sum("references")).first()
        references += held
    before = n_shards
    while references > n_shards * SHARD_REFERENCES:
        n_shards *= 2
    parts = F.sequence(F.lit(0), F.lit(n_shards // before - 1))
    state = index.withColumn("part", F.explode(parts)).withColumn("shard", F.col("shard") + F.col("part") * before)

    def merge(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        return _merged(left, right, key[0].as_py(), n_shards, min_docs)

    dealt = changes.select(_shard(F.col("key"), F.lit(n_shards)).alias("shard"), "key", "n")
    merged = state.drop("part").groupBy("shard").cogroup(dealt.groupBy("shard")).applyInArrow(merge, INDEX_SCHEMA)
    return stored(merged, "line-index")


def drop_repeated_lines(docs: DataFrame, index: DataFrame) -> DataFrame:
    """``docs`` without the lines that the index holds as repeated.

    Other lines stay, joined by line feeds. Adds ``n_lines`` (before dropping)
    and ``n_dropped``, replacing columns of those names. A null text stays null
    and counts as one line; a text whose lines all go becomes empty. Rows with a
    null or repeated ``doc_id`` are cleaned like all others.
    """
    common = _common_keys(index)
    n_shards = index.agg(F.max("n_shards")).first()[0]

    def references(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [
                (doc_id, key)
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True)
                for key in _keys(text.as_py()) - common
            ]
            ids, keys = zip(*pairs, strict=True) if pairs else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(keys, pa.binary())], names=["doc_id", "key"])

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, table, keys = -1, None, None
        for batch in batches:
            shards = batch["shard"].to_numpy()
            for a, b in _runs(shards):
                rows = batch.slice(a, b - a)
                if shards[a] != at:  # a shard's index row comes before its lines
                    at = shards[a]
                    table = CuckooFilter.from_bytes(rows["filter"][0].as_py())
                    counts = np.frombuffer(rows["counts"][0].as_py(), dtype="<i8")
                    keys = np.frombuffer(rows["keys"][0].as_py(), dtype="S16")[counts >= rows["min_docs"][0].as_py()]
                    rows = rows.slice(1)
                if not len(keys) or not rows.num_rows:
                    continue
                asked = np.frombuffer(b"".join(rows["key"].to_pylist()), dtype=np.uint8).reshape(-1, 16)
                maybe = np.flatnonzero(table.contains(_prints(asked)))
                wanted = asked[maybe].reshape(-1).view("S16")
                place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                hits = rows.take(pa.array(maybe[keys[place] == wanted]))
                yield pa.RecordBatch.from_arrays([hits["doc_id"], hits["key"]], names=["doc_id", "key"])

    lines = docs.select("doc_id", "text").mapInArrow(references, "doc_id long, key binary")
    lines = lines.withColumn("shard", _shard(F.col("key"), F.lit(n_shards)))
    both = index.select("shard", "min_docs", "keys", "counts", "filter").unionByName(lines, allowMissingColumns=True)
    hits = (
        both.repartition("shard")
        .sortWithinPartitions("shard", F.col("filter").isNull())
        .mapInArrow(probe, "doc_id long, key binary")
    )
    repeated = hits.groupBy(F.col("doc_id").alias("hit_id")).agg(F.collect_set("key").alias("repeated_keys"))
    apart = set_aside(docs, "doc_id", "text")
    joined = apart.join(repeated, F.col("doc_id").eqNullSafe(F.col("hit_id")), "left").drop("hit_id")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_lines, n_dropped = [], [], []
            for text, keys in zip(batch["text"], batch["repeated_keys"], strict=True):
                text, gone = text.as_py(), common.union(keys.as_py() or ())
                lines = _lines(text)
                left = [line for line in lines if line_key(line) not in gone]
                texts.append(None if text is None else b"\n".join(left).decode("utf-8", "surrogatepass"))
                n_lines.append(len(lines))
                n_dropped.append(len(lines) - len(left))
            done = {
                "doc_id": batch["doc_id"], "text": pa.array(texts, pa.string()), "own": batch["own"],
                "n_lines": pa.array(n_lines, pa.int64()), "n_dropped": pa.array(n_dropped, pa.int64()),
            }
            yield pa.RecordBatch.from_pydict(done)

    cleaned = joined.mapInArrow(clean, apart.schema.add("n_lines", "long").add("n_dropped", "long"))
    return brought_back(cleaned, docs.columns, "doc_id", "text", added=("n_lines", "n_dropped"))


def _runs(values: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of each run of equal values."""
    cuts = [0, *(np.flatnonzero(np.diff(values)) + 1).tolist(), len(values)]
    return [(a, b) for a, b in zip(cuts, cuts[1:], strict=False) if b > a]


def _common_keys(index: DataFrame) -> frozenset[bytes]:
    """Repeated keys with a thousandth of all references or more: at most a thousand."""
    least = COMMON_SHARE * (index.agg(F.sum("references")).first()[0] or 0)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                counts = np.frombuffer(batch["counts"][i].as_py(), dtype="<i8")
                keys = np.frombuffer(batch["keys"][i].as_py(), dtype=np.uint8).reshape(-1, 16)
                found = keys[(counts >= least) & (counts >= batch["min_docs"][i].as_py())]
                yield pa.RecordBatch.from_arrays([pa.array([k.tobytes() for k in found], pa.binary())], names=["key"])

    return frozenset(bytes(row.key) for row in index.mapInArrow(pick, "key binary").collect())
