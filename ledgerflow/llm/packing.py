"""Pack documents into training sequences by vector best fit.

A sequence (bin) has three capacities: tokens, documents and attention cost,
where a document of n tokens costs n * n because attention stays inside it.
Pieces are placed longest first. Each goes into the open sequence that has room
in every capacity and fits best: by the smallest weighted norm of what would
remain free, or by the largest weighted dot product of demand and free room.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.storage import stored
from ledgerflow.llm.tokens import TextEncoder

#: Pieces packed together in one task. A group leaves about one sequence
#: partly filled, so larger groups gain less than a thousandth.
GROUP_PIECES = 32_768

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


@dataclass(frozen=True)
class Capacity:
    """What a sequence can hold, and the weight of each part in choosing one."""

    tokens: int
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    choose_by: str = "norm"

    def limits(self) -> np.ndarray:
        """A part left out is as large as the tokens allow, so it never binds."""
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens**2], dtype=np.float64)


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, max_tokens: int) -> DataFrame:
    """Each document's ids, closed by ``end_id`` and cut into pieces.

    Only documents longer than ``max_tokens`` are cut; their last piece may be
    shorter. A null or empty text gives one piece with just ``end_id``. Repeated
    rows give repeated pieces, a null ``doc_id`` is kept, and other columns are
    ignored. ``ids`` are little-endian unsigned 32-bit integers.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_path)
        for batch in batches:
            out: dict[str, list] = {"doc_id": [], "piece": [], "start": [], "length": [], "ids": []}
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encoder.ids(batch["text"], end_id), strict=True
            ):
                for piece, start in enumerate(range(0, len(ids), max_tokens)):
                    part = ids[start : start + max_tokens]
                    values = (doc_id, piece, start, len(part), part.astype("<u4").tobytes())
                    for name, value in zip(out, values, strict=True):
                        out[name].append(value)
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(v, t) for v, t in zip(out.values(), types, strict=True)], names=list(out)
            )

    return docs.select("doc_id", "text").mapInArrow(cut, PIECE_SCHEMA)


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Place pieces; returns each one's bin number and token offset there.

    A piece above a capacity gets a bin of its own. Equal fits go to the bin
    opened first.
    """
    limits = capacity.limits()
    weights = np.array(capacity.weights) / limits ** (2 if capacity.choose_by == "norm" else 1)
    demand = np.stack([lengths, np.ones_like(lengths), lengths.astype(np.float64) ** 2], axis=1).astype(np.float64)
    order = np.argsort(-lengths, kind="stable")
    bins, offsets = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)
    free = np.empty((3, 1024))  # of the open bins, by capacity
    number = np.empty(1024, dtype=np.int64)
    n_open = made = 0
    shortest = np.minimum.accumulate(lengths[order][::-1])[::-1] if len(lengths) else lengths
    for at, i in enumerate(order):
        if at % 256 == 0 and n_open:  # bins without room for any piece still to come are closed
            keep = np.flatnonzero((free[0, :n_open] >= shortest[-1]) & (free[1, :n_open] >= 1))
            n_keep = len(keep)
            free[:, :n_keep], number[:n_keep] = free[:, keep], number[keep]
            n_open = n_keep
        need = demand[i]
        fits = np.flatnonzero(free[0, :n_open] >= need[0])
        if len(fits):
            room = free[:, fits]
            fits = fits[(room[1] >= need[1]) & (room[2] >= need[2])]
        if len(fits):
            room = free[:, fits]
            if capacity.choose_by == "norm":
                left = room - need[:, None]
                best = np.argmin(weights[0] * left[0] ** 2 + weights[1] * left[1] ** 2 + weights[2] * left[2] ** 2)
            else:
                pull = weights * need / limits
                best = np.argmax(pull[0] * room[0] + pull[1] * room[1] + pull[2] * room[2])
            b = fits[best]
        else:
            if n_open == free.shape[1]:
                free = np.concatenate([free, np.empty_like(free)], axis=1)
                number = np.concatenate([number, np.empty_like(number)])
            b, n_open = n_open, n_open + 1
            free[:, b], number[b] = limits, made
            made += 1
        bins[i], offsets[i] = number[b], limits[0] - free[0, b]
        free[:, b] -= need
    return bins, offsets


def pack_pieces(pieces: DataFrame, capacity: Capacity) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (gapless from 0) to rows with a ``length``.

    Rows are dealt at random into groups of about ``GROUP_PIECES``, packed one
    group per task. ``pieces`` should be stored: it is counted first. Equal
    rows are placed apart; an empty table gives an empty result.
    """
    groups = max(1, -(-pieces.count() // GROUP_PIECES))
    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")

    def place(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = best_fit(rows["length"].to_numpy(np.int64), capacity)
        return rows.drop(columns="packing_group").assign(sequence_id=(key[0] << 32) + bins, offset=offsets)

    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups))
    return pieces.withColumn("packing_group", group).groupBy("packing_group").applyInPandas(place, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: Capacity) -> DataFrame:
    """One row per piece: where it stands in its document and in its sequence.

    Texts are tokenized once. What moves between tasks is a short row per
    piece with a checksum of its ids, not the ids.
    """
    pieces = token_pieces(docs, tokenizer_path, end_id, capacity.tokens)
    short = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_pieces(stored(short, "pieces"), capacity)


def sequences(pieces: DataFrame, placed: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id``, ``ids`` and document starts.

    ``pieces`` are those of ``token_pieces`` and ``placed`` their places. A
    sequence holds at most its capacity, so each group is small. Expects
    unique ``doc_id`` values.
    """
    parts = placed.select("doc_id", "piece", "sequence_id", "offset").join(pieces, ["doc_id", "piece"])
    ordered = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    together = F.expr("aggregate(parts, X'', (joined, part) -> concat(joined, part.ids))")
    return parts.groupBy("sequence_id").agg(ordered.alias("parts")).select(
        "sequence_id", together.alias("ids"), F.col("parts.offset").alias("offsets"), F.col("parts.doc_id").alias("doc_ids")
    )
