"""Token ids of documents in compressed files that decode in parallel.

A file set is a Parquet dataset of *segments*. A segment holds whole documents,
about a million ids, in ascending document order: one frequency table shared by
its blocks, the coded blocks with a checkpoint (end offset) and a checksum each,
and the documents' ids and lengths. Spark's writer commits the files, so a task
that is lost and runs again leaves no partial or double segment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm import rans
from ledgerflow.llm.tokens import TextEncoder

SEGMENT_TOKENS = 1 << 20

SEGMENT_SCHEMA = (
    "segment long, doc_ids array<long>, lengths array<long>, n_tokens long, "
    "table binary, ends array<long>, checksums array<long>, payload binary"
)
DOCUMENT_SCHEMA = "segment long, doc_id long, offset long, ids binary"


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode ``text`` of every row and write the ids in ascending ``doc_id`` order.

    Each document's ids end with ``end_id``. A null or empty text gives just
    that id, rows with a null ``doc_id`` come first, rows that share a
    ``doc_id`` stay apart, other columns are ignored, and an empty table
    writes an empty file set.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder = TextEncoder(tokenizer_path)
        number = TaskContext.get().partitionId() << 32  # partitions follow the order of doc_id
        ids: list[np.ndarray] = []
        doc_ids: list[int | None] = []
        held = 0

        def segment() -> pa.RecordBatch:
            symbols = np.concatenate(ids)
            freq = rans.frequency_table(symbols)
            coded = rans.encode(symbols, freq)
            row = {
                "segment": number, "doc_ids": doc_ids, "lengths": [len(x) for x in ids], "n_tokens": len(symbols),
                "table": rans.pack_table(freq), "ends": coded.ends, "checksums": coded.checksums, "payload": coded.payload,
            }
            longs = pa.list_(pa.int64())
            return pa.RecordBatch.from_pylist([row], pa.schema({
                "segment": pa.int64(), "doc_ids": longs, "lengths": longs, "n_tokens": pa.int64(),
                "table": pa.binary(), "ends": longs, "checksums": longs, "payload": pa.binary(),
            }))

        for batch in batches:
            rows = zip(batch["doc_id"].to_pylist(), encoder.ids(batch["text"], end_id), strict=True)
            for doc_id, found in rows:
                ids.append(found)
                doc_ids.append(doc_id)
                held += len(found)
                if held >= SEGMENT_TOKENS:
                    yield segment()
                    ids, doc_ids, held, number = [], [], 0, number + 1
        if ids:
            yield segment()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, SEGMENT_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: its segment, its offset there and its ids.

    ``ids`` are little-endian unsigned 32-bit integers. Segments decode in
    parallel; a damaged block raises an error.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch[name][i].as_py() for name in batch.schema.names}
                coded = rans.Blocks(row["payload"], row["ends"], row["checksums"])
                ids = rans.decode(coded, rans.unpack_table(row["table"]), row["n_tokens"]).astype("<u4").tobytes()
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                yield pa.RecordBatch.from_pydict({
                    "segment": pa.array([row["segment"]] * len(ends), pa.int64()),
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "offset": pa.array(starts, pa.int64()),
                    "ids": pa.array([ids[4 * a : 4 * b] for a, b in zip(starts, ends, strict=True)], pa.binary()),
                })

    return spark.read.schema(SEGMENT_SCHEMA).parquet(path).mapInArrow(decode, DOCUMENT_SCHEMA)


def segment_starts(spark: SparkSession, path: str) -> DataFrame:
    """The number of ids in all segments before each one (a row per million ids)."""
    before = Window.orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    start: Column = F.coalesce(F.sum("n_tokens").over(before), F.lit(0))
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path).select("segment", "n_tokens")
    return segments.select("segment", start.alias("segment_start"))
