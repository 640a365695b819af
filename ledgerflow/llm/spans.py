"""Findings in texts as a column of spans."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructType

#: kind, start and end (code points, end exclusive), and whether the plain pattern of its kind found it
Span = tuple[str, int, int, bool]

_SPAN = StructType().add("kind", "string").add("start", "long").add("end", "long").add("plain", "boolean")
_ARROW = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("plain", pa.bool_())])
)


def with_spans(docs: DataFrame, name: str, find: Callable[[str], list[Span]], kinds: tuple[str, ...]) -> DataFrame:
    """Add a column ``name`` with what ``find`` returns for each text.

    Spans are ordered by start, then by the order of ``kinds``. A null text has
    no spans. All rows and columns stay; a column called ``name`` is replaced.
    """
    columns = [c for c in docs.columns if c != name]
    rank = {kind: i for i, kind in enumerate(kinds)}

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                [dict(zip(("kind", "start", "end", "plain"), s, strict=True)) for s in sorted(spans, key=lambda s: (s[1], rank[s[0]], s[2]))]
                for spans in (find(text.as_py() or "") for text in batch["text"])
            ]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), pa.array(found, _ARROW)], names=[*columns, name])

    return docs.select(columns).mapInArrow(add, docs.select(columns).schema.add(name, ArrayType(_SPAN)))


class Covered:
    """Tells whether any of some spans overlaps a place, without going through them all."""

    def __init__(self, spans: Iterable[Span]):
        places = sorted((start, end) for _, start, end, _ in spans)
        self.starts = [start for start, _ in places]
        self.reach = list(accumulate((end for _, end in places), max))

    def overlaps(self, start: int, end: int) -> bool:
        before = bisect_left(self.starts, end)
        return before > 0 and self.reach[before - 1] > start
