"""Keep a table's own columns apart from those an operator works with."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _named(column: str):
    return F.col("`" + column.replace("`", "``") + "`")


def set_aside(table: DataFrame, *used: str) -> DataFrame:
    """The ``used`` columns and a struct ``own`` of all others, whose names then can't clash with any."""
    others = [_named(c) for c in table.columns if c not in used]
    return table.select(*used, (F.struct(*others) if others else F.lit(True)).alias("own"))


def brought_back(table: DataFrame, columns: Iterable[str], *used: str, added: Iterable[str] = ()) -> DataFrame:
    """The ``columns`` of a table that was set aside, then ``added`` ones, which replace those of their names."""
    added = list(added)
    kept = [F.col(c) if c in used else F.col("own").getField(c).alias(c) for c in columns if c not in added]
    return table.select(*kept, *added)
