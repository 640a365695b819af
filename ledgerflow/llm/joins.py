"""Joins whose keys may be very common."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys with this share of the rows or more are joined by broadcast; there are at most its inverse.
COMMON = 1 / 1000


def join_by_key(rows: DataFrame, values: DataFrame, key: str) -> DataFrame:
    """Inner join with ``values``, which has one row per key and counts its rows in ``uses``.

    Rows of a very common key stay where they are instead of meeting in one task.
    ``values`` should be stored, as it is read several times.
    """
    total = values.agg(F.sum("uses")).first()[0] or 0
    common = F.col("uses") >= total * COMMON
    hot = F.broadcast(values.filter(common).drop("uses"))
    rest = rows.join(hot.select(key), key, "left_anti").join(values.filter(~common).drop("uses"), key)
    return rows.join(hot, key).unionByName(rest)
