"""Workbook loads that bring rows the ledger already holds.

A load is a multiset of rows. Loads with equal rows share a content, and contents
are compared once. Whatever holds more than half of a content's rows must hold one
of its rarer half, so candidates come from a join on the rarer rows only; a fee
that every load has pairs none of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.schemas import LEDGER_COLUMNS


def _row_hash(*columns: str) -> Column:
    """Checksum of a row in which null equals null and nothing else."""
    return F.xxhash64(*[part for c in columns for part in (F.col(c).isNull(), F.col(c))])


def _two_earliest(loads: DataFrame, *keys: str) -> DataFrame:
    """Per key the earliest load and the earliest one with another file name."""
    per_name = loads.groupBy(*keys, "file_name").agg(F.min(F.struct("loaded_at", "load_id")).alias("first"))
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("first"))
    return per_name.withColumn("_r", rank).filter(F.col("_r") <= 2).select(*keys, "file_name", "first.*")


def _overlaps(items: DataFrame, sizes: DataFrame) -> DataFrame:
    """``content, other, n_shared``: contents of which another holds more than half."""
    uses = items.groupBy("item").agg(F.count(F.lit(1)).alias("uses")).filter("uses > 1")
    common = items.join(uses, "item").join(sizes, "content")
    # Rows of one frequency enter together, so a very large load is never sorted in one task.
    by_uses = common.groupBy("content", "uses").agg(F.sum("n").alias("n"), F.first("n_rows").alias("n_rows"))
    from_here = F.sum("n").over(Window.partitionBy("content").orderBy(F.desc("uses")))
    rarer = by_uses.withColumn("left", from_here).filter(F.col("left") * 2 > F.col("n_rows")).select("content", "uses")
    wanted = common.join(rarer, ["content", "uses"]).select("item", "content", "n_rows")
    holders = common.select("item", F.col("content").alias("other"), F.col("n_rows").alias("other_rows"))
    large_enough = (F.col("content") != F.col("other")) & (F.col("other_rows") * 2 > F.col("n_rows"))
    pairs = wanted.join(holders, "item").filter(large_enough).select("content", "other", "n_rows").distinct()
    ours = common.select("content", "item", "n")
    theirs = ours.select(F.col("content").alias("other"), "item", F.col("n").alias("other_n"))
    counted = pairs.join(ours, "content").join(theirs, ["other", "item"])
    shared = counted.groupBy("content", "other", "n_rows").agg(F.sum(F.least("n", "other_n")).alias("n_shared"))
    return shared.filter(F.col("n_shared") * 2 > F.col("n_rows")).select("content", "other", "n_shared")


def _contents(rows: DataFrame, loads: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Loads with their ``content`` and ``n_rows``, the items of each content, and what holds over half of it."""
    counted = rows.select("load_id", _row_hash(*LEDGER_COLUMNS).alias("item")).groupBy("load_id", "item").agg(F.count(F.lit(1)).alias("n"))
    counted = counted.join(loads.select("load_id"), "load_id", "left_semi")
    mixed = [F.bit_xor(F.xxhash64("item", "n")), F.bit_xor(F.xxhash64("n", "item", F.lit(1))), F.sum("n")]
    known = counted.groupBy("load_id").agg(F.xxhash64(*mixed).alias("content"), F.sum("n").alias("n_rows")).join(loads, "load_id")
    sizes = known.groupBy("content").agg(F.min("load_id").alias("load_id"), F.max("n_rows").alias("n_rows"))
    items = counted.join(sizes.select("content", "load_id"), "load_id").select("content", "item", "n")
    equal = sizes.select("content", F.col("content").alias("other"), F.col("n_rows").alias("n_shared"))
    return known, items, _overlaps(items, sizes.select("content", "n_rows")).unionByName(equal)


def duplicate_loads(rows: DataFrame, loads: DataFrame) -> DataFrame:
    """Loads of which more than half already came with an earlier load of another file name.

    ``matched_load_id`` is the earlier load with most common rows, ties to the
    earliest. Rows of a load that ``loads`` doesn't name are left out.
    """
    known, _, found = _contents(rows, loads)
    offers = found.join(_two_earliest(known, "content").withColumnRenamed("content", "other"), "other")
    offers = _two_earliest(offers, "content", "n_shared").select(
        "content", "n_shared", F.struct("loaded_at", "load_id").alias("earlier"), F.col("file_name").alias("other_name")
    )
    later = known.join(offers, "content").filter(
        (F.col("file_name") != F.col("other_name")) & (F.col("earlier") < F.struct("loaded_at", "load_id"))
    )
    best = F.min(F.struct((-F.col("n_shared")).alias("less"), "earlier")).alias("best")
    return later.groupBy("load_id", "n_rows").agg(best).select(
        "load_id", F.col("best.earlier.load_id").alias("matched_load_id"), "n_rows", (-F.col("best.less")).alias("n_shared")
    )


def without_reloads(rows: DataFrame, loads: DataFrame) -> DataFrame:
    """The ledger rows without those that a load brought again.

    A load repeats an earlier one that holds more than half of its rows, whatever the file
    names. Of a row's copies in such a load, as many go as the most that one repeated load holds. Equal rows of a
    load that repeats none all stay, as do rows of loads that ``loads`` doesn't name.
    """
    known, items, found = _contents(rows, loads)
    first = known.groupBy(F.col("content").alias("other")).agg(F.min(F.struct("loaded_at", "load_id")).alias("first"))
    held = items.select(F.col("content").alias("other"), "item", "n")
    offers = found.join(first, "other").join(held, "other").join(items.select("content", "item"), ["content", "item"], "left_semi")
    # Loads that hold equally many copies of a row stand or fall with the first of them.
    offers = offers.groupBy("content", "item", "n").agg(F.min("first").alias("first"))
    earlier = known.join(offers, "content").filter(F.col("first") < F.struct("loaded_at", "load_id"))
    repeated = earlier.groupBy("load_id", "item").agg(F.max("n").alias("repeated"))

    copies = rows.groupBy("load_id", *LEDGER_COLUMNS).agg(F.count(F.lit(1)).alias("n")).withColumn("item", _row_hash(*LEDGER_COLUMNS))
    stay = F.col("n") - F.coalesce("repeated", F.lit(0))
    kept = copies.join(repeated, ["load_id", "item"], "left").withColumn("stay", stay).filter("stay > 0")
    return kept.select("load_id", *LEDGER_COLUMNS, F.explode(F.sequence(F.lit(1).cast("long"), "stay"))).drop("col")
