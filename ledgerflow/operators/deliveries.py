"""Checks on the delivery log of the landing folder.

Each row of the log is one object that appeared in the landing folder. The
bronze copy stores it under ``dd-MM-yyyy/<file name>`` of its delivery date,
so a later object with the same name on the same day replaces an earlier one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.keys import dated_object_key, file_name_of

_DAY_MICROS = 86_400_000_000


def with_object_key(deliveries: DataFrame) -> DataFrame:
    """Add ``file_name`` and the bronze ``object_key`` of each delivery."""
    name = file_name_of("landing_path")
    return deliveries.withColumns(
        {"file_name": name, "object_key": dated_object_key("delivered_at", name)}
    )


def dated_object_keys(deliveries: DataFrame) -> DataFrame:
    return with_object_key(deliveries).select("delivery_id", "file_name", "object_key")


def _age_micros() -> Column:
    return F.expr("timestampdiff(MICROSECOND, modified_at, delivered_at)")


def late_deliveries(deliveries: DataFrame, files: DataFrame, max_age_days: int = 30) -> DataFrame:
    """Statement deliveries whose file is more than ``max_age_days`` old on landing."""
    late = deliveries.filter(
        F.col("file_id").isNotNull() & (_age_micros() > F.lit(max_age_days * _DAY_MICROS))
    ).select("delivery_id", "file_id", F.floor(_age_micros() / F.lit(_DAY_MICROS)).cast("int").alias("age_days"))
    return late.join(files.select("file_id", "period_start"), "file_id", "left").select(
        "delivery_id", "file_id", "period_start", "age_days"
    )


def repeated_file_deliveries(deliveries: DataFrame) -> DataFrame:
    """Exports delivered more than once, with first/last time and bronze days."""
    per_file = deliveries.filter(F.col("file_id").isNotNull()).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.min("delivered_at").alias("first_delivered_at"),
        F.max("delivered_at").alias("last_delivered_at"),
        F.count_distinct(F.to_date("delivered_at")).alias("n_days"),
    )
    return per_file.filter(F.col("n_deliveries") >= 2)


def landing_path_collisions(deliveries: DataFrame) -> DataFrame:
    """Bronze keys written by two or more different exports, and which one stays."""
    keyed = with_object_key(deliveries)
    latest = F.max_by("file_id", F.struct("delivered_at", "delivery_id"))
    per_key = keyed.groupBy("object_key").agg(
        F.count_distinct("file_id").alias("n_exports"), latest.alias("kept_file_id")
    )
    return per_key.filter(F.col("n_exports") >= 2)


def landing_files_at(deliveries: DataFrame, at=None, root: str = "landing/") -> DataFrame:
    """Files directly in the landing folder at time ``at`` (all times if None).

    A path delivered more than once shows its latest delivery (ties: larger
    ``delivery_id``). Objects in subfolders are not listed.
    """
    d = deliveries
    if at is not None:
        d = d.filter(F.col("delivered_at") <= F.lit(at))
    rest = F.substring("landing_path", len(root) + 1, 1 << 30)
    direct = d.filter(F.col("landing_path").startswith(root) & ~rest.contains("/"))
    w = Window.partitionBy("landing_path").orderBy(F.col("delivered_at").desc(), F.col("delivery_id").desc())
    latest = direct.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
    return latest.select(
        "landing_path", file_name_of("landing_path").alias("file_name"), "delivery_id", "file_id"
    )
