"""Prepared line table: distinct statement lines, bucketed by export.

Every report deduplicates replayed copies of lines itself. When many reports
run over the same lines, write the distinct lines once as a catalog table
bucketed (and sorted) by ``file_id``: Spark then knows the table is already
clustered by export, so deduplication and per-export aggregations over it
need no shuffle, and joins on ``file_id`` with another table bucketed the same
way are co-located.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators.lines import distinct_lines

DEFAULT_BUCKETS = 64


def write_line_table(
    spark: SparkSession,
    lines: DataFrame,
    table: str,
    location: str,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Write the distinct lines as ``table`` at ``location``; return the table.

    Choose ``buckets`` so that one bucket of the largest day's data fits a
    task comfortably (hundreds of MB); the table is replaced if it exists.
    """
    (
        distinct_lines(lines)
        .write.mode("overwrite")
        .bucketBy(buckets, "file_id")
        .sortBy("file_id", "line_no")
        .option("path", location)
        .saveAsTable(table)
    )
    return spark.table(table)
