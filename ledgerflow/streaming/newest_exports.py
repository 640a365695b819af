"""A ledger that holds the newest export of every account month, whatever the order of arrival.

Records of delivered exports stream in. Each micro-batch finds the exports that are
newer than what the ledger holds for their account months, and writes their
rows, their unparsable lines and last their versions, each into a partition
named by the batch. Account months without a newer export are not touched. The
ledger is the rows of the latest version of each account month, so late, repeated
and replayed deliveries change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.operators.ledger import RAW_LEDGER_FIELDS, exclude_balance_rows, ledger_projection, quarantine, with_ledger_values
from ledgerflow.operators.lines import distinct_lines
from ledgerflow.schemas import LEDGER_COLUMNS
from ledgerflow.sources.listing import path_exists

ACCOUNT_MONTH = ["account_id", "month"]


def latest_versions(versions: DataFrame) -> DataFrame:
    """One export per account month: the last exported, ties to the larger file id."""
    latest = F.max(F.struct("exported_at", "file_id")).alias("latest")
    return versions.groupBy(*ACCOUNT_MONTH).agg(latest).select(*ACCOUNT_MONTH, "latest.*")


def load_exports(spark: SparkSession, exports: DataFrame, lines: DataFrame, ledger: str, batch_id: int) -> None:
    """Put those of ``exports`` into ``ledger`` that are newer than what it holds.

    ``exports`` has ``file_id, account_id, month, exported_at`` and ``lines`` the raw
    lines by ``file_id`` and ``line_no``. An export without lines counts for nothing.
    """
    found = latest_versions(exports.join(lines.select("file_id"), "file_id", "left_semi"))
    if path_exists(spark, f"{ledger}/versions"):
        held = spark.read.parquet(f"{ledger}/versions").filter(F.col("batch_id") != batch_id)
        held = latest_versions(held).select(*ACCOUNT_MONTH, F.struct("exported_at", "file_id").alias("held"))
        newer = F.col("held").isNull() | (F.struct("exported_at", "file_id") > F.col("held"))
        found = found.join(held, ACCOUNT_MONTH, "left").filter(newer).drop("held")
    found = found.persist()
    own = lines.join(found.select("file_id"), "file_id", "left_semi")
    checked = with_ledger_values(exclude_balance_rows(distinct_lines(own, *RAW_LEDGER_FIELDS))).persist()
    try:
        rows = ledger_projection(checked, ["file_id", "line_no"])
        rows.write.mode("overwrite").parquet(f"{ledger}/rows/batch_id={batch_id}")
        quarantine(checked, ["file_id", "line_no"]).write.mode("overwrite").parquet(f"{ledger}/quarantine/batch_id={batch_id}")
        found.write.mode("overwrite").parquet(f"{ledger}/versions/batch_id={batch_id}")
    finally:
        checked.unpersist()
        found.unpersist()


def run_newest_exports(
    spark: SparkSession, deliveries: str, schema: StructType, exports: DataFrame, lines: DataFrame, ledger: str, state: str
) -> None:
    """Load all exports whose delivery records are now under ``deliveries``, then stop.

    Records are Parquet files of ``schema`` with a ``file_id``; those of other files are passed over.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        delivered = exports.join(batch.select("file_id"), "file_id", "left_semi")
        load_exports(spark, delivered, lines, ledger, batch_id)

    stream = spark.readStream.schema(schema).parquet(deliveries)
    query = stream.writeStream.foreachBatch(load).option("checkpointLocation", state).trigger(availableNow=True).start()
    query.awaitTermination()


def read_newest_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """The ledger rows of each account month's newest export."""
    versions = spark.read.parquet(f"{ledger}/versions").select(*ACCOUNT_MONTH, "exported_at", "file_id", "batch_id")
    key = F.struct("exported_at", "file_id", "batch_id")  # a replay may have written a version twice
    current = versions.groupBy(*ACCOUNT_MONTH).agg(F.max(key).alias("latest")).select(*ACCOUNT_MONTH, "latest.file_id", "latest.batch_id")
    rows = spark.read.parquet(f"{ledger}/rows").join(current, ["file_id", "batch_id"])
    return rows.select(*ACCOUNT_MONTH, "file_id", "line_no", *LEDGER_COLUMNS)
