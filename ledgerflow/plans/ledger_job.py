"""Workbooks to ledger: load statement workbooks into the ledger table.

1. List the landing folder and decode every ``.xlsx`` workbook on the
   executors (files unite by column name; a missing column is null).
2. Apply the ledger rules: drop balance rows by compacted label, compact the
   label, scrub the details, parse the amount as a double and the date as
   day/month/year, add the Portuguese month name.
3. Create the ledger table if absent and append the good rows by name.
   Lines whose non-null amount or date does not parse go to a quarantine
   dataset with their file and row number; unreadable workbooks are
   reported, and the rest still load.
4. Only after the append commits, move every visited workbook to the
   archive folder, so a failed load can simply be rerun.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.ledger import exclude_balance_rows, ledger_projection, quarantine, with_ledger_values
from ledgerflow.schemas import LEDGER_COLUMNS, LEDGER_SCHEMA
from ledgerflow.sinks.files import MOVE_SCHEMA, move_batches
from ledgerflow.sinks.ledger_table import DEFAULT_TABLE, append_rows, create_ledger_table, register_view
from ledgerflow.sources.files import storage_settings
from ledgerflow.sources.listing import list_folder
from ledgerflow.sources.workbook import XLSX_PATTERN, read_workbooks, unreadable_workbooks, workbook_lines

QUARANTINE_KEYS = ["source_file", "row_number"]


@dataclass
class LedgerLoad:
    """Outcome of one load: rows appended, rows quarantined, unreadable files."""

    loaded: DataFrame
    quarantined: DataFrame
    unreadable: DataFrame
    archived: int


def ledger_rows(lines: DataFrame, keep: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(ledger rows, quarantine rows) of raw workbook lines."""
    checked = with_ledger_values(exclude_balance_rows(lines))
    return ledger_projection(checked, keep), quarantine(checked, QUARANTINE_KEYS)


def empty_ledger(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], LEDGER_SCHEMA)


def workbooks_to_ledger(
    spark: SparkSession,
    landing: str,
    archive: str,
    quarantine_path: str,
    table: str = DEFAULT_TABLE,
    table_location: str | None = None,
) -> LedgerLoad:
    """Load every workbook in ``landing`` into ``table`` and archive the files.

    With no workbook the table is still created, nothing is appended and an
    empty typed result is returned. A missing landing folder raises.
    """
    create_ledger_table(spark, table, table_location)
    listing = list_folder(spark, landing).filter(F.col("file_name").rlike(XLSX_PATTERN))
    # Checkpointed, so that a file landing meanwhile is never archived unread.
    listing = listing.checkpoint()
    if listing.isEmpty():
        return LedgerLoad(
            empty_ledger(spark),
            spark.createDataFrame([], "source_file string, row_number long, reason string, valor string, data string"),
            spark.createDataFrame([], "source_file string, error string"),
            0,
        )
    # A reliable checkpoint cuts the lineage back to the landing files, so
    # the results stay readable after the files are archived and survive
    # lost executors.
    decoded = read_workbooks(spark, listing).checkpoint(eager=True)
    rows, bad = ledger_rows(workbook_lines(decoded))
    register_view(rows, "ledger_load")
    append_rows(spark, rows, table)
    bad.write.mode("append").parquet(quarantine_path)
    archived = listing.select("path", "file_name").mapInArrow(
        move_batches(archive, settings=storage_settings(spark)), MOVE_SCHEMA
    ).count()
    return LedgerLoad(rows.select(*LEDGER_COLUMNS), bad, unreadable_workbooks(decoded), archived)
