"""Shared preparation of statement lines.

A statement line is identified by ``(file_id, line_no)``; replayed loads can
store the same line twice, and such rows are exact copies. Lines are a bag
with no other key: separate transactions may be identical apart from their
line number, so nothing else is ever deduplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.amounts import parse_amount_exact
from ledgerflow.functions.text import compact_label

LINE_KEY = ["file_id", "line_no"]


def distinct_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """One row per ``(file_id, line_no)``, with the key and ``columns``.

    Rows equal on the key are exact copies, so keeping only the needed
    columns and dropping repeated rows leaves exactly one row per line. That
    runs as a hash aggregate whose map-side partial step collapses copies
    before the shuffle, and long text the caller does not need (details) is
    never read. Without ``columns`` all columns are kept.
    """
    if not columns:
        return lines.dropDuplicates(LINE_KEY)
    extra = [c for c in dict.fromkeys(columns) if c not in LINE_KEY]
    return lines.select(*LINE_KEY, *extra).distinct()


def with_line_kind(lines: DataFrame, label: str = "lancamento") -> DataFrame:
    """Add ``compact`` (compacted label) and ``is_balance``.

    A balance line is one whose compacted label starts with `saldo` (opening,
    daily, closing and blocked balances); every other line, including one
    without a label, is a transaction.
    """
    compact = compact_label(label)
    return lines.withColumns(
        {
            "compact": compact,
            "is_balance": F.coalesce(compact.startswith("saldo"), F.lit(False)),
        }
    )


def prepared_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """Distinct lines with ``compact``, ``is_balance`` and exact ``amount``.

    ``columns`` names further raw columns the caller needs.
    """
    base = distinct_lines(lines, "lancamento", "valor", *columns)
    return with_line_kind(base).withColumn("amount", parse_amount_exact("valor"))


def transactions(lines: DataFrame, **values: Column) -> DataFrame:
    """Distinct transaction lines (balance lines removed): key, ``amount`` and ``values``.

    ``values`` are computed from the raw fields before repeated rows are
    dropped, so the shuffle moves short typed values instead of raw text.
    """
    kept = with_line_kind(lines).filter(~F.col("is_balance"))
    computed = [value.alias(name) for name, value in values.items()]
    return kept.select(*LINE_KEY, parse_amount_exact("valor").alias("amount"), *computed).distinct()
