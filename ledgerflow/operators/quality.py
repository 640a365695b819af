"""Data-quality checks on raw statement lines.

These reports find what the cleaning rules would silently change or drop:
replayed copies, lines the two balance filters disagree on, label spellings,
lookalike transactions, unparsable values and amounts the comma-only rule
loses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.amounts import parse_amount_decimal, parse_amount_double
from ledgerflow.functions.dates import date_is_valid
from ledgerflow.functions.text import collapse_whitespace, is_blank
from ledgerflow.operators.ledger import is_ledger_line
from ledgerflow.operators.lines import LINE_KEY, distinct_lines, with_line_kind
from ledgerflow.operators.normalize import with_nfc_case
from ledgerflow.operators.silver import has_direction
from ledgerflow.schemas import TOTAL


def replayed_line_copies(lines: DataFrame) -> DataFrame:
    """Lines stored more than once, with their number of rows."""
    counts = lines.groupBy(*LINE_KEY).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.filter(F.col("n_rows") > 1)


def silver_ledger_rule_diff(lines: DataFrame) -> DataFrame:
    """Lines that the silver (direction) and ledger (label) filters disagree on."""
    d = distinct_lines(lines, "lancamento", "tipo_lancamento").select(
        "file_id",
        "line_no",
        "lancamento",
        "tipo_lancamento",
        has_direction("tipo_lancamento").alias("in_silver"),
        is_ledger_line("lancamento").alias("in_ledger"),
    )
    return d.filter(F.col("in_silver") != F.col("in_ledger"))


def label_variants(lines: DataFrame) -> DataFrame:
    """Raw label spellings under each normalised label, with line counts.

    Labels have few distinct spellings, so lines are counted per raw label
    first and only those rows are normalised.
    """
    per_raw = (
        distinct_lines(lines, "lancamento")
        .filter(F.col("lancamento").isNotNull())
        .groupBy("lancamento")
        .agg(F.count(F.lit(1)).alias("n_lines"))
        .withColumn("_lbl", collapse_whitespace("lancamento"))
    )
    named = with_nfc_case(per_raw, "_lbl", "norm_label", "lower")
    return named.select("norm_label", "lancamento", "n_lines")


_CONTENT = ["data", "lancamento", "detalhes", "valor", "tipo_lancamento"]


def possible_double_charges(lines: DataFrame) -> DataFrame:
    """Groups of transactions in one statement identical except for the number.

    Raw text is compared exactly and null matches null. Rows are reported,
    never removed.
    """
    tx = with_line_kind(distinct_lines(lines, *_CONTENT)).filter(~F.col("is_balance"))
    groups = tx.groupBy("file_id", *_CONTENT).agg(
        F.count(F.lit(1)).alias("n_copies"), F.min("line_no").alias("first_line")
    )
    return groups.filter(F.col("n_copies") >= 2).select(
        "file_id", *_CONTENT, "n_copies", F.col("first_line").cast("int")
    )


def statement_quality_report(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per export: lines, repeats, balance rows and unparsable values.

    Copies are counted per ``(file_id, line_no)`` first; both aggregations
    combine map-side, so a hot export does not land in one task.
    """
    # Copies of a line are exact, so grouping on the key plus the fields the
    # checks read yields one row per line together with its number of rows,
    # in one hash aggregate.
    per_line = lines.groupBy(*LINE_KEY, "lancamento", "data", "valor", "tipo_lancamento").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    k = with_line_kind(per_line)
    tx = ~F.col("is_balance")
    bad_amount = F.col("valor").isNotNull() & parse_amount_double("valor").isNull()
    bad_date = tx & ~date_is_valid("data")
    blank_dir = tx & F.coalesce(is_blank("tipo_lancamento"), F.lit(True))

    def count_if(c):
        return F.count(F.when(c, F.lit(1)))

    per_file = k.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        (F.sum("_rows") - F.count(F.lit(1))).cast("bigint").alias("n_repeated"),
        count_if(F.col("is_balance")).alias("n_balance"),
        count_if(tx).alias("n_transactions"),
        count_if(bad_amount).alias("n_bad_amount"),
        count_if(bad_date).alias("n_bad_date"),
        count_if(blank_dir).alias("n_blank_direction"),
    )
    counts = [
        "n_lines",
        "n_repeated",
        "n_balance",
        "n_transactions",
        "n_bad_amount",
        "n_bad_date",
        "n_blank_direction",
    ]
    joined = files.select("file_id").join(per_file, "file_id", "left")
    return joined.select(
        "file_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts]
    )


def thousands_dot_exposure(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per statement month, silver amounts the comma-only rule loses or changes."""
    silver = distinct_lines(lines, "valor", "tipo_lancamento").filter(has_direction("tipo_lancamento"))
    plain = parse_amount_decimal("valor", 10, 2, ".")
    reference = parse_amount_decimal("valor", 10, 2, None)
    lost = plain.isNotNull() & reference.isNull()
    changed = plain.isNotNull() & reference.isNotNull() & (plain != reference)
    per_file = silver.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(lost, F.lit(1))).alias("_lost"),
        F.count(F.when(changed, F.lit(1))).alias("_changed"),
        F.sum(F.when(lost, plain)).alias("_lost_total"),
    )
    joined = per_file.join(files.select("file_id", F.col("period_start").alias("month")), "file_id")
    return joined.groupBy("month").agg(
        F.sum("_n").cast("bigint").alias("n_lines"),
        F.sum("_lost").cast("bigint").alias("n_lost"),
        F.sum("_changed").cast("bigint").alias("n_changed"),
        F.coalesce(F.sum("_lost_total"), F.lit(0)).cast(TOTAL).alias("lost_total"),
    )


_LINE_FIELDS = ["data", "lancamento", "detalhes", "n_documento", "valor", "tipo_lancamento"]


def export_fingerprints(lines: DataFrame) -> DataFrame:
    """Per export: its line count and an order-free fingerprint of its lines.

    The fingerprint adds up a 64-bit hash of each distinct line's six fields
    (null and empty told apart), so two exports holding the same lines in any
    order get the same value. Sums combine map-side.
    """
    parts = [F.struct(F.col(c).isNull(), F.coalesce(F.col(c), F.lit(""))) for c in _LINE_FIELDS]
    hashed = distinct_lines(lines, *_LINE_FIELDS).select(
        "file_id", F.xxhash64(*parts).cast("decimal(38,0)").alias("_h")
    )
    return hashed.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("_h").alias("fingerprint")
    )


def overlapping_exports(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Account-months with more than one export, and whether the exports agree.

    ``n_versions`` counts the different line contents among the month's
    exports (an export without lines is one more version); ``identical`` is
    true when all exports hold the same lines. Lines are reduced to one row
    per export before the export table is joined.
    """
    prints = export_fingerprints(lines)
    exports = files.select("file_id", "account_id", F.col("period_start").alias("month")).join(
        prints, "file_id", "left"
    )
    version = F.struct(F.coalesce(F.col("n_lines"), F.lit(0)), F.coalesce(F.col("fingerprint"), F.lit(0)))
    per_month = exports.groupBy("account_id", "month").agg(
        F.count(F.lit(1)).alias("n_exports"), F.count_distinct(version).alias("n_versions")
    )
    return per_month.filter(F.col("n_exports") >= 2).withColumn(
        "identical", F.col("n_versions") == 1
    )
