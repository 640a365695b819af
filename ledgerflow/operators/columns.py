"""Per-line views of single cleaning rules, keyed by ``(file_id, line_no)``.

Each view applies one rule to every distinct line so the rule can be checked
and inspected on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerflow.functions.amounts import parse_amount_decimal, parse_amount_double
from ledgerflow.functions.dates import date_is_valid, month_name_pt, parse_date_lenient, parse_date_strict
from ledgerflow.functions.text import compact_label, scrub_details
from ledgerflow.operators.ledger import exclude_balance_rows
from ledgerflow.operators.lines import distinct_lines


def _per_line(lines: DataFrame, source: str, **columns) -> DataFrame:
    """Each distinct line's key with ``columns`` computed from raw ``source``."""
    return distinct_lines(lines, source).select("file_id", "line_no", *[c.alias(n) for n, c in columns.items()])


def compact_labels(lines: DataFrame) -> DataFrame:
    return _per_line(lines, "lancamento", label=compact_label("lancamento"))


def scrubbed_details(lines: DataFrame) -> DataFrame:
    return _per_line(lines, "detalhes", details=scrub_details("detalhes"))


def amounts_double(lines: DataFrame) -> DataFrame:
    return _per_line(lines, "valor", amount=parse_amount_double("valor"))


def amounts_decimal(lines: DataFrame) -> DataFrame:
    """Amounts under both thousands modes: dots removed, and comma only."""
    return _per_line(
        lines,
        "valor",
        amount_plain=parse_amount_decimal("valor", 10, 2, "."),
        amount_reference=parse_amount_decimal("valor", 10, 2, None),
    )


def dates_lenient(lines: DataFrame) -> DataFrame:
    return _per_line(lines, "data", posting_date=parse_date_lenient("data"))


def dates_strict(lines: DataFrame) -> DataFrame:
    return _per_line(lines, "data", posting_date=parse_date_strict("data"), valid=date_is_valid("data"))


def month_names(lines: DataFrame) -> DataFrame:
    d = parse_date_strict("data")
    return _per_line(lines, "data", posting_date=d, mes_referencia=month_name_pt(d))


def transaction_labels(lines: DataFrame) -> DataFrame:
    """Distinct lines kept by the ledger's label-based balance filter."""
    return exclude_balance_rows(distinct_lines(lines, "lancamento")).select("file_id", "line_no", "lancamento")


__all__ = [
    "amounts_decimal",
    "amounts_double",
    "compact_labels",
    "dates_lenient",
    "dates_strict",
    "month_names",
    "scrubbed_details",
    "transaction_labels",
]
