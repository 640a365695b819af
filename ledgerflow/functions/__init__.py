"""Column -> Column rules for statement text: amounts, dates, labels, keys."""

from ledgerflow.functions.amounts import (
    parse_amount_decimal,
    parse_amount_double,
    parse_amount_exact,
)
from ledgerflow.functions.dates import month_name_pt, parse_date_lenient, parse_date_strict
from ledgerflow.functions.text import (
    blank_to_null,
    collapse_whitespace,
    compact_label,
    counterparty_text,
    detail_hour,
    is_blank,
    nfc_upper,
    nfc_lower,
    plain_direction,
    scrub_details,
)

__all__ = [
    "blank_to_null",
    "collapse_whitespace",
    "compact_label",
    "counterparty_text",
    "detail_hour",
    "is_blank",
    "month_name_pt",
    "nfc_lower",
    "nfc_upper",
    "parse_amount_decimal",
    "parse_amount_double",
    "parse_amount_exact",
    "parse_date_lenient",
    "parse_date_strict",
    "plain_direction",
    "scrub_details",
]
