"""Amount parsing for Brazilian number text (`-1.234,56`).

All parsers stay inside Spark's generated code: string replacement, a regular
expression guard and ``try_cast``. The guard accepts only an optional sign and
digits with at most one decimal point, so forms that a plain cast would also
accept (`1e5`, `Infinity`, `1.5d`) read as unparseable, like `R$ 5,00` or
`abc`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions.text import WHITESPACE_CLASS

# A signed decimal number with an optional fractional part. `\z` is the very end;
# `$` would also match before a final line break.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"

_EDGE_WHITESPACE = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"


def _to_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _point_decimal_text(text: Column, thousands: str | None) -> Column:
    """Delete the thousands separator (when given) and turn `,` into `.`."""
    s = text
    if thousands is not None:
        s = F.replace(s, F.lit(thousands), F.lit(""))
    return F.replace(s, F.lit(","), F.lit("."))


def _guarded_cast(s: Column, type_name: str) -> Column:
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast(type_name))


def parse_amount_double(text: Column | str) -> Column:
    """Amount as a double, as the ledger loads it.

    Deletes every `.`, turns every `,` into `.`, strips outer whitespace and
    reads the number: `1.234,56` -> 1234.56, `12.50` -> 1250.0. Anything else,
    or null, gives null.
    """
    s = F.regexp_replace(_point_decimal_text(_to_col(text), "."), _EDGE_WHITESPACE, "")
    return _guarded_cast(s, "double")


def parse_amount_decimal(
    text: Column | str,
    precision: int = 10,
    scale: int = 2,
    thousands: str | None = ".",
) -> Column:
    """Amount as decimal(precision, scale), rounded half up.

    With ``thousands="."`` (the default) thousands dots are removed first, so
    `1.234,56` reads 1234.56. With ``thousands=None`` only the comma is
    converted, which is the original silver rule: `1.234,56` becomes null,
    `1.234` reads 1.23 and `12.5` reads 12.50. Text that does not parse, or
    that overflows the precision, gives null.
    """
    s = F.trim(_point_decimal_text(_to_col(text), thousands))
    return _guarded_cast(s, f"decimal({precision},{scale})")


def parse_amount_exact(text: Column | str) -> Column:
    """Amount as decimal(20,2) with thousands dots removed, for analytics."""
    return parse_amount_decimal(text, precision=20, scale=2, thousands=".")
