"""Date parsing for statement text and Portuguese month names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Portuguese month names, January to December, as the ledger stores them.
MONTHS_PT = [
    "Janeiro",
    "Fevereiro",
    "Março",
    "Abril",
    "Maio",
    "Junho",
    "Julho",
    "Agosto",
    "Setembro",
    "Outubro",
    "Novembro",
    "Dezembro",
]

_PADDED = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
_LOOSE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"


def _to_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_lenient(text: Column | str) -> Column:
    """`dd/MM/yyyy` with two-digit day and month; anything else gives null.

    Impossible dates (`31/02/2024`, the `00/00/0000` of daily balance rows),
    unpadded, ISO-ordered or padded-with-spaces text all give null.
    """
    t = _to_col(text)
    return F.when(t.rlike(_PADDED), F.try_to_date(t, "dd/MM/yyyy"))


def parse_date_strict(text: Column | str) -> Column:
    """Day/month/four-digit year, day and month with one or two digits.

    Gives null for text that is not such a date; pair it with
    :func:`date_is_valid` to tell a bad date from a missing one.
    """
    t = _to_col(text)
    return F.when(t.rlike(_LOOSE), F.try_to_date(t, "d/M/yyyy"))


def date_is_valid(text: Column | str) -> Column:
    """True when the text is null or parses with :func:`parse_date_strict`."""
    t = _to_col(text)
    return t.isNull() | parse_date_strict(t).isNotNull()


def month_name_pt(date: Column | str) -> Column:
    """Capitalised Portuguese name of the date's month; null for a null date."""
    names = F.array(*[F.lit(n) for n in MONTHS_PT])
    return F.try_element_at(names, F.month(_to_col(date)))
