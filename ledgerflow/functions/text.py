"""Text rules for statement labels, details and directions.

Everything except Unicode normalisation runs as built-in Spark expressions.
NFC has no built-in, so :func:`nfc_lower` and :func:`nfc_upper` are Arrow
batched pandas UDFs; callers apply them after an aggregation has reduced the
text to its distinct values.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Whitespace as Python's str.isspace sees it: ASCII controls 9-13 and 28-31,
# NEL, and every Unicode space, line and paragraph separator (Java syntax).
WHITESPACE_CLASS = r"[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]"

# Characters the ledger keeps in details: a-z, A-Z, U+00E1-U+00FA,
# U+00C1-U+00DA and whitespace. Everything else is deleted.
SCRUB_PATTERN = r"[^a-zA-Z\x{E1}-\x{FA}\x{C1}-\x{DA}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]"

# A details text starts with the posting day and time, `dd/MM HH:mm`.
DETAIL_TIME_PREFIX = r"^[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2} "
_DETAIL_HOUR = r"^[0-9]{2}/[0-9]{2} ([01][0-9]|2[0-3]):[0-9]{2}"

# Accented Latin vowels and c-cedilla, with their plain letters.
_ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüç"
_PLAIN = "aaaaaeeeeiiiiooooouuuuc"


def _to_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def compact_label(c: Column | str) -> Column:
    """Lower-case and delete every U+0020: `S A L D O` -> `saldo`."""
    return F.replace(F.lower(_to_col(c)), F.lit(" "), F.lit(""))


def is_blank(c: Column | str) -> Column:
    """True for an empty or all-U+0020 value, null for null."""
    return _to_col(c).rlike(r"^ *\z")


def blank_to_null(c: Column | str) -> Column:
    """Null for an empty or all-space value; anything else unchanged."""
    col = _to_col(c)
    return F.when(~is_blank(col), col)


def scrub_details(c: Column | str) -> Column:
    """Keep letters in the fixed code-point ranges and whitespace, then lower-case.

    Not trimmed: `05/02 17:55 LOJA` gives two spaces then `loja`.
    """
    return F.lower(F.regexp_replace(_to_col(c), SCRUB_PATTERN, ""))


def collapse_whitespace(c: Column | str) -> Column:
    """Turn every whitespace run into one space and trim the ends."""
    return F.trim(F.regexp_replace(_to_col(c), f"{WHITESPACE_CLASS}+", " "))


def counterparty_text(c: Column | str) -> Column:
    """Details without the `dd/MM HH:mm ` prefix, whitespace collapsed.

    Empty results are null. Apply :func:`nfc_upper` afterwards to finish the
    counterparty name.
    """
    s = collapse_whitespace(F.regexp_replace(_to_col(c), DETAIL_TIME_PREFIX, ""))
    return F.when(s != "", s)


def detail_hour(c: Column | str) -> Column:
    """Hour (0-23) of the time printed at the start of the details, else null."""
    d = _to_col(c)
    return F.when(d.rlike(_DETAIL_HOUR), F.substring(d, 7, 2).cast("int"))


def plain_direction(c: Column | str) -> Column:
    """Direction trimmed, lower-cased and without accents: ` SAÍDA ` -> `saida`."""
    s = F.lower(collapse_whitespace(_to_col(c)))
    s = F.regexp_replace(s, r"\p{M}+", "")
    return F.translate(s, _ACCENTED, _PLAIN)


def _nfc(values: pd.Series, case) -> pd.Series:
    out = pd.Series([None] * len(values), index=values.index, dtype=object)
    present = values.notna()
    if present.any():
        out[present] = [case(unicodedata.normalize("NFC", v)) for v in values[present]]
    return out


@pandas_udf(StringType())
def nfc_lower(values: pd.Series) -> pd.Series:
    """Unicode NFC, then lower-case."""
    return _nfc(values, str.lower)


@pandas_udf(StringType())
def nfc_upper(values: pd.Series) -> pd.Series:
    """Unicode NFC, then upper-case."""
    return _nfc(values, str.upper)
