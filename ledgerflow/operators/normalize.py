"""Unicode-normalised text columns with the Python step kept off the hot path.

NFC cannot change a string made only of code points below U+0300 (no
combining mark, nothing to compose), so such strings - nearly all statement
text - are cased by Spark's built-in ``upper``/``lower``. Only the rest is
handed to the Arrow-batched NFC UDF; the other rows reach it as nulls, which
cross to Python as a validity bitmap and are skipped there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.text import nfc_lower, nfc_upper

_NFC_STABLE = r"^[\x{00}-\x{2FF}]*$"


def with_nfc_case(df: DataFrame, src: str, dst: str, case: str) -> DataFrame:
    """Add ``dst`` = NFC of ``src`` then upper- or lower-cased (``case``)."""
    if case == "upper":
        builtin, udf = F.upper, nfc_upper
    elif case == "lower":
        builtin, udf = F.lower, nfc_lower
    else:
        raise ValueError(f"case must be 'upper' or 'lower', not {case!r}")
    text = F.col(src)
    stable = F.coalesce(text.rlike(_NFC_STABLE), F.lit(True))
    rare = udf(F.when(~stable, text))
    return df.withColumn(dst, F.when(stable, builtin(text)).otherwise(rare))
