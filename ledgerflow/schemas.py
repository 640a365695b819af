"""Column names and schemas shared by the statement jobs."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    StringType,
    StructField,
    StructType,
)

# Header cells of a bank statement export, mapped to the snake_case field each
# one fills. Both the degree sign (U+00B0) and the ordinal sign (U+00BA)
# spellings of the document-number header occur in exports.
HEADER_TO_FIELD = {
    "Data": "data",
    "Lançamento": "lancamento",
    "Detalhes": "detalhes",
    "N° documento": "n_documento",
    "Nº documento": "n_documento",
    "Valor": "valor",
    "Tipo Lançamento": "tipo_lancamento",
}

# The usual header of an export, in file order.
STANDARD_HEADER = ["Data", "Lançamento", "Detalhes", "N° documento", "Valor", "Tipo Lançamento"]

# Raw statement fields, in the order the usual header lists them.
RAW_FIELDS = ["data", "lancamento", "detalhes", "n_documento", "valor", "tipo_lancamento"]

RAW_LINE_SCHEMA = StructType([StructField(f, StringType(), True) for f in RAW_FIELDS])

SILVER_AMOUNT = DecimalType(10, 2)
TOTAL = DecimalType(20, 2)

SILVER_SCHEMA = StructType(
    [
        StructField("Data", DateType(), True),
        StructField("valor", SILVER_AMOUNT, True),
        StructField("lancamento", StringType(), True),
        StructField("tipoLancamento", StringType(), True),
    ]
)

LEDGER_SCHEMA = StructType(
    [
        StructField("data", DateType(), True),
        StructField("lancamento", StringType(), True),
        StructField("detalhes", StringType(), True),
        StructField("valor", DoubleType(), True),
        StructField("tipo_lancamento", StringType(), True),
        StructField("mes_referencia", StringType(), True),
    ]
)

LEDGER_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields]
