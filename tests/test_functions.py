"""Scalar rules on edge values."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions import (
    blank_to_null,
    compact_label,
    counterparty_text,
    detail_hour,
    month_name_pt,
    parse_amount_decimal,
    parse_amount_double,
    parse_date_lenient,
    parse_date_strict,
    plain_direction,
    scrub_details,
)
from ledgerflow.functions.dates import date_is_valid

AMOUNTS = [
    ("-12,30", -12.3, Decimal("-12.30"), Decimal("-12.30")),
    (" 7,10 ", 7.1, Decimal("7.10"), Decimal("7.10")),
    ("1.234,56", 1234.56, Decimal("1234.56"), None),
    ("-1.234.567,89", -1234567.89, Decimal("-1234567.89"), None),
    ("1.234", 1234.0, Decimal("1234.00"), Decimal("1.23")),
    ("12.5", 125.0, Decimal("125.00"), Decimal("12.50")),
    ("0,005", 0.005, Decimal("0.01"), Decimal("0.01")),
    ("100000000,00", 100000000.0, None, None),
    ("R$ 5,00", None, None, None),
    ("abc", None, None, None),
    ("n/d", None, None, None),
    ("-", None, None, None),
    (" ", None, None, None),
    ("1e5", None, None, None),
    ("Infinity", None, None, None),
    (None, None, None, None),
]


def test_amounts(spark):
    df = spark.createDataFrame([(a[0],) for a in AMOUNTS], "v string")
    got = df.select(
        "v",
        parse_amount_double("v").alias("d"),
        parse_amount_decimal("v").alias("plain"),
        parse_amount_decimal("v", thousands=None).alias("ref"),
    ).collect()
    by_text = {r.v: (r.d, r.plain, r.ref) for r in got}
    for text, d, plain, ref in AMOUNTS:
        assert by_text[text] == (d, plain, ref), text


DATES = [
    ("29/02/2024", dt.date(2024, 2, 29), dt.date(2024, 2, 29), True),
    ("2/3/2024", None, dt.date(2024, 3, 2), True),
    ("31/02/2024", None, None, False),
    ("00/00/0000", None, None, False),
    ("2024-03-02", None, None, False),
    (" 29/02/2024", None, None, False),
    (None, None, None, True),
]


def test_dates(spark):
    df = spark.createDataFrame([(d[0],) for d in DATES], "v string")
    got = df.select(
        "v", parse_date_lenient("v").alias("l"), parse_date_strict("v").alias("s"), date_is_valid("v").alias("ok")
    ).collect()
    by_text = {r.v: (r.l, r.s, r.ok) for r in got}
    for text, lenient, strict, ok in DATES:
        assert by_text[text] == (lenient, strict, ok), text


def test_month_names_null_date_is_null(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 1),), (dt.date(2024, 12, 31),), (None,)], "d date")
    assert [r.m for r in df.select(month_name_pt("d").alias("m")).collect()] == ["Março", "Dezembro", None]


@pytest.mark.parametrize(
    "label, compact",
    [("S A L D O", "saldo"), ("Pix - Enviado", "pix-enviado"), ("SALDO DO DIA", "saldododia"),
     ("Saída", "saída"), ("Tarifa\tBancária", "tarifa\tbancária"), (None, None)],
)
def test_compact_label(spark, label, compact):
    df = spark.createDataFrame([(label,)], "v string")
    assert df.select(compact_label("v")).head()[0] == compact


def test_scrub_details(spark):
    # Made-up details text mixing kept and deleted characters.
    rows = [
        ("05/02 17:55 LOJA", "  loja"),
        ("Caf\u00e9 \u00e0 vista", "caf\u00e9  vista"),
        ("A\u00e7\u00e3o\u00d7\u00f7\u00fc \u00dc \U0001F600 e\u0301", "a\u00e7\u00e3o\u00d7\u00f7   e"),
        ("A\u00a0B\tC", "a\u00a0b\tc"),
        (None, None),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "v string")
    got = [r[0] for r in df.select(scrub_details("v")).collect()]
    assert got == [r[1] for r in rows]


def test_blank_to_null_keeps_untrimmed_values(spark):
    values = ["", " ", "   ", " Saída ", "\t", " ", "Entrada", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(blank_to_null("v")).collect()]
    assert got == [None, None, None, " Saída ", "\t", " ", "Entrada", None]


def test_direction_detail_hour_counterparty(spark):
    df = spark.createDataFrame(
        [(" SAÍDA ", "05/02 17:55  Loja  Ação "), ("Entrada", "no time here"), ("Saída", "05/02 24:10 X")],
        "t string, d string",
    )
    got = df.select(plain_direction("t"), detail_hour("d"), counterparty_text("d")).collect()
    assert [tuple(r) for r in got] == [
        ("saida", 17, "Loja Ação"),
        ("entrada", None, "no time here"),
        ("saida", None, "X"),
    ]


def test_a_final_line_break_is_neither_blank_nor_a_number(spark):
    from pyspark.sql import functions as F

    from ledgerflow.functions.amounts import parse_amount_decimal
    from ledgerflow.functions.dates import parse_date_lenient
    from ledgerflow.functions.text import is_blank

    row = spark.range(1).select(
        is_blank(F.lit(" \n")).alias("blank"), parse_amount_decimal(F.lit("5,00\n")).alias("amount"), parse_date_lenient(F.lit("01/03/2024\n")).alias("date")
    ).first()
    assert tuple(row) == (False, None, None)
