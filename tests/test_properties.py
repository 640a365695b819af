"""Properties: Brazilian amount text round-trips through the parsers."""

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerflow.functions import parse_amount_decimal, parse_amount_double


def brazilian(cents: int, thousands: bool) -> str:
    sign = "-" if cents < 0 else ""
    whole, frac = divmod(abs(cents), 100)
    digits = f"{whole:,}".replace(",", ".") if thousands else str(whole)
    return f"{sign}{digits},{frac:02d}"


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=-(10**10) + 1, max_value=10**10 - 1), min_size=1, max_size=300))
def test_format_then_parse_returns_the_amount(spark, cents_list):
    rows = [(brazilian(c, True), brazilian(c, False), c) for c in cents_list]
    df = spark.createDataFrame(rows, "with_dots string, plain string, cents long")
    got = df.select(
        "cents",
        parse_amount_decimal("with_dots").alias("a"),
        parse_amount_decimal("plain", thousands=None).alias("b"),
        parse_amount_double("with_dots").alias("d"),
    ).collect()
    for r in got:
        value = Decimal(r.cents) / 100
        assert r.a == value and r.b == value
        assert abs(r.d - float(value)) <= 1e-6 * max(1.0, abs(float(value)))
