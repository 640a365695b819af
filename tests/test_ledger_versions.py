"""Newest exports, repeated loads, filled balances and recurring payments, worked by hand."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from ledgerflow.operators import analytics, balances, reloads
from ledgerflow.streaming import newest_exports

LINES = "file_id long, line_no int, account_id long, data string, lancamento string, detalhes string, n_documento string, valor string, tipo_lancamento string"
FILES = "file_id long, account_id long, period_start date, period_end date, exported_at timestamp"
JAN, FEB = dt.date(2024, 1, 1), dt.date(2024, 2, 1)


def line(file_id, line_no, data, label, valor, details="01/01 10:00 Loja", account=1):
    return (file_id, line_no, account, data, label, details, "1", valor, "Saída")


@pytest.mark.parametrize("order", [[1, 2, 3, 4], [4, 3, 2, 1], [2, 4, 1, 3]])
def test_ledger_keeps_the_newest_export_in_any_order_of_arrival(spark, workdir, order):
    # Made-up exports: 1 and 2 of January, 3 of February, 4 newer but without lines.
    exports = [(1, 1, JAN, dt.datetime(2024, 2, 1)), (2, 1, JAN, dt.datetime(2024, 2, 9)), (3, 1, FEB, dt.datetime(2024, 3, 1)), (4, 1, JAN, dt.datetime(2024, 5, 1))]
    exports = spark.createDataFrame(exports, "file_id long, account_id long, month date, exported_at timestamp")
    rows = [line(1, 1, "02/01/2024", "Tarifa", "-1,00"), line(2, 1, "02/01/2024", "Tarifa", "-2,00"), line(2, 2, "02/01/2024", "Tarifa", "-2,00"),
            line(2, 3, "02/01/2024", "Tarifa", "abc"), line(3, 1, "02/02/2024", "Tarifa", "-3,00"), line(3, 2, "02/02/2024", "S A L D O", "1,00")]
    lines = spark.createDataFrame(rows, LINES)
    for batch, file_id in enumerate(order):
        for _ in range(2):  # each batch is replayed
            newest_exports.load_exports(spark, exports.filter(f"file_id = {file_id}"), lines, workdir, batch)
    newest_exports.load_exports(spark, exports.filter("file_id = 1"), lines, workdir, 9)
    got = sorted((r.month, r.file_id, r.line_no, r.valor) for r in newest_exports.read_newest_ledger(spark, workdir).collect())
    assert got == [(JAN, 2, 1, -2.0), (JAN, 2, 2, -2.0), (FEB, 3, 1, -3.0)]
    # February came once and was never written again.
    written = spark.read.parquet(os.path.join(workdir, "versions")).filter("file_id = 3").count()
    assert written == 1 and spark.read.parquet(os.path.join(workdir, "quarantine")).filter("line_no = 3").count() == 1


def test_loads_match_by_their_rare_rows(spark):
    def row(day, value):
        return (dt.date(2024, 1, day), "tarifa", None, float(value), "Saída", "Janeiro")

    fee = row(1, -9)
    contents = {
        1: ("a.xlsx", [fee, row(2, 1), row(2, 1), row(3, 2)]),
        2: ("b.xlsx", [fee, row(2, 1), row(2, 1)]),  # three rows of load 1
        3: ("a.xlsx", [fee, row(2, 1), row(2, 1), row(3, 2)]),  # load 1 again, so only load 2 has another name
        4: ("c.xlsx", [fee, row(4, 1), row(5, 2)]),  # a fee in common is chance
        5: ("d.xlsx", [fee]),
        6: ("e.xlsx", [fee, row(2, 1), row(6, 1), row(7, 1)]),  # half isn't enough
    }
    rows = [(i, *r) for i, (_, own) in contents.items() for r in own] + [(99, *fee)]
    loads = [(i, name, dt.datetime(2024, 2, 1 + i // 3)) for i, (name, _) in contents.items()]
    found = reloads.duplicate_loads(
        spark.createDataFrame(rows, "load_id long, data date, lancamento string, detalhes string, valor double, tipo_lancamento string, mes_referencia string"),
        spark.createDataFrame(loads, "load_id long, file_name string, loaded_at timestamp"),
    )
    assert sorted(map(tuple, found.collect())) == [(2, 1, 3, 3), (3, 2, 4, 3), (5, 1, 1, 1)]


def test_days_without_postings_keep_the_last_balance(spark):
    rows = [line(1, 1, "31/12/2023", "Saldo Anterior", "10,00"), line(1, 2, "03/01/2024", "Tarifa", "-1,00"), line(1, 3, "00/00/0000", "Saldo do dia", "9,00"),
            line(1, 4, "05/01/2024", "Tarifa", "-2,00"), line(1, 5, "28/12/2023", "Tarifa", "-1,00"), line(1, 6, "00/00/0000", "Saldo do dia", "6,00"),
            line(2, 1, "03/01/2024", "Tarifa", "-1,00"), line(2, 2, "00/00/0000", "Saldo do dia", "1,00")]
    files = [(1, 1, JAN, dt.date(2024, 1, 7), dt.datetime(2024, 2, 2)), (2, 1, JAN, dt.date(2024, 1, 7), dt.datetime(2024, 2, 1)), (3, 1, JAN, dt.date(2024, 1, 7), dt.datetime(2024, 3, 1))]
    found = balances.account_daily_balances(spark.createDataFrame(rows, LINES), spark.createDataFrame(files, FILES)).collect()
    got = [(r.day.day, r.balance, r.reported) for r in sorted(found, key=lambda r: r.day)]
    assert got == [(d, Decimal(b), d in (3, 5)) for d, b in enumerate((10, 10, 9, 9, 6, 6, 6), 1)]


def test_runs_of_months_end_where_a_month_is_missing(spark):
    months = [(2023, 11), (2023, 12), (2024, 1), (2024, 3), (2024, 4), (2024, 5), (2024, 6), (2024, 8), (2024, 9)]
    files = [(i, 1, dt.date(y, m, 1), dt.date(y, m, 28), dt.datetime(2025, 1, 1)) for i, (y, m) in enumerate(months)]
    rows = [line(i, n, "01/01/2024", "Pix", "-5,00", f"01/01 1{n}:00 {name}") for i in range(len(months)) for n, name in enumerate(("Loja  Um", "LOJA um"))]
    found = analytics.recurring_payments(spark.createDataFrame(rows, LINES), spark.createDataFrame(files, FILES)).collect()
    got = sorted((r.counterparty, r.first_month, r.last_month, r.n_months, r.n_payments, r.outflow) for r in found)
    assert got == [
        ("LOJA UM", dt.date(2023, 11, 1), dt.date(2024, 1, 1), 3, 6, Decimal(30)),
        ("LOJA UM", dt.date(2024, 3, 1), dt.date(2024, 6, 1), 4, 8, Decimal(40)),
    ]


def test_payments_far_above_the_earlier_median_are_flagged(spark):
    files = [(i, 1, dt.date(2024, i, 1), dt.date(2024, i, 28), dt.datetime(2025, 1, 1)) for i in range(1, 6)]
    amounts = {1: ["1,00", "2,00"], 2: ["3,00", "4,00", "500,00"], 3: ["30,00", "30,01", "7,00"], 4: ["30,01"], 5: ["70,00", "70,01"]}
    rows = [line(i, n, "01/01/2024", "Pix", f"-{v}", "01/01 10:00 " + ("Loja  Um" if n % 2 else "LOJA um")) for i, own in amounts.items() for n, v in enumerate(own)]
    found = analytics.unusual_payments(spark.createDataFrame(rows + rows[:3], LINES), spark.createDataFrame(files, FILES)).collect()
    # Before March: 1 2 3 4 500. Before April: 1 2 3 4 7 30 30.01 500, so 4. Before May: with 30.01, so 7.
    assert sorted((r.file_id, r.line_no, r.outflow, r.usual, r.n_earlier) for r in found) == [
        (3, 1, Decimal("30.01"), Decimal(3), 5), (5, 1, Decimal("70.01"), Decimal(7), 9),
    ]
