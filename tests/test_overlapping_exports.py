"""Exports of one account-month compared by their lines, in any order."""

import datetime as dt

from ledgerflow.operators.quality import overlapping_exports

LINES = "file_id long, account_id long, line_no int, data string, lancamento string, detalhes string, " \
        "n_documento string, valor string, tipo_lancamento string"
FILES = "file_id long, account_id long, period_start date"


def test_same_lines_in_other_order_agree_and_null_differs_from_empty(spark):
    # Made-up exports: 1 and 2 hold the same lines in another order (2 also
    # has a replayed copy); 3 differs from 4 only by a null against an empty
    # value; 5 has no lines; 6 is alone in its month.
    a = ("01/03/2024", "Pix - Enviado", "x", "1", "-5,25", "Saída")
    b = ("02/03/2024", "Tarifa", None, "2", "-1,00", "Saída")
    c = ("02/03/2024", "Tarifa", "", "2", "-1,00", "Saída")
    rows = [
        (1, 10, 1, *a), (1, 10, 2, *b),
        (2, 10, 1, *b), (2, 10, 2, *a), (2, 10, 2, *a),
        (3, 20, 1, *b), (4, 20, 1, *c),
        (6, 30, 1, *a),
    ]
    march, april = dt.date(2024, 3, 1), dt.date(2024, 4, 1)
    files = [(1, 10, march), (2, 10, march), (3, 20, march), (4, 20, march), (5, 20, march), (6, 30, april)]
    got = overlapping_exports(spark.createDataFrame(rows, LINES), spark.createDataFrame(files, FILES)).collect()
    assert sorted(tuple(r) for r in got) == [
        (10, march, 2, 1, True),
        (20, march, 3, 3, False),
    ]
