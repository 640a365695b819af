"""The workbook ledger load: quarantine, unreadable files, empty input, plans."""

import os

from ledgerflow.plans import ledger_job
from ledgerflow.schemas import LEDGER_SCHEMA
from tests.files import GOLDEN, HEADER, workbook


def _write(path, data):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def _load(spark, workdir, table):
    return ledger_job.workbooks_to_ledger(
        spark,
        os.path.join(workdir, "landing"),
        os.path.join(workdir, "backup"),
        os.path.join(workdir, "quarantine"),
        table,
        os.path.join(workdir, "tables", table),
    )


def test_bad_lines_quarantined_unreadable_reported(spark, workdir):
    landing = os.path.join(workdir, "landing")
    # The invented golden statement plus made-up lines with a bad amount, a bad date and no label.
    rows = [HEADER] + GOLDEN + [
        ["2/3/2024", "Tarifa", "x", "1", "R$ 5,00", "Saída"],
        ["31/02/2024", "Tarifa", "x", "2", "-1,00", "Saída"],
        [None, None, None, None, None, "Saída"],
    ]
    good = workbook(rows)
    _write(os.path.join(landing, "a.xlsx"), good)
    _write(os.path.join(landing, "broken.xlsx"), good[:100])
    _write(os.path.join(landing, "notes.txt"), b"left alone")
    load = _load(spark, workdir, "ledger_q")
    assert spark.table("ledger_q").count() == 6
    q = sorted((r.source_file, r.row_number, r.reason) for r in load.quarantined.collect())
    assert q == [("a.xlsx", 10, "amount"), ("a.xlsx", 11, "date")]
    assert [r.source_file for r in load.unreadable.collect()] == ["broken.xlsx"]
    assert sorted(name for _, _, names in os.walk(os.path.join(workdir, "backup")) for name in names) == ["a.xlsx", "broken.xlsx"]
    assert os.listdir(landing) == ["notes.txt"]


def test_no_workbooks_loads_nothing(spark, workdir):
    os.makedirs(os.path.join(workdir, "landing"))
    load = _load(spark, workdir, "ledger_empty")
    assert load.loaded.count() == 0 and load.loaded.schema == LEDGER_SCHEMA
    assert spark.table("ledger_empty").count() == 0
