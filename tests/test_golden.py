"""The golden statement through the silver and ledger rules, from real files."""

import datetime as dt
import os
from ledgerflow.plans.ledger_job import workbooks_to_ledger
from tests.files import GOLDEN, HEADER, workbook

D = dt.date


def _write(path, data):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def test_ledger_from_workbook(spark, workdir):
    landing = os.path.join(workdir, "landing")
    _write(os.path.join(landing, "Extrato conta corrente - 032024.xlsx"), workbook([HEADER] + GOLDEN, shared=True))
    load = workbooks_to_ledger(
        spark, landing, os.path.join(workdir, "backup"), os.path.join(workdir, "q"), "golden_ledger",
        os.path.join(workdir, "tables", "golden_ledger"),
    )
    rows = sorted(tuple(r) for r in spark.table("golden_ledger").collect())
    assert rows == sorted(
        [
            (D(2024, 2, 29), "pix-recebido", "  padaria são joão", 1250.4, "Entrada", "Fevereiro"),
            (D(2024, 2, 29), "compracomcartão", "  café  vista", -12.3, "Saída", "Fevereiro"),
            (D(2024, 3, 1), "pix-enviado", "  loja h", -5.25, "Saída", "Março"),
            (D(2024, 3, 1), "pix-enviado", "  loja h", -5.25, "Saída", "Março"),
            (D(2024, 3, 1), "pagamentodeimpostos", "  taxa", -300.0, "Saída", "Março"),
        ]
    )
    assert load.archived == 1
    assert os.listdir(landing) == []
    (load_folder,) = os.listdir(os.path.join(workdir, "backup"))
    assert os.listdir(os.path.join(workdir, "backup", load_folder)) == ["Extrato conta corrente - 032024.xlsx"]
