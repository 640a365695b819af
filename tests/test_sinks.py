"""Ledger table lifecycle and the byte-for-byte bronze copy."""

import datetime as dt
import hashlib
import os

import pytest
from ledgerflow.plans.bronze_job import landing_to_bronze

RAW = "data string, lancamento string, detalhes string, n_documento string, valor string, tipo_lancamento string"


def _write(path, data):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def test_bronze_copy_keys_hashes_reruns(spark, workdir):
    landing = os.path.join(workdir, "landing")
    # Made-up landed objects: names as banks and desktops produce them, tiny fake contents.
    files = {
        "Extrato conta corrente - 032024.csv": b"a;b\r\n1;2\r\n",
        "_tmp_upload.csv": b"hidden",
        ".~lock.extrato.xlsx#": b"lock",
        "vazio.csv": b"",
        "Extrato - Março 2024.XLSX": b"PK\x03\x04 not really",
    }
    for name, data in files.items():
        _write(os.path.join(landing, name), data)
    _write(os.path.join(landing, "comprovantes", "pix.pdf"), b"%PDF")
    bronze = os.path.join(workdir, "bronze")
    day = dt.date(2024, 4, 5)
    manifest = {r.key: (r.length, r.sha256) for r in landing_to_bronze(spark, landing, bronze, day, os.path.join(workdir, "m1")).collect()}
    assert manifest == {
        f"05-04-2024/{n}": (len(d), hashlib.sha256(d).hexdigest()) for n, d in files.items()
    }
    for key, (length, digest) in manifest.items():
        with open(os.path.join(bronze, key), "rb") as fh:
            assert hashlib.sha256(fh.read()).hexdigest() == digest
    assert sorted(os.listdir(landing)) == sorted(list(files) + ["comprovantes"])
    # Rerun for the same day replaces its keys; another day adds a copy.
    _write(os.path.join(landing, "vazio.csv"), b"now filled")
    landing_to_bronze(spark, landing, bronze, day, os.path.join(workdir, "m2"))
    with open(os.path.join(bronze, "05-04-2024", "vazio.csv"), "rb") as fh:
        assert fh.read() == b"now filled"
    landing_to_bronze(spark, landing, bronze, dt.date(2024, 4, 6), os.path.join(workdir, "m3"))
    assert sorted(os.listdir(bronze)) == ["05-04-2024", "06-04-2024"]
    assert not [n for n in os.listdir(os.path.join(bronze, "05-04-2024")) if n.endswith(".part")]


def test_bronze_empty_and_missing_landing(spark, workdir):
    empty = os.path.join(workdir, "empty")
    os.makedirs(empty)
    bronze = os.path.join(workdir, "bronze")
    assert landing_to_bronze(spark, empty, bronze, dt.date(2024, 1, 1), os.path.join(workdir, "m")).count() == 0
    assert not os.path.exists(bronze)
    with pytest.raises(Exception):
        landing_to_bronze(spark, os.path.join(workdir, "missing"), bronze, dt.date(2024, 1, 1), os.path.join(workdir, "m2"))
