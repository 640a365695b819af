"""Running balances, daily checks and reconciliation against plain Python."""

import random
from decimal import Decimal

import pytest

from ledgerflow.operators import balances

SCHEMA = "file_id long, account_id long, line_no int, data string, lancamento string, detalhes string, " \
         "n_documento string, valor string, tipo_lancamento string"


def _fmt(cents: int) -> str:
    sign = "-" if cents < 0 else ""
    whole, frac = divmod(abs(cents), 100)
    return f"{sign}{whole:,}".replace(",", ".") + f",{frac:02d}"


def _statements(seed: int = 7):
    """Made-up statements: some without opening line, some with bad amounts, copies."""
    rng = random.Random(seed)
    rows = []
    for file_id in range(1, 6):
        line = 0
        bal = rng.randint(-50_000, 500_000)
        if file_id != 3:
            line += 1
            rows.append((file_id, 1, line, "29/02/2024", "Saldo Anterior", " ", " ", _fmt(bal), " "))
        for day in range(1, 4):
            for _ in range(rng.randint(1, 4)):
                line += 1
                cents = rng.randint(-200_000, 200_000)
                text = "abc" if (file_id == 4 and line == 5) else _fmt(cents)
                if text != "abc":
                    bal += cents
                rows.append((file_id, 1, line, f"0{day}/03/2024", "Pix - Enviado", "x", "1", text, "Saída"))
            line += 1
            rows.append((file_id, 1, line, "00/00/0000", "Saldo do dia", " ", " ", _fmt(bal), " "))
        line += 1
        rows.append((file_id, 1, line, "31/03/2024", "S A L D O", " ", " ", _fmt(bal + (1 if file_id == 5 else 0)), " "))
    return rows + rows[:3]


def _brute(rows):
    seen, lines = set(), {}
    for r in rows:
        if (r[0], r[2]) not in seen:
            seen.add((r[0], r[2]))
            lines.setdefault(r[0], []).append(r)
    out = {}
    for fid, ls in lines.items():
        ls.sort(key=lambda r: r[2])
        opening = next((r for r in ls if r[4] == "Saldo Anterior"), None)
        bal = None if opening is None else Decimal(opening[7].replace(".", "").replace(",", "."))
        bad = False
        for r in ls:
            if r[4].lower().replace(" ", "").startswith("saldo"):
                continue
            try:
                amt = Decimal(r[7].replace(".", "").replace(",", "."))
            except Exception:
                bad = True
                amt = None
            if bal is not None and not bad:
                bal += amt
            out[(fid, r[2])] = None if (bad or opening is None) else bal
    return out


@pytest.mark.parametrize("chunk", [2, 3, 1 << 16])
def test_running_balance_matches_brute_force(spark, chunk):
    rows = _statements()
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r.file_id, r.line_no): r.balance for r in balances.running_balance(df, chunk).collect()}
    assert got == _brute(rows)


def test_daily_checks_and_reconciliation(spark):
    df = spark.createDataFrame(_statements(), SCHEMA)
    checks = balances.daily_balance_check(df, 2).collect()
    by_file = {}
    for r in checks:
        by_file.setdefault(r.file_id, set()).add(r.matches)
    assert by_file[1] == {True} and by_file[3] == {None}
    assert None in by_file[4]
    rec = {r.file_id: r for r in balances.balance_reconciliation(df).collect()}
    assert rec[1].reconciled and rec[2].reconciled
    assert rec[3].opening is None and not rec[3].reconciled
    assert rec[4].n_unparsed == 1 and not rec[4].reconciled
    assert rec[5].difference == Decimal("0.01") and not rec[5].reconciled


SIZED = [balances.recovered_amounts, balances.daily_balance_check, balances.running_balance, balances.first_balance_break]


@pytest.mark.parametrize("report", SIZED)
def test_more_lines_make_more_tasks_not_larger_ones(spark, monkeypatch, report):
    lines = spark.createDataFrame(_statements(), SCHEMA)
    expected = sorted(map(str, report(lines).collect()))
    monkeypatch.setattr(balances, "TASK_LINES", 2)
    small = report(lines)
    tasks = -(-lines.count() // 2)
    assert f", {tasks}), REPARTITION_BY_NUM" in small._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(str, small.collect())) == expected
