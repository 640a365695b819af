"""Statement balances: running balance, daily balance checks, reconciliation.

A statement is ordered by ``line_no``: an opening balance (`Saldo Anterior`),
then each day's transactions followed by a `Saldo do dia` line, and a closing
`S A L D O` line. Running balances are prefix sums over that order.

A plain window over each statement would put a whole statement in one task.
To keep a very large statement from becoming one straggler task, prefix sums
are computed in two levels: lines are cut into chunks of ``chunk_lines``
consecutive line numbers, each chunk is summed locally, and a small table of
per-chunk offsets (one row per chunk) supplies the total of all earlier
chunks. Only one shuffle moves line-level data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.amounts import parse_amount_exact
from ledgerflow.functions.dates import parse_date_strict
from ledgerflow.operators.lines import with_line_kind
from ledgerflow.schemas import TOTAL

DEFAULT_CHUNK_LINES = 1 << 16
#: Lines that a task works on, about; more lines make more tasks, not larger ones.
TASK_LINES = 500_000


def _chunk_of(line_no: Column, chunk_lines: int) -> Column:
    return F.floor(line_no / F.lit(chunk_lines))


def chunked_distinct_lines(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Distinct lines, hash-partitioned by ``(file_id, _chunk)``.

    The deduplication and every later per-chunk step reuse this one
    partitioning, so they add no further line-level shuffle.
    """
    # The explicit not-null filter matches the one Catalyst infers for the
    # joins downstream, so every branch shares one shuffle of the lines.
    chunked = (
        lines.select("file_id", "line_no", "lancamento", "valor")
        .filter(F.col("file_id").isNotNull())
        .withColumn("_chunk", _chunk_of(F.col("line_no"), chunk_lines))
    )
    # Left to itself, Spark sizes tasks by their compressed bytes, and lines compress so
    # well that sorting those of one task would take gigabytes.
    tasks = max(lines.sparkSession.sparkContext.defaultParallelism, -(-lines.count() // TASK_LINES))
    # Rows equal on (file_id, line_no) are exact copies, so a plain distinct
    # keeps one row per line; its grouping keys include (file_id, _chunk), so
    # it reuses the partitioning instead of shuffling again.
    return chunked.repartition(tasks, "file_id", "_chunk").distinct()


def prefix_sums(
    df: DataFrame,
    values: dict[str, Column],
    partition: str = "file_id",
    order: str = "line_no",
    attach: DataFrame | None = None,
) -> DataFrame:
    """Inclusive running sums of ``values`` per ``partition`` in ``order``.

    ``df`` must carry a ``_chunk`` column that is non-decreasing in ``order``
    within each partition (see :func:`chunked_distinct_lines`). Each value is
    added as a column of the same name holding its running sum. ``attach``
    (one row per partition value) is joined to the small offsets table, so
    its columns reach every line without reshuffling the lines.
    """
    within = Window.partitionBy(partition, "_chunk").orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    staged = df.withColumns({f"_v_{k}": v for k, v in values.items()})
    local = staged.withColumns({f"_run_{k}": F.sum(f"_v_{k}").over(within) for k in values})
    totals = staged.groupBy(partition, "_chunk").agg(
        *[F.sum(f"_v_{k}").alias(f"_tot_{k}") for k in values]
    )
    earlier = Window.partitionBy(partition).orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        partition,
        "_chunk",
        *[F.sum(f"_tot_{k}").over(earlier).alias(f"_off_{k}") for k in values],
    )
    if attach is not None:
        offsets = offsets.join(attach, partition, "left")
    joined = local.join(offsets, [partition, "_chunk"], "left")
    return joined.withColumns(
        {k: F.col(f"_run_{k}") + F.coalesce(F.col(f"_off_{k}"), F.lit(0)) for k in values}
    ).drop(*[c for k in values for c in (f"_v_{k}", f"_run_{k}", f"_off_{k}")])


def _prepared(lines: DataFrame, chunk_lines: int) -> DataFrame:
    base = chunked_distinct_lines(lines, chunk_lines)
    return with_line_kind(base).withColumn("amount", parse_amount_exact("valor"))


def _opening_balances(prepared: DataFrame) -> DataFrame:
    """Per file: amount of its first `saldoanterior` line (``has_opening`` flag)."""
    is_open = F.col("compact") == "saldoanterior"
    return prepared.groupBy("file_id").agg(
        F.min_by("amount", F.when(is_open, F.col("line_no"))).alias("opening"),
        F.coalesce(F.max(is_open), F.lit(False)).alias("has_opening"),
    )


def _running(prepared: DataFrame) -> DataFrame:
    """All lines with running transaction sum, unparsed count and opening."""
    is_tx = ~F.col("is_balance")
    return prefix_sums(
        prepared,
        {
            "run_amount": F.when(is_tx, F.coalesce(F.col("amount"), F.lit(0))).otherwise(F.lit(0)).cast(TOTAL),
            "run_unparsed": F.when(is_tx & F.col("amount").isNull(), F.lit(1)).otherwise(F.lit(0)),
        },
        attach=_opening_balances(prepared),
    )


def _balance_after() -> Column:
    ok = F.coalesce(F.col("has_opening"), F.lit(False)) & (F.col("run_unparsed") == 0)
    return F.when(ok, (F.col("opening") + F.col("run_amount")).cast(TOTAL))


def running_balance(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Every transaction line with the statement balance after it.

    ``balance`` is the opening balance plus all transactions up to and
    including the line; it is null once any of them is unreadable or when the
    statement has no opening line.
    """
    prepared = _prepared(lines, chunk_lines)
    run = _running(prepared)
    return run.filter(~F.col("is_balance")).select(
        "file_id",
        "line_no",
        F.col("amount").cast(TOTAL).alias("amount"),
        _balance_after().alias("balance"),
    )


def daily_balance_check(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Each end-of-day balance line against opening plus earlier transactions."""
    prepared = _prepared(lines, chunk_lines)
    run = _running(prepared)
    expected = _balance_after()
    reported = F.col("amount").cast(TOTAL)
    return run.filter(F.col("compact") == "saldododia").select(
        "file_id",
        "line_no",
        reported.alias("reported"),
        expected.alias("expected"),
        (reported == expected).alias("matches"),
    )


def balance_reconciliation(lines: DataFrame) -> DataFrame:
    """Opening balance plus transactions against the closing balance, per file.

    The per-file aggregation is partial before its shuffle, so a very large
    statement only sends one partial row per task.
    """
    from ledgerflow.operators.lines import prepared_lines

    p = prepared_lines(lines)
    is_tx = ~F.col("is_balance")

    def first_amount(label: str) -> Column:
        return F.min_by("amount", F.when(F.col("compact") == label, F.col("line_no")))

    per_file = p.groupBy("file_id").agg(
        first_amount("saldoanterior").alias("_open"),
        first_amount("saldo").alias("_close"),
        F.sum(F.when(is_tx, F.col("amount"))).alias("_tx"),
        F.count(F.when(is_tx & F.col("amount").isNull(), F.lit(1))).alias("n_unparsed"),
    )
    opening = F.col("_open").cast(TOTAL)
    closing = F.col("_close").cast(TOTAL)
    tx_sum = F.coalesce(F.col("_tx"), F.lit(0)).cast(TOTAL)
    difference = (closing - opening - tx_sum).cast(TOTAL)
    return per_file.select(
        "file_id",
        opening.alias("opening"),
        tx_sum.alias("tx_sum"),
        closing.alias("closing"),
        difference.alias("difference"),
        "n_unparsed",
        F.coalesce((difference == 0) & (F.col("n_unparsed") == 0), F.lit(False)).alias("reconciled"),
    )


def balance_continuity(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Each statement's opening balance against the previous month's closing.

    For every account and statement month the latest export (by export time,
    then file id) stands for the month. A month whose previous calendar
    month also has a statement gets one row: ``previous_closing`` (the `S A
    L D O` line of that month), ``opening`` (this month's `Saldo Anterior`),
    their ``difference`` and ``continuous`` (null when either is unknown).
    A break means lines are missing between two exports. Lines are reduced
    to one row per export before any join.
    """
    from ledgerflow.operators.lines import prepared_lines

    p = prepared_lines(lines)

    def first_amount(label: str) -> Column:
        return F.min_by("amount", F.when(F.col("compact") == label, F.col("line_no")))

    per_file = p.groupBy("file_id").agg(
        first_amount("saldoanterior").alias("opening"), first_amount("saldo").alias("closing")
    )
    exports = files.select("file_id", "account_id", F.col("period_start").alias("month"), "exported_at")
    latest = Window.partitionBy("account_id", "month").orderBy(F.col("exported_at").desc(), F.col("file_id").desc())
    monthly = (
        exports.withColumn("_r", F.row_number().over(latest))
        .filter(F.col("_r") == 1)
        .join(per_file, "file_id", "left")
    )
    by_month = Window.partitionBy("account_id").orderBy("month")
    prev_month = F.lag("month").over(by_month)
    prev_closing = F.lag("closing").over(by_month)
    staged = monthly.select(
        "account_id",
        "month",
        prev_month.alias("_prev_month"),
        prev_closing.cast(TOTAL).alias("previous_closing"),
        F.col("opening").cast(TOTAL).alias("opening"),
    ).filter(F.col("_prev_month") == F.add_months(F.col("month"), -1))
    difference = (F.col("opening") - F.col("previous_closing")).cast(TOTAL)
    return staged.select(
        "account_id",
        "month",
        "previous_closing",
        "opening",
        difference.alias("difference"),
        (difference == 0).alias("continuous"),
    )


def first_balance_break(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Per statement, the first end-of-day balance that stops matching.

    Built on :func:`daily_balance_check`: for each file with at least one
    daily balance line whose reported amount differs from the opening balance
    plus the transactions above it, the first such line (``line_no``,
    ``reported``, ``expected``) and how many daily lines disagree
    (``n_breaks``). Locates where an export went wrong.
    """
    breaks = daily_balance_check(lines, chunk_lines).filter(F.col("matches") == F.lit(False))
    return breaks.groupBy("file_id").agg(
        F.min("line_no").alias("line_no"),
        F.min_by("reported", "line_no").alias("reported"),
        F.min_by("expected", "line_no").alias("expected"),
        F.count(F.lit(1)).alias("n_breaks"),
    )


def account_daily_balances(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Each account's balance at the end of every calendar day of its statements.

    Of several exports of an account month the last one counts. A `Saldo do dia`
    line has no date of its own: its day is the latest posting date above it. Days
    without such a line keep the last known balance, from the opening balance on
    (``reported`` tells them apart). Lines are reduced to a row per export and day before any
    window, so a very large statement is no single task.
    """
    exports = files.select("file_id", "account_id", "period_start", "period_end", "exported_at")
    with_lines = exports.join(lines.select("file_id"), "file_id", "left_semi")
    newest = F.max(F.struct("exported_at", "file_id", "period_end")).alias("newest")
    counting = with_lines.groupBy("account_id", "period_start").agg(newest).select(
        "account_id", "period_start", "newest.period_end", "newest.file_id"
    )

    label, line_no = F.col("compact"), F.col("line_no")
    kept = with_line_kind(lines.join(counting.select("file_id"), "file_id", "left_semi"))
    posted = kept.filter(~F.col("is_balance")).groupBy("file_id", parse_date_strict("data").alias("day"))
    posted = posted.agg(F.min(line_no).alias("first_line")).join(counting, "file_id").filter("day between period_start and period_end")
    balances = kept.filter(label.isin("saldododia", "saldoanterior")).select(
        "file_id", line_no, label, parse_amount_exact("valor").cast(TOTAL).alias("amount")
    )
    opening = balances.filter(label == "saldoanterior").groupBy("file_id").agg(F.min_by("amount", line_no).alias("opening"))
    daily = balances.filter((label == "saldododia") & F.col("amount").isNotNull()).distinct()
    above = daily.join(posted.select("file_id", "day", "first_line"), "file_id").filter(F.col("first_line") < line_no)
    dated = above.groupBy("file_id", "line_no", "amount").agg(F.max("day").alias("day"))
    reported = dated.groupBy("file_id", "day").agg(F.max_by("amount", line_no).alias("amount"))

    calendar = counting.withColumn("day", F.explode(F.sequence("period_start", "period_end")))
    filled = calendar.join(reported, ["file_id", "day"], "left").join(opening, "file_id", "left")
    last_known = F.last("amount", ignorenulls=True).over(Window.partitionBy("file_id").orderBy("day"))
    return filled.select(
        "account_id", "day", F.coalesce(last_known, "opening").alias("balance"), F.col("amount").isNotNull().alias("reported")
    )


# An amount as banks write it: 1 to 15 digits with all thousands dots or none, a comma and two digits.
SOUND_AMOUNT = r"^-?(?:[0-9]{1,15}|(?=(?:[0-9]\.?){1,15},)[0-9]{1,3}(?:\.[0-9]{3})+),[0-9]{2}\z"


def recovered_amounts(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Amounts that can't be read, or would be misread, worked out from the balances around them.

    Between two balance lines that read soundly, one transaction may lack a sound
    amount: it is the difference of the balances less all other transactions. With two of them, or a
    line missing, nothing can be said. ``valor`` is the text as it stands.
    """
    typed = with_line_kind(chunked_distinct_lines(lines, chunk_lines))
    sound = F.coalesce(F.trim("valor").rlike(SOUND_AMOUNT), F.lit(False))
    typed = typed.withColumns({"sound": sound, "amount": parse_amount_exact("valor")})
    is_anchor = F.col("sound") & F.col("compact").isin("saldoanterior", "saldododia", "saldo")
    typed = typed.withColumn("anchor", F.coalesce(is_anchor, F.lit(False)))
    parts = prefix_sums(typed, {"part": F.when(F.col("anchor"), 1).otherwise(0)}).filter("part > 0")

    unsound = ~F.col("is_balance") & ~F.col("sound")
    per_part = parts.groupBy("file_id", "part").agg(
        F.min("line_no").alias("first_line"),
        F.count(F.lit(1)).alias("n_lines"),
        F.max(F.when(F.col("anchor"), F.col("amount"))).alias("balance"),
        F.coalesce(F.sum(F.when(~F.col("is_balance") & F.col("sound"), F.col("amount"))), F.lit(0)).alias("others"),
        F.count(F.when(unsound, F.lit(1))).alias("n_unsound"),
        F.max(F.when(unsound, F.col("line_no"))).alias("line_no"),
        F.max(F.when(unsound, F.col("valor"))).alias("valor"),
    )
    by_part = Window.partitionBy("file_id").orderBy("part")
    ends = per_part.withColumns({"next_line": F.lead("first_line").over(by_part), "next_balance": F.lead("balance").over(by_part)})
    whole = (F.col("n_unsound") == 1) & (F.col("next_line") - F.col("first_line") == F.col("n_lines"))
    amount = (F.col("next_balance") - F.col("balance") - F.col("others")).cast(TOTAL)
    return ends.filter(whole).select("file_id", "line_no", "valor", amount.alias("amount"))
