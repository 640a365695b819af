"""Reports over statement lines: totals, flows, counterparties, outliers.

Every report starts from distinct transaction lines (see
:mod:`ledgerflow.operators.lines`). Reports that need the statement month
first aggregate lines per export and only then join the export table, so the
join sees one row per export instead of one per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.dates import parse_date_strict
from ledgerflow.functions.text import (
    collapse_whitespace,
    counterparty_text,
    detail_hour,
    plain_direction,
)
from ledgerflow.operators.lines import transactions
from ledgerflow.operators.normalize import with_nfc_case
from ledgerflow.schemas import TOTAL

def _sum_or_zero(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0).cast(TOTAL)).cast(TOTAL)


def _inflow(amount: Column) -> Column:
    return F.when(amount > 0, amount)


def _outflow(amount: Column) -> Column:
    return F.when(amount < 0, amount)


def _export_months(files: DataFrame) -> DataFrame:
    return files.select("file_id", F.col("period_start").alias("month"))


def account_monthly_totals(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Inflow and outflow totals per account and statement month."""
    a = F.col("amount")
    per_file = transactions(lines).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_transactions"),
        F.count(F.when(a.isNull(), F.lit(1))).alias("n_unparsed"),
        F.sum(_inflow(a)).alias("inflow"),
        F.sum(_outflow(a)).alias("outflow"),
    )
    joined = per_file.join(files.select("file_id", "account_id", "period_start"), "file_id")
    return joined.groupBy("account_id", F.col("period_start").alias("month")).agg(
        F.sum("n_transactions").cast("bigint").alias("n_transactions"),
        F.sum("n_unparsed").cast("bigint").alias("n_unparsed"),
        _sum_or_zero(F.col("inflow")).alias("inflow_total"),
        _sum_or_zero(F.col("outflow")).alias("outflow_total"),
    )


def daily_net_flow(lines: DataFrame) -> DataFrame:
    """Net amount and transaction count per account and posting date."""
    tx = transactions(lines, account_id=F.col("account_id"), posting_date=parse_date_strict("data"))
    return tx.groupBy("account_id", "posting_date").agg(
        F.count(F.lit(1)).alias("n_transactions"),
        _sum_or_zero(F.col("amount")).alias("net"),
    )


def direction_sign_mismatch(lines: DataFrame) -> DataFrame:
    """Transactions whose direction text contradicts the amount's sign."""
    tx = transactions(lines, direction=plain_direction("tipo_lancamento"))
    a, d = F.col("amount"), F.col("direction")
    wrong = ((d == "entrada") & (a < 0)) | ((d == "saida") & (a > 0))
    return tx.filter(wrong).select("file_id", "line_no", "direction", a.cast(TOTAL).alias("amount"))


def late_postings(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Transactions dated outside their statement's month.

    Each line needs its export's period, so the dated transaction lines (key
    and date only) meet the export table directly; Spark broadcasts that
    table when it measures it small and otherwise joins by ``file_id``, with
    adaptive skew handling for a very large export.
    """
    tx = (
        transactions(lines, posting_date=parse_date_strict("data"))
        .filter(F.col("posting_date").isNotNull())
        .select("file_id", "line_no", "posting_date")
    )
    joined = tx.join(files.select("file_id", "period_start", "period_end"), "file_id")
    d = F.col("posting_date")
    outside = F.when(d < F.col("period_start"), F.datediff("period_start", d)).when(
        d > F.col("period_end"), F.datediff(d, "period_end")
    )
    return (
        joined.withColumn("days_outside", outside.cast("int"))
        .filter(F.col("days_outside").isNotNull())
        .select("file_id", "line_no", "posting_date", "days_outside")
    )


def top_counterparties(lines: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` counterparties with the largest total outflow per account.

    Outflows are summed per raw counterparty text first (a partial aggregate
    before any shuffle), then names are normalised on those few rows and
    summed again. Ranking uses a window limited to the top ``n`` rows, which
    Spark evaluates per partition before the final shuffle.
    """
    a = F.col("amount")
    out = transactions(lines, account_id=F.col("account_id"), _cp=counterparty_text("detalhes")).filter(a < 0)
    per_raw = (
        out.filter(F.col("_cp").isNotNull())
        .groupBy("account_id", "_cp")
        .agg(F.sum(-a).alias("_out"), F.count(F.lit(1)).alias("_n"))
    )
    named = with_nfc_case(per_raw, "_cp", "counterparty", "upper")
    per_name = named.groupBy("account_id", "counterparty").agg(
        F.sum("_out").cast(TOTAL).alias("outflow"), F.sum("_n").cast("bigint").alias("n_transactions")
    )
    w = Window.partitionBy("account_id").orderBy(F.col("outflow").desc(), F.col("counterparty").asc())
    return (
        per_name.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select("account_id", F.col("rank").cast("int"), "counterparty", "outflow", "n_transactions")
    )


def largest_outflows(lines: DataFrame, files: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest single outflows per account and statement month.

    The top ``n`` of an account-month lies within the top ``n`` of each of
    its exports, so lines are first cut to ``n`` per export and only those
    rows are joined to the export table and ranked again.
    """
    a = F.col("amount")
    order = [a.asc(), F.col("file_id").asc(), F.col("line_no").asc()]
    out = transactions(lines).filter(a < 0).select("file_id", "line_no", a.cast(TOTAL).alias("amount"))
    per_file = out.withColumn("_r", F.row_number().over(Window.partitionBy("file_id").orderBy(*order)))
    candidates = per_file.filter(F.col("_r") <= n).drop("_r")
    joined = candidates.join(files.select("file_id", "account_id", F.col("period_start").alias("month")), "file_id")
    w = Window.partitionBy("account_id", "month").orderBy(*order)
    return (
        joined.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select("account_id", "month", F.col("rank").cast("int"), "file_id", "line_no", "amount")
    )


def _monthly_outflow(lines: DataFrame, files: DataFrame) -> DataFrame:
    a = F.col("amount")
    per_file = transactions(lines).groupBy("file_id").agg(F.sum(F.when(a < 0, -a)).alias("_out"))
    joined = per_file.join(files.select("file_id", "account_id", F.col("period_start").alias("month")), "file_id")
    return joined.groupBy("account_id", "month").agg(_sum_or_zero(F.col("_out")).alias("outflow"))


def month_over_month_outflows(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Each account's monthly outflow beside the previous calendar month's."""
    monthly = _monthly_outflow(lines, files)
    w = Window.partitionBy("account_id").orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_out = F.lag("outflow").over(w)
    is_previous = prev_month == F.add_months(F.col("month"), -1)
    previous = F.when(is_previous, prev_out).cast(TOTAL)
    return monthly.select("account_id", "month", "outflow", previous.alias("previous")).withColumn(
        "change", (F.col("outflow") - F.col("previous")).cast(TOTAL)
    )


def approx_distinct_counterparties(lines: DataFrame, files: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Approximate distinct counterparties per account and statement month.

    One mergeable HyperLogLog sketch is built per export (partial aggregates
    merge before the shuffle), the per-export sketches are joined to the
    export table, and unioned per account-month. No distinct value is
    shuffled and no line-level row meets the join. ``lg_config_k=12`` gives
    about 1.6% standard error.
    """
    # Different raw texts of an export are few next to its lines; only they are normalised.
    raw = transactions(lines, _cp=counterparty_text("detalhes")).select("file_id", "_cp").distinct()
    named = with_nfc_case(raw, "_cp", "counterparty", "upper")
    per_file = named.groupBy("file_id").agg(
        F.hll_sketch_agg("counterparty", lg_config_k).alias("_sketch")
    )
    months = files.select("file_id", "account_id", F.col("period_start").alias("month"))
    merged = per_file.join(months, "file_id").groupBy("account_id", "month").agg(
        F.hll_union_agg("_sketch", True).alias("_sketch")
    )
    return merged.select(
        "account_id", "month", F.hll_sketch_estimate("_sketch").cast("bigint").alias("n_counterparties")
    )


def norm_label(c: str = "lancamento") -> Column:
    """Label with whitespace collapsed and trimmed (NFC and case come later)."""
    return collapse_whitespace(c)


def approx_amount_quantiles(lines: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate quartiles and 99th percentile of amounts per normalised label.

    ``percentile_approx`` merges quantile summaries in the partial
    aggregate, so a label holding most of the lines is not one task's work.
    ``accuracy=1000`` keeps each estimate's rank within 0.1% of the count.
    """
    # Nulls go before the label is normalised: a filter on the result would run that step twice.
    tx = transactions(lines, _lbl=norm_label()).filter(F.col("amount").isNotNull() & F.col("_lbl").isNotNull())
    labelled = with_nfc_case(tx.select("_lbl", "amount"), "_lbl", "label", "lower")
    q = F.percentile_approx("amount", [0.25, 0.5, 0.75, 0.99], accuracy)
    agg = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(
        "label",
        "n",
        *[F.col("_q")[i].cast(TOTAL).alias(name) for i, name in enumerate(["p25", "p50", "p75", "p99"])],
    )


def branch_totals(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Inflow and outflow totals per branch and holder type.

    Lines are reduced to one row per account before joining the accounts
    table.
    """
    a = F.col("amount")
    per_account = transactions(lines, account_id=F.col("account_id")).groupBy("account_id").agg(
        F.sum(_inflow(a)).alias("_in"), F.sum(_outflow(a)).alias("_out")
    )
    acc = accounts.select("account_id", "branch", F.upper(F.trim("holder_type")).alias("holder_type"))
    joined = per_account.join(acc, "account_id")
    return joined.groupBy("branch", "holder_type").agg(
        F.count(F.lit(1)).alias("n_accounts"),
        _sum_or_zero(F.col("_in")).alias("inflow_total"),
        _sum_or_zero(F.col("_out")).alias("outflow_total"),
    )


def accounts_without_statements(accounts: DataFrame, files: DataFrame) -> DataFrame:
    """Accounts that appear in no statement export."""
    return accounts.join(files.select("account_id"), "account_id", "left_anti").select(
        "account_id", "branch", "account_number"
    )


def statement_month_gaps(files: DataFrame) -> DataFrame:
    """Calendar months missing between an account's first and last statement."""
    months = files.select("account_id", F.trunc("period_start", "month").alias("month")).distinct()
    span = months.groupBy("account_id").agg(F.min("month").alias("_lo"), F.max("month").alias("_hi"))
    inner = span.filter(F.add_months("_lo", 1) < F.col("_hi")).select(
        "account_id",
        F.explode(
            F.sequence(F.add_months("_lo", 1), F.add_months("_hi", -1), F.expr("INTERVAL 1 MONTH"))
        ).alias("missing_month"),
    )
    return inner.join(
        months.withColumnRenamed("month", "missing_month"), ["account_id", "missing_month"], "left_anti"
    )


def outflow_share_by_label(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Each normalised label's share of an account's yearly outflow."""
    a = F.col("amount")
    out = transactions(lines, _lbl=norm_label()).filter(a < 0)
    per_file = out.groupBy("file_id", "_lbl").agg(F.sum(-a).alias("_out"))
    years = files.select("file_id", "account_id", F.year("period_start").alias("year"))
    joined = per_file.join(years, "file_id")
    labelled = with_nfc_case(joined, "_lbl", "label", "lower")
    per_label = labelled.groupBy("account_id", "year", "label").agg(
        F.sum("_out").cast(TOTAL).alias("outflow")
    )
    total = F.sum("outflow").over(Window.partitionBy("account_id", "year"))
    return per_label.select(
        "account_id",
        F.col("year").cast("int"),
        "label",
        "outflow",
        F.try_divide(F.col("outflow").cast("double"), total.cast("double")).alias("share"),
    )


def hourly_activity(lines: DataFrame) -> DataFrame:
    """Transaction counts and amounts by hour printed in the details."""
    a = F.col("amount")
    tx = transactions(lines, hour=detail_hour("detalhes"))
    direction = F.when(a > 0, F.lit("in")).when(a < 0, F.lit("out"))
    picked = tx.withColumn("direction", direction).filter(
        F.col("hour").isNotNull() & F.col("direction").isNotNull()
    )
    return picked.groupBy("hour", "direction").agg(
        F.count(F.lit(1)).alias("n_transactions"), F.sum(a).cast(TOTAL).alias("total")
    )


def _payments(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Outflows by export and counterparty text: account, month, count and sum."""
    a = F.col("amount")
    out = transactions(lines, _cp=counterparty_text("detalhes")).filter((a < 0) & F.col("_cp").isNotNull())
    per_file = out.groupBy("file_id", "_cp").agg(F.sum(-a).alias("_out"), F.count(F.lit(1)).alias("_n"))
    months = files.select("file_id", "account_id", F.trunc("period_start", "month").alias("month"))
    return with_nfc_case(per_file.join(months, "file_id"), "_cp", "counterparty", "upper")


def recurring_payments(lines: DataFrame, files: DataFrame, min_months: int = 3) -> DataFrame:
    """Counterparties that an account paid in ``min_months`` calendar months in a row or more.

    One row per unbroken run of months; a counterparty can have several.
    """
    who = ["account_id", "counterparty"]
    monthly = _payments(lines, files).groupBy(*who, "month").agg(F.sum("_out").alias("_out"), F.sum("_n").alias("_n"))
    # Within a run, the number of the month grows as fast as its place among the months with payments.
    number = F.year("month") * 12 + F.month("month")
    place = F.row_number().over(Window.partitionBy(*who).orderBy("month"))
    runs = monthly.withColumn("_run", number - place).groupBy(*who, "_run").agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.count(F.lit(1)).cast("int").alias("n_months"),
        F.sum("_n").alias("n_payments"),
        F.sum("_out").cast(TOTAL).alias("outflow"),
    )
    return runs.filter(F.col("n_months") >= min_months).drop("_run")


def unusual_payments(lines: DataFrame, files: DataFrame, min_earlier: int = 5, factor: int = 10) -> DataFrame:
    """Payments above ``factor`` times the median that the account paid the counterparty in earlier months.

    Only months whose largest payment could pass, by the least amount paid before, get a
    median. It merges counts of equal amounts from all tasks, so a counterparty with very
    many payments isn't one task's work. Medians are exact below 90 trillion.
    """
    who = ["account_id", "counterparty"]
    a = F.col("amount")
    paid = transactions(lines, _cp=counterparty_text("detalhes")).filter((a < 0) & F.col("_cp").isNotNull())
    months = files.select("file_id", "account_id", F.trunc("period_start", "month").alias("month"))
    paid = with_nfc_case(paid.join(months, "file_id"), "_cp", "counterparty", "upper")
    paid = paid.select("file_id", "line_no", *who, "month", (-a).cast(TOTAL).alias("outflow"))

    monthly = paid.groupBy(*who, "month").agg(F.count(F.lit(1)).alias("_n"), F.min("outflow").alias("_least"), F.max("outflow").alias("_most"))
    before = Window.partitionBy(*who).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    possible = monthly.withColumns({"_n": F.sum("_n").over(before), "_least": F.min("_least").over(before)})
    possible = possible.filter((F.col("_n") >= min_earlier) & (F.col("_most") > factor * F.col("_least")))
    asked = possible.groupBy(*who).agg(F.collect_list("month").alias("_asked"))

    later = F.explode(F.filter("_asked", lambda m: m > F.col("month")))
    earlier = paid.join(asked, who).select(*who, later.alias("month"), (F.col("outflow") * 100).cast("long").alias("_cents"))
    usual = earlier.groupBy(*who, "month").agg(
        (F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY _cents)").cast("long") / F.lit(100).cast("decimal(3,0)")).cast(TOTAL).alias("usual"),
        F.count(F.lit(1)).alias("n_earlier"),
    )
    found = paid.join(usual, [*who, "month"]).filter(F.col("outflow") > factor * F.col("usual"))
    return found.select("file_id", "line_no", *who, "outflow", "usual", "n_earlier")


def restated_month_totals(lines: DataFrame, files: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Each statement month's totals after every calendar month (``as_of``) that changed them.

    For each account month the newest export delivered by then counts. Changes are found per
    account month and added up, so no month's exports are ever compared with each other.
    """
    a = F.col("amount")
    tx = transactions(lines).groupBy("file_id").agg(_sum_or_zero(_inflow(a)).alias("inflow"), _sum_or_zero(_outflow(a)).alias("outflow"))
    zero = F.lit(0).cast(TOTAL)
    first = deliveries.filter(F.col("file_id").isNotNull()).groupBy("file_id").agg(F.min("delivered_at").alias("known_at"))
    exports = files.join(lines.select("file_id"), "file_id", "left_semi").join(first, "file_id").join(tx, "file_id", "left")
    of_export = F.struct("exported_at", "file_id", F.coalesce("inflow", zero).alias("inflow"), F.coalesce("outflow", zero).alias("outflow"))
    account_month = ["account_id", "period_start"]
    arrived = exports.groupBy(*account_month, F.trunc("known_at", "month").alias("as_of")).agg(F.max(of_export).alias("best"))
    in_time = Window.partitionBy(*account_month).orderBy("as_of")
    counting = arrived.withColumn("counts", F.max("best").over(in_time))
    changed = counting.withColumn("before", F.lag("counts").over(in_time)).filter("before is null or before.file_id != counts.file_id")

    def change(name: str) -> Column:
        return F.sum(F.col(f"counts.{name}") - F.coalesce(f"before.{name}", zero)).alias(name)

    changes = changed.groupBy(F.col("period_start").alias("month"), "as_of").agg(
        F.count(F.when(F.col("before").isNull(), F.lit(1))).alias("n_exports"), change("inflow"), change("outflow")
    )
    so_far = Window.partitionBy("month").orderBy("as_of")
    return changes.select(
        "month",
        "as_of",
        F.sum("n_exports").over(so_far).alias("n_exports"),
        F.sum("inflow").over(so_far).cast(TOTAL).alias("inflow_total"),
        F.sum("outflow").over(so_far).cast(TOTAL).alias("outflow_total"),
    )
