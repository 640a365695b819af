"""Reports over the statement tables.

Each function takes a session and the folder holding the tables
(``accounts``, ``statement_files``, ``statement_lines``,
``file_deliveries``, one Parquet dataset each) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import analytics, balances, columns, deliveries, ledger, quality, reloads, silver
from ledgerflow.sources.tables import read_table


def _lines(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "statement_lines")


def _files(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "statement_files")


def _deliveries(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "file_deliveries")


def _accounts(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "accounts")


# Silver rules on the lines table.


def typed_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line typed in one projection (comma-only amounts), no filter."""
    return silver.typed_projection(_lines(spark, tables_dir))


def filter_inflows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows whose direction is `entrada`."""
    return silver.filter_inflows(silver.silver_lines(_lines(spark, tables_dir)))


def filter_outflows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows whose direction is `saída`."""
    return silver.filter_outflows(silver.silver_lines(_lines(spark, tables_dir)))


def grouped_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows and totals by label and direction."""
    return silver.grouped_totals(silver.silver_lines(_lines(spark, tables_dir)), ["lancamento", "tipoLancamento"])


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First 20 silver rows in (Data, valor, label, direction) order."""
    return silver.preview_rows(silver.silver_lines(_lines(spark, tables_dir)))


def blank_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directions with blank values as null."""
    return silver.blank_direction_to_null(_lines(spark, tables_dir))


# Ledger rules on the lines table.


def exclude_balance_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines kept by the ledger's label-based balance filter."""
    return columns.transaction_labels(_lines(spark, tables_dir))


def quarantine_bad_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept lines the ledger cannot load, with the reason."""
    return ledger.quarantine_bad_rows(_lines(spark, tables_dir))


def ledger_month_name_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger totals by Portuguese month name and raw direction."""
    return ledger.month_name_totals(ledger.ledger_lines(_lines(spark, tables_dir), with_details=False))


# Single rules, one row per line.


def compact_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return columns.compact_labels(_lines(spark, tables_dir))


def scrub_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    return columns.scrubbed_details(_lines(spark, tables_dir))


def parse_amount_double(spark: SparkSession, tables_dir: str) -> DataFrame:
    return columns.amounts_double(_lines(spark, tables_dir))


def parse_amount_decimal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return columns.amounts_decimal(_lines(spark, tables_dir))


def parse_date_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    return columns.dates_lenient(_lines(spark, tables_dir))


def parse_date_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    return columns.dates_strict(_lines(spark, tables_dir))


def month_name_pt(spark: SparkSession, tables_dir: str) -> DataFrame:
    return columns.month_names(_lines(spark, tables_dir))


# Balances.


def balance_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return balances.balance_reconciliation(_lines(spark, tables_dir))


def daily_balance_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return balances.daily_balance_check(_lines(spark, tables_dir))


def running_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return balances.running_balance(_lines(spark, tables_dir))


def first_balance_break(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First end-of-day balance line of each statement that does not add up."""
    return balances.first_balance_break(_lines(spark, tables_dir))


def balance_continuity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opening balance of each month against the previous month's closing."""
    return balances.balance_continuity(_lines(spark, tables_dir), _files(spark, tables_dir))


# Analytics.


def account_monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.account_monthly_totals(_lines(spark, tables_dir), _files(spark, tables_dir))


def daily_net_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.daily_net_flow(_lines(spark, tables_dir))


def direction_sign_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.direction_sign_mismatch(_lines(spark, tables_dir))


def late_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.late_postings(_lines(spark, tables_dir), _files(spark, tables_dir))


def top_counterparties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.top_counterparties(_lines(spark, tables_dir))


def largest_outflows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.largest_outflows(_lines(spark, tables_dir), _files(spark, tables_dir))


def month_over_month_outflows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.month_over_month_outflows(_lines(spark, tables_dir), _files(spark, tables_dir))


def approx_distinct_counterparties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.approx_distinct_counterparties(_lines(spark, tables_dir), _files(spark, tables_dir))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.approx_amount_quantiles(_lines(spark, tables_dir))


def branch_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.branch_totals(_lines(spark, tables_dir), _accounts(spark, tables_dir))


def accounts_without_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.accounts_without_statements(_accounts(spark, tables_dir), _files(spark, tables_dir))


def statement_month_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.statement_month_gaps(_files(spark, tables_dir))


def outflow_share_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.outflow_share_by_label(_lines(spark, tables_dir), _files(spark, tables_dir))


def hourly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.hourly_activity(_lines(spark, tables_dir))


# Data quality.


def statement_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.statement_quality_report(_lines(spark, tables_dir), _files(spark, tables_dir))


def replayed_line_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.replayed_line_copies(_lines(spark, tables_dir))


def silver_ledger_rule_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.silver_ledger_rule_diff(_lines(spark, tables_dir))


def label_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.label_variants(_lines(spark, tables_dir))


def possible_double_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.possible_double_charges(_lines(spark, tables_dir))


def overlapping_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account-months with several exports, and whether they hold the same lines."""
    return quality.overlapping_exports(_lines(spark, tables_dir), _files(spark, tables_dir))


def thousands_dot_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.thousands_dot_exposure(_lines(spark, tables_dir), _files(spark, tables_dir))


def account_daily_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's balance at the end of every calendar day of its statements."""
    return balances.account_daily_balances(_lines(spark, tables_dir), _files(spark, tables_dir))


def recurring_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counterparties an account pays month after month, for three months or more."""
    return analytics.recurring_payments(_lines(spark, tables_dir), _files(spark, tables_dir))


def unusual_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments over ten times what an account usually paid the counterparty before."""
    return analytics.unusual_payments(_lines(spark, tables_dir), _files(spark, tables_dir))


def recovered_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unreadable or misread amounts, worked out from the balances around them."""
    return balances.recovered_amounts(_lines(spark, tables_dir))


def restated_month_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each statement month's totals changed as exports arrived."""
    return analytics.restated_month_totals(_lines(spark, tables_dir), _files(spark, tables_dir), _deliveries(spark, tables_dir))


# The loaded ledger.


def ledger_duplicate_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workbook loads whose rows an earlier load already brought under another file name."""
    return reloads.duplicate_loads(read_table(spark, tables_dir, "ledger_rows"), read_table(spark, tables_dir, "ledger_loads"))


# Delivery log.


def dated_object_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deliveries.dated_object_keys(_deliveries(spark, tables_dir))


def late_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deliveries.late_deliveries(_deliveries(spark, tables_dir), _files(spark, tables_dir))


def repeated_file_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deliveries.repeated_file_deliveries(_deliveries(spark, tables_dir))


def landing_path_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deliveries.landing_path_collisions(_deliveries(spark, tables_dir))


def scan_landing_files(spark: SparkSession, tables_dir: str, at=None) -> DataFrame:
    """Files directly in the landing folder at ``at`` (default: after every delivery)."""
    return deliveries.landing_files_at(_deliveries(spark, tables_dir), at)
