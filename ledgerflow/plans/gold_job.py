"""Silver to gold: inflow and outflow datasets and monthly totals.

Inflows are silver rows whose direction is exactly `entrada`, outflows those
whose direction is exactly `saída`; other spellings stay in neither. Totals
are grouped by the first day of the month and the direction over all silver
rows. The silver dataset is read once per output; each write is a scan with
a pushed-down equality filter or one aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators.silver import filter_inflows, filter_outflows, monthly_direction_totals
from ledgerflow.sinks.parquet import write_parquet


@dataclass
class GoldPaths:
    inflows: str
    outflows: str
    totals: str


def gold_paths(gold_root: str) -> GoldPaths:
    root = gold_root.rstrip("/")
    return GoldPaths(f"{root}/entradas", f"{root}/saidas", f"{root}/totais_mensais")


def silver_to_gold(spark: SparkSession, silver_path: str, gold_root: str) -> DataFrame:
    """Write inflows, outflows and monthly totals; return the totals dataset."""
    paths = gold_paths(gold_root)
    silver = spark.read.parquet(silver_path)
    write_parquet(filter_inflows(silver), paths.inflows)
    write_parquet(filter_outflows(silver), paths.outflows)
    write_parquet(monthly_direction_totals(silver), paths.totals)
    return spark.read.parquet(paths.totals)
