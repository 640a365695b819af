"""A corpus from raw documents to packed training sequences, in stages.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame. ``run``
writes what a stage returns to the shared folder and reads it again for the next
one, so a failure costs one stage at most and no plan grows with the pipeline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import decontamination, line_dedup, near_duplicates, queries, toxicity
from ledgerflow.llm.own_columns import brought_back, set_aside
from ledgerflow.llm.storage import stored
from ledgerflow.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that score below one half; the model learns from labels that aren't held out."""
    model = toxicity.fit(docs, read_table(spark, tables_dir, "labels").filter(~queries.held_out()))
    clean = toxicity.score(set_aside(docs, "doc_id", "text"), model).filter(F.col("toxicity") < 0.5)
    return brought_back(clean, docs.columns, "doc_id", "text")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that ten or more of them share."""
    kept = line_dedup.drop_repeated_lines(set_aside(docs, "doc_id", "text"), line_dedup.build_index(docs, min_docs=10))
    kept = brought_back(kept, docs.columns, "doc_id", "text")
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast("long"))
    return kept


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near and exact copies."""
    return near_duplicates.keep_one(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a passage of any benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document's place in training sequences of 2,048 tokens."""
    return queries.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; the result of the last."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
