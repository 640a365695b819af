"""The operators applied to the tables of a folder, with production parameters.

Each function takes a session and the folder that holds ``documents``,
``embeddings``, ``pages``, ``benchmark`` and ``labels`` as Parquet datasets, and
returns a short digest per row, so results of any size can be compared.
Tokenizer files are taken from the folder named by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import (
    centroids, credentials, decontamination, hard_negatives, jaccard_join, line_dedup, main_text, near_duplicates, nearest, packing,
    personal_data, token_files, toxicity,
)
from ledgerflow.llm.storage import new_path
from ledgerflow.sources.tables import read_table


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def held_out() -> Column:
    """Documents whose labels no model learns from: a fifth, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def _steps() -> Column:
    """Components in steps of 1/256; null where one is null or not finite."""
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~odd, F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 best matches of every 50th vector, on components in steps of 1/256."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = read_table(spark, tables_dir, "embeddings").filter(finite).select(F.col("vec_id").alias("id"), steps.alias("vector"))
    found = nearest.nearest(vectors, vectors.filter(F.col("id") % 50 == 0), k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("long").alias("score"))


def token_file_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and describe each from what is read back."""
    path = new_path(spark, "token-files")
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), path, _tokenizer(), end_id=2)
    digests = token_files.read_token_files(spark, path).select(
        "segment", "doc_id", "offset", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
    start = (F.col("segment_start") + F.col("offset")).alias("start")
    return digests.join(token_files.segment_starts(spark, path), "segment").select("doc_id", start, "n_tokens", "ids_crc32")


def pack(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of 2,048 tokens."""
    return packing.pack_documents(docs, _tokenizer(), end_id=0, capacity=packing.Capacity(tokens=2048))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents."""
    return pack(read_table(spark, tables_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop lines that 10 documents or more share; a checksum tells what stays."""
    docs = read_table(spark, tables_dir, "documents")
    kept = line_dedup.drop_repeated_lines(docs, line_dedup.build_index(docs, min_docs=10))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document, having learned from labels that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = toxicity.fit(docs, read_table(spark, tables_dir, "labels").filter(~held_out()))
    score = F.col("toxicity")
    return toxicity.score(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted")
    )


def _span_digest(found: DataFrame, spans: str, kinds: tuple[str, ...]) -> DataFrame:
    """Counts of plain findings by kind, their checksum, and all spans as text."""

    def listed(column: Column) -> Column:
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    plain = F.filter(spans, lambda s: s.plain)
    counts = [F.size(F.array_remove(F.transform(plain, lambda s: s.kind == kind), False)).cast("long").alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts, F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col(spans)).alias("spans"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return _span_digest(credentials.scan_credentials(docs), "credentials", ("assign", "access", "hex"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return _span_digest(personal_data.scan_personal_data(docs), "personal_data", personal_data.KINDS)


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and of which."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, read_table(spark, tables_dir, "benchmark"))
    items = F.array_distinct(F.flatten(F.transform("passages", lambda p: p["items"])))
    listed = F.array_join(F.sort_array(F.transform(items, lambda i: i.cast("string"))), ",")
    n_hit = decontamination.words_hit("passages")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(listed, 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document with the smallest id among its near and exact copies."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return near_duplicates.with_duplicate_class(docs).select("doc_id", "class_id")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = main_text.with_main_text(read_table(spark, tables_dir, "pages"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """40 clusters of all vectors with 64 components, in steps of 1/256."""
    vectors = read_table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), _steps().alias("vector"))
    found = centroids.cluster_vectors(vectors, k=40, rounds=5, seed="2", size=64)
    listed = F.array_join(F.transform("centroid", lambda x: x.cast("string")), ",")
    return found.select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", F.sha2(listed, 256).alias("centroid_sha256")
    )


def hard_negative_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every 50th vector; a seventh of the labels are taken to be one class off."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), label.alias("label"), _steps().alias("vector"))
    return hard_negatives.mine(vectors, F.col("id") % 50 == 0, positives=5, negatives=3, low=50, high=95)


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents joined with all others that share four fifths of their five-word shingles."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return jaccard_join.with_components(docs).select("doc_id", "n_shingles", "component_id")
