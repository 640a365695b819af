"""Find passages of benchmark items in documents, with DataFrame functions only.

Words are runs of letters and digits, with A-Z in lower case. A window is ten
words in a row; an item with fewer words is one window. The windows of all items
form a hash table that is broadcast, documents are scanned window by window
against it, and hits are then verified word by word.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.own_columns import brought_back, set_aside

WINDOW = 10
#: Benchmark windows that are broadcast at most (about 30 bytes each); with more
#: of them Spark chooses the join by their measured size.
BROADCAST_WINDOWS = 1_000_000

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The words of a text; none for null."""
    # lower() also changes other letters, so texts with any take the slower way.
    other = text.rlike(r"[^\x00-\x7F]")
    lowered = F.when(other, F.translate(text, string.ascii_uppercase, string.ascii_lowercase)).otherwise(F.lower(text))
    return F.coalesce(F.regexp_extract_all(lowered, F.lit(_WORD), F.lit(0)), F.array().cast("array<string>"))


def _with_window_hashes(df: DataFrame, length: int) -> DataFrame:
    """Add ``hashes``: one for each run of ``length`` words of ``words``, in order.

    Built by doubling: hashes of 1, 2, 4, ... words come from pairs of the
    previous ones, and those that make up ``length`` are chained.
    """
    rest = F.greatest(F.size("words") - length + 1, F.lit(0))
    df = df.withColumn("span_1", F.transform("words", lambda w: F.xxhash64(w)))
    done, size, built = 0, 1, None
    while True:
        if length & size:
            part = F.slice(f"span_{size}", done + 1, F.greatest(F.size("words") - done, F.lit(0)))
            name = f"first_{done + size}"
            df = df.withColumn(name, part if built is None else F.zip_with(built, part, lambda a, b: F.xxhash64(a, b)))
            done, built = done + size, name
        if done == length:
            return df.withColumn("hashes", F.slice(built, F.lit(1), rest))
        shifted = F.slice(f"span_{size}", size + 1, F.size("words"))
        df = df.withColumn(f"span_{2 * size}", F.zip_with(f"span_{size}", shifted, lambda a, b: F.xxhash64(a, b)))
        size *= 2


def _run(start: Column, length: Column) -> Column:
    return F.array_join(F.slice("words", start + 1, length), " ")


def item_windows(items: DataFrame, window: int = WINDOW) -> dict[int, DataFrame]:
    """By length, the windows of items: ``hash``, ``window`` (its words) and ``items``."""
    read = items.select("item_id", words(F.col("text")).alias("words")).filter((F.size("words") > 0) & F.col("item_id").isNotNull())
    length = F.least(F.size("words"), F.lit(window))
    found = {}
    for (size,) in sorted(read.select(length).distinct().collect()):  # at most ``window`` values
        own = _with_window_hashes(read.filter(length == size), size)
        runs = own.select("item_id", "words", F.posexplode("hashes").alias("start", "hash"))
        runs = runs.select("item_id", "hash", _run(F.col("start"), F.lit(size)).alias("window"))
        found[size] = runs.groupBy("hash", "window").agg(F.collect_set("item_id").alias("items"))
    return found


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with ``n_words`` and ``passages``: each window that occurs, as
    ``start`` (in words), ``length`` and ``items``, ordered by start.

    Columns of these names are replaced. Null texts have no words. Items with a
    null ``item_id`` or no words are left out. Rows with a null or repeated
    ``doc_id`` are told apart by their texts, and equal rows get equal results.
    """
    text_key = F.xxhash64("text")
    read = docs.select(F.col("doc_id").alias("key_id"), text_key.alias("key_text"), words(F.col("text")).alias("words"))
    hit_type = f"struct<start:int,length:int,window:string,items:array<{items.schema['item_id'].dataType.simpleString()}>>"
    parts = [read.select("key_id", "key_text", F.size("words").alias("n_words"), F.lit(None).cast(hit_type).alias("hit"))]
    by_length = item_windows(items, window)
    for size, windows in by_length.items():
        windows = windows.select("hash", F.struct("window", "items").alias("there"))
        if windows.count() <= BROADCAST_WINDOWS:
            windows = F.broadcast(windows)
        hashed = _with_window_hashes(read, size).select("key_id", "key_text", F.size("words").alias("n_words"), "hashes")
        hashed = hashed.select("key_id", "key_text", "n_words", F.posexplode_outer("hashes").alias("start", "hash"))
        hit = F.when(F.col("there").isNotNull(), F.struct("start", F.lit(size).alias("length"), "there.window", "there.items"))
        matched = hashed.join(windows, "hash", "left").select("key_id", "key_text", "n_words", "start", hit.alias("hit"))
        parts.append(matched.filter(F.col("hit").isNotNull() | (F.coalesce("start", F.lit(0)) == 0)).drop("start"))
    parts = parts[1:] or parts  # every scan for windows also keeps one row of each document
    together = parts[0]
    for part in parts[1:]:
        together = together.unionByName(part)
    found = together.groupBy("key_id", "key_text").agg(
        F.max("n_words").cast("long").alias("n_words"), F.array_sort(F.collect_set("hit")).alias("hits")
    )
    same = F.col("doc_id").eqNullSafe(F.col("key_id")) & (text_key == F.col("key_text"))
    joined = set_aside(docs, "doc_id", "text").join(found, same, "left")
    joined = joined.withColumn("words", F.when(F.size("hits") > 0, words(F.col("text"))))
    verified = F.filter("hits", lambda h: _run(h.start, h.length) == h.window)
    passages = F.transform(verified, lambda h: F.struct(h.start.alias("start"), h.length.alias("length"), h["items"].alias("items")))
    return brought_back(joined.withColumn("passages", passages), docs.columns, "doc_id", "text", added=("n_words", "passages"))


def words_hit(passages: str) -> Column:
    """How many words lie inside any of the passages, which may overlap."""

    def add(done: Column, p: Column) -> Column:
        end = (p.start + p.length).cast("long")
        fresh = F.greatest(end - F.greatest(done.end, p.start.cast("long")), F.lit(0).cast("long"))
        return F.struct(F.greatest(done.end, end).alias("end"), (done.n + fresh).alias("n"))

    nothing = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(passages, nothing, add, lambda done: done.n)


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without those that hold a passage of an item; all others stay as they are."""
    found = find_passages(set_aside(docs, "doc_id", "text"), items, window)
    return brought_back(found.filter(F.size("passages") == 0), docs.columns, "doc_id", "text")
