"""The queries and the pipeline over small tables made up here, against plain Python."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerflow.llm import decontamination, line_dedup, main_text, near_duplicates, nearest, queries, toxicity

needs_tokenizer = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizer files")

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
#: Secrets and addresses here are made up.
FOUND = [
    'API_key = "Zx81kfo0" AKIA0000AAAA1111 AKIA1', "0f" * 20 + " token: short", "Password:hunter2hunter2 secret=a.b-c_d=e/f+g",
    "ann@x.org, bob.b@mail.example.com; 10.0.0.255 300.1.1.1", "4111 1111 1111 1111 and +49 (151) 555-2345", "é😀 ann@x.org", "+1 2 x 1234-5678",
]


def prose(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6))) for _ in range(n))


def made_texts():
    rng = random.Random(5)
    texts = [None, "", "\n\n", " ", *FOUND]
    passage = prose(rng, 30)
    for i in range(60):
        lines = [prose(rng, rng.randint(1, 40)) for _ in range(rng.randint(1, 6))]
        if i % 4 == 0:
            lines.insert(rng.randrange(len(lines) + 1), rng.choice(["All Rights Reserved", "\tall rights reserved \r", "ALL RIGHTS RESERVED"]))
        if i % 7 == 0:
            lines.append("Home | About")  # in nine documents: one too few
        if i % 10 == 0:
            lines.append("so " + " ".join(passage.upper().split()[i // 10 : i // 10 + 12]))
        texts.append("\n".join(lines))
    texts += [texts[20], prose(rng, 6000)]
    return texts, passage


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    texts, passage = made_texts()
    docs = [(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)]
    rng = np.random.default_rng(1)
    vectors = [(i, (rng.integers(-40, 40, 64) / 64).astype(float).tolist(), i % 10) for i in range(420)]
    vectors += [(1000, None, 1), (1050, [float("nan")] * 64, 1), (1100, [None] * 64, 2)]
    made = {
        "documents": (docs, DOCS),
        "benchmark": ([("b", passage), ("a", passage[60:]), ("c", "home about"), (None, "x"), ("d", None), ("e", "")], "item_id string, text string"),
        "labels": ([(i, 1, int(i % 9 == 0)) for i in range(0, len(docs), 2)], "doc_id long, quality int, toxic int"),
        "embeddings": (vectors, "vec_id long, embedding array<double>, label int"),
        "pages": ([(1, "http://a.example", "<p>One &amp; <b>two</b></p>"), (2, None, None)], "page_id long, url string, html string"),
    }
    for name, (rows, schema) in made.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def by_id(df):
    rows = {row[0]: tuple(row[1:]) for row in df.collect()}
    assert len(rows) == df.count()
    return rows


def test_nearest_vectors_over_several_shards_and_blocks(spark, tables, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD_VECTORS", 100)
    monkeypatch.setattr(nearest, "QUERY_BLOCK", 3)
    monkeypatch.setattr(nearest, "LEAF", 8)
    rows = [r for r in spark.read.parquet(f"{tables}/embeddings.parquet").collect() if r.vec_id < 1000]
    ids, steps = np.array([r.vec_id for r in rows]), np.floor(256 * np.array([r.embedding for r in rows])).astype(int)
    want = set()
    for q in np.flatnonzero(ids % 50 == 0):
        scores = steps @ steps[q]
        best = [i for i in np.lexsort((ids, -scores)) if i != q][:5]
        want |= {(int(ids[q]), n, int(ids[i]), int(scores[i])) for n, i in enumerate(best, 1)}
    assert set(map(tuple, queries.nearest_vectors(spark, tables).collect())) == want


def token_ids(text, end_id):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return np.array([*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, end_id], dtype="<u4")


@needs_tokenizer
def test_token_files_are_described_from_what_they_hold(spark, tables):
    want, start = {}, 0
    for i, text in enumerate(made_texts()[0]):
        ids = token_ids(text, 2)
        want[i] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert by_id(queries.token_file_digests(spark, tables)) == want


@needs_tokenizer
def test_packed_documents_fill_sequences_without_gaps(spark, tables):
    rows = queries.packed_documents(spark, tables).collect()
    want = set()
    for i, text in enumerate(made_texts()[0]):
        ids = token_ids(text, 0)
        want |= {(i, s // 2048, s, len(ids[s : s + 2048]), zlib.crc32(ids[s : s + 2048].tobytes())) for s in range(0, len(ids), 2048)}
    assert {(r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows} == want and len(rows) == len(want)
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 2048 and len(ends) == -(-sum(ends.values()) // 2048)


@pytest.mark.parametrize("common", [0.001, 2.0])  # with 2.0 the filters of all shards decide
def test_repeated_lines_go_by_either_way(spark, tables, monkeypatch, common):
    monkeypatch.setattr(line_dedup, "COMMON_SHARE", common)
    monkeypatch.setattr(line_dedup, "SHARD_REFERENCES", 20)

    def key(line):
        stripped = line.strip(" \t\n\v\f\r")
        return "".join(c.lower() if c.isascii() else c for c in stripped)

    texts = made_texts()[0]
    lines = [(t or "").split("\n") for t in texts]
    in_docs = Counter(k for own in lines for k in {key(line) for line in own} if k)
    want = {}
    for i, own in enumerate(lines):
        left = [line for line in own if in_docs[key(line)] < 10]
        want[i] = (len(own), len(own) - len(left), hashlib.sha256("\n".join(left).encode()).hexdigest())
    assert sum(dropped for _, dropped, _ in want.values()) >= 15
    assert by_id(queries.documents_without_repeated_lines(spark, tables)) == want


def test_every_document_gets_a_toxicity_score(spark, tables):
    found = by_id(queries.toxicity_scores(spark, tables))
    assert found.keys() == set(range(len(made_texts()[0])))
    for i, (held_out, score, predicted) in found.items():
        assert held_out == (zlib.crc32(str(i).encode()) % 5 == 0) and 0 <= score <= 1 and predicted == int(score >= 0.5)


def test_benchmark_passages_of_ten_words(spark, tables):
    def words(text):
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    windows = {}
    for row in spark.read.parquet(f"{tables}/benchmark.parquet").filter("item_id is not null").collect():
        own = words(row.text)
        for s in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[s : s + 10]), set()).add(row.item_id)
    want = {}
    for i, text in enumerate(made_texts()[0]):
        own, hit, items = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for s in range(len(own) - size + 1):
                if there := windows.get(tuple(own[s : s + size])):
                    hit |= set(range(s, s + size))
                    items |= there
        want[i] = (len(own), len(hit), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(), bool(hit))
    assert sum(w[-1] for w in want.values()) > 10
    assert by_id(queries.benchmark_passages(spark, tables)) == want


def luhn(digits):
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def digits(text):
    return re.sub("[^0-9]", "", text)


SECRETS = {
    "assign": (r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) >= 8),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 32),
}
PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m[0])) <= 15),
}


@pytest.mark.parametrize(("query", "kinds"), [(queries.secret_spans, SECRETS), (queries.personal_data_spans, PERSONAL)])
def test_plain_spans_equal_their_patterns(spark, tables, query, kinds):
    found = by_id(query(spark, tables))
    total = 0
    for i, text in enumerate(made_texts()[0]):
        spans = [(m.start(), n, m.end(), kind) for n, (kind, (p, good)) in enumerate(kinds.items()) for m in re.finditer(p, text or "") if good(m)]
        listed = [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans)]
        counts = Counter(s[-1] for s in spans)
        *n, checksum, every = found[i]
        assert n == [counts[k] for k in kinds] and checksum == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(every.split(","))
        total += len(spans)
    assert total >= 5


def test_page_texts_have_their_length(spark, tables):
    assert by_id(queries.page_texts(spark, tables)) == {1: ("http://a.example", "One & two", 9), 2: (None, "", 0)}


def test_near_duplicate_classes_name_their_first_document(spark, tables):
    first, want = {}, {}
    for i, text in enumerate(made_texts()[0]):
        words = tuple(re.findall(r"[^\W_]+", (text or "").lower()))
        want[i] = (first.setdefault(words or text or "", i),)
    assert by_id(queries.near_duplicate_classes(spark, tables)) == want


#: Names that the operators use for columns of their own, and one that needs quotes.
TAKEN = (
    "own node kept hits hit words passages n_words key_id key_text hit_id repeated_keys n_lines n_dropped toxicity class_node class_id"
    " group band shard key voted_host voted_paths host paths main_text own_n_words"
).split() + ["a.b`c"]


def with_taken_names(df):
    return df.select("*", *(F.lit(f"own {name}").alias(name) for name in TAKEN))


@pytest.mark.parametrize(
    ("operator", "added"),
    [
        (lambda docs, _: line_dedup.drop_repeated_lines(docs, line_dedup.build_index(docs, 10)), {"n_lines", "n_dropped"}),
        (decontamination.find_passages, {"n_words", "passages"}),
        (decontamination.drop_contaminated, set()),
        (lambda docs, _: near_duplicates.with_duplicate_class(docs), {"class_id"}),
        (lambda docs, _: near_duplicates.keep_one(docs), set()),
        (lambda docs, _: toxicity.score(docs, toxicity.ToxicityModel()), {"toxicity"}),
        (lambda docs, _: main_text.with_main_text(docs.withColumnsRenamed({"source": "url", "text": "html"})), {"main_text"}),
    ],
)
def test_operators_leave_columns_with_any_name_alone(spark, tables, operator, added):
    docs, items = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "benchmark"))
    found = operator(with_taken_names(docs), items)
    rows = found.collect()
    assert rows and len(found.columns) == len(set(found.columns)) and added <= set(found.columns)
    assert all(row[name] == f"own {name}" for row in rows for name in TAKEN if name not in added)


@needs_tokenizer
def test_pipeline_stages_keep_clean_documents_and_their_columns(spark, tables):
    docs = with_taken_names(spark.read.parquet(f"{tables}/documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables)
        assert kept.schema.names == docs.schema.names, name
        assert all(row[taken] == f"own {taken}" for row in kept.collect() for taken in TAKEN)
    assert corpus_pipeline.STAGES[-1][1](spark, docs, tables).select("doc_id").distinct().count() == docs.count()


@needs_tokenizer
def test_pipeline_packs_what_all_stages_keep(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables)
    packed = {row.doc_id for row in corpus_pipeline.run(spark, tables).collect()}
    assert packed == {row.doc_id for row in docs.select("doc_id").collect()}
    texts, _ = made_texts()
    assert len(texts) - 1 not in {i for i in range(len(texts)) if i not in packed} and 0 < len(packed) < len(texts)


@pytest.mark.parametrize("empty", ["documents", "benchmark", "labels"])
@needs_tokenizer
def test_pipeline_runs_with_an_empty_table(spark, tables, tmp_path, empty):
    for name in ("documents", "benchmark", "labels"):
        table = spark.read.parquet(f"{tables}/{name}.parquet")
        (table.limit(0) if name == empty else table).write.parquet(f"{tmp_path}/{name}.parquet")
    assert (corpus_pipeline.run(spark, str(tmp_path)).count() == 0) == (empty == "documents")
