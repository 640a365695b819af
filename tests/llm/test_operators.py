"""The training-data operators against brute force, on small rows made up here."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import (
    credentials, decontamination, line_dedup, main_text, near_duplicates, nearest, packing, personal_data, rans, token_files, toxicity,
)
from ledgerflow.llm.cuckoo import CuckooFilter
from ledgerflow.llm.shingles import Shingler
from ledgerflow.llm.storage import new_path, stored

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no tokenizer files")

DOCS = "doc_id long, text string"
ODD_TEXTS = [(1, "Hello, World's 3.14... end."), (2, None), (3, ""), (None, "no id"), (5, "x " * 3000), (5, "é|É \t İ it's,")]


def prose(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6))) for _ in range(n)]


@pytest.mark.parametrize(("n", "symbols"), [(1, 1), (7, 3), (5000, 1), (40_000, 30_000)])
def test_rans_round_trip(n, symbols):
    ids = np.random.default_rng(n).zipf(1.3, n) % symbols
    freq = rans.unpack_table(rans.pack_table(rans.frequency_table(ids)))
    coded = rans.encode(ids, freq)
    assert (rans.decode(coded, freq, n) == ids).all()
    size = rans.STEPS * rans.LANES
    if n > 2 * size:
        assert (rans.decode(coded, freq, n, 1, 2) == ids[size : 2 * size]).all()


def test_rans_reports_damage():
    ids = np.arange(100)
    freq = rans.frequency_table(ids)
    coded = rans.encode(ids, freq)
    coded.payload = coded.payload[:-1] + bytes([coded.payload[-1] ^ 1])
    with pytest.raises(ValueError, match="block 0"):
        rans.decode(coded, freq, len(ids))


@needs_tokenizer
def test_token_files_give_back_every_id(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    path = new_path(spark, "token-files")
    token_files.write_token_files(spark.createDataFrame(ODD_TEXTS, DOCS), path, TOKENIZER, end_id=2)
    got = [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in token_files.read_token_files(spark, path).collect()]
    want = [(i, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]) for i, t in ODD_TEXTS]
    assert sorted(got, key=str) == sorted(want, key=str)
    empty = new_path(spark, "token-files")
    token_files.write_token_files(spark.createDataFrame([], DOCS), empty, TOKENIZER, end_id=2)
    assert token_files.read_token_files(spark, empty).count() == 0


@needs_tokenizer
def test_sequences_hold_each_piece_once(spark):
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(ODD_TEXTS)], DOCS)
    pieces = packing.token_pieces(docs, TOKENIZER, 0, 64)
    placed = packing.pack_documents(docs, TOKENIZER, 0, packing.Capacity(64))
    made = packing.sequences(pieces, placed).collect()
    assert all(len(s.ids) <= 4 * 64 for s in made)
    assert sum(len(s.ids) for s in made) == pieces.agg(F.sum(F.octet_length("ids"))).first()[0]


@pytest.mark.parametrize("choose_by", ["norm", "dot"])
def test_best_fit_keeps_every_capacity(choose_by):
    lengths = np.random.default_rng(0).integers(1, 100, 500)
    capacity = packing.Capacity(100, documents=4, attention=5000, choose_by=choose_by)
    bins, offsets = packing.best_fit(lengths, capacity)
    for b in range(bins.max() + 1):
        own = np.flatnonzero(bins == b)
        own = own[np.argsort(offsets[own])]
        assert (offsets[own] == np.cumsum(lengths[own]) - lengths[own]).all()
        assert len(own) == 1 or (lengths[own].sum() <= 100 and len(own) <= 4 and (lengths[own] ** 2).sum() <= 5000)


def test_nearest_equals_brute_force_with_ties_and_odd_rows(spark):
    rng = np.random.default_rng(0)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.integers(-3, 4, (600, 4)).astype(float))]
    odd = [(1000, None), (1001, [1.0, None, 1.0, 1.0]), (1002, [float("nan"), 1.0, 1.0, 1.0]), (1003, [])]
    table = spark.createDataFrame(rows + odd, "id long, vector array<double>")
    got = sorted(map(tuple, nearest.nearest(table, table.filter("id % 50 = 0"), 5).collect()))
    matrix = np.array([v for _, v in rows])
    want = []
    for q in range(0, 600, 50):
        scores = matrix @ matrix[q]
        best = [i for i in np.lexsort((np.arange(600), -scores)) if i != q][:5]
        want += [(q, rank, int(i), float(scores[i])) for rank, i in enumerate(best, 1)]
    assert got == want
    assert nearest.nearest(table.limit(0), table.limit(0), 5).count() == 0


def test_cuckoo_filter_finds_all_and_forgets():
    keys = np.random.default_rng(0).integers(0, 1 << 62, 5000).astype(np.uint64)
    table = CuckooFilter.for_size(len(keys))
    assert table.add(keys) and table.contains(keys).all()
    table.remove(keys[:2000])
    assert table.contains(keys[2000:]).all() and table.contains(keys[:2000]).mean() < 0.01


def test_lines_come_back_when_documents_are_deleted(spark):
    first = spark.createDataFrame([(1, "Menu\na"), (2, " MENU \n\nb"), (3, None), (None, "c\nmenu")], DOCS)
    later = spark.createDataFrame([(5, "a\nx"), (6, "A\ny")], DOCS)
    index = line_dedup.build_index(first, min_docs=3)

    def kept(docs, index):
        return {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in line_dedup.drop_repeated_lines(docs, index).collect()}

    before = kept(first, index)
    assert before == {1: ("a", 2, 1), 2: ("\nb", 3, 1), 3: (None, 1, 0), None: ("c", 2, 1)}
    more = line_dedup.add_documents(index, later)
    assert kept(first.unionByName(later), more)[1] == ("", 2, 2)
    assert kept(first, line_dedup.delete_documents(more, later)) == before
    nothing = first.limit(0)
    assert kept(nothing, line_dedup.build_index(nothing, 3)) == {}


def test_toxic_clauses_count_by_what_is_said():
    # Insults and threats made up for the test.
    features = toxicity.marker({})
    weights = toxicity.PRIOR

    def score(text):
        return weights[0] + features(text) @ weights[1:]

    assert score("you are an idiot") > score("you are not an idiot")
    assert score("you are an idiot") > score("he said that some people are an idiot")
    assert score("I will kill you") > 0 > score("kill the process")
    assert score(None) == score("") == weights[0]


def test_toxicity_learns_words_from_labels(spark):
    rng = random.Random(0)
    docs, labels = [], []
    for i in range(400):
        words = prose(rng, 40)
        if i % 4 == 0:
            words[rng.randrange(40)] = "zorg" + rng.choice("abc")  # an invented insult
        docs.append((i, " ".join(words)))
        labels.append((i, int(i % 4 == 0)))
    table = spark.createDataFrame(docs, DOCS)
    model = toxicity.fit(table, spark.createDataFrame(labels, "doc_id long, toxic int"))
    scored = toxicity.score(table, model).collect()
    assert np.mean([(r.toxicity >= 0.5) == (r.doc_id % 4 == 0) for r in scored]) > 0.95
    assert toxicity.fit(table, spark.createDataFrame([], "doc_id long, toxic int")).stems == {}


def test_label_sample_is_cut_in_each_task(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SAMPLE_PER_CLASS", 1500)
    sample = toxicity.sample_labels(spark.range(5000).select(F.col("id").alias("doc_id"), (F.col("id") % 5 == 0).cast("int").alias("toxic")))
    assert dict(sample.groupBy("toxic").count().collect()) == {0: 1500, 1: 1000}
    plan = sample._jdf.queryExecution().executedPlan().toString()
    assert plan.count("TakeOrderedAndProject(") == 2 and "Window" not in plan


def test_benchmark_passages_with_short_items_and_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a B c É é d"), (2, None), (None, "x y b C z"), (4, "b c"), (4, "q")], DOCS)
    items = spark.createDataFrame([(7, "B, c"), (8, None), (9, "É É")], "item_id long, text string")
    found = decontamination.find_passages(docs, items)
    got = {(r.doc_id, r.text): (r.n_words, r.hit) for r in found.withColumn("hit", decontamination.words_hit("passages")).collect()}
    assert got == {(1, "a B c É é d"): (6, 2), (2, None): (0, 0), (None, "x y b C z"): (5, 2), (4, "b c"): (2, 2), (4, "q"): (1, 0)}
    assert {r.text for r in decontamination.drop_contaminated(docs, items).collect()} == {None, "q"}
    assert decontamination.drop_contaminated(docs, items.limit(0)).count() == 5


def test_decontamination_runs_no_python(spark):
    docs = spark.createDataFrame([(1, "a b")], DOCS)
    items = spark.createDataFrame([(7, "a b")], "item_id long, text string")
    plan = decontamination.find_passages(docs, items)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|InArrow", plan)


def test_credentials_by_form_and_entropy():
    # All credentials here are made up.
    text = 'API_KEY: "Zx81kfo0" AKIA0000AAAA1111 ' + "0f" * 16 + " ghp_A8x9Kq2LmZ7tR4vWc1YbN6pQe3 550e8400-e29b-41d4-a716-446655440000"
    kinds = Counter(kind for kind, *_ in credentials.find_credentials(text))
    assert kinds == {"assign": 1, "access": 1, "hex": 1, "entropy": 1}
    assert credentials.find_credentials("token=short AKIA1 " + "a" * 50) == [("hex", 18, 68, True)]


@pytest.mark.parametrize("before", ["", "seed="])
@pytest.mark.parametrize("alphabet", ["ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "abcdefghijklmnopqrstuvwxyz0123456789"])
def test_random_strings_of_one_case_are_credentials(alphabet, before):
    # Random strings that stand for credentials.
    rng = random.Random(0)
    made = ["".join(rng.choices(alphabet, k=20)) for _ in range(1000)]
    assert np.mean([bool(credentials.find_credentials(before + text)) for text in made]) > 0.94
    assert credentials.find_credentials("internationalization2024 and docs/getting-started/page2") == []


@pytest.mark.parametrize(
    ("text", "kind", "found"),
    [
        ("mail jo@x.example now", "email", "jo@x.example"),
        ("mail jo (at) x (dot) example now", "email", "jo (at) x (dot) example"),
        ("jo at x dot example", "email", "jo at x dot example"),
        ("mail jо@х.example", "email", "jо@х.example"),  # with Cyrillic o and x
        ("call plus one four one five five five five two six seven one", "phone", "plus one four one five five five five two six seven one"),
        ("call +49 151 five five 2345678 now", "phone", "+49 151 five five 2345678"),
        ("pay 4111 1111 1111 111 one.", "card", "4111 1111 1111 111 one"),
        ("pay 4111 1111 1111 1111.", "card", "4111 1111 1111 1111"),
        ("host 192 dot 168 dot 1 dot 10 is up", "ip", "192 dot 168 dot 1 dot 10"),
        ("server at 192 dot 168 dot 1 dot 10", "ip", "192 dot 168 dot 1 dot 10"),
        ("room 5 one nine two dot one six eight dot one dot one zero", "ip", "one nine two dot one six eight dot one dot one zero"),
        ("on 192.168.one.10", "ip", "192.168.one.10"),
        ("at 10.0.0.255:80", "ip", "10.0.0.255"),
    ],
)
def test_personal_data_is_found_at_its_place(text, kind, found):
    # All addresses and numbers here are made up.
    assert [(k, text[a:b]) for k, a, b, _ in personal_data.find_personal_data(text)] == [(kind, found)]


@pytest.mark.parametrize(
    ("find", "text", "n"),
    [
        # Texts made up to be long without a break; work that grows with their square would take hours.
        (personal_data.find_personal_data, "one two " + "a" * 1_000_000 + " me (at) x dot y", 1),
        (personal_data.find_personal_data, "a (at) b" + " " * 1_000_000 + "c dot d", 0),
        (personal_data.find_personal_data, "joe (at) host dot com and ann@x.org " * 20_000, 40_000),
        (credentials.find_credentials, ("0f" * 16 + " Zx81kfo0A8x9Kq2LmZ7tR4vW ") * 50_000, 100_000),
    ],
)
def test_very_long_texts_take_time_in_proportion(find, text, n):
    assert len(find(text)) == n


def test_main_text_follows_the_host(spark):
    page = '<html><body><nav>Menu</nav><div class="c1"><p>{}</p></div><div class="comments"><p>{}</p></div></body>'
    rows = [(i, "https://h.example/a", page.format(f"Story&nbsp;{i} is  told <b>here</b>.", "Nice! " * i)) for i in range(4)]
    rows += [(8, None, None), (9, "http://[", "<p>One<br>two<script>x</script>")]
    got = dict(main_text.with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).select("page_id", "main_text").collect())
    assert got == {i: f"Story {i} is told here." for i in range(4)} | {8: "", 9: "One two"}


BODY = "<p>The council met on Monday to talk about the new bridge.</p>" * 9
TOLD = " ".join(["The council met on Monday to talk about the new bridge."] * 9)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<article><h1>Title</h1><p class=lead>Lead.</p><div class=body>{}</div></article>", "Title Lead. {}"),
        ("<article><header><h1>Title</h1></header><div class=body>{}</div></article>", "Title {}"),
        ("<div class=post><h1><a href=/1>Title</a></h1><p>Lead.</p><div class=body>{}</div></div>", "Title Lead. {}"),
        ("<main><article><section class=a>{}</section><section class=b><p>More.</p></section></article></main>", "{} More."),
        ("<div><div class=body>{}</div><ul><li>Here<li><a href=/2>Elsewhere</a></ul></div>", "{}"),
        ("<div class='content has-sidebar'>{}</div><div class=sidebar><p>About us</p></div>", "{}"),
        ("<div class=with-header><article>{}</article></div>", "{}"),
        ("<div class=sidebar-right><div>{}</div><div class=sidebar><p>About us</p></div></div>", "{}"),
        ("<div class=promo-page><h1>Title</h1>{}<div class=ads><p>Buy!</p></div></div><p>Imprint</p>", "Title {} Imprint"),
    ],
)
def test_main_text_is_the_whole_article(page, text):
    html = f"<html><body><nav>Menu</nav>{page.format(BODY)}</body></html>"
    assert main_text.extract(html, [main_text.best_path(html)]) == text.format(TOLD)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        # Pages made up to be deeply nested; work that grows with their square would take hours.
        ("<div>" * 100_000 + "<p>Deep.</p>" + "</div>" * 100_000, "Deep."),
        ("<div>" * 50_000 + "</section>" * 50_000 + "<p>Open.</p>", "Open."),
        ("<article>" + "<div><header>Top</header>" * 50_000, " ".join(["Top"] * 50_000)),
    ],
)
def test_deeply_nested_pages_take_time_in_proportion(page, text):
    assert main_text.extract(page, [main_text.best_path(page)]) == text


def test_long_comments_and_footers_are_no_article():
    page = "<div class=post><h1>Title</h1><p>Short.</p></div><div class=comments><article class=comment>{0}</article></div><div class=footer>{0}</div>"
    html = page.format(BODY)
    assert main_text.extract(html, [main_text.best_path(html)]) == "Title Short."


def test_common_shingles_are_counted_in_all_texts(spark):
    few = [(i, "one two three four five" if i == 0 else f"a{i} b c d e") for i in range(400)]
    many = [(i, "one two three four five") for i in range(400, 500)]
    docs = spark.createDataFrame(few, DOCS).coalesce(1).union(spark.createDataFrame(many, DOCS).coalesce(1))
    texts, weights = near_duplicates.weighable(docs)
    assert (list(weights.rows), weights.n_rows) == ([101], 500)
    counted = near_duplicates.document_frequencies(docs.withColumn("n", F.lit(1).cast("long")))
    assert sorted(row.n for row in counted.collect()) == [1] * 399 + [101]


def test_rarer_shingles_weigh_more_by_the_rows_they_are_in(spark):
    rows = [(i, "a b c d e") for i in range(2)] + [(i, f"a b c d e f{i % 3}") for i in range(2, 5)]
    rows += [(i, f"x{i} b c d e") for i in range(5, 1000)]
    texts, weights = near_duplicates.weighable(spark.createDataFrame(rows, DOCS))
    (batch,) = texts.filter("text = 'a b c d e f2'").toArrow().to_batches()
    ((_, _, _, found),) = weights.weighed(Shingler(), batch)
    assert sorted(found) == pytest.approx([2 - math.log(5) / math.log(1000), 2])


def test_counts_of_shingles_come_back_to_each_text_in_few_bytes(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PART_BYTES", 20_000)
    monkeypatch.setattr(near_duplicates, "BUCKET_BYTES", 40_000)
    rng = random.Random(4)
    passages = [" ".join(prose(rng, 40)) for _ in range(60)]
    texts = [" ".join(rng.sample(passages, rng.randint(1, 4))) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts + texts[:20] + [None, ""])), DOCS)
    ((_, owner, shingles, counts),) = Shingler().chunks(texts + texts[:20])
    rows = Counter(shingles.tolist())
    counted = near_duplicates.document_frequencies(docs.withColumn("n", F.lit(1).cast("long")))
    assert {r.shingle: r.n for r in counted.collect()} == rows

    different, weights = near_duplicates.weighable(docs)
    assert different.count() == len(set(texts)) + 1
    found = different.toArrow().combine_chunks()
    for n, owner, shingles, value in weights.weighed(Shingler(), found):
        ((_, _, _, counts),) = Shingler().chunks(found["text"].to_pylist())
        idf = [2 - math.log(rows[s]) / math.log(222) for s in shingles.tolist()]
        assert value == pytest.approx([i * (1 + math.log(c)) for i, c in zip(idf, counts.tolist(), strict=True)])

    sent = near_duplicates._sent_shingles(*near_duplicates._dealt(docs.withColumn("n", F.lit(1).cast("long")), 200_000))
    assert sent.select("bucket").distinct().count() > 1
    assert {len(r.lower) == 4 * len(r.n) // 8 for r in sent.collect()} == {True}


def test_near_copies_form_classes(spark):
    rng = random.Random(1)
    rows, want = [], {}
    for base in range(30):
        words = prose(rng, 120)
        for copy in range(base % 4 + 1):
            edited = list(words)
            if copy:
                edited[rng.randrange(120)] = "edit"
            rows.append((base * 10 + copy, " ".join(edited)))
            want[base * 10 + copy] = base * 10
    rows += [(900, None), (901, ""), (902, "three short words"), (903, "Three short words!")]
    want |= {900: 900, 901: 900, 902: 902, 903: 902}
    docs = spark.createDataFrame(rows, DOCS)
    assert dict(near_duplicates.with_duplicate_class(docs).select("doc_id", "class_id").collect()) == want
    kept = near_duplicates.keep_one(docs.union(docs))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))
    assert near_duplicates.keep_one(docs.limit(0)).count() == 0


def test_a_large_group_of_edited_copies_is_linked_through_its_original(spark):
    rng = random.Random(2)
    words = prose(rng, 100)
    rows = [(0, " ".join(words))]
    for i in range(1, 60):
        edited = list(words)
        for at in rng.sample(range(10, 90, 10), 1 if i % 2 else 6):  # one edit stays close, six don't
            edited[at] = f"edit{i}"
        rows.append((i, " ".join(edited)))
    docs = stored(spark.createDataFrame(rows, DOCS), "docs")
    classes = dict(near_duplicates.with_duplicate_class(docs).select("doc_id", "class_id").collect())
    assert classes == {i: 0 if i == 0 or i % 2 else i for i in range(60)}


def test_few_texts_beside_a_large_group_are_not_sent_with_all_of_it(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    rng = random.Random(3)
    words = prose(rng, 100)

    def edited(*places):
        return " ".join(f"e{rng.random()}" if i in places else w for i, w in enumerate(words))

    texts = {f"n{i}": edited(i) for i in range(40)} | {"far": edited(10, 30, 50), "near": edited(10, 30, 50)}
    texts["near"] = texts["far"].replace(texts["far"].split()[90], "other")
    table = spark.createDataFrame(list(texts.items()), "node string, text string")
    weights = near_duplicates.Weights({})
    drawn = near_duplicates._signatures(table.select("text"), weights).select(F.col("node").alias("sum"), "samples")
    members = table.join(drawn, F.md5("text") == F.col("sum")).select(F.lit(1).alias("band"), "node", "samples")
    grouped = spark.createDataFrame([(f"n{i}", "n0") for i in range(40)], "node string, group string")
    links = near_duplicates._links_left(stored(members, "members"), grouped, table, weights)
    assert {frozenset(row) for row in links.select("a", "b").collect()} >= {frozenset(("far", "near"))}
    assert all({"far", "near"} & set(row) for row in links.select("a", "b").collect())
