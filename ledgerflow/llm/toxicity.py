"""Toxicity scores from a weighted grammar of clauses.

Words become symbols (insult, threatening verb, person meant, negation, verb of
speech). Small transducers read the symbols of a clause in turn and rewrite
them: a threat is a threatening verb with a person after it, an insult near a
person is aimed at them, and negation or reported speech marks what follows.
They are composed into one table, so a clause is read once. Weighted sums of
the marks, not single words, give the score.

Insults come from a short list and from word beginnings learned from labelled
documents, so languages and inflections outside the list are covered too. The
weights of the marks are fitted to other labelled documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.own_columns import brought_back, set_aside

#: Labelled rows of each class that a model is fitted on, at most.
SAMPLE_PER_CLASS = 10_000
#: Learned word beginnings, at most; the strongest are kept.
MAX_STEMS = 5_000

OTHER, INSULT, THREATEN, PERSON, NEGATE, REPORT = range(6)
AIMED, NEGATED, REPORTED, THREAT, NEGATED_THREAT, REPORTED_THREAT = range(6, 12)
N_SYMBOLS = 12

INSULTS = """
    idiot moron loser stupid scum trash worthless pathetic disgusting clown imbecile bastard bitch asshole retard dumbass
    dummkopf arschloch wichser schlampe abschaum hurensohn versager
    connard connasse salaud salope crétin abruti ordure
    imbécil estúpido estúpida cabrón gilipollas pendejo basura
""".split()
THREATS = """
    kill hurt beat stab shoot murder destroy strangle
    töten umbringen erschießen schlagen tuer frapper égorger matar golpear disparar
""".split()
PERSONS = """
    you your yourself he him she her they them u
    du dich dir ihr euch sie tu te toi vous ti usted ustedes él ella ellos
""".split()
NEGATIONS = "not never no isn aren nobody nicht kein keine nie niemand pas jamais aucun nunca jamás ningún".split()
REPORTS = """
    said says wrote called reported quoted claimed sagte schrieb nannte behauptete
    dit écrit appelé déclaré dijo escribió llamó afirmó
""".split()

#: What the score sums up, and the weight each has before labels are seen.
FEATURES = (INSULT, AIMED, NEGATED, REPORTED, THREAT, NEGATED_THREAT, REPORTED_THREAT)
PRIOR = np.array([-3.0, 2.0, 2.5, 0.5, 0.8, 3.0, 0.5, 1.0, 0.5])  # constant, FEATURES, strongest insult
SEED_STRENGTH = 9.0

_CLAUSE_END = re.compile(r"[.!?;:\n]+")
_WORD = re.compile(r"\w+")

Transducer = list[list[tuple[int, int]]]  # by state and symbol: next state, symbol written


def scope(triggers: set[int], changes: dict[int, int], width: int) -> Transducer:
    """Rewrites symbols by ``changes`` within ``width`` words after a trigger."""
    table = []
    for left in range(width + 1):  # the state is the number of words still in reach
        after = max(0, left - 1)
        table.append([
            (width if s in triggers else after, changes.get(s, s) if left else s) for s in range(N_SYMBOLS)
        ])
    return table


def compose(first: Transducer, second: Transducer) -> Transducer:
    """One transducer that does what ``second`` does to the output of ``first``."""
    size = len(second)
    return [
        [(a * size + b, out) for a, mid in row for b, out in [second[j][mid]]] for row in first for j in range(size)
    ]


GRAMMAR = scope({THREATEN}, {PERSON: THREAT}, 3)
for _part in (
    scope({PERSON, THREAT}, {INSULT: AIMED}, 4),
    scope({NEGATE}, {INSULT: NEGATED, AIMED: NEGATED, THREAT: NEGATED_THREAT}, 3),
    scope({REPORT}, {INSULT: REPORTED, AIMED: REPORTED, THREAT: REPORTED_THREAT}, 8),
):
    GRAMMAR = compose(GRAMMAR, _part)


@dataclass
class ToxicityModel:
    """``stems``: learned word beginnings (whole words end in ``$``) and strengths."""

    stems: dict[str, float] = field(default_factory=dict)
    weights: np.ndarray = field(default_factory=PRIOR.copy)


def _beginnings(word: str) -> list[str]:
    return [word[:n] for n in range(3, min(8, len(word)) + 1)] + [word + "$"]


def marker(stems: dict[str, float]) -> Callable[[str | None], np.ndarray]:
    """A function from a text to its features: sums by mark, and the strongest insult."""
    symbols = {w: (s, SEED_STRENGTH) for s, words in ((REPORT, REPORTS), (NEGATE, NEGATIONS), (PERSON, PERSONS), (THREATEN, THREATS)) for w in words}
    symbols |= {w: (INSULT, SEED_STRENGTH) for w in INSULTS}
    starts = {stem[:3] for stem in stems}
    marks = {m: i for i, m in enumerate(FEATURES)}
    nothing = (OTHER, 0.0)

    def symbol(word: str) -> tuple[int, float]:
        known = symbols.get(word, nothing)
        if word[:3] in starts:
            strength = max((stems.get(b, 0.0) for b in _beginnings(word)), default=0.0)
            if strength > known[1]:
                return INSULT, strength
        return known

    def features(text: str | None) -> np.ndarray:
        sums = [0.0] * (len(FEATURES) + 1)
        for clause in _CLAUSE_END.split((text or "").lower()):
            read = [symbol(word) for word in _WORD.findall(clause)]
            if not any(s == INSULT or s == THREATEN for s, _ in read):
                continue
            state = 0
            for s, strength in read:
                state, written = GRAMMAR[state][s]
                if written in marks:
                    sums[marks[written]] += strength
                    sums[-1] = max(sums[-1], strength)
        return np.log1p(sums)

    return features


def sample_labels(known: DataFrame) -> DataFrame:
    """At most ``SAMPLE_PER_CLASS`` rows of each class, the first by a hash of ``doc_id``.

    Each task keeps only its own first rows, so no task sorts all labels of a class.
    """
    clean, toxic = (known.filter(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_PER_CLASS) for c in (0, 1))
    return clean.unionByName(toxic)


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id``, ``toxic`` 0 or 1) and the documents' texts.

    Uses at most ``SAMPLE_PER_CLASS`` labelled rows of each class, picked by a
    hash of ``doc_id``: seven in ten for the word beginnings, the others for the
    weights. Without labels of both classes the model is the word list with its
    preset weights.
    """
    known = labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    texts = docs.select("doc_id", "text").join(F.broadcast(sample_labels(known)), "doc_id")  # a row per sampled label
    for_weights = F.pmod(F.xxhash64(F.lit("weights"), "doc_id"), F.lit(10)) >= 7

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (Counter(), Counter())
            for text, toxic in zip(batch["text"], batch["toxic"].to_pylist(), strict=True):
                words = set(_WORD.findall((text.as_py() or "").lower()))
                found[toxic].update({b for word in words for b in _beginnings(word)})
                found[toxic][""] += 1  # the number of documents
            stems = list(found[0].keys() | found[1].keys())
            counts = [pa.array([c[s] for s in stems], pa.int64()) for c in found]
            yield pa.RecordBatch.from_arrays([pa.array(stems, pa.string()), *counts], names=["stem", "clean", "toxic"])

    counted = texts.filter(~for_weights).mapInArrow(count, "stem string, clean long, toxic long")
    counted = counted.groupBy("stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).filter(F.col("toxic") >= 3)
    counted = counted.orderBy((F.col("stem") != ""), F.desc(F.col("toxic") / (F.col("clean") + 1)), "stem").limit(4 * MAX_STEMS)
    rows = counted.collect()
    if not rows or rows[0].stem or not rows[0].clean:
        return ToxicityModel()
    _, all_clean, all_toxic = rows[0]
    # A beginning whose evidence is nearly all that of a longer one says less than that.
    longer: dict[str, int] = {}
    for stem, _, toxic in rows[1:]:
        longer[stem[:-1]] = max(longer.get(stem[:-1], 0), toxic)
    strengths = {}
    for stem, clean, toxic in rows[1:]:
        if longer.get(stem, 0) > 0.9 * toxic:
            continue
        # The lower end of the log odds' range, so that chance finds count little.
        odds = math.log((toxic + 0.5) / (all_toxic + 1)) - math.log((clean + 0.5) / (all_clean + 1))
        strength = odds - 2.5 * math.sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5))
        if strength > 0.5:
            strengths[stem] = strength**2  # many weak signs must not add up to a strong one
    stems = dict(sorted(strengths.items(), key=lambda x: (-x[1], x[0]))[:MAX_STEMS])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = marker(stems)
        for batch in batches:
            found = [features(text.as_py()).tolist() for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.float64())), batch["toxic"]], names=["x", "toxic"])

    measured = texts.filter(for_weights).mapInArrow(measure, "x array<double>, toxic int").collect()
    shares = {row.toxic: row["count"] for row in known.groupBy("toxic").count().collect()}
    if len({row.toxic for row in measured}) < 2:
        return ToxicityModel(stems)
    x = np.array([[1.0, *row.x] for row in measured])
    y = np.array([row.toxic for row in measured])
    of_class = np.array([shares[0] / (y == 0).sum(), shares[1] / (y == 1).sum()])[y]
    return ToxicityModel(stems, _logistic(x, y, of_class * len(y) / of_class.sum()))


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, pull: float = 0.3) -> np.ndarray:
    """Logistic regression by Newton's method, drawn to ``PRIOR`` by ``pull``."""
    w = PRIOR.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (p - y)) + pull * (w - PRIOR)
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + pull * np.eye(len(w))
        step = np.linalg.solve(curve, slope)
        w = w - step * min(1.0, 5 / max(1e-9, np.abs(step).max()))
        if np.abs(step).max() < 1e-6:
            break
    return w


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with a column ``toxicity`` from 0 to 1, replacing one of that name.

    Only the text counts. Null and empty texts get the score of a text without
    any mark. Every row is scored, whatever its ``doc_id``.
    """
    apart = set_aside(docs, "text")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = marker(model.stems)
        for batch in batches:
            x = np.array([[1.0, *features(text.as_py())] for text in batch["text"]]).reshape(-1, len(model.weights))
            scores = 1 / (1 + np.exp(-np.clip(x @ model.weights, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch["text"], batch["own"], pa.array(scores)], names=["text", "own", "toxicity"])

    schema = apart.withColumn("toxicity", F.lit(None).cast("double")).schema
    return brought_back(apart.mapInArrow(add, schema), docs.columns, "text", added=("toxicity",))
