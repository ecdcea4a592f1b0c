"""Toxic documents and the sentences that make them so.

Labels exist for whole documents only. The model scores sentences and combines
them by noisy-or: a document is toxic unless every one of its sentences is clean.
Fitting that combination to the documents' labels teaches the sentence scores
(multiple-instance learning), and these then point at the offending sentences.

Length alone makes no text toxic: sentences without a known term add nothing, and
faint signs add up only within a stretch as long as the documents that taught them.
"""

from __future__ import annotations

import math
import re
from collections import Counter, deque
from collections.abc import Container, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import rows, texts

SENTENCE = re.compile(r"[^.!?\n。！？।؟]+")
WORD = re.compile(r"[^\W\d_]+")
#: Words after which a sentence is cut, so that a text without any marks isn't one sentence.
SENTENCE_WORDS = 40

#: The model is fitted on at most this many labelled documents of each class ...
FIT_DOCUMENTS = 2000
#: ... of at most this many UTF-8 bytes each.
FIT_BYTES = 32_768
#: Letters of the stems that the model weighs beside whole words, so that it knows a word in all its endings.
STEMS = (4, 5, 6)
#: Words and stems that the model may weigh, and by how many standard errors toxic documents must have one more often.
MODEL_TERMS = 2000
MIN_Z = 5.0
#: Log-odds of a sentence before its terms are weighed.
BACKGROUND = -9.0
#: Characters over which the signs of several sentences add up. A longer text is as toxic as its worst stretch.
STRETCH = FIT_BYTES
PENALTY = 1e-6
#: Words whose terms a worker remembers before it starts anew.
CACHE_WORDS = 300_000

SCHEMA = "doc_id long, score double, worst_start int, worst_length int, worst_score double"


def terms(word: str) -> list[str]:
    """A word, marked as whole, and its stems."""
    return ["=" + word, *(word[:n] for n in STEMS if len(word) >= n)]


def sentences(text: str) -> Iterator[tuple[int, int, list[str]]]:
    """Start, end and lower-case words of each sentence."""
    for m in SENTENCE.finditer(text):
        words = WORD.findall(m[0].lower())
        if len(words) <= SENTENCE_WORDS:
            yield m.start(), m.end(), words
            continue
        found = list(WORD.finditer(text, m.start(), m.end()))
        for k in range(0, len(found), SENTENCE_WORDS):
            part = found[k:k + SENTENCE_WORDS]
            yield part[0].start(), part[-1].end(), [w[0].lower() for w in part]


class Hits(dict):
    """The known terms of each word, filled as words come up."""

    def __init__(self, known: Container[str]):
        super().__init__()
        self.known = known

    def __missing__(self, word: str) -> tuple[str, ...]:
        if len(self) > CACHE_WORDS:
            self.clear()
        found = self[word] = tuple(t for t in terms(word) if t in self.known)
        return found


def unclean(z: float) -> float:
    """Minus the log of the chance that a sentence with these log-odds is clean."""
    return math.log1p(math.exp(min(z, 30.0)))


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds of a sentence: ``bias`` and the weights of its distinct terms."""

    bias: float
    weights: dict[str, float]

    @cached_property
    def hits(self) -> Hits:
        return Hits(self.weights)

    def score(self, text: str) -> tuple[float, int, int, float]:
        """The document's score; start, length and score of its worst sentence (-1, 0 and 0 without a sentence)."""
        hits, worst = self.hits, (-1, 0, -math.inf)
        near: deque[tuple[int, float]] = deque()  # the last stretch's sentences with a known term
        here = most = 0.0
        for start, end, words in sentences(text):
            z = self.bias
            if found := {t for w in words for t in hits[w]}:
                z += sum(self.weights[t] for t in sorted(found))
                near.append((start, unclean(z)))
                here += near[-1][1]
                while near[0][0] <= start - STRETCH:
                    here -= near.popleft()[1]
                most = max(most, here)
            if z > worst[2]:
                worst = (start, end - start, z)
        if worst[0] < 0:
            return 0.0, -1, 0, 0.0
        return -math.expm1(-max(most, unclean(worst[2]))), worst[0], worst[1], 1 / (1 + math.exp(-max(worst[2], -700.0)))


def fitting_sample(docs: DataFrame, labels: DataFrame, per_class: int = FIT_DOCUMENTS) -> list[tuple[str, int]]:
    """At most ``per_class`` labelled texts of each class, picked by a hash of the id."""
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
    sized = (docs.where((F.octet_length("text") > 0) & (F.octet_length("text") <= FIT_BYTES)).select("doc_id")
             .join(known, "doc_id"))
    picked = [sized.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for c in (0, 1)]
    chosen = picked[0].unionByName(picked[1]).dropDuplicates(["doc_id"])
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text")
    return [(r.text, r.toxic) for r in found.collect() if r.text]


def choose_terms(examples: list[tuple[str, int]]) -> list[str]:
    """The terms that toxic documents have most clearly more often than clean ones."""
    def counted(toxic: int, among: Container[str] | None = None) -> Counter:
        seen: Counter = Counter()
        for text, y in examples:
            if y == toxic:
                seen.update({t for w in set(WORD.findall(text.lower())) for t in terms(w) if among is None or t in among})
        return seen

    n = sum(y for _, y in examples)
    m = len(examples) - n
    bad = {t: a for t, a in counted(1).items() if a > 1}
    good = counted(0, bad)
    far = {}
    for t, a in bad.items():
        share = (a + good[t]) / (n + m)
        z = (a / n - good[t] / m) / math.sqrt(share * (1 - share + 1e-9) * (1 / n + 1 / m))
        if z >= MIN_Z:
            far[t] = z
    return sorted(far, key=lambda t: (-far[t], t))[:MODEL_TERMS]


def fit(examples: list[tuple[str, int]], rounds: int = 400) -> ToxicityModel:
    """Fit the noisy-or of the sentences to the documents' labels by full-batch gradient steps."""
    total = sum(y for _, y in examples)
    if total in (0, len(examples)):  # one class only: nothing tells toxic from clean
        return ToxicityModel(30.0 if total else -30.0, {})
    vocabulary = {w: k for k, w in enumerate(choose_terms(examples))}
    hits = Hits(vocabulary)
    doc_of, at, term = [], [], []
    for d, (text, _) in enumerate(examples):
        for _, _, words in sentences(text):
            found = {vocabulary[t] for w in words for t in hits[w]}
            if found:
                at += [len(doc_of)] * len(found)
                term += found
                doc_of.append(d)
    doc_of, at, term = (np.array(x, np.int64) for x in (doc_of, at, term))
    y = np.array([t for _, t in examples], float)
    share = np.where(y == 1, 0.5 / y.sum(), 0.5 / (len(y) - y.sum()))
    theta = np.full(len(vocabulary), 5.0)  # each term counts as toxic until clean documents have it
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, rounds + 1):
        z = BACKGROUND + np.bincount(at, theta[term], len(doc_of))
        clean = np.bincount(doc_of, np.logaddexp(0, z), len(y))
        # Slope of the weighted log-loss in the summed -log(1 - p) of a document's sentences.
        slope = share * np.where(y == 1, -1 / np.expm1(np.clip(clean, 1e-6, 50)), 1.0)
        by_sentence = slope[doc_of] / (1 + np.exp(-z))
        g = np.bincount(term, by_sentence[at], len(vocabulary)) + PENALTY * theta
        first, second = 0.9 * first + 0.1 * g, 0.99 * second + 0.01 * g * g
        theta -= 0.1 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return ToxicityModel(BACKGROUND, {t: float(theta[k]) for t, k in vocabulary.items() if abs(theta[k]) > 0.05})


def learn(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model from labelled documents; without any, one that calls nothing toxic."""
    examples = fitting_sample(docs, labels)
    return fit(examples) if examples else ToxicityModel(-30.0, {})


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score whole texts: ``doc_id``, ``score`` and the worst sentence's place and score.

    Null and empty texts score 0 and have no worst sentence (start -1).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield rows(SCHEMA, [(i, *model.score(t)) for i, t in
                                zip(batch.column(0).to_pylist(), texts(batch.column(1)))])

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)


def keep_clean(docs: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """The documents that score below ``limit``, with all their columns. Null and empty texts are clean."""
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([model.score(t)[0] < limit for t in texts(batch.column(at))], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
