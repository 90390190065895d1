"""Toxicity scores by a factorization machine over hashed terms.

A text's terms are its lower-case words and their beginnings, each present or not, hashed to a fixed number of
places. The machine weighs every term and, through a short vector for each, every pair of terms, so that words
which are harmless alone can count together. It learns from a bounded sample of labelled texts and scores whole
texts of any length.

A null or empty text has no terms and gets the score of the bias alone. Labels that are null teach nothing.
Repeated rows are scored alike.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice.llm.tokens import small_batches

PLACES = 1 << 20
FACTORS = 4
BEGINNINGS = (4, 5)  # characters
TRAINING_TEXTS = 20_000
LETTERS = re.compile(r"[^\W\d_]+")
WORDS_HELD = 500_000


def word_terms(word: str) -> list[int]:
    """Places of a word's terms: the whole word and its beginnings."""
    terms = ["=" + word, *(word[:size] for size in BEGINNINGS if len(word) > size)]
    return [zlib.crc32(term.encode()) % PLACES for term in terms]


def text_terms(text: str | None) -> np.ndarray:
    """The distinct places of a text's terms."""
    places = {place for word in set(LETTERS.findall((text or "").lower())) for place in word_terms(word)}
    return np.fromiter(places, np.int64, len(places))


@dataclass
class FactorizationMachine:
    """Logistic regression over present terms and all their pairs; ``terms`` are the places it knows, in order."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, known: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Log odds of texts given their numbers of known terms, one text after another."""
        owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        linear = np.bincount(owner, self.weights[known], len(bounds) - 1)
        pairs = np.zeros(len(bounds) - 1)
        for factor in self.factors.T:
            values = factor[known]
            pairs += np.bincount(owner, values, len(pairs)) ** 2 - np.bincount(owner, values * values, len(pairs))
        return self.bias + linear + pairs / 2


def supported_terms(texts: list[np.ndarray], least: int = 3) -> np.ndarray:
    """For each place, whether its term stands in at least so many texts, toxic or not.

    Texts are counted one by one, so that memory follows the number of places and not the texts' lengths.
    """
    support = np.zeros(1 + max((int(text.max()) for text in texts if len(text)), default=-1), np.int64)
    for text in texts:
        support[text] += 1
    return support >= least


def fit(texts: list[np.ndarray], labels: np.ndarray, steps: int = 300, batch: int = 256, rates: tuple[float, float] = (2.0, 1.0),
        weight_evidence: float = 20.0, factor_evidence: float = 6.0, seed: int = 3) -> FactorizationMachine:
    """Fit a machine to texts given as term places, by follow-the-regularised-leader steps over all supported terms.

    Thousands of rare words happen to stand in clean texts only and would speak for long texts. So a weight stays
    zero until its gradients add up to ``weight_evidence``, and a factor stays at its small random start until
    they add up to ``factor_evidence`` times their root sum of squares. Terms that never move are left out of the
    machine. ``rates`` are those of weights and factors.
    """
    supported = supported_terms(texts)
    places = np.flatnonzero(supported)
    numbers = (np.cumsum(supported) - 1).astype(np.int32)
    texts = [numbers[text[supported[text]]] for text in texts]
    random = np.random.default_rng(seed)
    size = len(places)
    share = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
    bias, bias_squares = float(np.log(share / (1 - share))), 0.0
    # The first row holds the weights, the others hold the factors.
    start = np.concatenate((np.zeros((1, size)), random.normal(0, 0.01, (FACTORS, size))))
    values, pulls, squares = start.copy(), np.zeros_like(start), np.zeros_like(start)
    # Few texts are passed over more often, so that any sample gets as many steps.
    for _ in range(-(-steps * batch // len(texts)) if size else 0):
        order = random.permutation(len(texts))
        for k in range(0, len(order), batch):
            chosen = order[k : k + batch]
            known = np.concatenate([texts[i] for i in chosen])
            bounds = np.concatenate(([0], np.cumsum([len(texts[i]) for i in chosen])))
            owner = np.repeat(np.arange(len(chosen)), np.diff(bounds))
            model = FactorizationMachine(places, bias, values[0], values[1:].T)
            error = 1 / (1 + np.exp(-np.clip(model.margins(known, bounds), -30, 30))) - labels[chosen]
            errors = np.bincount(known, error[owner], size)
            sums = [np.bincount(owner, factor[known], len(chosen)) for factor in values[1:]]
            for row in range(1 + FACTORS):
                pull = np.bincount(known, (error * sums[row - 1])[owner], size) - errors * values[row] if row else errors
                before = np.sqrt(squares[row])
                squares[row] += pull**2
                after = np.sqrt(squares[row])
                rate, least, damping = (rates[1], factor_evidence * after, 0.01) if row else (rates[0], weight_evidence, 1.0)
                pulls[row] += pull - (after - before) / rate * (values[row] - start[row])
                moved = np.sign(pulls[row]) * np.maximum(np.abs(pulls[row]) - least, 0)
                values[row] = start[row] - rate * moved / (damping + after)
            bias_squares += error.sum() ** 2
            bias -= 0.1 * error.sum() / (1 + np.sqrt(bias_squares))
    learnt = (values != start).any(axis=0)
    return FactorizationMachine(places[learnt], bias, values[0, learnt], values[1:, learnt].T)


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_TEXTS) -> FactorizationMachine:
    """Fit a machine to the texts of ``docs`` that ``labels`` (doc_id, toxic) covers, at most about ``most``.

    Where there are more, a hash of the id picks them.
    """
    labels = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
    share = min(1.0, most / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    # The sample's labels are bounded by `most`, so they are sent to the texts, not the texts to them.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic")

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (small for batch in batches for small in small_batches([batch])):
            found = [text_terms(text.as_py()).astype(np.int32).tobytes() for text in rows["text"]]
            yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(found, pa.binary()), rows["toxic"].cast(pa.int32())],
                                             ["doc_id", "terms", "toxic"])

    rows = sample.mapInArrow(terms, "doc_id bigint, terms binary, toxic int").toPandas().sort_values(["doc_id", "toxic"])
    return fit([np.frombuffer(data, np.int32) for data in rows["terms"]], rows["toxic"].to_numpy(float))


def score(docs: DataFrame, model: FactorizationMachine, text: str = "text") -> DataFrame:
    """Add ``score``, the probability that a text is toxic. A column of that name is replaced."""

    @F.pandas_udf("double")
    def scores(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        numbers = {place: number for number, place in enumerate(model.terms.tolist())}
        known: dict[str, list[int]] = {}
        for texts in parts:
            margins = []
            for value in texts:
                words = set(LETTERS.findall((value or "").lower()))
                for word in words.difference(known):
                    known[word] = [numbers[place] for place in word_terms(word) if place in numbers]
                terms = np.array(sorted({term for word in words for term in known[word]}), dtype=np.int64)
                margins.append(model.margins(terms, np.array([0, len(terms)]))[0])
                if len(known) > WORDS_HELD:
                    known.clear()
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.array(margins, dtype=float), -500, 500))))

    return docs.drop("score").withColumn("score", scores(F.col(text)))


def held_out(key: str = "doc_id"):
    """Documents whose labels are kept for tests: a third, told by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, base: str, threshold: float = 0.7) -> DataFrame:
    """Score every document by a machine fitted to the labels that are not held out."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{base}/labels.parquet")
    model = train(docs, labels.where(~held_out()))
    return score(docs, model).select("doc_id", held_out().alias("held_out"), "score",
                                     (F.col("score") >= threshold).cast("int").alias("predicted"))
