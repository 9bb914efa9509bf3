"""Toxicity scores from a factorization machine over hashed terms."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewire.llm.samples import bounded_sample
from tidewire.llm.shingles import NO_LETTER, word_hashes
from tidewire.llm.textblocks import blocks, utf8

#: Labelled texts that the model learns from, in the order of their ids' hashes.
TRAINING_ROWS = 8_000
#: Terms are whole words and their beginnings of so many bytes.
BEGINNINGS = (None, 6)
#: A term is learned if it is in so many texts and its share of toxic texts
#: differs from its share of others by so many standard errors.
MIN_TEXTS = 4
MIN_ERRORS = 3.5
FACTORS = 4
STEPS = 150
_U = np.uint64


def document_terms(data: np.ndarray, offsets: np.ndarray, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each document's distinct terms, as ``(document, term)`` in order.  With
    ``known``, sorted hashes, terms are places in it and others are left out."""
    owners, terms = [], []
    for k, longest in enumerate(BEGINNINGS):
        hashes, first = word_hashes(data, offsets, NO_LETTER, longest)
        hashes ^= _U(k * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
        owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
        if known is not None:
            place = np.searchsorted(known[:-1], hashes)
            hit = known[place] == hashes
            owner, hashes = owner[hit], place[hit]
        owners.append(owner)
        terms.append(hashes)
    owner, term = np.concatenate(owners), np.concatenate(terms)
    order = np.lexsort((term, owner))
    owner, term = owner[order], term[order]
    new = np.ones(len(term), bool)
    new[1:] = (term[1:] != term[:-1]) | (owner[1:] != owner[:-1])
    return owner[new], term[new]


class FactorizationMachine:
    """``bias + sum of weights + sum over pairs of the product of factors``, over
    the terms that a text has."""

    def __init__(self, known: np.ndarray):
        self.known = np.append(known, _U(0))  # a last entry that nothing finds
        self.bias = 0.0
        self.weights = np.zeros(len(known))
        self.factors = np.random.default_rng(7).normal(0, 0.01, (len(known), FACTORS))

    def _sums(self, owner: np.ndarray, term: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        total = np.stack([np.bincount(owner, self.factors[term, f], n) for f in range(FACTORS)], axis=1)
        squares = np.bincount(owner, (self.factors[term] ** 2).sum(axis=1), n)
        return self.bias + np.bincount(owner, self.weights[term], n) + 0.5 * ((total ** 2).sum(axis=1) - squares), total

    def score(self, owner: np.ndarray, term: np.ndarray, n: int) -> np.ndarray:
        """The probability of each of ``n`` texts."""
        return 1 / (1 + np.exp(-np.clip(self._sums(owner, term, n)[0], -30, 30)))

    def fit(self, owner: np.ndarray, term: np.ndarray, labels: np.ndarray) -> None:
        """Logistic loss, both classes alike in weight, by Adam steps."""
        n, m = len(labels), len(self.weights)
        weight = np.where(labels == 1, 0.5 / max(labels.sum(), 1), 0.5 / max((1 - labels).sum(), 1))
        values = np.concatenate([[self.bias], self.weights, self.factors.ravel()])
        mean, spread = np.zeros_like(values), np.zeros_like(values)
        for step in range(1, STEPS + 1):
            raw, total = self._sums(owner, term, n)
            slope = weight * (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels)
            each = slope[owner]
            plain = np.bincount(term, each, m)
            pairs = np.stack([np.bincount(term, each * total[owner, f], m) for f in range(FACTORS)], axis=1)
            gradient = np.concatenate([[slope.sum()], plain + 2e-4 * np.sign(self.weights),
                                       (pairs - plain[:, None] * self.factors + 1e-3 * self.factors).ravel()])
            mean += 0.1 * (gradient - mean)
            spread += 0.01 * (gradient ** 2 - spread)
            values -= 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-4)
            self.bias, self.weights, self.factors = values[0], values[1:m + 1], values[m + 1:].reshape(m, FACTORS)


def train_toxicity_model(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         label_column: str = "toxic") -> FactorizationMachine:
    """Fit on at most ``TRAINING_ROWS`` labelled texts and on the terms that
    tell the classes apart; without rows, every score is 0.5."""
    rows = bounded_sample(labelled.filter(F.col(label_column).isNotNull()), id_column, TRAINING_ROWS).select(
        F.coalesce(text_column, F.lit("")).alias("text"), F.col(label_column).cast("double").alias("label")).toArrow().combine_chunks()
    owners, terms, before = [], [], 0
    for block in blocks(rows.to_batches()):
        owner, term = document_terms(*utf8(block.column("text")))
        owners.append(owner + before)
        terms.append(term)
        before += block.num_rows
    owner, term = np.concatenate(owners or [np.zeros(0, np.int64)]), np.concatenate(terms or [np.zeros(0, _U)])
    labels = rows.column("label").to_numpy()
    known, place = np.unique(term, return_inverse=True)
    holders, toxic = np.bincount(place, minlength=len(known)), np.bincount(place, labels[owner], len(known))
    share, positives = holders / max(before, 1), labels.sum()
    error = np.sqrt(share * (1 - share) * (1 / max(positives, 1) + 1 / max(before - positives, 1))) + 1e-9
    differs = np.abs(toxic / max(positives, 1) - (holders - toxic) / max(before - positives, 1)) >= MIN_ERRORS * error
    model = FactorizationMachine(known[(holders >= MIN_TEXTS) & differs])
    place = np.searchsorted(model.known[:-1], term)
    hit = model.known[place] == term
    if before:
        model.fit(owner[hit], place[hit], labels)
    return model


def score_toxicity(docs: DataFrame, model: FactorizationMachine, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """Add the probability that a text is toxic; null and empty texts get that
    of a text without known terms.  A column named like the score is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text_column):
            owner, term = document_terms(*utf8(block.column(text_column)), shared.value.known)
            yield block.append_column(score_column, pa.array(shared.value.score(owner, term, block.num_rows)))

    docs = docs.drop(score_column)
    return docs.mapInArrow(run, T.StructType([*docs.schema.fields]).add(score_column, "double"))
