"""Toxicity by a chain of linear classifiers.

The categories are predicted one after another.  Each model also sees the probabilities of
the categories before it; in training these come from models that had not seen the text, so
that later models learn how far to trust them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.labelled import Rows, sample, scored
from campusflow.llm.words import LOWER, Words, run_hashes

PLACES = 1 << 20
MOST_LABELLED = 12_000
MOST_FEATURES = 6000
#: Categories in the order of the chain, as conditions on the label columns.
CATEGORIES = {"spam": "quality = 0", "toxic": "toxic = 1"}
THRESHOLD = 0.5


def word_parts(words: Words) -> list[np.ndarray]:
    """The words of each text, how they begin (4 to 6 bytes) and how they end (2 bytes), A-Z in lower case and hashed."""
    data, start, end = LOWER[words.data], words.start, words.end
    parts = [run_hashes(data, start, np.minimum(end, start + k)) + np.uint64(k) for k in (4, 5, 6)]
    parts.append(run_hashes(data, np.maximum(start, end - 2), end))
    parts.append(run_hashes(data, start, end) + np.uint64(7))
    places = (np.stack(parts, axis=1) >> np.uint64(11)) % np.uint64(PLACES) if len(words) else np.zeros((0, 5))
    return [np.unique(places[a:b]).astype(np.int32) for a, b in zip(words.first[:-1], words.first[1:])]


@dataclass
class Link:
    """One model of the chain: weights of features, of earlier probabilities, and a constant."""

    weight: np.ndarray
    earlier: np.ndarray
    level: float

    def probability(self, sums: np.ndarray, before: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(sums + before @ self.earlier + self.level, -30, 30)))


def _sums(weight: np.ndarray, rows: Rows) -> np.ndarray:
    return np.bincount(rows.owner(), weights=weight[rows.index], minlength=len(rows))


def fit(rows: Rows, before: np.ndarray, truth: np.ndarray, use: np.ndarray, features: int = MOST_FEATURES,
        steps: int = 150, rate: float = 0.1, decay: float = 1e-4) -> Link:
    """Logistic regression over the ``features`` that tell the classes apart most, by Adam on all used rows."""
    owner = rows.owner()
    held = use[owner]
    yes = np.bincount(rows.index[held & (truth[owner] == 1)], minlength=PLACES)
    no = np.bincount(rows.index[held & (truth[owner] == 0)], minlength=PLACES)
    n1, n0 = max(1, (truth[use] == 1).sum()), max(1, (truth[use] == 0).sum())
    tells = np.abs(yes / n1 - no / n0) / np.sqrt((yes + no + 3) / (n1 + n0))
    chosen = np.argsort(-tells, kind="stable")[:features]
    column = np.full(PLACES, -1)
    column[chosen] = np.arange(len(chosen))
    some = held & (column[rows.index] >= 0)
    index, owner = column[rows.index[some]], owner[some]
    theta = np.zeros(len(chosen) + before.shape[1] + 1)
    theta[-1] = np.log(n1 / n0)
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    extra = np.column_stack([before, np.ones(len(rows))])
    for step in range(1, steps + 1):
        z = np.bincount(owner, weights=theta[index], minlength=len(rows)) + extra @ theta[len(chosen):]
        error = np.where(use, 1 / (1 + np.exp(-np.clip(z, -30, 30))) - truth, 0) / use.sum()
        slope = np.concatenate([np.bincount(index, weights=error[owner], minlength=len(chosen)), error @ extra]) + decay * theta
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
        theta -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    weight = np.zeros(PLACES, np.float32)
    weight[chosen] = theta[:len(chosen)]
    return Link(weight, theta[len(chosen):-1], float(theta[-1]))


def fit_chain(rows: Rows, truths: list[np.ndarray], features: int = MOST_FEATURES, folds: int = 3) -> list[Link]:
    chain, before, everyone = [], np.zeros((len(rows), 0)), np.ones(len(rows), bool)
    for truth in truths:
        if len(truth) == 0:
            chain.append(Link(np.zeros(PLACES, np.float32), np.zeros(len(chain)), -30.0))
            continue
        chain.append(fit(rows, before, truth, everyone, features))
        unseen = np.zeros(len(rows))
        if len(chain) < len(truths):
            for fold in range(folds):
                out = np.arange(len(rows)) % folds == fold
                part = fit(rows, before, truth, ~out, features) if (~out).any() else chain[-1]
                unseen[out] = part.probability(_sums(part.weight, rows), before)[out]
        before = np.column_stack([before, unseen])
    return chain


def toxicity(documents: DataFrame, labels: DataFrame, categories: dict[str, str] = CATEGORIES, most: int = MOST_LABELLED,
             features: int = MOST_FEATURES) -> DataFrame:
    """doc_id and the probability of each category for every whole text, repeated rows too.

    ``categories`` gives each category's name and its condition on ``labels``; at most ``most`` labelled
    documents are learned from, and each model weighs the ``features`` words and parts of words that tell most.  Without any labels, all probabilities are near zero.  Null texts count as empty.
    """
    names = list(categories)
    known = labels.select("doc_id", *(F.expr(rule).cast("int").alias(name) for name, rule in categories.items()))
    rows, truth = sample(documents, known, word_parts, most)
    chain = documents.sparkSession.sparkContext.broadcast(fit_chain(rows, [truth[n] for n in names], features))

    def score(found: list[np.ndarray]) -> dict[str, np.ndarray]:
        texts, before = Rows(found), np.zeros((len(found), 0))
        for link in chain.value:
            before = np.column_stack([before, link.probability(_sums(link.weight, texts), before)])
        return dict(zip(names, before.T))

    return scored(documents, word_parts, score, names)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category probabilities of every document, and whether it is rejected as toxic."""
    documents, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    return toxicity(documents, labels).withColumn("rejected", F.col("toxic") >= THRESHOLD)
