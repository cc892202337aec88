"""Text quality by support vectors on features scaled by naive Bayes.

Features say which byte n-grams a text holds, and how words repeat.  Each is scaled by the
logarithm of how much more often good texts hold it than bad ones; a linear hinge-loss model is then
fitted by dual coordinate descent.  A logistic curve, fitted to margins of texts that the
model had not seen, turns margins into probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.labelled import Rows, remainder, sample, scored
from campusflow.llm.words import Words

PLACES = 1 << 18
MOST_LABELLED = 8000


def ngrams(words: Words) -> list[np.ndarray]:
    """The byte pairs and triples of each text (hashed), and the patterns of repeated words."""
    data = words.data.astype(np.uint32)
    three = (data[:-2] * 65536 + data[1:-1] * 256 + data[2:]) * np.uint32(2654435761) >> np.uint32(14)
    two = (data[:-1] * 256 + data[1:]) * np.uint32(2246822519) >> np.uint32(14)
    h = words.hashes()
    again = np.zeros(len(h) + 2, int)
    again[1:len(h)] = h[1:] == h[:-1]
    runs = 4 * again[:-2] + 2 * again[1:-1] + again[2:]
    seen, out = np.zeros(PLACES, bool), []
    for r in range(len(words.first) - 1):
        a, b = words.offset[r], words.offset[r + 1] - 1
        seen[three[a:max(a, b - 2)]] = True
        seen[two[a:max(a, b - 1)]] = True
        seen[runs[words.first[r] + 1:max(words.first[r] + 1, words.first[r + 1] - 2)]] = True
        found = np.flatnonzero(seen)
        seen[found] = False
        out.append(found.astype(np.int32))
    return out


@dataclass
class Model:
    ratio: np.ndarray
    weight: np.ndarray
    slope: float = 1.0
    level: float = 0.0

    def margin(self, found: np.ndarray) -> float:
        """The last place of ``weight`` is the constant term."""
        scale = np.sqrt(np.square(self.ratio[found]).sum()) or 1.0
        return float((self.weight[found] * self.ratio[found]).sum() / scale + self.weight[-1])

    def probability(self, rows: list[np.ndarray]) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * np.array([self.margin(r) for r in rows]) + self.level)))


def fit(rows: Rows, good: np.ndarray, which: np.ndarray, cost: float = 1.0, sweeps: int = 12, seed: int = 5) -> Model:
    """The hinge-loss model of the rows in ``which``."""
    held = np.isin(rows.owner(), which)
    says = good[rows.owner()[held]] == 1
    counts = [np.bincount(rows.index[held][s], minlength=PLACES) + 1.0 for s in (says, ~says)]
    ratio = np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())
    weight, alpha = np.zeros(PLACES + 1), np.zeros(len(rows))
    values = {i: ratio[rows[i]] / (np.linalg.norm(ratio[rows[i]]) or 1.0) for i in which}
    order = np.random.default_rng(seed)
    for _ in range(sweeps):
        for i in order.permutation(which):
            y, x, at = 2.0 * good[i] - 1, values[i], rows[i]
            slope = y * (weight[at] @ x + weight[-1]) - 1
            new = min(max(alpha[i] - slope / (x @ x + 1), 0.0), cost)
            weight[at] += (new - alpha[i]) * y * x
            weight[-1] += (new - alpha[i]) * y
            alpha[i] = new
    return Model(ratio, weight)


def calibrated(rows: Rows, good: np.ndarray, folds: int = 3) -> Model:
    """A model of all rows whose probabilities rest on margins of rows left out of the fit."""
    if len(np.unique(good)) < 2:  # nothing to tell apart: the share of good rows, or one half without rows
        share = (good.sum() + 1) / (len(good) + 2)
        return Model(np.zeros(PLACES), np.zeros(PLACES + 1), 0.0, float(np.log(share / (1 - share))))
    everyone, margin = np.arange(len(good)), np.zeros(len(good))
    for fold in range(folds):
        part = fit(rows, good, everyone[everyone % folds != fold])
        for i in everyone[everyone % folds == fold]:
            margin[i] = part.margin(rows[i])
    model, line, x = fit(rows, good, everyone), np.zeros(2), np.stack([margin, np.ones(len(good))])
    for _ in range(50):
        p = 1 / (1 + np.exp(-line @ x))
        line += np.linalg.solve((x * p * (1 - p)) @ x.T + 1e-6 * np.eye(2), x @ (good - p) - 1e-6 * line)
    model.slope, model.level = map(float, line)
    return model


def quality_scores(documents: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> DataFrame:
    """(doc_id, score): how likely each whole text is good, learned from ``labels`` (doc_id, quality 0/1).

    At most ``most`` labelled documents are used.  Null and empty texts get a score too; repeated rows stay.
    """
    rows, known = sample(documents, labels.select("doc_id", "quality"), ngrams, most)
    model = documents.sparkSession.sparkContext.broadcast(calibrated(rows, known["quality"]))
    return scored(documents, ngrams, lambda found: {"score": model.value.probability(found)}, ["score"])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; one in five is kept out of learning."""
    documents, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    found = quality_scores(documents, labels.where(remainder("doc_id", 5) != 0))
    return found.select("doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), "score",
                        (F.col("score") >= 0.3).cast("int").alias("predicted"))
