"""Texts scored by a log-bilinear language model.

Words fall into classes: frequent words have one each, the others share one by their last two
bytes.  The log-bilinear model predicts the class of a word from the classes before it, and is trained in numpy with
noise-contrastive estimation: every task learns from its own texts, and the parameters are averaged.  Scoring multiplies
batches of predictions with all class vectors and normalises, so the probabilities of all classes sum to one.  Within its class a
word has its smoothed share of the corpus counts; each class keeps one share for words never seen.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.labelled import remainder
from campusflow.llm.storage import stored
from campusflow.llm.words import Words, blocks

END = np.uint64(0x454E44)
FREQUENT, ENDINGS = 127, 127
CLASSES = FREQUENT + ENDINGS + 2
WIDTH, BEFORE = 16, 4
BATCH, NOISE = 1024, 48
KEPT_COUNTS = 200_000
COUNT_BYTES = 8 << 20


class Tokens:
    """The words of each text and its end: a hash and the last two bytes of each token."""

    def __init__(self, texts: pa.Array):
        words = Words(texts, lower=True)
        ends = words.first[1:] + np.arange(len(texts))  # where each text's end stands among the tokens
        is_word = np.ones(len(words) + len(texts), bool)
        is_word[ends] = False
        self.hashes = np.full(len(is_word), END)
        self.hashes[is_word] = words.hashes()
        self.ending = np.zeros(len(is_word), np.int32)
        last = words.data[words.end - 1].astype(np.int32)
        self.ending[is_word] = np.where(words.end - words.start > 1, words.data[words.end - 2].astype(np.int32), 0) * 256 + last
        self.first = np.concatenate([[0], ends + 1])
        self.row = np.repeat(np.arange(len(texts)), np.diff(self.first))


def corpus_counts(texts: DataFrame) -> DataFrame:
    """(token, ending, count) over all texts; a token is the hash of a word or the end of a text."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, limit=COUNT_BYTES):
            tokens = Tokens(batch.column("text"))
            found, at, count = np.unique(tokens.hashes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(tokens.ending[at]), pa.array(count)], ["token", "ending", "count"])

    return (texts.select("text").mapInArrow(work, "token long, ending int, count long")
            .groupBy("token").agg(F.first("ending").alias("ending"), F.sum("count").alias("count")))


@dataclass
class Classes:
    """Which class a token is in, and the counts of the most frequent tokens."""

    frequent: np.ndarray  # sorted hashes; their classes are in frequent_class
    frequent_class: np.ndarray
    by_ending: np.ndarray
    share: np.ndarray  # of each class among all tokens
    log_size: np.ndarray  # log10 of the smoothed count of each class
    known: np.ndarray  # sorted hashes
    log_count: np.ndarray  # log10 of their counts plus one

    def of(self, tokens: Tokens) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.frequent, tokens.hashes), len(self.frequent) - 1)
        return np.where(self.frequent[at] == tokens.hashes, self.frequent_class[at], self.by_ending[tokens.ending])


def classes(counts: DataFrame) -> tuple[Classes, int, int]:
    """The classes, all tokens and distinct tokens.  Bounded tables come to the driver: the most frequent words and one row per ending."""
    top = counts.orderBy(F.desc("count"), "token").limit(KEPT_COUNTS).toArrow()
    hashes, count = top.column("token").to_numpy().view(np.uint64), top.column("count").to_numpy()
    order = np.lexsort((hashes, -count))
    hashes, count = hashes[order], count[order]
    endings = counts.groupBy("ending").agg(F.sum("count").alias("n"), F.count("*").alias("v")).toArrow().to_pandas()
    total, distinct = int(endings.n.sum()), int(endings.v.sum())
    frequent = np.concatenate([[END], hashes[hashes != END][:FREQUENT]])
    size = np.zeros(1 << 16)
    words = np.zeros(1 << 16)
    size[endings.ending], words[endings.ending] = endings.n, endings.v
    ends = {int(h): int(e) for h, e in zip(top.column("token").to_numpy().view(np.uint64), top.column("ending").to_numpy())}
    counted = dict(zip(hashes.tolist(), count.tolist()))
    for h in frequent.tolist():
        if h in counted:
            size[ends[h]] -= counted[h]
            words[ends[h]] -= 1
    by_ending = np.full(1 << 16, CLASSES - 1)
    by_ending[np.argsort(-size, kind="stable")[:ENDINGS]] = FREQUENT + 1 + np.arange(ENDINGS)
    smoothed = np.bincount(by_ending, weights=size + words, minlength=CLASSES) + (np.arange(CLASSES) > FREQUENT)
    smoothed[:len(frequent)] = [counted.get(h, 0) + 1 for h in frequent.tolist()]
    smoothed = np.maximum(smoothed, 1)
    by_hash, kept = np.argsort(frequent), np.argsort(hashes)
    return Classes(frequent[by_hash], np.arange(len(frequent))[by_hash], by_ending, smoothed / smoothed.sum(), np.log10(smoothed),
                   hashes[kept], np.log10(count[kept] + 1.0)), total, distinct


def contexts(first: np.ndarray, known: np.ndarray) -> np.ndarray:
    """The classes before each token, nearest first; before a text's start stands an end."""
    place = np.arange(len(known)) - np.repeat(first[:-1], np.diff(first))
    return np.stack([np.where(place >= j, np.roll(known, j), 0) for j in range(1, BEFORE + 1)], axis=1)


class LogBilinear:
    """Class vectors as context and as prediction, a weight vector for each distance, and a bias for each class."""

    def __init__(self, share: np.ndarray, seed: int = 3):
        draw = np.random.default_rng(seed)
        self.parts = [draw.normal(0, 0.1, (CLASSES, WIDTH)), draw.normal(0, 0.1, (CLASSES, WIDTH)),
                      np.full((BEFORE, WIDTH), 1.0), np.log(share)]

    def train(self, before: np.ndarray, target: np.ndarray, share: np.ndarray, pace: list[np.ndarray], draw: np.random.Generator) -> None:
        """One pass of noise-contrastive estimation: tell each class from classes drawn by their share."""
        context, output, weight, bias = self.parts
        expected = np.log(NOISE * share)
        cumulative = np.cumsum(share)
        columns = np.arange(WIDTH)
        flat = np.arange(CLASSES)[:, None] * WIDTH + columns
        by_class = lambda c, value: np.bincount(flat[c].ravel(), value.ravel(), CLASSES * WIDTH).reshape(CLASSES, WIDTH)
        for at in range(0, len(target), BATCH):
            b, t = before[at:at + BATCH].T, target[at:at + BATCH]
            noise = np.minimum(np.searchsorted(cumulative, draw.random(NOISE)), CLASSES - 1)
            p = sum((context * w)[c] for w, c in zip(weight, b))
            goal = output[t]
            true = 1 / (1 + np.exp(np.einsum("nd,nd->n", p, goal) + (bias - expected)[t]))  # distance from certainty
            false = -1 / (1 + np.exp((expected - bias)[noise] - p @ output[noise].T))
            back = true[:, None] * goal + false @ output[noise]
            slope_output = by_class(t, true[:, None] * p)
            np.add.at(slope_output, noise, false.T @ p)
            # what flows back to each class at each distance serves both the class vectors and the weights
            flows = np.stack([by_class(c, back) for c in b])
            slopes = [(flows * weight[:, None]).sum(axis=0), slope_output, (flows * context).sum(axis=1),
                      np.bincount(t, true, CLASSES) + np.bincount(noise, false.sum(axis=0), CLASSES)]
            for part, slope, seen in zip(self.parts, slopes, pace):
                slope /= len(t)
                seen += slope ** 2
                part += 0.1 * slope / np.sqrt(seen + 1e-8)

    def log_probabilities(self, before: np.ndarray, target: np.ndarray) -> np.ndarray:
        """log10 of each class's normalised probability."""
        context, output, weight, bias = (p.astype(np.float32) for p in self.parts)
        near = [context * w for w in weight]
        out = np.empty(len(target))
        for at in range(0, len(target), BATCH):
            b, t = before[at:at + BATCH], target[at:at + BATCH]
            score = sum(n[b[:, j]] for j, n in enumerate(near)) @ output.T + bias
            score -= score.max(axis=1, keepdims=True)
            picked = score[np.arange(len(t)), t]
            np.exp(score, out=score)
            out[at:at + BATCH] = (picked - np.log(score.sum(axis=1))) / math.log(10)
        return out


def trained(texts: DataFrame, known: Classes, passes: int = 2) -> LogBilinear:
    """A model of all ``texts``: in each pass every task trains on its own texts, then parameters are averaged by tokens."""
    context = texts.sparkSession.sparkContext
    model = LogBilinear(known.share)
    for turn in range(passes if len(known.known) else 0):
        sent = context.broadcast((model, known))

        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, names = sent.value
            own.parts = [p.copy() for p in own.parts]
            pace, seen = [np.zeros_like(p) for p in own.parts], 0
            draw = np.random.default_rng([turn, TaskContext.get().partitionId()])
            for batch in blocks(batches):
                tokens = Tokens(batch.column("text"))
                target = names.of(tokens)
                own.train(contexts(tokens.first, target), target, names.share, pace, draw)
                seen += len(target)
            flat = np.concatenate([p.ravel() for p in own.parts] + [np.ones(1)]) * seen
            yield pa.RecordBatch.from_arrays([pa.array([flat.tobytes()], pa.binary())], ["parts"])

        sums = (texts.select("text").mapInArrow(work, "parts binary").rdd.map(lambda r: np.frombuffer(r[0]))
                .treeReduce(lambda a, b: a + b, depth=3))
        if sums[-1]:
            flat, at = sums[:-1] / sums[-1], 0
            for i, part in enumerate(model.parts):
                model.parts[i] = flat[at:at + part.size].reshape(part.shape)
                at += part.size
    return model


def text_scores(documents: DataFrame, learned: DataFrame) -> DataFrame:
    """Scores of all ``documents`` by a model of the texts in ``learned``.

    Returns doc_id, n_tokens, n_known (seen in learning), train_tokens, base_score (log10 probability by smoothed counts
    alone) and score (by the model).  Null texts have just an end; repeated rows stay.  Without texts to
    learn from, every word is unknown.
    """
    counts = stored(corpus_counts(learned))
    known, total, distinct = classes(counts)
    model = documents.sparkSession.sparkContext.broadcast((trained(learned, known), known))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bilinear, names = model.value
        done = TaskContext.get().partitionId() << 33
        for batch in blocks(batches):
            tokens = Tokens(batch.column("text"))
            target, n = names.of(tokens), batch.num_rows
            chosen = bilinear.log_probabilities(contexts(tokens.first, target), target) - names.log_size[target]
            one, back = np.unique(tokens.hashes, return_inverse=True)
            at = np.minimum(np.searchsorted(names.known, one), max(0, len(names.known) - 1))
            here = names.known[at] == one if len(names.known) else np.zeros(len(one), bool)
            counted = np.where(here, names.log_count[at] if len(names.known) else 0, 0)[back]
            rare = ~here[back]
            sums = lambda value: pa.array(np.bincount(tokens.row, value, n))
            offsets = np.concatenate([[0], np.cumsum(np.bincount(tokens.row[rare], minlength=n))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(done, done + n)), batch.column("doc_id"), pa.array(np.diff(tokens.first)), pa.array(np.bincount(tokens.row[~rare], minlength=n)),
                 sums(counted), sums(chosen), pa.ListArray.from_arrays(pa.array(offsets), pa.array(tokens.hashes[rare].view(np.int64)))],
                ["row", "doc_id", "n_tokens", "n_known", "counted", "chosen", "rare"])
            done += n

    kind = dict(documents.dtypes)["doc_id"]
    parts = stored(documents.select("doc_id", "text").mapInArrow(
        work, f"row long, doc_id {kind}, n_tokens long, n_known long, counted double, chosen double, rare array<long>"))
    # words outside the broadcast counts meet theirs in a join
    rare = (parts.select("row", F.explode("rare").alias("token")).join(counts.select("token", "count"), "token")
            .groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("count") + 1)).alias("further")))
    whole = parts.drop("rare").join(rare, "row", "left")
    counted = F.col("counted") + F.coalesce("further", F.lit(0.0))
    return whole.select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (counted - F.col("n_tokens") * math.log10(total + distinct + 1)).alias("base_score"), (counted + F.col("chosen")).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document scored by a model of six sevenths of them."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = remainder("doc_id", 7) == 2
    return text_scores(documents, documents.where(~held_out)).withColumn("held_out", held_out)
