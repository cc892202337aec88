"""Hard negatives: rows of another label that score nearly as well as an anchor's best rows of its own.

Scores are exact integer inner products, computed without multiplications.  For each group of eight dimensions, an anchor
has a table of the sums of all 256 subsets of its components.  Candidates are packed as bit planes: a byte
holds one binary place of eight components, and looks up what they add to the score.  Planes are summed from the
highest place down, shifted by one each time.

Blocks of candidates meet blocks of anchors.  The first pass finds each anchor's positives; the
second knows their scores and keeps the first negatives within the margins.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from campusflow.llm.storage import stored

BLOCK = 8192
ANCHOR_BLOCK = 512
STRIPE = 1024
LARGEST = 1 << 24


class BitPlanes:
    """Whole-number rows as bytes of one binary place each, eight dimensions to a byte."""

    def __init__(self, rows: np.ndarray):
        self.rows, self.least = len(rows), int(rows.min(initial=0))
        above = rows - self.least
        self.planes = [np.packbits((above >> place & 1).astype(np.uint8), axis=1) for place in range(int(above.max(initial=0)).bit_length())]
        self.bound = rows.shape[1] * (int(above.max(initial=0)) - self.least + 1)

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """The inner product of every row (down) with every anchor (across)."""
        small = self.bound * int(np.abs(anchors).max(initial=0)) < 1 << 31
        weights = anchors.T.astype(np.int32 if small else np.int64)
        tables = []
        for start in range(0, len(weights), 8):
            table = np.zeros((1, len(anchors)), weights.dtype)
            for weight in np.pad(weights[start:start + 8], ((0, max(0, start + 8 - len(weights))), (0, 0)))[::-1]:
                table = np.concatenate([table, table + weight])
            tables.append(table)
        total = np.zeros((self.rows, len(anchors)), weights.dtype)
        for start in range(0, self.rows, STRIPE):
            part = total[start:start + STRIPE]
            looked_up = np.empty_like(part)
            for plane in reversed(self.planes):
                np.left_shift(part, 1, out=part)
                for group, table in enumerate(tables):
                    np.take(table, plane[start:start + STRIPE, group], axis=0, out=looked_up, mode="clip")
                    part += looked_up
        return total + self.least * weights.sum(axis=0)


def best(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Where the ``count`` highest scores stand, highest first, ties by smaller id."""
    near = np.arange(len(ids))
    if len(ids) > count:
        near = np.flatnonzero(scores >= np.partition(scores, len(ids) - count)[len(ids) - count])
    return near[np.lexsort((ids[near], -scores[near]))[:count]]


def _values(table: pa.Table) -> np.ndarray:
    return table.column("values").combine_chunks().flatten().to_numpy().astype(np.int64).reshape(table.num_rows, -1)


def whole_rows(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, label, values): the rows that take part, each component x as floor(scale * x)."""
    scaled = F.transform("embedding", lambda x: x.cast("double") * F.lit(float(scale)))
    fits = F.coalesce(F.forall(scaled, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST)), F.lit(False))
    rows = stored(vectors.where(fits & F.col("label").isNotNull() & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), "label", F.transform(scaled, lambda x: F.floor(x).cast("int")).alias("values")).distinct())
    size = rows.groupBy(F.size("values").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("values") == (size["size"] if size else 0))


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, count: int = 10, scale: int = 256,
                   margins: tuple[int, int] = (30, 90)) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has vec_id, embedding and label; ``anchors`` says which rows are anchors.  An anchor's positives are its best
    ``positives`` other rows of its label.  For each of them come the best ``count`` rows of other labels that score
    between the two ``margins``, in hundredths of the positive's score.  Ties go to the smaller vec_id.  Rows without a
    vec_id, label or vector take no part, nor do vectors with a null or non-finite component, one of 2^24 or more once scaled, or
    another length than most.  Repeated rows count once.  An empty table gives no rows.
    """
    rows = whole_rows(vectors, scale)
    total, asking = rows.agg(F.count("*"), F.count(F.when(anchors, 1))).first()
    blocks, parts = max(1, -(-total // BLOCK)), max(1, -(-asking // ANCHOR_BLOCK))
    number = lambda n, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    asked = rows.where(anchors)

    def meet(asked: DataFrame, choose: Callable, schema: str) -> DataFrame:
        """What ``choose`` makes of each anchor and its scores with a block of rows, over all blocks."""
        def work(found: pa.Table, wanted: pa.Table) -> pa.Table:
            out = []
            if found.num_rows and wanted.num_rows:
                ids, labels = (found.column(c).to_numpy() for c in ("vec_id", "label"))
                scores = BitPlanes(_values(found)).scores(_values(wanted)).T.astype(np.int64)
                for anchor, row in zip(wanted.drop_columns(["values"]).to_pylist(), scores):
                    out += choose(anchor, ids, labels == anchor["label"], row)
            names = [field.split()[0] for field in schema.split(", ")]
            columns = [np.concatenate(c) for c in zip(*out)] or [np.zeros(0, np.int64)] * len(names)
            return pa.table(dict(zip(names, columns)))

        posted = rows.select("*", number(blocks, 1).alias("block"), every(parts).alias("part"))
        spread = asked.select("*", every(blocks).alias("block"), number(parts, 2).alias("part"))
        return posted.groupBy("block", "part").cogroup(spread.groupBy("block", "part")).applyInArrow(work, schema)

    def nearest_alike(anchor: dict, ids: np.ndarray, alike: np.ndarray, scores: np.ndarray) -> list:
        held = np.flatnonzero(alike & (ids != anchor["vec_id"]))
        held = held[best(ids[held], scores[held], positives)]
        return [(np.full(len(held), anchor["vec_id"]), ids[held], scores[held])]

    def within_margins(anchor: dict, ids: np.ndarray, alike: np.ndarray, scores: np.ndarray) -> list:
        out = []
        for positive in anchor["positives"]:
            low, high = (m * positive["score"] for m in margins)
            held = np.flatnonzero(~alike & (100 * scores >= low) & (100 * scores <= high))
            held = held[best(ids[held], scores[held], count)]
            same = [np.full(len(held), x) for x in (anchor["vec_id"], positive["vec_id"], positive["score"])]
            out.append((*same, ids[held], scores[held]))
        return out

    order = [F.desc("score"), "vec_id"]
    alike = meet(asked, nearest_alike, "anchor_id long, vec_id long, score long")
    alike = (alike.withColumn("rank", F.row_number().over(Window.partitionBy("anchor_id").orderBy(*order))).where(F.col("rank") <= positives)
             .groupBy("anchor_id").agg(F.collect_list(F.struct("vec_id", "score")).alias("positives")))
    paired = stored(asked.join(alike, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"))
    found = meet(paired, within_margins, "anchor_id long, positive_id long, positive_score long, vec_id long, score long")
    ranked = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(*order))
    return (found.withColumn("rank", ranked).where(F.col("rank") <= count)
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
