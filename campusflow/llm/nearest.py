"""Nearest vectors through a permutation index.

A vector is represented by its nearest pivots in order.  A block of vectors posts them in
inverted files, one for each pivot, with the pivot's place.  Reading the files of a query's own pivots gives
the footrule distance (how far the places differ, summed) to every posted vector at once; the nearer share
of them is then ranked by cosine on the original vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from campusflow.llm.storage import stored

PIVOTS = 256
PLACES = 32
RERANKED = 0.5
BLOCK = 8192
QUERY_BLOCK = 2048


def usable(vector: Column) -> Column:
    """Neither null nor zero, without null or non-finite components."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_order(vectors: np.ndarray, pivots: np.ndarray, places: int) -> np.ndarray:
    """The nearest pivots of each vector, nearest first."""
    return np.argsort(-((vectors / np.linalg.norm(vectors, axis=1, keepdims=True)) @ pivots.T), axis=1, kind="stable")[:, :places]


class Index:
    """The inverted files of one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, places: int = PLACES):
        self.ids, self.vectors, self.pivots = ids, vectors, pivots
        self.places = min(places, len(pivots))
        self.norms = np.sqrt((vectors * vectors).sum(axis=1))
        order = unit_order(vectors, pivots, self.places)
        flat = np.argsort(order.ravel(), kind="stable")
        self.row, self.place = flat // self.places, flat % self.places
        self.first = np.searchsorted(order.ravel()[flat], np.arange(len(pivots) + 1))

    def search(self, own: int, query: np.ndarray, order: np.ndarray, count: int, share: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of the nearest found, ties to smaller ids."""
        # the largest possible footrule distance less what each shared pivot saves
        saved = np.zeros(len(self.ids), np.int32)
        for place, pivot in enumerate(order):
            files = slice(self.first[pivot], self.first[pivot + 1])
            saved[self.row[files]] += 2 * (self.places - np.maximum(self.place[files], place)).astype(np.int32)
        take = min(len(saved), max(count, int(np.ceil(share * len(saved)))))
        least = np.partition(saved, len(saved) - take)[len(saved) - take]
        near = np.flatnonzero((saved >= least) & (self.ids != own))
        # summed row by row, so that equal vectors have equal scores wherever they stand
        score = (self.vectors[near] * query).sum(axis=1) / (self.norms[near] * np.sqrt((query * query).sum()))
        best = np.lexsort((self.ids[near], -score))[:count]
        return self.ids[near][best], score[best]


def nearest(vectors: DataFrame, queries: Column, count: int = 5, share: float = RERANKED) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row that meets ``queries``, its ``count`` nearest others by cosine.

    ``vectors`` has vec_id and embedding.  Vectors that are null, zero, not finite or of another length than most
    take no part, nor do rows without a vec_id.  Every vector is indexed; ``share`` of each block is ranked by cosine, ties included.
    Pivots are a fixed sample of at most 256 vectors.  Repeated ids are not neighbours of each other.
    """
    rows = stored(vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long"), F.transform("embedding", lambda x: x.cast("double")).alias("embedding"), queries.alias("asks")))
    sizes = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    total = sizes["count"] if sizes else 0
    rows = rows.where(F.size("embedding") == (sizes["size"] if sizes else 0))
    chosen = [r[0] for r in rows.orderBy(F.xxhash64("vec_id"), "vec_id").select("embedding").limit(PIVOTS).collect()]
    pivots = np.unique(np.array(chosen), axis=0) if chosen else np.zeros((1, 1))
    pivots = pivots / np.linalg.norm(pivots, axis=1, keepdims=True).clip(1e-300)
    blocks, parts = max(1, -(-total // BLOCK)), max(1, -(-total // (50 * QUERY_BLOCK)))
    number = lambda n, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    # a block of vectors meets each block of queries once
    posted = rows.select("vec_id", "embedding", number(blocks, 1).alias("block"), every(parts).alias("part"))
    asked = rows.where("asks").select("vec_id", "embedding", every(blocks).alias("block"), number(parts, 2).alias("part"))

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        flat = table.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return table.column("vec_id").to_numpy(), flat.reshape(table.num_rows, -1)

    def search(found: pa.Table, wanted: pa.Table) -> pa.Table:
        out = []
        if found.num_rows and wanted.num_rows:
            index = Index(*matrix(found), pivots)
            ids, queries = matrix(wanted)
            for own, query, order in zip(ids, queries, unit_order(queries, pivots, index.places)):
                near, score = index.search(own, query, order, count, share)
                out.append((np.full(len(near), own), near, score))
        columns = [np.concatenate(c) for c in zip(*out)] or [np.zeros(0, int), np.zeros(0, int), np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    found = posted.groupBy("block", "part").cogroup(asked.groupBy("block", "part")).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every vector whose id is divisible by 50."""
    return nearest(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
