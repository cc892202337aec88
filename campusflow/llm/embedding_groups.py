"""Near-duplicate vectors by a subspace pigeonhole join.

Unit vectors with a cosine of at least c differ by a squared distance of at most 2 - 2c.  After a rotation, the
dimensions are cut into blocks of few; in one of them at least, two such vectors differ by no more than
its proportional share.  So each block is joined by range on its own: its first dimensions are cut into
cells as wide as the share allows, a vector goes to every cell that its range touches, and a cell compares
what it holds.  The pairs that keep a block's budget are checked exactly on the original vectors.

Equal vectors travel as one.  A cell with very many vectors is dealt to several tasks, each of which compares two
parts of it.  Tasks return how many links each vector has, and links that join what belongs together, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.components import connected_components
from campusflow.llm.nearest import usable
from campusflow.llm.storage import small, stored
from campusflow.operators.skew import skew_safe_left_join

BLOCK_DIMENSIONS = 8
CELL_DIMENSIONS = 2
MOST_IN_CELL = 4096
STRIPE = 256
CELLS = 1 << 20  # more than there are along a dimension
GRID = 1 << 26  # steps between 0 and 1 to which turned vectors' factors are rounded
SLACK = 1e-5  # for rounding; every pair found is checked exactly


class Subspaces:
    """A fixed random rotation, and its blocks of dimensions with their share of the squared distance.

    Turned vectors are held by dimension: ``turned[at]`` has one value of each vector.
    """

    def __init__(self, size: int, least: float):
        self.rotation = np.rint(np.linalg.qr(np.random.default_rng(0).normal(size=(size, size)))[0] * GRID)
        self.edges = list(range(0, size, BLOCK_DIMENSIONS)) + [size]
        self.budget = np.diff(self.edges) / max(size, 1) * (2 - 2 * least) + SLACK

    def rotated(self, vectors: np.ndarray) -> np.ndarray:
        """Unit vectors, turned.

        Both factors are rounded to whole numbers whose products and sums stay below 2 ** 53.  These are exact in any order, so
        that a vector has the same values in every task.
        """
        unit = vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))
        return self.rotation.T @ np.rint(unit * GRID).T / GRID ** 2

    def width(self, block: int) -> float:
        return 2 * (float(np.sqrt(self.budget[block])) + SLACK)

    def cut(self, block: int) -> range:
        """The dimensions of a block that are cut into cells."""
        return range(self.edges[block], min(self.edges[block] + CELL_DIMENSIONS, self.edges[block + 1]))

    def cells(self, turned: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
        """(row, cell) for each cell that a row's range from its place upwards touches: two rows in range meet in one or more."""
        row, key = np.arange(turned.shape[1]), np.zeros(turned.shape[1], np.int64)
        for at in self.cut(block):
            low = np.floor(turned[at][row] / self.width(block)).astype(np.int64)
            high = np.floor((turned[at][row] + self.width(block) / 2) / self.width(block)).astype(np.int64)
            key, both = key * CELLS + low, high > low
            row, key = np.concatenate([row, row[both]]), np.concatenate([key, key[both] + 1])
        return row, key

    def near(self, turned: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
        """Two matrices whose product has the squared distance of each two rows in a block, to well within ``SLACK``."""
        places = turned[self.edges[block]:self.edges[block + 1]].astype(np.float32)
        squares = (places * places).sum(axis=0, keepdims=True)
        ones = np.ones_like(squares)
        return np.concatenate([-2 * places, squares, ones]).T, np.concatenate([places, ones, squares])

    def own(self, turned: np.ndarray, a: np.ndarray, b: np.ndarray, block: int, cell: int) -> tuple[np.ndarray, np.ndarray]:
        """The pairs of rows ``a`` and ``b`` that are compared in this cell only.

        It holds the greater of each of their values, and its block is the first whose budget they keep.
        """
        key = np.zeros(len(a), np.int64)
        for at in self.cut(block):
            key = key * CELLS + np.floor(np.maximum(turned[at][a], turned[at][b]) / self.width(block)).astype(np.int64)
        a, b = a[key == cell], b[key == cell]
        for tried in range(block + 1):
            apart = sum((turned[at][a] - turned[at][b]) ** 2 for at in range(self.edges[tried], self.edges[tried + 1]))
            keep = (apart <= self.budget[tried]) == (tried == block)
            a, b = a[keep], b[keep]
        return a, b


def join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Let ``root`` lead each linked pair to one smallest row."""
    while True:
        high, low = np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
        apart = high > low
        if not apart.any():
            return
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root[:] = root[root]


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of equally long lists as rows of doubles."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(flat), -1)


def similar_groups(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """(vec_id, n_links, component_id) of every row: how many others link with it directly, and the smallest vec_id reachable.

    ``vectors`` has vec_id, embedding and label.  Rows link if their labels are equal and the cosine is at least ``least``.
    Rows without a vec_id or label, and vectors that are null, zero, not finite or of another length than most, link with nothing.
    Repeated rows count as others.  An empty table gives no rows.
    """
    digest = F.struct(*(F.xxhash64(F.lit(seed), "label", "embedding").alias(f"h{seed}") for seed in (1, 2)))
    fits = usable(F.col("embedding")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding").withColumn("digest", F.when(fits, digest))
    sizes = rows.where("digest is not null").groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = sizes["size"] if sizes else 0
    space = Subspaces(size, least)
    distinct = stored(rows.where(F.col("digest").isNotNull() & (F.size("embedding") == size)).groupBy("digest").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("embedding").alias("embedding")))

    def dealt(full: bool) -> DataFrame:
        """A row for each cell that a vector goes to, with the vector only if ``full``."""
        carried = ["id", "copies", "embedding"] if full else []

        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                turned = space.rotated(matrix(batch.column("embedding")))
                for block in range(len(space.budget)):
                    row, cell = space.cells(turned, block)
                    part = batch.select(["label", *carried]).take(pa.array(row))
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(row), block), pa.int32()), pa.array(cell), *part.columns],
                                                     ["block", "cell", "label", *carried])

        kinds = dict(distinct.dtypes)
        return distinct.select("label", "id", "copies", "embedding").mapInArrow(
            work, "block int, cell long, " + ", ".join(f"{c} {kinds[c]}" for c in ["label", *carried]))

    keys = ["label", "block", "cell"]
    crowded = stored(dealt(False).groupBy(*keys).count().where(F.col("count") > MOST_IN_CELL)
                     .select(*keys, F.ceil(F.col("count") / MOST_IN_CELL).alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    placed = (dealt(True).join(small(crowded, 32), keys, "left")
              .withColumn("part", F.pmod(F.xxhash64("id", "copies"), parts))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
              .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other")).drop("parts", "other"))

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        block, cell, low, high = (k.as_py() for k in key[1:])
        ids, copies, part = (table.column(c).to_numpy() for c in ("id", "copies", "part"))
        vectors = matrix(table.column("embedding"))
        turned = space.rotated(vectors)
        # in order of a value that no cell is cut by, so that the range ends where it has moved too far
        order = np.argsort(turned[space.edges[block + 1] - 1], kind="stable")
        ids, copies, part, vectors, turned = ids[order], copies[order], part[order], vectors[order], turned[:, order]
        norm = np.sqrt((vectors * vectors).sum(axis=1))
        last, (left, right) = turned[space.edges[block + 1] - 1], space.near(turned, block)
        links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for start in range(0, len(ids), STRIPE):
            stop = min(start + STRIPE, len(ids))
            reach = int(np.searchsorted(last, last[stop - 1] + np.sqrt(space.budget[block]) + SLACK, "right"))
            a, b = np.divmod(np.flatnonzero(left[start:stop] @ right[:, start:reach] <= space.budget[block] + SLACK), reach - start)
            a, b = a + start, b + start
            keep = (a < b) & ((part[a] != part[b]) | (low == high))
            a, b = a[keep], b[keep]
            for some in range(0, len(a), 1 << 15):
                i, j = space.own(turned, a[some:some + (1 << 15)], b[some:some + (1 << 15)], block, cell)
                here = (vectors[i] * vectors[j]).sum(axis=1) / (norm[i] * norm[j]) >= least
                i, j = i[here], j[here]
                links += np.bincount(i, copies[j], len(ids)).astype(np.int64) + np.bincount(j, copies[i], len(ids)).astype(np.int64)
                join_roots(root, i, j)
        linked = np.flatnonzero(links)
        return pa.table({"id": ids[linked], "root": ids[root[linked]], "links": links[linked]})

    found = stored(placed.groupBy("label", "block", "cell", "low", "high").applyInArrow(compare, "id long, root long, links long"))
    graph = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counted = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = stored(distinct.select("digest", "id", "copies").join(counted, "id", "left").join(graph, F.col("id") == F.col("node"), "left")
                    .select("digest", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("root", "id").alias("component_id")))
    return skew_safe_left_join(rows.select("vec_id", "digest"), groups, ["digest"]).select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate component of every vector, and whether it is the one to keep."""
    found = similar_groups(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
