"""Sparse indicator features of labelled texts, gathered to fit small linear models."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.llm.storage import small, stored
from campusflow.llm.words import Words, blocks

Features = Callable[[Words], list[np.ndarray]]


class Rows:
    """Sparse 0/1 rows: row i holds the columns ``index[start[i]:start[i + 1]]``."""

    def __init__(self, rows: list[np.ndarray]):
        self.start = np.concatenate([[0], np.cumsum([len(r) for r in rows], dtype=np.int64)])
        self.index = np.concatenate(rows) if rows else np.zeros(0, np.int32)

    def __len__(self) -> int:
        return len(self.start) - 1

    def __getitem__(self, i: int) -> np.ndarray:
        return self.index[self.start[i]:self.start[i + 1]]

    def owner(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.start))


def sample(documents: DataFrame, labels: DataFrame, features: Features, most: int) -> tuple[Rows, dict[str, np.ndarray]]:
    """Features and labels of at most ``most`` labelled documents, the same ones in every run.

    ``labels`` has doc_id and whole-number columns; rows with a null in any of them are left out.
    """
    names = [c for c in labels.columns if c != "doc_id"]
    known = labels.dropna().dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    chosen = stored(known.select(F.col("doc_id").alias("id"), *(F.col(c).cast("int") for c in names)))
    rows = documents.select("doc_id", "text").join(small(chosen, 16 + 4 * len(names)), F.col("doc_id") == F.col("id"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            found = pa.array(features(Words(batch.column("text"))), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([found, *(batch.column(c) for c in ("id", *names))], ["features", "id", *names])

    fields = ", ".join(f"`{c}` int" for c in names)
    table = (rows.select("text", "id", *names)
             .mapInArrow(work, f"features array<int>, id {dict(chosen.dtypes)['id']}, {fields}").toArrow().sort_by("id"))
    found = [f.values.to_numpy() for f in table.column("features")]
    return Rows(found), {c: table.column(c).to_numpy() for c in names}


def scored(documents: DataFrame, features: Features, score: Callable[[list[np.ndarray]], dict[str, np.ndarray]], names: list[str]) -> DataFrame:
    """doc_id and a double for each name, from ``score`` of the features of every whole text; repeated rows stay."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            out = score(features(Words(batch.column("text"))))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(out[n], pa.float64()) for n in names)], ["doc_id", *names])

    kind = dict(documents.dtypes)["doc_id"]
    return documents.select("doc_id", "text").mapInArrow(work, f"doc_id {kind}, " + ", ".join(f"`{n}` double" for n in names))


def remainder(column: str, divisor: int) -> Column:
    """The remainder of the checksum of an id as text: a fixed split of the documents."""
    return F.crc32(F.col(column).cast("string")) % divisor
