"""How text filters interact: what each removes in every order, and its fair share.

Every document carries the set of filters it fails.  Per part of the corpus, Spark counts the documents that each
coalition of filters removes.  The rest follows from this small table: a step of an order removes the
difference of two coalitions, and a filter's Shapley value is the solution of a constrained least-squares
problem over all coalitions, weighted by the Shapley kernel and solved in exact fractions.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.words import WORD

FILTERS = "ABCDE"


def text_failures(text: Column) -> dict[str, Column]:
    """Filter letters and when a text fails them: too short, repetitive, in capitals, with marks of markup."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    return {"A": F.size(words) < 50,
            "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
            "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.char_length(text),
            "D": text.rlike("[#$%&*|]")}


def failed_filters(documents: DataFrame) -> DataFrame:
    """(doc_id, part, failed) of every document: ``failed`` has a bit for each of the five filters, A first.

    The part is the source, null as empty text; a null text counts as empty.  E fails where a row with a smaller doc_id has
    the same text.  Rows without a doc_id are neither copies nor originals; rows that share one are no copies of each other.
    """
    text = F.coalesce("text", F.lit(""))
    bits = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(text_failures(F.col("text")).values())), F.lit(0))
    marked = (documents.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), text.alias("text"))
              .select("doc_id", "part", bits.alias("failed"), F.unhex(F.sha2("text", 256)).alias("digest")))
    # joined by text and doc_id, so that thousands of copies are thousands of keys
    first = marked.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).where("doc_id is not null").withColumn("first", F.lit(True))
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return (marked.join(first.hint("merge"), ["digest", "doc_id"], "left")
            .select("doc_id", "part", F.when(copy, F.col("failed") + 16).otherwise(F.col("failed")).alias("failed")))


def coalition_removals(failures: DataFrame, filters: int, groups: Mapping[str, Column]) -> DataFrame:
    """(part, removals): for each part, what every coalition of filters removes, as an array over the 2^filters coalitions.

    Its elements hold ``removed`` and, for each of ``groups``, how many of the removed rows meet that condition.  An element more,
    at the end, counts all rows.
    """
    patterns = failures.groupBy("part", "failed").agg(
        F.count("*").alias("removed"), *(F.count(F.when(rule, 1)).alias(name) for name, rule in groups.items()))
    names = ["removed", *groups]
    coalition = F.explode(F.sequence(F.lit(0), F.lit(1 << filters))).alias("coalition")
    hit = (F.col("coalition") == 1 << filters) | (F.col("failed").bitwiseAND(F.col("coalition")) != 0)
    return (patterns.select("*", coalition).groupBy("part", "coalition")
            .agg(*(F.sum(F.when(hit, F.col(n)).otherwise(0)).alias(n) for n in names))
            .groupBy("part").agg(F.array_sort(F.collect_list(F.struct("coalition", *names))).alias("removals")))


def shapley(values: Sequence[int], filters: int) -> list[Fraction]:
    """The Shapley value of each filter from the value of each coalition (a bit set).

    Minimises the kernel-weighted squared error of an additive model over all coalitions but the empty and the
    full one, where the shares must sum to the full coalition's value: its normal equations, one multiplier
    included, are solved by elimination.
    """
    full = (1 << filters) - 1
    if filters == 1:
        return [Fraction(values[full] - values[0])]
    rows = [[Fraction(0)] * (filters + 2) for _ in range(filters + 1)]
    for coalition in range(1, full):
        size = coalition.bit_count()
        weight = Fraction(filters - 1, comb(filters, size) * size * (filters - size))
        inside = [i for i in range(filters) if coalition >> i & 1]
        for i in inside:
            for j in inside:
                rows[i][j] += weight
            rows[i][-1] += weight * (values[coalition] - values[0])
    for i in range(filters):
        rows[i][filters] = rows[filters][i] = Fraction(1)
    rows[filters][-1] = Fraction(values[full] - values[0])
    for i in range(filters + 1):
        pivot = next(k for k in range(i, filters + 1) if rows[k][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for k in range(filters + 1):
            if k != i and rows[k][i]:
                rows[k] = [x - rows[k][i] * y for x, y in zip(rows[k], rows[i])]
    return [rows[i][-1] for i in range(filters)]


def audit(failures: DataFrame, filters: str = FILTERS, groups: Mapping[str, Column] | None = None) -> DataFrame:
    """One row per part, order of all filters and step, with what the step's filter does there.

    ``failures`` has part and failed (a bit for each filter).  ``kept`` counts the rows left after the step, ``removed`` those it
    removes, ``redundant`` those that fail its filter but were removed before, ``unique_fails`` those that fail
    no other filter; ``shapley`` is ``removed`` summed over all orders.  Each of ``groups`` (name and condition)
    adds ``name_lost``, its rows among the removed.  An empty table gives no rows.
    """
    groups = dict(groups or {})
    names = list(groups)
    number, orders = len(filters), ["".join(o) for o in permutations(filters)]
    counts = ["kept", "removed", "redundant", "unique_fails", *(f"{name}_lost" for name in names), "shapley"]

    def steps(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for part, removals in zip(frame["part"], frame["removals"]):
                total, full = removals[-1]["removed"], (1 << number) - 1
                value = [r["removed"] for r in removals]
                shares = [int(s * factorial(number)) for s in shapley(value[:-1], number)]
                for order in orders:
                    before = 0
                    for step, letter in enumerate(order, 1):
                        i = filters.index(letter)
                        after = before | 1 << i
                        removed = value[after] - value[before]
                        rows.append((part, order, step, total - value[after], removed, value[1 << i] - removed, value[full] - value[full ^ 1 << i],
                                     *(removals[after][name] - removals[before][name] for name in names), shares[i]))
                        before = after
            yield pd.DataFrame(rows, columns=["part", "filter_order", "step", *counts])

    return (coalition_removals(failures, number, groups)
            .mapInPandas(steps, "part string, filter_order string, step int, " + ", ".join(f"`{c}` long" for c in counts)))


def document_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of five text filters for every source, with the good and the toxic documents they cost."""
    documents, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    known = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    return audit(failed_filters(documents).join(known, "doc_id", "left"),
                 groups={"good": F.col("quality") == 1, "toxic": F.col("toxic") == 1})
