"""Audits of the logs: what loading loses, what dimensions lack, and what changes between their snapshots."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campusflow.functions import columns as C
from campusflow.operators.skew import broadcast_small
from campusflow.plans.quiz import JOIN_KEYS, DayDimensions
from campusflow.sources.json_lines import whole_objects

BLANK = " \t\r\n"


def column_audit(raw: DataFrame, clean: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Per column, day and tenant of a raw log: rows, NULLs, blank texts, and values that ``clean`` turns into NULL.

    One pass counts all columns.
    """
    names = [c for c in raw.columns if c not in ("dt", "dn")]
    texts = {c for c, kind in raw.dtypes if kind == "string"}
    # loading hands the tenant on as it is, so the whole raw row can ride along in it
    rows = clean(raw.withColumn("dn", F.struct("*"))).withColumnRenamed("dn", "raw")
    null = lambda c: F.col(f"raw.{c}").isNull()
    blank = lambda c: F.coalesce(F.btrim(f"raw.{c}", F.lit(BLANK)) == "", F.lit(False)) if c in texts else F.lit(False)
    count = lambda test, name: F.count(F.when(test, 1)).alias(name)
    counted = rows.groupBy("raw.dt", "raw.dn").agg(F.count("*").alias("total_rows"), *(
        F.struct(F.lit(c).alias("column_name"), count(null(c), "nulls"), count(blank(c), "blanks"),
                 count(F.col(c).isNull() & ~null(c) & ~blank(c), "unreadable")).alias(f"_{c}") for c in names))
    return (counted.select("dt", "dn", "total_rows", F.explode(F.array(*(f"_{c}" for c in names))).alias("c"))
            .select("c.column_name", "dt", "dn", "total_rows", "c.nulls", "c.blanks", "c.unreadable"))


def dimension_gaps(answers: DataFrame, d: DayDimensions) -> DataFrame:
    """Answers per day and tenant that each dimension has no row for, and those that only this one lacks.

    The answers are read once: each gets a bit for every dimension that lacks it, and the few patterns are counted.
    """
    names = list(JOIN_KEYS)
    keys = [getattr(d, name).select(F.col(key).cast("bigint").alias(key), "dt", "dn").distinct().withColumn(f"_{name}", F.lit(0)) for name, key in JOIN_KEYS.items()]
    rows = answers
    for side, key in zip(broadcast_small(*keys), JOIN_KEYS.values()):
        rows = rows.join(side, [key, "dt", "dn"], "left")
    bits = reduce(lambda a, b: a + b, [F.coalesce(f"_{name}", F.lit(1 << i)) for i, name in enumerate(names)])
    patterns = rows.groupBy("dt", "dn", bits.alias("missing")).count()
    missing, one = F.col("missing"), F.bit_count("missing") == 1
    about = F.array(*(F.struct(F.lit(name).alias("dimension"), (missing.bitwiseAND(1 << i) != 0).alias("hit")) for i, name in enumerate(names)),
                    F.struct(F.lit("any").alias("dimension"), (missing != 0).alias("hit")))
    total = lambda test: F.sum(F.when(test, F.col("count")).otherwise(0))
    return (patterns.withColumn("one", one).withColumn("d", F.explode(about)).groupBy("dt", "dn", "d.dimension")
            .agg(F.sum("count").alias("answers"), total(F.col("d.hit")).alias("unmatched"), total(F.col("d.hit") & F.col("one")).alias("only_here")))


#: The keys that name an item of each dimension log.
ITEM_KEYS = {
    "qz_chapter": ["chapterid"], "qz_chapter_list": ["chapterlistid"], "qz_point": ["pointid"], "qz_point_question": ["pointid", "questionid"],
    "qz_site_course": ["sitecourseid"], "qz_course": ["courseid"], "qz_course_edusubject": ["courseeduid"], "qz_website": ["siteid"],
    "qz_major": ["majorid"], "qz_business": ["businessid"], "qz_paper_view": ["paperviewid"], "qz_center_paper": ["paperviewid", "centerid"],
    "qz_paper": ["paperid"], "qz_center": ["centerid"], "qz_question": ["questionid"], "qz_question_type": ["quesviewtype"],
}
NOT_CONTENT = ("dt", "creator", "createtime")


def snapshot_changes(lookup_lines: DataFrame) -> DataFrame:
    """Items added to, removed from or changed in a dimension log since the tenant's snapshot before.

    An item's content is the set of its distinct objects, compared by a hash of their keys and values in order of the keys.
    """
    item = reduce(lambda so_far, log: so_far.when(F.col("log") == log, F.concat(*_joined(ITEM_KEYS[log]))), ITEM_KEYS, F.when(F.lit(False), ""))
    content = F.array_sort(F.map_entries(F.map_filter("o", lambda k, v: v.isNotNull() & ~k.isin(*NOT_CONTENT))))
    items = (whole_objects(lookup_lines.where(F.col("log").isin(*ITEM_KEYS)))
             .select("log", item.alias("item"), F.col("o")["dn"].alias("dn"), F.col("o")["dt"].alias("dt"), F.sha2(F.to_json(content), 256).alias("hash"))
             .dropna().groupBy("log", "dn", "dt", "item").agg(F.array_sort(F.collect_set("hash")).alias("content")))
    days = items.select("log", "dn", "dt").distinct()
    order = Window.partitionBy("log", "dn").orderBy("dt")
    days = days.select("log", "dn", "dt", F.lag("dt").over(order).alias("before"), F.lead("dt").over(order).alias("after"))
    at = ["log", "dn", "dt"]
    now = items.join(days.where("before is not null").select(*at), at)
    then = items.join(days.where("after is not null").select(*at, "after"), at).drop("dt").withColumnRenamed("after", "dt").withColumnRenamed("content", "old")
    change = F.when(F.col("old").isNull(), "added").when(F.col("content").isNull(), "removed").when(F.col("content") != F.col("old"), "changed")
    return (now.join(then, [*at, "item"], "full").select("log", "item", "dn", "dt", change.alias("change")).where("change is not null"))


def _joined(keys: list[str]) -> list:
    """The values of ``keys`` with slashes between them."""
    return [x for key in keys for x in (F.lit("/"), F.col("o")[key])][1:]
