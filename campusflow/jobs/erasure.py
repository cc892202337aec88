"""Erasing members who ask for it from all stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.jobs.common import Job
from campusflow.jobs.member import history_table
from campusflow.operators.skew import broadcast_small
from campusflow.sources.sinks import finish_rewrite, partition_files, read_stored, replace_table, rewrite_partitions

#: Stored tables by day and tenant that hold members, and their column with the member's id.
MEMBER_TABLES = {
    "member_log": ("clean/member", "uid"),
    "member_reg_log": ("clean/member_regtype", "uid"),
    "member_pay_log": ("clean/member_pay", "uid"),
    "quiz_answer_log": ("clean/qz_member_paper_question", "userid"),
    "member_profile": ("wide/member", "uid"),
    "member_profile_zero_filled": ("wide/member_zero_filled", "uid"),
}
HISTORIES = ("history/member_payments", "history/member_payments_resumable", "history/member_payments_rebuilt")


def erase_members(job: Job, requests: DataFrame) -> DataFrame:
    """Remove all rows of the requested members; report erased and kept rows per table, day and tenant.

    ``requests`` has uid (a whole number) and dn; repeated and null ones change nothing.  Only partitions with rows to erase are
    rewritten, from a complete copy of the rows to keep, so a stop at any point loses nobody else's rows: run it again.
    Payment histories lose the members too, in all their versions.  Tables not stored so far are left out.
    """
    # written first: the requests may themselves come from tables that now change
    asked = requests.select(F.col("uid").cast("bigint").alias("_uid"), F.col("dn").alias("_dn")).dropna().distinct()
    replace_table(asked, job.path("erasure/requests"))
    asked, = broadcast_small(read_stored(job.spark, job.path("erasure/requests"), asked.schema))
    reports = []
    for name, (table, column) in MEMBER_TABLES.items():
        path, staging = job.path(table), job.path("erasure", name)
        finish_rewrite(job.spark, path, staging)
        if not partition_files(job.spark, path):
            continue
        rows = job.spark.read.parquet(path)
        rows = read_stored(job.spark, path, rows.withColumns({c: F.col(c).cast("string") for c in ("dt", "dn")}).schema)
        theirs = (F.col(column) == F.col("_uid")) & (F.col("dn") == F.col("_dn"))
        counts = (rows.join(asked.withColumn("_hit", F.lit(1)), theirs, "left").groupBy("dt", "dn")
                  .agg(F.count("_hit").alias("erased"), F.count(F.when(F.col("_hit").isNull(), 1)).alias("kept")).collect())
        reports += [(name, *count) for count in counts]
        touched = [(c.dt, c.dn) for c in counts if c.erased]
        if touched:
            there = reduce(lambda a, b: a | b, [(F.col("dt") == day) & (F.col("dn") == tenant) for day, tenant in touched])
            rewrite_partitions(rows.where(there).join(asked, theirs, "left_anti"), path, touched, staging)
    for name in HISTORIES:
        table = history_table(job, name)
        if table.state():
            rows = table.read()
            table.commit(rows.join(asked, (F.col("uid") == F.col("_uid")) & (F.col("dn") == F.col("_dn")), "left_anti"), table.state())
            table.empty_old_versions()
    report = job.spark.createDataFrame(reports, "table_name string, dt string, dn string, erased bigint, kept bigint")
    replace_table(report, job.path("report/erased_members"))
    return read_stored(job.spark, job.path("report/erased_members"), report.schema)
