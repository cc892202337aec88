"""Rules about stored state, late rows, streams over folders, exact values and the held-out model."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from campusflow.functions import columns as C
from campusflow.jobs import member, streams
from campusflow.jobs.models import answer_correct_model
from campusflow.plans.estimates import sampled_pass_rate
from campusflow.sources.sinks import VersionedTable, replace_table
from campusflow.streaming import streams as S


def same(a, b):
    assert sorted(map(str, a.collect())) == sorted(map(str, b.select(a.columns).collect()))


def test_streams_read_folders_of_part_files(spark, small_dir, tmp_path):
    log = spark.read.parquet(f"{small_dir}/member_reg_log.parquet")
    log.repartition(3).write.parquet(f"{tmp_path}/parts/member_reg_log.parquet")
    got = streams.stream_registrations_per_day(spark, f"{tmp_path}/parts")
    assert got.agg(F.sum("registrations")).first()[0] == log.count()
    same(got, streams.stream_registrations_per_day(spark, small_dir))


def test_stream_matches_distinct_rows_once_and_shuffles_only_what_a_match_needs(spark, tmp_path):
    """The rows are made up for the test; the time of the second order is skipped by clocks in New York."""
    folder, late, at = str(tmp_path), "2024-03-11 02:30:00", "2024-03-10 02:30:00"
    cart = ("7", "o1", "x", None, "1", late, "20240311", "a")
    carts = [cart, cart, ("7", "o1", None, "x", "1", late, "20240311", "a"), ("7", "o1", "x", None, "1", "?", "20240311", "a"),
             ("?", "o2", "y", "0", "1", at, "20240310", "a")]
    pay = lambda order, paid, time, dn="a": (order, "0", paid, time, "20240312", dn)
    first = [pay("o1", "5", "2024-03-13 02:30:00"), pay("o1", "6", "2024-03-13 02:30:01"), pay("o2", "?", at), pay("o2", "7", at, "b")]
    again = [first[0], pay("o2", "8", "2024-03-10 03:30:00"), pay("o2", "9", "2024-03-10 02:29:59")]

    def drop_in(name, rows, columns):
        text = ", ".join(f"{c} string" for c in columns.split())
        spark.createDataFrame(rows, text).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")

    drop_in("cart_log", carts, "courseid orderid coursename discount sellmoney createtime dt dn")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        for rows in (first, again):
            drop_in("course_pay_log", rows, "orderid discount paymoney createtime dt dn")
            got = streams.stream_cart_payment_match(spark, folder)
        found = sorted((r.orderid, r.dn, r.courseid, str(r.cart_time), str(r.pay_time), str(r.paymoney)) for r in got.collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == [("o1", "a", 7, late, "2024-03-13 02:30:00", "5.0000")] * 2 + [
        ("o2", "a", None, at, at, "None"), ("o2", "a", None, at, "2024-03-10 03:30:00", "8.0000")]
    logs = [S.read_stream(spark, folder, name, spark.read.parquet(f"{folder}/{name}.parquet")) for name in ("cart_log", "course_pay_log")]
    plan = S.cart_payment_matches(*logs)._jdf.queryExecution().analyzed().toString()
    kept = [line for line in plan.splitlines() if "DeduplicateWithinWatermark" in line]
    assert len(kept) == 2 and not any("createtime" in line or "discount" in line for line in kept)


def test_late_payments_reach_the_history(spark, small_dir, tmp_path):
    folder = str(tmp_path / "late")
    os.mkdir(folder)
    for name in os.listdir(small_dir):
        if name != "member_pay_log.parquet":
            os.symlink(f"{small_dir}/{name}", f"{folder}/{name}")
    log = spark.read.parquet(f"{small_dir}/member_pay_log.parquet")
    days = sorted(r.dt for r in log.select("dt").distinct().collect())
    log.where((F.col("dt") != days[1]) | (F.crc32("uid") % 2 == 0)).write.parquet(f"{folder}/member_pay_log.parquet")
    member.member_payment_history(spark, folder)
    log.where((F.col("dt") == days[1]) & (F.crc32("uid") % 2 != 0)).write.mode("append").parquet(f"{folder}/member_pay_log.parquet")
    same(member.member_payment_history(spark, folder), member.member_payment_history_rebuild(spark, folder))


def test_pointer_moves_to_the_newest_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"), spark.range(1).schema)
    for n in (1, 3):
        table.commit(spark.range(n), {"n": n})
        assert table.read().count() == n and table.state()["n"] == n


def test_replaced_table_keeps_no_old_partition(spark, tmp_path):
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "log string, n int")
    for part in (rows, rows.where("n = 1")):
        replace_table(part, str(tmp_path / "r"), ("log",))
    assert spark.read.parquet(str(tmp_path / "r")).count() == 1


def test_values(spark):
    mean = spark.sql("select 6634999995 / 10.0 as total, 10000000 as n").select(C.exact_mean("total", "n")).first()[0]
    assert str(mean) == "66.3"
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:  # an hour that this zone skips
        read = spark.sql("select '2024-03-10 02:30:00' as t").select(C.parse_timestamp("t").cast("string")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert read == "2024-03-10 02:30:00"


def test_sample_does_not_depend_on_file_splits(spark, small_dir):
    log = spark.read.parquet(f"{small_dir}/quiz_answer_log.parquet")
    same(sampled_pass_rate(log.coalesce(1)), sampled_pass_rate(log.repartition(7)))


def test_answer_model_beats_the_constant_share(spark, small_dir):
    path = small_dir.replace("sf0.001", "sf0.01")
    scored = answer_correct_model(spark, path)
    if "y" not in scored.columns:
        truth = spark.read.parquet(f"{path}/quiz_answer_log.parquet").where("question_answer in (0, 1)")
        keys = ["userid", "questionid", "lasttime", "dn"]
        scored = scored.join(truth.select(*keys, F.col("question_answer").alias("y")), keys)
    loss = lambda p: F.avg(-F.when(F.col("y") == 1, F.log(p)).otherwise(F.log(1 - p)))
    share = scored.agg(F.avg("y")).first()[0]
    model, constant = scored.agg(loss(F.col("p_right")), loss(F.lit(share))).first()
    assert model <= constant + 0.01
