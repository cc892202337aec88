"""Hand-worked cases for parsing, masking, JSON lines and the payment history."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from campusflow.functions import columns as C
from campusflow.operators.history import build_versions, merge_day
from campusflow.sources.json_lines import line_quality, typed_log


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_ids_and_json_integers(spark):
    assert one_col(spark, [" 12 ", "1.5", None, "x", "-3"], C.parse_id) == [12, None, None, None, -3]
    assert one_col(spark, ["7", " 7", None, "", "x"], C.parse_int_default0) == [7, 7, 0, 0, None]


def test_score_rounding(spark):
    got = one_col(spark, ["2.25", "2.24", "-2.25", None, "66.35", "100.5", "abc"], C.round_score)
    assert got == [Decimal("2.3"), Decimal("2.2"), Decimal("-2.3"), None, Decimal("66.4"),
                   Decimal("100.5"), None]
    assert one_col(spark, [None, ""], C.round_score_default0) == [Decimal("0.0"), Decimal("0.0")]


def test_masks(spark):
    # Names and numbers below are made up for the test.
    assert one_col(spark, ["Alex", "王小明", "", None, " b"], C.mask_name) == ["Axx", "王xx", None, None, " xx"]
    assert one_col(spark, ["13800001234", "12345", None], C.mask_phone) == ["138******1234", None, None]


def test_channel_and_bands(spark):
    assert one_col(spark, ["1", "2", "3", "4", "9", None], C.decode_regsource) == \
        ["PC", "Mobile", "App", "WeChat", "other", "other"]
    got = one_col(spark, [-1.0, 0.0, 20.0, 20.1, 60.0, 100.0, 100.1], C.score_segment, "double")
    assert got == [None, "0-20", "0-20", "20-40", "40-60", "80-100", None]


def test_exact_ratio(spark):
    df = spark.createDataFrame([(1, 7), (29, 171), (2, 1)], "a int, b int")
    got = [r[0] for r in df.select(C.exact_ratio("a", F.col("a") + F.col("b"))).collect()]
    assert got == [Decimal("0.13"), Decimal("0.15"), Decimal("0.67")]


def test_json_lines_keep_only_objects(spark):
    # Malformed lines below are made up for the test.
    lines = ['{"adid":"1","adname":"a","dn":"webA"}', "{}", "", "null", "7", '[{"a":1}]',
             '{"adid":1', "not json", '  {"adid": 2, "dn": "webB"}  ']
    df = spark.createDataFrame([("base_ad", x) for x in lines], "log string, line string")
    got = sorted(typed_log(df, "base_ad").collect(), key=lambda r: str(r))
    assert [(r.adid, r.dn) for r in got] == sorted([(1, "webA"), (None, None), (2, "webB")],
                                                   key=lambda t: str((t[0], None, t[1])))
    quality = line_quality(df).groupBy().agg(F.sum(F.col("is_good").cast("int"))).first()[0]
    assert quality == 3


def test_json_lines_hold_one_object_and_keep_numbers_as_written(spark):
    # Made-up lines: two objects, objects cut off early, numbers inside and outside of text, and numbers as keys.
    good = ['{"adname":1.10,"adid":3}\t', '{"adname":1e5}', '{"adname":"a: 7, \\"b\\": -2"}', '{"adname":-0.50,"x":[1,2.0]}']
    bad = ['{"adname":"a"} {"adname":"b"}', '{"adname":"a"},{"adname":"b"}', '{"adname":"a"}} {"adname":"b"}', '{"adname":01}', '{1:2}', '{1:2.5}']
    df = spark.createDataFrame([("base_ad", x) for x in good + bad], "log string, line string")
    assert sorted(r.adname for r in typed_log(df, "base_ad").collect()) == sorted(["1.10", "1e5", 'a: 7, "b": -2', "-0.50"])
    assert line_quality(df).where("is_good").count() == len(good)


def test_misspelt_keys(spark):
    lines = ['{"pointid":1,"sequence":"5","dt":"20240311","dn":"webA"}',
             '{"pointid":2,"sequece":"6","dt":"20240311","dn":"webA"}',
             '{"pointid":3,"sequence":"7","sequece":"8","dt":"20240311","dn":"webA"}']
    df = spark.createDataFrame([("qz_point", x) for x in lines], "log string, line string")
    got = sorted((r.pointid, r.sequence) for r in typed_log(df, "qz_point").collect())
    assert got == [(1, "5"), (2, "6"), (3, "7")]


HISTORY_SCHEMA = "uid bigint, dn string, start_time string, vip_level string, day_amount decimal(18,4)"


def _days(spark):
    return spark.createDataFrame([
        (1, "webA", "2019-07-20", "a", Decimal("10")), (1, "webA", "2019-07-21", "b", Decimal("5.5")),
        (1, "webA", "2019-07-22", "c", Decimal("2")), (1, "webB", "2019-07-20", "a", Decimal("7")),
        (2, "webA", "2019-07-21", "a", Decimal("3"))], HISTORY_SCHEMA)


def _versions(df):
    return sorted((r.uid, r.dn, str(r.paymoney), r.start_time, r.end_time) for r in df.collect())


EXPECTED = [(1, "webA", "10.0000", "2019-07-20", "2019-07-21"),
            (1, "webA", "15.5000", "2019-07-21", "2019-07-22"),
            (1, "webA", "17.5000", "2019-07-22", "9999-12-31"),
            (1, "webB", "7.0000", "2019-07-20", "9999-12-31"),
            (2, "webA", "3.0000", "2019-07-21", "9999-12-31")]


def test_history_in_order_out_of_order_and_rerun(spark):
    keys = ["uid", "dn"]
    days = _days(spark)
    assert _versions(build_versions(days, keys)) == EXPECTED
    empty = build_versions(days.limit(0), keys)
    for order in (["2019-07-20", "2019-07-21", "2019-07-22", "2019-07-22"],
                  ["2019-07-22", "2019-07-20", "2019-07-21", "2019-07-20"]):
        hist = empty
        for d in order:
            hist = merge_day(hist, days.where(F.col("start_time") == d), keys, d)
            hist = spark.createDataFrame(hist.collect(), hist.schema)
        assert _versions(hist) == EXPECTED
