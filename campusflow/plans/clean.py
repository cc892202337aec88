"""Clean tables: raw logs typed, checked and masked (one function per log).

Every function is a pure DataFrame transform with one output row per input
row, repeats kept.  Masking happens here, before any write, so no stored
table ever holds a clear password, phone or full name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.functions import columns as C
from campusflow.sources.json_lines import typed_log

TEXT = "string"


def members(raw: DataFrame) -> DataFrame:
    return raw.select(
        C.parse_id("uid").alias("uid"), C.parse_id("ad_id").alias("ad_id"),
        "birthday", "email", C.mask_name("fullname").alias("fullname"), "iconurl", "lastlogin",
        "mailaddr", "memberlevel", C.mask_password().alias("password"),
        C.parse_money("paymoney").alias("paymoney"), C.mask_phone("phone").alias("phone"),
        "qq", "register", "regupdatetime", "unitname", "userip", "zipcode", "dt", "dn")


def registrations(raw: DataFrame) -> DataFrame:
    return raw.select(
        C.parse_id("uid").alias("uid"), "appkey", "appregurl", "bdp_uuid", "createtime",
        "isranreg", "regsource", C.decode_regsource("regsource").alias("regsourcename"),
        C.parse_id("websiteid").alias("websiteid"), "dt", "dn")


def member_payments(raw: DataFrame) -> DataFrame:
    return raw.select(
        C.parse_id("uid").alias("uid"), C.parse_money("paymoney").alias("paymoney"),
        C.parse_id("siteid").alias("siteid"), C.parse_id("vip_id").alias("vip_id"), "dt", "dn")


def ads(lines: DataFrame) -> DataFrame:
    return typed_log(lines, "base_ad")


def websites(lines: DataFrame) -> DataFrame:
    return typed_log(lines, "base_website")


def vip_levels(lines: DataFrame) -> DataFrame:
    return typed_log(lines, "vip_level")


ANSWER_INT_COLUMNS = ("userid", "paperviewid", "chapterid", "sitecourseid", "questionid",
                      "majorid", "paperid", "spendtime", "question_answer")


def answers(raw: DataFrame) -> DataFrame:
    """The quiz answer fact: missing integers as 0, score rounded to one decimal."""
    def z(name):
        return F.coalesce(F.col(name).cast("bigint"), F.lit(0).cast("bigint")).alias(name)
    return raw.select(
        z("userid"), z("paperviewid"), z("chapterid"), z("sitecourseid"), z("questionid"),
        z("majorid"), "useranswer", "istrue", "lasttime", "opertype", z("paperid"),
        z("spendtime"), C.round_score("score").alias("score"), z("question_answer"), "dt", "dn")


def answers_from_text(raw: DataFrame) -> DataFrame:
    """The quiz answer fact from a log whose numbers are still text; unreadable ones count as missing."""
    return answers(raw.withColumns({name: C.parse_id(name) for name in ANSWER_INT_COLUMNS}))


def quiz_dimension(lines: DataFrame, log: str) -> DataFrame:
    return typed_log(lines, log)


def sale_courses(raw: DataFrame) -> DataFrame:
    return raw.select(
        C.parse_id("courseid").alias("courseid"), "coursename", "status",
        C.parse_id("pointlistid").alias("pointlistid"), C.parse_id("majorid").alias("majorid"),
        C.parse_id("chapterid").alias("chapterid"), "chaptername",
        C.parse_id("edusubjectid").alias("edusubjectid"), "edusubjectname",
        C.parse_id("teacherid").alias("teacherid"), "teachername", "coursemanager",
        C.parse_money("money").alias("money"), "dt", "dn")


def course_payments(raw: DataFrame) -> DataFrame:
    return raw.select(
        "orderid", C.parse_money("discount").alias("discount"),
        C.parse_money("paymoney").alias("paymoney"),
        C.parse_timestamp("createtime").alias("createtime"), "dt", "dn")


def carts(raw: DataFrame) -> DataFrame:
    return raw.select(
        C.parse_id("courseid").alias("courseid"), "orderid", "coursename",
        C.parse_money("discount").alias("discount"), C.parse_money("sellmoney").alias("sellmoney"),
        C.parse_timestamp("createtime").alias("createtime"), "dt", "dn")
