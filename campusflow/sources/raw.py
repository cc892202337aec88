"""Readers for the raw log tables.

Each raw log arrives as one table in a source folder (``<dir>/<name>.parquet``),
with the fields of one JSON-lines log as the loaders receive them.  Only the
columns a plan selects are read: Parquet column pruning and filter pushdown
happen in the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MEMBER_LOG = "member_log"
MEMBER_REG_LOG = "member_reg_log"
MEMBER_PAY_LOG = "member_pay_log"
QUIZ_ANSWER_LOG = "quiz_answer_log"
CART_LOG = "cart_log"
COURSE_PAY_LOG = "course_pay_log"
SALE_COURSE_LOG = "sale_course_log"
LOOKUP_LINES = "lookup_lines"


# The keys of each log's JSON lines, as the loaders receive them.
LOG_KEYS = {
    MEMBER_LOG: "uid ad_id birthday email fullname iconurl lastlogin mailaddr memberlevel password paymoney phone qq register"
                " regupdatetime unitname userip zipcode dt dn",
    MEMBER_REG_LOG: "uid appkey appregurl bdp_uuid createtime isranreg regsource websiteid dt dn",
    MEMBER_PAY_LOG: "uid paymoney siteid vip_id dt dn",
    QUIZ_ANSWER_LOG: "userid paperviewid chapterid sitecourseid questionid majorid useranswer istrue lasttime opertype paperid"
                     " spendtime score question_answer dt dn",
    CART_LOG: "courseid orderid coursename discount sellmoney createtime dt dn",
    COURSE_PAY_LOG: "orderid discount paymoney createtime dt dn",
    SALE_COURSE_LOG: "courseid coursename status pointlistid majorid chapterid chaptername edusubjectid edusubjectname teacherid"
                     " teachername coursemanager money dt dn",
}


def read_text_logs(spark: SparkSession, folder: str) -> DataFrame:
    """(log, line) of all text logs below ``folder``: a log is a folder ``log=<name>`` of one or more text files."""
    return spark.read.schema("line string, log string").text(folder).select("log", "line")


def read_log(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class RawLogs:
    """Lazy access to every raw log of one source folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.data_dir = spark, data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_log(self.spark, self.data_dir, name)
