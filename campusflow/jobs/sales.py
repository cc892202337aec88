"""Course sales jobs: clean and bucketed loads, the sales wide table and sales metrics.

Each function takes ``(spark, data_dir)``; those about one day also take ``day``
(yyyyMMdd), by default the newest day of the cart log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.jobs.common import Job, check_day, latest_day, setting
from campusflow.plans import clean
from campusflow.plans import sales as S
from campusflow.session import catalog_database
from campusflow.sources.sinks import ensure_database, write_bucketed

BUCKETS = 10


def _day(job: Job, day: str | None = None) -> str:
    return check_day(day) if day else latest_day(job.raw.cart_log)


def _bucket_layout(spark: SparkSession):
    """Buckets are on orderid alone while the join also matches dt and dn; this lets the join use them."""
    return setting(spark, "spark.sql.requireAllClusterKeysForCoPartition", "false")


def ingest_sale_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir)
    return job.store(clean.sale_courses(job.raw.sale_course_log), "clean/sale_course")


def ingest_course_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir)
    return job.store(clean.course_payments(job.raw.course_pay_log), "clean/course_pay")


def ingest_shopping_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir)
    return job.store(clean.carts(job.raw.cart_log), "clean/course_shopping_cart")


def _bucketed(job: Job, df: DataFrame, name: str, days: list[str] | None = None) -> DataFrame:
    """Replace the days that ``df`` holds, or is about (``days``), in a bucketed table."""
    database = catalog_database(job.spark, job.data_dir)
    ensure_database(job.spark, database)
    table = f"`{database}`.`{name}`"
    write_bucketed(df, table, job.path("bucketed", name), "orderid", BUCKETS, days)
    return job.spark.table(table)


def _bucketed_log(job: Job, df: DataFrame, log: DataFrame, name: str) -> DataFrame:
    """The bucketed table of ``df``: only days whose rows in the ``log`` are new or have changed are written."""
    days = job.changed_days(log, f"bucketed/{name}")
    table = _bucketed(job, df.where(F.col("dt").isin(days)), name, days)
    job.loaded(log, f"bucketed/{name}")
    return table


def _distinct_payments(job: Job) -> DataFrame:
    """Clean payments where an exactly repeated row of the log stands once."""
    return clean.course_payments(job.raw.course_pay_log.distinct())


def ingest_course_payments_bucketed(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir)
    return _bucketed(job, clean.course_payments(job.raw.course_pay_log), "course_pay_cluster")


def ingest_shopping_carts_bucketed(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir)
    return _bucketed(job, clean.carts(job.raw.cart_log), "course_shopping_cart_cluster")


def _detail(job: Job, day: str | None, strategy: str) -> DataFrame:
    """The wide table of ``day`` (all days when None); ``bucketed`` reads bucketed copies that are up to date with the logs."""
    courses, carts, pays = (clean.sale_courses(job.raw.sale_course_log.distinct()), clean.carts(job.raw.cart_log), _distinct_payments(job))
    if strategy == "bucketed":
        carts = _bucketed_log(job, carts, job.raw.cart_log, "course_shopping_cart_cluster")
        pays = _bucketed_log(job, pays, job.raw.course_pay_log, "course_pay_once_cluster")
    return S.sale_course_detail(carts, courses, pays, day, strategy)


def _detail_job(spark: SparkSession, data_dir: str, strategy: str, day: str | None) -> DataFrame:
    job = Job(spark, data_dir)
    day = _day(job, day)
    with _bucket_layout(spark):
        stored = job.store(_detail(job, day, strategy), f"wide/sale_course_detail_{strategy}", days=[day])
    return stored.where(F.col("dt") == day)


def sale_course_detail(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    return _detail_job(spark, data_dir, "plain", day)


def sale_course_detail_salted(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    return _detail_job(spark, data_dir, "salted", day)


def sale_course_detail_broadcast(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    return _detail_job(spark, data_dir, "broadcast", day)


def sale_course_detail_bucketed(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    return _detail_job(spark, data_dir, "bucketed", day)


def sales_daily_run(spark: SparkSession, data_dir: str, day: str | None = None,
                    strategy: str = "bucketed") -> DataFrame:
    """Load courses, carts and payments (plain and bucketed), then the day's wide table."""
    job = Job(spark, data_dir)
    day = _day(job, day)
    job.store_day(clean.sale_courses(job.raw.sale_course_log), "clean/sale_course", day, job.raw.sale_course_log)
    job.store_day(clean.carts(job.raw.cart_log), "clean/course_shopping_cart", day, job.raw.cart_log)
    job.store_day(clean.course_payments(job.raw.course_pay_log), "clean/course_pay", day, job.raw.course_pay_log)
    _bucketed_log(job, clean.carts(job.raw.cart_log), job.raw.cart_log, "course_shopping_cart_cluster")
    _bucketed_log(job, clean.course_payments(job.raw.course_pay_log), job.raw.course_pay_log, "course_pay_cluster")
    with _bucket_layout(spark):
        detail = job.store(_detail(job, day, strategy), "wide/sale_course_detail", days=[day])
    return detail.where(F.col("dt") == day)


def cart_payment_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir)
    return S.cart_payment_conversion(job.raw.cart_log, job.raw.course_pay_log)


def course_revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir)
    return S.course_revenue_daily(job.raw.cart_log, job.raw.course_pay_log)


def top_courses_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir)
    return S.top_courses_by_revenue(job.raw.cart_log, job.raw.course_pay_log,
                                    job.raw.sale_course_log)


def unpaid_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir)
    return S.unpaid_carts(job.raw.cart_log, job.raw.course_pay_log)


def late_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir)
    return S.late_payments(job.raw.cart_log, job.raw.course_pay_log)


def double_paid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.double_paid_orders(Job(spark, data_dir).raw.course_pay_log)


def teacher_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir)
    return S.teacher_revenue(_detail(job, None, "plain"))


def approx_hot_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.hot_courses(Job(spark, data_dir).raw.cart_log)
