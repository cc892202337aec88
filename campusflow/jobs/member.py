"""Member area jobs: clean loads, profile, history and reports.

Each function takes ``(spark, data_dir)``: the folder holding the raw logs.
Jobs that store a table overwrite only the partitions they produce and
return the stored rows.  Jobs about one day take ``day`` (yyyyMMdd), by
default the newest day of the member log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.functions.columns import OPEN_END
from campusflow.jobs.common import Job, check_day, day_contents, days_of, fingerprint, latest_day
from campusflow.plans import clean
from campusflow.plans import member as M
from campusflow.plans import payment_history as H
from campusflow.plans.progress import cohort_revenue
from campusflow.plans.standing import value_scores
from campusflow.sources.history_table import HistoryTable
from campusflow.sources.json_lines import line_quality
from campusflow.sources.sinks import VersionedTable, replace_table


def _clean_inputs(job: Job) -> dict[str, DataFrame]:
    lines = job.raw.lookup_lines
    return {
        "members": clean.members(job.raw.member_log),
        "registrations": clean.registrations(job.raw.member_reg_log),
        "payments": clean.member_payments(job.raw.member_pay_log),
        "ads": clean.ads(lines),
        "websites": clean.websites(lines),
        "vip_levels": clean.vip_levels(lines),
    }


def _profile(job: Job, day: str, zero_filled: bool = False) -> DataFrame:
    c = _clean_inputs(job)
    return M.member_profile(c["members"], c["registrations"], c["payments"], c["ads"],
                            c["websites"], c["vip_levels"], day, zero_filled)


def ingest_members(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir)
    return job.store(clean.members(job.raw.member_log), "clean/member")


def ingest_member_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir)
    return job.store(clean.registrations(job.raw.member_reg_log), "clean/member_regtype")


def ingest_member_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir)
    return job.store(clean.member_payments(job.raw.member_pay_log), "clean/member_pay")


def ingest_base_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir)
    return job.store(clean.ads(job.raw.lookup_lines), "clean/base_ad", ("dn",))


def ingest_base_websites(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir)
    return job.store(clean.websites(job.raw.lookup_lines), "clean/base_website", ("dn",))


def ingest_vip_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir)
    return job.store(clean.vip_levels(job.raw.lookup_lines), "clean/vip_level", ("dn",))


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set bad lookup lines aside and report good and bad counts per log."""
    job = Job(spark, data_dir)
    quality = line_quality(job.raw.lookup_lines)
    bad = quality.where(~F.col("is_good")).select("log", "line")
    replace_table(bad, job.path("quarantine/lookup_lines"), ("log",))
    return (quality.groupBy("log")
            .agg(F.count(F.lit(1)).alias("total_lines"),
                 F.count(F.when(~F.col("is_good"), 1)).alias("bad_lines")))


def member_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the days of the member log that the member dimension has not seen yet, all in one step.

    If the rows of a day merged earlier have changed since, the dimension is built from the whole log again.
    """
    job = Job(spark, data_dir)
    members = job.raw.member_log
    table = VersionedTable(spark, job.path("dim/member_current"),
                           M.upsert_members(None, members.limit(0)).schema)
    stored, now = table.state().get("days", {}), day_contents(members)
    merged = stored if all(now.get(day) == rows for day, rows in stored.items()) else {}
    new = sorted(now.keys() - merged.keys())
    if now != stored:
        current = table.read() if merged else None
        table.commit(M.upsert_members(current, members.where(F.col("dt").isin(new))), {"days": now})
    return table.read()


def _report_day(job: Job, day: str | None = None) -> str:
    return check_day(day) if day else latest_day(job.raw.member_log)


def member_profile(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    job = Job(spark, data_dir)
    day = _report_day(job, day)
    stored = job.store(_profile(job, day), "wide/member", days=[day])
    return stored.where(F.col("dt") == day)


def member_profile_zero_filled(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    job = Job(spark, data_dir)
    day = _report_day(job, day)
    stored = job.store(_profile(job, day, zero_filled=True), "wide/member_zero_filled", days=[day])
    return stored.where(F.col("dt") == day)


def _count_report(spark: SparkSession, data_dir: str, name: str, day: str | None) -> DataFrame:
    job = Job(spark, data_dir)
    day = _report_day(job, day)
    report = M.count_by(_profile(job, day), M.REPORT_COLUMNS[name])
    return job.store(report, f"report/{name}", days=[day]).where(F.col("dt") == day)


def register_count_by_url(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    return _count_report(spark, data_dir, "register_count_by_url", day)


def register_count_by_site(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    return _count_report(spark, data_dir, "register_count_by_site", day)


def register_count_by_channel(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    return _count_report(spark, data_dir, "register_count_by_channel", day)


def register_count_by_ad(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    return _count_report(spark, data_dir, "register_count_by_ad", day)


def register_count_by_member_level(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    return _count_report(spark, data_dir, "register_count_by_member_level", day)


def register_count_by_vip_level(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    return _count_report(spark, data_dir, "register_count_by_vip_level", day)


def top3_payers_per_level(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    job = Job(spark, data_dir)
    day = _report_day(job, day)
    report = M.top3_payers(_profile(job, day))
    return job.store(report, "report/top3_payers_per_level", days=[day]).where(F.col("dt") == day)


def daily_registrations_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir)
    return M.registration_trend(clean.registrations(job.raw.member_reg_log))


def channel_payment_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir)
    return M.channel_conversion(clean.registrations(job.raw.member_reg_log),
                                clean.member_payments(job.raw.member_pay_log))


def member_cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir)
    return cohort_revenue(clean.registrations(job.raw.member_reg_log), clean.member_payments(job.raw.member_pay_log))


def member_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return value_scores(clean.member_payments(Job(spark, data_dir).raw.member_pay_log))


def _history_inputs(job: Job):
    return (clean.member_payments(job.raw.member_pay_log), clean.vip_levels(job.raw.lookup_lines))


def history_table(job: Job, name: str = "history/member_payments") -> HistoryTable:
    return HistoryTable(job.spark, job.path(name), H.HISTORY_SCHEMA)


def load_history_days(job: Job, table: HistoryTable, days: list[str], resume: bool = False) -> DataFrame:
    """Load ``days`` in order, committing each; a recorded day is loaded again if its payment rows or the VIP levels have changed.

    With ``resume`` recorded days are skipped without a look.  A day newer than all recorded ones reads and writes
    open versions only.

    The set of finished days is committed with each version, so a stopped
    run started again over the same range resumes at the first unfinished
    day and never shows a half-loaded day.
    """
    payments, vip = _history_inputs(job)
    levels = fingerprint(vip.select("vip_id", "vip_level", "dn").distinct())
    now = {day: f"{rows} {levels}" for day, rows in day_contents(job.raw.member_pay_log).items()}
    gone = set() if resume else {d for d in table.state().get("days", []) if d not in now}
    for day in sorted({*days, *gone}):
        state = table.state()
        done, contents = set(state.get("days", [])), state.get("contents", {})
        if day in done and (resume or contents.get(day) == now.get(day)):
            continue
        newest = table.can_extend() and day > max(done, default="")
        history = table.read().where(F.col("end_time") == OPEN_END) if newest else table.read()
        write = table.extend if newest else table.commit
        write(H.load_day(history, payments, vip, day), {"days": sorted(done | {day}), "contents": contents | {day: now.get(day)}})
    return table.read()


def member_payment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir)
    table = history_table(job)
    return load_history_days(job, table, days_of(job.raw.member_pay_log))


def restart_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every day of the payment log in order, resuming any earlier stopped run."""
    job = Job(spark, data_dir)
    table = history_table(job, "history/member_payments_resumable")
    return load_history_days(job, table, days_of(job.raw.member_pay_log), resume=True)


def member_payment_history_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir)
    payments, vip = _history_inputs(job)
    table = history_table(job, "history/member_payments_rebuilt")
    table.commit(H.rebuild(payments, vip), {"days": days_of(job.raw.member_pay_log)})
    return table.read()


def _as_of_default(job: Job) -> str:
    day = latest_day(job.raw.member_pay_log)
    return f"{day[:4]}-{day[4:6]}-{day[6:]}"


def member_spend_as_of(spark: SparkSession, data_dir: str, date: str | None = None) -> DataFrame:
    """What each member had spent on ``date`` (yyyy-MM-dd), by default the newest payment day."""
    job = Job(spark, data_dir)
    payments, vip = _history_inputs(job)
    return H.spend_as_of(H.rebuild(payments, vip), date or _as_of_default(job))


def vip_level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir)
    payments, vip = _history_inputs(job)
    return H.level_changes(H.rebuild(payments, vip))


def member_daily_run(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    """Load the six member logs, build profile and history for the day, store seven reports."""
    job = Job(spark, data_dir)
    day = _report_day(job, day)
    c = _clean_inputs(job)
    stored = {
        "members": job.store_day(c["members"], "clean/member", day, job.raw.member_log),
        "registrations": job.store_day(c["registrations"], "clean/member_regtype", day, job.raw.member_reg_log),
        "payments": job.store_day(c["payments"], "clean/member_pay", day, job.raw.member_pay_log),
        "ads": job.store(c["ads"], "clean/base_ad", ("dn",)),
        "websites": job.store(c["websites"], "clean/base_website", ("dn",)),
        "vip_levels": job.store(c["vip_levels"], "clean/vip_level", ("dn",)),
    }
    args = (stored["members"], stored["registrations"], stored["payments"], stored["ads"],
            stored["websites"], stored["vip_levels"], day)
    profile = job.store(M.member_profile(*args), "wide/member", days=[day]).where(F.col("dt") == day)
    job.store(M.member_profile(*args, zero_filled=True), "wide/member_zero_filled", days=[day])
    load_history_days(job, history_table(job), [d for d in days_of(job.raw.member_pay_log) if d <= day])
    for name, column in M.REPORT_COLUMNS.items():
        job.store(M.count_by(profile, column), f"report/{name}", days=[day])
    top3 = job.store(M.top3_payers(profile), "report/top3_payers_per_level", days=[day])
    return top3.where(F.col("dt") == day)
