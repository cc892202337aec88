"""A new day writes open versions only; late days, erased rows and stops leave the same history as a rebuild."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from campusflow.functions.columns import OPEN_END
from campusflow.operators.history import build_versions, merge_day
from campusflow.sources.history_table import HistoryTable
from campusflow.sources.sinks import VersionedTable

KEYS = ["uid"]
DAILY = "uid bigint, start_time string, vip_level string, day_amount decimal(18,4)"
DAYS = ["2024-01-01", "2024-01-02", "2024-01-03", "2024-01-04"]


@pytest.fixture
def daily(spark):
    """Member 0 pays on every day, the others on some."""
    return (spark.createDataFrame([(day, n) for n, day in enumerate(DAYS)], "start_time string, n int").crossJoin(spark.range(9).toDF("uid"))
            .where("uid = 0 or (uid + n) % 3 = 0").selectExpr("uid", "start_time", "cast(uid % 4 as string) as vip_level", "cast(uid + n as decimal(18,4)) as day_amount"))


def rows(df):
    return sorted(map(str, df.select("uid", "paymoney", "vip_level", "start_time", "end_time").collect()))


def load(table, daily, day):
    history = table.read().where(F.col("end_time") == OPEN_END) if table.can_extend() else table.read()
    write = table.extend if table.can_extend() else table.commit
    write(merge_day(history, daily.where(F.col("start_time") == day), KEYS, day).select(table.schema.names), {"day": day})


def test_each_day_writes_what_it_opens_or_closes(spark, daily, tmp_path):
    table = HistoryTable(spark, str(tmp_path / "h"), build_versions(daily, KEYS).schema)
    assert table.read().count() == 0
    for n, day in enumerate(DAYS):
        load(table, daily, day)
        assert rows(table.read()) == rows(build_versions(daily.where(F.col("start_time") <= day), KEYS))
        written = spark.read.schema(table.schema).parquet(f"{table.path}/v={table.state()['version']}")
        assert {r[0] for r in written.select("end_time").distinct().collect()} <= {day, OPEN_END}
        assert len(table.live()) == n + 1 and table.state()["day"] == day


def test_a_whole_commit_folds_the_folders(spark, daily, tmp_path):
    table = HistoryTable(spark, str(tmp_path / "h"), build_versions(daily, KEYS).schema)
    for day in DAYS:
        load(table, daily, day)
    table.empty_old_versions()
    assert rows(table.read()) == rows(build_versions(daily, KEYS))
    table.commit(table.read().where("uid <> 0"), table.state())
    assert len(table.live()) == 1
    table.empty_old_versions()
    assert rows(table.read()) == rows(build_versions(daily.where("uid <> 0"), KEYS))
    left = [spark.read.schema(table.schema).parquet(str(folder)).where("uid = 0").count() for folder in (tmp_path / "h").glob("v=*")]
    assert len(left) == 5 and not any(left)


def test_a_table_of_the_earlier_layout_is_read_and_rewritten(spark, daily, tmp_path):
    whole = build_versions(daily, KEYS)
    VersionedTable(spark, str(tmp_path / "h"), whole.schema).commit(whole)
    table = HistoryTable(spark, str(tmp_path / "h"), whole.schema)
    assert not table.can_extend() and rows(table.read()) == rows(whole)
    table.commit(table.read())
    assert table.can_extend() and rows(table.read()) == rows(whole)
