"""Detail rows are written without sorting them again. All rows are made up for the test."""

from __future__ import annotations
from campusflow.sources.sinks import  path_exists, read_stored, replace_changed


def test_changed_detail_rows_are_compared_without_a_copy(spark, tmp_path):
    path, staging = str(tmp_path / "detail"), str(tmp_path / "staging")
    rows = spark.createDataFrame([(n, "20240301", dn) for n in range(3) for dn in ("webA", "webB")], "n int, dt string, dn string")
    replace_changed(rows, path, ["20240301"], staging, gather=False)
    fewer = rows.where("dn = 'webA' or n > 0")
    assert replace_changed(fewer, path, ["20240301"], staging, gather=False) == [("20240301", "webB", 3, 2)]
    assert sorted(map(tuple, read_stored(spark, path, rows.schema).collect())) == sorted(map(tuple, fewer.collect()))
    assert not path_exists(spark, staging)
