"""Every query with reference SQL matches it on the small tables and on the odd rows."""

from __future__ import annotations

import pytest

from campusflow.jobs import member, models, quiz, sales, streams
from tests.compare import diff, duck_rows, reference_sql, spark_rows

JOB_MODULES = (member, quiz, sales, streams, models)


def job(name: str):
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", sorted(reference_sql()))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference(spark, small_dir, odd_dir, name, which):
    data_dir = small_dir if which == "small" else odd_dir
    df = job(name)(spark, data_dir)
    expected = duck_rows(data_dir, reference_sql()[name], df.columns)
    got = spark_rows(df)
    assert got == expected, diff(got, expected)
