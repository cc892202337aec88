"""Table sinks: partition overwrite, versioned replace, bucketed catalog tables.

* ``overwrite_partitions`` replaces only the (dt, dn) partitions present in
  the input and keeps every other one, so a rerun of a day leaves one copy.
  An empty input replaces nothing.
* ``replace_days`` does so too, and empties the days' other partitions, so that no tenant stays whose
  rows are gone from the source.
* ``replace_changed`` ends with the same rows, but writes only partitions whose rows differ.
* ``VersionedTable`` writes each new state of a table to its own folder and
  then flips a small pointer file, so readers never see a half-written state
  and a stopped run can resume from the last committed one.
* ``write_bucketed`` stores a table bucketed and sorted on a key in the
  catalog, so later joins on that key need no shuffle.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campusflow.functions.columns import contents

DAY_PARTITIONS = ("dt", "dn")


@contextmanager
def keep_sorts(spark: SparkSession):
    """Spark removes a sort below a join as useless; within this block it stays, as it can spare a write from sorting the joined rows."""
    key, rule = "spark.sql.optimizer.excludedRules", "org.apache.spark.sql.catalyst.optimizer.EliminateSorts"
    before = spark.conf.get(key, None)
    spark.conf.set(key, f"{before},{rule}" if before else rule)
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def overwrite_partitions(df: DataFrame, path: str, partition_cols=DAY_PARTITIONS,
                         compression: str = "zstd", gather: bool = True) -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the partitions it holds.

    Rows are gathered by partition first, so a task writes few files; Spark
    splits a partition that holds much of the rows over several tasks.
    ``gather=False`` leaves the rows in the tasks, and in the order, that the caller chose.
    """
    rows = df.hint("rebalance", *[F.col(c) for c in partition_cols]) if gather else df
    writer = (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .option("compression", compression).partitionBy(*partition_cols))
    with nullcontext() if gather else keep_sorts(df.sparkSession):
        writer.parquet(path)


def partition_files(spark: SparkSession, path: str) -> dict[tuple[str, str], set[str]]:
    """The names of the stored files of each (day, tenant) partition."""
    fs, pattern = _fs(spark, f"{path}/dt=*/dn=*/*.parquet")
    found: dict[tuple[str, str], set[str]] = {}
    for status in fs.globStatus(pattern) or []:
        *_, dt, dn, name = status.getPath().toString().split("/")
        found.setdefault((dt.split("=", 1)[1], dn.split("=", 1)[1]), set()).add(name)
    return found


def _stale(before: dict[tuple[str, str], set[str]], after: dict[tuple[str, str], set[str]], days: Iterable[str] | None) -> list[tuple[str, str]]:
    """Partitions of ``days`` (of all days with new files, if None) that a write has left as they were."""
    new = {part for part, files in after.items() if files - before.get(part, set())}
    replaced = {day for day, _ in new} if days is None else set(days)
    return sorted(part for part in before.keys() - new if part[0] in replaced)


def replace_days(df: DataFrame, path: str, days: Iterable[str] | None = None, compression: str = "zstd", gather: bool = True) -> None:
    """Make ``df`` all that the table holds of its days; other days stay as they are.

    Partitions of these days without new rows are overwritten by an empty one.  ``days`` names the days that ``df`` is
    about, so that a day without any rows is emptied too.  After a stop in between, run it again.
    """
    spark = df.sparkSession
    before = partition_files(spark, path)
    overwrite_partitions(df, path, DAY_PARTITIONS, compression, gather)
    _empty_partitions(df, path, _stale(before, partition_files(spark, path), days), compression)


def _empty_partitions(df: DataFrame, path: str, partitions: Iterable[tuple[str, str]], compression: str = "zstd") -> None:
    """Leave no rows in ``partitions`` (day, tenant) of a table with the columns of ``df``."""
    nothing = df.sparkSession.createDataFrame([], df.drop(*DAY_PARTITIONS).schema)
    for day, tenant in partitions:
        replace_table(nothing, f"{path}/dt={day}/dn={tenant}", compression=compression)


def replace_changed(df: DataFrame, path: str, days: Iterable[str], staging: str, gather: bool = True) -> list[tuple[str, str, int, int]]:
    """Make ``df`` all that the table holds of ``days``, writing only the partitions whose rows differ from the stored ones.

    Repeats count, the order of rows does not.  Returns (day, tenant, rows before, rows after) of each partition that
    differed.  ``df`` is worked out once, into ``staging``; without ``gather`` it is worked out where it is compared and again where it
    is written, so that many rows need neither a copy nor another sort.  After a stop in between, run it again.
    """
    spark, days = df.sparkSession, sorted(days)
    if not path_exists(spark, path):
        overwrite_partitions(df, path, gather=gather)
        counts = read_stored(spark, path, df.schema).groupBy(*DAY_PARTITIONS).count().orderBy(*DAY_PARTITIONS)
        return [(day, tenant, 0, rows) for day, tenant, rows in counts.collect()]
    old, new = read_stored(spark, path, df.schema), df
    if gather:
        replace_table(df, staging, DAY_PARTITIONS)
        new = read_stored(spark, staging, df.schema)
    sides = [side.where(F.col("dt").isin(days)).groupBy(*DAY_PARTITIONS).agg(F.struct(*contents(df.columns)).alias(name))
             for side, name in ((old, "old"), (new, "new"))]
    differ = (sides[0].join(sides[1], list(DAY_PARTITIONS), "full").where(~F.col("old").eqNullSafe(F.col("new")))
              .select(*DAY_PARTITIONS, *(F.coalesce(f"{side}.n", F.lit(0)) for side in ("old", "new"))).orderBy(*DAY_PARTITIONS))
    changed = [tuple(row) for row in differ.collect()]  # one short row for each day and tenant
    written = [f"{day}/{tenant}" for day, tenant, _, after in changed if after]
    if written:
        overwrite_partitions(new.where(F.concat_ws("/", *DAY_PARTITIONS).isin(written)), path, gather=gather)
    _empty_partitions(df, path, [(day, tenant) for day, tenant, _, after in changed if not after])
    return changed


def rewrite_partitions(rows: DataFrame, path: str, partitions: Iterable[tuple[str, str]], staging: str) -> None:
    """Make ``rows``, derived from the table itself, all that it holds of ``partitions`` (day, tenant).

    The rows are first written to ``staging`` and noted as complete there, so a stop while the table changes loses
    none: ``finish_rewrite`` copies them again.
    """
    replace_table(rows, f"{staging}/rows", DAY_PARTITIONS)
    write_text(rows.sparkSession, f"{staging}/_staged", json.dumps({"partitions": sorted(partitions), "schema": rows.schema.jsonValue()}))
    finish_rewrite(rows.sparkSession, path, staging)


def finish_rewrite(spark: SparkSession, path: str, staging: str) -> None:
    """Bring a staged rewrite into the table, if one is waiting."""
    staged = json.loads(read_text(spark, f"{staging}/_staged") or "{}")
    if not staged:
        return
    schema = T.StructType.fromJson(staged["schema"])
    overwrite_partitions(read_stored(spark, f"{staging}/rows", schema), path, gather=False)
    empty = {tuple(p) for p in staged["partitions"]} - partition_files(spark, f"{staging}/rows").keys()
    for day, tenant in sorted(empty):
        nothing = T.StructType([f for f in schema.fields if f.name not in DAY_PARTITIONS])
        replace_table(spark.createDataFrame([], nothing), f"{path}/dt={day}/dn={tenant}")
    write_text(spark, f"{staging}/_staged", "{}")
    replace_table(spark.createDataFrame([], schema), f"{staging}/rows")


def replace_table(df: DataFrame, path: str, partition_cols=(), compression: str = "zstd") -> None:
    writer = (df.write.mode("overwrite").option("partitionOverwriteMode", "static")
              .option("compression", compression))
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a stored table with its declared schema, so day partitions stay text."""
    return spark.read.schema(schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    jvm = spark.sparkContext._jvm
    fs, target = _fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(path + f".{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    # one overwriting rename: readers see the old text or the new one, never none
    overwrite = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    overwrite[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    files.rename(fs.makeQualified(tmp), fs.makeQualified(target), overwrite)


class VersionedTable:
    """A table replaced as a whole by writing a new version and flipping a pointer.

    The pointer (``_CURRENT``) holds the live version and free-form state such
    as the days already loaded, committed together with the data.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    @property
    def _pointer(self) -> str:
        return f"{self.path}/_CURRENT"

    def state(self) -> dict:
        text = read_text(self.spark, self._pointer)
        return json.loads(text) if text else {}

    def live(self) -> list[str]:
        """The versions that hold rows of the table as it is now."""
        version = self.state().get("version")
        return [version] if version else []

    def read(self) -> DataFrame:
        version = self.state().get("version")
        if not version:
            return self.spark.createDataFrame([], self.schema)
        return read_stored(self.spark, f"{self.path}/v={version}", self.schema)

    def empty_old_versions(self) -> None:
        """Leave no rows in versions that the table no longer needs."""
        live = self.live()
        fs, pattern = _fs(self.spark, f"{self.path}/v=*")
        for status in fs.globStatus(pattern) or []:
            version = status.getPath().toString()
            if version.rsplit("v=", 1)[1] not in live:
                replace_table(self.spark.createDataFrame([], self.schema), version)

    def commit(self, df: DataFrame, state: dict | None = None, partition_cols=(), check: Callable[[DataFrame], None] | None = None) -> None:
        """Write ``df`` as the next version, then make it live with ``state``.

        ``check`` sees the written rows first; if it raises an error, they are emptied and the live version stays.
        """
        version = uuid.uuid4().hex
        path = f"{self.path}/v={version}"
        replace_table(df, path, partition_cols)
        if check:
            try:
                check(read_stored(self.spark, path, self.schema))
            except Exception:
                replace_table(self.spark.createDataFrame([], self.schema), path)
                raise
        new_state = dict(state or {})
        new_state["version"] = version
        write_text(self.spark, self._pointer, json.dumps(new_state, sort_keys=True))


def ensure_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


def write_bucketed(df: DataFrame, table: str, path: str, key: str, buckets: int = 10, days: Iterable[str] | None = None) -> None:
    """Store ``df`` as a catalog table bucketed and sorted by ``key``.

    The table is declared over ``path`` once; later loads replace the days that ``df`` holds, or is about (``days``).
    """
    partition_cols = DAY_PARTITIONS
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
        parts = ", ".join(f"`{c}`" for c in partition_cols)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING parquet "
            f"PARTITIONED BY ({parts}) CLUSTERED BY (`{key}`) SORTED BY (`{key}`) "
            f"INTO {int(buckets)} BUCKETS LOCATION '{path}'")
    # Spark puts a row into the bucket that the hash of its key names: all rows of a
    # partition's bucket go to one task, which writes them as one sorted file.
    bucket = F.pmod(F.hash(key), F.lit(int(buckets)))
    ordered = df.select(*spark.table(table).columns).repartition(*partition_cols, bucket)
    before = partition_files(spark, path)
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        ordered.write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    for day, tenant in _stale(before, partition_files(spark, path), days):
        columns = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in ordered.schema.fields if f.name not in partition_cols)
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (dt = '{day}', dn = '{tenant}') SELECT {columns} WHERE false")
