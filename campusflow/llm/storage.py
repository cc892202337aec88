"""Intermediate results in the cluster's shared checkpoint folder.

A result that is read more than once, or that cuts a long lineage, is written
there; a lost executor then costs no recomputation of earlier steps.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_BYTES = 24 << 20


def shared_folder(spark: SparkSession) -> str:
    """The checkpoint folder of this application; a temporary one only if a local session names none."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        named = context.getConf().get("spark.checkpoint.dir") or spark.conf.get("spark.checkpoint.dir", None)
        if not named and not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(named or tempfile.mkdtemp(prefix="campusflow-"))
    return context.getCheckpointDir()


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet into the shared folder and read back, so that its size is known."""
    path = f"{shared_folder(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` with its lineage cut; Spark may remove the files once nothing refers to them."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def small(df: DataFrame, row_bytes: int) -> DataFrame:
    """A stored table with a broadcast hint if its counted size allows that; a plain join serves beyond."""
    return F.broadcast(df) if df.count() * row_bytes <= BROADCAST_BYTES else df
