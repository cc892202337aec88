"""A stored history whose closed versions stay where they were first written."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campusflow.functions.columns import OPEN_END
from campusflow.sources.sinks import VersionedTable


class HistoryTable(VersionedTable):
    """Dated versions (``end_time``), written apart by the day that they end.

    Most loads bring a day newer than all others.  Such a load changes open versions only, so ``extend`` writes the open
    ones and those that the day closes; what earlier loads closed is read from their folders.  The pointer names
    these folders, and ``commit`` writes everything anew and forgets them.
    """

    def live(self) -> list[str]:
        return [*self.state().get("closed_in", []), *super().live()]

    def can_extend(self) -> bool:
        """Whether the stored versions lie apart by their ends: a table from before that layout needs one ``commit`` first."""
        return "closed_in" in self.state()

    def read(self) -> DataFrame:
        if not self.can_extend():
            return super().read()
        both = T.StructType([*self.schema.fields, T.StructField("v", T.StringType())])
        rows = (self.spark.read.schema(both).option("basePath", self.path)
                .parquet(*[f"{self.path}/v={version}" for version in self.live()]))
        # both columns are folders, so open versions of earlier loads are never opened
        newest = F.col("v") == self.state()["version"]
        return rows.where(newest | (F.col("end_time") != OPEN_END)).select(*self.schema.names)

    def commit(self, df: DataFrame, state: dict | None = None) -> None:
        """Make ``df`` the whole history."""
        super().commit(df.hint("rebalance", "end_time"), {**(state or {}), "closed_in": []}, ("end_time",))

    def extend(self, df: DataFrame, state: dict | None = None) -> None:
        """Replace the open versions by ``df``: those still open, and those closed now."""
        super().commit(df, {**(state or {}), "closed_in": self.live()}, ("end_time",))
