"""The tables of one data set folder: the raw feeds, the curated table and the reject log."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wakeline.sources.feed import read_curated, read_feed, read_rejects


@dataclass(frozen=True)
class Tables:
    """Parquet tables ``<name>.parquet`` in ``folder``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def positions(self) -> DataFrame:
        """The raw full feed, read with its declared schema."""
        return read_feed(self.spark, self.path("positions"))

    def increments(self) -> DataFrame:
        """The raw incremental feed, read with its declared schema."""
        return read_feed(self.spark, self.path("position_increments"))

    def curated(self) -> DataFrame:
        """The curated positions as earlier loads published them."""
        return read_curated(self.spark, self.path("curated_positions"))

    def rejects(self) -> DataFrame:
        """The reject log as earlier loads left it."""
        return read_rejects(self.spark, self.path("position_rejects"))
