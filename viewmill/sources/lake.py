"""Data lake directory layout shared by the daily jobs."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from viewmill.sources.scratch import new_scratch_path


@dataclass(frozen=True)
class Lake:
    """Storage paths for the daily jobs, under a single root."""

    root: str

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "Lake":
        """Return a new, empty lake in the cluster's shared scratch directory."""
        return cls(new_scratch_path(spark, "lake"))

    @property
    def raw(self) -> str:
        return f"{self.root}/raw"

    @property
    def ledger(self) -> str:
        return f"{self.root}/ledger"

    @property
    def warehouse(self) -> str:
        return f"{self.root}/curated"

    @property
    def reporting(self) -> str:
        return f"{self.root}/reporting"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def barred(self) -> str:
        return f"{self.root}/barred"

    @property
    def pulls(self) -> str:
        return f"{self.root}/pulls"
