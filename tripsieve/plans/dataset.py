"""Dataset configuration for the Bronze, Silver and Gold jobs."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripsieve.operators.conform import derive_partitions
from tripsieve.spec import Contract, Period, Rule

# Standard tables in a dataset's namespace. Gold table names are configured per dataset.
INVENTORY = "file_inventory"
BRONZE = "bronze"
SILVER = "silver"
REJECTED = "rejected"
METRICS = "dq_metrics"
METRICS_HISTORY = "dq_metrics_history"

# (year, month); both are None for rows with a null event time.
Partition = tuple[int | None, int | None]


@dataclass(frozen=True)
class MonthlyGold:
    """A Gold table with each month's row count and mean of ``measure``."""

    table: str
    measure: str
    count_as: str
    mean_as: str


@dataclass(frozen=True)
class HourlyGold:
    """A Gold table with the row count and mean of ``measure`` by hour of day for one period."""

    table: str
    measure: str
    period: Period
    hour_as: str
    count_as: str
    mean_as: str


@dataclass(frozen=True)
class Dataset:
    """A dataset's schema, rules and measures. Rows are partitioned by ``event_time`` month."""

    contract: Contract
    event_time: str
    partition_prefix: str
    rules: tuple[Rule, ...]
    monthly: MonthlyGold
    hourly: HourlyGold | None = None

    @property
    def partition_by(self) -> tuple[str, str]:
        """The names of the year and month partition columns."""
        return f"{self.partition_prefix}_year", f"{self.partition_prefix}_month"

    @property
    def gold_tables(self) -> list[str]:
        """The names of the Gold tables."""
        return [gold.table for gold in (self.monthly, self.hourly) if gold]

    def waiving(self, names: Collection[str]) -> Dataset:
        """Return a copy of this dataset without the named rules."""
        unknown = sorted(set(names) - {rule.name for rule in self.rules})
        if unknown:
            raise ValueError(f"no such rule: {', '.join(unknown)}")
        return replace(
            self, rules=tuple(rule for rule in self.rules if rule.name not in names)
        )

    def with_partitions(self, df: DataFrame) -> DataFrame:
        """Add the year and month partition columns if they are missing."""
        return derive_partitions(df, self.event_time, self.partition_prefix)

    def in_partitions(self, partitions: Collection[Partition]) -> Column:
        """Return a non-null predicate matching the partitions. The null partition has key 0."""
        year, month = map(F.col, self.partition_by)
        partition_keys = [0 if y is None else y * 100 + m for y, m in partitions]
        return F.zeroifnull(year * 100 + month).isin(partition_keys)
