"""Value objects for job configuration: periods, runs, schema contracts and data quality rules."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta

CONTRACT_TYPES = ("bigint", "double", "timestamp_ntz", "string")


@dataclass(frozen=True)
class Period:
    """A half-open interval ``[start, end)`` of timezone-naive datetimes."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if self.start.tzinfo or self.end.tzinfo:
            raise ValueError(
                "a period is made of clock readings, which have no time zone"
            )
        if self.end < self.start:
            raise ValueError(
                f"the period ends at {self.end}, before its start {self.start}"
            )

    @classmethod
    def of(cls, start: str, end: str) -> Period:
        """Create a period from two ISO 8601 date or datetime strings."""
        return cls(datetime.fromisoformat(start), datetime.fromisoformat(end))

    @classmethod
    def month(cls, year: int, month: int) -> Period:
        """Create a period covering one calendar month."""
        return cls(
            datetime(year, month, 1), datetime(year + month // 12, month % 12 + 1, 1)
        )

    @property
    def is_month(self) -> bool:
        """Whether the period is exactly one calendar month."""
        return self == Period.month(self.start.year, self.start.month)

    def months(self) -> list[tuple[int, int]]:
        """List the ``(year, month)`` pairs that overlap the period, in chronological order."""
        if self.start == self.end:
            return []
        last = self.end - timedelta(microseconds=1)
        indexes = range(
            self.start.year * 12 + self.start.month - 1, last.year * 12 + last.month
        )
        return [(index // 12, index % 12 + 1) for index in indexes]


@dataclass(frozen=True)
class Run:
    """One execution of a job. ``started_at`` is a timezone-naive datetime in UTC."""

    id: str
    started_at: datetime

    @classmethod
    def start(cls, run_id: str | None = None) -> Run:
        """Create a run starting now, with the given ID or a random UUID."""
        return cls(run_id or str(uuid.uuid4()), datetime.now(UTC).replace(tzinfo=None))


@dataclass(frozen=True)
class Field:
    """A contract column. ``source`` is the input column name, if different from ``name``."""

    name: str
    type: str
    source: str | None = None

    def __post_init__(self) -> None:
        if self.type not in CONTRACT_TYPES:
            raise ValueError(f"{self.name}: the type must be one of {CONTRACT_TYPES}")

    @property
    def stored_name(self) -> str:
        """The input column name, matched case-insensitively."""
        return self.source or self.name


@dataclass(frozen=True)
class Contract:
    """The columns required in every input, with their output order and types.

    Values that fail to cast become null, so the null-check rules quarantine their rows.
    With ``strict``, a non-blank string that cannot be cast fails the job instead.
    """

    fields: tuple[Field, ...]
    strict: bool = False

    @property
    def names(self) -> list[str]:
        """The output column names."""
        return [field.name for field in self.fields]

    def sourced_from(self, source_names: Mapping[str, str]) -> Contract:
        """Return a copy of this contract with columns mapped to the given source column names."""
        unknown = sorted(set(source_names) - set(self.names))
        if unknown:
            raise ValueError(f"not in the contract: {', '.join(unknown)}")
        fields = (
            replace(field, source=source_names.get(field.name)) for field in self.fields
        )
        return replace(self, fields=tuple(fields))


@dataclass(frozen=True)
class Rule:
    """A data quality rule. ``violation`` is a SQL predicate that is true for failing rows.

    ``scan_filter`` is an optional pushdown predicate that is true for all passing rows.
    """

    name: str
    dimension: str | None
    violation: str
    scan_filter: str | None = None

    @property
    def broken_sql(self) -> str:
        """The violation predicate with null coalesced to false, so it is safe to negate."""
        # The newline terminates any trailing SQL comment in the predicate.
        return f"coalesce(({self.violation}\n), false)"
