"""Reporting periods."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from tripmart.functions.clock import DAY

_EPOCH = date(1970, 1, 1)


def key_of(day: date | int) -> int:
    """Convert a date to a yyyymmdd date key; integers are returned unchanged."""
    return (
        day if isinstance(day, int) else day.year * 10_000 + day.month * 100 + day.day
    )


def to_epoch_seconds(day: date) -> int:
    """Return wall-clock seconds from the Unix epoch to the start of ``day``."""
    return (day - _EPOCH).days * DAY


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"A period cannot end ({self.last}) before it starts ({self.first})"
            )

    @classmethod
    def month(cls, year: int, month: int) -> Period:
        next_month_start = date(year + month // 12, month % 12 + 1, 1)
        return cls(date(year, month, 1), next_month_start - timedelta(days=1))

    @classmethod
    def parse(cls, text: str) -> Period:
        """Parse a month (``2025-07``) or a date range (``2025-07-01..2025-07-15``)."""
        if ".." in text:
            first, last = text.split("..")
            return cls(date.fromisoformat(first), date.fromisoformat(last))
        start = datetime.strptime(text, "%Y-%m")
        return cls.month(start.year, start.month)

    @property
    def start_second(self) -> int:
        return to_epoch_seconds(self.first)

    @property
    def end_second(self) -> int:
        """The exclusive end of the period, in epoch seconds."""
        return to_epoch_seconds(self.last) + DAY

    @property
    def days(self) -> list[date]:
        return [
            self.first + timedelta(days=n)
            for n in range((self.last - self.first).days + 1)
        ]

    @property
    def month_keys(self) -> set[int]:
        """The yyyymm keys of the months that overlap the period."""
        return {key_of(day) // 100 for day in self.days}

    def every(self, step: int) -> range:
        """Return the epoch second at which each ``step`` (minute, hour, day) of the period starts."""
        return range(self.start_second, self.end_second, step)

    def holds_key(self, date_key_col: str) -> str:
        """Return a SQL predicate that filters a yyyymmdd column to the period."""
        return f"{date_key_col} BETWEEN {key_of(self.first)} AND {key_of(self.last)}"

    def holds_time(self, timestamp_col: str) -> str:
        """Return a pushdown-friendly SQL predicate that filters a wall-clock column to the period."""
        return (
            f"{timestamp_col} BETWEEN TIMESTAMP_NTZ '{self.first} 00:00:00' "
            f"AND TIMESTAMP_NTZ '{self.last} 23:59:59.999999'"
        )

    def __str__(self) -> str:
        return f"{self.first}..{self.last}"
