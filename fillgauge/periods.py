"""The time range that a job processes."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from typing import Self

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default logical run time, date range and training cutoff for entry points.
DEFAULT_LOGICAL_TIME = datetime(2024, 3, 1, 9, 0, 0, 123456, tzinfo=UTC)
DEFAULT_FIRST_DAY = date(2024, 2, 25)
DEFAULT_LAST_DAY = date(2024, 3, 5)
DEFAULT_CUTOFF = datetime(2024, 3, 3, tzinfo=UTC)

_DAY = timedelta(days=1)
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def _to_utc(dt: datetime) -> datetime:
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def ceil_epoch_ms(dt: datetime) -> int:
    """Convert ``dt`` to epoch milliseconds, rounding up."""
    return -((_EPOCH - _to_utc(dt)) // timedelta(milliseconds=1))


@dataclass(frozen=True)
class Period:
    """The half-open time interval ``[start, end)``. Naive datetimes are treated as UTC.

    Its predicates compare a bare column with literals, so Spark pushes them down to the scan.
    """

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        object.__setattr__(self, "start", _to_utc(self.start))
        object.__setattr__(self, "end", _to_utc(self.end))
        if self.end <= self.start:
            raise ValueError(
                f"A period must end after it starts, got {self.start} to {self.end}"
            )

    @classmethod
    def of_days(cls, first: date, last: date | None = None) -> Self:
        """Create a period of whole days from ``first`` to ``last``, inclusive."""
        return cls(
            datetime.combine(first, time.min),
            datetime.combine(last or first, time.min) + _DAY,
        )

    @classmethod
    def if_given(cls, first: date | None, last: date | None) -> Self | None:
        """Like ``of_days``, but a missing bound defaults to the other. Return ``None`` if both are missing."""
        return cls.of_days(first or last, last or first) if first or last else None

    @classmethod
    def of_ms(cls, start: int, end: int) -> Self:
        """Create a period from epoch milliseconds, clamped to the range that ``datetime`` supports."""
        min_offset, max_offset = (
            _to_utc(bound) - _EPOCH for bound in (datetime.min, datetime.max)
        )
        return cls(
            *(
                _EPOCH + min(max(timedelta(milliseconds=ms), min_offset), max_offset)
                for ms in (start, end)
            )
        )

    @classmethod
    def day_before(cls, logical_time: datetime) -> Self:
        """Return the day loaded by a run at ``logical_time``: the last complete UTC day."""
        return cls.of_days(_to_utc(logical_time).date() - _DAY)

    @property
    def start_ms(self) -> int:
        return ceil_epoch_ms(self.start)

    @property
    def end_ms(self) -> int:
        return ceil_epoch_ms(self.end)

    @property
    def days(self) -> list[date]:
        """All dates that overlap the period."""
        first = self.start.date()
        last = (self.end - timedelta.resolution).date()
        return [first + offset * _DAY for offset in range((last - first).days + 1)]

    def covers(self, other: Self) -> bool:
        return self.start <= other.start and other.end <= self.end

    def holds_time(self, column: str) -> Column:
        return (F.col(column) >= F.lit(self.start)) & (F.col(column) < F.lit(self.end))

    def holds_ms(self, column: str) -> Column:
        return (F.col(column) >= self.start_ms) & (F.col(column) < self.end_ms)

    def holds_month(self, column: str) -> Column:
        """Return a predicate for pruning month partitions, which Spark cannot infer from a timestamp filter."""
        return F.col(column).between(
            self.start.date().replace(day=1), self.end.date().replace(day=1)
        )


def covered_days(periods: Iterable[Period | None]) -> set[date | None]:
    """Return all dates that overlap any of the periods. ``None`` represents times that have no date."""
    return {day for period in periods for day in (period.days if period else [None])}
