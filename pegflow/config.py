"""Run configuration."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

SEGMENTS = ("All", "Contracts", "EOAs")


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of ``day``."""
    return datetime.combine(day, time.min, UTC)


def epoch_micros(timestamp: datetime) -> int:
    return (timestamp - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(microseconds=1)


@dataclass(frozen=True)
class Lookback:
    """Lookback window of UTC dates, starting ``days`` before ``as_of``.

    Only the lower bound is enforced. Rows dated after ``as_of`` are included, so a run that crosses midnight
    does not drop data.
    """

    as_of: date
    days: int = 30

    def __post_init__(self) -> None:
        if self.days < 0:
            raise ValueError(f"a lookback cannot be negative, got {self.days} days")

    @classmethod
    def ending_today(cls, days: int = 30) -> Lookback:
        return cls(datetime.now(UTC).date(), days)

    @property
    def start(self) -> date:
        return self.as_of - timedelta(days=self.days)


@dataclass(frozen=True)
class Scope:
    """Report filters: date range (inclusive), asset symbols (empty means all) and wallet segment."""

    start: date | None = None
    end: date | None = None
    symbols: tuple[str, ...] = ()
    segment: str = "All"

    def __post_init__(self) -> None:
        if self.segment not in SEGMENTS:
            raise ValueError(f"segment must be one of {SEGMENTS}, got {self.segment!r}")


@dataclass(frozen=True)
class Load:
    """A numbered batch of rows ingested in ``[since, before)``, processed with the lookback ``window``."""

    number: int
    window: Lookback
    since: datetime | None = None
    before: datetime | None = None
