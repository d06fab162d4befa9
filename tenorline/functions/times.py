"""UTC time arithmetic, plus the dashboard's relative time ranges and bucket widths."""

import re
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    timestamp_add,
    timestamp_diff,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# The dashboard's time picker options and histogram bucket widths.
PICKER_SPANS = ("5m", "15m", "1h", "6h", "12h", "24h", "7d", "30d", "90d", "1y", "5y")
HISTOGRAM_GAPS = (
    "1s",
    "1m",
    "5m",
    "10m",
    "30m",
    "1h",
    "3h",
    "12h",
    "1d",
    "1w",
    "1M",
    "1y",
)

# Months and years use calendar arithmetic; their approximate lengths here are only for comparing widths.
_UNIT_SECONDS = {
    "s": 1,
    "m": MINUTE,
    "h": HOUR,
    "d": DAY,
    "w": 7 * DAY,
    "M": 30 * DAY,
    "y": 365 * DAY,
}
_UNIT_MONTHS = {"M": 1, "y": 12}


def to_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.replace(tzinfo=UTC) if dt.tzinfo is None else dt.astimezone(UTC)


@dataclass(frozen=True)
class Span:
    """A duration such as ``10m``, ``24h`` or ``1M``."""

    count: int
    unit: str

    @classmethod
    def of(cls, text: str) -> "Span":
        match = re.fullmatch(r"([1-9][0-9]*)([smhdwMy])", text)
        if not match:
            raise ValueError(
                f"{text!r} is no span; write one like 10m, 24h, 7d, 1M or 5y"
            )
        return cls(int(match[1]), match[2])

    def __str__(self) -> str:
        return f"{self.count}{self.unit}"

    @property
    def seconds(self) -> int:
        return self.count * _UNIT_SECONDS[self.unit]

    @property
    def months(self) -> int:
        """The length in calendar months, or 0 for a fixed-length span."""
        return self.count * _UNIT_MONTHS.get(self.unit, 0)

    def after(self, dt: datetime, periods: int = 1) -> datetime:
        """Shift ``dt`` by ``periods`` spans. Calendar shifts clamp to the last day of the target month."""
        if not self.months:
            return dt + timedelta(seconds=self.seconds * periods)
        year, month = divmod(dt.year * 12 + dt.month - 1 + self.months * periods, 12)
        next_month_start = date(year + (month + 1) // 12, (month + 1) % 12 + 1, 1)
        last_day = (next_month_start - timedelta(days=1)).day
        return dt.replace(year=year, month=month + 1, day=min(dt.day, last_day))

    def unit_start(self, dt: datetime) -> datetime:
        """Truncate ``dt`` to this span's unit. Weeks start on Monday."""
        midnight = dt.replace(hour=0, minute=0, second=0, microsecond=0)
        if self.unit == "y":
            return midnight.replace(month=1, day=1)
        if self.unit == "M":
            return midnight.replace(day=1)
        if self.unit == "w":
            return midnight - timedelta(days=dt.weekday())
        return dt - (dt - midnight) % timedelta(seconds=_UNIT_SECONDS[self.unit])


@dataclass(frozen=True)
class TimeRange:
    """A time range from ``start`` to ``end``, inclusive on both ends."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        object.__setattr__(self, "start", to_utc(self.start))
        object.__setattr__(self, "end", to_utc(self.end))

    @classmethod
    def relative(cls, now: datetime, span: str = "24h") -> "TimeRange":
        """Build the dashboard's lookback range: the time unit containing ``now`` plus the preceding ``span``.

        At 12:29, ``24h`` runs from 12:00 yesterday to 13:00 today, so it covers 25 hours
        and does not change until the next hour.
        """
        duration = Span.of(span)
        anchor = duration.unit_start(to_utc(now))
        return cls(duration.after(anchor, -1), Span(1, duration.unit).after(anchor))

    @classmethod
    def of_days(cls, start_date: date, end_date: date) -> "TimeRange":
        """Build a range of full UTC days from ``start_date`` to ``end_date``, inclusive."""
        return cls(
            datetime.combine(start_date, datetime.min.time()),
            datetime.combine(end_date, datetime.max.time()),
        )

    def holds(self, time: Column) -> Column:
        return time.between(lit(self.start), lit(self.end))

    def auto_gap(self, target_buckets: int = 100) -> Span:
        """Return the histogram width closest to the range length over ``target_buckets``; ties pick the shorter."""
        target_seconds = (self.end - self.start).total_seconds() / target_buckets
        return min(
            map(Span.of, HISTOGRAM_GAPS),
            key=lambda width: abs(width.seconds - target_seconds),
        )


def floor_time(time: Column, seconds: int) -> Column:
    """Round ``time`` down to a multiple of ``seconds`` since the epoch."""
    epoch_seconds = unix_seconds(time)
    return timestamp_seconds(epoch_seconds - pmod(epoch_seconds, lit(seconds)))


def utc_day(time: Column) -> Column:
    return date_from_unix_date(floor(unix_seconds(time) / DAY).cast("int"))


def utc_month(time: Column) -> Column:
    """Return the first day of the UTC month containing ``time``."""
    return trunc(utc_day(time), "month")


def to_utc_ntz(time: Column) -> Column:
    """Convert a timestamp to a ``TIMESTAMP_NTZ`` holding its UTC wall-clock time."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("MICROSECOND", unix_micros(time), epoch)


def from_utc_ntz(time_ntz: Column) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` to a timestamp, interpreting it as UTC."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_micros(timestamp_diff("MICROSECOND", epoch, time_ntz))
