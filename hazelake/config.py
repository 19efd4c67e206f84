"""Ingestion and analytics settings, and domain constants."""

from dataclasses import dataclass
from datetime import date, datetime, timedelta
from decimal import Decimal
from typing import NamedTuple

# The feed's codes for the three particle sizes.
PM1, PM10, PM25 = "P0", "P1", "P2"

# Code, label and the WHO guideline for a 24-hour mean in µg/m³. PM1 has no guideline.
POLLUTANTS = (
    (PM1, "PM1", None),
    (PM10, "PM10", 45),
    (PM25, "PM2.5", 15),
)
POLLUTANT_CODES = tuple(code for code, _, _ in POLLUTANTS)


class Bands(NamedTuple):
    """Upper bounds of the good and moderate bands, and the heat map saturation level, in µg/m³."""

    good: int | None
    moderate: int | None
    full_heat: int | None


# The good band ends at the WHO guideline. The other levels use the same ratios as PM2.5.
BANDS = {
    PM1: Bands(None, None, None),
    PM10: Bands(45, 90, 120),
    PM25: Bands(15, 30, 40),
}
PM25_GUIDELINE = BANDS[PM25].good

# Data quality rules, in reporting order.
RULES = ("completeness", "accuracy", "consistency", "freshness", "uniqueness")

# Terminal run statuses.
LOADED = "loaded"
QUALITY_ALERT = "quality_alert"
FAILED = "failed"

LOCAL_TIMEZONE = "Europe/Paris"

# A job runs every RUN_INTERVAL and fetches the readings from the last FEED_WINDOW.
RUN_INTERVAL = timedelta(minutes=15)
FEED_WINDOW = timedelta(minutes=5)

MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(days=7)


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for the data quality rules and the quality gate.

    Attributes:
        max_value: Maximum plausible concentration in µg/m³. Saturated sensors report 999.9.
        max_age: Maximum age of a measurement at its run's as-of time.
        future_tolerance: How far a measurement's timestamp may be ahead of its run's as-of time.
        min_pass_rate: Minimum percentage of valid measurements required to load a run.
    """

    max_value: float = 999
    max_age: timedelta = timedelta(minutes=60)
    future_tolerance: timedelta = timedelta(minutes=5)
    min_pass_rate: float = 50

    def __post_init__(self) -> None:
        if not self.max_value >= 0:
            raise ValueError(f"max_value must be at least 0, not {self.max_value}")
        if min(self.max_age, self.future_tolerance) < timedelta(0):
            raise ValueError("max_age and future_tolerance must not be negative")
        if not 0 <= self.min_pass_rate <= 100:
            raise ValueError(f"min_pass_rate is a percentage, not {self.min_pass_rate}")


DEFAULT_THRESHOLDS = Thresholds()


@dataclass(frozen=True)
class Box:
    """A latitude/longitude bounding box in degrees, with inclusive bounds."""

    south: Decimal
    north: Decimal
    west: Decimal
    east: Decimal

    def __post_init__(self) -> None:
        if not (
            -90 <= self.south <= self.north <= 90
            and -180 <= self.west <= self.east <= 180
        ):
            raise ValueError(f"not a box on the globe: {self}")


PARIS = Box(
    south=Decimal("48.5"),
    north=Decimal("49.1"),
    west=Decimal("1.9"),
    east=Decimal("2.9"),
)


@dataclass(frozen=True)
class Scope:
    """Dashboard filters: one pollutant, outdoor locations within a bounding box, and an as-of time.

    ``clock`` is the as-of time. Like every datetime in this library, it is timezone-naive UTC. Time
    windows have no upper bound, so measurements timestamped slightly after ``clock`` are included.
    """

    clock: datetime
    pollutant: str = PM25
    box: Box = PARIS

    def __post_init__(self) -> None:
        if self.clock.tzinfo is not None:
            raise ValueError("give the clock in UTC, without a time zone")

    @property
    def today(self) -> date:
        """The UTC date of ``clock``."""
        return self.clock.date()

    @property
    def last_day(self) -> datetime:
        """The start of the trailing 24-hour window."""
        return self.clock - DAY

    @property
    def last_week(self) -> datetime:
        """The start of the trailing seven-day (168-hour) window."""
        return self.clock - WEEK
