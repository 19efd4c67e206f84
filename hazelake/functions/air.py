"""Air quality ratings shown to runners. Pollutants without a guideline are not rated."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, when

from hazelake.config import BANDS, PM25
from hazelake.schemas import INT


def who_guideline(pollutant: str = PM25) -> Column:
    """Return the WHO guideline for a 24-hour mean, or null if the pollutant has none."""
    return lit(BANDS[pollutant].good).cast(INT)


def within_guideline(level: Column, pollutant: str = PM25) -> Column:
    """Check whether a level is at or below the WHO guideline."""
    return level <= who_guideline(pollutant)


def air_band(level: Column, pollutant: str = PM25) -> Column:
    """Classify a level as ``good``, ``moderate`` or ``poor``; null if the level is null."""
    is_poor = level > BANDS[pollutant].moderate
    when_good = when(within_guideline(level, pollutant), "good")
    return when_good.when(~is_poor, "moderate").when(is_poor, "poor")


def heat_weight(level: Column, pollutant: str = PM25) -> Column:
    """Return a point's heat map weight, capped at 1; null if the level is null."""
    saturation_level = BANDS[pollutant].full_heat
    return when(level > saturation_level, 1.0).otherwise(level / saturation_level)
