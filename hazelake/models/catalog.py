"""Registry of predictive models and the steps used to train and apply each one."""

from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from hazelake.functions.times import timestamp_literal, local_time
from hazelake.models import faults, forecast, risk
from hazelake.schemas import DATE
from hazelake.sources.lake import Lake


class ModelSpec(NamedTuple):
    """The feature, training and prediction steps of a model.

    Attributes:
        features: Builds the feature rows for training and prediction.
        train: Fits on the labelled rows and saves the model to a new directory.
        predict: Applies a saved model.
        upcoming: Builds a filter for the rows to score at a given prediction time.
    """

    features: Callable[[Lake], DataFrame]
    train: Callable[[DataFrame, str], None]
    predict: Callable[[DataFrame, str], DataFrame]
    upcoming: Callable[[Lake, datetime], Column]


def _is_future_date(lake: Lake, clock: datetime) -> Column:
    return col("local_date") > local_time(timestamp_literal(clock), lake.timezone).cast(
        DATE
    )


def _build_fault_features(lake: Lake) -> DataFrame:
    symptoms_df = faults.compute_daily_symptoms(
        lake.star(), lake.quarantine.read(), lake.timezone
    )
    reports_df = lake.sensor_faults.read() if lake.sensor_faults.exists() else None
    return faults.build_daily_features(symptoms_df, reports_df, lake.timezone)


MODELS = {
    "next_hour": ModelSpec(
        features=lambda lake: forecast.build_hourly_features(
            lake.star(), lake.timezone
        ),
        train=forecast.train,
        predict=forecast.predict,
        upcoming=lambda _lake, clock: col("hour_start") > timestamp_literal(clock),
    ),
    "next_day_risk": ModelSpec(
        features=lambda lake: risk.daily_features(lake.star()),
        train=risk.train,
        predict=risk.predict,
        upcoming=_is_future_date,
    ),
    "sensor_faults": ModelSpec(
        features=_build_fault_features,
        train=faults.train,
        predict=faults.predict,
        upcoming=lambda _lake, _clock: col("is_latest"),
    ),
}
