"""Predict the probability that a location's next-day PM2.5 mean exceeds the guideline."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, date_add, first, unix_date, when

from hazelake.analytics import totals
from hazelake.config import PM25, PM25_GUIDELINE
from hazelake.functions.arithmetic import log_level
from hazelake.models.training import fit_binary_classifier, predict_probability
from hazelake.sources.scratch import checkpoint
from hazelake.star import Star

# Pollution episodes build up over many hours, so the evening mean predicts the next day better
# than the daily mean does.
FEATURES = ("log_day", "log_evening", "log_week")

_EVENING_START_HOUR = 18


def daily_features(star: Star) -> DataFrame:
    """Build one feature row per outdoor location and ``local_date`` whose previous day has facts.

    Features use only facts from earlier dates. ``exceeded`` is the label for the target date, or
    null if that date has no facts, such as tomorrow.
    """
    group_cols = [
        "date_key",
        (col("local_hour") >= _EVENING_START_HOUR).alias("evening"),
    ]
    daypart_totals_df = totals.aggregate_by_location(
        star.facts(PM25), star.outdoor_locations(), group_cols
    )
    daily_df = (
        star.with_dates(daypart_totals_df)
        .groupBy("location_id", "local_date")
        .agg(
            *totals.merge_aggregates(),
            F.max(when(col("evening"), totals.mean())).alias("evening")
        )
        .withColumn("day_number", unix_date("local_date"))
    )
    location_window = Window.partitionBy("location_id").orderBy("day_number")
    exceeded = totals.is_mean_above(PM25_GUIDELINE)
    return daily_df.select(
        "location_id",
        date_add("local_date", 1).alias("local_date"),
        first(exceeded).over(location_window.rangeBetween(1, 1)).alias("exceeded"),
        log_level(totals.mean()).alias("log_day"),
        log_level(coalesce("evening", totals.mean())).alias("log_evening"),
        avg(log_level(totals.mean()))
        .over(location_window.rangeBetween(-6, 0))
        .alias("log_week"),
    )


def train(features: DataFrame, model_path: str) -> None:
    """Fit on the labelled rows and save the model."""
    fit_binary_classifier(
        features.dropna(subset=["exceeded"]), FEATURES, "exceeded"
    ).save(model_path)


def predict(features: DataFrame, model_path: str) -> DataFrame:
    """Return the saved model's ``risk`` (0 to 1) with the ``exceeded`` label."""
    return predict_probability(features, model_path, "risk").drop(*FEATURES)


def backtest(star: Star, train_until: date, model_path: str) -> DataFrame:
    """Train on the dates before ``train_until`` and score the remaining labelled dates."""
    labelled_df = checkpoint(daily_features(star).dropna(subset=["exceeded"]))
    is_train = col("local_date") < train_until
    train(labelled_df.filter(is_train), model_path)
    return predict(labelled_df.filter(~is_train), model_path)
