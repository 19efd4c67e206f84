"""A daily summary per location and pollutant, updated incrementally without rescanning history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from hazelake import schemas
from hazelake.functions.arithmetic import exact_sum, to_amount
from hazelake.operators.facts import select_new_measurements
from hazelake.operators.rules import is_plausible_value
from hazelake.sources.running_totals import RunningTotals
from hazelake.star import Star

SUMMARY_SCHEMA = schemas.struct(
    location_id=schemas.LONG,
    pollutant_code=schemas.STRING,
    local_date=schemas.DATE,
    n_facts=schemas.LONG,
    value_sum=schemas.AMOUNT_SUM,
    value_min=schemas.AMOUNT,
    value_max=schemas.AMOUNT,
)
_ROLLUP_KEY = ("location_id", "pollutant_code", "local_date")
_MEASURE_AGGREGATES = {
    "n_facts": F.sum,
    "value_sum": F.sum,
    "value_min": F.min,
    "value_max": F.max,
}


class DailyRollup:
    """The summary table in ``folder``. Load 0 is the backfill; incremental loads start at 1."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._totals = RunningTotals(
            spark,
            folder,
            SUMMARY_SCHEMA,
            _ROLLUP_KEY,
            "local_date",
            _MEASURE_AGGREGATES,
        )

    def add_facts(self, star: Star, load_number: int = 0) -> None:
        """Add the facts in ``star``: the full history initially, or those appended by one load."""
        per_key = _aggregate_facts(
            star.facts(), "location_key", "pollutant_code", "date_key"
        )
        summary = star.with_location_ids(star.with_dates(per_key))
        self._totals.add(summary.select(SUMMARY_SCHEMA.names), load_number)

    def merge(self, measurements: DataFrame, star: Star, load_number: int) -> None:
        """Merge the measurements about to be inserted into ``star``, including late arrivals."""
        new_df = select_new_measurements(
            measurements.filter(is_plausible_value()), star.fact_measurement
        )
        amounts_df = new_df.withColumn("value_ug_m3", to_amount(col("value")))
        self._totals.add(_aggregate_facts(amounts_df, *_ROLLUP_KEY), load_number)

    def read(self) -> DataFrame:
        """Return the current summary."""
        return self._totals.read().select(SUMMARY_SCHEMA.names)

    def changes(self, load_number: int) -> DataFrame:
        """Return the summary with each row marked kept, inserted or updated by the latest load."""
        change_type = (
            when(col("last_load") < load_number, "kept")
            .when(col("first_load") == load_number, "inserted")
            .otherwise("updated")
        )
        return self._totals.read().select(
            *SUMMARY_SCHEMA.names, change_type.alias("change")
        )


def _aggregate_facts(df: DataFrame, *group_columns: str) -> DataFrame:
    return df.groupBy(*group_columns).agg(
        count("*").alias("n_facts"),
        exact_sum(col("value_ug_m3")).alias("value_sum"),
        F.min("value_ug_m3").alias("value_min"),
        F.max("value_ug_m3").alias("value_max"),
    )
