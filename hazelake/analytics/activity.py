"""Active sensor counts per region, from daily HyperLogLog sketches mergeable over any period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    when,
)
from pyspark.sql.types import BinaryType

from hazelake import schemas
from hazelake.functions.geo import grid_cell_columns
from hazelake.star import Star

SKETCH_SCHEMA = schemas.struct(
    region_lat=schemas.INT,
    region_lon=schemas.INT,
    local_date=schemas.DATE,
    n_facts=schemas.LONG,
    sensors=BinaryType(),
)
REGION_DAY_KEY = ["region_lat", "region_lon", "local_date"]

# 2 ** 14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def build_daily_sketches(star: Star) -> DataFrame:
    """Build a HyperLogLog sketch of sensor keys per local date and 1x1 degree region."""
    region_cols = dict(zip(("region_lat", "region_lon"), grid_cell_columns(1).values()))
    locations_df = star.dim_location.withColumns(region_cols).dropna(
        subset=list(region_cols)
    )
    fact_counts_df = star.fact_measurement.groupBy(
        "location_key", "sensor_key", "date_key"
    ).count()
    return (
        star.with_dates(fact_counts_df.join(locations_df, "location_key"))
        .groupBy(REGION_DAY_KEY)
        .agg(
            F.sum("count").alias("n_facts"),
            hll_sketch_agg("sensor_key", _HLL_LG_CONFIG_K).alias("sensors"),
        )
    )


def active_sensors(sketches_df: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct sensors for each region and date with facts."""
    is_same_day = col("days_later") == 0
    return (
        sketches_df.withColumn("days_later", explode(sequence(lit(0), lit(6))))
        .withColumn("local_date", date_add("local_date", "days_later"))
        .groupBy(REGION_DAY_KEY)
        .agg(
            F.max(when(is_same_day, col("n_facts"))).alias("n_facts"),
            F.max(when(is_same_day, hll_sketch_estimate("sensors"))).alias(
                "sensors_day"
            ),
            hll_sketch_estimate(hll_union_agg("sensors")).alias("sensors_7d"),
        )
        .dropna(subset=["n_facts"])
    )
