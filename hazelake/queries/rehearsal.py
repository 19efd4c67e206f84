"""Default reference times and working copies of the lake for dry runs."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from hazelake.config import Scope
from hazelake.functions.times import timestamp_literal
from hazelake.sources.lake import Lake
from hazelake.sources.scratch import new_scratch_path
from hazelake.sources.snapshot import Snapshot

# The dashboard queries the snapshot's star schema and backlogs as of their respective last runs.
DASHBOARD_SCOPE = Scope(clock=datetime(2026, 10, 25, 23, 30))
BACKLOG_END_SCOPE = Scope(clock=datetime(2026, 10, 27, 12, 0))

# Fixed timestamp for log entries, so that dry runs are deterministic.
LOGGED_AT = datetime(2026, 10, 28)

# In a simulated crash, runs before this time have already loaded their facts.
CRASHED_AT = datetime(2026, 10, 26)

# Date key of the first local date that still receives new facts.
FIRST_OPEN_DAY = 20261025


def create_empty_lake(snapshot: Snapshot) -> Lake:
    """Create an empty lake in a scratch directory."""
    return Lake(snapshot.spark, new_scratch_path(snapshot.spark, "lake"))


def create_working_copy(snapshot: Snapshot, log_tables: Collection[str] = ()) -> Lake:
    """Create a scratch lake based on the snapshot's star schema and the given log tables."""
    lake = Lake(snapshot.spark, new_scratch_path(snapshot.spark, "lake"), base=snapshot)
    lake.import_tables(snapshot, log_tables)
    return lake


def split_at_time_midpoint(df: DataFrame, time_col: str) -> tuple[DataFrame, DataFrame]:
    """Split rows at the midpoint of their time range, into before and after a simulated stop."""
    min_ts, max_ts = df.agg(F.min(time_col), F.max(time_col)).first()
    in_first_half = (
        col(time_col) <= timestamp_literal(min_ts + (max_ts - min_ts) / 2)
        if min_ts
        else lit(True)
    )
    return df.filter(in_first_half), df.filter(~in_first_half)


def read_added_facts(lake: Lake) -> DataFrame:
    """Read the facts added to a working copy, joined to its four dimensions."""
    incremental_star = lake.star().replacing(
        fact_measurement=lake.fact_measurement.read_own()
    )
    return incremental_star.flattened().select(
        "measurement_id",
        "run_id",
        "sensor_id",
        "location_id",
        "pollutant_code",
        "value_ug_m3",
        "ts_utc",
        "local_date",
        "local_hour",
    )
