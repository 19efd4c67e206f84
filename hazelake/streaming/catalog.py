"""Registry of the live tables that can stream from a lake, keyed by name.

Tables that stream from silver receive every valid measurement, including those from runs blocked
by the quality gate. Replaying a run or compacting a day rewrites rows in the lake; the live tables
deduplicate these so that each is counted only once.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql.streaming import StreamingQuery

from hazelake.operators.rules import ROW_KEY
from hazelake.sources.lake import Lake
from hazelake.sources.table import ORIGIN
from hazelake.streaming.live_table import LiveTable
from hazelake.streaming.means import DailyTotals, HourlyMeans, SlidingZoneMeans
from hazelake.streaming.memory import DedupKey
from hazelake.streaming.monitors import ExceedanceAlerts, SensorBoard

# Builds a live table from a lake and the table's output directory.
LiveTableFactory = Callable[[Lake, str], LiveTable]

_SILVER_LIVE_TABLES: dict[str, LiveTableFactory] = {
    "hourly_means": lambda lake, folder: HourlyMeans(lake.spark, folder),
    "sensor_board": lambda lake, folder: SensorBoard(lake.spark, folder),
    "exceedance_alerts": lambda lake, folder: ExceedanceAlerts(lake.spark, folder),
}
_FACT_LIVE_TABLES: dict[str, LiveTableFactory] = {
    "daily_totals": lambda lake, folder: DailyTotals(lake.spark, folder, lake.star),
    "zone_means": lambda lake, folder: SlidingZoneMeans(lake.spark, folder, lake.star),
}
LIVE_TABLES = {**_SILVER_LIVE_TABLES, **_FACT_LIVE_TABLES}

# A refetched run has a different as_of timestamp, so its rows are treated as new.
_SILVER_ROW_DEDUP_KEY = DedupKey(
    key=("run_date", "as_of", *ROW_KEY), day="run_date", time="as_of"
)
_FACT_FILE_DEDUP_KEY = DedupKey(key=("date_key", ORIGIN), day="date_key")


def start_live_table(
    lake: Lake,
    name: str,
    folder: str,
    trigger_interval: timedelta | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Start or resume a live table. Without a trigger interval, process available data and stop."""
    table = LIVE_TABLES[name](lake, folder)
    if name in _SILVER_LIVE_TABLES:
        return table.follow(
            lake.silver.stream(max_files),
            trigger_interval,
            once_by=_SILVER_ROW_DEDUP_KEY,
        )
    return table.follow(
        lake.fact_measurement.stream(max_files),
        trigger_interval,
        once_by=_FACT_FILE_DEDUP_KEY,
    )
