"""Streaming deduplication that emits each measurement exactly once."""

from pyspark.sql import DataFrame, SparkSession

from hazelake import schemas
from hazelake.operators.facts import deduplicate_by_measurement_id
from hazelake.operators.selection import DELIVERY_ORDER
from hazelake.sources.table import Table
from hazelake.streaming.live_table import LiveTable

_OUTPUT_SCHEMA = schemas.struct(
    measurement_id=schemas.LONG,
    run_id=schemas.STRING,
    sensor_id=schemas.LONG,
    pollutant_code=schemas.STRING,
    value=schemas.DOUBLE,
    ts_utc=schemas.TIMESTAMP_NTZ,
)


class NewMeasurements(LiveTable):
    """Streams from silver and appends the first occurrence of each ID not yet in the fact table.

    The output table doubles as the deduplication state. IDs never expire, there is no growing
    state store, and retries are idempotent because rows already written are skipped.
    """

    COLUMNS = (*_OUTPUT_SCHEMA.names, *DELIVERY_ORDER)

    def __init__(
        self, spark: SparkSession, folder: str, fact_measurement: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self._loaded_ids = fact_measurement.select("measurement_id")
        self._passed_on = Table(spark, f"{folder}/measurements", _OUTPUT_SCHEMA)

    def read(self) -> DataFrame:
        return self._passed_on.read()

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        seen_ids = self._loaded_ids.union(self.read().select("measurement_id"))
        self._passed_on.append(
            deduplicate_by_measurement_id(batch_df, seen_ids), rebalance=False
        )
