"""Schemas for the feed and all stored tables. Timestamps are timezone-naive UTC."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
STRING = StringType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
COORDINATE = DecimalType(9, 6)
AMOUNT = DecimalType(18, 6)
AMOUNT_SUM = DecimalType(28, 6)


def struct(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by ``columns``."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Feed schemas. Numbers remain strings until normalisation, so that a malformed value rejects only
# its row instead of failing the run.
READING = struct(
    id=LONG,
    timestamp=STRING,
    sensor=struct(id=LONG, sensor_type=struct(name=STRING, manufacturer=STRING)),
    location=struct(
        id=LONG,
        latitude=STRING,
        longitude=STRING,
        altitude=STRING,
        indoor=STRING,
        country=STRING,
    ),
    sensordatavalues=ArrayType(struct(id=LONG, value_type=STRING, value=STRING)),
)
FEED_RUN = struct(run_id=STRING, job_id=STRING, logical_date=DATE, as_of=TIMESTAMP_NTZ)
FEED_PAYLOAD = struct(FEED_RUN, body=STRING)
FEED_READING = struct(struct(run_id=STRING, record_pos=INT), READING)

# A run with its partition date resolved.
RUN = struct(run_id=STRING, job_id=STRING, run_date=DATE, as_of=TIMESTAMP_NTZ)

MEASUREMENT = struct(
    run_id=STRING,
    run_date=DATE,
    as_of=TIMESTAMP_NTZ,
    record_pos=INT,
    value_pos=INT,
    measurement_id=LONG,
    reading_id=LONG,
    sensor_id=LONG,
    sensor_model=STRING,
    manufacturer=STRING,
    location_id=LONG,
    latitude=DOUBLE,
    longitude=DOUBLE,
    altitude=DOUBLE,
    indoor=BOOLEAN,
    country=STRING,
    pollutant_code=STRING,
    raw_value=STRING,
    value=DOUBLE,
    ts_utc=TIMESTAMP_NTZ,
    local_date=DATE,
    local_hour=INT,
)
QUARANTINED_MEASUREMENT = struct(MEASUREMENT, reject_reasons=STRING)

DIM_DATE = struct(
    date_key=LONG,
    date=DATE,
    year=INT,
    month=INT,
    day=INT,
    iso_weekday=INT,
    is_weekend=BOOLEAN,
)
DIM_POLLUTANT = struct(
    pollutant_key=LONG, pollutant_code=STRING, label=STRING, who_24h_limit=AMOUNT
)
DIM_SENSOR = struct(
    sensor_key=LONG, sensor_id=LONG, sensor_model=STRING, manufacturer=STRING
)
DIM_LOCATION = struct(
    location_key=LONG,
    location_id=LONG,
    latitude=COORDINATE,
    longitude=COORDINATE,
    altitude=AMOUNT,
    indoor=BOOLEAN,
    country=STRING,
)
FACT_MEASUREMENT = struct(
    measurement_id=LONG,
    date_key=LONG,
    local_hour=INT,
    sensor_key=LONG,
    location_key=LONG,
    pollutant_key=LONG,
    value_ug_m3=AMOUNT,
    ts_utc=TIMESTAMP_NTZ,
    run_id=STRING,
)

INGESTION_LOG = struct(
    run_id=STRING,
    job_id=STRING,
    executed_at=TIMESTAMP_NTZ,
    bronze_path=STRING,
    silver_path=STRING,
    n_total=LONG,
    n_valid=LONG,
    n_rejected=LONG,
    n_inserted=LONG,
    n_ignored=LONG,
    status=STRING,
    message=STRING,
)
QUALITY_LOG = struct(
    run_id=STRING,
    rule=STRING,
    job_id=STRING,
    n_checked=LONG,
    n_rejected=LONG,
    pass_rate=DOUBLE,
    details=STRING,
    created_at=TIMESTAMP_NTZ,
)
QUALITY_ALERT = struct(
    run_id=STRING,
    run_date=DATE,
    pass_rate=DOUBLE,
    n_rejected=LONG,
    n_withheld=LONG,
    main_rule=STRING,
    quarantine_path=STRING,
)

# External inputs.
ARCHIVE_FILE = struct(file_id=LONG, archive_date=DATE, body=STRING)
FAULT_REPORT = struct(
    fault_id=LONG,
    sensor_id=LONG,
    kind=STRING,
    started_at=TIMESTAMP_NTZ,
    ended_at=TIMESTAMP_NTZ,
)
PATH_SEGMENT = struct(
    segment_id=LONG,
    from_node=LONG,
    from_latitude=COORDINATE,
    from_longitude=COORDINATE,
    to_node=LONG,
    to_latitude=COORDINATE,
    to_longitude=COORDINATE,
    length_m=INT,
)
ROUTE_REQUEST = struct(
    request_id=LONG,
    start_node=LONG,
    start_latitude=COORDINATE,
    start_longitude=COORDINATE,
    reach_m=INT,
)

STAR_TABLES = {
    "dim_date": DIM_DATE,
    "dim_pollutant": DIM_POLLUTANT,
    "dim_sensor": DIM_SENSOR,
    "dim_location": DIM_LOCATION,
    "fact_measurement": FACT_MEASUREMENT,
}
LOG_TABLES = {"ingestion_log": INGESTION_LOG, "quality_log": QUALITY_LOG}
BACKLOG_TABLES = {
    "feed_payloads": FEED_PAYLOAD,
    "feed_runs": FEED_RUN,
    "feed_readings": FEED_READING,
    "silver_measurements": MEASUREMENT,
    "quarantined_measurements": QUARANTINED_MEASUREMENT,
}
LAKE_TABLES = {**STAR_TABLES, **LOG_TABLES, **BACKLOG_TABLES}
EXTERNAL_TABLES = {
    "archive_files": ARCHIVE_FILE,
    "sensor_faults": FAULT_REPORT,
    "path_segments": PATH_SEGMENT,
    "route_requests": ROUTE_REQUEST,
}
ALL_TABLES = {**LAKE_TABLES, **EXTERNAL_TABLES}
