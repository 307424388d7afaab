"""Schemas of the fleet's tables. Columns missing from a source are read as null."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
STRINGS = ArrayType(STRING)
TIMESTAMP = TimestampType()

DEVICE_DAY = ("topic", "report_date")

OUTPUT_COUNTER = "energy_today_ac"
IMPORT_COUNTER = "energy_exp_in"
EXPORT_COUNTER = "energy_exp_out"
GRID_COUNTERS = (IMPORT_COUNTER, EXPORT_COUNTER)
COUNTERS = (OUTPUT_COUNTER, *GRID_COUNTERS)
MEASURES = (
    "pac",
    "ct_power",
    "pv1_power",
    EXPORT_COUNTER,
    IMPORT_COUNTER,
    OUTPUT_COUNTER,
)

# The four measured energy columns and the six report totals derived from them.
ENERGIES = ("pv_wh", "op_wh", "grid_to_load_wh", "pv_to_grid_wh")
TOTALS = (
    "pv_kwh",
    "op_kwh",
    "grid_to_load_kwh",
    "pv_to_grid_kwh",
    "pv_to_load_kwh",
    "total_load_kwh",
)
MEASURE_TYPES = dict.fromkeys(MEASURES, DOUBLE)
TOTAL_TYPES = dict.fromkeys(TOTALS, DOUBLE)


def schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema by appending nullable ``columns`` to the fields of ``base``."""
    new_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType([*(base or ()), *new_fields])


TELEMETRY = schema(
    reading_id=LONG,
    topic=STRING,
    created_at=TIMESTAMP,
    received_at=TIMESTAMP,
    **MEASURE_TYPES,
)

TELEMETRY_DOCS = schema(message_id=LONG, received_at=TIMESTAMP, body=STRING)

TYPED_MESSAGES = schema(
    message_id=LONG,
    received_at=TIMESTAMP,
    topic=STRING,
    created_at=TIMESTAMP,
    **MEASURE_TYPES,
)

QUARANTINED_MESSAGES = schema(TELEMETRY_DOCS, outcome=STRING)

QUARANTINED_READINGS = schema(TELEMETRY, reasons=STRINGS)

REPORT_READINGS = schema(
    reading_id=LONG,
    topic=STRING,
    created_at=TIMESTAMP,
    report_date=DATE,
    **dict.fromkeys(("pv1_power", *COUNTERS), DOUBLE),
)

REPORT = schema(topic=STRING, report_date=DATE, **TOTAL_TYPES)

METRIC_RECORD = schema(
    REPORT,
    solar_flag=STRING,
    insert_datetime=TIMESTAMP,
    record_type=STRING,
    record_key=STRING,
)

DAILY_METRICS = schema(METRIC_RECORD, metric_id=LONG)

METRIC_BATCHES = schema(METRIC_RECORD, batch_id=LONG, note=STRING)

RUN_LOG = schema(
    log_id=LONG,
    starttime=TIMESTAMP,
    endtime=TIMESTAMP,
    shape=STRING,
    record_type=STRING,
    status=STRING,
    error_text=STRING,
    run_time=DOUBLE,
    insert_datetime=TIMESTAMP,
)

PENDING_LOGS = schema(
    entry_id=LONG,
    starttime=STRING,
    endtime=STRING,
    shape=STRING,
    record_type=STRING,
    status=STRING,
    error_text=STRING,
    run_time=DOUBLE,
    insert_datetime=STRING,
)

DEVICES = schema(
    topic=STRING,
    model_name=STRING,
    district=STRING,
    capacity_kw=DOUBLE,
    commissioned_on=DATE,
    replaces_topic=STRING,
)

INSPECTIONS = schema(
    inspection_id=LONG,
    topic=STRING,
    local_date=DATE,
    finding=STRING,
    closed_at=TIMESTAMP,
)

RUN_WRITES = schema(write_id=LONG, log_id=LONG, record_keys=STRINGS)

SCHEMAS_BY_TABLE = {
    "telemetry": TELEMETRY,
    "telemetry_docs": TELEMETRY_DOCS,
    "daily_metrics": DAILY_METRICS,
    "metric_batches": METRIC_BATCHES,
    "run_log": RUN_LOG,
    "pending_logs": PENDING_LOGS,
    "devices": DEVICES,
    "inspections": INSPECTIONS,
    "run_writes": RUN_WRITES,
}
