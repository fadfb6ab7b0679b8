"""Schemas of the tables shared between jobs."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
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

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TEXT = StringType()
BYTES = BinaryType()
INSTANT = TimestampType()
DATE = DateType()


def build_schema(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of `bases` followed by `fields`, all nullable."""
    inherited = {field.name: field.dataType for base in bases for field in base}
    return StructType(
        [
            StructField(name, data_type)
            for name, data_type in (inherited | fields).items()
        ]
    )


REQUIRED_FIELDS = ("event_type", "timestamp")
LAKE_PARTITION_COLUMNS = ("event_type", "year", "month", "day")

AUDIT_SCHEMA = build_schema(processing_id=TEXT, processed_at=INSTANT)
DATE_PARTS_SCHEMA = build_schema(year=INT, month=INT, day=INT)

# Default lake schema, used unless a catalog table overrides it.
EVENT_SCHEMA = build_schema(
    build_schema(
        event_id=BIGINT,
        timestamp=INSTANT,
        user_id=BIGINT,
        device_id=BIGINT,
        value=DOUBLE,
        campaign=TEXT,
    ),
    build_schema(AUDIT_SCHEMA, event_type=TEXT),
    DATE_PARTS_SCHEMA,
)

PUSHED_BATCH_SCHEMA = build_schema(
    batch_id=BIGINT,
    received_at=INSTANT,
    records=ArrayType(
        build_schema(kinesis=build_schema(partition_key=TEXT, data=TEXT))
    ),
)
RAW_EVENT_SCHEMA = build_schema(line=TEXT, raw_type=TEXT)
LANDING_SCHEMA = build_schema(batch_id=BIGINT, position=INT, route=TEXT, raw_type=TEXT)
DEAD_LETTER_SCHEMA = build_schema(
    batch_id=BIGINT,
    position=INT,
    received_at=INSTANT,
    route=TEXT,
    reason=TEXT,
    payload=TEXT,
)

RAW_LINE_SCHEMA = build_schema(
    object_key=TEXT, line_id=BIGINT, landed_at=INSTANT, line=TEXT
)
QUARANTINED_LINE_SCHEMA = build_schema(
    RAW_LINE_SCHEMA, AUDIT_SCHEMA, reason=TEXT, event_type=TEXT, timestamp=TEXT
)

STREAM_POSITION_SCHEMA = build_schema(shard=INT, sequence_no=BIGINT, arrived_at=INSTANT)
STREAM_MESSAGE_SCHEMA = build_schema(
    STREAM_POSITION_SCHEMA, partition_key=TEXT, payload=BYTES
)
UNDECODABLE_MESSAGE_SCHEMA = build_schema(STREAM_MESSAGE_SCHEMA, reason=TEXT)
REQUEST_POSITION_SCHEMA = build_schema(object_key=TEXT, position=INT)
OUTGOING_MESSAGE_SCHEMA = build_schema(
    key=TEXT,
    value=BYTES,
    origin=STREAM_POSITION_SCHEMA,
    request=REQUEST_POSITION_SCHEMA,
)
UNSENT_MESSAGE_SCHEMA = build_schema(key=TEXT, body=TEXT, reason=TEXT)

# Schema of an uploaded purchases file, using normalized column names.
PURCHASE_SCHEMA = build_schema(
    event_id=BIGINT,
    user_id=BIGINT,
    date=INSTANT,
    quantity=BIGINT,
    price=DOUBLE,
    note=TEXT,
    promo__code=TEXT,
)
NOTICE_SCHEMA = build_schema(
    object_key=TEXT,
    parquet_key=TEXT,
    subject=TEXT,
    message=TEXT,
    rows_read=BIGINT,
    uploaded_at=INSTANT,
)
