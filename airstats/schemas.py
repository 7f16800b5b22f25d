"""Column names and schemas for the input data and for the statistics at each pipeline stage."""

from pyspark.sql.types import (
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

# Header names of the flight file columns used to compute the statistics.
FLIGHT_FILE_COLUMNS = ("FlightDate", "Origin", "Cancelled", "Diverted", "DepDel15")

# Statistics columns. Order matters because handover files are read by position.
STATS_KEY = ("airport", "date")
COUNTS = ("total_flights", "total_delays", "total_cancellations", "total_diversions")
PERCENTAGES = ("delay_percentage", "cancellation_percentage", "diversion_percentage")
MEASURES = COUNTS + PERCENTAGES
STATS_COLUMNS = STATS_KEY + MEASURES

# Maps each percentage column to its numerator. The denominator is always total_flights.
PERCENTAGE_TO_COUNT = dict(zip(PERCENTAGES, COUNTS[1:]))

# Maximum length of the warehouse table's airport column, in characters.
AIRPORT_WIDTH = 3

DATE_FORMAT = "yyyy-MM-dd"


def quote_identifier(name: str) -> str:
    """Backtick-quote a column name so that Spark treats special characters literally."""
    return "`" + name.replace("`", "``") + "`"


def schema_of(**columns: DataType) -> StructType:
    """Build a schema from the given columns, all nullable."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``schema`` with the given columns appended."""
    return StructType(schema.fields + schema_of(**columns).fields)


def project_schema(schema: StructType, *names: str) -> StructType:
    """Return a schema containing only the named columns of ``schema``."""
    return StructType([schema[name] for name in names])


def _stats_schema(count_type: DataType, percentage_type: DataType) -> StructType:
    measure_types = dict.fromkeys(COUNTS, count_type) | dict.fromkeys(
        PERCENTAGES, percentage_type
    )
    return schema_of(airport=StringType(), date=DateType(), **measure_types)


# Statistics schemas for the computed results, the CSV handover files, the warehouse table and staging.
COMPUTED_SCHEMA = _stats_schema(LongType(), DoubleType())
HANDOVER_SCHEMA = _stats_schema(IntegerType(), DoubleType())
WAREHOUSE_SCHEMA = _stats_schema(IntegerType(), DecimalType(5, 2))
STAGED_SCHEMA = extend_schema(COMPUTED_SCHEMA, run_id=LongType())

# SQL column definitions for the warehouse table. There is no primary key constraint, so that appends
# can insert duplicate keys.
WAREHOUSE_SQL_TYPES = {
    "airport": f"VARCHAR({AIRPORT_WIDTH}) NOT NULL",
    "date": "DATE NOT NULL",
    **dict.fromkeys(COUNTS, "INTEGER"),
    **dict.fromkeys(PERCENTAGES, "DECIMAL(5,2)"),
}

# A raw flight record. Rows with the same record_id are duplicates, and the flag strings are not normalized.
FLIGHT_SCHEMA = schema_of(
    record_id=LongType(),
    flightdate=DateType(),
    airline=StringType(),
    flight_number=LongType(),
    tail_number=StringType(),
    origin=StringType(),
    dest=StringType(),
    sched_dep=TimestampNTZType(),
    sched_arr=TimestampNTZType(),
    distance=IntegerType(),
    dep_delay=IntegerType(),
    arr_delay=IntegerType(),
    cancelled=StringType(),
    diverted=StringType(),
    depdel15=DoubleType(),
    remark=StringType(),
    reported_at=TimestampNTZType(),
)

# A status feed message. Rows with the same message_id are duplicates, and the payload is expected to be JSON.
MESSAGE_SCHEMA = schema_of(
    message_id=LongType(),
    flight_id=LongType(),
    event_type=StringType(),
    event_time=TimestampNTZType(),
    published_at=TimestampNTZType(),
    payload=StringType(),
)
