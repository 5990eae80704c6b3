"""Input table schemas and the column groups used by the jobs."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
TEXT = StringType()
NUMBER = DoubleType()
TIME = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# A green trip record, in the column order of the source CSV files.
GREEN_TRIP = _build_schema(
    vendor=TEXT,
    lpep_pickup_datetime=TIME,
    lpep_dropoff_datetime=TIME,
    store_and_fwd_flag=TEXT,
    rate_type=TEXT,
    pu_location=TEXT,
    do_location=TEXT,
    passenger_count=NUMBER,
    trip_distance=NUMBER,
    fare_amount=NUMBER,
    extra=NUMBER,
    mta_tax=NUMBER,
    tip_amount=NUMBER,
    tolls_amount=NUMBER,
    ehail_fee=NUMBER,
    improvement_surcharge=NUMBER,
    total_amount=NUMBER,
    payment_type=TEXT,
    trip_type=TEXT,
    congestion_surcharge=NUMBER,
)

# The row's position in the source data. Unique and non-null, but not a business key for the trip.
ROW_ID = "row_id"
GREEN_TRIPS = StructType([StructField(ROW_ID, ID), *GREEN_TRIP])

YELLOW_TRIPS = _build_schema(
    vendor=TEXT,
    tpep_pickup_datetime=TIME,
    tpep_dropoff_datetime=TIME,
    passenger_count=NUMBER,
    trip_distance=NUMBER,
    rate_type=TEXT,
    store_and_fwd_flag=TEXT,
    pu_location=TEXT,
    do_location=TEXT,
    payment_type=TEXT,
    fare_amount=NUMBER,
    extra=NUMBER,
    mta_tax=NUMBER,
    tip_amount=NUMBER,
    tolls_amount=NUMBER,
    improvement_surcharge=NUMBER,
    total_amount=NUMBER,
    congestion_surcharge=NUMBER,
)

CSV_LINES = _build_schema(line_id=ID, file_name=TEXT, line_no=ID, line_text=TEXT)
CSV_FILES = _build_schema(file_id=ID, file_name=TEXT, content=TEXT)
COORDINATES = _build_schema(location=TEXT, latitude=NUMBER, longitude=NUMBER)
LOCATION_CACHE = StructType([StructField("entry_id", ID), *COORDINATES])
GEOCODER_REPLIES = _build_schema(
    reply_id=ID, address=TEXT, http_status=IntegerType(), body=TEXT
)

GREEN_PICKUP = "lpep_pickup_datetime"
GREEN_DROPOFF = "lpep_dropoff_datetime"
YELLOW_PICKUP = "tpep_pickup_datetime"
YELLOW_DROPOFF = "tpep_dropoff_datetime"
ROUTE_KEY = ("pu_location", "do_location")

# Business keys: records that match on these columns are the same trip, even if billed differently.
GREEN_TRIP_KEY = (GREEN_PICKUP, GREEN_DROPOFF, *ROUTE_KEY, "trip_distance")
YELLOW_TRIP_KEY = (YELLOW_PICKUP, YELLOW_DROPOFF, *ROUTE_KEY, "trip_distance")

GREEN_COLUMNS = tuple(GREEN_TRIP.names)
GREEN_MEASURES = tuple(field.name for field in GREEN_TRIP if field.dataType == NUMBER)
