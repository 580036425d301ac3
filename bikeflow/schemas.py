"""Column layouts shared by every stage of the pipeline."""

from __future__ import annotations

from pyspark.sql import types as T

# The 13 columns of a raw trip CSV, in the published layout order.
TRIP_COLUMNS = (
    "ride_id",
    "rideable_type",
    "started_at",
    "ended_at",
    "start_station_id",
    "end_station_id",
    "start_station_name",
    "end_station_name",
    "start_lat",
    "start_lng",
    "end_lat",
    "end_lng",
    "member_casual",
)

# Raw trip columns that are read as numbers; every other raw column stays text.
COORDINATE_COLUMNS = ("start_lat", "start_lng", "end_lat", "end_lng")

# Field values that a CSV reader turns into null (besides the empty field).
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None", "<NA>")


def _field(name: str) -> T.StructField:
    kind = T.DoubleType() if name in COORDINATE_COLUMNS else T.StringType()
    return T.StructField(name, kind, True)


RAW_TRIP = T.StructType([_field(c) for c in TRIP_COLUMNS])

RAW_SNAPSHOT = T.StructType(RAW_TRIP.fields + [T.StructField("source_period", T.StringType(), True)])

RAW_HISTORY = T.StructType(
    RAW_TRIP.fields
    + [
        T.StructField("month", T.TimestampNTZType(), True),
        T.StructField("city", T.StringType(), True),
    ]
)

# Raw history rows that keep their source member and position.
DECODED_MEMBER_ROWS = T.StructType(
    [
        T.StructField("object_key", T.StringType(), True),
        T.StructField("member_index", T.IntegerType(), True),
        T.StructField("record_number", T.LongType(), True),
    ]
    + RAW_HISTORY.fields
)

STAGED_COLUMNS = (
    "ride_id",
    "start_station_id",
    "end_station_id",
    "started_at",
    "ended_at",
    "ride_duration_seconds",
    "bike_type",
    "rider_type",
    "start_station_name",
    "end_station_name",
    "start_lat",
    "start_lng",
    "end_lat",
    "end_lng",
    "source_period",
)

STATION_DIMENSION_COLUMNS = (
    "station_id",
    "station_name",
    "latitude",
    "longitude",
    "total_appearances",
    "times_as_start",
    "times_as_end",
    "first_seen_at",
    "last_seen_at",
)

# Accepted values of the two categorical trip columns.
RIDER_TYPES = ("member", "casual")
BIKE_TYPES = ("classic_bike", "electric_bike")

CITIES = ("NYC", "Jersey City")
