"""Column lists and types of every table the jobs read or write.

Types are the warehouse's: counts and codes as int, money and distance as
double, wall-clock times as ``timestamp_ntz``. Order matters: written tables
keep these orders.
"""

from __future__ import annotations

from pyspark.sql import types as T

INT = T.IntegerType()
LONG = T.LongType()
DOUBLE = T.DoubleType()
STRING = T.StringType()
TS = T.TimestampNTZType()
DATE = T.DateType()
BOOL = T.BooleanType()

SERVICES = ("yellow", "green")

# Zone lookup, after lower-casing the file's header.
ZONE_COLUMNS = [("locationid", INT), ("borough", STRING), ("zone", STRING), ("service_zone", STRING)]

# Lineage columns that precede the trip columns in both raw tables.
LINEAGE_COLUMNS = [("run_id", STRING), ("service_type", STRING), ("source_year", INT),
                   ("source_month", INT), ("ingested_at_utc", STRING), ("source_path", STRING)]

YELLOW_TRIP_COLUMNS = [
    ("vendorid", INT), ("tpep_pickup_datetime", TS), ("tpep_dropoff_datetime", TS),
    ("passenger_count", INT), ("trip_distance", DOUBLE), ("ratecodeid", INT),
    ("store_and_fwd_flag", STRING), ("pulocationid", INT), ("dolocationid", INT),
    ("payment_type", INT), ("fare_amount", DOUBLE), ("extra", DOUBLE), ("mta_tax", DOUBLE),
    ("tip_amount", DOUBLE), ("tolls_amount", DOUBLE), ("improvement_surcharge", DOUBLE),
    ("total_amount", DOUBLE), ("congestion_surcharge", DOUBLE), ("airport_fee", DOUBLE),
    ("cbd_congestion_fee", DOUBLE),
]

GREEN_TRIP_COLUMNS = [
    ("vendorid", INT), ("lpep_pickup_datetime", TS), ("lpep_dropoff_datetime", TS),
    ("store_and_fwd_flag", STRING), ("ratecodeid", INT), ("pulocationid", INT),
    ("dolocationid", INT), ("passenger_count", INT), ("trip_distance", DOUBLE),
    ("fare_amount", DOUBLE), ("extra", DOUBLE), ("mta_tax", DOUBLE), ("tip_amount", DOUBLE),
    ("tolls_amount", DOUBLE), ("ehail_fee", INT), ("improvement_surcharge", DOUBLE),
    ("total_amount", DOUBLE), ("payment_type", INT), ("trip_type", DOUBLE),
    ("congestion_surcharge", DOUBLE), ("cbd_congestion_fee", DOUBLE),
]

TRIP_COLUMNS = {"yellow": YELLOW_TRIP_COLUMNS, "green": GREEN_TRIP_COLUMNS}

# Columns a monthly file may lack; they load as typed NULLs.
OPTIONAL_COLUMNS = {"yellow": ("airport_fee", "cbd_congestion_fee"), "green": ("cbd_congestion_fee",)}

# Spellings of the airport fee seen in the monthly files, all loaded as airport_fee.
AIRPORT_FEE_SPELLINGS = ("airport_fee", "Airport_fee", "AIRPORT_FEE")

# Pickup and drop-off time columns per service.
TIME_COLUMNS = {"yellow": ("tpep_pickup_datetime", "tpep_dropoff_datetime"),
                "green": ("lpep_pickup_datetime", "lpep_dropoff_datetime")}

OBT_COLUMNS = [
    ("trip_id", STRING), ("partition_year", INT), ("partition_month", INT),
    ("pickup_datetime", TS), ("dropoff_datetime", TS), ("pickup_date", DATE), ("pickup_hour", INT),
    ("dropoff_date", DATE), ("dropoff_hour", INT), ("day_of_week", INT), ("month", INT), ("year", INT),
    ("is_rush_hour", BOOL), ("is_weekend", BOOL),
    ("pu_location_id", INT), ("pu_zone", STRING), ("pu_borough", STRING),
    ("do_location_id", INT), ("do_zone", STRING), ("do_borough", STRING),
    ("service_type", STRING), ("vendor_id", INT), ("vendor_name", STRING),
    ("rate_code_id", INT), ("rate_code_desc", STRING), ("payment_type", INT),
    ("payment_type_desc", STRING), ("trip_type", INT),
    ("passenger_count", INT), ("trip_distance", DOUBLE), ("store_and_fwd_flag", STRING),
    ("fare_amount", DOUBLE), ("extra", DOUBLE), ("mta_tax", DOUBLE), ("tip_amount", DOUBLE),
    ("tolls_amount", DOUBLE), ("improvement_surcharge", DOUBLE), ("congestion_surcharge", DOUBLE),
    ("airport_fee", DOUBLE), ("total_amount", DOUBLE),
    ("trip_duration_min", DOUBLE), ("avg_speed_mph", DOUBLE), ("tip_pct", DOUBLE),
    ("run_id", STRING), ("ingested_at_utc", TS), ("source_service", STRING),
    ("source_year", INT), ("source_month", INT), ("obt_created_at", TS),
]

OBT_PARTITION_COLUMNS = ("partition_year", "partition_month", "service_type")
RAW_PARTITION_COLUMNS = ("source_year", "source_month")

# The modelling frame: target, eight numeric and five categorical features.
TARGET = "total_amount"
NUMERIC_FEATURES = ("trip_distance", "passenger_count", "pickup_hour", "day_of_week",
                    "month", "year", "is_weekend", "is_rush_hour")
CATEGORICAL_FEATURES = ("service_type", "vendor_id", "rate_code_desc", "pu_borough", "pu_zone")
FRAME_COLUMNS = [
    ("total_amount", DOUBLE), ("trip_distance", DOUBLE), ("passenger_count", INT),
    ("pickup_hour", INT), ("day_of_week", INT), ("month", INT), ("year", INT),
    ("is_weekend", INT), ("is_rush_hour", INT), ("service_type", STRING), ("vendor_id", INT),
    ("rate_code_desc", STRING), ("pu_borough", STRING), ("pu_zone", STRING),
]
FRAME_NAMES = [n for n, _ in FRAME_COLUMNS]


def struct(columns) -> T.StructType:
    """A StructType from (name, type) pairs."""
    return T.StructType([T.StructField(n, t, True) for n, t in columns])


def raw_columns(service: str):
    """Lineage plus trip columns of a raw table."""
    return LINEAGE_COLUMNS + TRIP_COLUMNS[service]
