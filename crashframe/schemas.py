"""Declared schemas and column lists of the raw and cleaned crash tables.

Raw feeds arrive as text, so every raw column is a nullable string; cleaning
casts them to the types declared here. Declaring each schema once keeps CSV
round trips and streaming sources from ever inferring types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Raw city feed: the header names lower-cased with "_" for each space, in
# delivered header order.
NYC_RAW_COLUMNS = [
    "crash_date",
    "crash_time",
    "borough",
    "zip_code",
    "latitude",
    "longitude",
    "location",
    "on_street_name",
    "off_street_name",
    "cross_street_name",
    "number_of_persons_injured",
    "number_of_persons_killed",
    "number_of_pedestrians_injured",
    "number_of_pedestrians_killed",
    "number_of_cyclist_injured",
    "number_of_cyclist_killed",
    "number_of_motorist_injured",
    "number_of_motorist_killed",
    "contributing_factor_vehicle_1",
    "contributing_factor_vehicle_2",
    "contributing_factor_vehicle_3",
    "contributing_factor_vehicle_4",
    "contributing_factor_vehicle_5",
    "collision_id",
    "vehicle_type_code_1",
    "vehicle_type_code_2",
    "vehicle_type_code_3",
    "vehicle_type_code_4",
    "vehicle_type_code_5",
]

NYC_COUNT_COLUMNS = [c for c in NYC_RAW_COLUMNS if c.startswith("number_of_")]
NYC_INJURED_COLUMNS = [c for c in NYC_COUNT_COLUMNS if c.endswith("_injured")]
NYC_KILLED_COLUMNS = [c for c in NYC_COUNT_COLUMNS if c.endswith("_killed")]
NYC_FACTOR_COLUMNS = [f"contributing_factor_vehicle_{i}" for i in range(1, 6)]
NYC_VEHICLE_COLUMNS = [f"vehicle_type_code_{i}" for i in range(1, 6)]
NYC_NAME_COLUMNS = ["borough", "on_street_name", "off_street_name", "cross_street_name"]
# Category columns whose NULL is filled with the missing marker.
NYC_FILLED_COLUMNS = NYC_NAME_COLUMNS + NYC_FACTOR_COLUMNS + NYC_VEHICLE_COLUMNS

MISSING_MARKER = "-"

NYC_RAW_SCHEMA = StructType([StructField(c, StringType(), True) for c in NYC_RAW_COLUMNS])

# Raw national feed: headerless, so columns are named by position.
SRB_RAW_COLUMNS = [f"_c{i}" for i in range(9)]
SRB_RAW_SCHEMA = StructType([StructField(c, StringType(), True) for c in SRB_RAW_COLUMNS])

# Delivered CSV files, one row per physical line.
FEED_LINES_SCHEMA = StructType(
    [
        StructField("file_name", StringType(), True),
        StructField("line_no", LongType(), True),
        StructField("line", StringType(), True),
    ]
)

# Domain names of the positional national columns.
SRB_COLUMN_NAMES = {
    "_c0": "id",
    "_c1": "policijska_uprava",
    "_c2": "opstina",
    "_c3": "crash_date",
    "_c4": "longitude",
    "_c5": "latitude",
    "_c6": "damage",
    "_c7": "broj_vozila",
    "_c8": "descr",
}


def _nyc_clean_type(name: str):
    if name == "crash_date":
        return DateType()
    if name in ("latitude", "longitude"):
        return FloatType()
    if name in NYC_COUNT_COLUMNS:
        return IntegerType()
    if name == "collision_id":
        return LongType()
    return StringType()


NYC_CLEAN_SCHEMA = StructType(
    [StructField(c, _nyc_clean_type(c), True) for c in NYC_RAW_COLUMNS if c != "zip_code"]
    + [
        StructField("timestamp", TimestampNTZType(), True),
        StructField("Total_fatalities", IntegerType(), True),
        StructField("Total_injuries", IntegerType(), True),
    ]
)
NYC_CLEAN_COLUMNS = NYC_CLEAN_SCHEMA.fieldNames()

SRB_CLEAN_SCHEMA = StructType(
    [
        StructField("id", LongType(), True),
        StructField("policijska_uprava", StringType(), True),
        StructField("opstina", StringType(), True),
        StructField("crash_date", DateType(), True),
        StructField("longitude", FloatType(), True),
        StructField("latitude", FloatType(), True),
        StructField("damage", StringType(), True),
        StructField("broj_vozila", StringType(), True),
        StructField("timestamp", TimestampNTZType(), True),
    ]
)
SRB_CLEAN_COLUMNS = SRB_CLEAN_SCHEMA.fieldNames()

# Category values of the national feed, as delivered.
SRB_DAMAGE_ONLY = "Samo materijalna šteta"
SRB_INJURED = "Sa povređenim"
SRB_KILLED = "Sa poginulim"
SRB_TWO_OR_MORE_VEHICLES = "Najmanje dva vozila"
SRB_SINGLE_VEHICLE = "Jedno vozilo"
SRB_PARKED_VEHICLE = "Parkirano vozilo"
SRB_PEDESTRIAN = "Pešak"

# Contributing factors that the alcohol-or-drugs claim names.
NYC_ALCOHOL_OR_DRUG_FACTORS = ["Alcohol Involvement", "Drugs (illegal)"]

# Region tags used when the two feeds are stacked.
NYC = "nyc"
SRB = "srb"
