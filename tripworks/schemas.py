"""Declared schemas of the trip, zone and user tables.

Raw trip layouts keep the source spelling; the staged, fact and mart
schemas are the canonical model (lower-case names, bigint ids,
decimal(38,9) money).
"""

from __future__ import annotations

from pyspark.sql.types import StructType

#: Money and distance in the staged model.
MONEY = "decimal(38,9)"

YELLOW_DDL = (
    "VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count int, trip_distance double, RatecodeID int, store_and_fwd_flag string, "
    "PULocationID int, DOLocationID int, payment_type int, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
    "total_amount double, congestion_surcharge double"
)

GREEN_DDL = (
    "VendorID int, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
    "store_and_fwd_flag string, RatecodeID int, PULocationID int, DOLocationID int, "
    "passenger_count int, trip_distance double, fare_amount double, extra double, mta_tax double, "
    "tip_amount double, tolls_amount double, ehail_fee double, improvement_surcharge double, "
    "total_amount double, payment_type int, trip_type int, congestion_surcharge double"
)

FHV_DDL = (
    "dispatching_base_num string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
    "PULocationID bigint, DOLocationID bigint, SR_Flag bigint, Affiliated_base_number string"
)

HVFHV_DDL = (
    "hvfhs_license_num string, dispatching_base_num string, pickup_datetime timestamp_ntz, "
    "dropoff_datetime timestamp_ntz, PULocationID int, DOLocationID int, SR_Flag string"
)

ZONES_DDL = "LocationID bigint, Borough string, Zone string, service_zone string"

STAGED_DDL = (
    "tripid string, vendorid bigint, ratecodeid bigint, pickup_locationid bigint, "
    "dropoff_locationid bigint, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
    "store_and_fwd_flag string, passenger_count bigint, trip_distance decimal(38,9), "
    "trip_type bigint, fare_amount decimal(38,9), extra decimal(38,9), mta_tax decimal(38,9), "
    "tip_amount decimal(38,9), tolls_amount decimal(38,9), ehail_fee decimal(38,9), "
    "improvement_surcharge decimal(38,9), total_amount decimal(38,9), payment_type bigint, "
    "payment_type_description string"
)

MART_DDL = (
    "revenue_zone string, revenue_month timestamp_ntz, service_type string, "
    "revenue_monthly_fare decimal(38,9), revenue_monthly_extra decimal(38,9), "
    "revenue_monthly_mta_tax decimal(38,9), revenue_monthly_tip_amount decimal(38,9), "
    "revenue_monthly_tolls_amount decimal(38,9), revenue_monthly_ehail_fee decimal(38,9), "
    "revenue_monthly_improvement_surcharge decimal(38,9), "
    "revenue_monthly_total_amount decimal(38,9), total_monthly_trips bigint, "
    "avg_monthly_passenger_count double, avg_monthly_trip_distance decimal(38,13)"
)

#: The twelve text fields a consumer stores for one user.
USER_FIELDS = [
    "id", "first_name", "last_name", "gender", "address", "post_code", "email",
    "username", "dob", "registered_date", "phone", "picture",
]

USER_MESSAGE_DDL = ", ".join(f"{name} string" for name in USER_FIELDS)


def schema(ddl: str) -> StructType:
    """Parse a DDL column list into a StructType."""
    return StructType.fromDDL(ddl)


def columns(ddl: str) -> list[tuple[str, str]]:
    """(name, type) pairs of a flat DDL column list, without a Spark session."""
    pairs, depth, start = [], 0, 0
    for i, ch in enumerate(ddl + ","):
        if ch in "(<":
            depth += 1
        elif ch in ")>":
            depth -= 1
        elif ch == "," and depth == 0:
            name, _, type_ = ddl[start:i].strip().partition(" ")
            pairs.append((name, type_.strip()))
            start = i + 1
    return pairs


def column_names(ddl: str) -> list[str]:
    """Column names of a DDL column list, in declared order."""
    return [name for name, _ in columns(ddl)]
