"""Declared schemas of the input tables and the column roles of the study."""

from __future__ import annotations

from pyspark.sql import types as T

_L, _D, _S = T.LongType(), T.DoubleType(), T.StringType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


FLIGHTS_SCHEMA = _struct(
    ("RECORD_ID", _L), ("YEAR", _L), ("MONTH", _L), ("DAY", _L), ("DAY_OF_WEEK", _L),
    ("AIRLINE", _S), ("FLIGHT_NUMBER", _L), ("TAIL_NUMBER", _S),
    ("ORIGIN_AIRPORT", _S), ("DESTINATION_AIRPORT", _S),
    ("SCHEDULED_DEPARTURE", _L), ("DEPARTURE_TIME", _D), ("DEPARTURE_DELAY", _D),
    ("TAXI_OUT", _D), ("WHEELS_OFF", _D), ("SCHEDULED_TIME", _D), ("ELAPSED_TIME", _D),
    ("AIR_TIME", _D), ("DISTANCE", _L), ("WHEELS_ON", _D), ("TAXI_IN", _D),
    ("SCHEDULED_ARRIVAL", _L), ("ARRIVAL_TIME", _D), ("ARRIVAL_DELAY", _D),
    ("DIVERTED", _L), ("CANCELLED", _L), ("CANCELLATION_REASON", _S),
    ("AIR_SYSTEM_DELAY", _D), ("SECURITY_DELAY", _D), ("AIRLINE_DELAY", _D),
    ("LATE_AIRCRAFT_DELAY", _D), ("WEATHER_DELAY", _D),
)

AIRLINES_SCHEMA = _struct(("IATA_CODE", _S), ("AIRLINE", _S))

AIRPORTS_SCHEMA = _struct(
    ("IATA_CODE", _S), ("AIRPORT", _S), ("CITY", _S), ("STATE", _S), ("COUNTRY", _S),
    ("LATITUDE", _D), ("LONGITUDE", _D),
)

SCHEDULE_SCHEMA = _struct(
    ("SCHEDULE_ID", _L), ("YEAR", _L), ("MONTH", _L), ("DAY", _L), ("DAY_OF_WEEK", _L),
    ("AIRLINE", _S), ("FLIGHT_NUMBER", _L), ("TAIL_NUMBER", _S),
    ("ORIGIN_AIRPORT", _S), ("DESTINATION_AIRPORT", _S),
    ("SCHEDULED_DEPARTURE", _L), ("SCHEDULED_ARRIVAL", _L), ("SCHEDULED_TIME", _D),
    ("DISTANCE", _L),
)

TABLE_SCHEMAS = {
    "flights": FLIGHTS_SCHEMA,
    "airlines": AIRLINES_SCHEMA,
    "airports": AIRPORTS_SCHEMA,
    "flight_schedule": SCHEDULE_SCHEMA,
}

# Study parameters: split seed and test share, delay threshold in minutes
# (a flight is late when strictly above it), minimum group size for rankings
# and the default number of export rows for a quick run.
RANDOM_SEED = 42
TEST_SHARE = 0.25
DELAY_THRESHOLD = 15
MIN_GROUP_FLIGHTS = 1000
DEFAULT_ROW_LIMIT = 250_000

LABEL = "IS_DELAYED"
RECORD_KEY = "RECORD_ID"

# Columns known only after departure; none of them may feed a model.
LEAKAGE_COLUMNS = [
    "ARRIVAL_DELAY", "ARRIVAL_TIME", "ELAPSED_TIME", "AIR_TIME", "TAXI_IN", "WHEELS_ON",
    "AIR_SYSTEM_DELAY", "SECURITY_DELAY", "AIRLINE_DELAY", "LATE_AIRCRAFT_DELAY",
    "WEATHER_DELAY", "CANCELLATION_REASON", "DEPARTURE_TIME", "DEPARTURE_DELAY",
    "TAXI_OUT", "WHEELS_OFF",
]

# Pre-departure model inputs, numeric block then categorical block.
NUMERIC_FEATURES = [
    "MONTH", "DAY", "DAY_OF_WEEK", "SCHEDULED_DEPARTURE_MINUTES",
    "SCHEDULED_ARRIVAL_MINUTES", "SCHEDULED_TIME", "DISTANCE",
]
CATEGORICAL_FEATURES = [
    "AIRLINE", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "DEPARTURE_PERIOD",
    "DISTANCE_CATEGORY", "IS_BUSY_ROUTE",
]
MODEL_FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES

# Delay cause columns (minutes of arrival delay per cause).
CAUSE_COLUMNS = [
    "AIR_SYSTEM_DELAY", "SECURITY_DELAY", "AIRLINE_DELAY", "LATE_AIRCRAFT_DELAY",
    "WEATHER_DELAY",
]

# Columns kept for analysis only in the missing-value plan.
EDA_ONLY_COLUMNS = CAUSE_COLUMNS + ["CANCELLATION_REASON"]

# Airport operating measures used for clustering.
CLUSTER_FEATURES = [
    "total_flights", "avg_arrival_delay", "delayed_rate", "avg_distance", "cancelled_rate",
    "destinations_served", "morning_delay_rate", "afternoon_delay_rate", "night_delay_rate",
]

# Added by the modeling step, in this order.
DERIVED_COLUMNS = [
    "ROUTE", "SCHEDULED_DEPARTURE_MINUTES", "SCHEDULED_ARRIVAL_MINUTES", "DEPARTURE_PERIOD",
    "DISTANCE_CATEGORY", LABEL, "IS_BUSY_ROUTE",
]
