"""Table layouts and fixed vocabularies of the traffic-stop ledger."""

from __future__ import annotations

from pyspark.sql import types as T

# The typed ledger: one row per recorded stop, `id` numbers rows in load order.
LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("stop_date", T.DateType()),
        T.StructField("stop_time", T.StringType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("driver_gender", T.StringType()),
        T.StructField("driver_age", T.IntegerType()),
        T.StructField("driver_race", T.StringType()),
        T.StructField("violation", T.StringType()),
        T.StructField("search_conducted", T.BooleanType()),
        T.StructField("search_type", T.StringType()),
        T.StructField("stop_outcome", T.StringType()),
        T.StructField("drugs_related_stop", T.BooleanType()),
        T.StructField("stop_duration", T.StringType()),
        T.StructField("vehicle_number", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
    ]
)

LEDGER_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields]

# The 14 stop columns that follow `id`; a live feed event carries the same ones.
STOP_COLUMNS = LEDGER_COLUMNS[1:]

# Raw stop-log fields the cleaner needs by name; other raw columns are ignored.
RAW_REQUIRED_COLUMNS = [
    "stop_date",
    "stop_time",
    "country_name",
    "driver_gender",
    "driver_age",
    "driver_race",
    "violation",
    "search_conducted",
    "search_type",
    "stop_outcome",
    "drugs_related_stop",
    "stop_duration",
    "vehicle_number",
]

# Text a CSV export uses for a missing value (pandas' default NA list, plus the
# empty string). Matching is exact and case-sensitive.
MISSING_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# Spellings read as a true or false flag, compared after trimming and lower-casing.
TRUE_WORDS = ["true", "t", "yes", "y", "1"]
FALSE_WORDS = ["false", "f", "no", "n", "0"]

# Values written into missing fields when a stop log is cleaned.
FILL_DEFAULTS = {
    "search_type": "None",
    "stop_duration": "Unknown",
    "violation": "Unknown",
    "stop_outcome": "Unknown",
}

# Plate given to a stop without one: this prefix plus the 0-based source row.
FALLBACK_PLATE_PREFIX = "VEH"

# Written for a vehicle whose plate is missing or unknown.
NO_PLATE = "NOPLATE"

# Columns that describe a driver profile for outcome prediction.
PROFILE_KEYS = [
    "driver_gender",
    "driver_age",
    "search_conducted",
    "stop_duration",
    "drugs_related_stop",
]

# Predictions used when no past stop matches a profile.
FALLBACK_OUTCOME = "warning"
FALLBACK_VIOLATION = "speeding"

# Limits of the prediction request form.
FORM_GENDERS = ["male", "female"]
FORM_MIN_AGE = 16
FORM_MAX_AGE = 100
FORM_FLAGS = ["0", "1"]

# Table names used when the ledger is registered in a catalog or database.
LEDGER_TABLE = "police_logs"
LEDGER_DATABASE = "traffic_stops"
