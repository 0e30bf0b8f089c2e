"""Schemas shared by batch and streaming jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The five measures of an observation, in wire order, with their units:
# temperature (°C), humidity (%), windSpeed (km/h), cloudCover (%),
# rainIntensity (mm/h).
MEASURES = ["temperature", "humidity", "windSpeed", "cloudCover", "rainIntensity"]

# Fixed-point warehouse column for each wire measure, with (precision, scale).
FACT_MEASURES = [
    ("temperature", "temperature", 5, 2),
    ("humidity", "humidity", 5, 2),
    ("windSpeed", "wind_speed", 6, 2),
    ("cloudCover", "cloud_cover", 5, 2),
    ("rainIntensity", "rain_intensity", 8, 3),
]

# One observation as it travels on the topic and lands in the lake.
OBSERVATION = T.StructType(
    [T.StructField(m, T.FloatType()) for m in MEASURES]
    + [T.StructField("timestamp", T.TimestampType())]
)

OBSERVATION_COLUMNS = MEASURES + ["timestamp"]

# A lake row: the observation plus where it was taken and which file holds it.
LAKE = T.StructType(
    OBSERVATION.fields
    + [
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("source_file", T.StringType()),
    ]
)

LAKE_COLUMNS = [f.name for f in LAKE.fields]

# The first record of a site's reading, and how many records reported it.
KEYED_READING = T.StructType(
    [T.StructField("site", T.StringType()), T.StructField("timestamp", T.TimestampType())]
    + [T.StructField(m, T.FloatType()) for m in MEASURES]
    + [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("copies", T.LongType()),
    ]
)

# A message-bus record, in the column layout of Spark's Kafka source.
TOPIC_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# A stored API response.
API_RESPONSE = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("site_code", T.StringType()),
        T.StructField("latitude", T.DecimalType(10, 8)),
        T.StructField("longitude", T.DecimalType(11, 8)),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# Warehouse tables.
DIM_TIME = T.StructType(
    [
        T.StructField("time_id", T.IntegerType(), False),
        T.StructField("date", T.DateType(), False),
        T.StructField("year", T.IntegerType(), False),
        T.StructField("month", T.IntegerType(), False),
        T.StructField("day", T.IntegerType(), False),
        T.StructField("hour", T.IntegerType(), False),
        T.StructField("weekday", T.IntegerType(), False),
        T.StructField("day_name", T.StringType(), False),
        T.StructField("month_name", T.StringType(), False),
        T.StructField("season", T.StringType(), False),
        T.StructField("hour_start", T.TimestampType(), False),
    ]
)

DIM_LOCATION = T.StructType(
    [
        T.StructField("location_id", T.IntegerType()),
        T.StructField("city", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("latitude", T.DecimalType(10, 8)),
        T.StructField("longitude", T.DecimalType(11, 8)),
        T.StructField("zone_type", T.StringType()),
    ]
)

FACT_MEASUREMENT = T.StructType(
    [
        T.StructField("measure_id", T.LongType()),
        T.StructField("time_id", T.IntegerType()),
        T.StructField("location_id", T.IntegerType()),
        T.StructField("temperature", T.DecimalType(5, 2)),
        T.StructField("humidity", T.DecimalType(5, 2)),
        T.StructField("wind_speed", T.DecimalType(6, 2)),
        T.StructField("cloud_cover", T.DecimalType(5, 2)),
        T.StructField("rain_intensity", T.DecimalType(8, 3)),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("api_source", T.StringType()),
    ]
)

FACT_COLUMNS = [f.name for f in FACT_MEASUREMENT.fields]
