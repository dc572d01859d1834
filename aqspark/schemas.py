"""Declared schemas of every table and landed document.

Inputs are always read under a declared schema, never inferred, so an empty
or missing input still yields a typed, empty DataFrame.
"""

from pyspark.sql import types as T

SENSOR_BRONZE = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("sensor_id", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("zone_type", T.StringType()),
        T.StructField("pm25", T.DoubleType()),
        T.StructField("pm10", T.DoubleType()),
        T.StructField("co2_ppm", T.DoubleType()),
        T.StructField("temperature_c", T.DoubleType()),
        T.StructField("humidity_pct", T.DoubleType()),
        T.StructField("wind_speed_kmh", T.DoubleType()),
        T.StructField("aqi_value", T.DoubleType()),
        T.StructField("severity", T.StringType()),
        T.StructField("recorded_at", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

STATION_BRONZE = T.StructType(
    [
        T.StructField("raw_id", T.LongType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("station_name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("pollutant_type", T.StringType()),
        T.StructField("pollutant_value", T.DoubleType()),
        T.StructField("unit", T.StringType()),
        T.StructField("recorded_at", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

STATION_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("country", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

LATEST_DOCS = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# The twelve columns every cleaned row carries, in order.
SILVER_COLUMNS = [
    "source",
    "city",
    "sensor_id",
    "pm25",
    "pm10",
    "co2_ppm",
    "aqi_value",
    "aqi_category",
    "health_risk",
    "latitude",
    "longitude",
    "recorded_at",
]

SILVER = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("sensor_id", T.StringType()),
        T.StructField("pm25", T.DoubleType()),
        T.StructField("pm10", T.DoubleType()),
        T.StructField("co2_ppm", T.DoubleType()),
        T.StructField("aqi_value", T.DoubleType()),
        T.StructField("aqi_category", T.StringType()),
        T.StructField("health_risk", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)

# Cleaned-layer files as the Silver job writes them: the twelve columns and the run time.
SILVER_FILES = T.StructType(list(SILVER.fields) + [T.StructField("processed_at", T.TimestampType())])

# The cleaned layer as stored: a surrogate id first and the run time last.
CLEANED_TABLE = T.StructType(
    [T.StructField("clean_id", T.LongType())]
    + list(SILVER.fields)
    + [T.StructField("processed_at", T.TimestampType())]
)

DAILY_COLUMNS = [
    "city",
    "report_date",
    "avg_aqi",
    "max_aqi",
    "min_aqi",
    "avg_pm25",
    "avg_co2",
    "dominant_risk",
    "reading_count",
]

DAILY = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("report_date", T.DateType()),
        T.StructField("avg_aqi", T.DoubleType()),
        T.StructField("max_aqi", T.DoubleType()),
        T.StructField("min_aqi", T.DoubleType()),
        T.StructField("avg_pm25", T.DoubleType()),
        T.StructField("avg_co2", T.DoubleType()),
        T.StructField("dominant_risk", T.StringType()),
        T.StructField("reading_count", T.LongType()),
    ]
)

CITY_CENTROIDS = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("ordinal", T.LongType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

AQI_BANDS = T.StructType(
    [
        T.StructField("band_no", T.LongType()),
        T.StructField("c_lo", T.DoubleType()),
        T.StructField("c_hi", T.DoubleType()),
        T.StructField("i_lo", T.DoubleType()),
        T.StructField("i_hi", T.DoubleType()),
        T.StructField("category", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("health_risk", T.StringType()),
    ]
)

ADVISORIES = T.StructType(
    [
        T.StructField("aqi_category", T.StringType()),
        T.StructField("advisory", T.StringType()),
    ]
)

# Station-list page document: only the fields the pipeline reads.
STATION_PAGE_DOC = T.StructType(
    [
        T.StructField(
            "results",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("id", T.LongType()),
                        T.StructField("name", T.StringType()),
                        T.StructField("locality", T.StringType()),
                        T.StructField(
                            "country", T.StructType([T.StructField("code", T.StringType())])
                        ),
                        T.StructField(
                            "coordinates",
                            T.StructType(
                                [
                                    T.StructField("latitude", T.DoubleType()),
                                    T.StructField("longitude", T.DoubleType()),
                                ]
                            ),
                        ),
                        T.StructField(
                            "sensors",
                            T.ArrayType(
                                T.StructType(
                                    [
                                        T.StructField("id", T.LongType()),
                                        T.StructField(
                                            "parameter",
                                            T.StructType(
                                                [
                                                    T.StructField("name", T.StringType()),
                                                    T.StructField("units", T.StringType()),
                                                ]
                                            ),
                                        ),
                                    ]
                                )
                            ),
                        ),
                    ]
                )
            ),
        )
    ]
)

# Latest-measurement response document.
LATEST_DOC = T.StructType(
    [
        T.StructField(
            "results",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("sensorsId", T.LongType()),
                        T.StructField("sensors_id", T.LongType()),
                        T.StructField("value", T.DoubleType()),
                        T.StructField(
                            "datetime",
                            T.StructType(
                                [
                                    T.StructField("utc", T.StringType()),
                                    T.StructField("local", T.StringType()),
                                ]
                            ),
                        ),
                    ]
                )
            ),
        )
    ]
)
