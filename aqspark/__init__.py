"""aqspark: air-quality analytics on Apache Spark.

Sensor readings and monitoring-station measurements move through three
layers of tables:

* Bronze: readings and measurements as delivered (``iot_readings``,
  ``openaq_raw``, and the landed station JSON ``station_pages`` /
  ``latest_docs``).
* Silver (the cleaned layer, ``aqi_clean``): validated, deduplicated readings
  scored on the PM2.5 air quality index (AQI) and placed in a city.
* Gold (the daily layer, ``city_daily``): one row per city and UTC day.

Every transform is a ``DataFrame -> DataFrame`` function built from Spark's
own expressions, so it runs inside whole-stage code generation and composes
with ``DataFrame.transform``. Stateless transforms serve batch and streaming
alike.

Sub-packages:

* ``functions``  column expressions (AQI scoring, labels, rounding, time).
* ``operators``  filters, joins, aggregates, windows and top-k reports.
* ``sources``    table, CSV and landed-JSON readers and the sinks.
* ``plans``      whole jobs (Bronze -> Silver -> Gold, dashboard reports)
  and the named query entry points taking ``(spark, data_dir)``.
* ``streaming``  Structured Streaming versions of ingest and roll-ups.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
