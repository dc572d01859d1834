"""Command-line jobs, for ``spark-submit`` or ``python -m aqspark``.

    python -m aqspark layers  --root /lake [--prefix dev_] [--replace]
    python -m aqspark silver  --data /landing --out /lake/cleaned [--bronze-db raw] [--table clean.aqi_clean]
                              [--clock 2025-06-01T00:00:00Z]
    python -m aqspark gold    (--cleaned /lake/cleaned | --cleaned-table clean.aqi_clean) --out /lake/daily
                              [--recent-days 30 --now 2025-06-01T00:00:00Z] [--table analytics.city_daily --table-mode rebuild]
    python -m aqspark stations --data /landing (--out /lake/openaq_raw | --table raw.openaq_raw)
    python -m aqspark stream  ingest --landing /landing/readings --data /landing --out /lake/iot_readings
                              --checkpoint /lake/progress/ingest [--table raw.iot_readings] [--once]
    python -m aqspark report  city_daily --data /lake/tables --out /lake/reports/city_daily
    python -m aqspark compact --target /lake/cleaned_sensors

``silver`` and ``gold`` read CSV layers with ``--format csv``. ``stream`` runs
``ingest``, ``alerts``, ``cleaned``, ``daily`` or ``stations`` on files as they
land, until it is stopped; ``--once`` ends it when all present files are done.

Each job prints its run counts as one JSON line. The session comes from
``spark-submit`` (master, resources, ``spark.checkpoint.dir``).
"""

from __future__ import annotations

import argparse
import json
from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from aqspark import schemas
from aqspark.dimensions import load_bands, load_centroids
from aqspark.plans import gold, queries, silver, stations
from aqspark.sources.catalog import create_layers
from aqspark.sources.tables import TABLE_SCHEMAS, read_catalog_table, read_csv, read_table
from aqspark.streaming import cleaned as cleaned_stream
from aqspark.streaming import ingest
from aqspark.streaming.stations import start_bronze_stations


# Execution defaults for large inputs, applied only where spark-submit did not set
# the key: adaptive execution coalesces small shuffles and splits skewed join
# partitions; a high initial partition count keeps each shuffle partition of a
# very large input near the advisory size.
LARGE_INPUT_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8192",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
}


def apply_defaults(spark: SparkSession) -> None:
    """Set ``LARGE_INPUT_DEFAULTS`` for every key the submitted configuration leaves unset.

    Local sessions keep their own settings.
    """
    if spark.sparkContext.master.startswith("local"):
        return
    submitted = spark.sparkContext.getConf()
    for key, value in LARGE_INPUT_DEFAULTS.items():
        if not submitted.contains(key):
            spark.conf.set(key, value)


def _instant(text: str | None) -> datetime | None:
    return datetime.fromisoformat(text.replace("Z", "+00:00")) if text else None


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="aqspark", description="Air-quality layer jobs on Spark")
    sub = p.add_subparsers(dest="job", required=True)

    layers = sub.add_parser("layers", help="create the layer databases and tables")
    layers.add_argument("--root", required=True)
    layers.add_argument("--prefix", default="")
    layers.add_argument("--replace", action="store_true", help="start existing tables anew, empty; their old files are kept")

    s = sub.add_parser("silver", help="Bronze -> cleaned layer")
    s.add_argument("--data", required=True, help="folder with city_centroids and aqi_bands (and the Bronze tables)")
    s.add_argument("--bronze-db", help="read iot_readings and openaq_raw from this catalog database instead")
    s.add_argument("--out", required=True)
    s.add_argument("--mode", default="overwrite", choices=["overwrite", "append"])
    s.add_argument("--table")
    s.add_argument("--clock")
    s.add_argument("--format", default="parquet", choices=["parquet", "csv"], help="of the Bronze tables, <table>.csv or <table>.parquet")

    g = sub.add_parser("gold", help="cleaned layer -> daily layer")
    src = g.add_mutually_exclusive_group(required=True)
    src.add_argument("--cleaned", help="cleaned-layer folder")
    src.add_argument("--cleaned-table", help="cleaned-layer catalog table")
    g.add_argument("--out", required=True)
    g.add_argument("--format", default="parquet", choices=["parquet", "csv"], help="of the cleaned-layer folder")
    g.add_argument("--recent-days", type=int)
    g.add_argument("--now")
    g.add_argument("--table")
    g.add_argument("--table-mode", default="append", choices=["append", "rebuild"])

    st = sub.add_parser("stations", help="landed station JSON -> station Bronze (append)")
    st.add_argument("--data", required=True, help="folder with station_pages and latest_docs")
    to = st.add_mutually_exclusive_group(required=True)
    to.add_argument("--out")
    to.add_argument("--table")
    st.add_argument("--clock")

    f = sub.add_parser("stream", help="keep a layer current as files land")
    f.add_argument("name", choices=["ingest", "alerts", "cleaned", "daily", "stations"])
    f.add_argument("--landing", required=True, help="folder in which the stream's Parquet files land")
    f.add_argument("--out", required=True)
    f.add_argument("--checkpoint", required=True)
    f.add_argument("--data", help="folder with aqi_bands, city_centroids and station_pages; not needed for daily")
    f.add_argument("--table", help="also load this table (ingest, stations)")
    f.add_argument("--once", action="store_true")

    c = sub.add_parser("compact", help="compact the streamed cleaned sensor rows into a new snapshot")
    c.add_argument("--target", required=True)

    r = sub.add_parser("report", help="write one named report as Parquet")
    r.add_argument("name")
    r.add_argument("--data", required=True)
    r.add_argument("--out", required=True)
    return p


def start_stream(spark: SparkSession, args: argparse.Namespace) -> list[StreamingQuery]:
    """Start the named stream over the landing folder."""
    schema = {"daily": schemas.SILVER_FILES, "stations": schemas.LATEST_DOCS}.get(args.name, schemas.SENSOR_BRONZE)
    landed = spark.readStream.schema(schema).parquet(args.landing)
    if args.name == "daily":
        return [cleaned_stream.start_city_daily(landed, args.out, args.checkpoint, available_now=args.once)]
    if not args.data:
        raise SystemExit(f"stream {args.name} needs --data")
    if args.name == "stations":
        pages = read_table(spark, args.data, "station_pages")
        return [start_bronze_stations(landed, pages, args.out, args.checkpoint, available_now=args.once, table=args.table)]
    bands = load_bands(read_table(spark, args.data, "aqi_bands"))
    if args.name == "ingest":
        return ingest.start_ingest(landed, args.out, args.checkpoint, bands, table=args.table, available_now=args.once)
    if args.name == "alerts":
        return [ingest.start_alerts(landed, args.out, args.checkpoint, bands, available_now=args.once)]
    centroids = read_table(spark, args.data, "city_centroids")
    return [cleaned_stream.start_cleaned_sensors(landed, args.out, args.checkpoint, centroids, bands, available_now=args.once)]


def main(argv: list[str] | None = None) -> dict:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"aqspark-{args.job}").getOrCreate()
    apply_defaults(spark)
    if args.job == "layers":
        result = {"tables": create_layers(spark, args.root, args.prefix, args.replace)}
    elif args.job == "silver":
        centroids = read_table(spark, args.data, "city_centroids")
        if args.bronze_db:
            sensors = read_catalog_table(spark, f"{args.bronze_db}.iot_readings").select(*schemas.SENSOR_BRONZE.fieldNames())
            stations_raw = read_catalog_table(spark, f"{args.bronze_db}.openaq_raw").select(*schemas.STATION_BRONZE.fieldNames())
        elif args.format == "csv":
            names = ("iot_readings", "openaq_raw")
            sensors, stations_raw = (read_csv(spark, f"{args.data.rstrip('/')}/{n}.csv", TABLE_SCHEMAS[n]) for n in names)
        else:
            sensors = read_table(spark, args.data, "iot_readings")
            stations_raw = read_table(spark, args.data, "openaq_raw")
        cleaned = silver.build_silver(
            sensors,
            stations_raw,
            centroids,
            load_bands(read_table(spark, args.data, "aqi_bands")),
            load_centroids(centroids),
            _instant(args.clock),
        )
        result = silver.run_silver_job(cleaned, args.out, mode=args.mode, table=args.table)
    elif args.job == "gold":
        if args.cleaned_table:
            cleaned = read_catalog_table(spark, args.cleaned_table).select(*schemas.SILVER_FILES.fieldNames())
        elif args.format == "csv":
            cleaned = read_csv(spark, args.cleaned, schemas.SILVER_FILES)
        else:
            cleaned = spark.read.schema(schemas.SILVER_FILES).parquet(args.cleaned)
        now = _instant(args.now) or (datetime.now().astimezone() if args.recent_days is not None else None)
        result = gold.run_gold_job(
            cleaned, args.out, recent=args.recent_days, now=now, table=args.table, table_mode=args.table_mode
        )
    elif args.job == "stations":
        result = stations.run_bronze_stations_job(
            read_table(spark, args.data, "station_pages"),
            read_table(spark, args.data, "latest_docs"),
            out_path=args.out,
            table=args.table,
            clock=_instant(args.clock),
        )
    elif args.job == "stream":
        running = start_stream(spark, args)
        for query in running:
            query.awaitTermination()
        result = {"stream": args.name, "rows": sum(n for _, n in ingest.batch_row_counts(running[0]))}
    elif args.job == "compact":
        result = {"snapshot_version": cleaned_stream.compact_cleaned_sensors(spark, args.target)}
    else:
        report = getattr(queries, f"{args.name}_report", None)
        if report is None:
            raise SystemExit(f"unknown report {args.name!r}")
        report(spark, args.data).write.mode("overwrite").parquet(args.out)
        result = {"report": args.name, "rows": spark.read.parquet(args.out).count()}
    print(json.dumps(result, default=str))
    return result


if __name__ == "__main__":
    main()
