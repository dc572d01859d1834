"""Reports with no exact reference SQL, checked against brute force or other reports."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from aqspark.operators import aggregates as agg
from aqspark.operators import topk
from aqspark.operators.filters import city_filter, sensor_rows
from aqspark.operators.windows import flag_anomalies
from aqspark.plans import dashboard
from aqspark.plans import queries as q
from aqspark.sources.tables import read_table


def test_approximate_median_lies_in_the_rank_window(spark, data_root):
    folder = str(data_root / "sf0.01")
    rows = q.flag_anomalies_approx_report(spark, folder).collect()
    values = defaultdict(list)
    estimate = {}
    for r in rows:
        if r.pm25 is not None and not math.isnan(r.pm25):
            values[r.sensor_id].append(r.pm25)
        estimate[r.sensor_id] = r.median_est
        assert r.is_anomaly == bool(r.median_est is not None and r.median_est > 0 and r.pm25 is not None and r.pm25 >= 2 * r.median_est)
    for sensor, vals in values.items():
        vals.sort()
        n = len(vals)
        lo, hi = math.floor(n / 2 - 0.01 * n), math.ceil(n / 2 + 0.01 * n)
        window = set(vals[max(lo - 1, 0): min(hi, n)])
        assert estimate[sensor] in window, sensor
    assert all(estimate[s] is None for s in estimate if s not in values)


def test_dashboard_panels_agree_with_the_single_reports(spark, data_root):
    folder = str(data_root / "odd")
    panels = q.dashboard_snapshot_report(spark, folder).collect()
    by_panel = defaultdict(list)
    for p in panels:
        by_panel[p.panel].append(p)
    assert {p.origin for p in panels} == {"files"}
    clean = read_table(spark, folder, "aqi_clean")
    chosen = city_filter(clean, q.CITY_CHOICE)
    counts = agg.source_counts(clean).first()
    assert sorted(p.value for p in by_panel["feed_rows"]) == sorted([counts.sensor_rows, counts.station_rows])
    assert by_panel["total_readings"][0].value == chosen.count()
    spikes = topk.anomalies_last_hour(flag_anomalies(sensor_rows(chosen))).first()
    assert by_panel["anomalies_last_hour"][0].value == spikes.anomalies
    assert len(by_panel["latest_readings"]) == 25
    live = agg.city_daily(chosen, rounding="none", count_rows="aqi")
    assert {p.city for p in by_panel["city_ranking"]} == {r.city for r in live.select("city").distinct().collect()}
    worst = topk.worst_city(live).first()
    assert by_panel["worst_city"][0].city == worst.city
    assert len(by_panel["station_map"]) == agg.station_map(chosen).count()


def test_layer_fallback_prefers_tables(spark, data_root, tmp_path):
    folder = str(data_root / "sf0.001")
    db = "dash_" + tmp_path.name.replace("-", "_")[-8:]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{tmp_path}/wh'")
    clean = read_table(spark, folder, "aqi_clean")
    clean.write.format("parquet").option("path", f"{tmp_path}/c").saveAsTable(f"{db}.aqi_clean")
    agg.city_daily(clean).write.format("parquet").option("path", f"{tmp_path}/d").saveAsTable(f"{db}.city_daily")
    daily, cleaned, origin = dashboard.load_layers(spark, f"{folder}/aqi_clean.parquet", f"{db}.aqi_clean", f"{db}.city_daily")
    assert origin == "tables" and cleaned.count() == clean.count() and daily.count() > 0
    assert cleaned.where(F.col("clean_id").isNull()).count() == 0
