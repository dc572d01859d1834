"""Plan shape: no Python workers, broadcast dimensions, pushed filters, few shuffles."""

from __future__ import annotations

import pytest

from aqspark.plans import queries as q


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


LIBRARY = [name for name in dir(q) if name.endswith("_report") and not name.startswith("_")]
WRITES = {"silver_job_report", "bronze_to_gold_report", "run_metrics_report", "gold_job_report"}


@pytest.mark.parametrize("name", sorted(set(LIBRARY) - WRITES))
def test_no_python_evaluation(spark, data_root, name):
    plan = _plan(getattr(q, name)(spark, str(data_root / "sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_dimension_joins_are_broadcast(spark, data_root):
    folder = str(data_root / "sf0.01")
    for df in (q.city_centroid_join_report(spark, folder), q.advisory_join_report(spark, folder), q.band_range_join_report(spark, folder)):
        plan = _plan(df)
        assert "BroadcastExchange" in plan
        assert "SortMergeJoin" not in plan


def test_filters_reach_the_scan_and_columns_are_pruned(spark, data_root):
    df = q.silver_sensors_report(spark, str(data_root / "sf0.01"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [IsNotNull(pm25)" in plan
    assert "zone_type" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_one_shuffle_for_sensor_cleaning_and_station_pivot(spark, data_root):
    folder = str(data_root / "sf0.01")
    for df in (q.silver_sensors_report(spark, folder), q.silver_stations_report(spark, folder)):
        plan = _plan(df)
        lookups = plan.count("Exchange hashpartitioning(city")
        assert plan.count("Exchange hashpartitioning") - lookups == 1


def test_daily_rollup_pre_aggregates_before_each_shuffle(spark, data_root):
    plan = _plan(q.city_daily_report(spark, str(data_root / "sf0.01")))
    assert plan.count("Exchange hashpartitioning") == 2
    assert "ObjectHashAggregate" not in plan
    assert plan.count("partial_sum") >= 1


def test_dedupe_thins_duplicates_before_the_shuffle(spark, data_root):
    plan = _plan(q.dedupe_keep_last_report(spark, str(data_root / "sf0.01")))
    exchange_at = plan.index("Exchange")
    assert "WindowGroupLimit" in plan[exchange_at:]
