"""Physical-plan checks: built-in expressions only, filters reach the scan,
top-k per group is cut before the shuffle."""

from __future__ import annotations

import pytest

from gridpulse.plans import jobs

PLAN_JOBS = [
    "next_day_outlook", "forecast", "stress_with_fallback", "backtest_overall", "top_contributors",
    "ingest_report", "analysis_reconcile", "stress_event_brief", "delivery_routing", "event_window_peaks",
    "context_documents", "list_zones", "completeness_check", "scenario_overlay",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_no_python_evaluation(name, spark, small_dir):
    plan = plan_text(getattr(jobs, name)(spark, small_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_day_filter_reaches_the_scan(spark, small_dir):
    df = jobs.top_contributors(spark, small_dir)
    plan = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert "GreaterThanOrEqual(ts" in plan and "LessThan(ts" in plan
    assert "WindowGroupLimit" in plan


def test_forecast_reads_only_needed_columns(spark, small_dir):
    df = jobs.load_through_day(spark, small_dir)
    plan = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    read_schemas = [line for line in plan.splitlines() if line.strip().startswith("ReadSchema")]
    assert read_schemas and all("household_id" not in r and "temperature_c" not in r for r in read_schemas)
