"""Expected-result SQL statements (DuckDB) for the jobs in :mod:`gridpulse.plans.jobs`.

Each statement computes what the job of the same name returns, with the
job's default parameters, over the warehouse tables registered as views
under their names (session time zone UTC).  The statements live beside the
operators they check; this module only fills in the parameters.
"""

from __future__ import annotations

from gridpulse.operators import admission as ad
from gridpulse.operators import assessment as asm
from gridpulse.operators import advice as av
from gridpulse.operators import backtest as bt
from gridpulse.operators import cleaning as cl
from gridpulse.operators import dimensions as dm
from gridpulse.operators import effects as ef
from gridpulse.operators import meters as mt
from gridpulse.operators import outbox as ob
from gridpulse.operators import relief as rf
from gridpulse.operators import reports as rp
from gridpulse.operators import scenarios as sc
from gridpulse.operators import forecast as fc
from gridpulse.operators import series as se
from gridpulse.operators import stress as st
from gridpulse.plans.jobs import DEFAULT_DAY, DEFAULT_ORIGIN, OPERATOR_EMAIL
from gridpulse.sources.hourly_store import HOURLY_STORE_SQL
from gridpulse.sources.store import READINGS_COMPACT_SQL


def _forecast_family(origin: int) -> dict[str, str]:
    def one(select: str) -> str:
        return fc.expected_sql(select, origin, origin)

    return {
        "history_gate": one(fc.HISTORY_GATE_SELECT),
        "seasonal_profile": one(fc.SEASONAL_PROFILE_SELECT),
        "profile_lookup": one(fc.PROFILE_LOOKUP_SELECT),
        "anomaly_ratios": one(fc.ANOMALY_RATIOS_SELECT),
        "anomaly_multiplier": one(fc.ANOMALY_MULTIPLIER_SELECT),
        "forecast_horizon": one(fc.FORECAST_HORIZON_SELECT),
        "forecast": one(fc.FORECAST_SELECT),
        "forecast_bands": one(fc.FORECAST_BANDS_SELECT),
        "forecast_stress": fc.expected_sql(
            st.FORECAST_STRESS_SELECT, origin, origin,
            extra_ctes=st.FORECAST_LOADS_CTE_SQL + ",\n" + st.STRESS_CTE_SQL,
        ),
        "forecasts_replace": one(asm.FORECASTS_REPLACE_SELECT),
        "forecast_errors": fc.expected_sql(
            bt.FORECAST_ERRORS_SELECT, origin, origin + 1,
            extra_ctes=bt.ERRORS_CTE_SQL.format(last=origin),
        ),
    }


def _backtest_family(current_day: int = 30, test_days: int = 3) -> dict[str, str]:
    first, last = bt.fold_origins(current_day, test_days)
    extra = bt.ERRORS_CTE_SQL.format(last=last)
    return {
        "backtest_folds": fc.expected_sql(bt.BACKTEST_FOLDS_SELECT.format(first=first, last=last), first, last + 1),
        "backtest_daily": fc.expected_sql(bt.BACKTEST_DAILY_SELECT, first, last + 1, extra_ctes=extra),
        "backtest_overall": fc.expected_sql(bt.BACKTEST_OVERALL_SELECT, first, last + 1, extra_ctes=extra),
    }


def _stress_family(day: int, first_day: int = 2, last_day: int = DEFAULT_DAY) -> dict[str, str]:
    fallback = st.STRESS_WITH_FALLBACK_CTES_SQL.format(
        first_day=first_day,
        last_day=last_day,
        fc_stress=st.stress_body("fc_loads"),
        obs_stress=st.stress_body("obs_loads"),
    )
    return {
        "observed_stress": st.OBSERVED_STRESS_SQL.format(
            anchored=se.ANCHORED_READINGS_CTE, day=day, stress=st.STRESS_CTE_SQL
        ),
        "next_day_outlook": fc.expected_sql(
            st.NEXT_DAY_OUTLOOK_SELECT, day - 1, day - 1,
            extra_ctes=st.FORECAST_LOADS_CTE_SQL + ",\n" + st.STRESS_CTE_SQL,
        ),
        "stress_with_fallback": fc.expected_sql(
            st.STRESS_WITH_FALLBACK_SELECT, first_day - 1, last_day - 1, extra_ctes=fallback
        ),
        "relief_plan": fc.expected_sql(rf.RELIEF_PLAN_SELECT, first_day - 1, last_day - 1, extra_ctes=fallback),
        "alert_backtest": fc.expected_sql(
            st.ALERT_BACKTEST_SELECT, 2, last_day - 1, extra_ctes=fallback.replace(f"BETWEEN {first_day} AND", "BETWEEN 3 AND")
        ),
        "active_event_suppression": st.ACTIVE_EVENT_SUPPRESSION_SQL,
        "daily_assessment": _assessment_sql(day, day),
        "assessment_backfill": _assessment_sql(first_day, last_day),
        "stress_events_append": _assessment_sql(day, day, st_select=asm.STRESS_EVENTS_APPEND_SELECT),
    }


def _assessment_sql(first_day: int, last_day: int, st_select: str | None = None) -> str:
    fallback = st.STRESS_WITH_FALLBACK_CTES_SQL.format(
        first_day=first_day,
        last_day=last_day,
        fc_stress=st.stress_body("fc_loads"),
        obs_stress=st.stress_body("obs_loads"),
    )
    if st_select is not None:
        return fc.expected_sql(st_select, first_day - 1, last_day - 1, extra_ctes=fallback)
    return fc.expected_sql(
        asm.ASSESSMENT_SELECT, first_day - 1, last_day - 1, extra_ctes=fallback + ",\n" + asm.ASSESSMENT_CTES_SQL
    )


def expected_statements() -> dict[str, str]:
    """Query name -> DuckDB statement computing the job's default result."""
    out = {
        "day_index": se.DAY_INDEX_SQL,
        "hourly_load": se.HOURLY_LOAD_SQL.format(days_back=30),
        "load_through_day": se.LOAD_THROUGH_DAY_SQL.format(day=DEFAULT_DAY),
        "load_for_day": se.LOAD_FOR_DAY_SQL.format(day=DEFAULT_DAY),
        "household_day_load": se.HOUSEHOLD_DAY_LOAD_SQL.format(day=DEFAULT_DAY),
        "top_contributors": se.TOP_CONTRIBUTORS_SQL.format(day=DEFAULT_DAY, k=8),
        "series_tail": se.SERIES_TAIL_SQL.format(day=DEFAULT_DAY, n=24),
        "zone_ids": se.ZONE_IDS_SQL,
        "chart_series": se.CHART_SERIES_SQL.format(days_back=3),
        "load_history": se.LOAD_HISTORY_SQL.format(day=DEFAULT_DAY, days=3),
        "scenario_overlay": "WITH " + se.ANCHORED_READINGS_CTE + sc.SCENARIO_OVERLAY_SELECT,
    }
    out.update(_forecast_family(DEFAULT_ORIGIN))
    out.update(_backtest_family())
    out.update(_stress_family(DEFAULT_DAY))
    out.update(_ingest_family())
    out.update(_report_family())
    return out


def _ingest_family() -> dict[str, str]:
    j = cl.judged_sql
    zones_ctes = cl.CLEAN_ZONES_CTE_SQL + ",\n" + dm.LAST_ZONE_UPDATE_CTE_SQL
    return {
        "batch_admission": ad.BATCH_ADMISSION_SQL,
        "drop_missing_keys": j(cl.DROP_MISSING_KEYS_SELECT),
        "coerce_timestamps": j(cl.COERCE_TIMESTAMPS_SELECT),
        "coerce_load": j(cl.COERCE_LOAD_SELECT),
        "clip_load": j(cl.CLIP_LOAD_SELECT),
        "normalise_labels": j(cl.NORMALISE_LABELS_SELECT),
        "dedup_keep_last": j(cl.DEDUP_KEEP_LAST_SELECT),
        "ingest_report": j(cl.REPORT_SELECT_SQL),
        "rejected_lines": j(cl.REJECTED_LINES_SELECT),
        "ingest_readings": j(cl.INGEST_READINGS_SELECT, skip_stored=True),
        "readings_append": j(cl.READINGS_APPEND_SELECT, skip_stored=True),
        "clean_zones": j("SELECT * FROM clean_zones", extra_ctes=cl.CLEAN_ZONES_CTE_SQL),
        "clean_households": j("SELECT * FROM clean_households", extra_ctes=cl.CLEAN_HOUSEHOLDS_CTE_SQL),
        "zones_upsert": j(dm.ZONES_UPSERT_SELECT, extra_ctes=zones_ctes),
        "zones_insert_missing": j(dm.ZONES_INSERT_MISSING_SELECT, extra_ctes=zones_ctes),
        "households_upsert": j(dm.HOUSEHOLDS_UPSERT_SELECT.replace("WITH upd AS (", "SELECT * FROM (WITH upd AS (") + ")",
                               extra_ctes=cl.CLEAN_HOUSEHOLDS_CTE_SQL),
        "ingest_zones": j(cl.INGEST_ZONES_SELECT, extra_ctes=cl.CLEAN_ZONES_CTE_SQL),
        "ingest_households": j(cl.INGEST_HOUSEHOLDS_SELECT, extra_ctes=cl.CLEAN_HOUSEHOLDS_CTE_SQL),
        "seed_households": dm.SEED_HOUSEHOLDS_SQL,
        "zone_capacity": dm.ZONE_CAPACITY_SQL,
        "roster_load": dm.ROSTER_LOAD_SQL,
    }


def _report_family() -> dict[str, str]:
    routing = "WITH " + ob.ROUTING_CTE_SQL.replace("__WS__", ad.WS_SQL)
    return {
        "event_detail": rp.EVENT_DETAIL_SQL,
        "latest_events": rp.LATEST_EVENTS_SQL.format(n=20),
        "event_recommendations": rp.EVENT_RECOMMENDATIONS_SQL,
        "latest_recommendations": rp.LATEST_RECOMMENDATIONS_SQL.format(n=50),
        "recent_events_per_zone": rp.RECENT_EVENTS_PER_ZONE_SQL.format(n=5),
        "recent_recs_per_household": rp.RECENT_RECS_PER_HOUSEHOLD_SQL.format(n=10),
        "list_zones": rp.LIST_ZONES_SQL,
        "zone_overview": rp.ZONE_OVERVIEW_SQL,
        "table_counts": rp.TABLE_COUNTS_SQL,
        "completeness_check": rp.COMPLETENESS_CHECK_SQL.format(days=28),
        "daily_peaks": rp.DAILY_PEAKS_SQL,
        "peak_breach_stats": rp.PEAK_BREACH_STATS_SQL,
        "temperature_range": rp.TEMPERATURE_RANGE_SQL,
        "event_window_peaks": rp.EVENT_WINDOW_PEAKS_SQL,
        "unregistered_zones": rp.UNREGISTERED_ZONES_SQL,
        "integrity_audit": rp.INTEGRITY_AUDIT_SQL,
        "hourly_store_refresh": HOURLY_STORE_SQL,
        "filled_hourly_load": mt.FILLED_HOURLY_LOAD_SQL,
        "household_peak_share": mt.HOUSEHOLD_PEAK_SHARE_SQL,
        "heat_sensitivity": mt.HEAT_SENSITIVITY_SQL,
        "meter_health": mt.METER_HEALTH_SQL,
        "nudge_effect": ef.NUDGE_EFFECT_SQL,
        "readings_compact": READINGS_COMPACT_SQL,
        "csv_export": rp.CSV_EXPORT_SQL,
        "zone_day_weather": rp.ZONE_DAY_WEATHER_SQL,
        "zone_load_growth": rp.ZONE_LOAD_GROWTH_SQL,
        "household_load_profile": rp.HOUSEHOLD_LOAD_PROFILE_SQL,
        "derived_reset": rp.DERIVED_RESET_SQL,
        "mark_sent": ob.MARK_SENT_SQL,
        "delivery_routing": routing + "\n" + ob.DELIVERY_ROUTING_SELECT.replace("__WS__", ad.WS_SQL).replace(
            "{operator_email}", OPERATOR_EMAIL
        ),
        "dispatch_recommendations": routing + "\n" + ob.DISPATCH_SELECT,
        "stress_event_brief": "WITH " + av.EVENT_CONTRIBUTORS_CTES_SQL + "\n" + av.STRESS_EVENT_BRIEF_SELECT,
    }
