"""Jobs over a warehouse folder: each takes ``(spark, tables_dir)`` plus
keyword parameters and returns the result DataFrame.

Jobs that store results (appends, snapshots, outboxes) write them under the
shared warehouse folder (see :func:`gridpulse.session.warehouse_dir`) before
returning, and never overwrite a path they read.

Jobs with a ``store`` argument also append to the tables in that shared folder
and take into account what earlier runs appended there, so that a second run
adds nothing.  Without it each run starts from the warehouse tables alone.  Two
runs on one store must not overlap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.config import STRESS_THRESHOLD
from gridpulse.operators import (
    admission,
    advice,
    archetypes,
    assessment,
    backtest,
    cleaning,
    dimensions,
    effects,
    meters,
    outbox,
    outlook,
    relief,
    reports,
    scenarios,
    series,
    stress,
    weather,
)
from gridpulse.operators import forecast as fc
from gridpulse.plans import folder_ingest
from gridpulse.plans import ingest as ingest_plan
from gridpulse.session import ensure_checkpoint_dir, new_run_dir
from gridpulse.sources import csv_files
from gridpulse.sources.hourly_store import HourlyStore
from gridpulse.sources.store import ReadingStore, VersionedTable, append_rows, with_appended, write_snapshot
from gridpulse.sources.tables import Tables

# Default zone day for day-based reports: the last full day of a 28-day
# reading period, and the origin that forecasts it.
DEFAULT_DAY = 28
DEFAULT_ORIGIN = DEFAULT_DAY - 1


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


def _cut(spark: SparkSession):
    """Materialise a shared intermediate table with a reliable checkpoint in
    the cluster's checkpoint folder, so that plans reading it several times
    do not rescan the readings."""
    ensure_checkpoint_dir(spark)
    return lambda df: df.checkpoint(eager=True)


# ---------------------------------------------------------------- series


def day_index(spark, tables_dir) -> DataFrame:
    """Every reading with its whole elapsed hours and zone day."""
    return series.day_index(_tables(spark, tables_dir).meter_readings)


def hourly_load(spark, tables_dir, as_of=None, days_back: int = 30) -> DataFrame:
    """Zone load per clock hour over the ``days_back`` days before ``as_of``
    (default: the latest reading time)."""
    return series.hourly_load(_tables(spark, tables_dir).meter_readings, as_of, days_back)


def load_through_day(spark, tables_dir, day: int = DEFAULT_DAY) -> DataFrame:
    """Hourly zone load for zone days 1..day (the forecast's training history)."""
    return series.load_through_day(_tables(spark, tables_dir).meter_readings, day)


def load_for_day(spark, tables_dir, day: int = DEFAULT_DAY, store: str | None = None) -> DataFrame:
    """Hourly zone load for one zone day."""
    if store is not None:
        return HourlyStore(spark, f"{store}/hourly_load").hourly_by_day(day).select("zone_id", "hour", "load_kw")
    return series.load_for_day(_tables(spark, tables_dir).meter_readings, day)


def household_day_load(spark, tables_dir, day: int = DEFAULT_DAY) -> DataFrame:
    """Mean load per zone, household and archetype on one zone day (3 places)."""
    return series.household_day_load(_tables(spark, tables_dir).meter_readings, day).drop(
        "mean_load_kw"
    )


def top_contributors(spark, tables_dir, day: int = DEFAULT_DAY, k: int = 8) -> DataFrame:
    """The k households with the highest mean load per zone on one zone day."""
    return series.top_contributors(_tables(spark, tables_dir).meter_readings, day, k)


def series_tail(spark, tables_dir, day: int = DEFAULT_DAY, n: int = 24) -> DataFrame:
    """The n latest non-NULL hourly rows per zone through a zone day."""
    readings = _tables(spark, tables_dir).meter_readings
    return series.series_tail(series.load_through_day(readings, day), n).select(
        "zone_id", "hour", "load_kw", F.col("pos").cast("int").alias("pos")
    )


def zone_ids(spark, tables_dir) -> DataFrame:
    """Distinct zone ids in the reading store."""
    return series.zone_ids(_tables(spark, tables_dir).meter_readings)


def chart_series(spark, tables_dir, as_of=None, days_back: int = 3) -> DataFrame:
    """Chart-ready hourly zone load (label 'MM-dd HH:mm', 2 places) over recent days."""
    return series.chart_series(hourly_load(spark, tables_dir, as_of, days_back))


def _stored_forecasts(t: Tables, store: str | None) -> DataFrame:
    """The forecasts that runs on ``store`` left there, or else those of the warehouse."""
    kept = VersionedTable(t.spark, f"{store}/zone_forecasts").read() if store else None
    return t.zone_forecasts if kept is None else kept


def load_history(spark, tables_dir, day: int = DEFAULT_DAY, days: int = 3, store: str | None = None) -> DataFrame:
    """Last days of actual hourly load per registered zone beside the stored prediction."""
    t = _tables(spark, tables_dir)
    return series.load_history(t.meter_readings, t.grid_zones, _stored_forecasts(t, store), day, days)


# -------------------------------------------------------------- forecast


def _hourly(spark, tables_dir, store: str | None = None) -> DataFrame:
    """The materialised hourly table (zone, day, hour), read by several branches.

    It comes from the hourly table kept in ``store``, or else from all readings."""
    if store is not None:
        return _cut(spark)(HourlyStore(spark, f"{store}/hourly_load").hourly_by_day().drop("anchor", "readings"))
    return _cut(spark)(series.hourly_by_day(_tables(spark, tables_dir).meter_readings))


def hourly_store_refresh(spark, tables_dir, store: str | None = None) -> DataFrame:
    """Bring the lasting hourly table up to date with every new load of readings;
    returns the table.  Forecasts given the same ``store`` read it instead of the readings."""
    hourly = HourlyStore(spark, f"{store or new_run_dir(spark, 'hourly')}/hourly_load")
    hourly.refresh(_tables(spark, tables_dir).meter_readings)
    return hourly.hourly_by_day().select("zone_id", "day", "hour", "anchor", "readings", "load_kw")


def _state(spark, tables_dir, first: int, last: int | None = None, hourly: DataFrame | None = None) -> fc.ForecastState:
    hourly = _hourly(spark, tables_dir) if hourly is None else hourly
    return fc.forecast_state(hourly, first, first if last is None else last)


def history_gate(spark, tables_dir, origin: int = DEFAULT_ORIGIN) -> DataFrame:
    """Per zone: history size, last hour and forecast method for an origin day."""
    return fc.history_gate(_state(spark, tables_dir, origin))


def seasonal_profile(spark, tables_dir, origin: int = DEFAULT_ORIGIN) -> DataFrame:
    """Profile cells (hour of day x weekend) of each zone's history."""
    return fc.seasonal_profile(_state(spark, tables_dir, origin))


def profile_lookup(spark, tables_dir, origin: int = DEFAULT_ORIGIN) -> DataFrame:
    """All 48 looked-up profile values per zone, with the source of each."""
    return fc.profile_lookup(fc.profile_maps(_state(spark, tables_dir, origin).cells))


def anomaly_ratios(spark, tables_dir, origin: int = DEFAULT_ORIGIN) -> DataFrame:
    """Actual over expected load for the latest 24 history rows per zone."""
    state = _state(spark, tables_dir, origin)
    return fc.anomaly_ratios(state, fc.profile_maps(state.cells))


def anomaly_multiplier(spark, tables_dir, origin: int = DEFAULT_ORIGIN) -> DataFrame:
    """Clipped median ratio and ratio volatility per zone."""
    state = _state(spark, tables_dir, origin)
    return fc.anomaly_multiplier(state.gate, fc.anomaly_ratios(state, fc.profile_maps(state.cells)))


def forecast_horizon(spark, tables_dir, origin: int = DEFAULT_ORIGIN, periods: int = 24) -> DataFrame:
    """The hourly timestamps to forecast after each zone's last observed hour."""
    return fc.forecast_horizon(_state(spark, tables_dir, origin).gate, periods).select(
        "zone_id", "origin_day", F.col("step").cast("int").alias("step"), "ds"
    )


def forecast(spark, tables_dir, origin: int = DEFAULT_ORIGIN, periods: int = 24, store: str | None = None) -> DataFrame:
    """Day-ahead hourly forecast with bands for every zone."""
    return fc.forecast(_state(spark, tables_dir, origin, hourly=_hourly(spark, tables_dir, store)), periods)


def forecast_bands(spark, tables_dir, origin: int = DEFAULT_ORIGIN, periods: int = 24) -> DataFrame:
    """Spread and bounds of every forecast step."""
    return fc.forecast_bands(fc.forecast(_state(spark, tables_dir, origin), periods, with_parts=True))


def forecast_stress(spark, tables_dir, origin: int = DEFAULT_ORIGIN, periods: int = 24) -> DataFrame:
    """Zones whose forecast passes 85% of capacity, with window, peak and severity."""
    t = _tables(spark, tables_dir)
    rows = fc.forecast(_state(spark, tables_dir, origin), periods)
    return stress.forecast_stress(rows, stress.zone_capacity(t.grid_zones))


def next_day_outlook(spark, tables_dir, day: int = DEFAULT_DAY) -> DataFrame:
    """Every registered zone: will it pass 85% of capacity on the day, when and by how much."""
    t = _tables(spark, tables_dir)
    return outlook.next_day_outlook(t.meter_readings, t.grid_zones, day, cut=_cut(spark))


def observed_stress(spark, tables_dir, day: int = DEFAULT_DAY) -> DataFrame:
    """Zones whose actual hourly load on a zone day passed 85% of capacity."""
    t = _tables(spark, tables_dir)
    loads = series.load_for_day(t.meter_readings, day).withColumn("day", F.lit(day))
    return stress.observed_stress(loads, stress.zone_capacity(t.grid_zones))


def stress_with_fallback(spark, tables_dir, first_day: int = 2, last_day: int = 28) -> DataFrame:
    """Per registered zone and day: forecast stress, else observed stress, else calm."""
    t = _tables(spark, tables_dir)
    outcomes, _ = assessment.outcomes_for_days(t.meter_readings, t.grid_zones, first_day, last_day, cut=_cut(spark))
    return outcomes


def weather_forecast(spark, tables_dir, first_day: int = 8, last_day: int = DEFAULT_DAY) -> DataFrame:
    """Hourly load a day ahead from history and temperature, beside the seasonal forecast."""
    hourly = _cut(spark)(weather.hourly_weather(_tables(spark, tables_dir).meter_readings))
    return weather.weather_forecast(hourly, first_day, last_day)


def _forecast_days(spark, tables_dir, first_day: int, last_day: int) -> tuple[DataFrame, DataFrame]:
    """The day-ahead forecasts for a range of days, and the hourly loads of these days."""
    hourly = _hourly(spark, tables_dir)
    rows = _cut(spark)(fc.forecast(_state(spark, tables_dir, first_day - 1, last_day - 1, hourly)))
    return rows, hourly.filter(F.col("day").between(first_day, last_day)).select("zone_id", "day", "hour", "load_kw")


def alert_backtest(spark, tables_dir, first_day: int = 3, last_day: int = DEFAULT_DAY) -> DataFrame:
    """Hits, misses and false alarms of the day-ahead stress alerts of every registered zone."""
    return stress.alert_backtest(_tables(spark, tables_dir).grid_zones, *_forecast_days(spark, tables_dir, first_day, last_day))


def stress_risk(spark, tables_dir, first_day: int = 3, last_day: int = DEFAULT_DAY) -> DataFrame:
    """The probability of stress a day ahead for every registered zone and day with a forecast."""
    zones = _tables(spark, tables_dir).grid_zones
    return relief.stress_risk(zones, *_forecast_days(spark, tables_dir, 2, last_day), first_day)


def relief_plan(spark, tables_dir, first_day: int = 2, last_day: int = DEFAULT_DAY, shift: float = 0.3) -> DataFrame:
    """Whom to ask to shift load, for every zone and day with forecast stress."""
    t = _tables(spark, tables_dir)
    rows, _ = _forecast_days(spark, tables_dir, first_day, last_day)
    peaks = rows.groupBy("zone_id", "origin_day").agg(F.min_by("ds", F.struct(-F.col("yhat"), "ds")).alias("peak_hour"))
    alerts = stress.forecast_stress(rows, stress.zone_capacity(t.grid_zones)).join(peaks, ["zone_id", "origin_day"]).select(
        "zone_id", (F.col("origin_day") + 1).cast("int").alias("day"), "peak_hour",
        (F.col("predicted_peak_kw") - F.col("capacity_kw") * F.lit(STRESS_THRESHOLD)).alias("needed_kw"),
    )
    return relief.relief_plan(t.meter_readings, t.households, _cut(spark)(alerts), shift)


def active_event_suppression(spark, tables_dir, as_of=None) -> DataFrame:
    """Zones with a stored event still active at ``as_of`` (default: the
    latest reading time, i.e. now for a store that is up to date)."""
    t = _tables(spark, tables_dir)
    if as_of is None:
        as_of = series.latest_reading_time(t.meter_readings)
    return stress.active_event_suppression(t.grid_zones, t.stress_events, as_of)


# -------------------------------------------------------------- backtest


def _backtest_inputs(spark, tables_dir, current_day, test_days):
    t = _tables(spark, tables_dir)
    # Without origins, last is before first and the jobs give no folds.
    first, last = backtest.fold_origins(current_day, test_days) or (2, 1)
    return t, _state(spark, tables_dir, first, max(first, last) + 1), first, last


def forecast_errors(spark, tables_dir, origin: int = DEFAULT_ORIGIN) -> DataFrame:
    """Forecast hours paired with actual load, with percentage and squared errors."""
    return backtest.forecast_errors(_state(spark, tables_dir, origin, origin + 1), origin, origin)


def backtest_folds(spark, tables_dir, current_day: int = 30, test_days: int = 3) -> DataFrame:
    """Backtest origins per registered zone and whether each had enough history."""
    t, history, first, last = _backtest_inputs(spark, tables_dir, current_day, test_days)
    folds = backtest.backtest_folds(t.grid_zones, history, first, max(first, last))
    return folds if last >= first else folds.limit(0)


def _registered_errors(t, history, first, last):
    errors = backtest.forecast_errors(history, first, max(first, last))
    errors = errors if last >= first else errors.limit(0)
    registered = errors.join(t.grid_zones.select("zone_id").distinct(), "zone_id", "left_semi")
    return _cut(t.spark)(registered)


def backtest_daily(spark, tables_dir, current_day: int = 30, test_days: int = 3) -> DataFrame:
    """Hours compared, MAPE and RMSE per zone and backtest fold."""
    t, history, first, last = _backtest_inputs(spark, tables_dir, current_day, test_days)
    return backtest.backtest_daily(_registered_errors(t, history, first, last)).select(
        "zone_id", F.col("origin_day").cast("int").alias("origin_day"), "hours", "mape", "rmse"
    )


def backtest_overall(spark, tables_dir, current_day: int = 30, test_days: int = 3) -> DataFrame:
    """Per registered zone: MAPE and RMSE pooled over all compared hours, with the folds."""
    t, history, first, last = _backtest_inputs(spark, tables_dir, current_day, test_days)
    return backtest.backtest_overall(t.grid_zones, _registered_errors(t, history, first, last))


# ------------------------------------------------------------- ingestion


def _admission(t: Tables) -> DataFrame:
    return admission.batch_admission(t.upload_files, t.reading_uploads, t.zone_uploads, t.household_uploads)


def batch_admission(spark, tables_dir) -> DataFrame:
    """Admission verdict and reason for every uploaded file."""
    return _admission(_tables(spark, tables_dir))


def _judged(t: Tables) -> DataFrame:
    return cleaning.judge_reading_lines(t.reading_uploads, admission.admitted_uploads(_admission(t), "readings"))


def drop_missing_keys(spark, tables_dir) -> DataFrame:
    """Upload lines of admitted readings files judged by the missing-key rule."""
    return cleaning.drop_missing_keys(_judged(_tables(spark, tables_dir)))


def coerce_timestamps(spark, tables_dir) -> DataFrame:
    """Upload timestamps parsed to UTC after the missing-key rule."""
    return cleaning.coerce_timestamps(_judged(_tables(spark, tables_dir)))


def coerce_load(spark, tables_dir) -> DataFrame:
    """Upload loads parsed after the key and timestamp rules (unclipped)."""
    return cleaning.coerce_load(_judged(_tables(spark, tables_dir)))


def clip_load(spark, tables_dir) -> DataFrame:
    """Per readings file: parsed lines and how many loads were clipped at 0 or capped at 500."""
    return cleaning.clip_load(_judged(_tables(spark, tables_dir)))


def normalise_labels(spark, tables_dir) -> DataFrame:
    """Trimmed ids and filled archetypes of parsed upload lines."""
    return cleaning.normalise_labels(_judged(_tables(spark, tables_dir)))


def dedup_keep_last(spark, tables_dir) -> DataFrame:
    """Loaded upload lines (last per file, household and timestamp) with how many they replaced."""
    return cleaning.dedup_keep_last(_judged(_tables(spark, tables_dir)))


def ingest_report(spark, tables_dir) -> DataFrame:
    """Per readings file: status, received, loaded, rejected and per-rule counts."""
    t = _tables(spark, tables_dir)
    return cleaning.ingest_report(t.upload_files, _admission(t), _judged(t), t.grid_zones)


def rejected_lines(spark, tables_dir) -> DataFrame:
    """Writes the quarantine table of rejected lines and returns it."""
    t = _tables(spark, tables_dir)
    return write_snapshot(cleaning.rejected_lines(_judged(t)), new_run_dir(spark, "quarantine") + "/rejected_lines")


def _ingest(spark, tables_dir, store: str | None) -> ingest_plan.ReadingsIngest:
    t = _tables(spark, tables_dir)
    run_dir = new_run_dir(spark, "ingest_readings")
    readings = ReadingStore(
        spark, append_path=f"{store or run_dir}/meter_readings", base_path=t.path("meter_readings")
    )
    return ingest_plan.ingest_readings(
        spark, t.upload_files, t.reading_uploads, t.zone_uploads, t.household_uploads, t.grid_zones, readings, run_dir
    )


def ingest_readings(spark, tables_dir, store: str | None = None) -> DataFrame:
    """Upload job over all readings files: store append, quarantine, report."""
    return _ingest(spark, tables_dir, store).report.select(
        "upload_id", "status", "received", "loaded", "rejected", "skipped", "unregistered"
    )


def readings_append(spark, tables_dir, store: str | None = None) -> DataFrame:
    """Rows the upload job appends to the reading store."""
    return _ingest(spark, tables_dir, store).appended


def upload_folder_ingest(spark, tables_dir, folder: str, store: str | None = None) -> DataFrame:
    """Take a folder of uploaded zone, household and readings files to the stores.

    ``upload_files`` is the manifest of the folder.  The new zone and household
    tables and the added readings are kept in ``store`` (by default a new one),
    and a later run on it goes on from them.  Returns one report row per file.
    """
    t = _tables(spark, tables_dir)
    store = store or new_run_dir(spark, "uploads")
    kept = {name: VersionedTable(spark, f"{store}/{name}") for name in ("grid_zones", "households")}
    current = {name: table.read() for name, table in kept.items()}
    zones, households = (t.table(name) if current[name] is None else current[name] for name in kept)
    readings = ReadingStore(spark, f"{store}/meter_readings", t.path("meter_readings"))
    done = folder_ingest.ingest_folder(spark, folder, t.upload_files, zones, households, readings, new_run_dir(spark, "upload_folder"))
    kept["grid_zones"].replace(done.zones)
    kept["households"].replace(done.households)
    return done.report


def clean_zones(spark, tables_dir) -> DataFrame:
    """Valid zone upload rows, the last per file and zone."""
    t = _tables(spark, tables_dir)
    return cleaning.clean_zones(t.zone_uploads, admission.admitted_uploads(_admission(t), "zones"))


def clean_households(spark, tables_dir) -> DataFrame:
    """Valid household upload rows, the last per file and household."""
    t = _tables(spark, tables_dir)
    return cleaning.clean_households(t.household_uploads, admission.admitted_uploads(_admission(t), "households"))


def zones_upsert(spark, tables_dir) -> DataFrame:
    """Writes the new zone table snapshot and returns it."""
    t = _tables(spark, tables_dir)
    table = dimensions.zones_upsert(t.grid_zones, clean_zones(spark, tables_dir), t.upload_files)
    return write_snapshot(table, new_run_dir(spark, "zones_upsert") + "/grid_zones")


def zones_insert_missing(spark, tables_dir) -> DataFrame:
    t = _tables(spark, tables_dir)
    table = dimensions.zones_insert_missing(t.grid_zones, clean_zones(spark, tables_dir), t.upload_files)
    return write_snapshot(table, new_run_dir(spark, "zones_insert_missing") + "/grid_zones")


def households_upsert(spark, tables_dir) -> DataFrame:
    """Writes the new household table and a count of rows skipped for unknown zones."""
    t = _tables(spark, tables_dir)
    run_dir = new_run_dir(spark, "households_upsert")
    applied, skipped = dimensions.household_updates(clean_households(spark, tables_dir), t.grid_zones)
    write_snapshot(skipped.groupBy("upload_id").agg(F.count("*").alias("skipped_unknown_zone")), run_dir + "/skipped")
    table = dimensions.households_upsert(t.households, applied, t.upload_files)
    return write_snapshot(table, run_dir + "/households", sort_within=["zone_id"])


def ingest_zones(spark, tables_dir) -> DataFrame:
    t = _tables(spark, tables_dir)
    report, _ = ingest_plan.ingest_zones(
        t.upload_files, t.zone_uploads, t.reading_uploads, t.household_uploads, t.grid_zones, new_run_dir(spark, "ingest_zones")
    )
    return report


def ingest_households(spark, tables_dir) -> DataFrame:
    t = _tables(spark, tables_dir)
    report, _ = ingest_plan.ingest_households(
        t.upload_files, t.household_uploads, t.reading_uploads, t.zone_uploads, t.grid_zones, t.households,
        new_run_dir(spark, "ingest_households"),
    )
    return report


def roster_load(spark, tables_dir) -> DataFrame:
    """Writes the roster unchanged, clustered by zone, and returns it."""
    t = _tables(spark, tables_dir)
    roster = t.households.repartitionByRange("zone_id", "household_id")
    return write_snapshot(roster, new_run_dir(spark, "roster_load") + "/households", sort_within=["zone_id", "household_id"])


def seed_households(spark, tables_dir) -> DataFrame:
    """Writes the extended roster and a report (rows added, new total); returns the added rows."""
    t = _tables(spark, tables_dir)
    run_dir = new_run_dir(spark, "seed_households")
    added = write_snapshot(dimensions.seed_households(t.meter_readings, t.households, t.grid_zones), run_dir + "/added")
    roster = write_snapshot(t.households.unionByName(added), run_dir + "/households", sort_within=["zone_id"])
    counts = reports.table_counts({"rows_added": added, "total_rows": roster})
    write_snapshot(counts, run_dir + "/report")
    return added


def zone_capacity(spark, tables_dir) -> DataFrame:
    """Registered zones with their registered household count; zones without households drop out."""
    t = _tables(spark, tables_dir)
    return dimensions.zone_capacity_report(t.grid_zones, t.households)


def unregistered_zones(spark, tables_dir) -> DataFrame:
    """Zones sending readings without being registered, with readings and meters."""
    t = _tables(spark, tables_dir)
    return reports.unregistered_zones(t.meter_readings, t.grid_zones)


# ---------------------------------------------------------------- advice

OPERATOR_EMAIL = "grid-operations@utility.example"


def _events_and_contributors(t: Tables):
    """Stored events and their contributors; the contributors (a scan of the
    events' zone days) are materialised once because several outputs read them."""
    events = t.stress_events
    return events, _cut(t.spark)(advice.event_contributors(events, t.meter_readings))


def overage_summary(spark, tables_dir) -> DataFrame:
    """Overage in kW and percent, risk level and a sentence per stored event."""
    return advice.overage_summary(_tables(spark, tables_dir).stress_events)


def stress_causes(spark, tables_dir) -> DataFrame:
    """Ordered likely causes per stored event."""
    return advice.stress_causes(*_events_and_contributors(_tables(spark, tables_dir)))


def archetype_nudges(spark, tables_dir) -> DataFrame:
    """A templated message and action per contributing household of each stored event."""
    _, contributors = _events_and_contributors(_tables(spark, tables_dir))
    return advice.archetype_nudges(contributors)


def default_analysis(spark, tables_dir) -> DataFrame:
    """Rule-based analysis per stored event, used when no model answer is usable."""
    return advice.default_analysis(*_events_and_contributors(_tables(spark, tables_dir)))


def analysis_requests(spark, tables_dir) -> DataFrame:
    """One JSON request per stored event with its ranked contributors."""
    return advice.analysis_requests(*_events_and_contributors(_tables(spark, tables_dir)))


def _analyses(t: Tables) -> DataFrame:
    events, contributors = _events_and_contributors(t)
    fallback = advice.default_analysis(events, contributors)
    return advice.analysis_reconcile(events, t.model_answers, fallback)


def analysis_reconcile(spark, tables_dir) -> DataFrame:
    """Structured analysis per stored event from its latest raw model answer."""
    return _analyses(_tables(spark, tables_dir))


def recommendation_fanout(spark, tables_dir) -> DataFrame:
    """One household row per nudge and one utility row per stored event."""
    t = _tables(spark, tables_dir)
    return advice.recommendation_fanout(t.stress_events, _analyses(t))


def stress_event_brief(spark, tables_dir) -> DataFrame:
    """Overage figures, causes and ranked contributors per stored event."""
    t = _tables(spark, tables_dir)
    events, contributors = _events_and_contributors(t)
    return advice.stress_event_brief(events, t.grid_zones, contributors)


def context_documents(spark, tables_dir) -> DataFrame:
    """A text digest per household: its zone, recent events and recommendations."""
    t = _tables(spark, tables_dir)
    return reports.context_documents(t.households, t.grid_zones, t.stress_events, t.recommendations)


# ---------------------------------------------------------------- outbox


def _routed(t: Tables, operator_email: str) -> DataFrame:
    return outbox.delivery_routing(t.recommendations, t.households, t.stress_events, t.grid_zones, operator_email)


def delivery_routing(spark, tables_dir, operator_email: str = OPERATOR_EMAIL) -> DataFrame:
    """Recipient and content of every stored recommendation, or why it cannot be sent."""
    return _routed(_tables(spark, tables_dir), operator_email).select(
        "rec_id", "deliverable", "reason", "recipient", "name", "zone_name", "text"
    )


def notification_render(spark, tables_dir, operator_email: str = OPERATOR_EMAIL) -> DataFrame:
    """Subject and escaped HTML body of every deliverable recommendation."""
    t = _tables(spark, tables_dir)
    return outbox.notification_render(_routed(t, operator_email), t.stress_events)


def mark_sent(spark, tables_dir) -> DataFrame:
    """Writes the updated recommendations table and returns the sent flags."""
    t = _tables(spark, tables_dir)
    table = write_snapshot(
        outbox.updated_recommendations(t.recommendations, t.delivery_receipts),
        new_run_dir(spark, "mark_sent") + "/recommendations",
    )
    return table.select("rec_id", "sent", "sent_at")


def dispatch_recommendations(spark, tables_dir, operator_email: str = OPERATOR_EMAIL) -> DataFrame:
    """Send job: route, write the rendered outbox, apply receipts, write the table."""
    t = _tables(spark, tables_dir)
    run_dir = new_run_dir(spark, "dispatch")
    routed = write_snapshot(_routed(t, operator_email), run_dir + "/routing")
    write_snapshot(outbox.notification_render(routed, t.stress_events), run_dir + "/outbox")
    table = write_snapshot(
        outbox.updated_recommendations(t.recommendations, t.delivery_receipts), run_dir + "/recommendations"
    )
    return outbox.dispatch_states(routed, table.select("rec_id", "sent", "sent_at"))


# --------------------------------------------------------------- reports


def event_detail(spark, tables_dir) -> DataFrame:
    """Stored events of registered zones with the zone name."""
    t = _tables(spark, tables_dir)
    return reports.event_detail(t.stress_events, t.grid_zones)


def latest_events(spark, tables_dir, n: int = 20, store: str | None = None) -> DataFrame:
    """The newest n stored events across zones."""
    t = _tables(spark, tables_dir)
    return reports.latest_events(with_appended(t.stress_events, store, "stress_events"), t.grid_zones, n)


def event_recommendations(spark, tables_dir) -> DataFrame:
    """Each event's recommendations in order of target type, then creation time."""
    return reports.event_recommendations(_tables(spark, tables_dir).recommendations)


def latest_recommendations(spark, tables_dir, n: int = 50, unsent_only: bool = False) -> DataFrame:
    """The newest n stored recommendations, optionally only unsent ones."""
    return reports.latest_recommendations(_tables(spark, tables_dir).recommendations, n, unsent_only)


def recent_events_per_zone(spark, tables_dir, n: int = 5) -> DataFrame:
    """The n latest stored events of every zone."""
    return reports.recent_events_per_zone(_tables(spark, tables_dir).stress_events, n)


def recent_recs_per_household(spark, tables_dir, n: int = 10) -> DataFrame:
    """The n latest stored recommendations of every household."""
    return reports.recent_recs_per_household(_tables(spark, tables_dir).recommendations, n)


def list_zones(spark, tables_dir) -> DataFrame:
    """All registered zones numbered by name."""
    return reports.list_zones(_tables(spark, tables_dir).grid_zones)


def zone_overview(spark, tables_dir) -> DataFrame:
    """Per registered zone: capacity, registered households and stored events."""
    t = _tables(spark, tables_dir)
    return reports.zone_overview(t.grid_zones, t.households, t.stress_events)


def table_counts(spark, tables_dir) -> DataFrame:
    """Row counts of the household and zone tables."""
    t = _tables(spark, tables_dir)
    return reports.table_counts({"households": t.households, "grid_zones": t.grid_zones})


def completeness_check(spark, tables_dir, days: int = 28) -> DataFrame:
    """Per zone: stored readings against meters x days x 24."""
    return reports.completeness_check(_tables(spark, tables_dir).meter_readings, days)


def daily_peaks(spark, tables_dir) -> DataFrame:
    """Highest zone total per zone and UTC date."""
    return reports.daily_peaks(_tables(spark, tables_dir).meter_readings)


def peak_breach_stats(spark, tables_dir) -> DataFrame:
    """Per registered zone: mean and maximum daily peak and share of days above 85% of capacity."""
    t = _tables(spark, tables_dir)
    return reports.peak_breach_stats(reports.daily_peaks(t.meter_readings), t.grid_zones)


def temperature_range(spark, tables_dir) -> DataFrame:
    """Lowest and highest temperature per zone."""
    return reports.temperature_range(_tables(spark, tables_dir).meter_readings)


def scenario_overlay(spark, tables_dir) -> DataFrame:
    """What-if hourly load with every stored stress event replayed as a
    scenario over its own hours (see :mod:`gridpulse.operators.scenarios`)."""
    t = _tables(spark, tables_dir)
    events = scenarios.scenarios_from_events(t.stress_events)
    return scenarios.scenario_overlay(series.hourly_by_day(t.meter_readings).drop("first_ts"), events)


def zone_load_growth(spark, tables_dir) -> DataFrame:
    """Weekly daily-peak growth per zone and the weekly peak against capacity."""
    t = _tables(spark, tables_dir)
    return reports.zone_load_growth(t.meter_readings, t.grid_zones)


def zone_day_weather(spark, tables_dir) -> DataFrame:
    """Temperature beside the daily peak per zone and UTC date."""
    return reports.zone_day_weather(_tables(spark, tables_dir).meter_readings)


def household_load_profile(spark, tables_dir) -> DataFrame:
    """Each household's mean load per hour of day and day type."""
    return reports.household_load_profile(_tables(spark, tables_dir).meter_readings)


def nudge_effect(spark, tables_dir) -> DataFrame:
    """How warned households changed their load in each stored event's window,
    compared with their neighbours."""
    t = _tables(spark, tables_dir)
    return effects.nudge_effect(t.stress_events, t.recommendations, t.meter_readings)


def household_peak_share(spark, tables_dir, first_day: int | None = None, last_day: int | None = None) -> DataFrame:
    """Each household's share of its zone's load in stressed hours, ranked within the zone."""
    t = _tables(spark, tables_dir)
    return meters.household_peak_share(t.meter_readings, t.grid_zones, first_day, last_day)


def heat_sensitivity(spark, tables_dir) -> DataFrame:
    """How strongly each household's load follows the temperature."""
    return meters.heat_sensitivity(_tables(spark, tables_dir).meter_readings)


def filled_hourly_load(spark, tables_dir) -> DataFrame:
    """Hourly zone load with silent meters estimated from their own habits."""
    return meters.filled_hourly_load(_tables(spark, tables_dir).meter_readings)


def meter_health(spark, tables_dir) -> DataFrame:
    """Silence, frozen values, impossible loads and conflicting corrections of every meter."""
    return meters.meter_health(_tables(spark, tables_dir).meter_readings)


def archetype_inference(spark, tables_dir) -> DataFrame:
    """Reported archetype of each meter, and the one its loads suggest."""
    return archetypes.archetype_inference(_cut(spark)(archetypes.meter_cells(_tables(spark, tables_dir).meter_readings)))


def event_window_peaks(spark, tables_dir) -> DataFrame:
    """Peak actual hour inside each stored event's window against capacity."""
    t = _tables(spark, tables_dir)
    return reports.event_window_peaks(t.stress_events, t.meter_readings)


def integrity_audit(spark, tables_dir) -> DataFrame:
    """Unique, not-null and foreign-key violations in the operational tables."""
    t = _tables(spark, tables_dir)
    return reports.integrity_audit(t.grid_zones, t.households, t.zone_forecasts, t.stress_events, t.recommendations)


# ---------------------------------------------------- derived tables, runs


def forecasts_replace(spark, tables_dir, origin: int = DEFAULT_ORIGIN) -> DataFrame:
    """Writes the new forecast table (processed zones: all registered zones)."""
    t = _tables(spark, tables_dir)
    hourly = _hourly(spark, tables_dir)
    rows = fc.forecast(_state(spark, tables_dir, origin, hourly=hourly)).join(
        t.grid_zones.select("zone_id").distinct(), "zone_id", "left_semi"
    )
    rows = rows.join(series.anchors_from_hourly(hourly), "zone_id").withColumn(
        "created_at", F.timestamp_add("HOUR", F.lit(origin * 24), F.col("anchor"))
    )
    table = assessment.replace_forecasts(t.zone_forecasts, rows, t.grid_zones)
    out = write_snapshot(table, new_run_dir(spark, "forecasts_replace") + "/zone_forecasts")
    return out.select("zone_id", "forecast_for", "predicted_load_kw", "actual_load_kw")


def stress_events_append(spark, tables_dir, day: int = DEFAULT_DAY, store: str | None = None) -> DataFrame:
    """Appends the day's events (ids from zone and day) not stored yet; returns them."""
    t = _tables(spark, tables_dir)
    hourly = _hourly(spark, tables_dir)
    outcomes, _ = assessment.outcomes_for_days(t.meter_readings, t.grid_zones, day, day, hourly=hourly)
    anchors = series.anchors_from_hourly(hourly)
    candidates = (
        outcomes.filter(F.col("outcome") != "calm")
        .join(anchors, "zone_id", "left")
        .select(
            assessment.event_id_expr(F.col("zone_id"), F.col("day")).alias("event_id"),
            "zone_id",
            F.col("day").cast("int").alias("day"),
            F.timestamp_add("HOUR", (F.col("day") - 1) * 24, F.col("anchor")).alias("detected_at"),
            "window_start",
            "window_end",
            "severity",
            "predicted_peak_kw",
            "capacity_kw",
        )
    )
    stored_events = with_appended(t.stress_events, store, "stress_events")
    new = write_snapshot(
        assessment.new_events_only(candidates, stored_events), new_run_dir(spark, "stress_events") + "/appended"
    )
    append_rows(new, store, "stress_events", t.stress_events)
    return new.select("zone_id", "day", "window_start", "window_end", "severity", "predicted_peak_kw", "capacity_kw")


def recommendations_append(spark, tables_dir, store: str | None = None) -> DataFrame:
    """Stores fanned-out recommendations as unsent rows; returns the appended rows."""
    t = _tables(spark, tables_dir)
    fan = advice.recommendation_fanout(t.stress_events, _analyses(t))
    linked = assessment.link_recommendations(fan, t.households)
    stored_recs = with_appended(t.recommendations, store, "recommendations")
    new = assessment.new_recommendations_only(assessment.recommendation_ids(linked), stored_recs)
    out = write_snapshot(
        new.withColumn("created_at", F.current_timestamp()), new_run_dir(spark, "recommendations") + "/appended"
    )
    append_rows(out, store, "recommendations", t.recommendations)
    return out.select(
        "event_id", "target_type", "household_id", "household_linked", "message", "action_suggested", "sent", "sent_at"
    )


def derived_reset(spark, tables_dir) -> DataFrame:
    """Writes empty snapshots of the three derived tables; inputs are untouched."""
    t = _tables(spark, tables_dir)
    run_dir = new_run_dir(spark, "derived_reset")
    parts = []
    for name in ("zone_forecasts", "stress_events", "recommendations"):
        before = t.table(name)
        empty = write_snapshot(before.limit(0), f"{run_dir}/{name}")
        parts.append(
            before.agg(F.count("*").alias("rows_before")).select(
                F.lit(name).alias("table_name"), "rows_before",
                F.lit(empty.count()).cast("bigint").alias("rows_after"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def csv_export(spark, tables_dir) -> DataFrame:
    """Writes zones, households and readings as headed CSV folders; returns rows written."""
    t = _tables(spark, tables_dir)
    run_dir = new_run_dir(spark, "csv_export")
    written = [
        ("grid_zones", csv_files.write_csv(t.grid_zones, run_dir + "/grid_zones")),
        ("households", csv_files.write_csv(t.households, run_dir + "/households")),
        ("meter_readings", csv_files.write_csv(csv_files.readings_for_export(t.meter_readings), run_dir + "/meter_readings")),
    ]
    return spark.createDataFrame(written, "table_name string, rows_written bigint")


def _assessment_run(spark, tables_dir, first_day: int, last_day: int, store: str | None, from_empty: bool = False):
    """Assess the days and store what they give.  With ``from_empty`` only
    ``store`` counts as stored, not the derived tables of the warehouse."""
    t = _tables(spark, tables_dir)
    run_dir = new_run_dir(spark, "assessment")
    base = (lambda df: df.limit(0)) if from_empty else (lambda df: df)
    stored_events = with_appended(base(t.stress_events), store, "stress_events")
    stored_recs = with_appended(base(t.recommendations), store, "recommendations")
    kept = VersionedTable(spark, f"{store or run_dir}/zone_forecasts")
    stored_forecasts = kept.read()
    if stored_forecasts is None:
        stored_forecasts = base(t.zone_forecasts)
    result = assessment.assess(t.meter_readings, t.grid_zones, stored_events, first_day, last_day, cut=_cut(spark))
    results = write_snapshot(result.results, run_dir + "/results")
    forecasts, processed = assessment.latest_forecasts(result.forecasts, result.processed)
    forecasts = forecasts.join(result.anchors, "zone_id").withColumn(
        "created_at", F.timestamp_add("HOUR", (F.col("day") - 1) * 24, F.col("anchor"))
    )
    kept.replace(assessment.replace_forecasts(stored_forecasts, forecasts, processed))
    events = write_snapshot(assessment.new_events_only(result.events, stored_events), run_dir + "/stress_events_appended")
    recs = assessment.recommendation_ids(
        assessment.link_recommendations(result.recommendations, t.households)
    ).join(events.select("event_id"), "event_id", "left_semi")
    recs = assessment.new_recommendations_only(recs, stored_recs).join(
        events.select("event_id", F.col("detected_at").alias("created_at")), "event_id"
    )
    recs = write_snapshot(recs, run_dir + "/recommendations_appended")
    # Events last: if a run ends in between, the next one still finds them new.
    append_rows(recs, store, "recommendations", t.recommendations, extra=("rank",))
    append_rows(events, store, "stress_events", t.stress_events, extra=("day",))
    return results


def daily_assessment(spark, tables_dir, day: int = DEFAULT_DAY, store: str | None = None) -> DataFrame:
    """Assess every registered zone for one day and store events and recommendations."""
    return _assessment_run(spark, tables_dir, day, day, store)


def assessment_backfill(
    spark, tables_dir, first_day: int = 2, last_day: int = DEFAULT_DAY, full_refresh: bool = False, store: str | None = None
) -> DataFrame:
    """Assess a range of days in one plan (see :mod:`gridpulse.operators.assessment`)."""
    if full_refresh and store is not None:
        raise ValueError("a full refresh starts from empty tables: give it no store")
    return _assessment_run(spark, tables_dir, first_day, last_day, store, from_empty=full_refresh)


def daily_operations(
    spark, tables_dir, first_day: int = 2, last_day: int = DEFAULT_DAY, operator_email: str = OPERATOR_EMAIL, store: str | None = None
) -> DataFrame:
    """Run the decision loop over a range of days and list whom to contact.

    Every day is assessed, and its forecasts, stress events and unsent
    recommendations go to ``store`` (by default a new one).  The recommendations
    are then read back from there with their recipients and events: one row each,
    with ``position`` 0 for the operator and otherwise the household's rank.  Days
    that the store has already add nothing.
    """
    store = store or new_run_dir(spark, "operations")
    _assessment_run(spark, tables_dir, first_day, last_day, store, from_empty=True)
    t = _tables(spark, tables_dir)
    recs, events = (spark.read.parquet(f"{store}/{name}") for name in ("recommendations", "stress_events"))
    routed = outbox.delivery_routing(recs, t.households, events, t.grid_zones, operator_email)
    return (
        recs.join(routed.select("rec_id", "deliverable", "reason", "recipient", "zone_name"), "rec_id")
        .join(events.drop("created_at"), "event_id")
        .select(
            "zone_id", "day", F.col("rank").cast("int").alias("position"), "target_type", "household_id", "deliverable", "reason",
            "recipient", "zone_name", "severity", "window_start", "window_end", "predicted_peak_kw",
        )
    )


def readings_compact(spark, tables_dir, store: str | None = None) -> DataFrame:
    """Rewrite the reading store with one reading per meter and time; returns its
    rows with how many others each replaced."""
    path = f"{store or new_run_dir(spark, 'compaction')}/meter_readings"
    return ReadingStore(spark, path, _tables(spark, tables_dir).path("meter_readings")).compact()
