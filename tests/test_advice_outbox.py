"""Causes, templates, fallback analyses, answer reconciliation, fan-out,
routing, rendering and sent flags on small hand-built tables."""

from __future__ import annotations

import datetime as dt
from gridpulse.operators import outbox
from pyspark.sql import functions as F

EVENTS = (
    "event_id string, zone_id string, detected_at timestamp, window_start timestamp, window_end timestamp, "
    "severity string, predicted_peak_kw double, capacity_kw double, reasoning string"
)
CONTRIB = "event_id string, rank int, household_id string, archetype string, avg_load_kw double"
T = dt.datetime(2026, 6, 1)


def events(spark, rows):
    return spark.createDataFrame(rows, EVENTS)


def ev(eid, start_hour, severity="critical", peak=44.0, cap=40.0):
    return (eid, "z1", T, T + dt.timedelta(hours=start_hour), T + dt.timedelta(hours=start_hour + 2), severity, peak, cap, None)


def contributors(spark, eid, archetypes):
    rows = [(eid, i + 1, f"h{i + 1}", a, float(10 - i)) for i, a in enumerate(archetypes)]
    return spark.createDataFrame(rows, CONTRIB)


RECS = (
    "rec_id string, event_id string, target_type string, household_id string, message string, "
    "action_suggested string, sent boolean, sent_at timestamp, created_at timestamp"
)


def test_routing_reasons_and_escaping(spark):
    recs = spark.createDataFrame(
        [
            ("r1", "a", "household", "ghost", "m", "s", False, None, T),
            ("r2", "a", "household", "h2", "m", "s", False, None, T),
            ("r3", "a", "sms", None, "m", "s", False, None, T),
            ("r4", "a", "household", "h1", "<b>Shift</b> & save", "after 9 'pm'", False, None, T),
            ("r5", "a", "utility", None, "  ", "Act now", False, None, T),
            ("r6", "a", "household", "h1", "m", "s", True, T, T),
        ],
        RECS,
    )
    # Households, emails and message texts are made up for the test.
    households = spark.createDataFrame(
        [("h1", "z1", None, " h1@mail.example ", "family"), ("h2", "z1", "Bo", "  ", "wfh")],
        "household_id string, zone_id string, name string, email string, archetype string",
    )
    e = events(spark, [ev("a", 18)]).withColumn("reasoning", F.lit('peak "high" <now>'))
    zones = spark.createDataFrame([("z1", "North & South", 40.0, 1)], "zone_id string, zone_name string, capacity_kw double, household_count int")
    routed = outbox.delivery_routing(recs, households, e, zones, "ops@utility.example")
    out = {r.rec_id: r for r in routed.collect()}
    assert out["r1"].reason == "not_linked"
    assert out["r2"].reason == "no_email"
    assert out["r3"].reason == "unknown_target"
    assert out["r6"].reason == "already_sent"
    assert (out["r4"].recipient, out["r4"].name) == ("h1@mail.example", "Resident")
    assert (out["r5"].recipient, out["r5"].text) == ("ops@utility.example", "Act now")
    rendered = {r.rec_id: r for r in outbox.notification_render(routed, e).collect()}
    assert set(rendered) == {"r4", "r5"}
    body = rendered["r4"].body_html
    assert "&lt;b&gt;Shift&lt;/b&gt; &amp; save" in body and "<b>Shift" not in body and "&#x27;pm&#x27;" in body
    assert "North &amp; South" in rendered["r5"].subject
    assert "&quot;high&quot; &lt;now&gt;" in rendered["r5"].body_html


def test_mark_sent_is_idempotent(spark):
    recs = spark.createDataFrame(
        [("r1", "a", "utility", None, "m", "m", False, None, T), ("r2", "a", "utility", None, "m", "m", True, T, T)], RECS
    )
    receipts = spark.createDataFrame(
        [("r1", False, T + dt.timedelta(hours=1)), ("r1", True, T + dt.timedelta(hours=2)),
         ("r1", True, T + dt.timedelta(hours=2)), ("r1", None, T + dt.timedelta(hours=5)), ("zz", True, T)],
        "rec_id string, ok boolean, sent_at timestamp",
    )
    once = outbox.updated_recommendations(recs, receipts)
    flags = {r.rec_id: (r.sent, r.sent_at) for r in once.collect()}
    assert flags == {"r1": (True, T + dt.timedelta(hours=2)), "r2": (True, T)}
    twice = outbox.updated_recommendations(once, receipts)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
