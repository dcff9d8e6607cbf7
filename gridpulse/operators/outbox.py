"""Delivery of recommendations: routing, rendering and sent flags.

Routing decides per stored recommendation who receives it and what it
says, or why it cannot be sent; rendering builds HTML-escaped messages for
the deliverable rows (the outbox); receipts from the mail service then mark
rows sent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.functions.text import blank_to_null, html_escape, is_blank, trim_ws


def delivery_routing(recs: DataFrame, households: DataFrame, events: DataFrame, zones: DataFrame, operator_email: str) -> DataFrame:
    """Outbox routing: ``rec_id, deliverable, reason, recipient, name, zone_name, text``."""
    hh = households.groupBy("household_id").agg(
        F.first("email", ignorenulls=True).alias("hh_email"),
        F.first("name", ignorenulls=True).alias("hh_name"),
        F.lit(True).alias("linked"),
    )
    ev = events.groupBy("event_id").agg(F.first("zone_id", ignorenulls=True).alias("event_zone"))
    zn = zones.groupBy("zone_id").agg(F.first("zone_name", ignorenulls=True).alias("zone_name"))
    df = (
        recs.join(hh, "household_id", "left")
        .join(ev, "event_id", "left")
        .join(zn, F.col("event_zone") == zn.zone_id, "left")
        .drop(zn.zone_id)
    )
    target = F.col("target_type")
    reason = (
        F.when(F.col("sent"), F.lit("already_sent"))
        .when((target == "household") & F.col("linked").isNull(), F.lit("not_linked"))
        .when((target == "household") & is_blank("hh_email"), F.lit("no_email"))
        .when(target.isin("household", "utility"), F.lit(None).cast("string"))
        .otherwise(F.lit("unknown_target"))
    )
    text = F.when(
        target == "utility",
        F.when(~is_blank("message"), F.col("message")).when(~is_blank("action_suggested"), F.col("action_suggested")),
    ).otherwise(F.col("message"))
    return df.select(
        "rec_id",
        reason.isNull().alias("deliverable"),
        reason.alias("reason"),
        F.when(reason.isNull(), F.when(target == "household", trim_ws("hh_email")).otherwise(F.lit(operator_email))).alias("recipient"),
        F.when(target == "household", F.coalesce(blank_to_null("hh_name"), F.lit("Resident"))).alias("name"),
        F.coalesce(F.col("zone_name"), F.lit("Unknown Zone")).alias("zone_name"),
        text.alias("text"),
        "target_type",
        "message",
        "action_suggested",
        "event_id",
    )


def notification_render(routed: DataFrame, events: DataFrame) -> DataFrame:
    """Subject and HTML body for each deliverable row: ``rec_id, kind, recipient, subject, body_html``."""
    reasons = events.groupBy("event_id").agg(F.first("reasoning", ignorenulls=True).alias("reasoning"))
    df = routed.filter(F.col("deliverable")).join(reasons, "event_id", "left")
    e = html_escape
    household_subject = F.concat(F.lit("Energy tip for "), e("name"))
    household_body = F.concat(
        F.lit("<p>Hello "), e("name"), F.lit(",</p><p>"), F.coalesce(e("message"), F.lit("")),
        F.lit("</p><p><strong>Suggested action:</strong> "), F.coalesce(e("action_suggested"), F.lit("")),
        F.lit("</p><p>Thank you for helping keep your local grid running smoothly.</p>"),
    )
    utility_subject = F.concat(F.lit("Grid stress alert: "), e("zone_name"))
    utility_body = F.concat(
        F.lit("<p><strong>Zone:</strong> "), e("zone_name"), F.lit("</p><p><strong>Action:</strong> "),
        F.coalesce(e("text"), F.lit("")), F.lit("</p>"),
        F.when(F.col("reasoning").isNotNull(), F.concat(F.lit("<p><strong>Reasoning:</strong> "), e("reasoning"), F.lit("</p>"))).otherwise(F.lit("")),
    )
    household = F.col("target_type") == "household"
    return df.select(
        "rec_id",
        F.col("target_type").alias("kind"),
        "recipient",
        F.when(household, household_subject).otherwise(utility_subject).alias("subject"),
        F.when(household, household_body).otherwise(utility_body).alias("body_html"),
    )


def mark_sent(recs: DataFrame, receipts: DataFrame) -> DataFrame:
    """``rec_id, sent, sent_at`` after applying successful receipts."""
    ok = receipts.filter(F.col("ok") == F.lit(True)).groupBy("rec_id").agg(F.max("sent_at").alias("receipt_at"))
    return recs.join(ok, "rec_id", "left").select(
        "rec_id",
        (F.coalesce(F.col("sent"), F.lit(False)) | F.col("receipt_at").isNotNull()).alias("sent"),
        F.greatest(F.col("sent_at"), F.col("receipt_at")).alias("sent_at"),
    )


def updated_recommendations(recs: DataFrame, receipts: DataFrame) -> DataFrame:
    """The full recommendations table with sent flags applied."""
    flags = mark_sent(recs, receipts).withColumnsRenamed({"sent": "new_sent", "sent_at": "new_sent_at"})
    return recs.join(flags, "rec_id").withColumn("sent", F.col("new_sent")).withColumn("sent_at", F.col("new_sent_at")).drop("new_sent", "new_sent_at")


def dispatch_states(routed: DataFrame, flags: DataFrame) -> DataFrame:
    """``rec_id, state, reason, sent, sent_at`` after routing and receipts."""
    undeliverable = F.col("reason").isNotNull() & (F.col("reason") != "already_sent")
    return routed.select("rec_id", "reason").join(flags, "rec_id").select(
        "rec_id",
        F.when(undeliverable, F.lit("undeliverable")).when(F.col("sent"), F.lit("sent")).otherwise(F.lit("queued")).alias("state"),
        F.when(undeliverable, F.col("reason")).alias("reason"),
        "sent",
        "sent_at",
    )


# ----------------------------------------------------------------------
# Expected-result SQL (DuckDB).

MARK_SENT_SQL = """
SELECT r.rec_id, coalesce(r.sent, false) OR k.last_ok IS NOT NULL AS sent,
       CASE WHEN r.sent_at IS NULL THEN k.last_ok WHEN k.last_ok IS NULL THEN r.sent_at ELSE greatest(r.sent_at, k.last_ok) END AS sent_at
FROM recommendations r
LEFT JOIN (SELECT rec_id, max(sent_at) AS last_ok FROM delivery_receipts WHERE ok GROUP BY rec_id) k ON k.rec_id = r.rec_id"""

ROUTING_CTE_SQL = """routing AS (
    SELECT r.rec_id, r.target_type, r.message, r.action_suggested, r.sent,
           CASE WHEN r.sent THEN 'already_sent'
                WHEN r.target_type = 'household' AND h.household_id IS NULL THEN 'not_linked'
                WHEN r.target_type = 'household' AND coalesce(trim(h.email, __WS__), '') = '' THEN 'no_email'
                WHEN r.target_type IN ('household', 'utility') THEN NULL
                ELSE 'unknown_target' END AS reason,
           trim(h.email, __WS__) AS email, h.name AS hh_name, coalesce(z.zone_name, 'Unknown Zone') AS zone_name
    FROM recommendations r
    LEFT JOIN (SELECT household_id, first(email ORDER BY email NULLS LAST) AS email, first(name ORDER BY name NULLS LAST) AS name
               FROM households GROUP BY household_id) h ON h.household_id = r.household_id
    LEFT JOIN (SELECT event_id, first(zone_id) AS zone_id FROM stress_events GROUP BY event_id) e ON e.event_id = r.event_id
    LEFT JOIN (SELECT zone_id, first(zone_name) AS zone_name FROM grid_zones GROUP BY zone_id) z ON z.zone_id = e.zone_id
)"""

DELIVERY_ROUTING_SELECT = """
SELECT rec_id, reason IS NULL AS deliverable, reason,
       CASE WHEN reason IS NULL THEN CASE WHEN target_type = 'household' THEN email ELSE '{operator_email}' END END AS recipient,
       CASE WHEN target_type = 'household' THEN coalesce(nullif(trim(hh_name, __WS__), ''), 'Resident') END AS name,
       zone_name,
       CASE WHEN target_type = 'utility' THEN
            CASE WHEN coalesce(trim(message, __WS__), '') <> '' THEN message
                 WHEN coalesce(trim(action_suggested, __WS__), '') <> '' THEN action_suggested END
            ELSE message END AS text
FROM routing"""

DISPATCH_SELECT = """
SELECT r.rec_id,
       CASE WHEN r.reason IS NOT NULL AND r.reason <> 'already_sent' THEN 'undeliverable'
            WHEN m.sent THEN 'sent' ELSE 'queued' END AS state,
       CASE WHEN r.reason IS NOT NULL AND r.reason <> 'already_sent' THEN r.reason END AS reason,
       m.sent, m.sent_at
FROM routing r JOIN (""" + MARK_SENT_SQL + """) m ON m.rec_id = r.rec_id"""
