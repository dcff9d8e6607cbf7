"""Cleaning rules for uploaded rows.

Readings lines are judged by four rules in order; a line rejected by one
rule is not judged by later ones:

1. ``missing_key``: household, zone or timestamp NULL or blank;
2. ``bad_timestamp``: timestamp not in an accepted UTC layout;
3. ``bad_load``: load not a finite decimal number;
4. ``duplicate``: within one file, a later line has the same household
   and timestamp (zone is not part of the key).

Surviving loads are clipped into [0, 500] kW; ids are trimmed and a missing
archetype becomes ``unknown``.  One projection tags every line and a single
shuffle (by file, household and timestamp) ranks repeats, so the tagged
table feeds the store, the quarantine and the reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.config import DEFAULT_ARCHETYPE, LOAD_CAP_KW, LOAD_FLOOR_KW
from gridpulse.functions.text import blank_to_null, is_blank, parse_decimal, parse_utc_timestamp, trim_ws

RAW_READING_FIELDS = ["household_id", "zone_id", "archetype", "timestamp", "load_kw", "temperature_c"]


def judge_reading_lines(lines: DataFrame, admitted: DataFrame) -> DataFrame:
    """Tag every line of admitted readings files.

    Columns: ``line_id, upload_id, line_no``, the raw fields prefixed
    ``raw_``, then ``household_id, zone_id`` (trimmed), ``archetype``
    (normalised), ``ts``, ``parsed_load`` (unclipped), ``load_kw``
    (clipped), ``temperature_c`` (parsed), ``reason`` (NULL when loaded)
    and ``superseded`` (lines of the same key this loaded line replaced).
    """
    rows = lines.join(admitted, "upload_id", "left_semi")
    raw = [F.col(c).alias("raw_" + c) for c in RAW_READING_FIELDS]
    parsed = rows.select(
        "line_id",
        "upload_id",
        "line_no",
        *raw,
        trim_ws("household_id").alias("household_id"),
        trim_ws("zone_id").alias("zone_id"),
        F.coalesce(blank_to_null("archetype"), F.lit(DEFAULT_ARCHETYPE)).alias("archetype"),
        parse_utc_timestamp("timestamp").alias("ts"),
        parse_decimal("load_kw").alias("parsed_load"),
        parse_decimal("temperature_c").alias("temperature_c"),
    )
    missing_key = is_blank("household_id") | is_blank("zone_id") | is_blank("raw_timestamp")
    tagged = parsed.withColumn(
        "rule_reason",
        F.when(missing_key, F.lit("missing_key"))
        .when(F.col("ts").isNull(), F.lit("bad_timestamp"))
        .when(F.col("parsed_load").isNull(), F.lit("bad_load")),
    ).withColumn("_passed", F.col("rule_reason").isNull())
    # Both windows name the same columns, so the lines are sorted once.
    key = Window.partitionBy("upload_id", "household_id", "ts", "_passed")
    latest = key.orderBy(F.col("line_no").desc(), F.col("line_id").desc())
    ranked = tagged.withColumn("_n", F.row_number().over(latest)).withColumn(
        "_dups", F.count("*").over(key)
    )
    passed = F.col("_passed")
    return ranked.select(
        "line_id",
        "upload_id",
        "line_no",
        *["raw_" + c for c in RAW_READING_FIELDS],
        "household_id",
        "zone_id",
        "archetype",
        "ts",
        "parsed_load",
        F.least(F.greatest(F.col("parsed_load"), F.lit(LOAD_FLOOR_KW)), F.lit(LOAD_CAP_KW)).alias("load_kw"),
        "temperature_c",
        F.when(~passed, F.col("rule_reason"))
        .when(F.col("_n") > 1, F.lit("duplicate"))
        .alias("reason"),
        F.when(passed & (F.col("_n") == 1), F.col("_dups") - 1).cast("bigint").alias("superseded"),
    )


def drop_missing_keys(judged: DataFrame) -> DataFrame:
    """Every considered line: ``line_id, upload_id, line_no, kept, reason``."""
    missing = F.coalesce(F.col("reason") == "missing_key", F.lit(False))
    return judged.select(
        "line_id",
        "upload_id",
        "line_no",
        (~missing).alias("kept"),
        F.when(missing, F.lit("missing_key")).alias("reason"),
    )


def coerce_timestamps(judged: DataFrame) -> DataFrame:
    """Lines past the key rule: ``line_id, upload_id, ts, reason``."""
    return judged.filter(F.col("reason").isNull() | (F.col("reason") != "missing_key")).select(
        "line_id",
        "upload_id",
        "ts",
        F.when(F.col("reason") == "bad_timestamp", F.lit("bad_timestamp")).alias("reason"),
    )


def _past(reasons):
    return F.col("reason").isNull() | ~F.col("reason").isin(*reasons)


def coerce_load(judged: DataFrame) -> DataFrame:
    """Lines past the key and timestamp rules: ``line_id, upload_id, load_kw, reason``."""
    return judged.filter(_past(["missing_key", "bad_timestamp"])).select(
        "line_id",
        "upload_id",
        F.col("parsed_load").alias("load_kw"),
        F.when(F.col("reason") == "bad_load", F.lit("bad_load")).alias("reason"),
    )


def parsed_lines(judged: DataFrame) -> DataFrame:
    """Lines that passed the key, timestamp and load rules (repeats included)."""
    return judged.filter(_past(["missing_key", "bad_timestamp", "bad_load"]))


def clip_load(judged: DataFrame) -> DataFrame:
    """Per file with parsed lines: ``upload_id, rows, clipped, capped``."""
    return parsed_lines(judged).groupBy("upload_id").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("parsed_load") < LOAD_FLOOR_KW).alias("clipped"),
        F.count_if(F.col("parsed_load") > LOAD_CAP_KW).alias("capped"),
    )


def normalise_labels(judged: DataFrame) -> DataFrame:
    """Parsed lines with trimmed ids and a filled archetype."""
    return parsed_lines(judged).select("line_id", "household_id", "zone_id", "archetype")


def dedup_keep_last(judged: DataFrame) -> DataFrame:
    """Loaded lines: ``line_id, upload_id, household_id, ts, superseded``."""
    return judged.filter(F.col("reason").isNull()).select(
        "line_id", "upload_id", "household_id", "ts", "superseded"
    )


def rejected_lines(judged: DataFrame) -> DataFrame:
    """The quarantine: every rejected line with its rule and raw fields."""
    return judged.filter(F.col("reason").isNotNull()).select(
        "line_id",
        "upload_id",
        "line_no",
        "reason",
        *[F.col("raw_" + c).alias(c) for c in RAW_READING_FIELDS],
    )


def loaded_readings(judged: DataFrame) -> DataFrame:
    """Readings to append: ``household_id, zone_id, archetype, ts, load_kw, temperature_c, batch_id``."""
    return judged.filter(F.col("reason").isNull()).select(
        "household_id",
        "zone_id",
        "archetype",
        "ts",
        "load_kw",
        "temperature_c",
        F.col("upload_id").alias("batch_id"),
    )


def ingest_report(files: DataFrame, admission: DataFrame, judged: DataFrame, zones: DataFrame) -> DataFrame:
    """Per readings file: status and counts (see the module docstring).

    Refused files report ``error`` with zero counts.
    """
    registered = zones.select(F.col("zone_id").alias("_zone")).distinct()
    flagged = judged.join(registered, judged.zone_id == registered._zone, "left")
    loaded = F.col("reason").isNull()
    counts = flagged.groupBy("upload_id").agg(
        F.count("*").alias("received"),
        F.count_if(loaded).alias("loaded"),
        F.count_if(F.col("reason") == "missing_key").alias("missing_key"),
        F.count_if(F.col("reason") == "bad_timestamp").alias("bad_timestamp"),
        F.count_if(F.col("reason") == "bad_load").alias("bad_load"),
        F.count_if(F.col("reason") == "duplicate").alias("duplicates"),
        F.count_if(loaded & (F.col("parsed_load") < LOAD_FLOOR_KW)).alias("clipped"),
        F.count_if(loaded & (F.col("parsed_load") > LOAD_CAP_KW)).alias("capped"),
        F.count_if(loaded & F.col("_zone").isNull()).alias("unregistered"),
    )
    readings_files = admission.filter(F.col("kind") == "readings").select("upload_id", "admitted")
    metrics = ["received", "loaded", "missing_key", "bad_timestamp", "bad_load", "duplicates", "clipped", "capped", "unregistered"]
    df = readings_files.join(counts, "upload_id", "left")
    zero = {m: F.when(F.col("admitted"), F.coalesce(F.col(m), F.lit(0))).otherwise(F.lit(0)).cast("bigint") for m in metrics}
    df = df.select("upload_id", *[zero[m].alias(m) for m in metrics])
    rejected = F.col("received") - F.col("loaded")
    return df.select(
        "upload_id",
        F.when(F.col("loaded") == 0, F.lit("error"))
        .when(rejected == 0, F.lit("ok"))
        .otherwise(F.lit("partial"))
        .alias("status"),
        "received",
        "loaded",
        rejected.alias("rejected"),
        "missing_key",
        "bad_timestamp",
        "bad_load",
        "duplicates",
        "clipped",
        "capped",
        "unregistered",
    )


# ------------------------------------------------------------ dimensions


def _keep_last(df: DataFrame, keys: list[str]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(F.col("line_no").desc(), F.col("line_id").desc())
    return df.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") == 1).drop("_n")


def clean_zones(zone_rows: DataFrame, admitted: DataFrame) -> DataFrame:
    """Valid zone rows, last per file and zone: ``upload_id, zone_id, zone_name, capacity_kw, line_no``."""
    cap = parse_decimal("capacity_kw")
    valid = (
        zone_rows.join(admitted, "upload_id", "left_semi")
        .select(
            "line_id",
            "upload_id",
            "line_no",
            trim_ws("zone_id").alias("zone_id"),
            trim_ws("zone_name").alias("zone_name"),
            cap.alias("capacity_kw"),
        )
        .filter(
            ~is_blank("zone_id") & ~is_blank("zone_name") & F.col("capacity_kw").isNotNull() & (F.col("capacity_kw") > 0)
        )
    )
    return _keep_last(valid, ["upload_id", "zone_id"]).select(
        "upload_id", "zone_id", "zone_name", "capacity_kw", "line_no"
    )


def clean_households(household_rows: DataFrame, admitted: DataFrame) -> DataFrame:
    """Valid household rows, last per file and household."""
    valid = (
        household_rows.join(admitted, "upload_id", "left_semi")
        .filter(~is_blank("household_id") & ~is_blank("zone_id"))
        .select(
            "line_id",
            "upload_id",
            "line_no",
            trim_ws("household_id").alias("household_id"),
            trim_ws("zone_id").alias("zone_id"),
            blank_to_null("name").alias("name"),
            blank_to_null("email").alias("email"),
            F.coalesce(blank_to_null("archetype"), F.lit(DEFAULT_ARCHETYPE)).alias("archetype"),
        )
    )
    return _keep_last(valid, ["upload_id", "household_id"]).select(
        "upload_id", "household_id", "zone_id", "name", "email", "archetype", "line_no"
    )


def dimension_report(admission: DataFrame, kind: str, received: DataFrame, loaded: DataFrame, cleaned: DataFrame | None = None) -> DataFrame:
    """Per file of one kind: ``upload_id, status, received, loaded, rejected``
    (plus ``unknown_zone`` when ``cleaned`` is given)."""
    rec = received.groupBy("upload_id").agg(F.count("*").alias("received"))
    lod = loaded.groupBy("upload_id").agg(F.count("*").alias("loaded"))
    df = (
        admission.filter(F.col("kind") == kind)
        .select("upload_id", "admitted")
        .join(rec, "upload_id", "left")
        .join(lod, "upload_id", "left")
    )
    metrics = ["received", "loaded"]
    if cleaned is not None:
        df = df.join(cleaned.groupBy("upload_id").agg(F.count("*").alias("cleaned")), "upload_id", "left")
        metrics.append("cleaned")
    df = df.select(
        "upload_id",
        *[
            F.when(F.col("admitted"), F.coalesce(F.col(m), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias(m)
            for m in metrics
        ],
    )
    rejected = F.col("received") - F.col("loaded")
    gate = F.col("cleaned") if cleaned is not None else F.col("loaded")
    status = F.when(gate == 0, F.lit("error")).when(rejected == 0, F.lit("ok")).otherwise(F.lit("partial"))
    cols = ["upload_id", status.alias("status"), "received", "loaded", rejected.alias("rejected")]
    if cleaned is not None:
        cols.append((F.col("cleaned") - F.col("loaded")).alias("unknown_zone"))
    return df.select(*cols)


# ----------------------------------------------------------------------
# Expected-result SQL (DuckDB).  ``judged`` tags every line of admitted readings
# files; it follows the admission CTEs.

JUDGED_CTES_SQL = """raw_lines AS (
    SELECT l.*,
           nullif(trim(l.household_id, __WS__), '') AS hh, nullif(trim(l.zone_id, __WS__), '') AS zn,
           nullif(trim(l.timestamp, __WS__), '') AS ts_text, trim(l.load_kw, __WS__) AS load_text,
           trim(l.temperature_c, __WS__) AS temp_text, nullif(trim(l.archetype, __WS__), '') AS arch
    FROM reading_uploads l
    JOIN adm a ON a.upload_id = l.upload_id AND a.kind = 'readings' AND a.reason IS NULL __SKIP__
),
parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}( UTC|Z|\\+00:00)?')
                THEN timezone('UTC', try_strptime(substr(ts_text, 1, 10) || ' ' || substr(ts_text, 12, 8), '%Y-%m-%d %H:%M:%S')) END AS ts,
           CASE WHEN regexp_full_match(load_text, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
                 AND isfinite(TRY_CAST(load_text AS DOUBLE)) THEN TRY_CAST(load_text AS DOUBLE) + 0.0 END AS parsed_load,
           CASE WHEN regexp_full_match(temp_text, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
                 AND isfinite(TRY_CAST(temp_text AS DOUBLE)) THEN TRY_CAST(temp_text AS DOUBLE) + 0.0 END AS temp
    FROM raw_lines
),
tagged AS (
    SELECT *,
           CASE WHEN hh IS NULL OR zn IS NULL OR ts_text IS NULL THEN 'missing_key'
                WHEN ts IS NULL THEN 'bad_timestamp'
                WHEN parsed_load IS NULL THEN 'bad_load' END AS rule_reason
    FROM parsed
),
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY upload_id, hh, ts, rule_reason IS NULL ORDER BY line_no DESC, line_id DESC) AS n,
           count(*) OVER (PARTITION BY upload_id, hh, ts, rule_reason IS NULL) AS dups
    FROM tagged
),
judged AS (
    SELECT line_id, upload_id, line_no, household_id AS raw_household_id, zone_id AS raw_zone_id,
           archetype AS raw_archetype, timestamp AS raw_timestamp, load_kw AS raw_load_kw,
           temperature_c AS raw_temperature_c,
           coalesce(hh, trim(household_id, __WS__)) AS household_id, coalesce(zn, trim(zone_id, __WS__)) AS zone_id,
           coalesce(arch, 'unknown') AS archetype, ts, parsed_load,
           least(greatest(parsed_load, 0.0), 500.0) AS load_kw, temp AS temperature_c,
           CASE WHEN rule_reason IS NOT NULL THEN rule_reason WHEN n > 1 THEN 'duplicate' END AS reason,
           CASE WHEN rule_reason IS NULL AND n = 1 THEN dups - 1 END AS superseded
    FROM ranked
),
report AS (
    SELECT a.upload_id,
           CASE WHEN a.reason IS NULL THEN coalesce(j.received, 0) ELSE 0 END AS received,
           CASE WHEN a.reason IS NULL THEN coalesce(j.loaded, 0) ELSE 0 END AS loaded,
           CASE WHEN a.reason IS NULL THEN coalesce(j.missing_key, 0) ELSE 0 END AS missing_key,
           CASE WHEN a.reason IS NULL THEN coalesce(j.bad_timestamp, 0) ELSE 0 END AS bad_timestamp,
           CASE WHEN a.reason IS NULL THEN coalesce(j.bad_load, 0) ELSE 0 END AS bad_load,
           CASE WHEN a.reason IS NULL THEN coalesce(j.duplicates, 0) ELSE 0 END AS duplicates,
           CASE WHEN a.reason IS NULL THEN coalesce(j.clipped, 0) ELSE 0 END AS clipped,
           CASE WHEN a.reason IS NULL THEN coalesce(j.capped, 0) ELSE 0 END AS capped,
           CASE WHEN a.reason IS NULL THEN coalesce(j.unregistered, 0) ELSE 0 END AS unregistered
    FROM adm a LEFT JOIN (
        SELECT upload_id, count(*) AS received, count(*) FILTER (WHERE reason IS NULL) AS loaded,
               count(*) FILTER (WHERE reason = 'missing_key') AS missing_key,
               count(*) FILTER (WHERE reason = 'bad_timestamp') AS bad_timestamp,
               count(*) FILTER (WHERE reason = 'bad_load') AS bad_load,
               count(*) FILTER (WHERE reason = 'duplicate') AS duplicates,
               count(*) FILTER (WHERE reason IS NULL AND parsed_load < 0) AS clipped,
               count(*) FILTER (WHERE reason IS NULL AND parsed_load > 500) AS capped,
               count(*) FILTER (WHERE reason IS NULL AND zone_id NOT IN (SELECT zone_id FROM grid_zones)) AS unregistered
        FROM judged GROUP BY upload_id
    ) j ON j.upload_id = a.upload_id
    WHERE a.kind = 'readings' __SKIP_REPORT__
)"""

REPORT_SELECT_SQL = """
SELECT upload_id,
       CASE WHEN loaded = 0 THEN 'error' WHEN received - loaded = 0 THEN 'ok' ELSE 'partial' END AS status,
       received, loaded, received - loaded AS rejected, missing_key, bad_timestamp, bad_load, duplicates,
       clipped, capped, unregistered
FROM report"""

DROP_MISSING_KEYS_SELECT = """
SELECT line_id, upload_id, line_no, coalesce(reason <> 'missing_key', true) AS kept,
       CASE WHEN reason = 'missing_key' THEN 'missing_key' END AS reason
FROM judged"""

COERCE_TIMESTAMPS_SELECT = """
SELECT line_id, upload_id, ts, CASE WHEN reason = 'bad_timestamp' THEN 'bad_timestamp' END AS reason
FROM judged WHERE reason IS NULL OR reason <> 'missing_key'"""

COERCE_LOAD_SELECT = """
SELECT line_id, upload_id, parsed_load AS load_kw, CASE WHEN reason = 'bad_load' THEN 'bad_load' END AS reason
FROM judged WHERE reason IS NULL OR reason NOT IN ('missing_key', 'bad_timestamp')"""

CLIP_LOAD_SELECT = """
SELECT upload_id, count(*) AS rows, count(*) FILTER (WHERE parsed_load < 0) AS clipped,
       count(*) FILTER (WHERE parsed_load > 500) AS capped
FROM judged WHERE reason IS NULL OR reason = 'duplicate' GROUP BY upload_id"""

NORMALISE_LABELS_SELECT = """
SELECT line_id, household_id, zone_id, archetype FROM judged WHERE reason IS NULL OR reason = 'duplicate'"""

DEDUP_KEEP_LAST_SELECT = """
SELECT line_id, upload_id, household_id, ts, superseded FROM judged WHERE reason IS NULL"""

REJECTED_LINES_SELECT = """
SELECT line_id, upload_id, line_no, reason, raw_household_id AS household_id, raw_zone_id AS zone_id,
       raw_archetype AS archetype, raw_timestamp AS timestamp, raw_load_kw AS load_kw,
       raw_temperature_c AS temperature_c
FROM judged WHERE reason IS NOT NULL"""

READINGS_APPEND_SELECT = """
SELECT household_id, zone_id, archetype, ts, load_kw, temperature_c, upload_id AS batch_id
FROM judged WHERE reason IS NULL"""

INGEST_READINGS_SELECT = """
SELECT upload_id, status, received, loaded, rejected, skipped, unregistered FROM (
    SELECT upload_id,
           CASE WHEN loaded = 0 THEN 'error' WHEN received - loaded = 0 THEN 'ok' ELSE 'partial' END AS status,
           received, loaded, received - loaded AS rejected, false AS skipped, unregistered
    FROM report
    UNION ALL
    SELECT upload_id, 'error', 0, 0, 0, true, 0 FROM upload_files
    WHERE kind = 'readings' AND upload_id IN (SELECT batch_id FROM meter_readings WHERE batch_id IS NOT NULL)
)"""

# Filters that leave out files already present in the reading store.
SKIP_STORED_SQL = "AND l.upload_id NOT IN (SELECT batch_id FROM meter_readings WHERE batch_id IS NOT NULL)"
SKIP_STORED_REPORT_SQL = "AND a.upload_id NOT IN (SELECT batch_id FROM meter_readings WHERE batch_id IS NOT NULL)"

CLEAN_ZONES_CTE_SQL = """clean_zones AS (
    SELECT upload_id, zone_id, zone_name, capacity_kw, line_no FROM (
        SELECT z.upload_id, z.line_no, trim(z.zone_id, __WS__) AS zone_id, trim(z.zone_name, __WS__) AS zone_name,
               CASE WHEN regexp_full_match(trim(z.capacity_kw, __WS__), '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
                     AND isfinite(TRY_CAST(trim(z.capacity_kw, __WS__) AS DOUBLE))
                    THEN TRY_CAST(trim(z.capacity_kw, __WS__) AS DOUBLE) + 0.0 END AS capacity_kw,
               row_number() OVER (PARTITION BY z.upload_id, trim(z.zone_id, __WS__) ORDER BY z.line_no DESC, z.line_id DESC) AS n
        FROM zone_uploads z JOIN adm a ON a.upload_id = z.upload_id AND a.kind = 'zones' AND a.reason IS NULL
        WHERE coalesce(trim(z.zone_id, __WS__), '') <> '' AND coalesce(trim(z.zone_name, __WS__), '') <> ''
          AND (CASE WHEN regexp_full_match(trim(z.capacity_kw, __WS__), '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
                     AND isfinite(TRY_CAST(trim(z.capacity_kw, __WS__) AS DOUBLE))
                    THEN TRY_CAST(trim(z.capacity_kw, __WS__) AS DOUBLE) END) > 0
    ) WHERE n = 1
)"""

CLEAN_HOUSEHOLDS_CTE_SQL = """clean_households AS (
    SELECT upload_id, household_id, zone_id, name, email, archetype, line_no FROM (
        SELECT h.upload_id, h.line_no, trim(h.household_id, __WS__) AS household_id, trim(h.zone_id, __WS__) AS zone_id,
               nullif(trim(h.name, __WS__), '') AS name, nullif(trim(h.email, __WS__), '') AS email,
               coalesce(nullif(trim(h.archetype, __WS__), ''), 'unknown') AS archetype,
               row_number() OVER (PARTITION BY h.upload_id, trim(h.household_id, __WS__) ORDER BY h.line_no DESC, h.line_id DESC) AS n
        FROM household_uploads h JOIN adm a ON a.upload_id = h.upload_id AND a.kind = 'households' AND a.reason IS NULL
        WHERE coalesce(trim(h.household_id, __WS__), '') <> '' AND coalesce(trim(h.zone_id, __WS__), '') <> ''
    ) WHERE n = 1
)"""

INGEST_ZONES_SELECT = """
SELECT upload_id,
       CASE WHEN loaded = 0 THEN 'error' WHEN received - loaded = 0 THEN 'ok' ELSE 'partial' END AS status,
       received, loaded, received - loaded AS rejected
FROM (
    SELECT a.upload_id,
           CASE WHEN a.reason IS NULL THEN (SELECT count(*) FROM zone_uploads z WHERE z.upload_id = a.upload_id) ELSE 0 END AS received,
           CASE WHEN a.reason IS NULL THEN (SELECT count(*) FROM clean_zones c WHERE c.upload_id = a.upload_id) ELSE 0 END AS loaded
    FROM adm a WHERE a.kind = 'zones'
)"""

INGEST_HOUSEHOLDS_SELECT = """
SELECT upload_id,
       CASE WHEN cleaned = 0 THEN 'error' WHEN received - loaded = 0 THEN 'ok' ELSE 'partial' END AS status,
       received, loaded, received - loaded AS rejected, cleaned - loaded AS unknown_zone
FROM (
    SELECT a.upload_id,
           CASE WHEN a.reason IS NULL THEN (SELECT count(*) FROM household_uploads h WHERE h.upload_id = a.upload_id) ELSE 0 END AS received,
           CASE WHEN a.reason IS NULL THEN (SELECT count(*) FROM clean_households c WHERE c.upload_id = a.upload_id) ELSE 0 END AS cleaned,
           CASE WHEN a.reason IS NULL THEN (SELECT count(*) FROM clean_households c WHERE c.upload_id = a.upload_id
                AND c.zone_id IN (SELECT zone_id FROM grid_zones)) ELSE 0 END AS loaded
    FROM adm a WHERE a.kind = 'households'
)"""


def judged_sql(select: str, skip_stored: bool = False, extra_ctes: str = "") -> str:
    """Assemble a expected-result statement over the judged upload lines."""
    from gridpulse.operators.admission import ADMISSION_CTES_SQL, WS_SQL

    judged = (
        JUDGED_CTES_SQL.replace("__SKIP__", SKIP_STORED_SQL if skip_stored else "")
        .replace("__SKIP_REPORT__", SKIP_STORED_REPORT_SQL if skip_stored else "")
        .replace("__WS__", WS_SQL)
    )
    extra = (",\n" + extra_ctes.replace("__WS__", WS_SQL)) if extra_ctes else ""
    return "WITH " + ADMISSION_CTES_SQL + ",\n" + judged + extra + "\n" + select
