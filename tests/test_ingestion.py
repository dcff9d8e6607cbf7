"""Upload admission, cleaning, reports, store appends and dimension upserts."""

from __future__ import annotations

import datetime as dt
import tempfile


from gridpulse.operators import admission, cleaning

FILES = "upload_id long, kind string, file_name string, header string, size_bytes long, received_at timestamp"
LINES = (
    "line_id long, upload_id long, line_no int, household_id string, zone_id string, archetype string, "
    "timestamp string, load_kw string, temperature_c string"
)
ZONE_ROWS = "line_id long, upload_id long, line_no int, zone_id string, zone_name string, capacity_kw string"
HH_ROWS = "line_id long, upload_id long, line_no int, household_id string, zone_id string, name string, email string, archetype string"
ZONES = "zone_id string, zone_name string, capacity_kw double, household_count int"
T0 = dt.datetime(2026, 6, 2, 9, 0)

# A dirty readings file, made up for the test; each line notes what should happen to it.
DIRTY = [
    ("h1", "z1", "family", "2026-06-01 00:00:00 UTC", "1.0"),  # superseded by the next line
    (" h1 ", "z1", "family", "2026-06-01 00:00:00 UTC", "2.0"),  # kept and trimmed
    ("", "z1", "family", "2026-06-01 01:00:00 UTC", "1.0"),  # missing key
    ("h2", "z1", "wfh", "not-a-time", "1.0"),  # bad timestamp
    ("h2", "z1", "wfh", "2026-06-01 01:00:00 UTC", "abc"),  # bad load
    ("h2", "z1", "wfh", "2026-06-01 02:00:00 UTC", "-3"),  # kept as 0
    ("h3", "z1", None, "2026-06-01 02:00:00 UTC", "900"),  # kept as 500, archetype unknown
    ("h3", "z1", "retired", "2026-06-01 03:00:00 UTC", "NaN"),  # bad load
    ("h4", "z9", "family", "2026-06-01 03:00:00 UTC", "500"),  # kept, unregistered zone
]


def tables(spark):
    files = spark.createDataFrame(
        [
            (1, "readings", "dirty.csv", "household_id,zone_id,archetype,timestamp,load_kw,expect", 900, T0),
            (2, "readings", "empty.csv", None, 0, T0),
            (3, "readings", "header_only.csv", "household_id,zone_id,archetype,timestamp,load_kw", 60, T0),
            (4, "readings", "no_load.csv", "household_id,zone_id,archetype,timestamp", 90, T0),
            (5, "readings", "huge.csv", "household_id,zone_id,archetype,timestamp,load_kw", 30_000_000, T0),
        ],
        FILES,
    )
    lines = [(i + 1, 1, i + 1, *row, None) for i, row in enumerate(DIRTY)]
    lines.append((100, 4, 1, "h9", "z1", "family", "2026-06-01 00:00:00 UTC", None, None))
    lines.append((101, 5, 1, "h9", "z1", "family", "2026-06-01 00:00:00 UTC", "1", None))
    reading_rows = spark.createDataFrame(lines, LINES)
    zone_rows = spark.createDataFrame([], ZONE_ROWS)
    hh_rows = spark.createDataFrame([], HH_ROWS)
    zones = spark.createDataFrame([("z1", "Zone 1", 40.0, 3)], ZONES)
    return files, reading_rows, zone_rows, hh_rows, zones


def test_admission_reasons(spark):
    files, lines, zr, hr, _ = tables(spark)
    out = {r.upload_id: r for r in admission.batch_admission(files, lines, zr, hr).collect()}
    assert out[1].admitted and out[1].reason is None and out[1].data_rows == 9
    assert out[2].reason == "empty_file"
    assert out[3].reason == "header_only"
    assert out[4].reason == "missing_columns"
    assert out[5].reason == "too_large"


def test_dirty_file_report(spark):
    files, lines, zr, hr, zones = tables(spark)
    adm = admission.batch_admission(files, lines, zr, hr)
    judged = cleaning.judge_reading_lines(lines, admission.admitted_uploads(adm, "readings"))
    report = {r.upload_id: r for r in cleaning.ingest_report(files, adm, judged, zones).collect()}
    r = report[1]
    assert (r.status, r.received, r.loaded, r.rejected) == ("partial", 9, 4, 5)
    assert (r.missing_key, r.bad_timestamp, r.bad_load, r.duplicates) == (1, 1, 2, 1)
    assert (r.clipped, r.capped, r.unregistered) == (1, 1, 1)
    assert r.received == r.loaded + r.missing_key + r.bad_timestamp + r.bad_load + r.duplicates
    for uid in (2, 3, 4, 5):
        assert report[uid].status == "error" and report[uid].received == 0
    loaded = {(x.household_id, x.ts.hour): x for x in cleaning.loaded_readings(judged).collect()}
    assert loaded[("h1", 0)].load_kw == 2.0
    assert loaded[("h2", 2)].load_kw == 0.0
    assert loaded[("h3", 2)].load_kw == 500.0 and loaded[("h3", 2)].archetype == "unknown"
    kept = {x.line_id: x.superseded for x in cleaning.dedup_keep_last(judged).collect()}
    assert kept[2] == 1


def test_clean_zones_filters_before_dedup(spark):
    files = spark.createDataFrame([(7, "zones", "z.csv", "zone_id,zone_name,capacity_kw", 50, T0)], FILES)
    rows = spark.createDataFrame(
        [(1, 7, 1, "z1", "Zone", "40"), (2, 7, 2, "z1", "Zone", "-1"), (3, 7, 3, " z2 ", "", "30"),
         (4, 7, 4, "z3", "Zone 3", "forty")],
        ZONE_ROWS,
    )
    adm = admission.batch_admission(files, spark.createDataFrame([], LINES), rows, spark.createDataFrame([], HH_ROWS))
    out = cleaning.clean_zones(rows, admission.admitted_uploads(adm, "zones")).collect()
    assert [(r.zone_id, r.capacity_kw) for r in out] == [("z1", 40.0)]
