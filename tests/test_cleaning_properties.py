"""Upload cleaning rules against a plain-Python statement of the same rules,
on randomly generated dirty lines."""

from __future__ import annotations

import datetime as dt
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gridpulse.operators import cleaning

LINES = (
    "line_id long, upload_id long, line_no int, household_id string, zone_id string, archetype string, "
    "timestamp string, load_kw string, temperature_c string"
)
WS = " \t\n\r\f\v"
TS = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}( UTC|Z|\+00:00)?$")
NUM = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$")

ids = st.sampled_from([None, "", "  ", "h1", " h1", "h1\t", "h2", "H2"])
zones = st.sampled_from([None, "", "z1", " z1 ", "z9"])
arch = st.sampled_from([None, "", " family ", "Family", "wfh", "unknown"])
stamps = st.sampled_from([
    None, "", "2026-06-01 00:00:00 UTC", "2026-06-01T00:00:00Z", " 2026-06-01 00:00:00+00:00", "2026-06-01 00:00:00",
    "2026-06-01 01:00:00 UTC", "01/06/2026 00:00", "not-a-time", "2026-02-30 00:00:00",
])
loads = st.sampled_from([None, "", "1.5", " 2 ", "-3", "900", "NaN", "inf", "1,25", "abc", "1e3", "-0", "1e999"])
line = st.tuples(st.integers(1, 2), ids, zones, arch, stamps, loads)


def parse_ts(text):
    t = (text or "").strip(WS)
    if not TS.match(t):
        return None
    try:
        return dt.datetime.strptime(t[:10] + " " + t[11:19], "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def parse_num(text):
    t = (text or "").strip(WS)
    if not NUM.match(t):
        return None
    v = float(t)
    return None if math.isinf(v) or math.isnan(v) else v + 0.0


def expected(rows):
    """Reason per line_id, following the rules in order."""
    reasons, passed = {}, []
    for line_id, upload, line_no, hh, zone, _arch, ts, load in rows:
        if not (hh or "").strip(WS) or not (zone or "").strip(WS) or not (ts or "").strip(WS):
            reasons[line_id] = "missing_key"
        elif parse_ts(ts) is None:
            reasons[line_id] = "bad_timestamp"
        elif parse_num(load) is None:
            reasons[line_id] = "bad_load"
        else:
            passed.append((upload, hh.strip(WS), parse_ts(ts), line_no, line_id))
    last = {}
    for upload, hh, ts, line_no, line_id in passed:
        key = (upload, hh, ts)
        if key not in last or line_no > last[key][0]:
            last[key] = (line_no, line_id)
    keep = {v[1] for v in last.values()}
    for upload, hh, ts, line_no, line_id in passed:
        reasons[line_id] = None if line_id in keep else "duplicate"
    return reasons


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line, min_size=1, max_size=25))
def test_rules_match_plain_python(spark, generated):
    rows, per_file = [], {}
    for i, (upload, hh, zone, archetype, ts, load) in enumerate(generated):
        per_file[upload] = per_file.get(upload, 0) + 1
        rows.append((i + 1, upload, per_file[upload], hh, zone, archetype, ts, load, None))
    df = spark.createDataFrame(rows, LINES)
    admitted = spark.createDataFrame([(1,), (2,)], "upload_id long")
    got = {r.line_id: r.reason for r in cleaning.judge_reading_lines(df, admitted).collect()}
    want = expected([(r[0], r[1], r[2], r[3], r[4], r[5], r[6], r[7]) for r in rows])
    assert got == want


def test_repeats_are_found_with_one_sort_of_the_lines(spark):
    lines = spark.createDataFrame([(1, 1, 1, "h1", "z1", None, "2026-06-01 00:00:00", "1.5", None)], LINES)
    plan = cleaning.judge_reading_lines(lines, lines.select("upload_id"))._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Sort \[upload_id#\w+ ASC NULLS FIRST, household_id", plan)) == 1
