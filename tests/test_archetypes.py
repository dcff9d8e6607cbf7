"""Archetypes inferred from loads: agreement with reported ones, and what they may depend on."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridpulse.config import ARCHETYPES
from gridpulse.operators.archetypes import archetype_inference, meter_cells
from gridpulse.plans import jobs
from gridpulse.sources.tables import Tables

SCHEMA = "household_id string, archetype string, ts timestamp, load_kw double"


def test_inferred_agrees_with_reported(spark, sf_dir):
    rows = jobs.archetype_inference(spark, sf_dir).cache()
    agree, both = rows.where("known IS NOT NULL AND inferred IS NOT NULL").agg(F.avg((F.col("known") == F.col("inferred")).cast("int")), F.count("*")).first()
    assert both >= 100 and agree >= 0.8
    assert rows.count() == Tables(spark, sf_dir).meter_readings.select("household_id").distinct().count()
    assert rows.where("archetype != coalesce(known, inferred, 'unknown') OR archetype IS NULL").isEmpty()


@pytest.fixture
def made_up():
    """Meters of three archetypes with peaks at their own hours, and odd ones."""
    draw, rows, start = random.Random(9), [], dt.datetime(2026, 3, 2)
    peaks = {"family": 18, "retired": 11, "wfh": 14}
    for i in range(24):
        name = list(peaks)[i % 3]
        reported = [name, None, "unknown", name.upper()][0 if i < 18 else i % 4]
        for h in range(0, 8 * 24, 2):
            load = (1 + i % 4) * (0.3 + max(0, 3 - abs(h % 24 - peaks[name])) + draw.random() / 2)
            rows.append((f"m{i}", reported, start + dt.timedelta(hours=h), 900.0 if h == 50 else -0.2 if h == 52 else round(load, 3)))
    rows += [("silent", "wfh", start, None), ("faulty", None, start, 800.0), ("zero", None, start, 0.0)]
    rows += [("tie", a, start, 1.0) for a in ("wfh", "retired", "Family")]
    return rows


def plain_inference(rows, meter):
    """The nearest archetype by profile means over the other meters, in numpy."""
    loads, reported = {}, {}
    for own, name, ts, load in rows:
        if load is not None and load < 500:
            loads.setdefault(own, {}).setdefault((ts.hour, ts.weekday() >= 5), []).append(max(0, load))
        if name in ARCHETYPES:
            reported.setdefault(own, []).append(name)
    profiles = {}
    for own, cells in loads.items():
        mean = np.mean(sum(cells.values(), []))
        if mean > 0:
            profiles[own] = {cell: np.mean(x) / mean for cell, x in cells.items()} | {"level": np.log(mean)}
    if meter not in profiles:
        return "family" if any(r[0] == meter and r[3] is not None for r in rows) else None
    known = {own: min(set(names), key=lambda n: (-names.count(n), n)) for own, names in reported.items() if own != meter and own in profiles}
    scores = {name: [] for name in ARCHETYPES}
    for cell, value in profiles[meter].items():
        groups = {name: [profiles[own][cell] for own, of in known.items() if of == name and cell in profiles[own]] for name in ARCHETYPES}
        within = sum(np.var(x) * len(x) for x in groups.values() if x) / max(1, sum(map(len, groups.values()))) + 1e-4
        for name, x in groups.items():
            if x:
                scores[name].append((value - np.mean(x)) ** 2 / within)
    return min((np.mean(x), name) for name, x in scores.items() if x)[1]


def test_inference_matches_plain_profiles(spark, made_up):
    found = {r.household_id: r for r in archetype_inference(meter_cells(spark.createDataFrame(made_up, SCHEMA).repartition(5))).collect()}
    assert {m: r.inferred for m, r in found.items()} == {m: plain_inference(made_up, m) for m in {r[0] for r in made_up}}
    assert (found["silent"].archetype, found["silent"].inferred) == ("wfh", None)
    assert (found["tie"].known, found["m19"].known, found["m19"].archetype) == ("retired", None, "retired")


def test_own_label_has_no_influence(spark, made_up):
    infer = lambda rows: {r.household_id: r.inferred for r in archetype_inference(meter_cells(spark.createDataFrame(rows, SCHEMA))).collect()}
    before = infer(made_up)
    for meter, label in (("m0", "retired"), ("m4", None)):
        assert infer([(m, label if m == meter else a, t, x) for m, a, t, x in made_up])[meter] == before[meter]


def test_no_labels_and_no_readings(spark, made_up):
    frame = spark.createDataFrame(made_up, SCHEMA)
    assert archetype_inference(meter_cells(frame.limit(0))).count() == 0
    unlabelled = archetype_inference(meter_cells(frame.withColumn("archetype", F.lit(None).cast("string"))))
    assert {tuple(r) for r in unlabelled.select("inferred", "archetype").distinct().collect()} == {("family", "family"), (None, "unknown")}
