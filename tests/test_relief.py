"""Relief plans against sorting every candidate."""

from __future__ import annotations

import datetime as dt
import random

from gridpulse.operators.relief import relief_plan

START = dt.datetime(2026, 3, 2)
PEAK = START + dt.timedelta(days=2, hours=18)


def test_plan_matches_sorting_every_candidate(spark):
    draw = random.Random(5)
    needed = {"small": 0.25, "some": 40.0, "most": 900.0, "all": 1e6, "nobody": 3.0}
    readings, mails = [], []
    loads = {zone: {} for zone in needed}
    for zone in needed:
        for i in range(120):
            name = f"{zone}_{i:03d}"
            reachable = zone != "nobody" and i % 7 > 0
            mails.append((name, f"{name}@mail.example" if reachable else draw.choice((None, " "))))
            # Multiples of a power of two: sums are exact and many are equal.
            own = [draw.choice((-1, 0, 1, 1, 3, 64, 900)) * draw.randint(1, 3) / 64 * draw.choice((1, 64)) for _ in range(2)]
            readings += [(zone, name, START + dt.timedelta(days=d, hours=18), kw) for d, kw in enumerate(own)]
            # Other hours and the day itself have no influence.
            readings += [(zone, name, START, 50.0), (zone, name, PEAK, 70.0)]
            if reachable and sum(own) > 0:
                loads[zone][name] = sum(own) / 2 * 0.25

    needed["most"] = 0.999 * sum(loads["most"].values())
    want = []
    for zone, kw in needed.items():
        total = 0.0
        for rank, (name, relief) in enumerate(sorted(loads[zone].items(), key=lambda x: (-x[1], x[0])), 1):
            if total < kw:
                total += relief
                want.append((zone, 3, rank, name, PEAK, kw, relief, total))
    want.append(("nobody", 3, 0, None, PEAK, 3.0, 0.0, 0.0))

    alerts = spark.createDataFrame([(zone, 3, PEAK, kw) for zone, kw in needed.items()], "zone_id string, day int, peak_hour timestamp, needed_kw double")
    plan = relief_plan(
        spark.createDataFrame(readings, "zone_id string, household_id string, ts timestamp, load_kw double"),
        spark.createDataFrame(mails, "household_id string, email string"),
        alerts,
        shift=0.25,
    )
    assert sorted(map(tuple, plan.collect()), key=str) == sorted(want, key=str)
    # One plan ends among many candidates of different size.
    assert 20 < sum(row[0] == "most" for row in want) < len(loads["most"])
