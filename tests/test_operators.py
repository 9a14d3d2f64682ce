"""The custom operators against brute-force versions on small rows built here."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from hearthwatch.operators import  join_split, latest_at_or_before, sessionize


def hours(n):
    return [dt.datetime(2024, 1, 1) + dt.timedelta(hours=i) for i in range(n)]


def brute_fill(ts, vs):
    out = []
    for i, v in enumerate(vs):
        if v is not None:
            out.append(v)
            continue
        prev = next(((ts[j], vs[j]) for j in range(i - 1, -1, -1) if vs[j] is not None), None)
        nxt = next(((ts[j], vs[j]) for j in range(i + 1, len(vs)) if vs[j] is not None), None)
        if prev is None:
            out.append(None)
        elif nxt is None:
            out.append(prev[1])
        else:
            (tp, vp), (tn, vn) = prev, nxt
            out.append(vp + (vn - vp) * (ts[i] - tp).total_seconds() / (tn - tp).total_seconds())
    return out


def check_filled(got, expected):
    by_key = {}
    for r in sorted(got, key=lambda r: (str(r.k), r.t)):
        by_key.setdefault(r.k, []).append(r.v)
    for key, values in expected.items():
        assert len(by_key[key]) == len(values)
        for a, b in zip(by_key[key], values):
            assert (a is None and b is None) or abs(a - b) < 1e-9


def brute_sessions(events, gap):
    out = []
    by_dev = {}
    for dev, ts, crit in events:
        by_dev.setdefault(dev, []).append((ts, crit))
    for dev, evs in by_dev.items():
        evs.sort()
        cur = None
        for ts, crit in evs:
            if cur is None or (ts - cur[1]).total_seconds() > gap:
                if cur:
                    out.append((dev, *cur))
                cur = [ts, ts, 0, 0]
            cur[1] = ts
            cur[2] += 1
            cur[3] += crit
        out.append((dev, *cur))
    return sorted(out)


def test_sessions_match_brute_force_across_day_boundaries(spark):
    rnd = random.Random(11)
    base = dt.datetime(2024, 1, 1, 22)
    events = []
    for dev in ("hot", "cold"):
        t = base
        for _ in range(300 if dev == "hot" else 30):
            t += dt.timedelta(minutes=rnd.choice([1, 5, 29, 30, 31, 90, 600]))
            events.append((dev, t, rnd.choice([0, 1])))
    events.append(("hot", events[5][1], 1))  # an exact repeat time
    df = spark.createDataFrame(events, "device_id string, timestamp timestamp, crit int")
    got = sessionize(df, ["device_id"], "timestamp", 1800, {"alerts": F.lit(1), "critical": F.col("crit")}).collect()
    assert sorted((r.device_id, r.session_start, r.session_end, r.alerts, r.critical) for r in got) == brute_sessions(events, 1800)


def test_asof_picks_latest_at_or_before_with_tie_break(spark):
    probe = spark.createDataFrame(
        [("A", dt.datetime(2024, 1, 1, 5)), ("A", dt.datetime(2024, 1, 3)), ("B", dt.datetime(2024, 1, 1)), ("A", dt.datetime(2023, 1, 1))],
        "k string, t timestamp",
    )
    table = spark.createDataFrame(
        [("A", dt.datetime(2024, 1, 1), "t1", 1.0), ("A", dt.datetime(2024, 1, 2), "t2", 2.0),
         ("A", dt.datetime(2024, 1, 2), "t3", 3.0), ("B", dt.datetime(2024, 2, 1), "t4", 4.0)],
        "k string, start timestamp, id string, rate double",
    )
    got = latest_at_or_before(probe, table, "k", F.col("t"), "start", "id", ["rate"]).collect()
    assert sorted((r.k, r.t, r.rate) for r in got) == [
        ("A", dt.datetime(2023, 1, 1), None),
        ("A", dt.datetime(2024, 1, 1, 5), 1.0),
        ("A", dt.datetime(2024, 1, 3), 3.0),
        ("B", dt.datetime(2024, 1, 1), None),
    ]


def test_device_reporting_gaps_against_brute_force(spark):
    from hearthwatch.plans.reports import device_reporting_gaps

    base = dt.datetime(2024, 1, 1, 23)
    offsets = {"d1": [0, 30, 180, 190, 1500], "d2": [], "d3": [5]}
    readings = [(d, base + dt.timedelta(minutes=m)) for d, ms in offsets.items() for m in ms]
    readings.append(("d9", base))  # a device in no register row
    rdf = spark.createDataFrame(readings, "device_id string, timestamp timestamp")
    ddf = spark.createDataFrame([(d,) for d in offsets] + [("d1",)], "device_id string")
    got = {r.device_id: tuple(r)[1:] for r in device_reporting_gaps(rdf, ddf).collect()}
    assert got == {
        "d1": (3, 2, (1500 - 190) / 60, base + dt.timedelta(minutes=1500)),
        "d2": (0, 0, None, None),
        "d3": (1, 0, None, base + dt.timedelta(minutes=5)),
    }


def test_a_busy_device_is_split_over_tasks_without_changing_the_join(spark):
    readings = spark.range(1000).selectExpr("CASE WHEN id % 10 < 7 THEN 'hub' WHEN id % 10 = 7 THEN null ELSE 'd' || id % 50 END AS device", "id")
    places = spark.createDataFrame([("hub", 1), ("hub", 2), ("d8", 3), (None, 4)], "device string, room int")
    for how in ("inner", "left"):
        split = join_split(readings, places, "device", how)
        assert sorted(split.collect(), key=str) == sorted(readings.join(places, "device", how).collect(), key=str)
    plan = split._jdf.queryExecution().optimizedPlan().toString()
    assert "key_piece" in plan and "hub" in plan
