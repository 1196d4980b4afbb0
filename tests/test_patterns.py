"""Delay patterns against brute force on small tables with ties, gaps and repeats (flights made up for the test)."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from skyledger.functions.rules import FLIGHT_SOURCE_COLUMNS
from skyledger.operators import approx, patterns, validation
from tests.builders import FLIGHT_SCHEMA, flight

COLUMNS = [*FLIGHT_SOURCE_COLUMNS, "source_file", "file_year", "file_month", "Tail_Number"]


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(11)
    out = []
    for _ in range(900):
        year, month = rnd.choice([(2024, 11), (2024, 12), (2025, 1), (2025, 3)])
        out.append(flight(rnd.choice(["XA", "XB", "XC"]), rnd.choice("AB "), rnd.choice("ABC"), year=year, month=month, day=rnd.choice([1, 2]),
                          dep=rnd.choice([None, "3", "15", "NaN"]), arr=rnd.choice([None, "14", "15.0", "60", "NaN"]), cancelled=rnd.choice(["0", "0", "0", "1"]),
                          CRSDepTime=rnd.choice(["0600", "0600", "0915", "1200", "2400", "x", " ", None]), DepTimeBlk=rnd.choice([None, "a", "A"]),
                          Tail_Number=rnd.choice(["N1", "N2", "n1", None, ""])))
    return out + out[:60]


@pytest.fixture(scope="module")
def raw(spark, rows):
    return spark.createDataFrame([tuple(r[c] for c in COLUMNS) for r in rows], FLIGHT_SCHEMA + ", Tail_Number string").cache()


@pytest.fixture(scope="module")
def flights(raw):
    return validation.accepted_flights(raw).cache()


def _good(rows):
    """Accepted rows as (period, row); here only a blank origin is rejected."""
    return [((r["file_year"], r["file_month"]), r) for r in rows if r["Origin"].strip()]


def _late(value):
    return value is not None and (value == "NaN" or float(value) >= 15)


def _result(r):
    return r["Cancelled"] == "0" and r["ArrDelay"] is not None


def _dict(df, keys):
    return {tuple(r[:keys]): tuple(r[keys:]) for r in df.collect()}


def test_turns_follow_the_latest_earlier_legs(rows, raw):
    legs = [(p, r) for p, r in _good(rows) if r["Cancelled"] == "0" and (r["Tail_Number"] or "").strip() and (r["CRSDepTime"] or "").strip()]
    days = defaultdict(list)
    for p, r in legs:
        days[p, r["Tail_Number"], r["FlightDate"]].append(r)
    want = defaultdict(Counter)
    for (p, _, _), day in days.items():
        for r in day:
            earlier = [x for x in day if x["CRSDepTime"] < r["CRSDepTime"]]
            before = [x for x in earlier if x["CRSDepTime"] == max(e["CRSDepTime"] for e in earlier)]
            here = [x for x in before if x["Dest"] == r["Origin"]]
            late = any(_late(x["ArrDelay"]) for x in here)
            want[(*p, r["Reporting_Airline"])].update(turns=bool(before), connected=bool(here), late=late, carried=late and _late(r["DepDelay"]))
    got = _dict(patterns.aircraft_turn_delays(patterns.aircraft_legs(validation.classify_flights(raw))), 3)
    assert got == {k: (c["turns"], c["connected"], c["late"], c["carried"], c["carried"] / c["late"] if c["late"] else None) for k, c in want.items() if c["turns"]}


def test_expected_delays_come_from_shared_cells(rows, flights):
    cells, own = defaultdict(Counter), defaultdict(list)
    for p, r in _good(rows):
        if _result(r):
            cell = (*p, r["Origin"], r["DepTimeBlk"])
            cells[cell].update(n=1, late=_late(r["ArrDelay"]))
            own[(*p, r["Reporting_Airline"])].append((cell, _late(r["ArrDelay"])))
    got = _dict(patterns.carrier_mix_delay_index(flights), 3)
    assert set(got) == set(own)
    for k, mine in own.items():
        late, expected = sum(x for _, x in mine), sum(cells[c]["late"] / cells[c]["n"] for c, _ in mine)
        assert got[k] == pytest.approx((len(mine), late, expected, late / expected))
    for p in {k[:2] for k in got}:
        assert sum(v[1] for k, v in got.items() if k[:2] == p) == pytest.approx(sum(v[2] for k, v in got.items() if k[:2] == p))


def test_trends_need_neighbouring_months(rows, flights):
    months = defaultdict(Counter)
    for p, r in _good(rows):
        months[p, r["Origin"], r["Dest"]].update(n=1, results=_result(r), late=_result(r) and _late(r["ArrDelay"]))
    rate = lambda c: 1 - c["late"] / c["results"] if c["results"] else None
    got = _dict(patterns.route_on_time_trend(flights), 4)
    assert {k[:2] for k in got} == {(2024, 12), (2025, 1)}  # over the new year, and none after the gap in February
    for ((y, m), o, d), c in months.items():
        b = months.get(((y, m - 1) if m > 1 else (y - 1, 12), o, d))
        assert ((y, m, o, d) in got) == (b is not None)
        if b:
            assert got[y, m, o, d] == pytest.approx((c["n"], b["n"], c["n"] - b["n"], rate(c), rate(b), rate(c) - rate(b)))


def test_thresholds_and_hours(rows, flights):
    sweep = _dict(patterns.carrier_threshold_sweep(flights, [15, 60]), 4)
    hours = _dict(patterns.airport_hour_congestion(flights), 4)
    for (y, m, carrier, t), (n, late, share) in sweep.items():
        mine = [r["ArrDelay"] for p, r in _good(rows) if p == (y, m) and r["Reporting_Airline"] == carrier and _result(r)]
        assert (n, late) == (len(mine), sum(a == "NaN" or float(a) >= t for a in mine)) and share == pytest.approx(late / n)
    for (y, m, airport, block), (n, results, late, _) in hours.items():
        mine = [r for p, r in _good(rows) if p == (y, m) and r["Origin"] == airport and r["DepTimeBlk"] == block]
        left = [r["DepDelay"] for r in mine if r["Cancelled"] == "0" and r["DepDelay"] is not None]
        assert (n, results, late) == (len(mine), len(left), sum(map(_late, left)))
    with pytest.raises(ValueError, match="distinct"):
        patterns.carrier_threshold_sweep(flights, [15, 15])


def test_cancelled_flights_wait_for_the_next_on_their_route(rows, flights):
    timed = [(p, r) for p, r in _good(rows) if r["CRSDepTime"] in ("0600", "0915", "1200")]
    minute = lambda r: int(r["CRSDepTime"][:2]) * 60 + int(r["CRSDepTime"][2:])
    want = defaultdict(lambda: [0, 0, 0, 0])
    for p, r in timed:
        if r["Cancelled"] == "1":
            later = [x for _, x in timed if x["Cancelled"] == "0" and minute(x) > minute(r) and all(x[c] == r[c] for c in ("FlightDate", "Origin", "Dest"))]
            w = want[(*p, r["Reporting_Airline"])]
            w[0] += 1
            w[1] += bool(later)
            w[2] += any(x["Reporting_Airline"] == r["Reporting_Airline"] for x in later)
            w[3] += min(map(minute, later)) - minute(r) if later else 0
    got = _dict(patterns.cancelled_flight_rebooking(flights), 3)
    assert got == {k: (a, b, c, pytest.approx(w / b) if b else None) for k, (a, b, c, w) in want.items()}


def test_busy_routes_are_found_among_very_many(spark):
    # A few busy routes, some just above and below the bounds, among 60,000 others: more than the sketch can track.
    busy = [("é:1", "B", 1500), ("", "X:2", 1000), ("A", "B", 510), ("AB", "", 390), ("B", "A", 300)]
    rare = spark.range(100_000 - sum(n for *_, n in busy)).selectExpr("concat('r', id % 60000) AS Origin", "'z' AS Dest")
    df = rare
    for o, d, n in busy:
        df = df.unionByName(spark.range(n).selectExpr(f"'{o}' AS Origin", f"'{d}' AS Dest"))
    got = {(r.origin, r.destination): r.approx_flights for r in approx.route_heavy_hitters(df.repartition(16)).collect()}
    assert set(got) == {(o, d) for o, d, n in busy if n >= 500}
    assert all(abs(got[o, d] - n) <= 100 for o, d, n in busy if n >= 500)
    with pytest.raises(ValueError, match="tracked"):
        approx.route_heavy_hitters(df, 0.005, 1000)
