"""Hand-worked values on eight made-up flights (January 2025, threshold 15)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skyledger.operators import enrichment, quality, scores, summaries, validation
from tests.builders import golden_airports, golden_flights


@pytest.fixture(scope="module")
def enriched(spark):
    accepted = validation.accepted_flights(golden_flights(spark))
    dims = validation.accepted_airports(golden_airports(spark))
    df = enrichment.enrich_flights(accepted, dims).cache()
    yield df
    df.unpersist()


@pytest.fixture(scope="module")
def attrs(spark):
    df = summaries.airport_attributes(validation.accepted_airports(golden_airports(spark))).cache()
    yield df
    df.unpersist()


def test_all_golden_rows_are_accepted(spark):
    assert validation.flight_rejects(golden_flights(spark)).count() == 0


def test_month_measures(enriched):
    r = summaries.month_summary(enriched).collect()
    assert len(r) == 1
    m = r[0]
    assert (m.scheduled_flights, m.operated_flights, m.arrival_result_flights, m.delayed_flights,
            m.cancelled_flights) == (8, 5, 4, 2, 3)
    assert m.average_arrival_delay_minutes == pytest.approx(15.0)
    assert m.arrival_delay_rate == pytest.approx(0.5)
    assert m.cancellation_rate == pytest.approx(0.375)
    assert m.season == "winter"


def test_carrier_measures(enriched):
    rows = {r.reporting_airline: r for r in summaries.carrier_summary(enriched).collect()}
    xa, xb, xc = rows["XA"], rows["XB"], rows["XC"]
    assert (xa.scheduled_flights, xa.operated_flights, xa.arrival_result_flights, xa.delayed_flights,
            xa.cancelled_flights) == (4, 3, 3, 1, 1)
    assert xa.average_arrival_delay_minutes == pytest.approx(6.0)
    assert xa.arrival_delay_rate == pytest.approx(1 / 3)
    assert xb.average_arrival_delay_minutes == pytest.approx(42.0)
    assert xb.arrival_delay_rate == pytest.approx(1.0)
    assert xb.cancellation_rate == pytest.approx(1 / 3)
    assert xc.arrival_result_flights == 0
    assert xc.average_arrival_delay_minutes is None and xc.arrival_delay_rate is None
    assert xc.cancellation_rate == pytest.approx(1.0)


def test_cancellation_shares(enriched):
    rows = {r.cancellation_code: r.cancellation_share for r in summaries.cancellation_summary(enriched).collect()}
    assert rows == pytest.approx({"B": 2 / 3, "UNKNOWN": 1 / 3})


def test_join_coverage(enriched):
    r = quality.enrichment_coverage(enriched, 3).collect()[0]
    assert (r.origin_matched_rows, r.destination_matched_rows, r.both_matched_rows) == (8, 7, 7)


def test_route_scores(enriched, attrs):
    got = {(r.origin, r.destination): r.route_score
           for r in scores.route_scores(summaries.route_summary(enriched, attrs)).collect()}
    assert got == {("AAA", "BBB"): 65.83, ("BBB", "AAA"): 77.5, ("BBB", "ZZZ"): 35.0,
                   ("AAA", "CCC"): None, ("CCC", "AAA"): None}


def test_airport_scores(enriched, attrs):
    a = summaries.airport_summary(enriched, attrs)
    c = summaries.airport_connectivity(enriched, attrs)
    got = {r.airport: r.airport_score for r in scores.airport_scores(a, c).collect()}
    assert got == {"AAA": 62.98, "BBB": 60.83, "CCC": None, "ZZZ": 30.0}


def test_airport_summary_counts_cancellations_at_both_ends(enriched, attrs):
    rows = {r.airport: r for r in summaries.airport_summary(enriched, attrs).collect()}
    assert rows["AAA"].cancelled_departures == 1 and rows["AAA"].cancelled_arrivals == 2
    zzz = rows["ZZZ"]
    assert zzz.scheduled_departures == 0 and zzz.departure_delay_rate is None
    assert zzz.airport_name is None and zzz.scheduled_arrivals == 1


def test_nan_delay_counts_as_delayed_and_poisons_the_mean(spark):
    from tests.builders import flight, flights_df
    df = validation.accepted_flights(flights_df(spark, [flight(arr="NaN"), flight(arr="3")]))
    m = summaries.month_summary(df).collect()[0]
    assert m.delayed_flights == 1 and m.arrival_result_flights == 2
    assert m.average_arrival_delay_minutes != m.average_arrival_delay_minutes


def test_single_route_has_percentile_zero(spark):
    from tests.builders import flight, flights_df
    df = validation.accepted_flights(flights_df(spark, [flight(), flight()]))
    attrs = summaries.airport_attributes(validation.accepted_airports(golden_airports(spark)))
    r = scores.route_scores(summaries.route_summary(df, attrs)).collect()
    assert [x.volume_percentile for x in r] == [0.0]


def test_percent_rank_matches_window_function(spark):
    from pyspark.sql import Window
    rows = [(i, 2024, 1, v) for i, v in enumerate([5, 3, 3, 9, 1, 5, 5])] + [(99, 2024, 2, 7)]
    df = spark.createDataFrame(rows, "id int, report_year int, report_month int, n bigint")
    ours = scores.percent_rank_within(df, ["report_year", "report_month"], "n", "p")
    ref = df.withColumn("q", F.percent_rank().over(Window.partitionBy("report_year", "report_month").orderBy("n")))
    joined = ours.join(ref, ["id", "report_year", "report_month", "n"]).collect()
    assert len(joined) == len(rows)
    for r in joined:
        assert r.p == pytest.approx(r.q)


def test_tables_from_cells_equal_direct_tables(spark, enriched, attrs):
    from skyledger.plans.gold import tables_from_cells
    cells = summaries.flight_cells(enriched)
    t = tables_from_cells(cells, attrs)
    pairs = [(t["airport_summary"], summaries.airport_summary(enriched, attrs)),
             (t["route_summary"], summaries.route_summary(enriched, attrs)),
             (t["airport_connectivity"], summaries.airport_connectivity(enriched, attrs)),
             (t["month_summary"], summaries.month_summary(enriched)),
             (t["cancellation_summary"], summaries.cancellation_summary(enriched))]
    for a, b in pairs:
        assert a.columns == b.columns
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
