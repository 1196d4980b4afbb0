"""Graph, sketch and sampling queries against brute-force answers computed in the test."""

from __future__ import annotations

from collections import defaultdict, deque

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.operators import approx, network
from skyledger.plans.inputs import StageInputs


@pytest.fixture(scope="module")
def accepted(spark, small):
    df = StageInputs(spark, small).accepted_flights.cache()
    yield df
    df.unpersist()


def test_reachability_is_breadth_first(accepted):
    rows = accepted.where(~F.col("Cancelled")).select("Origin", "Dest").distinct().collect()
    adj = defaultdict(set)
    for r in rows:
        adj[r.Origin].add(r.Dest)
    hub = network.busiest_origin(accepted)
    want, q = {hub: 0}, deque([hub])
    while q:
        u = q.popleft()
        for v in adj[u]:
            if v not in want:
                want[v] = want[u] + 1
                q.append(v)
    got = {r.airport: r.hops for r in network.reachability(network.operated_edges(accepted), hub).collect()}
    assert got == want


def test_components_match_union_find(accepted):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    rows = accepted.select("report_year", "report_month", "Origin", "Dest").collect()
    for r in rows:
        a, b = find((r[0], r[1], r.Origin)), find((r[0], r[1], r.Dest))
        if a != b:
            parent[a] = b
    groups = defaultdict(list)
    for k in list(parent):
        groups[find(k)].append(k)
    want = {}
    for members in groups.values():
        cid = min(m[2] for m in members)
        for m in members:
            want[m] = (cid, len(members))
    got = {(r.report_year, r.report_month, r.airport): (r.component_id, r.component_size)
           for r in network.components(accepted).collect()}
    assert got == want


def test_hub_rank_is_the_weighted_pagerank_fixed_point(accepted):
    pdf = accepted.select("Origin", "Dest").toPandas()
    nodes = sorted(set(pdf.Origin) | set(pdf.Dest))
    idx = {a: i for i, a in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for o, d in zip(pdf.Origin, pdf.Dest):
        w[idx[o], idx[d]] += 1
    out = w.sum(1)
    r = np.full(n, 1 / n)
    for _ in range(3000):
        c = (r[out > 0, None] * w[out > 0] / out[out > 0, None]).sum(0)
        r = 0.15 / n + 0.85 * (c + r[out == 0].sum() / n)
    got = {x.airport: x.rank for x in network.hub_rank(accepted).collect()}
    assert set(got) == set(nodes)
    assert max(abs(got[a] - r[idx[a]]) / r[idx[a]] for a in nodes) < 1e-4
    assert sum(got.values()) == pytest.approx(1.0)


def test_distinct_estimates_within_bounds(accepted):
    est = approx.approx_distinct_destinations(accepted)
    exact = accepted.groupBy("report_year", "report_month", F.col("Origin").alias("airport")).agg(
        F.count_distinct("Dest").alias("d"), F.count_distinct("Reporting_Airline").alias("c"))
    for r in est.join(exact, ["report_year", "report_month", "airport"]).collect():
        for e, x in ((r.approx_unique_destinations, r.d), (r.approx_unique_carriers, r.c)):
            assert abs(e - x) <= (1 if x <= 20 else 0.05 * x)


def test_quantiles_within_one_percent_rank(accepted):
    q = approx.approx_delay_quantiles(accepted).collect()
    delays = (accepted.where(~F.col("Cancelled") & F.col("ArrDelay").isNotNull() & ~F.isnan("ArrDelay"))
              .groupBy("report_year", "report_month", "Reporting_Airline")
              .agg(F.sort_array(F.collect_list("ArrDelay")).alias("v")).collect())
    values = {(r[0], r[1], r[2]): r.v for r in delays}
    for r in q:
        v = values[(r.report_year, r.report_month, r.reporting_airline)]
        n = len(v)
        assert n == r.arrival_results
        for p, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            # Equal delays share a range of ranks; the wanted one must lie in it, give or take one percent.
            below, up_to = sum(x < got for x in v), sum(x <= got for x in v)
            assert below <= np.ceil((p + 0.01) * n) and up_to >= np.floor((p - 0.01) * n)


def test_heavy_hitters_are_the_routes_above_the_share(accepted):
    n = accepted.count()
    got = {(r.origin, r.destination): r.approx_flights
           for r in approx.route_heavy_hitters(accepted).collect()}
    exact = {(r.Origin, r.Dest): r["count"] for r in accepted.groupBy("Origin", "Dest").count().collect()}
    for k, c in exact.items():
        if c >= 0.005 * n:
            assert k in got and abs(got[k] - c) <= 0.001 * n
        if c < 0.004 * n:
            assert k not in got


def test_sample_keeps_about_the_fraction(accepted):
    s = approx.sampled_period_kpis(accepted, fraction=0.5, seed=3)
    kept = s.agg(F.sum("sampled_flights")).first()[0]
    assert 0.4 * accepted.count() < kept < 0.6 * accepted.count()
