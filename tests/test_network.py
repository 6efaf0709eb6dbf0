"""Route-network analysis against brute-force answers on a small made-up network."""

import datetime as dt
from collections import deque

import numpy as np

from flightmart.plans import network as N

# Directed flights u -> v; repeated pairs weigh more. Airport 9 only receives,
# airports 20 and 21 form their own part, 30 flies only to itself.
EDGES = [(1, 2), (1, 2), (2, 3), (3, 1), (3, 4), (4, 5), (5, 9), (1, 9), (20, 21), (21, 20), (30, 30), (2, 1)]


def _flights(spark):
    return spark.createDataFrame(EDGES, "from_airport_id bigint, to_airport_id bigint")


def test_components(spark):
    got = {r.airport_id: (r.component_id, r.component_size) for r in N.airport_network_components(_flights(spark)).collect()}
    assert got == {
        1: (1, 6), 2: (1, 6), 3: (1, 6), 4: (1, 6), 5: (1, 6), 9: (1, 6),
        20: (20, 2), 21: (20, 2), 30: (30, 1),
    }


def test_min_hops(spark):
    got = {r.airport_id: r.hops for r in N.min_hops_from_hub(_flights(spark)).collect()}
    adj = {}
    for u, v in EDGES:
        adj.setdefault(u, set()).add(v)
    seen, queue = {1: 0}, deque([1])
    while queue:
        u = queue.popleft()
        for v in adj.get(u, ()):
            if v not in seen:
                seen[v] = seen[u] + 1
                queue.append(v)
    assert got == seen


def test_earliest_arrivals(spark):
    rng, start = np.random.default_rng(4), dt.datetime(2015, 6, 1)
    trips = [(int(u), int(v), int(at), int(at + length)) for u, v, at, length in zip(*rng.integers(0, 12, (2, 150)), rng.integers(0, 900, 150), rng.integers(-5, 200, 150))]
    trips += [(0, 20, 0, 500), (0, 21, 0, 100), (21, 20, 100, 500), (20, 22, 499, 510), (30, 0, 1, 2)]
    flights = spark.createDataFrame(
        [(u, v, *(start + dt.timedelta(minutes=t) for t in times)) for u, v, *times in trips],
        "from_airport_id bigint, to_airport_id bigint, departure_datetime timestamp_ntz, arrival_datetime timestamp_ntz",
    )
    best = {0: (0, 0)}
    for k in range(1, len(trips)):
        before = dict(best)
        for u, v, leaves, arrives in trips:
            if leaves <= arrives and u in before and before[u][0] <= leaves and (v not in best or arrives < best[v][0]):
                best[v] = (arrives, k)
    got = {r.airport_id: (r.earliest_arrival, r.flights) for r in N.earliest_arrivals_from_hub(flights, start, source=0).collect()}
    assert got == {v: (start + dt.timedelta(minutes=at), k) for v, (at, k) in best.items()}
    assert got[20][1] == 1 and 22 not in got and 30 not in got and max(k for _, k in got.values()) > 2
    assert N.earliest_arrivals_from_hub(flights.limit(0), start).count() == 0


def test_hub_rank_matches_power_iteration(spark):
    got = {r.airport_id: r.hub_rank for r in N.airport_hub_rank(_flights(spark)).collect()}
    nodes = sorted({a for e in EDGES for a in e})
    idx = {a: i for i, a in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for u, v in EDGES:
        w[idx[u], idx[v]] += 1
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = r[out == 0].sum()
        flow = np.zeros(n)
        for i in range(n):
            if out[i] > 0:
                flow += r[i] * w[i] / out[i]
        r = 0.15 / n + 0.85 * (flow + dangling / n)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for a in nodes:
        assert abs(got[a] - r[idx[a]]) <= 1e-3 * r[idx[a]]
