"""Road closures against routing every trip again for every closed road."""

import heapq
import random
from collections import defaultdict

import pytest

from corsia.operators.closures import closure_impact
from corsia.plans import routes
from corsia.plans.common import table


def _times(roads, origin):
    """Least time to every node, by Dijkstra's algorithm."""
    ways = defaultdict(list)
    for (a, b), cost in roads.items():
        ways[a].append((b, cost))
    done, queue = {}, [(0.0, origin)]
    while queue:
        cost, node = heapq.heappop(queue)
        if node not in done:
            done[node] = cost
            for other, more in ways[node]:
                heapq.heappush(queue, (cost + more, other))
    return done


def _impact(edges, origins):
    roads = {}
    for a, b, cost in edges:
        roads[a, b] = min(cost, roads.get((a, b), cost))
    before, out = {o: _times(roads, o) for o in origins}, {}
    for road in roads:
        left = {r: c for r, c in roads.items() if r != road}
        cut_off, longer = 0, []
        for origin in origins:
            after = _times(left, origin)
            cut_off += len(before[origin]) - len(after)
            longer += [t - before[origin][n] for n, t in after.items() if t - before[origin][n] > 0.001]
        out[road] = (cut_off, len(longer), sum(longer))
    return out


def _agree(found, want):
    assert set(found) == set(want)
    for road, (cut_off, slowed, extra) in want.items():
        assert found[road][:2] == (cut_off, slowed), road
        assert found[road][2] == pytest.approx(extra, abs=1e-6)


@pytest.mark.parametrize("seed", [1, 2])
def test_closures_match_routing_again(spark, seed):
    rnd = random.Random(seed)
    # Whole costs give many equally fast ways; roads that lead back, loops and repeated rows occur too.
    edges = [(rnd.randrange(25), rnd.randrange(25), float(rnd.randint(1, 4))) for _ in range(60)]
    edges += edges[:8] + [(3, 3, 1.0), (30, 31, 1.0), (0, 40, 2.0), (40, 41, 2.0)]
    got = closure_impact(spark.createDataFrame(edges, "src long, dst long, cost double"), spark.createDataFrame([(0,), (1,), (5,), (99,)], "node long"))
    want = _impact(edges, [0, 1, 5, 99])
    assert any(w[0] for w in want.values()) and any(w[1] for w in want.values()) and want[30, 31] == (0, 0, 0)
    _agree({(r.src, r.dst): (r.cut_off, r.slowed, r.extra_s) for r in got.collect()}, want)


def test_closures_of_the_road_graph(spark, odd_dir):
    rows = table(spark, odd_dir, "road_segments").where("length_m > 0 and speed_limit_kmh > 0").collect()
    edges = [(r.from_node, r.to_node, r.length_m / (r.speed_limit_kmh / 3.6)) for r in rows if r.from_node is not None and r.to_node is not None]
    found = {(r.from_node, r.to_node): (r.cut_off, r.slowed, r.extra_s) for r in routes.road_closure_impact(spark, odd_dir).collect()}
    _agree(found, _impact(edges, range(1, 49)))
