"""Rounds of the route search shuffle what improved, not the whole graph."""

import pytest

from corsia.operators.routing import cheapest_paths


@pytest.fixture()
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _shuffled(spark, length):
    """Bytes shuffled to route along a chain of ``length`` roads beside many roads that lead nowhere near it."""
    chain = spark.range(length).selectExpr("id as src", "id + 1 as dst", "1.0D as cost")
    others = spark.range(1000, 41000).selectExpr("id * 7 as src", "id * 7 + 1 as dst", "rand(3) + 1 as cost")
    written = lambda: sum(e.totalShuffleWrite() for e in _executors(spark))
    start = written()
    assert cheapest_paths(chain.union(others), spark.range(1).selectExpr("id as node"), doublings=0).count() == length
    return written() - start


def _executors(spark):
    found = spark.sparkContext._jsc.sc().statusStore().executorList(True)
    return [found.apply(i) for i in range(found.size())]


def test_more_rounds_do_not_shuffle_the_graph_again(spark, no_broadcast):
    assert _shuffled(spark, 12) < 1.5 * _shuffled(spark, 2)
