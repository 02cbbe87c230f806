import random

import pytest

from tarmac.operators.ordering import average_rank_pct, global_position, running_totals


@pytest.fixture(params=["merged", "separate"])
def ranges(spark, request):
    """Small tables arrive as one range, unless adaptive execution leaves the ranges apart."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, str(request.param == "merged").lower())
    yield
    spark.conf.set(key, before)


def test_average_rank_pct_matches_definition(spark, ranges):
    df = spark.createDataFrame([("a", 10), ("b", 20), ("c", 20), ("d", 30), ("e", None)], "k string, v bigint")
    got = {r.k: r.pct_rank for r in average_rank_pct(df, "v").collect()}
    assert got == {"a": 0.25, "b": 0.625, "c": 0.625, "d": 1.0, "e": None}


def test_global_position_brute_force(spark, ranges):
    rnd = random.Random(7)
    rows = [(f"k{i:03d}", float(rnd.randint(0, 20))) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: r.rank for r in global_position(df, [("v", True), ("k", False)]).collect()}
    expected = {k: i + 1 for i, (k, _) in enumerate(sorted(rows, key=lambda t: (-t[1], t[0])))}
    assert got == expected


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_brute_force(spark, ranges, descending):
    rnd = random.Random(3)
    rows = [(float(x), rnd.randint(0, 5)) for x in rnd.sample(range(1000), 200)]
    df = spark.createDataFrame(rows, "key double, n bigint")
    out = running_totals(df, "key", ["n"], descending=descending).collect()
    ordered = sorted(rows, key=lambda t: -t[0] if descending else t[0])
    cum, expected = 0, {}
    for key, n in ordered:
        cum += n
        expected[key] = (cum, cum - n)
    assert {r.key: (r.cum_n, r.prev_n) for r in out} == expected
    assert {r.total_n for r in out} == {sum(n for _, n in rows)}


def test_ties_are_numbered_once_each(spark, ranges):
    df = spark.createDataFrame([(0.0, i) for i in range(500)] + [(None, 500)], "v double, k int")
    got = {r.k: r.rank for r in global_position(df, [("v", True), ("k", False)]).collect()}
    assert got == {k: k + 1 for k in range(501)}
