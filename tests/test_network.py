"""Delay passed on through the network, lasting changes of routes and stored summaries, against plain computations."""

import itertools
import random
from datetime import date

import numpy as np
import pytest

from tarmac.operators.features import completed_flights
from tarmac.operators.influence import airport_influence, passed_delay
from tarmac.operators.period_summaries import daily_summaries, summarise_periods
from tarmac.operators.route_shifts import best_periods, route_shifts
from tarmac.plans import traffic
from tarmac.plans.inputs import labelled_rows, study_tables
from tests.compare import duck


def _solved(links):
    """Influence as the solution of its equations."""
    codes = sorted({code for a, b, _ in links for code in (a, b)})
    minutes = np.zeros((len(codes), len(codes)))
    for a, b, m in links:
        minutes[codes.index(a), codes.index(b)] += m
    received = minutes.sum(axis=0)
    share = np.where(received > 0, minutes / np.where(received > 0, received, 1), 1 / len(codes))
    solution = np.linalg.solve(np.eye(len(codes)) - 0.85 * share, np.full(len(codes), 0.15 / len(codes)))
    return dict(zip(codes, zip(minutes.sum(axis=1), solution)))


def test_influence_solves_its_equations(spark, small_dir):
    # Made up: a loop of two, a chain into it, airports that pass on nothing, early and missing delays.
    rows = [("A", "B", 9.0, 5.0), ("B", "A", 3.0, 3.0), ("C", "A", 20.0, 30.0), ("D", "C", 1.0, 2.0), ("A", "E", -5.0, 9.0),
            ("E", "F", None, 4.0), ("F", "F", float("nan"), 4.0), ("A", "B", 9.0, 5.0)]
    small = spark.createDataFrame(rows, "ORIGIN_AIRPORT string, DESTINATION_AIRPORT string, DEPARTURE_DELAY double, ARRIVAL_DELAY double")
    for flights in (small, completed_flights(study_tables(spark, small_dir)["flights"])):
        expected = _solved([tuple(r) for r in passed_delay(flights).collect()])
        found = {r[0]: tuple(r)[1:] for r in airport_influence(flights).collect()}
        assert found.keys() == expected.keys()
        assert all(found[code] == pytest.approx(expected[code], rel=1e-9) for code in found)
    assert airport_influence(small.limit(0)).count() == 0


def _cheapest(days, flights, late, penalty, least):
    """Every possible cut."""
    found = []
    for more in range(len(days)):
        for starts in itertools.combinations(range(1, len(days)), more):
            edges = [0, *starts, len(days)]
            last = [*days, days[-1]]
            if more and any(last[b] - last[a] < least for a, b in zip(edges, edges[1:])):
                continue
            parts = [slice(a, b) for a, b in zip(edges, edges[1:])]
            cost = sum(sum(late[p]) - sum(late[p]) ** 2 / sum(flights[p]) for p in parts) + penalty * more
            found.append((round(cost, 9), more, [0, *starts]))
    return min(found)[2]


def test_periods_are_the_cheapest_of_all_cuts():
    rng = random.Random(4)
    for _ in range(300):
        days = np.array(sorted(rng.sample(range(30), rng.randrange(1, 9))))
        flights = np.array([rng.randrange(1, 4) for _ in days])
        late = np.array([rng.choice([0, n]) for n in flights])
        penalty = rng.choice([0.0, 0.1, 0.5])
        assert best_periods(days, flights, late, penalty, 5) == _cheapest(days, flights, late, penalty, 5)


def test_a_route_that_turns_late_is_cut_on_that_day(spark):
    # Made up: punctual until the end of March, late from April on; the other route is steady, one date does not exist.
    rows = [("X-Y", 2023, m, d, int(m > 3)) for m in range(1, 7) for d in range(1, 29)] + [("Y-X", 2023, 1, 1, 1), ("X-Y", 2023, 2, 30, 1)]
    modeling = spark.createDataFrame(rows, "ROUTE string, YEAR long, MONTH long, DAY long, IS_DELAYED int")
    assert sorted(map(tuple, route_shifts(modeling).collect())) == [
        ("X-Y", date(2023, 1, 1), 84, 0.0), ("X-Y", date(2023, 4, 1), 84, 1.0), ("Y-X", date(2023, 1, 1), 1, 1.0)
    ]
    assert route_shifts(modeling.limit(0)).count() == 0


def test_shifts_hold_every_flight_once(spark, small_dir):
    assert route_shifts(labelled_rows(spark, small_dir)).agg({"flights": "sum"}).first()[0] == labelled_rows(spark, small_dir).count()


@pytest.mark.parametrize("periods", [None, [(date(2023, 2, 5), date(2023, 3, 4)), (date(2023, 1, 1), date(2023, 12, 31))]])
def test_stored_summaries_stay_within_their_bounds(spark, data_root, periods):
    folder = f"{data_root}/sf0.01"
    rows = duck(folder).sql("""
        SELECT AIRLINE, try_cast(printf('%04d-%02d-%02d', YEAR, MONTH, DAY) AS DATE), TAIL_NUMBER, ARRIVAL_DELAY FROM flights
        WHERE CANCELLED = 0 AND DIVERTED = 0 AND ARRIVAL_DELAY IS NOT NULL AND NOT isnan(ARRIVAL_DELAY)""").fetchall()
    found = traffic.stored_period_summaries(spark, folder, periods).collect()
    assert len(found) > 20
    for r in found:
        inside = [x for x in rows if x[0] == r["AIRLINE"] and x[1] and r["first_date"] <= x[1] <= r["last_date"]]
        delays, aircraft = np.sort([x[3] for x in inside]), len({x[2] for x in inside} - {None})
        assert r["flights"] == len(inside) and abs(r["aircraft"] - aircraft) <= 0.05 * aircraft
        for share, value in ((0.5, r["median_delay"]), (0.95, r["p95_delay"])):
            wanted, slack = share * (len(delays) - 1), 0.02 * len(delays) + 1
            low, high = np.searchsorted(delays, value), np.searchsorted(delays, value, side="right") - 1
            assert low <= high and low <= wanted + slack and high >= wanted - slack


def test_summaries_of_no_flights(spark, small_dir):
    flights = completed_flights(study_tables(spark, small_dir)["flights"])
    assert summarise_periods(daily_summaries(flights.limit(0))).count() == 0
