"""Conditions behind delays and last year's counterparts, against plain computations over all possibilities."""

from collections import Counter, defaultdict
from itertools import combinations, permutations

import numpy as np
import pytest

from tarmac.operators.conditions import CONDITION_COLUMNS, _candidates, delay_conditions
from tarmac.operators.counterparts import OTHER_NUMBER, SERVICE, cheapest_pairs, schedule_counterparts
from tarmac.plans.inputs import schedule_rows, study_tables

CONDITION_SCHEMA = ", ".join(f"{c} {'long' if c in ('MONTH', 'DAY_OF_WEEK') else 'string'}" for c in CONDITION_COLUMNS) + ", IS_DELAYED int"


def test_conditions_count_every_set_that_is_common_enough(spark):
    # Made up: a hub, a null, repeated rows, and values equal across columns.
    rows = [("A", "A", "B", "tarde", "curta", "sim", 1, 1, 1)] * 5
    rows += [("B", "A", "C", "tarde", "media", None, 1, 2, 0), ("B", "C", "A", "noite", "media", "nao", 2, 2, 1)]
    rows += [("B", "A ", "B", "noite", "curta", "sim", 7, 7, 0)] * 3
    for share in (0.1, 0.3, 0.5):
        flights, late = Counter(), Counter()
        for row in rows:
            held = sorted(f"{c}={v}" for c, v in zip(CONDITION_COLUMNS, row) if v is not None)
            for size in range(1, len(held) + 1):
                for found in combinations(held, size):
                    flights[found] += 1
                    late[found] += row[-1]
        expected = {s: (n, late[s] / n, late[s] / n / 0.6) for s, n in flights.items() if n / len(rows) >= share}
        got = {tuple(r[0]): tuple(r)[1:] for r in delay_conditions(spark.createDataFrame(rows, CONDITION_SCHEMA), share).collect()}
        assert got.keys() == expected.keys()
        assert all(got[s] == pytest.approx(expected[s]) for s in got)


def test_conditions_without_late_flights_or_without_rows(spark):
    rows = spark.createDataFrame([("A", "A", "B", "tarde", "curta", "sim", 1, 1, 0)], CONDITION_SCHEMA)
    found = delay_conditions(rows).collect()
    assert len(found) == 255 and {(r.flights, r.delayed_rate, r.lift) for r in found} == {(1, 0.0, None)}
    assert delay_conditions(rows.limit(0)).collect() == []


def _least_cost(costs):
    rows, columns = costs.shape
    if rows > columns:
        return _least_cost(costs.T)
    return min(sum(costs[i, j] for i, j in enumerate(chosen)) for chosen in permutations(range(columns), rows))


def test_pairs_are_the_cheapest_of_all():
    rng = np.random.default_rng(3)
    for _ in range(300):
        rows = rng.integers(1, 5)
        costs = rng.integers(0, 9, (rows, rng.integers(rows, 7))).astype(float)
        chosen = cheapest_pairs(costs)
        assert len(set(chosen)) == rows
        assert costs[np.arange(rows), chosen].sum() == _least_cost(costs)


def _minutes(clock):
    clock = 0 if clock == 2400 else clock
    return clock // 100 * 60 + clock % 100 if 0 <= clock < 2400 and clock % 100 < 60 else None


def _check(schedule, flights):
    """Compare a result with the best pairs of each service, found by trying all."""
    entries, earlier, ids = defaultdict(set), defaultdict(set), defaultdict(list)
    for row in schedule.collect():
        flight = tuple(v for k, v in row.asDict().items() if k != "SCHEDULE_ID")
        ids[flight].append(row.SCHEDULE_ID)
        if _minutes(row.SCHEDULED_DEPARTURE) is not None:
            entries[tuple(row[c] for c in SERVICE)].add((flight, row.SCHEDULED_DEPARTURE, row.FLIGHT_NUMBER))
    for row in flights.collect():
        if _minutes(row.SCHEDULED_DEPARTURE) is not None:
            earlier[tuple(row[c] + 1 if c == "YEAR" else row[c] for c in SERVICE)].add(tuple(row))
    place = {name: i for i, name in enumerate(flights.columns)}
    got = {r.SCHEDULE_ID: r for r in schedule_counterparts(schedule, flights).collect()}
    assert sorted(got) == sorted(i for same in ids.values() for i in same)
    matched = 0
    for service, upcoming in entries.items():
        upcoming, before = sorted(upcoming, key=repr), sorted(earlier[service], key=repr)
        found = [(flight, got[ids[flight[0]][0]]) for flight in upcoming]
        for flight, first in found:
            assert {tuple(got[i])[1:] for i in ids[flight[0]]} == {tuple(first)[1:]}
        pairs = [(flight, r) for flight, r in found if r.RECORD_ID is not None]
        assert len(pairs) == min(len(upcoming), len(before))
        used = Counter(r.RECORD_ID for _, r in pairs)
        assert not used - Counter(row[place["RECORD_ID"]] for row in before)
        if not pairs:
            continue
        costs = np.array([[
            abs(_minutes(clock) - _minutes(row[place["SCHEDULED_DEPARTURE"]])) + OTHER_NUMBER * (number != row[place["FLIGHT_NUMBER"]])
            for row in before] for _, clock, number in upcoming])
        assert sum(abs(r.shift_minutes) + OTHER_NUMBER * (not r.same_number) for _, r in pairs) == _least_cost(costs)
        matched += len(pairs)
    assert matched == len({ids_[0] for ids_ in ids.values() if got[ids_[0]].RECORD_ID is not None})
    return matched


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_counterparts_are_as_many_and_as_cheap_as_possible(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    schedule, flights = schedule_rows(spark, data_dir), study_tables(spark, data_dir)["flights"]
    assert _check(schedule, flights) > 0
    assert schedule_counterparts(schedule, flights.limit(0)).where("RECORD_ID IS NOT NULL").count() == 0
    assert schedule_counterparts(schedule.limit(0), flights).count() == 0


def test_counterparts_of_a_busy_service(spark, small_dir):
    """Several flights a day, repeated rows, a moved number and an impossible clock value."""
    tables = study_tables(spark, small_dir)
    schedule, flight = schedule_rows(spark, small_dir).limit(1), tables["flights"].limit(1)
    service = {"AIRLINE": "XX", "ORIGIN_AIRPORT": "AAA", "DESTINATION_AIRPORT": "BBB", "MONTH": 1, "DAY_OF_WEEK": 1}

    def rows(template, key, year, made_up):
        first = template.first().asDict()
        given = [{**first, **service, "YEAR": year, key: k, "SCHEDULED_DEPARTURE": t, "FLIGHT_NUMBER": n} for k, t, n in made_up]
        return spark.createDataFrame([tuple(g[c] for c in template.columns) for g in given], template.schema)

    upcoming = rows(schedule, "SCHEDULE_ID", 2024, [(1, 600, 1), (2, 600, 1), (3, 700, 2), (4, 730, 3), (5, 1275, 4), (6, 2400, 5)])
    earlier = rows(flight, "RECORD_ID", 2023, [(10, 615, 1), (10, 615, 1), (11, 700, 9), (12, 725, 2), (13, 9999, 3), (14, 2330, 5)])
    assert _check(upcoming, earlier) == 4


def test_only_sets_whose_parts_are_all_common_are_counted():
    # Conditions 0 and 1 are values of one column, 2 and 3 of two others.
    assert _candidates([(0,), (1,), (2,), (3,)], [0, 0, 1, 2]) == [(0, 2), (0, 3), (1, 2), (1, 3), (2, 3)]
    assert _candidates([(0, 2), (0, 3), (1, 2), (1, 3)], [0, 0, 1, 2]) == []
    assert _candidates([(0, 2), (0, 3), (1, 2), (2, 3)], [0, 0, 1, 2]) == [(0, 2, 3)]


def test_counterparts_send_only_the_columns_they_read(spark, small_dir):
    found = schedule_counterparts(schedule_rows(spark, small_dir), study_tables(spark, small_dir)["flights"])
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    grouped = [line for line in plan.splitlines() if "Aggregate [" in line]
    assert grouped and not any("TAIL_NUMBER" in line for line in grouped)
