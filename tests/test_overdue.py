"""Alerts for overdue aircraft, with restarts between deliveries. All events are made up for the test."""

import random
from datetime import datetime, timedelta, timezone

import pytest

from tarmac.streaming.overdue import EVENT_SCHEMA, overdue_aircraft

START = datetime(2022, 5, 1, tzinfo=timezone.utc)


def _event(minute, kind, tail, leg, airport, due=None):
    due = due if due is None else int((START + timedelta(minutes=due)).timestamp()) * 1_000_000
    return (START + timedelta(minutes=minute), kind, tail, leg, airport, due)


EVENTS = [
    _event(0, "plan", "A", 1, "X", 1000),
    _event(10, "plan", "A", 2, "Y", 1400),
    _event(20, "plan", "A", 3, "Z", 1500),
    _event(30, "plan", "B", 4, "X", 1100),
    _event(900, "arrival", "A", 0, "X"),
    _event(1000, "departure", "A", 1, "X", 1000),  # at the last moment in time
    _event(1101, "departure", "B", 4, "X", 1100),  # too late
    _event(1390, "arrival", "A", 1, "Y"),
    _event(1401, "arrival", "A", 9, "W"),  # after leg 2 became overdue
    _event(1450, "departure", "A", 2, "Y", 1400),
]
CLOCK = _event(9000, "clock", None, None, None)


@pytest.mark.parametrize("deliveries", [1, 3])
def test_alerts_do_not_depend_on_deliveries(spark, scratch, deliveries):
    events = list(EVENTS)
    if deliveries > 1:  # within the hour that events may be late
        events[5], events[6] = events[6], events[5]
        events[7], events[8] = events[8], events[7]
    else:
        random.Random(1).shuffle(events)
    step = -(-len(events) // deliveries)
    for first in range(0, len(events), step):
        part = spark.createDataFrame(events[first : first + step], EVENT_SCHEMA)
        part.write.mode("append").parquet(f"{scratch}/events")
        overdue_aircraft(spark, f"{scratch}/events", f"{scratch}/job")
    before = overdue_aircraft(spark, f"{scratch}/events", f"{scratch}/job").select("LEG_ID").collect()
    assert [r[0] for r in before] == [4]  # leg 2 may still turn out to have left in time
    spark.createDataFrame([CLOCK], EVENT_SCHEMA).write.mode("append").parquet(f"{scratch}/events")
    for _ in range(2):  # the second run finds nothing new
        alerts = sorted(map(tuple, overdue_aircraft(spark, f"{scratch}/events", f"{scratch}/job").collect()))
    at = lambda minute: START.replace(tzinfo=None) + timedelta(minutes=minute)
    assert alerts == [(2, "A", "Y", at(1400), "Y"), (3, "A", "Z", at(1500), "W"), (4, "B", "X", at(1100), None)]
