"""Report aircraft that miss their planned departure, while flight events keep arriving.

Events tell of one leg each: its plan, its departure or its arrival. They arrive about in
order of time, at most an hour late. A leg is overdue if it has not left 15 minutes after
its planned time; this is certain, and reported, once the events seen have passed that
time by the hour that others may be late.

The state of an aircraft holds its planned legs and the arrivals that may still be asked
for: those not yet certain, and the latest before them. Progress and state lie in the
checkpoint folder of the job, and every batch of alerts is committed once, so a restart
neither loses nor repeats one. The result depends on the events alone, not on how they
are cut into batches.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.session import path_exists

#: ``airport`` is the origin in a plan, and the destination in an arrival. ``due`` is when a leg counts as overdue, in
#: microseconds since 1970; plans and departures carry it. Events of the kind ``clock`` only tell that time has passed.
EVENT_SCHEMA = "event_time timestamp, kind string, TAIL_NUMBER string, LEG_ID bigint, airport string, due bigint"
ALERT_SCHEMA = "LEG_ID bigint, TAIL_NUMBER string, ORIGIN_AIRPORT string, due bigint, last_airport string"
RESULT_SCHEMA = "LEG_ID bigint, TAIL_NUMBER string, ORIGIN_AIRPORT string, overdue_at timestamp_ntz, last_airport string"

GRACE_MINUTES = 15
#: One minute more than events may be late, since those exactly at the limit no longer count.
LATENESS = "61 minutes"


class Aircraft:
    """What is known of one aircraft: planned legs, legs that left in time before their plan came, and arrivals."""

    def __init__(self, stored: str | None = None) -> None:
        known = json.loads(stored) if stored else {"plans": {}, "left": [], "arrivals": []}
        self.plans: dict[str, list] = known["plans"]
        self.left: set[str] = set(known["left"])
        self.arrivals: list[list] = known["arrivals"]

    def stored(self) -> str:
        return json.dumps({"plans": self.plans, "left": sorted(self.left), "arrivals": self.arrivals})

    def add(self, kind: str, time: int, leg: int, airport: str | None, due: int) -> None:
        if kind == "plan" and str(leg) in self.left:
            self.left.remove(str(leg))
        elif kind == "plan":
            self.plans[str(leg)] = [due, airport]
        elif kind == "departure" and time <= due and not self.plans.pop(str(leg), None):
            self.left.add(str(leg))
        elif kind == "arrival":
            self.arrivals.append([time, -leg, airport])

    def settle(self, now: int) -> list[tuple]:
        """The legs overdue by ``now``, with the airport of the latest arrival by then; forgets what is settled."""
        self.arrivals.sort(key=lambda arrival: arrival[:2])
        overdue = sorted((due, int(leg), origin) for leg, (due, origin) in self.plans.items() if due <= now)
        alerts = []
        for due, leg, origin in overdue:
            seen = [airport for time, _, airport in self.arrivals if time <= due]
            alerts.append((leg, origin, due, seen[-1] if seen else None))
            del self.plans[str(leg)]
        past = sum(time <= now for time, _, _ in self.arrivals)
        self.arrivals = self.arrivals[max(past - 1, 0):]
        return alerts


def _watch(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    aircraft = Aircraft(state.get[0] if state.exists else None)
    for batch in batches:
        for event in zip(batch["kind"], batch["time"], batch["LEG_ID"], batch["airport"], batch["due"]):
            aircraft.add(*event)
    passed = state.getCurrentWatermarkMs()
    alerts = aircraft.settle(passed * 1000)
    state.update((aircraft.stored(),))
    if aircraft.plans:
        state.setTimeoutTimestamp(max(passed, min(due for due, _ in aircraft.plans.values()) // 1000) + 1)
    yield pd.DataFrame(
        [(leg, key[0], origin, due, seen) for leg, origin, due, seen in alerts],
        columns=["LEG_ID", "TAIL_NUMBER", "ORIGIN_AIRPORT", "due", "last_airport"],
    )


def overdue_aircraft(spark: SparkSession, events_folder: str, job_folder: str) -> DataFrame:
    """Take in the event files that have arrived since the last run, and return all alerts so far.

    Events without an aircraft raise no alert.
    """
    events = spark.readStream.schema(EVENT_SCHEMA).parquet(events_folder).withWatermark("event_time", LATENESS)
    alerts = (
        events.select(
            "event_time", "kind", "TAIL_NUMBER", F.unix_micros("event_time").alias("time"),
            *[F.coalesce(c, F.lit(0)).alias(c) for c in ("LEG_ID", "due")], "airport",
        )
        .groupBy("TAIL_NUMBER")
        .applyInPandasWithState(_watch, ALERT_SCHEMA, "stored string", "append", "EventTimeTimeout")
    )
    target = f"{job_folder}/alerts"
    query = (
        alerts.writeStream.format("parquet")
        .option("checkpointLocation", f"{job_folder}/checkpoint")
        .trigger(availableNow=True)
        .start(target)
    )
    query.awaitTermination()
    if not path_exists(spark, target):
        return spark.createDataFrame([], RESULT_SCHEMA)
    overdue_at = F.expr("timestamp_ntz'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, due / 1000000BD)")
    return spark.read.schema(ALERT_SCHEMA).parquet(target).select(
        "LEG_ID", "TAIL_NUMBER", "ORIGIN_AIRPORT", overdue_at.alias("overdue_at"), "last_airport"
    )
