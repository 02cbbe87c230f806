"""Days on which the punctuality of a route changed for good."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import flight_date
from tarmac.schemas import LABEL
from tarmac.session import checkpoint_root

#: Days that a period lasts at least, if a route has several.
LEAST_DAYS = 28
#: Totals closer than this are equal.
EQUAL = 1e-9


def best_periods(days: np.ndarray, flights: np.ndarray, late: np.ndarray, penalty: float, least_days: int = LEAST_DAYS) -> list[int]:
    """Where the periods of the best cut start, among days in ascending order.

    The cost of a cut is the squared difference between each flight's label and the mean
    of its period, and a penalty for each period after the first. The best cut of all days
    from each one on is found from the last day to the first. Equal costs: fewer periods,
    then earlier starts.
    """
    n = len(days)
    rows, lates = (np.concatenate([[0], np.cumsum(x)]).astype(float) for x in (flights, late))
    costs, periods, following = np.full(n + 1, np.inf), np.zeros(n + 1), np.full(n, n)
    costs[n] = -penalty
    for first in range(n - 1, -1, -1):
        ends = np.arange(np.searchsorted(days, days[first] + least_days), n + 1)
        if days[-1] - days[first] < least_days:
            ends = ends[ends < n]
        if first == 0:
            ends = np.union1d(ends, [n])
        if not len(ends):
            continue
        size, count = rows[ends] - rows[first], lates[ends] - lates[first]
        totals = count - count**2 / size + penalty + costs[ends]
        equal = np.flatnonzero(totals <= totals.min() + EQUAL)
        chosen = equal[np.argmin(periods[ends[equal]])]
        costs[first], following[first] = totals[chosen], ends[chosen]
        periods[first] = 1 + periods[ends[chosen]]
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def route_shifts(modeling: DataFrame) -> DataFrame:
    """One row per route and period of steady punctuality: its first date, flights and delayed share.

    Flights without an existing date are left out. A route is summed by date before its
    days meet in one task, so a busy route is no larger than any other. Most routes need no
    search: they are too short for two periods, or even a perfect cut would not pay for
    its penalty.
    """
    checkpoint_root(modeling.sparkSession)
    daily = modeling.withColumn("date", flight_date()).where("date IS NOT NULL").groupBy("ROUTE", "date").agg(
        F.count(F.lit(1)).alias("flights"), F.sum(F.col(LABEL).cast("long")).alias("late")
    ).checkpoint()
    total, late = daily.agg(F.sum("flights"), F.sum("late")).first()
    share = late / total if total else 0.0
    penalty = math.log(total) * share * (1 - share) if total else 0.0

    def cut(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("date")
        days = rows["date"].cast(pa.int32()).to_numpy()
        flights, late = rows["flights"].to_numpy(), rows["late"].to_numpy()
        starts = best_periods(days, flights, late, penalty)
        sizes = np.add.reduceat(flights, starts)
        return pa.table({
            "ROUTE": rows["ROUTE"].take(starts),
            "start_date": rows["date"].take(starts),
            "flights": sizes,
            "delayed_rate": np.add.reduceat(late, starts) / sizes,
        })

    whole = daily.groupBy("ROUTE").agg(
        F.min("date").alias("start_date"),
        F.sum("flights").alias("flights"),
        (F.sum("late") / F.sum("flights")).alias("delayed_rate"),
        F.datediff(F.max("date"), F.min("date")).alias("days"),
    ).withColumn("spread", F.col("flights") * F.col("delayed_rate") * (1 - F.col("delayed_rate"))).checkpoint()
    steady = (F.col("days") < 2 * LEAST_DAYS) | (F.col("spread") <= penalty)
    searched = daily.join(whole.where(~steady).select("ROUTE"), "ROUTE", "left_semi")
    schema = "ROUTE string, start_date date, flights long, delayed_rate double"
    return whole.where(steady).select("ROUTE", "start_date", "flights", "delayed_rate").unionAll(
        searched.groupBy("ROUTE").applyInArrow(cut, schema)
    )
