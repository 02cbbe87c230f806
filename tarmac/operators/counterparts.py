"""Last year's counterpart of each upcoming flight, although its number or time may have moved."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import clock_minutes

#: Flights can be counterparts if these are equal and their years follow each other.
SERVICE = ["AIRLINE", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "YEAR", "MONTH", "DAY_OF_WEEK"]
#: Minutes of shift that another flight number counts for.
OTHER_NUMBER = 60.0


def cheapest_pairs(costs: np.ndarray) -> np.ndarray:
    """The column of each row in the cheapest choice of one column a row; there are at least as many columns as rows.

    Rows are placed one by one. Each takes the cheapest chain of moves that ends in a
    free column. Prices on the columns keep all reduced costs at zero or more, so that
    the chain is a shortest path.
    """
    n_rows, n_columns = costs.shape
    row_price, column_price = np.zeros(n_rows), np.zeros(n_columns)
    owner = np.full(n_columns, -1)
    for new in range(n_rows):
        length, came_from = np.full(n_columns, np.inf), np.full(n_columns, -1)
        settled = np.zeros(n_columns, dtype=bool)
        row, column, so_far = new, -1, 0.0
        while True:
            through = so_far + costs[row] - row_price[row] - column_price
            shorter = ~settled & (through < length)
            length[shorter], came_from[shorter] = through[shorter], column
            column = int(np.argmin(np.where(settled, np.inf, length)))
            so_far = length[column]
            if owner[column] < 0:
                break
            settled[column] = True
            row = owner[column]
        row_price[new] += so_far
        row_price[owner[settled]] += so_far - length[settled]
        column_price[settled] -= so_far - length[settled]
        while column >= 0:
            before = came_from[column]
            owner[column] = owner[before] if before >= 0 else new
            column = before
    chosen = np.empty(n_rows, dtype=np.int64)
    chosen[owner[owner >= 0]] = np.flatnonzero(owner >= 0)
    return chosen


def _paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pair the upcoming and the earlier flights of each service."""
    for batch in batches:
        found = []
        for service in batch.to_pylist():
            upcoming, earlier = service["upcoming"], service["earlier"]
            shift = np.subtract.outer([f["minutes"] for f in upcoming], [f["minutes"] for f in earlier])
            same = np.equal.outer([f["number"] for f in upcoming], [f["number"] for f in earlier])
            costs = np.abs(shift) + np.where(same, 0.0, OTHER_NUMBER)
            if len(upcoming) <= len(earlier):
                pairs = enumerate(cheapest_pairs(costs))
            else:
                pairs = ((i, j) for j, i in enumerate(cheapest_pairs(costs.T)))
            found += [(upcoming[i]["id"], earlier[j]["id"], shift[i, j], bool(same[i, j])) for i, j in pairs]
        columns = list(zip(*found)) or [[]] * 4
        kinds = [pa.int64(), pa.int64(), pa.float64(), pa.bool_()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(values, kind) for values, kind in zip(columns, kinds)],
            names=["entry", "RECORD_ID", "shift_minutes", "same_number"],
        )


def _by_service(flights: DataFrame, key: str, name: str) -> DataFrame:
    """The flights of each service with a valid departure time, as one list."""
    flight = F.struct(F.col(key).alias("id"), F.col("minutes"), F.col("FLIGHT_NUMBER").alias("number"))
    timed = flights.withColumn("minutes", clock_minutes("SCHEDULED_DEPARTURE")).where("minutes IS NOT NULL")
    return timed.groupBy(*SERVICE).agg(F.array_agg(flight).alias(name))


def schedule_counterparts(schedule: DataFrame, flights: DataFrame) -> DataFrame:
    """One row per schedule entry with its counterpart of the year before, the shift in minutes and whether the number stayed.

    Among the flights of a carrier on a route, weekday and month, as many as possible are
    paired, one to one, at the lowest total cost: the minutes of shift, and an hour for
    another number. Entries that differ only in SCHEDULE_ID share a counterpart, and
    repeated flights count once. Flights without a valid departure time or without a
    partner get nulls. A list holds what one carrier flies on one route on the four or
    five such weekdays of a month, which does not grow with the network. Flights of
    services that are not in the schedule leave before repeated rows are looked for.
    """
    # Fields of a struct compare equal when both are null, so entries with nulls find each other again.
    entries = schedule.select("SCHEDULE_ID", F.struct(*[c for c in schedule.columns if c != "SCHEDULE_ID"]).alias("flight"))
    single = entries.groupBy("flight").agg(F.min("SCHEDULE_ID").alias("entry"))
    upcoming = _by_service(single.select("entry", "flight.*"), "entry", "upcoming")
    # The hash stands for the columns that are not read, so that repeated flights are found without sending whole rows.
    whole = F.xxhash64(*flights.columns, *[F.col(c).isNull() for c in flights.columns]).alias("whole")
    read = [c for c in SERVICE if c != "YEAR"]
    next_year = flights.select("RECORD_ID", (F.col("YEAR") + 1).alias("YEAR"), *read, "SCHEDULED_DEPARTURE", "FLIGHT_NUMBER", whole)
    wanted = next_year.join(schedule.select(*SERVICE).distinct(), SERVICE, "left_semi").distinct()
    pairs = upcoming.join(_by_service(wanted, "RECORD_ID", "earlier"), SERVICE).select("upcoming", "earlier").mapInArrow(
        _paired, "entry long, RECORD_ID long, shift_minutes double, same_number boolean"
    )
    matched = single.join(pairs, "entry").drop("entry")
    return entries.join(matched, "flight", "left").select("SCHEDULE_ID", "RECORD_ID", "shift_minutes", "same_number")
