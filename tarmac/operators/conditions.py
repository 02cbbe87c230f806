"""Which conditions known before departure go with more or fewer late arrivals than usual."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.schemas import LABEL
from tarmac.session import stored

CONDITION_COLUMNS = [
    "AIRLINE", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "DEPARTURE_PERIOD",
    "DISTANCE_CATEGORY", "IS_BUSY_ROUTE", "MONTH", "DAY_OF_WEEK",
]
MIN_SHARE = 0.01
# Rows that a task holds at once; each condition then takes an eighth of as many bytes.
_ROWS_AT_ONCE = 200_000


def _candidates(frequent: list[tuple], columns: list[int]) -> list[tuple]:
    """Sets of one condition more whose parts are all frequent; conditions are numbered column by column."""
    known, by_start, found = set(frequent), {}, []
    for s in sorted(frequent):
        by_start.setdefault(s[:-1], []).append(s[-1])
    for start, ends in by_start.items():
        for a, b in combinations(ends, 2):
            s = (*start, a, b)
            if columns[a] != columns[b] and all(part in known for part in combinations(s, len(s) - 1)):
                found.append(s)
    return found


def _counted(rows: DataFrame, conditions: list[tuple[int, str]], sets: list[tuple]) -> list:
    """Place, rows and late rows of each set that occurs.

    A task marks the rows that meet a condition by one bit each, so that a set costs it
    one pass over these bits. Sets with the same start share the bits of that start.
    """
    values_of: dict[int, list[str]] = {}
    for column, value in conditions:
        values_of.setdefault(column, []).append(value)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((len(sets), 2), np.int64)

        def add(frame: pd.DataFrame) -> None:
            late = np.packbits(frame["late"].to_numpy() == 1)
            met = []
            for column, values in values_of.items():
                code = pd.Index(values).get_indexer(frame[f"c{column}"])
                met += [np.packbits(code == i) for i in range(len(values))]
            start, common = None, None
            for place, s in enumerate(sets):
                if s[:-1] != start:
                    start = s[:-1]
                    common = np.bitwise_and.reduce([met[i] for i in start]) if start else None
                both = met[s[-1]] if common is None else common & met[s[-1]]
                totals[place] += np.bitwise_count(both).sum(dtype=np.int64), np.bitwise_count(both & late).sum(dtype=np.int64)

        held, size = [], 0
        for batch in batches:
            held, size = [*held, batch], size + len(batch)
            if size >= _ROWS_AT_ONCE:
                add(pd.concat(held))
                held, size = [], 0
        if held:
            add(pd.concat(held))
        place = np.flatnonzero(totals[:, 0])
        yield pd.DataFrame({"place": place, "flights": totals[place, 0], "late": totals[place, 1]})

    parts = rows.mapInPandas(counted, "place long, flights long, late long")
    return parts.groupBy("place").agg(F.sum("flights").alias("flights"), F.sum("late").alias("late")).collect()


def delay_conditions(modeling: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Flights, delayed share and lift of every set of conditions that holds in at least ``min_share`` of the rows.

    A condition is one value of one column, such as ``MONTH=7``; a null is none. Sets grow
    by one condition a round: a set can only be frequent if all its parts are. Each round
    counts its sets in every task and adds the counts up, so rows are never shuffled.
    At most ``1 / min_share`` sets of the same columns are frequent, whatever the number
    of rows. An empty table has no sets. ``lift`` is null if no flight is late.
    """
    spark = modeling.sparkSession
    values = [F.col(name).cast("string").alias(f"c{i}") for i, name in enumerate(CONDITION_COLUMNS)]
    rows = stored(modeling.select(*values, F.col(LABEL).alias("late")), "conditions")
    total, late = rows.agg(F.count("*"), F.coalesce(F.sum("late"), F.lit(0))).first()
    each = F.inline(F.array(*[F.struct(F.lit(i).alias("column"), F.col(f"c{i}").alias("value")) for i in range(len(values))]))
    single = rows.select(each, "late").where("value IS NOT NULL").groupBy("column", "value").agg(
        F.count("*").alias("flights"), F.sum("late").alias("late")
    ).where(F.col("flights") / F.lit(total) >= min_share).orderBy("column", "value").collect() if total else []
    conditions = [(r["column"], r["value"]) for r in single]
    columns = [column for column, _ in conditions]
    frequent = {(i,): (r["flights"], r["late"]) for i, r in enumerate(single)}
    found = dict(frequent)
    while sets := _candidates(list(frequent), columns):
        counts = _counted(rows, conditions, sets)
        frequent = {sets[r["place"]]: (r["flights"], r["late"]) for r in counts if r["flights"] / total >= min_share}
        found |= frequent
    named = [f"{CONDITION_COLUMNS[column]}={value}" for column, value in conditions]
    out = [
        (sorted(named[i] for i in s), n, n_late / n, n_late / n / (late / total) if late else None)
        for s, (n, n_late) in found.items()
    ]
    return spark.createDataFrame(out, "conditions array<string>, flights long, delayed_rate double, lift double")
