"""Small daily summaries per carrier that answer questions about any period.

A summary holds the number of flights, a sketch of the aircraft seen and a sketch of the
arrival delays. Sketches of several days merge into the sketch of all of them, so an
aircraft that flies on many days counts once.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import flight_date

#: Distinct counts are off by 0.8 percent typically.
AIRCRAFT_SKETCH = 14
#: Ranks of quantiles are off by less than 0.5 percent of the flights, nearly always.
DELAY_SKETCH = 800


def daily_summaries(completed: DataFrame) -> DataFrame:
    """One row per carrier and date; flights without an existing date are left out."""
    return completed.withColumn("date", flight_date()).where("date IS NOT NULL").groupBy("AIRLINE", "date").agg(
        F.count(F.lit(1)).alias("flights"),
        F.hll_sketch_agg("TAIL_NUMBER", AIRCRAFT_SKETCH).alias("aircraft"),
        F.kll_sketch_agg_double("ARRIVAL_DELAY", DELAY_SKETCH).alias("delays"),
    )


def summarise_periods(daily: DataFrame, periods: Sequence[tuple[date, date]] | None = None) -> DataFrame:
    """Flights, aircraft, median and 95th percentile of the delay per carrier and period, from daily summaries.

    Periods include both dates and may overlap; by default, they are all calendar months
    and years. Carriers have no row for a period without flights.
    """
    if periods is None:
        month, year = F.trunc("date", "MM"), F.trunc("date", "YY")
        spans = F.array(
            F.struct(month.alias("first_date"), F.last_day("date").alias("last_date")),
            F.struct(year.alias("first_date"), F.date_sub(F.add_months(year, 12), 1).alias("last_date")),
        )
    else:
        known = F.array(*[F.struct(F.lit(a).alias("first_date"), F.lit(b).alias("last_date")) for a, b in periods])
        spans = F.filter(known, lambda p: F.col("date").between(p["first_date"], p["last_date"]))
    merged = daily.select("*", F.inline(spans)).groupBy("AIRLINE", "first_date", "last_date").agg(
        F.sum("flights").alias("flights"),
        F.hll_sketch_estimate(F.hll_union_agg("aircraft")).alias("aircraft"),
        F.kll_merge_agg_double("delays").alias("delays"),
    )
    quantile = lambda share: F.kll_sketch_get_quantile_double("delays", F.lit(share))
    return merged.withColumns({"median_delay": quantile(0.5), "p95_delay": quantile(0.95)}).drop("delays")
