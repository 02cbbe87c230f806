"""Built-in column expressions for the per-row features.

All of them compile to JVM expressions, so they stay inside whole-stage code
generation; none needs a Python function per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.schemas import DELAY_THRESHOLD

# Part-of-day names: early hours, morning, afternoon, night, and unknown.
PERIOD_EARLY = "madrugada"
PERIOD_MORNING = "manha"
PERIOD_AFTERNOON = "tarde"
PERIOD_NIGHT = "noite"
PERIOD_UNKNOWN = "desconhecido"

# Distance bands: short, medium and long haul, closed on the right.
DISTANCE_SHORT = "curta"
DISTANCE_MEDIUM = "media"
DISTANCE_LONG = "longa"
SHORT_HAUL_MAX = 500
MEDIUM_HAUL_MAX = 1500

# Busy-route flag values: yes and no.
BUSY_YES = "sim"
BUSY_NO = "nao"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null; every other value is kept."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def clock_minutes(c: Column | str) -> Column:
    """HHMM clock value to minutes after midnight.

    The value is truncated toward zero, 2400 means midnight, and anything that
    is not a valid clock time (negative, hour above 23, minute above 59, text,
    NaN or infinity) gives null.
    """
    t = _col(c).try_cast("bigint")
    # Kept short, as conditions on the result repeat it. A product, unlike a quotient, needs no test for null.
    return F.when(t.between(0, 2359) & (t % 100 < 60), (t - F.floor(t * 0.01) * 40).cast("double")).when(t == 2400, F.lit(0.0))


def flight_date() -> Column:
    """The date of YEAR, MONTH and DAY; null if there is no such date."""
    year, month, day = (F.col(c).try_cast("int") for c in ("YEAR", "MONTH", "DAY"))
    return F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0)).cast("date")


def departure_period(minutes: Column | str) -> Column:
    """Part of day of a departure given in minutes after midnight."""
    m = _col(minutes).try_cast("double")
    return (
        F.when(m.try_cast("bigint").isNull(), F.lit(PERIOD_UNKNOWN))
        # Parts of a minute are cut off.
        .when(m <= -1, F.lit(PERIOD_NIGHT))
        .when(m < 360, F.lit(PERIOD_EARLY))
        .when(m < 720, F.lit(PERIOD_MORNING))
        .when(m < 1080, F.lit(PERIOD_AFTERNOON))
        .otherwise(F.lit(PERIOD_NIGHT))
    )


def delay_label(delay: Column | str, threshold: float = DELAY_THRESHOLD) -> Column:
    """1 when the delay is strictly above the threshold, else 0 (null and NaN give 0)."""
    d = _col(delay)
    return F.when(~F.isnan(d) & (d > F.lit(threshold)), 1).otherwise(0).cast("int")


def route_key(origin: Column | str, destination: Column | str) -> Column:
    """Directional route ``ORIGIN-DESTINATION``; null when either code is null."""
    return F.concat(_col(origin), F.lit("-"), _col(destination))


def distance_category(distance: Column | str) -> Column:
    """Distance band, closed on the right: 500 is short, 1500 medium, 1501 long."""
    d = _col(distance)
    return (
        F.when(d.isNull(), F.lit(None).cast("string"))
        .when(d <= SHORT_HAUL_MAX, F.lit(DISTANCE_SHORT))
        .when(d <= MEDIUM_HAUL_MAX, F.lit(DISTANCE_MEDIUM))
        .otherwise(F.lit(DISTANCE_LONG))
    )


def round_half_even(c: Column | str, digits: int = 3) -> Column:
    """Scale, round half to even, scale back: the rounding used by the reports."""
    scale = float(10**digits)
    return F.rint(_col(c) * scale) / scale
