"""Edges of the airport traffic jobs. All legs are made up for the tests."""

from datetime import datetime

from tarmac.operators.airport_traffic import delay_at_departure, peak_parking, stays

SCHEMA = (
    "LEG_ID long, TAIL_NUMBER string, ORIGIN_AIRPORT string, DESTINATION_AIRPORT string, "
    "SCHEDULED_DEPARTURE_UTC timestamp_ntz, DEPARTURE_UTC timestamp_ntz, ARRIVAL_UTC timestamp_ntz"
)


def _at(text):
    return text and datetime.fromisoformat(f"2022-{text}")


def _legs(spark, *rows):
    return spark.createDataFrame([(*r[:4], *map(_at, r[4:])) for r in rows], SCHEMA)


def test_last_delay_takes_the_latest_moment_however_long_ago(spark):
    legs = _legs(
        spark,
        (1, "A", "X", "Y", "01-01 10:00", "01-01 10:05", None),
        (2, "B", "X", "Y", "01-01 09:00", "01-01 10:05", None),  # more delayed, same moment
        (3, "C", "X", "Y", "01-01 09:00", "01-01 10:05", None),  # as delayed, larger id
        (4, None, "X", "Y", "03-09 08:10", "03-09 08:00", None),  # weeks later, early
        (5, "A", "X", "Y", "03-09 08:00", "03-09 08:01", None),
        (6, "A", "X ", "Y", "03-09 08:00", "03-09 09:00", None),  # another code
        (7, "A", "X", "Y", "03-10 08:00", None, None),  # never left
    )
    found = {r[0]: tuple(r)[1:] for r in delay_at_departure(legs).collect()}
    none = (None, None, None)
    assert found == {1: none, 2: none, 3: none, 4: (2, 65.0, 96355.0), 5: (4, -10.0, 1.0), 6: none}
    assert delay_at_departure(legs.limit(0)).count() == 0


def test_parking_counts_over_nights_and_swaps_at_one_moment(spark):
    legs = _legs(
        spark,
        (1, "A", "X", "Y", "01-30 10:00", "01-30 10:00", "01-30 12:00"),
        (9, "A", "X", "Y", "01-30 10:00", "01-30 10:00", "01-30 12:00"),  # logged twice
        (2, "A", "Y", "X", "02-02 09:00", "02-02 09:00", "02-02 10:00"),  # stood at Y into the next month
        (3, "B", "X", "Y", "02-02 07:00", "02-02 07:00", "02-02 09:00"),  # arrives as A leaves
        (4, "B", "Y", "Z", "02-02 11:00", "02-02 11:00", "02-02 12:00"),
        (5, "C", "X", "Y", "01-31 07:00", "01-31 07:00", "01-31 08:00"),
        (6, "C", "Y", "Z", "01-31 08:30", "01-31 08:30", "01-31 12:00"),
        (7, "C", "X", "Z", "02-01 08:30", "02-01 08:30", "02-01 12:00"),  # leaves from elsewhere: no stay at Z
        (8, None, "X", "Y", "02-01 08:30", "02-01 08:30", "02-01 12:00"),
    )
    assert [tuple(r) for r in peak_parking(stays(legs)).collect()] == [("Y", 3, 2, _at("01-31 08:00"))]
    assert peak_parking(stays(legs.limit(0))).count() == 0
