import pytest
from pyspark.sql import functions as F

from tarmac.sources.tables import export_order, read_airlines, read_flights, scan_first_n


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("n", [1, 5, 777, 0, 10**9])
def test_first_n_matches_an_ordered_limit(spark, data_root, folder, n):
    flights = read_flights(spark, f"{data_root}/{folder}/flights.parquet")
    got = sorted((tuple(r) for r in scan_first_n(flights, n).collect()), key=repr)
    whole = n <= 0 or n >= flights.count()
    brute = flights if whole else flights.orderBy(*export_order(flights)).limit(n)
    expected = sorted((tuple(r) for r in brute.collect()), key=repr)
    assert got == expected


def test_nan_becomes_null_and_codes_stay_text(spark, small_dir):
    flights = read_flights(spark, f"{small_dir}/flights.parquet")
    assert flights.where(F.isnan("ARRIVAL_DELAY") | F.isnan("DEPARTURE_DELAY")).count() == 0
    assert dict(flights.dtypes)["ORIGIN_AIRPORT"] == "string"


def test_flights_of_one_record_follow_nulls_first(spark):
    from tarmac.operators.summaries import table_preview
    from tarmac.schemas import FLIGHTS_SCHEMA

    # (RECORD_ID, YEAR, AIRLINE) of rows made up for the test; the other columns are null.
    rows = [(2, 2023, "b"), (1, 2023, "B"), (1, 2023, None), (1, None, "z"), (1, 2023, "A"), (1, 2023, "a"), (2, None, None)]
    flights = spark.createDataFrame(rows, "RECORD_ID long, YEAR long, AIRLINE string").select(
        *[f.name if f.name in ("RECORD_ID", "YEAR", "AIRLINE") else F.lit(None).cast(f.dataType).alias(f.name) for f in FLIGHTS_SCHEMA]
    )
    ordered = [(1, None, "z"), (1, 2023, None), (1, 2023, "A"), (1, 2023, "B"), (1, 2023, "a"), (2, None, None), (2, 2023, "b")]
    wanted = ["RECORD_ID", "YEAR", "AIRLINE"]
    for n in (1, 2, 4, 6):
        assert {tuple(r) for r in scan_first_n(flights, n).select(wanted).collect()} == set(ordered[:n])
        assert [tuple(r) for r in table_preview(flights, n).select(wanted).collect()] == ordered[:n]


def test_missing_values_of_an_export_are_looked_up_in_a_set(spark, scratch):
    # Comparing every text with each of the tokens in turn made exports slow to read.
    with open(f"{scratch}/airlines.csv", "w") as f:
        f.write("IATA_CODE,AIRLINE\nN/A,Made up\nXX,null\nYY,Nan\n")
    table = read_airlines(spark, f"{scratch}/airlines.csv")
    assert sorted(map(tuple, table.collect()), key=str) == sorted([(None, "Made up"), ("XX", None), ("YY", "Nan")], key=str)
    assert "INSET" in table._jdf.queryExecution().optimizedPlan().toString()
