import pytest

from tarmac.operators.enrich import DuplicateKeyError, enrich_flights, many_to_one_check
from tarmac.schemas import FLIGHTS_SCHEMA


def _flights(spark, rows):
    cols = [f.name for f in FLIGHTS_SCHEMA.fields]
    full = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, FLIGHTS_SCHEMA)


def test_repeated_reference_key_fails_even_if_unused(spark):
    flights = _flights(spark, [{"RECORD_ID": 1, "AIRLINE": "AA", "ORIGIN_AIRPORT": "X", "DESTINATION_AIRPORT": "Y"}])
    airlines = spark.createDataFrame([("AA", "A"), ("ZZ", "Z1"), ("ZZ", "Z2")], "IATA_CODE string, AIRLINE string")
    airports = spark.createDataFrame([("X", "x", "c", "s", "k", 1.0, 2.0)], "IATA_CODE string, AIRPORT string, CITY string, STATE string, COUNTRY string, LATITUDE double, LONGITUDE double")
    assert [tuple(r) for r in many_to_one_check(airlines, airports).collect()] == [("airlines", "ZZ", 2)]
    with pytest.raises(DuplicateKeyError):
        enrich_flights(flights, airlines, airports)


def test_unmatched_codes_are_kept_with_null_details(spark):
    flights = _flights(spark, [
        {"RECORD_ID": 1, "AIRLINE": "AA", "ORIGIN_AIRPORT": "X", "DESTINATION_AIRPORT": "X "},
        {"RECORD_ID": 2, "AIRLINE": "QQ", "ORIGIN_AIRPORT": "10397", "DESTINATION_AIRPORT": "X"},
        {"RECORD_ID": 2, "AIRLINE": "QQ", "ORIGIN_AIRPORT": "10397", "DESTINATION_AIRPORT": "X"},
    ])
    airlines = spark.createDataFrame([("AA", "Alpha Air")], "IATA_CODE string, AIRLINE string")
    airports = spark.createDataFrame([("X", "Xport", "Xcity", "XS", "XC", None, 2.0)], "IATA_CODE string, AIRPORT string, CITY string, STATE string, COUNTRY string, LATITUDE double, LONGITUDE double")
    out = enrich_flights(flights, airlines, airports).orderBy("RECORD_ID").collect()
    assert len(out) == 3
    assert out[0].AIRLINE_NAME == "Alpha Air" and out[0].ORIGIN_CITY == "Xcity" and out[0].DESTINATION_CITY is None
    assert out[1].AIRLINE_NAME is None and out[1].ORIGIN_AIRPORT_NAME is None and out[1].DESTINATION_AIRPORT_NAME == "Xport"
    assert out[0].ORIGIN_LATITUDE is None and out[0].ORIGIN_LONGITUDE == 2.0
