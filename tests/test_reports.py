from tarmac.schemas import AIRPORTS_SCHEMA
from tarmac.sources.reports import read_report_csv, write_report_csv
from tarmac.sources.tables import read_table


def test_csv_round_trip_keeps_nulls_order_and_text(spark, scratch):
    # Made-up airports, with quotes, commas, non-ASCII letters and missing coordinates.
    rows = [
        ("ZZZ", 'Aéroport "Nord", Terminal 1', "São Luís", "MA", "BR", None, -44.2),
        ("AAA", "Ünïcødé Field " + "x" * 300, "Kraków", "MZ", "PL", 50.07, None),
        (" S ", " leads", "trails ", "MA", "BR", 1.0, 2.0),
        ("MMM", "", "City", "ST", "US", 0.1 + 0.2, 1e-9),
    ]
    df = spark.createDataFrame(rows, AIRPORTS_SCHEMA).orderBy("IATA_CODE")
    target = f"{scratch}/airports"
    write_report_csv(df, target)
    write_report_csv(df, target)  # a second write replaces the first
    back = read_report_csv(spark, target, AIRPORTS_SCHEMA).collect()
    assert [tuple(r) for r in back] == [tuple(r) for r in df.collect()]


def test_csv_input_binds_columns_by_name(spark, scratch):
    path = f"{scratch}/airlines.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write("AIRLINE,IATA_CODE\nAlpha Air,AA\nNA,NA\n")
    from tarmac.schemas import AIRLINES_SCHEMA

    got = [tuple(r) for r in read_table(spark, path, AIRLINES_SCHEMA).collect()]
    assert got == [("AA", "Alpha Air"), (None, None)]


def test_missing_input_fails_clearly(spark, scratch):
    import pytest

    with pytest.raises(FileNotFoundError):
        read_table(spark, f"{scratch}/absent.parquet", AIRPORTS_SCHEMA)
