from pyspark.sql import functions as F

from tarmac.functions import clock_minutes, delay_label, departure_period, distance_category, route_key


def test_clock_minutes_examples(spark):
    cases = [(0, 0.0), (5, 5.0), (2359, 1439.0), (2400, 0.0), (930, 570.0), (1260, None), (2401, None),
             (-5, None), (1275, None), (960, None), (2460, None), (9999, None), (None, None)]
    df = spark.createDataFrame([(v,) for v, _ in cases], "v bigint")
    got = [r[0] for r in df.select(clock_minutes("v")).collect()]
    assert got == [e for _, e in cases]


def test_clock_minutes_of_every_clock_value(spark):
    got = [r[0] for r in spark.range(-100, 2600).coalesce(1).select(clock_minutes("id")).collect()]
    assert got == [(v // 100 % 24) * 60.0 + v % 100 if 0 <= v <= 2400 and v % 100 < 60 else None for v in range(-100, 2600)]


def test_clock_minutes_from_doubles_and_text(spark):
    df = spark.createDataFrame([(930.7, "930"), (float("nan"), "abc"), (float("inf"), " "), (-0.5, "2400")], "d double, s string")
    got = df.select(clock_minutes("d").alias("d"), clock_minutes("s").alias("s")).collect()
    assert [r.d for r in got] == [570.0, None, None, 0.0]
    assert [r.s for r in got] == [570.0, None, None, 0.0]


def test_departure_period_bounds(spark):
    cases = [(0.0, "madrugada"), (359.9, "madrugada"), (360.0, "manha"), (719.0, "manha"), (720.0, "tarde"),
             (1079.5, "tarde"), (1080.0, "noite"), (1439.0, "noite"), (-0.5, "madrugada"), (-1.0, "noite"),
             (5000.0, "noite"), (None, "desconhecido")]
    df = spark.createDataFrame([(v,) for v, _ in cases], "m double")
    assert [r[0] for r in df.select(departure_period("m")).collect()] == [e for _, e in cases]


def test_delay_label_strict_and_nan(spark):
    df = spark.createDataFrame([(15.0,), (16.0,), (15.5,), (None,), (float("nan"),), (-30.0,)], "d double")
    assert [r[0] for r in df.select(delay_label("d")).collect()] == [0, 1, 1, 0, 0, 0]


def test_route_key_keeps_codes_exactly(spark):
    df = spark.createDataFrame([("ABC", "DEF"), ("DEF", "ABC"), ("12345", "XYZ "), (None, "A"), ("a", "B")], "o string, d string")
    got = [r[0] for r in df.select(route_key("o", "d")).collect()]
    assert got == ["ABC-DEF", "DEF-ABC", "12345-XYZ ", None, "a-B"]


def test_distance_category_closed_right(spark):
    df = spark.createDataFrame([(0,), (500,), (501,), (1500,), (1501,), (None,)], "d bigint")
    got = [r[0] for r in df.select(distance_category("d")).collect()]
    assert got == ["curta", "curta", "media", "media", "longa", None]


def test_round_half_even(spark):
    from tarmac.functions import round_half_even

    import numpy as np

    values = [2.0005, 0.0625, 1.2345, -2.5e-3, 0.0005, 12.3456]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"), 3)).collect()]
    # Same rule as numpy: scale, round half to even, scale back.
    assert got == [float(np.round(v, 3)) for v in values]
    assert got[1] == 0.062 and got[3] == -0.002 and got[4] == 0.0


def test_generated_code_of_modeling_rows_is_small_enough_to_be_compiled(spark, small_dir, capsys):
    import re

    from tarmac.operators.features import row_passes_modeling
    from tarmac.plans.inputs import enriched_flights

    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        row_passes_modeling(enriched_flights(spark, small_dir)).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    # The JVM runs methods beyond 8,000 bytes uncompiled, many times slower.
    assert sizes and max(sizes) < 8000
