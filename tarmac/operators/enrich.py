"""Attach carrier and airport details to flights through checked dimension joins.

Each reference table is checked for repeated keys first (a repeat would let one
flight match several rows), then joined with a broadcast hint once its size is
counted, so the fact table is never shuffled for enrichment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.broadcasts import MAX_BROADCAST_BYTES, checked_broadcast, row_bytes

AIRPORT_DETAILS = [
    ("AIRPORT", "AIRPORT_NAME"), ("CITY", "CITY"), ("STATE", "STATE"),
    ("COUNTRY", "COUNTRY"), ("LATITUDE", "LATITUDE"), ("LONGITUDE", "LONGITUDE"),
]
ADDED_COLUMNS = ["AIRLINE_NAME"] + [
    f"{role}_{name}" for role in ("ORIGIN", "DESTINATION") for _, name in AIRPORT_DETAILS
]


class DuplicateKeyError(ValueError):
    """A reference table holds a key value more than once."""


def repeated_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """One row per key value that occurs more than once: table_name, code, copies."""
    return (
        df.groupBy(F.col(key).alias("code"))
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(F.lit(table_name).alias("table_name"), "code", "copies")
    )


def many_to_one_check(airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Reference keys that occur more than once in either table."""
    return repeated_keys(airlines, "IATA_CODE", "airlines").unionByName(
        repeated_keys(airports, "IATA_CODE", "airports")
    )


def check_reference_tables(airlines: DataFrame, airports: DataFrame) -> dict[str, int]:
    """Raise when a reference key repeats, even one no flight uses; else return their bytes.

    Both tables are checked in one job: keys and bytes per table, then their total
    and largest copy count.
    """
    keyed = airlines.select(F.lit("airlines").alias("t"), F.col("IATA_CODE").alias("k"), row_bytes(airlines).alias("b")).unionByName(
        airports.select(F.lit("airports").alias("t"), F.col("IATA_CODE").alias("k"), row_bytes(airports).alias("b"))
    )
    per_key = keyed.groupBy("t", "k").agg(F.count(F.lit(1)).alias("n"), F.sum("b").alias("b"))
    stats = {r["t"]: r for r in per_key.groupBy("t").agg(F.sum("b").alias("bytes"), F.max("n").alias("most")).collect()}
    if any(r["most"] > 1 for r in stats.values()):
        dupes = many_to_one_check(airlines, airports).limit(20).collect()
        shown = ", ".join(f"{r.table_name}.{r.code} x{r.copies}" for r in dupes)
        raise DuplicateKeyError(f"reference keys repeat, a flight could match several rows: {shown}")
    return {t: int(stats[t]["bytes"]) if t in stats else 0 for t in ("airlines", "airports")}


def _airport_side(airports: DataFrame, role: str) -> DataFrame:
    return airports.select(
        F.col("IATA_CODE").alias(f"__{role}_code"),
        *[F.col(src).alias(f"{role}_{dst}") for src, dst in AIRPORT_DETAILS],
    )


def enrich_flights(
    flights: DataFrame,
    airlines: DataFrame,
    airports: DataFrame,
    check_keys: bool = True,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Every flight with AIRLINE_NAME and ORIGIN_/DESTINATION_ airport details.

    Left joins keep unmatched flights (numeric codes, trailing spaces, unknown
    codes) with null details; codes match exactly and null matches null.
    """
    if check_keys:
        sizes = check_reference_tables(airlines, airports)

        def sized(df: DataFrame, table: str) -> DataFrame:
            return F.broadcast(df) if sizes[table] <= max_broadcast_bytes else df
    else:
        def sized(df: DataFrame, table: str) -> DataFrame:
            return checked_broadcast(df, max_broadcast_bytes)

    carriers = sized(
        airlines.select(F.col("IATA_CODE").alias("__airline_code"), F.col("AIRLINE").alias("AIRLINE_NAME")),
        "airlines",
    )
    origin = sized(_airport_side(airports, "ORIGIN"), "airports")
    destination = sized(_airport_side(airports, "DESTINATION"), "airports")
    out = (
        flights.join(carriers, flights["AIRLINE"].eqNullSafe(carriers["__airline_code"]), "left")
        .join(origin, F.col("ORIGIN_AIRPORT").eqNullSafe(origin["__ORIGIN_code"]), "left")
        .join(destination, F.col("DESTINATION_AIRPORT").eqNullSafe(destination["__DESTINATION_code"]), "left")
    )
    return out.select(*flights.columns, *ADDED_COLUMNS)


def join_row_audit(flights: DataFrame, enriched: DataFrame) -> DataFrame:
    """Shape before and after enrichment, in one row."""
    counts = flights.select(F.lit(0).alias("__after")).unionByName(enriched.select(F.lit(1).alias("__after")))
    return counts.agg(
        F.count_if(F.col("__after") == 0).alias("rows_before"),
        F.count_if(F.col("__after") == 1).alias("rows_after"),
    ).select(
        "rows_before",
        "rows_after",
        F.lit(len(flights.columns)).cast("int").alias("columns_before"),
        F.lit(len(enriched.columns)).cast("int").alias("columns_after"),
    )


def unmatched_codes(flights: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Carrier and airport codes used by flights that the reference tables lack.

    Flights are first reduced to one row per (role, code) with its count, so
    only those small partial aggregates are shuffled; the anti joins then run
    against the reference keys.
    """
    used = (
        flights.select(
            F.explode(
                F.array(
                    F.struct(F.lit("airline").alias("role"), F.col("AIRLINE").alias("code")),
                    F.struct(F.lit("origin").alias("role"), F.col("ORIGIN_AIRPORT").alias("code")),
                    F.struct(F.lit("destination").alias("role"), F.col("DESTINATION_AIRPORT").alias("code")),
                )
            ).alias("u")
        )
        .select("u.role", "u.code")
        .groupBy("role", "code")
        .agg(F.count(F.lit(1)).alias("flights"))
        .withColumn("__total", F.sum("flights").over(Window.partitionBy("role")))
    )
    known = airlines.select(F.lit("airline").alias("role"), F.col("IATA_CODE").alias("code")).unionByName(
        airports.select(F.explode(F.array(F.lit("origin"), F.lit("destination"))).alias("role"), F.col("IATA_CODE").alias("code"))
    )
    missing = used.join(known, (used["role"] == known["role"]) & used["code"].eqNullSafe(known["code"]), "left_anti")
    return missing.select(
        "role", "code", "flights", (F.col("flights") / F.col("__total")).alias("share")
    )
