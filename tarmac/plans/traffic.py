"""Jobs on airports and the routes between them: traffic, parked aircraft, delay passed on, and lasting changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import airport_traffic, conditions, counterparts, cube, influence, period_summaries, route_shifts
from tarmac.operators.features import completed_flights
from tarmac.plans.inputs import labelled_rows, modeling_rows, new_output_dir, schedule_rows, study_tables
from tarmac.sources.tables import table_path


def aircraft_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "aircraft_legs"))


def airport_delay_at_departure(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest delay known at its airport when each leg left."""
    return airport_traffic.delay_at_departure(aircraft_legs(spark, data_dir))


def peak_parking_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per airport the most aircraft that stood there at once, and when that was first so."""
    return airport_traffic.peak_parking(airport_traffic.stays(aircraft_legs(spark, data_dir)))


def airport_congestion_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures and their delay at the origin of each flight in the three hours before it."""
    flights = study_tables(spark, data_dir)["flights"]
    return airport_traffic.congestion(labelled_rows(spark, data_dir), flights)


def airport_delay_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airports with the delay they pass on, directly and through the network."""
    return influence.airport_influence(completed_flights(study_tables(spark, data_dir)["flights"]))


def route_punctuality_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periods of steady punctuality of each route."""
    return route_shifts.route_shifts(labelled_rows(spark, data_dir))


def delay_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay figures by carrier, origin and month with every subtotal."""
    return cube.delay_cube(labelled_rows(spark, data_dir), study_tables(spark, data_dir)["airports"])


def delay_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of conditions known before departure, with the delayed share of the flights that meet them."""
    return conditions.delay_conditions(modeling_rows(spark, data_dir, with_reference=False))


def schedule_counterparts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each upcoming flight with its counterpart of the year before."""
    return counterparts.schedule_counterparts(schedule_rows(spark, data_dir), study_tables(spark, data_dir)["flights"])


def stored_period_summaries(spark: SparkSession, data_dir: str, periods: list[tuple] | None = None) -> DataFrame:
    """Write the daily summaries of all carriers, and answer the periods (by default all months and years) from them."""
    target = new_output_dir(spark, data_dir, "daily_summaries")
    completed = completed_flights(study_tables(spark, data_dir)["flights"])
    period_summaries.daily_summaries(completed).write.parquet(target)
    return period_summaries.summarise_periods(spark.read.parquet(target), periods)
