"""Which airports pass delay on through the network, directly and through those that they delay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.broadcasts import checked_broadcast
from tarmac.session import checkpoint_root

#: Share of an airport's influence that comes from the airports it delays.
DAMPING = 0.85
#: Rounds stop when they change less than this share of all influence.
SETTLED = 1e-12
#: Rounds between two checkpoints.
ROUNDS = 8


def passed_delay(completed: DataFrame) -> DataFrame:
    """Minutes passed on between each pair of airports: the smaller of departure and arrival delay of each flight.

    Early, missing and NaN delays pass on nothing.
    """
    delays = [F.greatest(F.coalesce(F.nanvl(c, F.lit(0.0)), F.lit(0.0)), F.lit(0.0)) for c in ("DEPARTURE_DELAY", "ARRIVAL_DELAY")]
    return completed.groupBy(F.col("ORIGIN_AIRPORT").alias("a"), F.col("DESTINATION_AIRPORT").alias("b")).agg(
        F.sum(F.least(*delays)).alias("minutes")
    )


def airport_influence(completed: DataFrame) -> DataFrame:
    """Minutes that each airport passes on, and its influence; influences are positive and sum to 1.

    An airport gets from each airport that it delays a share of that one's influence: its
    part of the minutes passed to it. All start with the same message. In each round every
    airport passes its last message back, damped, to those that delayed it; influence is
    the sum of all messages. Messages to nobody are lost for all alike, which the final
    division by the total makes good.
    """
    checkpoint_root(completed.sparkSession)
    links = passed_delay(completed).checkpoint()
    received = links.groupBy("b").agg(F.sum("minutes").alias("received"))
    back = links.where("minutes > 0").join(received, "b").select(
        "a", "b", (DAMPING * F.col("minutes") / F.col("received")).alias("share"), F.lit(0).alias("own")
    )
    airports = links.select(F.explode(F.array("a", "b")).alias("AIRPORT")).distinct().where("AIRPORT IS NOT NULL")
    # Each airport also keeps what it has: its own row carries no message, but its influence.
    own = airports.select(F.col("AIRPORT").alias("a"), F.col("AIRPORT").alias("b"), F.lit(0.0).alias("share"), F.lit(1).alias("own"))
    paths = checked_broadcast(back.unionAll(own).checkpoint())
    state = airports.select("AIRPORT", F.lit(1.0).alias("message"), F.lit(1.0).alias("influence")).checkpoint()
    known = state.select("AIRPORT", F.lit(0.0).alias("known"))
    while True:
        for _ in range(ROUNDS):
            state = state.join(paths, F.col("AIRPORT") == F.col("b")).groupBy(F.col("a").alias("AIRPORT")).agg(
                F.sum(F.col("message") * F.col("share")).alias("message"),
                F.sum(F.col("message") * F.col("own")).alias("before"),
                F.sum(F.col("influence") * F.col("own")).alias("influence"),
            ).withColumn("influence", F.col("influence") + F.col("message"))
        state = state.checkpoint()
        # If messages shrink steadily, all further ones sum to this.
        further = F.when(F.col("before") > F.col("message"), F.col("message") ** 2 / (F.col("before") - F.col("message")))
        found = state.select("AIRPORT", (F.col("influence") + F.coalesce(further, F.lit(0.0))).alias("found"))
        change, total = found.join(known, "AIRPORT").agg(F.sum(F.abs(F.col("found") - F.col("known"))), F.sum("found")).first()
        if not total or change < SETTLED * total:
            break
        known = found.withColumnRenamed("found", "known")
    passed = links.groupBy(F.col("a").alias("AIRPORT")).agg(F.sum("minutes").alias("passed_minutes"))
    return found.join(passed, "AIRPORT", "left").select(
        "AIRPORT", F.coalesce("passed_minutes", F.lit(0.0)).alias("passed_minutes"), (F.col("found") / F.lit(total)).alias("influence")
    )
