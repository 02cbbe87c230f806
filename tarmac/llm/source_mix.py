"""Mix document sources to target weights along a training curriculum.

Each source has a weight for every phase of the training. Their mean decides how
many words the mix takes from the source; how they change decides when. Documents
stand in a fixed random order within their source. The mix goes through that
order as often as the target asks for, and stops within it where the target is
met. The words of its source that come before a document are the demand met so far;
inverting the cumulative demand gives the document's position in training. Those words
are summed for thousands of stretches of the order and interpolated within each.

A null text has no words, and null is a source like any other. Rows repeated in
full stand at one place; if the mix stops there, it takes only as many as it needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.session import checkpoint_root
from tarmac.sources.tables import table_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
#: Phase weights given to the sources in turn; their means are 3, 1 and 2.
PHASE_WEIGHTS = ((4.0, 3.0, 2.0), (0.5, 1.0, 1.5), (2.0, 2.0, 2.0))
#: Words of the mix, as a share of all words.
MIX_SHARE = 1.5
MAX_REPEATS = 2

#: Larger plans are joined by a shuffle. A source has at most 4,096 rows, of some 150 bytes.
BROADCAST_ROWS = 400_000

_ORDER_BITS = 62
_BUCKET_BITS = 12


def _order(seed: int = 1) -> Column:
    """A document's place in the random order of its source, as an integer of 62 bits."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _ORDER_BITS)


def measured(documents: DataFrame) -> DataFrame:
    """Source, words and place in the random order of each document."""
    words = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    return documents.select("doc_id", "source", words.alias("size"), _order().alias("place"))


def turn_schedules(sources: DataFrame) -> DataFrame:
    """Give the sources, in code point order with null last, the phase weights in turn."""
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    curves = F.array(*[F.array(*map(F.lit, curve)) for curve in PHASE_WEIGHTS])
    return sources.withColumn("phases", F.element_at(curves, (turn % len(PHASE_WEIGHTS) + 1).cast("int")))


def targets(sources: DataFrame, share: float = MIX_SHARE, repeats: int = MAX_REPEATS) -> DataFrame:
    """Words to take per source: in proportion to its mean weight, at most ``repeats`` times its size.

    What a full source cannot take goes to the others by weight. With the sources
    ordered by how soon they are full, the final words per weight are the largest
    that any position of that order gives. ``sources`` has one row per source.
    """
    weight = F.aggregate("phases", F.lit(0.0), lambda total, w: total + w) / F.size("phases")
    full = (F.col("source_size") * repeats).cast("double")
    everything = Window.partitionBy()
    soonest = Window.orderBy(F.col("full") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = soonest.rowsBetween(Window.unboundedPreceding, -1)
    later = soonest.rowsBetween(0, Window.unboundedFollowing)
    wanted = F.sum("source_size").over(everything) * share
    per_weight = (wanted - F.coalesce(F.sum("full").over(earlier), F.lit(0.0))) / F.sum("weight").over(later)
    return (
        sources.withColumn("weight", weight)
        .withColumn("full", full)
        .withColumn("per_weight", per_weight)
        .withColumn("target", F.least("full", F.col("weight") * F.max("per_weight").over(everything)))
        .drop("weight", "full", "per_weight")
    )


def _bucket() -> Column:
    return F.shiftright("place", _ORDER_BITS - _BUCKET_BITS)


def plan_mix(sizes: DataFrame, schedules=turn_schedules) -> DataFrame:
    """One row per source and bucket of its order: where the mix stops, and the words before the bucket.

    Each has its source's size, target and phases. ``rounds`` is how often every document
    is taken, ``stop_place`` the place at which the last round ends and ``stop_words`` what
    the documents there still give. The end is found among the places of one bucket.
    """
    bucket = _bucket()
    buckets = sizes.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("words")).checkpoint()
    sources = targets(schedules(buckets.groupBy("source").agg(F.sum("words").alias("source_size"))))
    sources = sources.withColumn(
        "rounds", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    ).withColumn("rest", F.round(F.col("target") - F.col("rounds") * F.col("source_size")).cast("long")).checkpoint()

    upto = Window.partitionBy("source").orderBy("bucket")
    ends = buckets.withColumn("before", F.sum("words").over(upto) - F.col("words"))
    same = ends["source"].eqNullSafe(sources["source"])
    last = ends.join(sources, same).where(
        (F.col("before") < F.col("rest")) & (F.col("rest") <= F.col("before") + F.col("words"))
    ).select(ends["source"].alias("of"), F.col("bucket").alias("stop_bucket"), (F.col("rest") - F.col("before")).alias("missing"))
    near = sizes.join(last, F.col("source").eqNullSafe(F.col("of")) & (bucket == F.col("stop_bucket"))).groupBy(
        "of", "place", "missing"
    ).agg(F.sum("size").alias("size"))
    inside = F.sum("size").over(Window.partitionBy("of").orderBy("place").rowsBetween(Window.unboundedPreceding, -1))
    left = F.col("missing") - F.coalesce("inside", F.lit(0))
    stops = near.withColumn("inside", inside).where(left > 0).groupBy("of").agg(
        F.max(F.struct("place", left.alias("words"))).alias("stop")
    )
    planned = sources.join(stops, sources["source"].eqNullSafe(F.col("of")), "left").select(
        F.col("source").alias("of"),
        "source_size",
        "target",
        "phases",
        "rounds",
        F.coalesce("stop.place", F.lit(-1)).alias("stop_place"),
        F.coalesce("stop.words", F.lit(0)).alias("stop_words"),
    )
    return ends.join(planned, F.col("source").eqNullSafe(F.col("of"))).drop("source").checkpoint()


def _with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Give each row the plan of its source and bucket, leaving the rows where they are unless the plan is very large."""
    small = plan.count() <= BROADCAST_ROWS
    return rows.join(F.broadcast(plan) if small else plan, F.col("source").eqNullSafe(F.col("of")) & (_bucket() == F.col("bucket")))


def _numbered(rows: DataFrame) -> DataFrame:
    """Number the rows of each source from 0. They are all alike, so tasks number their own and add those before."""
    held = rows.withColumn("task", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy("source").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = held.groupBy("source", "task").count().select(
        F.col("source").alias("__source"), F.col("task").alias("__task"), F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__before")
    )
    within = F.row_number().over(Window.partitionBy("source", "task").orderBy("place")) - 1
    same = F.col("source").eqNullSafe(F.col("__source")) & (F.col("task") == F.col("__task"))
    return held.withColumn("number", within).join(tasks, same).withColumn("number", F.col("number") + F.col("__before")).drop(
        "task", "__source", "__task", "__before"
    )


def _with_last_round(rows: DataFrame, size: Column, whole: bool) -> DataFrame:
    """Add ``last``: the words that the unfinished last round takes from each row, or whether it takes it at all."""
    before, at = F.col("place") < F.col("stop_place"), F.col("place") == F.col("stop_place")
    due = F.greatest(F.least(size, F.col("stop_words") - F.col("number") * size), F.lit(0))
    every, some = (F.lit(1), (2 * due >= size).cast("int")) if whole else (size, due)
    others = rows.where(~at).withColumn("last", F.when(before, every).otherwise(0))
    return others.unionByName(_numbered(rows.where(at)).withColumn("last", some).drop("number"))


def position(copy: Column) -> Column:
    """When in training, from 0 to 1, a copy of a document comes.

    The source's demand up to that time is the sum of its phase weights so far;
    the position is where that sum reaches the share of the target met before.
    """
    width = 1 << (_ORDER_BITS - _BUCKET_BITS)
    inside = F.col("words") * ((F.col("place") % width) / float(width))
    met = (copy * F.col("source_size") + F.col("before") + inside) / F.col("target")
    total = F.aggregate("phases", F.lit(0.0), lambda so_far, w: so_far + w)
    start = F.struct(F.least(met, F.lit(1.0)).alias("left"), F.lit(0.0).alias("phase"))
    share = lambda w: w / total
    walked = F.aggregate(
        "phases",
        start,
        lambda at, w: F.struct(
            F.greatest(at["left"] - share(w), F.lit(0.0)).alias("left"),
            (at["phase"] + F.when(w > 0, F.least(at["left"] / share(w), F.lit(1.0))).otherwise(
                F.when(at["left"] > 0, 1.0).otherwise(0.0))).alias("phase"),
        ),
    )
    return walked["phase"] / F.size("phases")


def training_order(documents: DataFrame, schedules=turn_schedules) -> DataFrame:
    """The mixed documents in training order, each as often as the mix takes it.

    The document at which a source ends is taken whole if at least half of it is due.
    """
    checkpoint_root(documents.sparkSession)
    names = documents.columns
    plan = plan_mix(measured(documents).checkpoint(), schedules)
    place = documents.select(F.struct(*[F.col(f"`{n}`") for n in names]).alias("document"), "source", _order().alias("place"))
    size = F.coalesce(F.regexp_count("document.text", F.lit(WORD_PATTERN)), F.lit(0))
    mixed = _with_last_round(_with_plan(place, plan).where(F.col("target") > 0), size, whole=True)
    copies = (F.col("rounds") + F.col("last")).cast("int")
    rows = mixed.where(copies > 0).withColumn("copy", F.explode(F.sequence(F.lit(0), copies - 1)))
    placed = rows.select("document", position(F.col("copy")).alias("position"))
    return placed.orderBy("position").select("document.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of every document, in the order in which training first meets them."""
    checkpoint_root(spark)
    sizes = measured(spark.read.parquet(table_path(data_dir, "documents"))).checkpoint()
    taken = F.col("rounds") * F.col("size") + F.col("last")
    return (
        _with_last_round(_with_plan(sizes, plan_mix(sizes)), F.col("size"), whole=False)
        .select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"),
                F.when(taken > 0, position(F.lit(0))).alias("position"))
        .orderBy("position", "doc_id")
    )
