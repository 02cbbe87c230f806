"""Cut documents into shards of nearly equal bytes, with equal texts in one shard.

Documents are ordered by a hash of their text, so equal texts stand together and a
shard is a random sample of the texts. Shards are runs of that order. The smallest
capacity that no shard has to exceed is found by binary search: a capacity is tried
by filling one shard after another as far as it allows.

The order itself is never built for the search. Spark sums the bytes of ranges of
hashes; the search then tells in which ranges a cut can fall, and only these are summed
again in finer ranges, until the capacity is certain. The driver holds some thousand
ranges, however many documents there are, and a text's shard follows from its hash.

A null text counts as empty. Rows that repeat are documents of their own. A text whose
copies outweigh an equal share fills its shard alone; the others share the rest evenly.
With fewer different texts than shards, the last shards stay empty.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.operators.ordering import global_position
from tarmac.session import checkpoint_root
from tarmac.sources.tables import table_path

SHARDS = 8
#: Ranges of hashes that one step sums, about.
RANGES = 4096
#: Hashes lie below this.
_END = 1 << 63


class Range(NamedTuple):
    """The smallest and the largest hash of some neighbouring texts, and their bytes."""

    first: int
    last: int
    size: int


class Ranges:
    """Ranges of hashes in ascending order; texts can be told apart only at their ends."""

    def __init__(self, ranges: list[Range]) -> None:
        self.ranges = sorted(ranges)
        self.ends = [0, *accumulate(r.size for r in self.ranges)]

    def reach(self, start: int, capacity: int) -> tuple[int, int]:
        """How far a shard surely gets from ``start``, and how far at most if ranges could be cut inside."""
        at = bisect_right(self.ends, start + capacity) - 1
        sure = self.ends[at]
        whole = at == len(self.ranges) or self.ranges[at].first == self.ranges[at].last
        return sure, sure if whole else start + capacity

    def filled(self, capacity: int, shards: int, hopeful: bool) -> list[int]:
        """Where each shard ends if all are filled in turn."""
        ends = [0]
        for _ in range(shards):
            ends.append(self.reach(ends[-1], capacity)[hopeful])
        return ends

    def least_capacity(self, shards: int, hopeful: bool) -> int:
        """The smallest capacity with which the shards take everything."""
        total = self.ends[-1]
        low, high = -(-total // shards), total
        while low < high:
            middle = (low + high) // 2
            if self.filled(middle, shards, hopeful)[-1] >= total:
                high = middle
            else:
                low = middle + 1
        return low

    def open_spans(self, shards: int, low: int, high: int) -> list[tuple[int, int, int]]:
        """Spans of hashes in which a cut may fall if the capacity lies between ``low`` and ``high``.

        Each comes with the width of its widest range.
        """
        spans: list[tuple[int, int, int]] = []
        least, most = self.filled(low, shards, False), self.filled(high, shards, True)
        for begin, end in zip(least[:-1], most[:-1]):
            near = self.ranges[bisect_right(self.ends, begin + low) - 1 : bisect_right(self.ends, end + high)]
            inside = [r for r in near if r.first < r.last]
            if not inside:
                continue
            first, last, widest = inside[0].first, inside[-1].last, max(r.last - r.first for r in inside)
            if spans and first <= spans[-1][1]:
                before = spans.pop()
                first, last, widest = before[0], max(before[1], last), max(before[2], widest)
            spans.append((first, last, widest))
        return spans

    def even_cuts(self, shards: int, capacity: int) -> list[int]:
        """The last hash of each shard but the last, as even as the ranges and the capacity allow."""
        total = self.ends[-1]
        earliest = [total]
        for _ in range(shards - 1):
            earliest.append(self.ends[bisect_left(self.ends, earliest[-1] - capacity)])
        cuts, start = [], 0
        for left in range(shards - 1, 0, -1):
            target = start + (total - start) / (left + 1)
            low = max(bisect_left(self.ends, earliest[left]), bisect_right(self.ends, start))
            high = bisect_right(self.ends, start + capacity) - 1
            at = bisect_left(self.ends, target)
            nearest = min((at, at - 1), key=lambda i: abs(self.ends[min(i, len(self.ends) - 1)] - target))
            at = min(max(nearest, low), high)
            start = self.ends[at]
            cuts.append(self.ranges[at - 1].last if at else -1)
        return cuts


def _summed(sizes: DataFrame, spans: list[tuple[int, int, int]], ranges: int) -> list[Range]:
    """The bytes of about ``ranges`` ranges of hashes within the spans, none wider than half of what is known."""
    key, opens = F.lit(None).cast("long"), 0
    for first, last, widest in spans:
        step = min((last - first) * len(spans) // ranges, widest // 2) + 1
        number = F.expr(f"(text_hash - {first}L) div {step}L") + F.lit(opens).cast("long")
        key = F.when(F.col("text_hash").between(first, last), number).otherwise(key)
        opens += (last - first) // step + 1
    found = sizes.withColumn("range", key).where("range IS NOT NULL").groupBy("range").agg(
        F.min("text_hash"), F.max("text_hash"), F.sum("size")
    )
    return [Range(*row[1:]) for row in found.collect()]


def shard_cuts(sizes: DataFrame, shards: int, ranges: int = RANGES) -> tuple[list[int], int]:
    """The last hash of each shard but the last, and the smallest possible size of the largest shard.

    ``sizes`` holds text_hash (from 0 to 2^63 - 1) and size. The bounds of the capacity
    meet once every range in which a cut may fall holds a single text or none.
    """
    known = Ranges(_summed(sizes, [(0, _END - 1, _END)], ranges))
    while True:
        low, high = known.least_capacity(shards, True), known.least_capacity(shards, False)
        spans = known.open_spans(shards, low, high) if low < high else []
        if not spans:
            return known.even_cuts(shards, high), high
        outside = [r for r in known.ranges if not any(first <= r.first and r.last <= last for first, last, _ in spans)]
        known = Ranges(outside + _summed(sizes, spans, ranges))


def shard_of(text_hash: Column, cuts: list[int]) -> Column:
    return reduce(lambda shard, cut: shard + (text_hash > cut).cast("int"), cuts, F.lit(0))


def sharded(documents: DataFrame, shards: int = SHARDS, ranges: int = RANGES) -> DataFrame:
    """Per document: doc_id, size (bytes of the text and one), text_crc32, shard, and slot, its place there from 0."""
    checkpoint_root(documents.sparkSession)
    text = F.coalesce("text", F.lit(""))
    sizes = documents.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(text), 1).alias("text_hash"),
    ).checkpoint()
    cuts, _ = shard_cuts(sizes, shards, ranges)
    placed = sizes.withColumn("shard", shard_of(F.col("text_hash"), cuts))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    opens = placed.groupBy("shard").count().select(
        "shard", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")
    )
    # The row number only tells repeated rows apart, so that many of them can be ordered by several tasks.
    order = [("text_hash", False), ("doc_id", False), ("row", False)]
    numbered = global_position(placed.withColumn("row", F.monotonically_increasing_id()), order, "position", "long")
    return numbered.join(F.broadcast(opens), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("position") - F.col("before") - 1).alias("slot")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes; shards are cut anew when their number changes."""
    return sharded(spark.read.parquet(table_path(data_dir, "documents"))).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
