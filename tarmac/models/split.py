"""Seeded stratified train/test split with exact class quotas.

Rows are ordered by a seeded 64-bit hash of their whole content, so the split
depends only on the data and the seed, never on partitioning or row order.
Each class sends its ``quota`` smallest-hash rows to the test side. The cut is
found without sorting the table: rows fall into 4096 hash ranges whose counts
are a tiny aggregate; only the range holding the cut is ordered, and that uses
the range-split running totals over distinct hashes. Exact copies of one row
share a hash; if the cut falls inside such a group, the needed number of
copies is marked test by position within the group, which is spread over
tasks rather than ranked in one.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.ordering import running_totals
from tarmac.schemas import LABEL, RANDOM_SEED, TEST_SHARE
from tarmac.session import checkpoint_root

_HASH = "__split_hash"
_CHECK = "__split_check"
_RANGE = "__split_range"
_RANGE_BITS = 12


def class_quotas(counts: dict, test_share: float = TEST_SHARE) -> dict:
    """Test rows per class: ceil(share * n) in total, split by largest remainder."""
    n = sum(counts.values())
    if n == 0:
        return {c: 0 for c in counts}
    n_test = math.ceil(test_share * n)
    quotas = {c: (n_test * k) // n for c, k in counts.items()}
    left = n_test - sum(quotas.values())
    # Largest fractional remainder first; equal remainders go to the smaller class value.
    order = sorted(counts, key=lambda c: (-((n_test * counts[c]) % n), c))
    for c in order[:left]:
        quotas[c] += 1
    return quotas


@dataclass
class _Cut:
    label: object
    quota: int
    range_id: int | None = None
    hash_value: int | None = None
    take_in_group: int = 0
    group_size: int = 0


def _with_hash(df: DataFrame, seed: int) -> DataFrame:
    cols = [F.col(f"`{c}`") for c in df.columns]
    return (
        df.withColumn(_HASH, F.xxhash64(F.lit(seed), *cols))
        .withColumn(_CHECK, F.hash(F.lit(seed + 1), *cols))
        .withColumn(_RANGE, F.shiftright(F.col(_HASH), 64 - _RANGE_BITS).cast("int"))
    )


def _find_cuts(keyed: DataFrame, label: str, test_share: float) -> list[_Cut]:
    per_range = keyed.groupBy(label, _RANGE).agg(F.count(F.lit(1)).alias("n")).collect()
    counts: dict = {}
    ranges: dict = {}
    for r in per_range:
        counts[r[label]] = counts.get(r[label], 0) + r["n"]
        ranges.setdefault(r[label], []).append((r[_RANGE], r["n"]))
    quotas = class_quotas(counts, test_share)
    cuts = []
    for c, q in quotas.items():
        cut = _Cut(label=c, quota=q)
        if 0 < q < counts[c]:
            before = 0
            for rid, n in sorted(ranges[c]):
                if before + n >= q:
                    cut.range_id = rid
                    break
                before += n
            need = q - before
            inside = keyed.where((F.col(label) == F.lit(c)) & (F.col(_RANGE) == cut.range_id))
            per_hash = inside.groupBy(_HASH).agg(F.count(F.lit(1)).alias("c"))
            totals = running_totals(per_hash, _HASH, ["c"])
            hit = totals.where((F.col("prev_c") < need) & (F.col("cum_c") >= need)).first()
            cut.hash_value = int(hit[_HASH])
            cut.take_in_group = int(need - hit["prev_c"])
            cut.group_size = int(hit["c"])
        cuts.append(cut)
    return cuts


def stratified_split(
    df: DataFrame, label: str = LABEL, seed: int = RANDOM_SEED, test_share: float = TEST_SHARE
) -> DataFrame:
    """``df`` with a boolean ``is_test`` column; each class's test count equals its quota."""
    keyed = _with_hash(df, seed)
    cuts = _find_cuts(keyed, label, test_share)
    is_test = F.lit(False)
    straddled = []
    for cut in cuts:
        mine = F.col(label) == F.lit(cut.label)
        if cut.quota == 0:
            continue
        if cut.range_id is None:
            is_test = is_test | mine
            continue
        before = (F.col(_RANGE) < cut.range_id) | ((F.col(_RANGE) == cut.range_id) & (F.col(_HASH) < F.lit(cut.hash_value)))
        is_test = is_test | (mine & before)
        if cut.take_in_group == cut.group_size:
            is_test = is_test | (mine & (F.col(_HASH) == F.lit(cut.hash_value)))
        else:
            straddled.append(cut)
    out = keyed.withColumn("is_test", is_test)
    for cut in straddled:
        out = _split_group(out, label, cut)
    return out.drop(_HASH, _CHECK, _RANGE)


def _split_group(df: DataFrame, label: str, cut: _Cut) -> DataFrame:
    """Mark ``take_in_group`` rows of the group of rows sharing the cut hash as test.

    Rows of the group are ordered by a second, independent hash and then by a
    per-task position; per-task counts give each task its offset, so no single
    task ranks the whole group even when it holds a large share of the table.
    """
    in_group = (F.col(label) == F.lit(cut.label)) & (F.col(_HASH) == F.lit(cut.hash_value))
    group = df.where(in_group).withColumn("__pid", F.spark_partition_id())
    rest = df.where(~in_group)
    checkpoint_root(df.sparkSession)
    group = group.checkpoint(eager=True)
    sizes = group.groupBy(_CHECK, "__pid").agg(F.count(F.lit(1)).alias("__n"))
    sizes = sizes.withColumn(
        "__offset",
        F.coalesce(F.sum("__n").over(Window.orderBy(_CHECK, "__pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    local = Window.partitionBy(_CHECK, "__pid").orderBy(F.monotonically_increasing_id())
    marked = (
        group.join(F.broadcast(sizes.select(_CHECK, "__pid", "__offset")), [_CHECK, "__pid"])
        .withColumn("__pos", F.col("__offset") + F.row_number().over(local))
        .withColumn("is_test", F.col("__pos") <= cut.take_in_group)
        .drop("__pid", "__offset", "__pos")
    )
    return rest.unionByName(marked)
