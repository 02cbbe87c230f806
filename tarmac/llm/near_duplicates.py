"""Near-duplicate texts by BagMinHash signatures, bands and exact verification.

Texts are compared as multisets of runs of five words. The similarity of two
multisets is the size of their intersection over that of their union; texts at 0.8
or more are linked, and linked texts form groups.

Each run of words draws the points of a Poisson process over time and weight. The
weight axis is cut into intervals that double in length, each with a process of its
own, and a text sees the points up to the number of times it holds the run. Every
point belongs to one of the signature's components, and the earliest point is the
component's value. Two texts agree in a component with a probability equal to their
similarity. Points are drawn only up to the time by which all components of a text
have one, so long texts cost little more than reading them.

Texts that agree in a band of components may be linked. Such texts are gathered in
clusters. Each text is first compared with the text that leads most of its bands,
which joins nearly all copies of a text in one pass, however many there are. Texts of
a cluster that are still apart are then compared exactly with all others of the
cluster; texts already in one group are not compared again. Large clusters are cut
into packs, each pair of packs being one piece of work. Exact copies count as one text
throughout. Texts without words are copies of each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.components import connected_components
from tarmac.llm.words import mix, shingles, text_slices, word_hashes
from tarmac.session import checkpoint_root
from tarmac.sources.tables import table_path

BANDS = 24
BAND_ROWS = 6
#: Texts in one pack; a text counts once for every ``LONG_WORDS`` of its words, so that long texts fit in memory.
PACK = 1024
LONG_WORDS = 4096
#: Pieces of work are sent to the texts, not the texts to them, up to this many.
BROADCAST_PIECES = 500_000
_COMPONENTS = BANDS * BAND_ROWS
_ID_BITS = np.uint64(48)


class Bags:
    """Multisets of word runs of a slice of texts: owner, run and count in parallel arrays."""

    def __init__(self, texts: pa.Array) -> None:
        runs, owner = shingles(*word_hashes(texts))
        keys = (owner.astype(np.uint64) << _ID_BITS) | (runs >> (np.uint64(64) - _ID_BITS))
        keys, self.count = np.unique(keys, return_counts=True)
        self.owner = (keys >> _ID_BITS).astype(np.int64)
        self.run = keys & ((np.uint64(1) << _ID_BITS) - np.uint64(1))
        self.texts = len(texts)

    def fingerprints(self) -> np.ndarray:
        """A hash of each whole multiset; 0 for a text without words."""
        with np.errstate(over="ignore"):
            total = np.zeros(self.texts, dtype=np.uint64)
            np.add.at(total, self.owner, mix(self.run * np.uint64(0x9E3779B97F4A7C15) + self.count.astype(np.uint64)))
        return total.view(np.int64)

    def members(self) -> tuple[np.ndarray, np.ndarray]:
        """The multisets as sets, each occurrence of a run being a member of its own, with their bounds."""
        owner = np.repeat(self.owner, self.count)
        first = np.repeat(np.cumsum(self.count) - self.count, self.count)
        with np.errstate(over="ignore"):
            each = mix(np.repeat(self.run, self.count) * np.uint64(0xD6E8FEB86659FD93)
                       + (np.arange(len(owner)) - first).astype(np.uint64))
        return each, np.searchsorted(owner, np.arange(self.texts + 1))


def signatures(bags: Bags) -> np.ndarray:
    """The signature of each text of a slice; rows of texts without words are 0."""
    signature = np.zeros((bags.texts, _COMPONENTS), dtype=np.uint64)
    weight = np.bincount(bags.owner, weights=bags.count, minlength=bags.texts)
    horizon = _COMPONENTS * (np.log(_COMPONENTS) + 3) / np.maximum(weight, 1)
    missing = weight > 0
    while missing.any():
        mine = np.flatnonzero(missing[bags.owner])
        slots, times, values = _points(bags.owner[mine], bags.run[mine], bags.count[mine], horizon)
        latest_first = np.argsort(-times)
        found = np.zeros(signature.size, dtype=np.uint64)
        found[slots[latest_first]] = values[latest_first] | np.uint64(1)
        found = found.reshape(signature.shape)
        done = missing & (found != 0).all(axis=1)
        signature[done] = found[done]
        missing &= ~done
        horizon = horizon * 2
    return signature


def _points(owner, run, count, horizon) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All points before the horizon of their text: signature slot, time and value."""
    levels = np.where(count > 1, np.ceil(np.log2(np.maximum(count, 2))).astype(np.int64), 0) + 1
    at = np.repeat(np.arange(len(run)), levels)
    level = np.arange(len(at)) - np.repeat(np.cumsum(levels) - levels, levels)
    below = np.where(level > 0, 1 << np.maximum(level - 1, 0), 0)
    width = np.maximum(below, 1)
    with np.errstate(over="ignore"):
        key = mix(run[at] * np.uint64(0xC2B2AE3D27D4EB4F) + level.astype(np.uint64))
    owner, count, time = owner[at], count[at], np.zeros(len(at))
    limit = horizon[owner]
    slots, times, values = [], [], []
    step = np.uint64(0)
    while len(key):
        step += np.uint64(0x9E3779B9)
        with np.errstate(over="ignore"):
            draw = mix(key + step)
        time = time - np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53) / width
        stay = np.flatnonzero(time < limit)
        key, owner, count, time, limit = key[stay], owner[stay], count[stay], time[stay], limit[stay]
        below, width = below[stay], width[stay]
        value = mix(draw[stay] ^ np.uint64(0xA5A5A5A5A5A5A5A5))
        height = below + 1 + (value >> np.uint64(40)).astype(np.int64) % width
        seen = np.flatnonzero(height <= count)
        slots.append(owner[seen] * _COMPONENTS + (value[seen] % np.uint64(_COMPONENTS)).astype(np.int64))
        times.append(time[seen])
        values.append(value[seen])
    return np.concatenate(slots), np.concatenate(times), np.concatenate(values)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One key per text and band."""
    rows = signature.reshape(len(signature), BANDS, BAND_ROWS)
    key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), rows.shape[:2]).copy()
    for k in range(BAND_ROWS):
        key = mix(key ^ rows[:, :, k])
    return key.view(np.int64)


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values))


def _described(batches):
    for batch in batches:
        for part in text_slices(batch, "text"):
            bags = Bags(part.column("text"))
            prints = bags.fingerprints()
            counts = np.where(np.bincount(bags.owner, minlength=bags.texts) > 0, BANDS, 0)
            keys = band_keys(signatures(bags))[counts > 0].ravel()
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("row_key"), pa.array(prints),
                 _lists(keys, np.concatenate([[0], np.cumsum(counts)]))],
                names=["doc_id", "row_key", "print", "bands"],
            )


def _with_members(batches):
    for batch in batches:
        for part in text_slices(batch, "text"):
            members, bounds = Bags(part.column("text")).members()
            rest = part.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays(
                [*rest.columns, _lists(members.view(np.int64), bounds)], names=[*rest.schema.names, "members"]
            )


def similar(members: list[np.ndarray]) -> np.ndarray:
    """Which of some sets are similar at 0.8 or more: a square matrix."""
    sizes = np.array([len(m) for m in members])
    values, place, shared = np.unique(np.concatenate(members), return_inverse=True, return_counts=True)
    column = np.where(shared > 1, np.cumsum(shared > 1) - 1, -1)[place]
    owner = np.repeat(np.arange(len(members)), sizes)
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((len(members), len(members)), dtype=np.float32)
    width = 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        low, high = np.searchsorted(column, [start, start + width])
        block = np.zeros((len(members), width), dtype=np.float32)
        block[owner[low:high], column[low:high] - start] = 1
        common += block @ block.T
    # common / (a + b - common) >= 4 / 5, in whole numbers
    return 9 * common >= 4 * (sizes[:, None] + sizes[None, :])


def star_links(near: np.ndarray) -> list[tuple[int, int]]:
    """Link every item to the first item of its component in a square matrix of neighbours."""
    left = np.ones(len(near), dtype=bool)
    links = []
    for root in range(len(near)):
        if not left[root]:
            continue
        left[root] = False
        edge = np.array([root])
        while len(edge):
            edge = np.flatnonzero(near[edge].any(axis=0) & left)
            left[edge] = False
            links += [(int(i), root) for i in edge]
    return links


def _compared(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    """Links among the texts of each cluster in one piece of work."""
    prints = rows["print"].to_numpy()
    cluster, side = rows["cluster"].to_numpy(), rows["side"].to_numpy()
    lists = rows["members"].combine_chunks()
    values, bounds = lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
    order = np.argsort(cluster, kind="stable")
    links = []
    for group in np.split(order, np.flatnonzero(np.diff(cluster[order])) + 1):
        if len(group) > 1:
            near = similar([values[bounds[i] : bounds[i + 1]] for i in group])
            if side[group].any():
                near &= side[group][:, None] != side[group][None, :]
            links += [(prints[group[a]], prints[group[b]]) for a, b in star_links(near)]
    a, b = np.array(links, dtype=np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def _pieces(parts: DataFrame) -> DataFrame:
    """Deal the texts of clusters that are still in several parts out into pieces of work.

    ``parts`` holds print, cluster, the part of the cluster that the text is known to
    belong to, and its load. Small clusters share pieces. In a large cluster, the
    largest part and the rest are cut into packs; each pack of the rest meets every
    pack, while packs of the largest part do not meet each other.
    """
    loads = parts.groupBy("cluster", "part").agg(F.sum("load").alias("load"))
    clusters = loads.groupBy("cluster").agg(
        F.max(F.struct("load", "part")).alias("largest"), F.sum("load").alias("load"), F.count("*").alias("n")
    ).where("n > 1").select("cluster", "largest", F.col("load").alias("whole")).checkpoint()
    total = clusters.where(F.col("whole") <= PACK).agg(F.coalesce(F.sum("whole"), F.lit(0))).first()[0]
    packs = lambda load: F.ceil(load / PACK).cast("long")
    rest, most = packs(F.col("whole") - F.col("largest.load")), packs(F.col("largest.load"))
    settled = F.col("part") == F.col("largest.part")
    code = F.xxhash64("print")
    dealt = parts.join(clusters, "cluster").select(
        "print", "cluster", "whole",
        F.when(settled, rest + F.pmod(code, most)).otherwise(F.pmod(code, rest)).alias("pack"),
        F.when(settled, rest - 1).otherwise(rest + most - 1).alias("last"),
    )
    small = F.col("whole") <= PACK
    zero = F.lit(0).cast("long")
    dealt = dealt.withColumn("met", F.explode(F.sequence(zero, F.when(small, zero).otherwise(F.col("last")))))
    return dealt.select(
        "print",
        F.when(small, -1).otherwise(F.col("cluster")).alias("of"),
        F.when(small, F.pmod(F.xxhash64("cluster"), F.lit(int(total) // PACK + 1))).otherwise(F.least("pack", "met")).alias("low"),
        F.when(small, zero).otherwise(F.greatest("pack", "met")).alias("high"),
        F.when(small, 0).otherwise((F.col("pack") > F.col("met")).cast("int")).alias("side"),
    )


def _led(members: DataFrame) -> DataFrame:
    """Texts that are similar to the leader of most of their bands: (print, leader)."""
    leaders = members.where("leads").select(F.col("print").alias("leader"), F.col("members").alias("led"))
    pairs = members.where("leader is not null").select("print", "leader", "members").join(leaders, "leader")
    common = F.size(F.array_intersect("members", "led"))
    return pairs.where(9 * common >= 4 * (F.size("members") + F.size("led"))).select("print", "leader")


def _similar_texts(members: DataFrame) -> DataFrame:
    """Links that join all texts of a group, directly or through others: (a, b)."""
    led = _led(members).checkpoint()
    parts = members.select(
        "print", "cluster", F.greatest(F.lit(1), F.ceil(F.size("members") / LONG_WORDS)).alias("load")
    ).join(connected_components(led).withColumnRenamed("node", "print"), "print", "left")
    pieces = _pieces(parts.select("print", "cluster", F.coalesce("component", "print").alias("part"), "load")).checkpoint()
    small = pieces.count() <= BROADCAST_PIECES
    work = members.select("print", "cluster", "members").join(F.broadcast(pieces) if small else pieces, "print")
    return led.union(work.groupBy("of", "low", "high").applyInArrow(_compared, "a long, b long"))


def duplicate_groups(documents: DataFrame) -> DataFrame:
    """The group of each document: (doc_id, row_key, group_id, kept).

    ``group_id`` is the smallest doc_id of the group. One document of each group is
    kept, the one with that id; of repeated rows, one. A null id counts as largest.
    """
    checkpoint_root(documents.sparkSession)
    keyed = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    described = keyed.mapInArrow(
        _described, f"doc_id {id_type}, row_key long, print long, bands array<bigint>"
    ).withColumn("row", F.monotonically_increasing_id()).checkpoint()

    texts = described.groupBy("print").agg(F.min(F.struct("row_key", "bands")).alias("text"))
    buckets = texts.select("print", F.explode("text.bands").alias("band"))
    leaders = buckets.groupBy("band").agg(F.min("print").alias("leader"), F.count("*").alias("n")).where("n > 1")
    candidates = buckets.join(leaders, "band").where("print != leader").groupBy("print", "leader").agg(
        F.count("*").alias("shared")
    ).checkpoint()
    clusters = connected_components(candidates.select("print", "leader"))
    clusters = clusters.union(clusters.select("component", "component").distinct()).toDF("print", "cluster")
    closest = candidates.groupBy("print").agg(F.max(F.struct("shared", "leader")).alias("closest")).select("print", "closest.leader")
    leading = closest.select(F.col("leader").alias("print"), F.lit(True).alias("leads")).distinct()
    chosen = texts.select("print", "text.row_key").join(clusters, "print").join(closest, "print", "left").join(
        leading, "print", "left"
    ).checkpoint()

    members = (
        keyed.select("row_key", "text").join(chosen, "row_key")
        .select("print", "cluster", "leader", "leads", "text")
        .mapInArrow(_with_members, "print long, cluster long, leader long, leads boolean, members array<bigint>")
        .dropDuplicates(["print"])
        .checkpoint()
    )
    groups = connected_components(_similar_texts(members)).withColumnRenamed("node", "print")

    grouped = described.select("doc_id", "row_key", "row", "print").join(groups, "print", "left").withColumn(
        "group", F.coalesce("component", "print")
    )
    # Written first, so that the join below can split the rows of a large group.
    first = grouped.groupBy("group").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "row")).alias("first")
    ).checkpoint()
    return grouped.join(first, "group").select(
        "doc_id", "row_key", F.col("first.doc_id").alias("group_id"), (F.col("row") == F.col("first.row")).alias("kept")
    )


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each group, with all its columns."""
    kept = duplicate_groups(documents).where("kept").select(F.col("row_key").alias("kept_key"))
    names = documents.columns
    rows = documents.select(
        F.struct(*[F.col(f"`{name}`") for name in names]).alias("document"), F.xxhash64("doc_id", "text").alias("row_key")
    ).join(kept, F.col("row_key") == F.col("kept_key"))
    numbered = rows.withColumn("turn", F.row_number().over(Window.partitionBy("row_key").orderBy("row_key")))
    return numbered.where("turn = 1").select("document.*")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and whether the document stays."""
    groups = duplicate_groups(spark.read.parquet(table_path(data_dir, "documents")))
    return groups.select("doc_id", "group_id", "kept")
