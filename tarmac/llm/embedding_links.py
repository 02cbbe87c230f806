"""Link near-identical embeddings by an epsilon grid order join.

Unit vectors with a cosine of 0.98 or more lie at most 0.2 apart. Their projections on
the leading principal directions lie no farther apart, so vectors are sorted by the
grid cells of those projections and cut into blocks. Pairs of blocks whose extents
are more than 0.2 apart in any direction are skipped. The others are joined by
halving both sequences, again skipping distant parts, down to runs that are compared
outright. Only vectors with the same label and length meet.

Equal vectors are compared once and counted as often as they occur. Vectors that are
null, empty or zero, or that hold a null or non-finite component, and vectors without
a label link with nothing.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.components import connected_components
from tarmac.llm.near_duplicates import star_links
from tarmac.session import checkpoint_root
from tarmac.sources.tables import table_path

MIN_COSINE = 0.98
DIRECTIONS = 6
BLOCK = 1024
_RUN = 128


def _matrix(vectors: pa.Array, length: int | None = None) -> np.ndarray:
    """Rows of equal or smaller length as unit vectors, filled up with zeros."""
    sizes = vectors.value_lengths().to_numpy()
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = np.zeros((len(sizes), length or int(sizes.max(initial=0))))
    rows[np.repeat(np.arange(len(sizes)), sizes), np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = flat
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def principal_directions(vectors: DataFrame, length: int, count: int = DIRECTIONS) -> np.ndarray:
    """Orthonormal directions of largest spread, from second moments summed over all vectors."""

    def moments(batches):
        total = np.zeros((length + 1, length + 1))
        for batch in batches:
            if batch.num_rows:
                rows = np.hstack([np.ones((batch.num_rows, 1)), _matrix(batch.column("embedding"), length)])
                total += rows.T @ rows
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())], names=["at", "value"]
        )

    summed = vectors.select("embedding").mapInArrow(moments, "at int, value double").groupBy("at").agg(F.sum("value").alias("value"))
    total = np.zeros((length + 1) ** 2)
    for row in summed.collect():
        total[row["at"]] = row["value"]
    total = total.reshape(length + 1, length + 1) / max(total[0], 1)
    spread = total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:])
    return np.linalg.eigh(spread)[1][:, ::-1][:, :count]


def ordered_join(a: np.ndarray, b: np.ndarray, a_grid: np.ndarray, b_grid: np.ndarray, reach: float, least: float) -> np.ndarray:
    """Which rows of two sorted sequences have a cosine of at least ``least``."""
    near = np.zeros((len(a), len(b)), dtype=bool)
    work = [(0, len(a), 0, len(b))]
    while work:
        a0, a1, b0, b1 = work.pop()
        left, right = a_grid[a0:a1], b_grid[b0:b1]
        if (left.min(0) > right.max(0) + reach).any() or (right.min(0) > left.max(0) + reach).any():
            continue
        if max(a1 - a0, b1 - b0) <= _RUN:
            near[a0:a1, b0:b1] = a[a0:a1] @ b[b0:b1].T >= least
        elif a1 - a0 >= b1 - b0:
            middle = (a0 + a1) // 2
            work += [(a0, middle, b0, b1), (middle, a1, b0, b1)]
        else:
            middle = (b0 + b1) // 2
            work += [(a0, a1, b0, middle), (a0, a1, middle, b1)]
    return near


def _blocks(vectors: DataFrame, length: int, directions: np.ndarray, reach: float) -> DataFrame:
    """The vectors in grid order with the block and projections of each."""
    fields = "label int, size int, code long, copies long, embedding array<float>"

    def project(batches):
        for batch in batches:
            if batch.num_rows:
                grid = _matrix(batch.column("embedding"), length) @ directions
                lists = pa.FixedSizeListArray.from_arrays(pa.array(grid.ravel()), grid.shape[1]).cast(pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, "grid"])

    placed = vectors.select("label", "size", "code", "copies", "embedding").mapInArrow(project, fields + ", grid array<double>")
    placed = placed.withColumn("cells", F.transform("grid", lambda x: F.floor(x / reach)))
    order = ["label", "size", "cells", "code"]
    sequence = placed.repartitionByRange(*order).sortWithinPartitions(*order)
    place = F.monotonically_increasing_id()
    return sequence.withColumn("block", F.floor(place / BLOCK)).drop("cells").checkpoint()


def _close_blocks(blocks: DataFrame, directions: int, reach: float) -> DataFrame:
    """Pairs of blocks that may hold links, each once, found by the cells of the first direction."""
    edges = [f(F.get("grid", F.lit(k))).alias(f"{n}{k}") for k in range(directions) for n, f in (("low", F.min), ("high", F.max))]
    extents = blocks.groupBy("label", "size", "block").agg(*edges)
    cells = lambda more: F.explode(F.sequence(F.floor(F.col("low0") / reach), F.floor(F.col("high0") / reach) + more)).alias("cell")
    a = extents.select("*", cells(0)).alias("a")
    b = extents.select("*", cells(1)).alias("b")
    met = a.join(b, ["label", "size", "cell"])
    for k in range(directions):
        met = met.where((F.col(f"a.low{k}") <= F.col(f"b.high{k}") + reach) & (F.col(f"b.low{k}") <= F.col(f"a.high{k}") + reach))
    return met.select("label", "size", F.least("a.block", "b.block").alias("first"), F.greatest("a.block", "b.block").alias("second")).distinct()


def _joined(reach: float, least: float):
    def join(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        """Links of each vector in one pair of blocks, and the first vector of its component there."""
        rows = rows.sort_by([("block", "ascending"), ("place", "ascending")]).combine_chunks()
        first, second = key[2].as_py(), key[3].as_py()
        codes, copies, block = (rows[name].to_numpy() for name in ("code", "copies", "block"))
        unit = _matrix(rows["embedding"].combine_chunks())
        grid = np.stack(rows["grid"].to_numpy())
        cut = len(codes) if first == second else int(np.searchsorted(block, second))
        near = np.zeros((len(codes), len(codes)), dtype=bool)
        if first == second:
            near = ordered_join(unit, unit, grid, grid, reach, least)
            near |= near.T
            np.fill_diagonal(near, False)
        else:
            near[:cut, cut:] = ordered_join(unit[:cut], unit[cut:], grid[:cut], grid[cut:], reach, least)
            near[cut:, :cut] = near[:cut, cut:].T
        links, root = near @ copies, np.arange(len(codes))
        for item, start in star_links(near):
            root[item] = start
        met = np.flatnonzero(links)
        return pa.table({"code": codes[met], "links": links[met], "root": codes[root[met]]})

    return join


def linked_embeddings(embeddings: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """For each vector: its number of links, the smallest vec_id reachable by links, and whether that is its own."""
    checkpoint_root(embeddings.sparkSession)
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    keyed = embeddings.select("vec_id", "label", "embedding", F.when(usable, F.xxhash64("label", "embedding")).alias("code"))
    vectors = keyed.where(F.col("code").isNotNull()).groupBy("code").agg(
        F.count("*").alias("copies"), F.first("label").cast("int").alias("label"), F.first("embedding").alias("embedding")
    ).withColumn("size", F.size("embedding")).checkpoint()
    length = vectors.agg(F.coalesce(F.max("size"), F.lit(1))).first()[0]
    # A little more than the largest distance, so that rounding cannot part a pair.
    reach = math.sqrt(2 - 2 * min_cosine) + 1e-6
    directions = principal_directions(vectors, length)
    blocks = _blocks(vectors, length, directions, reach).withColumn("place", F.monotonically_increasing_id())
    pairs = _close_blocks(blocks, directions.shape[1], reach)
    sides = pairs.withColumn("block", F.explode(F.array_distinct(F.array("first", "second"))))
    work = sides.join(blocks, ["label", "size", "block"])
    found = work.groupBy("label", "size", "first", "second").applyInArrow(
        _joined(reach, min_cosine), "code long, links long, root long"
    ).checkpoint()

    links = found.groupBy("code").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("code", "root")).withColumnRenamed("node", "code")
    joined = keyed.select("vec_id", "code").join(vectors.select("code", "copies"), "code", "left")
    joined = joined.join(links, "code", "left").join(groups, "code", "left")
    joined = joined.withColumn("component", F.coalesce("component", "code"))
    smallest = joined.where("component is not null").groupBy("component").agg(F.min("vec_id").alias("smallest"))
    component = F.coalesce("smallest", "vec_id").cast("long")
    return joined.join(smallest, "component", "left").select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings."""
    return linked_embeddings(spark.read.parquet(table_path(data_dir, "embeddings")))
