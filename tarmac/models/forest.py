"""Random forest over encoded features, grown from counts of small codes.

A training row becomes a few small integers: the value range of each number and the slot
of each category. A one-hot column is counted only at the rows that hold its category, so
a row costs a few additions a level however many encoded columns there are.

Nodes with more than ``LOCAL_ROWS`` rows are split level by level from counts that all
tasks add up. Of two sides of a split only the smaller one is counted; the other has the rest. The rows of smaller nodes are then sent, by tree and node, to tasks that
finish the branches. Where no tree has such large nodes, each task gets the rows once and grows several trees. Chance comes from hashes of seed, tree and node, and all counts are
whole numbers, so the forest depends on the rows and the seed alone. The trees are stored
in MLlib's format for saved forests and loaded from there.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.models.encoding import FEATURES_COL, FeatureEncoding
from tarmac.session import shared_path

# The number of the block that a training row belongs to; bootstrap samples are drawn block by block.
BLOCK_COL = "training_block"
# A node with at most so many rows is finished by one task.
LOCAL_ROWS = 3_000_000
# Rows times trees a partition when branches are finished.
_SHARE = 4_000_000
# Nodes with at most so many rows are split together, level by level.
_FEW_ROWS = 2048
# Features are counted together while their values combine in at most so many ways.
_JOINT_CELLS = 4096
_NODE = "tree int, node bigint, on_time bigint, late bigint, gain double, feature int, threshold double"
_NODE_COLUMNS = [part.split()[0] for part in _NODE.split(", ")]


@dataclass
class Codes:
    """How rows are coded: feature ``f`` has the cells from ``starts[f]`` on.

    A number has a cell for each value range; a category has one for each slot and a last
    one for values without a slot. ``columns`` names the encoded column of each cell,
    ``width`` for no column.
    """

    thresholds: list[np.ndarray]
    slots: list[int]
    starts: np.ndarray = field(init=False)
    columns: np.ndarray = field(init=False)
    cuts: np.ndarray = field(init=False)
    ends: np.ndarray = field(init=False)
    rows: np.dtype = field(init=False)

    def __post_init__(self):
        sizes = [len(t) + 1 for t in self.thresholds] + [n + 1 for n in self.slots]
        self.starts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        columns, cuts, ends = [], [], []
        for f, t in enumerate(self.thresholds):
            columns += [f] * (len(t) + 1)
            cuts += [*t, math.inf]
            ends += [self.starts[f + 1] - 1] * (len(t) + 1)
        first = len(self.thresholds)
        for n in self.slots:
            columns += [*range(first, first + n), self.width]
            cuts += [0.5] * (n + 1)
            first += n
        self.columns, self.cuts = np.array(columns, np.int64), np.array(cuts)
        self.ends = np.array(ends, np.int64)
        kinds = [np.uint8 if n <= 256 else np.uint16 if n <= 65536 else np.uint32 for n in sizes]
        self.rows = np.dtype([*((f"f{i}", k) for i, k in enumerate(kinds)), ("late", np.uint8), ("copies", np.uint8)])

    @property
    def width(self) -> int:
        return len(self.thresholds) + sum(self.slots)

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Cell numbers, one line per feature."""
        return np.stack([rows[f"f{i}"].astype(np.int32) + np.int32(s) for i, s in enumerate(self.starts[:-1])])

    def right(self, cell):
        """First and last cell, and feature, of the rows that a split at ``cell`` sends right."""
        number = cell < len(self.ends)
        low = np.where(number, cell + 1, cell)
        high = np.where(number, self.ends[np.minimum(cell, len(self.ends) - 1)], cell) if len(self.ends) else cell
        return low, high, np.searchsorted(self.starts, cell, side="right") - 1


@dataclass
class Rules:
    """Settings of the forest, with the weight of either class."""

    seed: int
    trees: int
    max_depth: int
    min_leaf: int
    weights: tuple[float, float]


def hashed_integers(x: np.ndarray) -> np.ndarray:
    """Well spread 64-bit hashes of integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def tried_columns(seed: int, tree: int, nodes: np.ndarray, width: int) -> np.ndarray:
    """The distinct encoded columns that each node may split on: the square root of their number."""
    tried = math.ceil(math.sqrt(width))
    key = hashed_integers(nodes.astype(np.uint64) + hashed_integers(np.array([(seed << 20) + tree + 1], np.uint64)))
    out = np.empty((len(nodes), tried), np.int64)
    for i, last in enumerate(range(width - tried, width)):
        drawn = (hashed_integers(key + np.uint64((i + 1) * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(last + 1)).astype(np.int64)
        out[:, i] = np.where((out[:, :i] == drawn[:, None]).any(axis=1), last, drawn)
    return out


def _counts(codes: Codes, rules: Rules, tree: int, nodes: np.ndarray, at: np.ndarray, cells: np.ndarray, late, copies) -> pd.DataFrame:
    """Rows on time and late per node and cell of the columns that the node may split on.

    Rows at ``len(nodes)`` belong to no node.
    """
    size = len(codes.columns)
    allowed = np.zeros((len(nodes) + 1, codes.width + 1), bool)
    np.put_along_axis(allowed[:-1], tried_columns(rules.seed, tree, nodes, codes.width), True, axis=1)
    allowed, base = np.take(allowed, codes.columns, axis=1).ravel(), at * size
    place, mask = np.empty_like(base), np.empty(len(base), bool)
    keys, weights = [], []
    for line in cells:
        np.add(base, line, out=place)
        hit = np.flatnonzero(np.take(allowed, place, out=mask, mode="clip"))
        keys.append(place[hit] * 2 + late[hit])
        weights.append(copies[hit])
    keys, weights = np.concatenate(keys), np.concatenate(weights)
    if len(nodes) * size > 4 * len(keys) + 100_000:
        pairs, where = np.unique(keys >> 1, return_inverse=True)
        found = np.bincount(where * 2 + (keys & 1), weights, 2 * len(pairs)).reshape(-1, 2)
    else:
        found = np.bincount(keys, weights, 2 * len(nodes) * size).reshape(-1, 2)
        pairs = np.flatnonzero(found.any(axis=1))
        found = found[pairs]
    return pd.DataFrame({"at": pairs // size, "cell": pairs % size, "on_time": found[:, 0], "late": found[:, 1]})


def _impurity(a: np.ndarray) -> np.ndarray:
    """Gini impurity times weight."""
    total = a.sum(axis=-1)
    return 2 * a[..., 0] * a[..., 1] / np.where(total > 0, total, 1)


def best_splits(codes: Codes, rules: Rules, counts: pd.DataFrame, totals: np.ndarray):
    """The best split of each node that has one: node, cell, gain, and the counts of its right side.

    ``counts`` is ordered by node and cell.
    """
    at, cell = counts["at"].to_numpy(), counts["cell"].to_numpy()
    side = counts[["on_time", "late"]].to_numpy(float)
    # For a number, the rows beyond a cell go right: all of the node less those up to the cell.
    column = at * (codes.width + 1) + codes.columns[cell]
    summed = np.cumsum(side, axis=0)
    first = np.searchsorted(column, column) if len(column) else column
    upto = summed - summed[first] + side[first]
    right = np.where((cell < len(codes.ends))[:, None], totals[at] - upto, side)
    left = totals[at] - right
    w = np.array(rules.weights)
    whole = (totals[at] * w).sum(axis=1)
    gain = (_impurity(totals[at] * w) - _impurity(left * w) - _impurity(right * w)) / np.where(whole > 0, whole, 1)
    good = np.flatnonzero((left.sum(axis=1) >= rules.min_leaf) & (right.sum(axis=1) >= rules.min_leaf) & (gain > 1e-12))
    order = good[np.lexsort((cell[good], -gain[good], at[good]))]
    chosen = order[np.unique(at[order], return_index=True)[1]]
    return at[chosen], cell[chosen], gain[chosen], right[chosen]


def _open(rules: Rules, nodes: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Whether nodes may be split: not too deep or small, and of both classes."""
    return (nodes < 1 << rules.max_depth) & (totals.sum(axis=1) >= 2 * rules.min_leaf) & (totals > 0).all(axis=1)


def _described(codes: Codes, tree, nodes, totals, split=None) -> pd.DataFrame:
    """Rows of the table of nodes, leaves but for those that ``split`` lists."""
    out = pd.DataFrame({"tree": tree, "node": nodes, "on_time": totals[:, 0], "late": totals[:, 1], "gain": -1.0, "feature": -1, "threshold": 0.0})
    if split is not None:
        at, cell, gain, _ = split
        for name, values in (("gain", gain), ("feature", codes.columns[cell]), ("threshold", codes.cuts[cell])):
            out[name] = out[name].to_numpy(copy=True)
            out.loc[at, name] = values
    return out.astype({"tree": "int32", "node": "int64", "on_time": "int64", "late": "int64", "feature": "int32"})


class _Counter:
    """The rows of a branch, counted per cell and class. Small features are counted together."""

    def __init__(self, codes: Codes, rows: np.ndarray):
        self.columns = [np.ascontiguousarray(rows[f"f{f}"]) for f in range(len(codes.starts) - 1)]
        self.copies = np.ascontiguousarray(rows["copies"])
        self.groups: list[tuple[list[int], np.ndarray]] = []
        sizes, joined = np.diff(codes.starts).tolist(), []
        for f, size in enumerate(sizes):
            if joined and math.prod(joined[-1]) * size <= _JOINT_CELLS:
                joined[-1].append(size)
                self.groups[-1] = joined[-1], self.groups[-1][1] * np.int32(size) + self.columns[f]
            else:
                joined.append([size])
                self.groups.append((joined[-1], self.columns[f].astype(np.int32)))
        self.groups = [(shape, key * np.int32(2) + rows["late"]) for shape, key in self.groups]

    def counts(self, chosen: np.ndarray) -> np.ndarray:
        """One line per cell: rows on time and late among the chosen ones."""
        copies, out = self.copies.take(chosen), []
        for shape, key in self.groups:
            found = np.bincount(key.take(chosen), copies, 2 * math.prod(shape)).reshape(*shape, 2)
            axes = range(len(shape))
            out += [found.sum(axis=tuple(a for a in axes if a != kept)) for kept in axes]
        return np.concatenate(out)


def _split_level(codes: Codes, rules: Rules, tree: int, nodes: np.ndarray, counts: np.ndarray):
    """The best splits of nodes from their rows per cell and class, with the rows of each node by class."""
    totals = counts[:, : codes.starts[1]].sum(axis=1)
    allowed = np.zeros((len(nodes), codes.width + 1), bool)
    np.put_along_axis(allowed, tried_columns(rules.seed, tree, nodes, codes.width), True, axis=1)
    at, cell = np.nonzero(allowed[:, codes.columns] & counts.any(axis=2) & _open(rules, nodes, totals)[:, None])
    found = pd.DataFrame({"at": at, "cell": cell, "on_time": counts[at, cell, 0], "late": counts[at, cell, 1]})
    return best_splits(codes, rules, found, totals), totals


def _grow_large(codes: Codes, rules: Rules, tree: int, root: int, counter: _Counter) -> tuple[list[pd.DataFrame], list]:
    """Split the nodes with many rows; also returns the other nodes below them, with the places of their rows.

    Only the smaller side of a split is counted. The other side has what is left of the node's counts.
    """
    # Counts then take no more memory than rows.
    small, every = max(_FEW_ROWS, len(codes.columns)), np.flatnonzero(counter.copies)
    if len(every) <= small:
        return [], [(root, every)]
    grown, left = [], []
    level = [(root, every, counter.counts(every))]
    while level:
        nodes, counts = np.array([node for node, _, _ in level]), np.stack([c for _, _, c in level])
        split, totals = _split_level(codes, rules, tree, nodes, counts)
        grown.append(_described(codes, tree, nodes, totals, split))
        below = []
        for at, low, high, feature in zip(split[0], *codes.right(split[1])):
            node, chosen, whole = level[at]
            x, first = counter.columns[feature].take(chosen), codes.starts[feature]
            right = (x >= low - first) & (x <= high - first)
            sides = [(2 * node, chosen[~right]), (2 * node + 1, chosen[right])]
            (few, few_rows), (many, many_rows) = sorted(sides, key=lambda side: len(side[1]))
            if len(many_rows) <= small:
                left += sides
                continue
            part = counter.counts(few_rows)
            below.append((many, many_rows, whole - part))
            if len(few_rows) > small:
                below.append((few, few_rows, part))
            else:
                left.append((few, few_rows))
        level = below
    return grown, left


def grow(codes: Codes, rules: Rules, tree: int, root: int, rows: np.ndarray, counter: _Counter | None = None) -> pd.DataFrame:
    """All nodes of the branch below ``root``; the children of node n are 2n and 2n + 1.

    A ``counter`` of the same rows has the copies of each row in the tree's sample.
    """
    counter = counter or _Counter(codes, rows)
    grown, left = _grow_large(codes, rules, tree, root, counter)
    if not left:
        return pd.concat(grown)
    nodes, at = np.array([node for node, _ in left], np.int64), np.repeat(np.arange(len(left)), [len(r) for _, r in left])
    chosen = np.concatenate([r for _, r in left])
    rows, copies = rows[chosen], counter.copies[chosen].astype(float)
    cells, late = codes.cells(rows), rows["late"].astype(np.int64)
    while len(nodes):
        # Rows of finished nodes count at one place past the nodes, until they are many.
        alive = at < len(nodes)
        if alive.mean() < 0.75:
            at, cells, late, copies = at[alive], np.compress(alive, cells, axis=1), late[alive], copies[alive]
        totals = np.bincount(at * 2 + late, copies, 2 * len(nodes) + 2).reshape(-1, 2)[:-1]
        live = np.flatnonzero(_open(rules, nodes, totals))
        place = np.full(len(nodes) + 1, len(live))
        place[live] = np.arange(len(live))
        at, shut = place[at], np.delete(np.arange(len(nodes)), live)
        grown.append(_described(codes, tree, nodes[shut], totals[shut]))
        nodes, totals = nodes[live], totals[live]
        split = best_splits(codes, rules, _counts(codes, rules, tree, nodes, at, cells, late, copies), totals)
        grown.append(_described(codes, tree, nodes, totals, split))
        # One more place, for rows whose node has no split.
        place = np.full(len(nodes) + 1, len(split[0]))
        place[split[0]] = np.arange(len(split[0]))
        at = place[at]
        low, high, feature = (np.append(side, 0) for side in codes.right(split[1]))
        x = cells.ravel().take(feature[at] * len(at) + np.arange(len(at)))
        right = (x >= low[at]) & (x <= high[at]) & (at < len(split[0]))
        nodes = (nodes[split[0]][:, None] * 2 + [0, 1]).ravel()
        at = at * 2 + right
    return pd.concat(grown)


@dataclass
class Top:
    """The upper part of one tree while it grows. ``child`` is the place of a node's left child, or -1."""

    nodes: list[int] = field(default_factory=lambda: [1])
    cell: list[int] = field(default_factory=lambda: [0])
    child: list[int] = field(default_factory=lambda: [-1])
    parent: list[int] = field(default_factory=lambda: [-1])

    def reaching(self, codes: Codes, columns: list[np.ndarray], place: int) -> np.ndarray:
        """The rows that reach a node, which the lowest split above it mostly narrows down to a few."""
        chosen = None
        while (above := self.parent[place]) >= 0:
            low, high, feature = (int(v) for v in codes.right(np.int64(self.cell[above])))
            x, first = columns[feature] if chosen is None else columns[feature].take(chosen), codes.starts[feature]
            hit = ((x >= low - first) & (x <= high - first)) == (place > self.child[above])
            chosen, place = np.flatnonzero(hit) if chosen is None else chosen[hit], above
        return np.arange(len(columns[0])) if chosen is None else chosen


#: The chance of 0, 1, ... copies of a row in a bootstrap sample, in parts of 2^16.
_COPIES = np.repeat(np.arange(9, dtype=np.uint8), np.diff(np.round(65536 * np.cumsum([0, *(math.exp(-1) / math.factorial(k) for k in range(8)), 1])).clip(max=65536).astype(int)))


def _copies(rules: Rules, block: int, n: int, tree: int) -> np.ndarray:
    """How often a tree's bootstrap sample holds each of the ``n`` rows of a block."""
    return _COPIES[np.random.default_rng([rules.seed, tree, block]).integers(0, 65536, n, np.uint16)]


def _coded_rows(encoded: DataFrame, encoding: FeatureEncoding, codes: Codes) -> DataFrame:
    """One row per block with its coded training rows."""
    def coded(batches):
        parts: dict[int, list[bytes]] = {}
        for batch in batches:
            rows = np.zeros(len(batch), codes.rows)
            for f, t in enumerate(codes.thresholds):
                rows[f"f{f}"] = np.searchsorted(t, batch.iloc[:, f].to_numpy(float))
            for f in range(len(codes.thresholds), len(codes.starts) - 1):
                rows[f"f{f}"] = batch.iloc[:, f].to_numpy()
            rows["late"] = batch["late"].to_numpy()
            for block, places in batch.groupby(BLOCK_COL).indices.items():
                parts.setdefault(int(block), []).append(rows[places].tobytes())
        for block, data in parts.items():
            yield pd.DataFrame({"block": [block], "data": [b"".join(data)]})

    wanted = [*(f"num__{c}" for c in encoding.numeric), *(f"idx__{c}" for c in encoding.categorical), "late", BLOCK_COL]
    return encoded.select(*wanted).mapInPandas(coded, "block int, data binary")


def _counted(blocks: DataFrame, codes: Codes, rules: Rules, tops: list[Top], wanted: dict[int, list[int]]) -> dict:
    """Rows per cell and class of the wanted places of each tree, by tree and place."""
    def counted(batches):
        sums: dict = {}
        for batch in batches:
            for block, data in zip(batch["block"], batch["data"]):
                counter = _Counter(codes, np.frombuffer(data, codes.rows))
                for tree, places in wanted.items():
                    copies = _copies(rules, block, len(counter.copies), tree)
                    counter.copies = copies
                    for place in places:
                        chosen = tops[tree].reaching(codes, counter.columns, place)
                        sums[tree, place] = sums.get((tree, place), 0) + counter.counts(chosen[copies[chosen] > 0])
        for (tree, place), counts in sums.items():
            cell = np.flatnonzero(counts.any(axis=1))
            yield pd.DataFrame({"tree": tree, "place": place, "cell": cell, "on_time": counts[cell, 0], "late": counts[cell, 1]})

    sums = blocks.mapInPandas(counted, "tree int, place int, cell int, on_time double, late double")
    sums = sums.groupBy("tree", "place", "cell").agg(F.sum("on_time").alias("on_time"), F.sum("late").alias("late")).toPandas()
    out = {(tree, place): np.zeros((len(codes.columns), 2)) for tree, places in wanted.items() for place in places}
    for key, found in sums.groupby(["tree", "place"]):
        out[key][found["cell"]] = found[["on_time", "late"]]
    return out


def _upper_nodes(blocks: DataFrame, codes: Codes, rules: Rules) -> tuple[list[Top], list[pd.DataFrame], set]:
    """Split all nodes of more than ``LOCAL_ROWS`` rows; also returns the branches left to finish.

    As within a branch, only the smaller side of a split is counted.
    """
    tops, grown = [Top() for _ in range(rules.trees)], []
    todo, wide = set(), _counted(blocks, codes, rules, tops, {t: [0] for t in range(rules.trees)})
    while wide:
        few: dict[int, list[int]] = {}
        rest: dict[tuple[int, int], tuple[int, np.ndarray]] = {}
        for tree in sorted({t for t, _ in wide}):
            top, places = tops[tree], sorted(p for t, p in wide if t == tree)
            nodes = np.array([top.nodes[p] for p in places])
            split, totals = _split_level(codes, rules, tree, nodes, np.stack([wide[tree, p] for p in places]))
            grown.append(_described(codes, tree, nodes, totals, split))
            for at, cell, _, right in zip(*split):
                place, left = places[at], len(top.nodes)
                top.cell[place], top.child[place] = int(cell), left
                top.nodes += [2 * top.nodes[place], 2 * top.nodes[place] + 1]
                top.cell += [0, 0]
                top.child += [-1, -1]
                top.parent += [place, place]
                sizes = {left: (totals[at] - right).sum(), left + 1: right.sum()}
                todo |= {(tree, p) for p, n in sizes.items() if n <= LOCAL_ROWS}
                if max(sizes.values()) > LOCAL_ROWS:
                    small, large = sorted(sizes, key=sizes.get)
                    few.setdefault(tree, []).append(small)
                    rest[tree, small] = large, wide[tree, place]
        counted = _counted(blocks, codes, rules, tops, few) if few else {}
        wide = {(tree, rest[tree, p][0]): rest[tree, p][1] - counts for (tree, p), counts in counted.items()}
        wide |= {key: counts for key, counts in counted.items() if key not in todo}
    return tops, grown, todo


def _branches(blocks: DataFrame, codes: Codes, rules: Rules, tops: list[Top], todo: set, total: int) -> DataFrame:
    """The nodes of all branches that fit one task each."""
    places = {t: sorted(p for u, p in todo if u == t) for t in sorted({t for t, _ in todo})}

    def sent(batches):
        for batch in batches:
            for block, data in zip(batch["block"], batch["data"]):
                rows = np.frombuffer(data, codes.rows)
                columns = [np.ascontiguousarray(rows[f"f{f}"]) for f in range(len(codes.starts) - 1)]
                for tree, wanted in places.items():
                    copies, parts = _copies(rules, block, len(rows), tree), []
                    for place in wanted:
                        chosen = tops[tree].reaching(codes, columns, place)
                        chosen = chosen[copies[chosen] > 0]
                        sample = rows[chosen]
                        sample["copies"] = copies[chosen]
                        if len(sample):
                            parts.append((tree, tops[tree].nodes[place], sample.tobytes()))
                    yield pd.DataFrame(parts, columns=["tree", "root", "data"])

    def finished(key, parts):
        return grow(codes, rules, int(key[0]), int(key[1]), np.frombuffer(b"".join(parts["data"]), codes.rows))[_NODE_COLUMNS]

    spread = max(blocks.sparkSession.sparkContext.defaultParallelism, math.ceil(total * rules.trees / _SHARE))
    parts = blocks.mapInPandas(sent, "tree int, root bigint, data binary").repartition(spread, "tree", "root")
    return parts.groupBy("tree", "root").applyInPandas(finished, _NODE)


def _whole_trees(blocks: DataFrame, codes: Codes, rules: Rules) -> DataFrame:
    """The nodes of all trees, where a task can hold the rows. They are sent once for several trees, which draw their samples from them."""
    shares = min(rules.trees, 2 * blocks.sparkSession.sparkContext.defaultParallelism)

    def grown(batches):
        sent: dict[int, list[tuple[int, np.ndarray]]] = {}
        for batch in batches:
            for share, block, data in zip(batch["share"], batch["block"], batch["data"]):
                sent.setdefault(share, []).append((block, np.frombuffer(data, codes.rows)))
        for share, found in sent.items():
            rows = np.concatenate([part for _, part in found])
            counter = _Counter(codes, rows)
            for tree in range(share, rules.trees, shares):
                counter.copies = np.concatenate([_copies(rules, block, len(part), tree) for block, part in found])
                yield grow(codes, rules, tree, 1, rows, counter)[_NODE_COLUMNS]

    sent = blocks.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    return sent.repartitionById(shares, "share").mapInPandas(grown, _NODE)


def _as_model(nodes: DataFrame, rules: Rules, width: int) -> RandomForestClassificationModel:
    """The MLlib model with these trees."""
    spark = nodes.sparkSession
    path = shared_path(spark, "forests", uuid.uuid4().hex)
    # A forest without splits brings the settings and the number of columns; its trees are replaced.
    blank = spark.createDataFrame([(Vectors.sparse(width, {}), float(c)) for c in (0, 1)], [FEATURES_COL, "label"])
    empty = RandomForestClassifier(
        featuresCol=FEATURES_COL, labelCol="label", numTrees=rules.trees, maxDepth=rules.max_depth,
        minInstancesPerNode=rules.min_leaf, featureSubsetStrategy="sqrt", impurity="gini", seed=rules.seed,
    )
    empty.fit(blank).write().save(path)
    # Level by level, the children of the i-th split (from 0) are the nodes 2i + 1 and 2i + 2.
    order = Window.partitionBy("tree").orderBy("node")
    split = F.col("feature") >= 0
    before = F.sum(split.cast("int")).over(order.rowsBetween(Window.unboundedPreceding, 0)) - 1
    a, b = F.col("on_time") * F.lit(rules.weights[0]), F.col("late") * F.lit(rules.weights[1])
    def child(n):
        return F.when(split, 2 * before + n).otherwise(-1).cast("int")
    data = nodes.select(F.col("tree").alias("treeID"), F.struct(
        (F.row_number().over(order) - 1).alias("id"),
        (b > a).cast("double").alias("prediction"),
        F.coalesce(F.try_divide(2 * a * b, (a + b) * (a + b)), F.lit(0.0)).alias("impurity"),
        F.array(a, b).alias("impurityStats"),
        (F.col("on_time") + F.col("late")).alias("rawCount"),
        "gain", child(1).alias("leftChild"), child(2).alias("rightChild"),
        F.struct(
            F.col("feature").alias("featureIndex"),
            F.when(split, F.array("threshold")).otherwise(F.array().cast("array<double>")).alias("leftCategoriesOrThreshold"),
            F.lit(-1).alias("numCategories"),
        ).alias("split"),
    ).alias("nodeData"))
    data.write.mode("overwrite").parquet(f"{path}/data")
    return RandomForestClassificationModel.load(path)


def fit(train: DataFrame, label: str, encoding: FeatureEncoding, rules: Rules, max_bins: int) -> RandomForestClassificationModel:
    """Grow the forest on the rows of ``train``, whose ``BLOCK_COL`` numbers the blocks that lie together."""
    encoded = encoding.transform(train).withColumn("late", F.col(label).cast("int"))
    numbers = [f"num__{c}" for c in encoding.numeric]
    shares = [i / max_bins for i in range(1, max_bins)]
    # Exact, so that they do not depend on how the rows are shared out; each number has few distinct values.
    cuts = encoded.agg(*[F.percentile(F.col(c), F.array(*map(F.lit, shares))).alias(c) for c in numbers]).first() if numbers else []
    codes = Codes([np.unique(c or []) for c in cuts], [encoding.vocabularies[c].size for c in encoding.categorical])
    blocks = _coded_rows(encoded, encoding, codes).persist(StorageLevel.MEMORY_AND_DISK)
    total = int(blocks.agg(F.sum(F.length("data"))).first()[0] or 0) // codes.rows.itemsize
    if total <= LOCAL_ROWS:
        nodes = _whole_trees(blocks, codes, rules)
    else:
        tops, grown, todo = _upper_nodes(blocks, codes, rules)
        nodes = _branches(blocks, codes, rules, tops, todo, total)
        nodes = nodes.unionByName(train.sparkSession.createDataFrame(pd.concat(grown)[_NODE_COLUMNS], _NODE))
    model = _as_model(nodes, rules, codes.width)
    blocks.unpersist()
    return model
