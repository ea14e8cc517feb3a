"""A random forest grown to full depth by many tasks.

Inputs are cut into at most ``BINS`` ranges. Every row is drawn for each tree as often as its
number says, so a forest depends on the rows and the seed alone. While a node holds more
than ``ROWS_HELD`` rows, tasks count its rows by range and the counts choose its cut. The rows
of each smaller node then meet in one task, which grows all that hangs from it. The trees are a
table of such pieces: growing and scoring hold a few at a time, and the driver only the tops.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles, keyword_only
from pyspark.ml import Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasPredictionCol
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow.session import checkpointed, new_work_dir

BINS = 32
# Ranges are taken from this many rows at most, evenly spaced in sort order.
ROWS_FOR_BINS = 10_000
ROWS_HELD = 1 << 17
# Rows that a task scores at a time, one file of trees after the other.
ROWS_SCORED = 1 << 19
BLOCK = 1 << 14
FILES = 20
TOP = -1
# A piece as lists over its nodes: a cut node has an input, the last range that goes to its first
# child, and that child (the second follows it); a leaf has input -1 and its share of label 1.
TREES_SCHEMA = "tree int, root int, inputs array<tinyint>, cuts array<float>, children array<int>, gains array<double>"
# Cumulated chances of being drawn 0, 1, 2... times when as many rows are drawn as there are.
_DRAWN = np.cumsum([math.exp(-1) / math.factorial(i) for i in range(18)])


def range_limits(values: np.ndarray) -> list[float]:
    """At most ``BINS`` - 1 limits between the values, with about equally many in each range."""
    found, counts = np.unique(values[np.isfinite(values)], return_counts=True)
    last = np.arange(len(found) - 1)
    if len(found) > BINS:
        upto = np.cumsum(counts)
        last = np.unique(np.searchsorted(upto, upto[-1] * np.arange(1, BINS) / BINS))
        last = last[last < len(found) - 1]
    return [float(x) for x in found[last] / 2 + found[last + 1] / 2]


def to_ranges(columns: list[np.ndarray], limits: list[list[float]]) -> np.ndarray:
    return np.stack([np.searchsorted(cuts, column, "left") for column, cuts in zip(columns, limits)], axis=1).astype(np.uint8)


def times_drawn(numbers: np.ndarray, seed: int, tree: int) -> np.ndarray:
    """How often each row is drawn for a tree, from a hash of its number."""
    key = np.random.SeedSequence([seed % (1 << 64), tree]).generate_state(1, np.uint64)[0]
    h = (numbers.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) + key
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    share = ((h ^ (h >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53
    return np.searchsorted(_DRAWN, share, "right").astype(np.uint8)


def best_cuts(rows: np.ndarray, ones: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The cut of each node that lowers Gini impurity most, and by how much, from its rows
    and its rows of label 1 by range (nodes x ``BINS``)."""
    def impurity(n, k):
        return 2 * k * (n - k) / np.maximum(n, 1)

    left, left_ones = np.cumsum(rows, axis=1), np.cumsum(ones, axis=1)
    n, k = left[:, -1:], left_ones[:, -1:]
    gains = impurity(n, k) - impurity(left, left_ones) - impurity(n - left, k - left_ones)
    cut = gains.argmax(axis=1)
    return cut, gains[np.arange(len(gains)), cut]


def some_inputs(rng: np.random.Generator, nodes: int, inputs: int) -> np.ndarray:
    """The inputs that each node may be cut by: as many as the square root of all, at random."""
    return rng.random((nodes, inputs)).argsort(axis=1)[:, : math.ceil(math.sqrt(inputs))]


def grow(ranges: np.ndarray, ones: np.ndarray, drawn: np.ndarray, depth: int, rng: np.random.Generator) -> dict:
    """Grow all that hangs from one node, level by level, at most ``depth`` levels deep."""
    inputs, cuts, children, gains = [], [], [], np.zeros(ranges.shape[1])
    node, nodes, size = np.zeros(len(ranges), np.int64), 1, 1
    drawn, ones = drawn.astype(float), drawn * ones.astype(float)
    while nodes:
        n, k = np.bincount(node, drawn, nodes), np.bincount(node, ones, nodes)
        by, cut, gain = np.full(nodes, -1), np.zeros(nodes), np.full(nodes, 1e-9)
        # Rows of pure nodes are counted no more.
        open_node = (k > 0) & (k < n) & (depth > 0)
        place, asked = np.cumsum(open_node) - 1, np.flatnonzero(open_node)
        going = open_node[node]
        ranges, ones, drawn, node = ranges[going], ones[going], drawn[going], node[going]
        if len(asked):
            chosen, at, rows = some_inputs(rng, len(asked), ranges.shape[1]), place[node], np.arange(len(node))
            for candidate in chosen.T:
                key = at * BINS + ranges[rows, candidate[at]]
                found, gained = best_cuts(*(np.bincount(key, w, len(asked) * BINS).reshape(-1, BINS) for w in (drawn, ones)))
                better = gained > gain[asked]
                where = asked[better]
                by[where], cut[where], gain[where] = candidate[better], found[better], gained[better]
        split = by >= 0
        first = 2 * (np.cumsum(split) - 1)
        inputs.append(by), cuts.append(np.where(split, cut, k / np.maximum(n, 1))), children.append(np.where(split, size + first, -1))
        gains += np.bincount(by[split], gain[split], len(gains))
        going = split[node]
        ranges, ones, drawn, node = ranges[going], ones[going], drawn[going], node[going]
        node = first[node] + (ranges[np.arange(len(node)), by[node]] > cut[node])
        nodes, depth = 2 * int(split.sum()), depth - 1
        size += nodes
    return {"inputs": np.concatenate(inputs).astype(np.int8), "cuts": np.concatenate(cuts).astype(np.float32),
            "children": np.concatenate(children).astype(np.int32), "gains": gains}


def leaves(ranges: np.ndarray, inputs: np.ndarray, cuts: np.ndarray, children: np.ndarray) -> np.ndarray:
    """The leaf that each row ends in."""
    return walk(ranges, steps(inputs, cuts, children))


def steps(inputs: np.ndarray, cuts: np.ndarray, children: np.ndarray) -> np.ndarray:
    """A piece's nodes as one number each, so that a step down reads one place in memory: first
    child, input and cut. A leaf leads to itself."""
    leaf = inputs < 0
    child = np.where(leaf, np.arange(len(inputs)), children).astype(np.int64)
    return child << 16 | np.where(leaf, 0, inputs).astype(np.int64) << 8 | np.where(leaf, 255, cuts).astype(np.int64)


def walk(ranges: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """The leaf that each row ends in, from the ``steps`` of a piece."""
    values, first = np.ascontiguousarray(ranges).ravel(), np.arange(len(ranges)) * ranges.shape[1]
    ends, going, node = np.zeros(len(ranges), np.int64), np.arange(len(ranges)), np.zeros(len(ranges), np.int64)
    while len(going):
        # Rows that have arrived stay where they are; sorting them out pays only now and then.
        for _ in range(4):
            before, step = node, nodes.take(node)
            node = (step >> 16) + (values.take(first + (step >> 8 & 255)) > (step & 255))
        moved = node != before
        ends[going[~moved]] = node[~moved]
        going, first, node = going[moved], first[moved], node[moved]
    return ends


class Top:
    """The upper nodes of a tree. ``wide`` nodes still need a cut, ``roots`` a piece; both map
    a node to its depth."""

    def __init__(self, inputs: int, wide: bool):
        self.inputs, self.cuts, self.children, self.gains = [-1], [0.0], [-1], [0.0] * inputs
        self.wide, self.roots = ({0: 0}, {}) if wide else ({}, {0: 0})

    def arrays(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return np.array(self.inputs, np.int8), np.array(self.cuts, np.float32), np.array(self.children, np.int32)

    def cut(self, node: int, by: int, cut: float, gain: float, sizes: tuple[int, int], max_depth: int) -> None:
        depth = self.wide.pop(node) + 1
        self.inputs[node], self.cuts[node], self.children[node] = by, cut, len(self.inputs)
        if by < 0:
            return
        self.gains[by] += gain
        for n in sizes:
            (self.wide if n > ROWS_HELD and depth < max_depth else self.roots)[len(self.inputs)] = depth
            self.inputs.append(-1), self.cuts.append(0.0), self.children.append(-1)


def _packs(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Numbers, labels and ranges of the rows, some thousands at a time."""
    for batch in batches:
        for numbers, rows in zip(*batch.columns):
            rows = np.frombuffer(rows.as_buffer(), np.uint8).reshape(-1, width + 1)
            yield np.frombuffer(numbers.as_buffer(), np.int64), rows[:, 0], rows[:, 1:]


def _cut_wide_nodes(packs: DataFrame, tops: list[Top], width: int, max_depth: int, seed: int) -> None:
    """Cut every wide node of all trees once, by counts that tasks take of their rows."""
    wide = [(tree, top.arrays(), sorted(top.wide)) for tree, top in enumerate(tops) if top.wide]

    def chosen(tree: int, node: int) -> np.ndarray:
        return some_inputs(np.random.default_rng([seed % (1 << 64), tree, node]), 1, width)[0]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = defaultdict(int)
        for numbers, ones, ranges in _packs(batches, width):
            for tree, arrays, nodes in wide:
                drawn, at = times_drawn(numbers, seed, tree), leaves(ranges, *arrays)
                for node in nodes:
                    here = at == node
                    label = ones[here].astype(np.int64)
                    counts[tree, node] += np.stack([np.bincount((label * BINS) + ranges[here, i], drawn[here], 2 * BINS) for i in chosen(tree, node)])
        if counts:
            trees, nodes = zip(*counts)
            yield pa.RecordBatch.from_arrays([pa.array(trees, pa.int32()), pa.array(nodes, pa.int32()), pa.array([c.tobytes() for c in counts.values()])],
                                             ["tree", "node", "counts"])

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        tree, node = int(group["tree"].iloc[0]), int(group["node"].iloc[0])
        counts = sum(np.frombuffer(c).reshape(-1, 2, BINS) for c in group["counts"])
        cuts, gains = best_cuts(counts.sum(axis=1), counts[:, 1])
        i = int(gains.argmax())
        n, left = counts[i].sum(), counts[i, :, : cuts[i] + 1].sum()
        if gains[i] <= 1e-9:
            return pd.DataFrame([(tree, node, -1, counts[i, 1].sum() / max(n, 1), 0.0, 0, 0)])
        return pd.DataFrame([(tree, node, int(chosen(tree, node)[i]), float(cuts[i]), gains[i], int(left), int(n - left))])

    counted = packs.mapInArrow(count, "tree int, node int, counts binary").groupBy("tree", "node")
    found = counted.applyInPandas(choose, "tree int, node int, by int, cut double, gain double, lower long, upper long")
    for r in found.orderBy("tree", "node").collect():
        tops[r["tree"]].cut(r["node"], r["by"], r["cut"], r["gain"], (r["lower"], r["upper"]), max_depth)


def grow_forest(rows: DataFrame, number: str, label: str, inputs: list[str], num_trees: int, max_depth: int, seed: int) -> ForestModel:
    """Fit ``num_trees`` trees to rows numbered from 0, with a label of 0 or 1."""
    spark, width = rows.sparkSession, len(inputs)
    n = rows.count()
    few = rows.where(F.col(number) % max(1, math.ceil(n / ROWS_FOR_BINS)) == 0).select(*inputs).toPandas()
    limits = [range_limits(few[name].to_numpy(float)) for name in inputs]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, ones, *values = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
            packed = np.column_stack([ones.astype(np.uint8), to_ranges(values, limits)])
            yield pa.RecordBatch.from_arrays([pa.array([numbers.astype(np.int64).tobytes()]), pa.array([packed.tobytes()])], ["numbers", "rows"])

    packs = checkpointed(rows.select(number, label, *inputs).mapInArrow(pack, "numbers binary, rows binary"))
    tops = [Top(width, n > ROWS_HELD and max_depth > 0) for _ in range(num_trees)]
    while any(top.wide for top in tops):
        _cut_wide_nodes(packs, tops, width, max_depth, seed)
    rooted = [(tree, top.arrays(), top.roots) for tree, top in enumerate(tops)]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for numbers, ones, ranges in _packs(batches, width):
            for tree, arrays, roots in rooted:
                drawn = times_drawn(numbers, seed, tree)
                at = np.where(drawn > 0, leaves(ranges, *arrays), -1)
                held = np.column_stack([drawn, ones, ranges])
                found = [(root, depth, held[at == root].tobytes()) for root, depth in roots.items()]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array([tree] * len(found), pa.int32()), *map(pa.array, zip(*found))], ["tree", "root", "depth", "rows"])

    def grow_piece(group: pd.DataFrame) -> pd.DataFrame:
        tree, root, depth = (int(group[c].iloc[0]) for c in ("tree", "root", "depth"))
        held = np.frombuffer(b"".join(group["rows"]), np.uint8).reshape(-1, width + 2)
        rng = np.random.default_rng([seed % (1 << 64), tree, root, 1])
        return pd.DataFrame([{"tree": tree, "root": root, **grow(held[:, 2:], held[:, 1], held[:, 0], max_depth - depth, rng)}])

    pieces = packs.mapInArrow(deal, "tree int, root long, depth long, rows binary").groupBy("tree", "root").applyInPandas(grow_piece, TREES_SCHEMA)
    upper = spark.createDataFrame([(tree, TOP, top.inputs, top.cuts, top.children, top.gains) for tree, top in enumerate(tops)], TREES_SCHEMA)
    folder = new_work_dir(spark, "trees")
    _write_trees(pieces.unionByName(upper), folder)
    return ForestModel(inputCols=inputs, maxDepth=max_depth, limits=limits)._with_trees(folder)


def _write_trees(trees: DataFrame, folder: str) -> None:
    """Each tree's pieces in one file, its top first."""
    trees.repartitionById(FILES, F.col("tree") % FILES).sortWithinPartitions("tree", "root").write.parquet(folder)


def _score_file(path: str, ranges: np.ndarray, votes: np.ndarray) -> int:
    """Add the votes of one file's trees for every row; return how many trees there are."""
    trees, at = 0, np.zeros(len(ranges), np.int32)
    for batch in pq.ParquetFile(path).iter_batches(1, columns=["tree", "root", "inputs", "cuts", "children"]):
        root = batch.column(1)[0].as_py()
        inputs, cuts, children = (batch.column(i).flatten().to_numpy(zero_copy_only=False) for i in (2, 3, 4))
        nodes = steps(inputs, cuts, children)
        for start in range(0, len(ranges), BLOCK):
            block = slice(start, start + BLOCK)
            if root == TOP:
                at[block] = walk(ranges[block], nodes)
                votes[block] += cuts[at[block]]  # 0 where a piece follows
            else:
                here = np.flatnonzero(at[block] == root)
                votes[start + here] += cuts[walk(ranges[start + here], nodes)]
        trees += root == TOP
    return trees


class ForestModel(Model, HasInputCols, HasPredictionCol, MLReadable, MLWritable):
    """A fitted forest. It predicts 1 where the trees' mean share of label 1 is over half."""

    maxDepth = Param(Params._dummy(), "maxDepth", "greatest depth of a tree", TypeConverters.toInt)
    limits = Param(Params._dummy(), "limits", "limits between the ranges of each input")

    @keyword_only
    def __init__(self, *, inputCols=None, predictionCol="prediction", maxDepth=None, limits=None):
        super().__init__()
        self._set(**self._input_kwargs)
        self.folder: str | None = None
        self._names: list[str] | None = None

    def setPredictionCol(self, value: str) -> ForestModel:
        return self._set(predictionCol=value)

    def _with_trees(self, folder: str) -> ForestModel:
        self.folder = folder
        return self

    def trees(self, spark: SparkSession | None = None) -> DataFrame:
        return (spark or SparkSession.active()).read.schema(TREES_SCHEMA).parquet(self.folder)

    def importances(self, spark: SparkSession | None = None) -> list[float]:
        """Each input's share of all that cuts gained, every tree that has any counting alike."""
        gained = self.trees(spark).select("tree", F.posexplode("gains").alias("input", "gain")).groupBy("tree", "input").agg(F.sum("gain").alias("gain"))
        table = gained.toPandas().pivot(index="tree", columns="input", values="gain").sort_index().to_numpy()
        shares = (table / np.maximum(table.sum(axis=1, keepdims=True), 1e-300)).sum(axis=0)
        return (shares / max(shares.sum(), 1e-300)).tolist()

    @property
    def toDebugString(self) -> str:
        """All nodes as text; for small forests."""
        rows = self.trees().orderBy("tree", "root").collect()
        return "\n".join([f"{self.uid}: depth {self.getOrDefault('maxDepth')}", *map(str, rows)])

    def _shared_files(self, spark: SparkSession) -> list[str]:
        """Names of the files of trees, which every executor fetches once."""
        if self._names is None:
            files = sorted(r[0] for r in self.trees(spark).select(F.input_file_name()).distinct().collect())
            for file in files:
                spark.sparkContext.addFile(file)
            self._names = [file.rsplit("/", 1)[1] for file in files]
        return self._names

    def _transform(self, dataset: DataFrame) -> DataFrame:
        limits, names = self.getOrDefault("limits"), self._shared_files(dataset.sparkSession)

        def scored(ranges: np.ndarray) -> pd.Series:
            votes = np.zeros(len(ranges))
            trees = sum(_score_file(SparkFiles.get(name), ranges, votes) for name in names)
            return pd.Series((votes > trees / 2).astype(float))

        @F.pandas_udf("double")
        def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
            held, n = [], 0
            for batch in batches:
                held.append(to_ranges([batch[c].to_numpy(float) for c in batch], limits))
                n += len(batch)
                if n >= ROWS_SCORED:
                    yield scored(np.concatenate(held))
                    held, n = [], 0
            if n:
                yield scored(np.concatenate(held))

        return dataset.withColumn(self.getPredictionCol(), predict(F.struct(*self.getInputCols())))

    def write(self) -> ForestWriter:
        return ForestWriter(self)

    @classmethod
    def read(cls) -> ForestReader:
        return ForestReader(cls)


class ForestWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        _write_trees(self.instance.trees(self.sparkSession), f"{path}/trees")


class ForestReader(DefaultParamsReader):
    def load(self, path: str) -> ForestModel:
        return super().load(path)._with_trees(f"{path}/trees")
