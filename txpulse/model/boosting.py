"""Gradient-boosted trees fitted on packed feature bins.

The method and its settings are those of Spark ML's ``GBTClassifier`` with logistic
loss, and the result is its ``GBTClassificationModel``.  The difference is the form of
the training rows: each feature value becomes the one-byte number of its bin, and some
ten thousand rows lie in one block of arrays.  A block takes 13 bytes a row with eight
features, so that a long history stays in memory for all rounds, and numpy adds up a
block's histograms at once.

Spark deals the blocks over the cluster.  For each level of a tree it adds up the
residuals of every node, feature and bin; the driver sees these sums only.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

# Bins of a feature at most: their numbers take one byte.
MOST_BINS = 256
# A block's count and residual sum of a bin share one exact float: residuals are whole
# multiples of 1 / STEPS, at most 4, and each row adds ONE_ROW.
BLOCK_ROWS, STEPS, ONE_ROW = 50_000, 2.0 ** 18, 2.0 ** 37
# Fewer rows than these are added up sooner than another task starts.
ROWS_PER_TASK = 200_000


@dataclass
class Block:
    """Training rows: bins by feature and row, labels -1 or 1 and the margins so far."""

    number: int
    bins: np.ndarray
    labels: np.ndarray
    margins: np.ndarray


@dataclass
class Tree:
    """A tree whose node ``n`` has the children ``2 * n`` and ``2 * n + 1``; the root is 1."""

    sums: dict[int, tuple[float, float]] = field(default_factory=dict)         # rows, residuals
    splits: dict[int, tuple[int, int, float]] = field(default_factory=dict)    # feature, last bin to the left, gain

    def value(self, node: int) -> float:
        rows, residuals = self.sums[node]
        return residuals / rows

    def nodes(self, bins: np.ndarray) -> np.ndarray:
        """The node that each row has reached."""
        at = np.ones(bins.shape[1], np.min_scalar_type(2 * max(self.splits, default=1) + 1))
        for node, (feature, last, _) in sorted(self.splits.items()):
            at += (at == node) * (bins[feature] > last).astype(at.dtype) + (at == node) * at.dtype.type(node)
        return at


def feature_cuts(rows: DataFrame, features: str, most_bins: int) -> list[np.ndarray]:
    """The greatest value of each bin but the last, by feature: a bin for every value if
    there are few enough, else bins of about equally many rows."""
    counts = rows.select(F.posexplode(vector_to_array(features)).alias("at", "value")).groupBy("at", "value").count()
    whole = Window.partitionBy("at")
    ordered = whole.orderBy("value")
    share = (F.sum("count").over(ordered) - 1) / F.sum("count").over(whole)
    number = F.when(F.count("*").over(whole) <= most_bins, F.row_number().over(ordered)).otherwise(F.floor(share * most_bins))
    ends = counts.withColumn("bin", number).groupBy("at", "bin").agg(F.max("value").alias("end")).groupBy("at").agg(
        F.sort_array(F.collect_list("end")).alias("ends"))
    return [np.array(r["ends"][:-1]) for r in ends.orderBy("at").collect()]


def _packed(cuts: list[np.ndarray], batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of bins and labels as blocks of bytes."""
    def block(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        bins, labels = (np.concatenate(p, axis=-1) for p in zip(*parts))
        return pa.RecordBatch.from_pydict({"bins": [bins.tobytes()], "labels": [labels.tobytes()]})

    parts, held = [], 0
    for batch in batches:
        for start in range(0, len(batch), BLOCK_ROWS):
            rows = batch.slice(start, BLOCK_ROWS)
            values = rows.column("values").flatten().to_numpy(zero_copy_only=False).reshape(len(rows), len(cuts))
            bins = np.stack([np.searchsorted(c, v) for c, v in zip(cuts, values.T)]).astype(np.uint8)
            labels = (2 * rows.column("label").to_numpy(zero_copy_only=False) - 1).astype(np.int8)
            if held + len(rows) > BLOCK_ROWS:
                yield block(parts)
                parts, held = [], 0
            parts.append((bins, labels))
            held += len(rows)
    if parts:
        yield block(parts)


def _block(row: Row) -> Block:
    labels = np.frombuffer(row["labels"], np.int8)
    bins = np.frombuffer(row["bins"], np.uint8).reshape(-1, len(labels))
    return Block(row["number"], bins, labels, np.zeros(len(labels), np.float32))


def _dealt_blocks(rows: DataFrame, features: str, label: str, cuts: list[np.ndarray]) -> RDD:
    """The rows as blocks in equal partitions, one for each core, or fewer if they are few."""
    packed = rows.select(vector_to_array(features).alias("values"), F.col(label).alias("label")).mapInArrow(
        partial(_packed, cuts), "bins binary, labels binary")
    parts = min(rows.sparkSession.sparkContext.defaultParallelism, 1 + rows.count() // ROWS_PER_TASK)
    return packed.withColumn("number", F.monotonically_increasing_id()).repartition(parts).rdd.map(_block)


def _node_sums(tree: Tree, nodes: list[int], boosted: bool, sampled: Callable[[Block], np.ndarray],
               blocks: Iterable[Block]) -> Iterator[np.ndarray]:
    """Rows and residuals (in steps) of a partition by feature, node and bin, for these ``nodes``."""
    places, total = np.full(2 * max(tree.splits, default=0) + 2, -1), None
    places[nodes] = np.arange(len(nodes)) * MOST_BINS
    for block in blocks:
        place = places[tree.nodes(block.bins)]
        rows = np.flatnonzero(sampled(block) & (place >= 0))
        place, residuals = place[rows], block.labels[rows].astype(np.float32)
        if boosted:
            residuals = 4 * residuals / (1 + np.exp(2 * residuals * block.margins[rows]))
        weights = np.rint(residuals * np.float32(STEPS)).astype(np.float64) + ONE_ROW
        both = np.stack([np.bincount(place + bins[rows], weights, len(nodes) * MOST_BINS) for bins in block.bins])
        counts = np.rint(both / ONE_ROW)
        sums = np.stack([counts, both - counts * ONE_ROW]).reshape(2, len(block.bins), len(nodes), MOST_BINS)
        total = sums if total is None else total + sums
    if total is not None:
        yield total


def _sampled(share: float, seed: tuple[int, int], block: Block) -> np.ndarray:
    """The rows that a round sees, the same ones for each level of its tree."""
    drawn = np.random.default_rng((*seed, block.number)).integers(0, 2 ** 16, len(block.labels), np.uint16)
    return drawn < share * 2 ** 16


def _boosted(tree: Tree, weight: float, block: Block) -> Block:
    """The block with the tree's predictions added to its margins."""
    values = np.zeros(2 * max(tree.splits, default=0) + 2, np.float32)
    for node in tree.sums.keys() - tree.splits.keys():
        values[node] = weight * tree.value(node)
    return Block(block.number, block.bins, block.labels, block.margins + values[tree.nodes(block.bins)])


def _split(tree: Tree, node: int, sums: np.ndarray, features: np.ndarray) -> None:
    """Split a node where the residuals' variance falls most, if it falls at all."""
    rows, residuals = tree.sums[node]
    left_rows, left = np.cumsum(sums[:, features], axis=-1)
    right_rows, right = rows - left_rows, residuals - left
    with np.errstate(divide="ignore", invalid="ignore"):
        gains = (left ** 2 / left_rows + right ** 2 / right_rows - residuals ** 2 / rows) / rows
    gains = np.where((left_rows > 0) & (right_rows > 0), gains, 0.0)
    i, last = np.unravel_index(np.argmax(gains), gains.shape)
    if gains[i, last] > 0:
        tree.splits[node] = int(features[i]), int(last), float(gains[i, last])
        tree.sums[2 * node] = float(left_rows[i, last]), float(left[i, last])
        tree.sums[2 * node + 1] = float(right_rows[i, last]), float(right[i, last])


def _grown(blocks: RDD, settings: GBTClassifier, number: int) -> Tree:
    """The tree of one round, level by level."""
    tree, draw = Tree(), np.random.default_rng((settings.getSeed(), number))
    sampled = partial(_sampled, settings.getSubsamplingRate(), (settings.getSeed(), number))
    # Many partitions are added up in groups first, so that the driver gets few sums.
    depth = 1 if blocks.getNumPartitions() <= 32 else 2
    counted, sums = [1], {}
    for level in range(settings.getMaxDepth()):
        found = blocks.mapPartitions(partial(_node_sums, tree, counted, number > 0, sampled)).treeReduce(np.add, depth)
        found[1] /= STEPS
        for i, node in enumerate(counted):
            sums[node] = found[:, :, i]
            if node > 1:
                sums[node ^ 1] = sums[node // 2] - sums[node]
        if level == 0:
            tree.sums[1] = tuple(float(s) for s in sums[1][:, 0].sum(axis=1))
        # Of two children only the smaller one is counted; the other has the rest of their parent.
        counted = []
        for node in sorted(n for n in tree.sums if n >= 2 ** level):
            _split(tree, node, sums[node], _drawn_features(settings, found.shape[1], draw))
            if node in tree.splits:
                counted.append(min(2 * node, 2 * node + 1, key=lambda child: tree.sums[child][0]))
        if not counted:
            break
    return tree


def _drawn_features(settings: GBTClassifier, features: int, draw: np.random.Generator) -> np.ndarray:
    strategy = settings.getFeatureSubsetStrategy()
    share = 1.0 if strategy in ("all", "auto") else float(strategy)
    size = math.ceil(share * features) if share <= 1 else min(int(share), features)
    return np.sort(draw.permutation(features)[:size])


def _spark_model(spark: SparkSession, settings: GBTClassifier, trees: list[Tree], cuts: list[np.ndarray]) -> GBTClassificationModel:
    """The trees as Spark ML's own model.  Nodes keep their rows and residuals, not the variance."""
    ml, new_array = spark._jvm.org.apache.spark.ml, spark.sparkContext._gateway.new_array
    leaf, inner, threshold = ml.tree.LeafNode, ml.tree.InternalNode, ml.tree.ContinuousSplit
    variance, double = spark._jvm.org.apache.spark.mllib.tree.impurity.VarianceCalculator, spark._jvm.double

    def doubles(values: list[float]):
        out = new_array(double, len(values))
        for i, value in enumerate(values):
            out[i] = value
        return out

    def node(tree: Tree, n: int):
        stats = variance(doubles([*tree.sums[n], math.nan]), int(tree.sums[n][0]))
        if n not in tree.splits:
            return leaf(tree.value(n), math.nan, stats)
        feature, last, gain = tree.splits[n]
        return inner(tree.value(n), math.nan, gain, node(tree, 2 * n), node(tree, 2 * n + 1),
                     threshold(feature, float(cuts[feature][last])), stats)

    members = new_array(ml.regression.DecisionTreeRegressionModel, len(trees))
    for i, tree in enumerate(trees):
        members[i] = ml.regression.DecisionTreeRegressionModel(f"{settings.uid}_tree_{i}", node(tree, 1), len(cuts))
    weights = doubles([1.0] + [settings.getStepSize()] * (len(trees) - 1))
    return settings._copyValues(GBTClassificationModel(
        ml.classification.GBTClassificationModel(settings.uid, members, weights, len(cuts), 2)))


def fit_boosted_trees(settings: GBTClassifier, rows: DataFrame) -> GBTClassificationModel:
    """Fit the model that ``settings`` describes on rows with a 0/1 label and a feature vector."""
    features = settings.getFeaturesCol()
    cuts = feature_cuts(rows, features, min(settings.getMaxBins(), MOST_BINS))
    if not cuts:
        raise ValueError("there are no rows to train on")
    blocks = _dealt_blocks(rows, features, settings.getLabelCol(), cuts).persist(StorageLevel.MEMORY_AND_DISK)
    trees: list[Tree] = []
    before = None
    for number in range(settings.getMaxIter()):
        trees.append(_grown(blocks, settings, number))
        if before is not None:
            before.unpersist()
        before, weight = blocks, settings.getStepSize() if number else 1.0
        blocks = blocks.map(partial(_boosted, trees[-1], weight)).persist(StorageLevel.MEMORY_AND_DISK)
        if (number + 1) % settings.getCheckpointInterval() == 0:
            blocks.checkpoint()
    before.unpersist()
    blocks.unpersist()
    return _spark_model(rows.sparkSession, settings, trees, cuts)
