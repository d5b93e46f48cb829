"""Level-wise random forest training for large datasets, one level of all trees per Spark job.

MLlib's trainer caches a bootstrap count and a node ID for every row and tree, which at 200 trees is
about 2 kB per row and quickly exhausts executor memory. Here each row is stored as one byte per
feature plus a hash, from which every tree's bootstrap sample is derived. Tasks aggregate their rows
into histograms, which are grouped by tree to select the splits. Counts are integers, so the result
is independent of partitioning.

Forests that differ only in depth and leaf size are trained together, and their trees share
histograms for as long as their splits are identical.
"""

import json
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, xxhash64

from creditloom.concurrency import run_concurrently
from creditloom.functions.split_counts import (
    Frontier,
    find_best_splits,
    binned,
    gini,
    build_histograms,
)
from creditloom.models.forest import Forest, ForestModel
from creditloom.policy import LABEL, LOAN_KEY
from creditloom.sources.files import join_path
from creditloom.sources.tables import create_small_dataframe
from creditloom.sources.workspace import materialize, resolve_output_folder

# Approximate upper bound on the bytes of binned rows per task.
TASK_BYTES = 64 * 2**20

# As in MLlib, bin edges come from a sample of about this many rows. Histograms use every row.
_BINNING_SAMPLE_ROWS = 10_000

# Binning uses dense arrays; wider inputs fall back to MLlib, which supports sparse vectors.
_MAX_FEATURES = 1_024

_FEATURE_SUBSET_STRATEGIES = {"sqrt": math.sqrt, "all": float}
_BLOCK_SCHEMA = "lots binary, labels binary, bins binary"
_SPLIT_SCHEMA = "tree long, node long, feature long, cut long, gain double, sides array<long>, leaf_rows long"
_NODE_SCHEMA = (
    "treeID int, id int, prediction double, impurity double, impurityStats array<double>, "
    "rawCount long, gain double, leftChild int, rightChild int, featureIndex int, "
    "leftCategoriesOrThreshold array<double>"
)
_MLLIB_PACKAGE = "org.apache.spark.ml.classification"


@dataclass(slots=True)
class _Node:
    """A tree node. ``rows`` is its row count and ``classes`` holds its weighted class counts."""

    rows: int = 0
    classes: list[float] | None = None
    impurity: float = 0.0
    gain: float = -1.0
    feature: int = -1
    cut: int = 0
    children: tuple["_Node", ...] = ()

    @property
    def prediction(self) -> float:
        return float(self.classes[1] > self.classes[0])

    def prune(self) -> None:
        """Collapse splits whose two leaves predict the same class, as MLlib does."""
        for child in self.children:
            child.prune()
        if self.children:
            left, right = self.children
            if (
                not (left.children or right.children)
                and left.prediction == right.prediction
            ):
                self.gain, self.feature, self.children = -1.0, -1, ()


class _TreeBuilder:
    """Training state for a single tree, including its own random number generator."""

    def __init__(self, forest: Forest, tree_id: int):
        self.number = tree_id
        self.depth = forest.getMaxDepth()
        self.leaf_rows = forest.getMinInstancesPerNode()
        self.draw = np.random.default_rng([forest.getSeed() % 2**64, tree_id])
        self.salt = (
            2 * int(self.draw.integers(2**63)) + 1 if forest.getBootstrap() else None
        )
        self.root = _Node()
        self.open = [self.root]
        self.route: list[np.ndarray] = []

    @property
    def is_growing(self) -> bool:
        return bool(self.open) and len(self.route) < self.depth

    @property
    def history(self) -> tuple:
        """Grouping key for trees with identical samples and splits, which can share histograms."""
        return self.number, *(level.tobytes() for level in self.route)

    def frontier(self, features: int, subset_size: int) -> Frontier:
        """Sample the candidate features for each open node."""
        shuffled = self.draw.random((len(self.open), features)).argsort(axis=1)
        return Frontier(
            self.number,
            self.salt,
            self.route,
            shuffled[:, :subset_size].astype(np.int16),
        )

    def split(self, splits: pa.Table, weights: np.ndarray) -> None:
        """Split open nodes with positive gain; their impure children become the next open nodes."""
        child_counts = (
            splits["sides"].combine_chunks().flatten().to_numpy().reshape(-1, 2, 2)
        )
        counts = np.concatenate(
            [child_counts.sum(axis=1, keepdims=True), child_counts], axis=1
        )
        stats = (counts.sum(axis=2), counts * weights, gini(counts * weights))
        split_columns = (
            splits[name].to_pylist() for name in ("gain", "feature", "cut")
        )
        parents, self.open, level = self.open, [], np.zeros((len(splits), 4), np.int16)
        for node, route_entry, gain, feature, cut, *node_stats in zip(
            parents,
            level,
            *split_columns,
            *(stat.tolist() for stat in stats),
            strict=True,
        ):
            (node.rows, node.classes, node.impurity), *child_stats = zip(*node_stats)
            if gain > 0:
                node.gain, node.feature, node.cut = gain, feature, cut
                node.children = tuple(_Node(*values) for values in child_stats)
                route_entry[:] = (
                    feature,
                    cut,
                    *(child.impurity > 0 for child in node.children),
                )
                self.open += (child for child in node.children if child.impurity > 0)
        self.route = [*self.route, level]

    def node_rows(self, thresholds: list[np.ndarray]) -> list[tuple]:
        """Prune the tree and return it as ``_NODE_SCHEMA`` rows with breadth-first node IDs."""
        self.root.prune()
        nodes, rows = [self.root], []
        for node_id, node in enumerate(nodes):
            child_ids, threshold = (-1, -1), []
            if node.children:
                child_ids = len(nodes), len(nodes) + 1
                threshold = [float(thresholds[node.feature][node.cut])]
                nodes += node.children
            stats = (node.prediction, node.impurity, node.classes, node.rows, node.gain)
            rows.append(
                (self.number, node_id, *stats, *child_ids, node.feature, threshold)
            )
        return rows


def is_supported_forest(forest: Estimator, features: int) -> bool:
    """Return whether the estimator is a forest whose settings :func:`train_forests` supports."""
    return (
        isinstance(forest, Forest)
        and features <= _MAX_FEATURES
        and forest.getImpurity() == "gini"
        and forest.getFeatureSubsetStrategy() in _FEATURE_SUBSET_STRATEGIES
        and forest.getMaxBins() <= 128
        and forest.getMaxDepth() > 0
        and forest.getSubsamplingRate() == 1
        and forest.getMinInfoGain() == forest.getMinWeightFractionPerNode() == 0
    )


def can_train_together(forests: Sequence[Forest]) -> bool:
    """Return whether the forests share their seed, bootstrap, bin and feature subset settings."""
    settings = {
        (
            forest.getSeed(),
            forest.getBootstrap(),
            forest.getMaxBins(),
            forest.getFeatureSubsetStrategy(),
        )
        for forest in forests
    }
    return len(settings) == 1


def train_forests(
    forests: Sequence[Forest],
    rows: DataFrame,
    size: int,
    features: int,
    class_weights: Mapping[int, float],
) -> list[ForestModel]:
    """Fit forests on ``size`` rows of a key, a label and a ``features``-long ``numbers`` array.

    The forests must satisfy :func:`can_train_together`. Results match training each separately.
    """
    forest = forests[0]
    spark = rows.sparkSession
    weights = np.array([class_weights[0], class_weights[1]])
    row_hash = xxhash64(
        lit("bootstrap"), lit(forest.getSeed()), LOAN_KEY, LABEL, "numbers"
    )
    hashed_df = rows.select(
        row_hash.alias("lot"), col(LABEL).cast("byte").alias("label"), "numbers"
    )
    thresholds = _find_split_thresholds(hashed_df, size, features, forest.getMaxBins())
    bins_per_feature = np.array([len(edges) + 1 for edges in thresholds])
    blocks = _build_binned_blocks(hashed_df, size, thresholds)

    subset_size = math.ceil(
        _FEATURE_SUBSET_STRATEGIES[forest.getFeatureSubsetStrategy()](features)
    )
    builders = [
        [_TreeBuilder(rf, tree_id) for tree_id in range(rf.getNumTrees())]
        for rf in forests
    ]
    while active_trees := [
        tree for trees in builders for tree in trees if tree.is_growing
    ]:
        groups: dict[tuple, list[_TreeBuilder]] = {}
        for tree in active_trees:
            groups.setdefault(tree.history, []).append(tree)
        indexed_trees = [
            (i, tree) for i, trees in enumerate(groups.values()) for tree in trees
        ]
        # Advance every tree's RNG so it can continue independently once its splits diverge.
        frontiers = {
            i: tree.frontier(features, subset_size)._replace(tree=i)
            for i, tree in indexed_trees
        }
        leaf_sizes = [{tree.leaf_rows for tree in trees} for trees in groups.values()]
        splits = _level(blocks, frontiers, bins_per_feature, weights, leaf_sizes)
        for group_id, tree in indexed_trees:
            tree.split(splits[group_id, tree.leaf_rows], weights)
    conversions = (
        partial(_to_mllib_model, spark, *pair, thresholds)
        for pair in zip(forests, builders)
    )
    return run_concurrently(spark, conversions)


def _find_split_thresholds(
    hashed_df: DataFrame, size: int, features: int, bins: int
) -> list[np.ndarray]:
    """Return candidate thresholds per feature, using quantiles for high-cardinality features."""
    sample_interval = max(1, size // max(_BINNING_SAMPLE_ROWS, bins**2))
    sample = (
        hashed_df.filter(col("lot") % sample_interval == 0)
        .distinct()
        .toArrow()["numbers"]
    )
    thresholds = []
    for feature in sample.combine_chunks().flatten().to_numpy().reshape(-1, features).T:
        values, counts = np.unique(feature, return_counts=True)
        cuts = np.arange(len(values) - 1)
        if len(values) > bins:
            cuts = _equal_frequency_cuts(counts.cumsum(), bins)
        # There is no midpoint next to infinity or between adjacent doubles, so use the lower value.
        midpoints = values[cuts] / 2 + values[cuts + 1] / 2
        thresholds.append(
            np.where(midpoints < values[cuts + 1], midpoints, values[cuts])
        )
    return thresholds


def _equal_frequency_cuts(cum_counts: np.ndarray, bins: int) -> np.ndarray:
    """Return cut indices that give each bin a roughly equal share of the remaining rows."""
    cuts, start, assigned = [], 0, 0
    while len(cuts) < bins - 1 and start < len(cum_counts) - 1:
        target = assigned + (cum_counts[-1] - assigned) / (bins - len(cuts))
        cuts.append(start + np.abs(cum_counts[start:-1] - target).argmin())
        start = cuts[-1] + 1
        assigned = cum_counts[cuts[-1]]
    return np.array(cuts)


def _build_binned_blocks(
    hashed_df: DataFrame, size: int, thresholds: list[np.ndarray]
) -> DataFrame:
    """Hash-partition the rows over a multiple of the core count, then bin and materialize them."""
    cores = hashed_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = cores * math.ceil(
        size * (len(thresholds) + 9) / (cores * TASK_BYTES)
    )
    partitioned_df = hashed_df.repartition(num_partitions, "lot")
    return materialize(
        partitioned_df.mapInArrow(partial(binned, thresholds), _BLOCK_SCHEMA)
    )


def _level(
    blocks: DataFrame,
    frontiers: dict[int, Frontier],
    widths: np.ndarray,
    weights: np.ndarray,
    leaf_sizes: Sequence[set[int]],
) -> dict[tuple[int, int], pa.Table]:
    """Find the open nodes' best splits in one pass, keyed by frontier ID and minimum leaf size."""
    frontiers_bc = blocks.sparkSession.sparkContext.broadcast(
        {frontier_id: tuple(frontier) for frontier_id, frontier in frontiers.items()}
    )

    def compute_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return build_histograms(
            [Frontier(*fields) for fields in frontiers_bc.value.values()],
            widths,
            batches,
        )

    def select_splits(histograms: pa.Table) -> pa.Table:
        frontier = Frontier(*frontiers_bc.value[histograms["tree"][0].as_py()])
        tables = []
        for leaf_size in leaf_sizes[frontier.tree]:
            best = find_best_splits(frontier, widths, weights, leaf_size, histograms)
            tables.append(
                best.append_column("leaf_rows", pa.repeat(leaf_size, len(best)))
            )
        return pa.concat_tables(tables)

    histograms_df = blocks.mapInArrow(compute_histograms, "tree long, counts binary")
    by_tree = histograms_df.repartition(blocks.rdd.getNumPartitions(), "tree").groupBy(
        "tree"
    )
    splits = by_tree.applyInArrow(select_splits, _SPLIT_SCHEMA).toArrow()
    frontiers_bc.destroy()
    splits = splits.sort_by(
        [(name, "ascending") for name in ("tree", "leaf_rows", "node")]
    )
    best_splits = {}
    for frontier_id, frontier in sorted(frontiers.items()):
        num_nodes = len(frontier.tried)
        for leaf_size in sorted(leaf_sizes[frontier_id]):
            best_splits[frontier_id, leaf_size], splits = (
                splits[:num_nodes],
                splits[num_nodes:],
            )
    return best_splits


def _to_mllib_model(
    spark: SparkSession,
    forest: Forest,
    trees: list[_TreeBuilder],
    thresholds: list[np.ndarray],
) -> ForestModel:
    """Write the trees to a new working folder in MLlib's format and load them as a model."""
    folder = resolve_output_folder(spark, None)

    def build_metadata(class_name: str, uid: str, param_map: dict) -> str:
        header = {
            "class": f"{_MLLIB_PACKAGE}.{class_name}",
            "timestamp": 0,
            "sparkVersion": spark.version,
        }
        shape = {
            "numFeatures": len(thresholds),
            "numClasses": 2,
            "numTrees": len(trees),
        }
        parameters = {"uid": uid, "paramMap": param_map, "defaultParamMap": {}}
        return json.dumps(header | shape | parameters)

    param_map = {param.name: value for param, value in forest.extractParamMap().items()}
    forest_metadata = build_metadata(
        "RandomForestClassificationModel", forest.uid, param_map
    )
    create_small_dataframe(spark, [[forest_metadata]], "value string").coalesce(
        1
    ).write.text(join_path(folder, "metadata"))
    tree_metadata = [
        (
            tree.number,
            build_metadata(
                "DecisionTreeClassificationModel", f"tree_{tree.number}", {}
            ),
            1.0,
        )
        for tree in trees
    ]
    trees_df = create_small_dataframe(
        spark, tree_metadata, "treeID int, metadata string, weights double"
    )
    trees_df.write.parquet(join_path(folder, "treesMetadata"))

    rows = (row for tree in trees for row in tree.node_rows(thresholds))
    nodes_df = create_small_dataframe(spark, rows, _NODE_SCHEMA)
    split = struct(*nodes_df.columns[-2:], lit(-1).alias("numCategories")).alias(
        "split"
    )
    node_data_df = nodes_df.select(
        "treeID", struct(*nodes_df.columns[1:-2], split).alias("nodeData")
    )
    node_data_df.write.parquet(join_path(folder, "data"))
    return ForestModel.load(folder)
