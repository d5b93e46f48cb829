"""MLlib random forest classes that avoid eagerly creating a Python wrapper for each tree.

PySpark discovers a model's parameters by evaluating its attributes, including the cached ``trees``.
With 200 trees, this adds seconds to every fit or load. These classes fit, score and save exactly
like MLlib's, but wrap the trees lazily.
"""

import numpy as np
import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from creditloom.functions.kernels import forest_probabilities
from creditloom.sources.files import join_path


def _node_arrays(nodes_df: DataFrame) -> dict[str, np.ndarray]:
    """Convert a saved forest's node table to the layout :func:`forest_probabilities` expects."""
    table = (
        nodes_df.select("treeID", "nodeData.*")
        .selectExpr(
            "treeID",
            "id",
            "bigint(greatest(split.featureIndex, 0)) AS feature",
            "coalesce(get(split.leftCategoriesOrThreshold, 0), 0) AS threshold",
            "greatest(leftChild - id, 0) AS to_left",
            "greatest(rightChild - id, 0) AS to_right",
            "impurityStats[0] AS goods",
            "impurityStats[1] AS defaults",
        )
        .toArrow()
        .sort_by([("treeID", "ascending"), ("id", "ascending")])
    )
    _, ids, feature, threshold, left_offset, right_offset, goods, defaults = map(
        np.array, table.columns
    )
    indices = np.arange(len(table))
    totals = np.maximum(goods + defaults, np.finfo(float).tiny)
    return {
        "roots": 2 * indices[ids == 0],
        "feature": feature.repeat(2),
        "threshold": threshold.repeat(2),
        "onward": 2
        * np.column_stack([indices + left_offset, indices + right_offset]).ravel(),
        "share": np.column_stack([goods / totals, defaults / totals]).ravel(),
    }


class ForestModel(RandomForestClassificationModel):
    """A fitted random forest. :meth:`load` also populates ``nodes`` with flat node arrays."""

    nodes: dict[str, np.ndarray] | None = None

    @property
    def trees(self) -> list[DecisionTreeClassificationModel]:
        """The forest's trees."""
        return super().trees

    @classmethod
    def load(cls, path: str) -> "ForestModel":
        """Load a forest saved by MLlib."""
        reader = RandomForestClassificationModel.read()
        model = cls(reader._jread.load(path))
        model._transfer_params_from_java()
        model.nodes = _node_arrays(
            reader.sparkSession.read.parquet(join_path(path, "data"))
        )
        return model

    def probability_of(self, spark: SparkSession, features: Column) -> Column:
        """Return the class 1 probability for feature arrays, bitwise identical to ``transform``.

        MLlib deserializes the forest in every task and traverses it row by row. Scoring a whole
        batch against one tree at a time keeps that tree in the CPU cache.
        """
        broadcast_nodes = spark.sparkContext.broadcast(self.nodes)
        depth = self.getMaxDepth()

        @arrow_udf("double")
        def probability(batch: pa.Array) -> pa.Array:
            return forest_probabilities(broadcast_nodes.value, depth, batch)

        return probability(features)


class Forest(RandomForestClassifier):
    """Random forest estimator that produces a :class:`ForestModel`."""

    def _create_model(self, java_model: JavaObject) -> ForestModel:
        return ForestModel(java_model)
