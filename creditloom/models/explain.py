"""Feature attribution for random forest scores.

Each split on a loan's decision path changes the default rate, and that change is attributed to
the split feature. Averaged over the trees, these contributions sum exactly to the loan's predicted
probability minus the forest's base probability.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    array_sort,
    arrays_zip,
    col,
    lit,
    posexplode_outer,
    struct,
    transform,
)

from creditloom.functions.columns import column
from creditloom.functions.kernels import TreeNodes, path_contributions
from creditloom.models.forest import ForestModel
from creditloom.models.risk_model import CLASSIFIER_FOLDER, PROBABILITY, RiskModel
from creditloom.models.vectors import input_array, input_names
from creditloom.operators.indicators import indicators_by_category
from creditloom.policy import LOAN_KEY
from creditloom.sources.files import join_path
from creditloom.sources.workspace import materialize

# Trees are broadcast in batches of about this many nodes (50 bytes each), with one pass per batch.
NODES_PER_PASS = 1_000_000


def _iter_tree_batches(
    spark: SparkSession, model: RiskModel, model_dir: str, nodes_per_pass: int
) -> Iterator[TreeNodes]:
    """Read a saved forest's node table in batches of complete trees."""
    if not isinstance(model.classifier, ForestModel):
        raise ValueError(
            f"Only a forest's scores can be explained, and {model_dir} holds none"
        )
    nodes_df = spark.read.parquet(join_path(model_dir, CLASSIFIER_FOLDER, "data"))
    tree_sizes = [
        size for _, size in sorted(nodes_df.groupBy("treeID").count().collect())
    ]
    batch_ids = (np.cumsum(tree_sizes) - tree_sizes) // nodes_per_pass
    for batch_id in np.unique(batch_ids):
        tree_ids = np.flatnonzero(batch_ids == batch_id).tolist()
        yield _load_nodes(
            nodes_df.filter(col("treeID").between(tree_ids[0], tree_ids[-1])), model
        )


def _load_nodes(nodes_df: DataFrame, model: RiskModel) -> TreeNodes:
    """Collect the node table into flat arrays.

    Saved node IDs restart at 0 in each tree. Splits on indicators become category code checks.
    """
    nodes = (
        nodes_df.select("treeID", "nodeData.*")
        .selectExpr(
            "treeID",
            "id",
            "greatest(split.featureIndex, 0) AS feature",
            "coalesce(get(split.leftCategoriesOrThreshold, 0), 0) AS threshold",
            "greatest(leftChild - id, 0) AS to_left",
            "greatest(rightChild - id, 0) AS to_right",
            "impurityStats[0] + impurityStats[1] AS weight",
            "coalesce(try_divide(impurityStats[1], weight), 0) AS share",
        )
        .toArrow()
        .sort_by([("treeID", "ascending"), ("id", "ascending")])
    )
    input_cols = input_names(model.features)
    categories = indicators_by_category(model.features)
    codes = {
        f: code for group in categories.values() for code, f in enumerate(group, 1)
    }
    feature_lookup = np.array(
        [(input_cols.index(f.source), codes.get(f, 0)) for f in model.features]
    )
    input_index, code = np.ascontiguousarray(
        feature_lookup[nodes["feature"].to_numpy()].T
    )
    indices = np.arange(len(nodes))
    return TreeNodes(
        roots=indices[nodes["id"].to_numpy() == 0],
        feature=input_index,
        threshold=np.where(code, code - 1, nodes["threshold"].to_numpy()),
        ceiling=np.where(code, code, np.inf),
        left=indices + nodes["to_left"].to_numpy(),
        right=indices + nodes["to_right"].to_numpy(),
        default_share=nodes["share"].to_numpy() / model.classifier.getNumTrees,
        depth=model.classifier.getMaxDepth(),
    )


def _add_contributions(df: DataFrame, nodes: TreeNodes) -> DataFrame:
    """Add one tree batch's contributions for the inputs in ``numbers`` to the ``credits`` column."""
    broadcast_nodes = df.sparkSession.sparkContext.broadcast(tuple(nodes))

    def accumulate_contributions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            vectors = batch["numbers"].flatten().to_numpy().reshape(len(batch), -1)
            contributions = path_contributions(
                TreeNodes(*broadcast_nodes.value), vectors
            ).ravel()
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * vectors.shape[1]
            totals = pa.ListArray.from_arrays(
                offsets, contributions + batch["credits"].flatten()
            )
            yield batch.drop_columns("credits").append_column("credits", totals)

    return df.mapInArrow(accumulate_contributions, df.schema.toDDL())


def score_contributions(
    loans: DataFrame,
    model_dir: str,
    key_col: str = LOAN_KEY,
    nodes_per_pass: int = NODES_PER_PASS,
) -> DataFrame:
    """Compute per-input contributions for each scorable raw loan using the forest in ``model_dir``.

    Returns the key, ``probability``, ``base_probability`` and ``contributions``, which holds each
    input's ``feature`` name, its ``value`` as a string (null if it was imputed) and its
    ``contribution``. The indicators of a categorical column count as one input.
    """
    spark = loans.sparkSession
    model = RiskModel.load(spark, model_dir)
    input_cols = input_names(model.features)
    raw_cols = [name for name in input_cols if name in loans.columns]
    raw_df = loans.withColumn("_raw", struct(*map(column, raw_cols)))
    values = (
        col("_raw")[name] if name in raw_cols else column(name) for name in input_cols
    )
    scored_df = (
        model.score_features(model.encode(raw_df))
        .filter("scorable")
        .select(
            key_col,
            PROBABILITY,
            array(*(value.cast("string") for value in values)).alias("texts"),
            input_array(model.features).alias("numbers"),
            array_repeat(lit(0.0), len(input_cols)).alias("credits"),
        )
    )
    base_rate = 0.0
    for pass_index, nodes in enumerate(
        _iter_tree_batches(spark, model, model_dir, nodes_per_pass)
    ):
        scored_df = _add_contributions(
            materialize(scored_df) if pass_index else scored_df, nodes
        )
        base_rate += float(nodes.default_share[nodes.roots].sum())

    contributions = arrays_zip(
        lit(input_cols).alias("feature"),
        col("texts").alias("value"),
        col("credits").alias("contribution"),
    )
    base_probability = lit(base_rate).alias("base_probability")
    return scored_df.select(
        key_col, PROBABILITY, base_probability, contributions.alias("contributions")
    )


def top_reasons(contributions_df: DataFrame, max_reasons: int = 4) -> DataFrame:
    """Return each loan's largest positive contributions, one per row, ranked from 1.

    A loan with no positive contributions gets a single row with a null reason.
    """
    positive = F.filter("contributions", lambda entry: entry["contribution"] > 0)
    ranked = array_sort(
        transform(
            positive,
            lambda entry: struct(-entry["contribution"], entry.alias("reason")),
        )
    )
    passthrough_cols = [
        name for name in contributions_df.columns if name != "contributions"
    ]
    exploded_df = contributions_df.select(
        *passthrough_cols, posexplode_outer(F.slice(ranked, 1, max_reasons))
    )
    position = (col("pos") + 1).cast("bigint")
    return exploded_df.select(
        *passthrough_cols, position.alias("position"), "col.reason.*"
    )
