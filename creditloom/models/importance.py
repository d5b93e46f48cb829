"""Impurity and permutation feature importance for fitted models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit, sequence

from creditloom.functions.columns import quoted, codegen_barrier
from creditloom.models.risk_model import PROBABILITY, RiskModel
from creditloom.models.vectors import input_array, input_names
from creditloom.operators.indicators import to_coded_layout
from creditloom.operators.metrics import roc_auc
from creditloom.operators.ordering import with_position
from creditloom.operators.splitting import split_hash
from creditloom.policy import LABEL, LOAN_KEY, SEED
from creditloom.sources.tables import create_small_dataframe
from creditloom.sources.workspace import materialize

_UNSHUFFLED = -1
_PERMUTATION_REPORT_SCHEMA = "feature string, test_rows bigint, baseline_auc double, shuffled_auc double, auc_drop double"


def impurity_importance(spark: SparkSession, model: RiskModel) -> DataFrame:
    """Rank features by their share of the decrease in Gini impurity, averaged over the trees."""
    importances = model.classifier.featureImportances.toArray().tolist()
    ranked = sorted(
        zip(model.features, importances), key=lambda pair: (-pair[1], pair[0].name)
    )
    rows = [
        (feature.name, importance, rank)
        for rank, (feature, importance) in enumerate(ranked, 1)
    ]
    return create_small_dataframe(
        spark, rows, "feature string, importance double, position bigint"
    )


def with_permuted_values(df: DataFrame, value_col: str, seed: int = SEED) -> DataFrame:
    """Add a ``donor`` column holding ``value_col`` randomly permuted across all rows.

    Rows are numbered in two independent random orders and joined on the row number.
    """

    def with_random_position(salt: str, *columns: str) -> DataFrame:
        hashed_df = df.select(*columns, split_hash(seed, salt).alias("_lot"))
        return with_position(hashed_df, [], ["_lot"]).select("position", *columns)

    permuted_df = with_random_position("donor", value_col).withColumnRenamed(
        value_col, "donor"
    )
    return (
        with_random_position("recipient", *df.columns)
        .join(permuted_df, "position")
        .drop("position")
    )


def permutation_importance(
    model: RiskModel, holdout_df: DataFrame, seed: int = SEED
) -> DataFrame:
    """Compute the drop in holdout ROC AUC when each input column is permuted.

    A categorical column's indicators are permuted together. All variants are scored in one pass.
    """
    spark = holdout_df.sparkSession
    input_cols = input_names(model.features)
    coded_df = to_coded_layout(holdout_df, model.features)
    vectors_df = coded_df.select(
        LOAN_KEY, LABEL, input_array(model.features).alias("own")
    )
    variant_exprs = (
        f"IF(_variant = {i}, donor[{i}], own[{i}]) AS {quoted(input_col)}"
        for i, input_col in enumerate(input_cols)
    )
    # Each row is about to be scored once per input, so partitions must not be coalesced by size.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    variants_df = (
        with_permuted_values(vectors_df, "own", seed)
        .repartition(num_partitions, LOAN_KEY)
        .withColumn(
            "_variant", explode(sequence(lit(_UNSHUFFLED), lit(len(input_cols) - 1)))
        )
        .select(codegen_barrier("_variant"), LABEL, *map(expr, variant_exprs))
    )
    scores_df = materialize(
        model.score_features(variants_df).select("_variant", LABEL, PROBABILITY)
    )
    results = {
        row["_variant"]: row
        for row in roc_auc(scores_df, PROBABILITY, ["_variant"]).collect()
    }

    test_rows = results[_UNSHUFFLED]["loans"]
    baseline_auc = results[_UNSHUFFLED]["roc_auc"]
    report_rows = []
    for variant, input_col in enumerate(input_cols):
        shuffled_auc = results[variant]["roc_auc"]
        auc_drop = None if baseline_auc is None else baseline_auc - shuffled_auc
        report_rows.append((input_col, test_rows, baseline_auc, shuffled_auc, auc_drop))
    return create_small_dataframe(spark, report_rows, _PERMUTATION_REPORT_SCHEMA)
