"""MLlib estimators for the loan default models, with all key hyperparameters set explicitly."""

from pyspark.ml import Estimator
from pyspark.ml.classification import GBTClassifier, LogisticRegression

from creditloom.models.forest import Forest
from creditloom.policy import LABEL, SEED

VECTOR_COL = "_vector"
WEIGHT_COL = "_weight"

_COLUMN_PARAMS = {"featuresCol": VECTOR_COL, "labelCol": LABEL, "weightCol": WEIGHT_COL}


def get_estimator_params(estimator: Estimator) -> dict[str, object]:
    """Return all of an estimator's parameters by name, including defaults."""
    return {param.name: value for param, value in estimator.extractParamMap().items()}


def random_forest(
    trees: int = 200, max_depth: int = 10, min_leaf_rows: int = 1, seed: int = SEED
) -> Forest:
    """Build a bootstrapped Gini random forest that samples sqrt(n_features) at each split.

    Each level of depth adds a pass and doubles the shuffled split statistics. MLlib allows depths
    up to 30; :func:`~creditloom.models.selection.tune_forest` compares them on a loan portfolio.
    """
    return Forest(
        numTrees=trees,
        maxDepth=max_depth,
        minInstancesPerNode=min_leaf_rows,
        impurity="gini",
        bootstrap=True,
        featureSubsetStrategy="sqrt",
        maxBins=32,
        # Cache each row's node ID to avoid traversing from the root on every pass.
        cacheNodeIds=True,
        seed=seed,
        **_COLUMN_PARAMS,
    )


def boosted_trees(
    trees: int = 80, max_depth: int = 2, learning_rate: float = 0.2, seed: int = SEED
) -> GBTClassifier:
    """Build a GBT classifier; tune it with :func:`~creditloom.models.selection.tune_boosting`."""
    return GBTClassifier(
        maxIter=trees,
        maxDepth=max_depth,
        stepSize=learning_rate,
        seed=seed,
        **_COLUMN_PARAMS,
    )


def logistic_regression(
    penalty: float = 0.005, standardize: bool = True, tolerance: float = 1e-6
) -> LogisticRegression:
    """Build an L2 logistic regression that minimizes mean log loss + ``penalty * sum(w ** 2)``."""
    return LogisticRegression(
        regParam=2 * penalty,
        elasticNetParam=0.0,
        standardization=standardize,
        family="binomial",
        tol=tolerance,
        maxIter=1000,
        **_COLUMN_PARAMS,
    )
