"""Assemble feature columns into one numeric vector per row."""

from collections.abc import Iterable, Sequence

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, pmod, zeroifnull

from creditloom.functions.columns import column, quoted, codegen_barrier
from creditloom.operators.indicators import (
    Feature,
    describe_features,
    indicators_by_category,
)
from creditloom.policy import LABEL, LOAN_KEY

# Vectors up to this length are dense, which trees read fastest. Longer ones are stored sparsely.
DENSE_FEATURES = 256


def model_features(encoded_df: DataFrame) -> list[Feature]:
    """Return the model's features in vector order, excluding the key and label columns."""
    return describe_features(encoded_df, exclude=[LOAN_KEY, LABEL])


def input_names(features: Sequence[Feature]) -> list[str]:
    """Return the features' distinct source columns in the coded layout, preserving order."""
    return list(dict.fromkeys(feature.source for feature in features))


def _double_array(expressions: Iterable[str]) -> Column:
    values = (
        f"coalesce(double({expression}), double('NaN'))" for expression in expressions
    )
    return expr(f"array({', '.join(values)})")


def input_array(features: Sequence[Feature]) -> Column:
    """Build an array of doubles from numeric values and category codes; nulls become NaN."""
    return _double_array(map(quoted, input_names(features)))


def feature_array(features: Sequence[Feature]) -> Column:
    """Build an array of doubles from a coded row's features, one-hot encoding category codes."""
    categories = indicators_by_category(features)
    codes = {
        f: code for group in categories.values() for code, f in enumerate(group, 1)
    }
    return _double_array(
        quoted(f.source) + (f" = {codes[f]}" if f in codes else "") for f in features
    )


def with_vector(
    coded_df: DataFrame, features: Sequence[Feature], name: str
) -> DataFrame:
    """Add an MLlib feature vector column to coded rows, one-hot encoding category codes."""
    categories = indicators_by_category(features)
    input_cols = input_names(features)
    if len(features) <= DENSE_FEATURES:
        return coded_df.withColumn(name, array_to_vector(feature_array(features)))

    temp_cols = [f"_part_{i}" for i in range(len(input_cols))]
    for input_col, temp_col in zip(input_cols, temp_cols):
        if input_col in categories:
            # OneHotEncoder drops the last category, so map code 0 to the last index.
            num_categories = len(categories[input_col]) + 1
            index = pmod(zeroifnull(column(input_col)) - 1, lit(num_categories))
            metadata = {"ml_attr": {"type": "nominal", "num_vals": num_categories}}
            indexed_df = coded_df.select("*", index.alias("_index", metadata=metadata))
            encoder = OneHotEncoder(inputCol="_index", outputCol=temp_col).fit(
                indexed_df
            )
            coded_df = encoder.transform(indexed_df).drop("_index")
        else:
            coded_df = coded_df.withColumn(temp_col, column(input_col).cast("double"))
    assembler = VectorAssembler(
        inputCols=temp_cols, outputCol=name, handleInvalid="keep"
    )
    return assembler.transform(coded_df).drop(*temp_cols).withMetadata(name, {})


def assemble_vectors(wide_df: DataFrame) -> DataFrame:
    """Convert a wide table to ``loan_id``, the label and a ``features`` array.

    The array column's metadata lists the feature names in vector order, under ``names``.
    """
    features = model_features(wide_df)
    metadata = {"names": [feature.name for feature in features]}
    vector = _double_array(quoted(feature.column) for feature in features)
    return wide_df.select(
        codegen_barrier(LOAN_KEY), LABEL, vector.alias("features", metadata=metadata)
    )
