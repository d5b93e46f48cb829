"""Convert encoded categorical columns between the wide and coded layouts.

A *wide* (one-hot) table has one boolean column per indicator, for use by other tools. A *coded*
table has one column per category, holding the index of its active indicator or 0, so rows stay
narrow regardless of cardinality. Both store the exact indicator names in column metadata.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, expr, forall, isnotnull, when
from pyspark.sql.types import BooleanType, StructField, StructType

from creditloom.functions.columns import deduplicate_column_names, quoted

_INDICATORS_METADATA_KEY = "indicators"


@dataclass(frozen=True)
class Feature:
    """A column of a wide table.

    ``name`` is the display name used in reports, ``column`` is the physical column name, and
    ``source`` is the raw column it derives from. The three differ only for indicators.
    """

    name: str
    column: str
    source: str

    @property
    def is_indicator(self) -> bool:
        """Whether the feature is a one-hot indicator for a category level."""
        return self.name != self.source


def code_column(code: Column, category: str, indicators: Sequence[str]) -> Column:
    """Build a category's coded column; ``code`` is a one-based index into ``indicators``."""
    return code.cast("int").alias(
        category, metadata={_INDICATORS_METADATA_KEY: list(indicators)}
    )


def reported_name(field: StructField) -> str:
    """Return the display name used for a column in reports."""
    return field.metadata.get("indicator", field.name)


def describe_features(
    encoded_df: DataFrame, exclude: Sequence[str] = ()
) -> list[Feature]:
    """List the wide-layout features, in order, for a DataFrame in either layout.

    In indicator column names, characters that would break a CSV header are replaced with ``_``.
    """
    indicator_names = [
        name
        for field in encoded_df.schema
        for name in field.metadata.get(_INDICATORS_METADATA_KEY, [])
    ]
    sanitized_names = (re.sub(r"[^\w .()/&+-]", "_", name) for name in indicator_names)
    column_names = iter(deduplicate_column_names(sanitized_names, encoded_df.columns))
    features = []
    for field in encoded_df.schema:
        if _INDICATORS_METADATA_KEY in field.metadata:
            features += [
                Feature(name, next(column_names), field.name)
                for name in field.metadata[_INDICATORS_METADATA_KEY]
            ]
        elif field.name not in exclude:
            source = field.metadata.get("source", field.name)
            features.append(Feature(reported_name(field), field.name, source))
    return features


def indicators_by_category(features: Sequence[Feature]) -> dict[str, list[Feature]]:
    """Group the indicator features by source column."""
    grouped = groupby(
        (f for f in features if f.is_indicator), lambda feature: feature.source
    )
    return {category: list(indicators) for category, indicators in grouped}


def to_wide_layout(encoded_df: DataFrame) -> DataFrame:
    """Convert to the wide layout, with the indicators after all other columns."""
    fields = [
        field
        for field in encoded_df.schema
        if _INDICATORS_METADATA_KEY not in field.metadata
    ]
    select_exprs = [quoted(field.name) for field in fields]
    for category, indicators in indicators_by_category(
        describe_features(encoded_df)
    ).items():
        for code, feature in enumerate(
            indicators if category in encoded_df.columns else [], 1
        ):
            select_exprs.append(
                f"{quoted(category)} = {code} AS {quoted(feature.column)}"
            )
            metadata = {"indicator": feature.name, "source": category}
            fields.append(StructField(feature.column, BooleanType(), metadata=metadata))
    return encoded_df.selectExpr(*select_exprs).to(StructType(fields))


def to_coded_layout(
    encoded_df: DataFrame, features: Sequence[Feature] | None = None
) -> DataFrame:
    """Convert to the coded layout. A null indicator makes its category's code null."""
    codes, replaced_indicators = [], []
    for category, indicators in indicators_by_category(
        features or describe_features(encoded_df)
    ).items():
        if category not in encoded_df.columns:
            flags = expr(f"array({', '.join(quoted(f.column) for f in indicators)})")
            code = when(forall(flags, isnotnull), array_position(flags, True))
            codes.append(
                code_column(code, category, [feature.name for feature in indicators])
            )
            replaced_indicators += indicators
    columns_to_drop = {feature.column for feature in replaced_indicators}
    return encoded_df.select(
        *(quoted(name) for name in encoded_df.columns if name not in columns_to_drop),
        *codes,
    )
