"""Feature transformations fitted on data: median imputation and categorical encoding."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    col,
    concat,
    concat_ws,
    lit,
    sort_array,
    when,
    zeroifnull,
)

from creditloom.concurrency import run_concurrently
from creditloom.functions.columns import column, constant_array, quoted
from creditloom.operators.features import (
    drop_nonpredictive,
    encode_ordinal,
    fill_missing,
    prepare,
    prepare_cohort,
)
from creditloom.operators.indicators import code_column, to_wide_layout
from creditloom.operators.joins import lookup_join
from creditloom.operators.ordering import with_position
from creditloom.operators.quantiles import Median, exact_medians
from creditloom.operators.reshape import COLUMN_NAME, count_column_values
from creditloom.policy import (
    CATEGORY_COLUMNS,
    JOINT_COLUMNS,
    MEDIAN_FILLED_COLUMNS,
    NO_JOINT_BORROWER,
    ZERO_FILLED_COLUMNS,
)
from creditloom.sources.files import join_path, exists, read_json, write_json
from creditloom.sources.tables import create_small_dataframe, write_table
from creditloom.sources.workspace import materialize

# Maximum number of levels inlined as literals in the query plan; above this, lookups use a join.
MAX_INLINED_LEVELS = 256

_FILE_NAME = "encoder.json"
_LEVEL_TABLE = "encoder_levels"
_LEVELS_SCHEMA = (
    "column_name string, level string, loans bigint, position bigint, indicator string"
)
_MEDIANS_SCHEMA = "column_name string, level string, loans bigint, median double"


def fit_levels(rows: DataFrame, names: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Materialize each category's levels, with their ``loans`` count and zero-based ``position``.

    Levels are sorted by code point, and all but the first (the reference level) get an
    ``indicator``. In joint-borrower columns the fill value 0 is first, so every real level gets one.
    """
    category = col(COLUMN_NAME)
    level = col("value")
    position = col("position") - 1
    is_fill_value = category.isin(*JOINT_COLUMNS) & (level == str(NO_JOINT_BORROWER))
    ranked_df = with_position(
        count_column_values(rows, names, "string"),
        [COLUMN_NAME],
        [~is_fill_value, level],
    )
    return materialize(
        ranked_df.select(
            category,
            level.alias("level"),
            col("count").alias("loans"),
            position.alias("position"),
            when(position > 0, concat_ws("_", category, level)).alias("indicator"),
        )
    )


def fit_medians(prepared: DataFrame) -> dict[str, Median]:
    """Compute exact medians for imputing the columns where a missing value means unknown."""
    return exact_medians(prepared, MEDIAN_FILLED_COLUMNS)


def impute(prepared: DataFrame, medians: Mapping[str, Median]) -> DataFrame:
    """Impute missing values with medians, casting to double since a median may be fractional."""
    double_columns = {name: column(name).cast("double") for name in medians}
    fill_values = {name: median.value for name, median in medians.items()}
    return fill_missing(prepared.withColumns(double_columns), fill_values)


def _code_column_name(category: str) -> str:
    return f"_code_of_{category}"


def _non_category_columns(prepared: DataFrame) -> list[str]:
    return [quoted(name) for name in prepared.columns if name not in CATEGORY_COLUMNS]


@dataclass(frozen=True, eq=False)
class FeatureEncoder:
    """Fitted medians and category levels, applied consistently to batch or streaming DataFrames.

    The levels table can be any size. Level names are needed on the driver only to define a schema:
    the columns of a wide table, or the inputs of a model. In every layout, the reference level,
    unseen levels and nulls set no indicator.
    """

    levels: DataFrame
    medians: dict[str, Median]

    @classmethod
    def fit(cls, prepared: DataFrame) -> "FeatureEncoder":
        """Fit the encoder on the output of :func:`~creditloom.operators.features.prepare`."""
        fit_tasks = (partial(fit_fn, prepared) for fit_fn in (fit_levels, fit_medians))
        return cls(*run_concurrently(prepared.sparkSession, fit_tasks))

    @cached_property
    def _inlined(self) -> list[Row] | None:
        level_rows = self.levels.coalesce(1).take(MAX_INLINED_LEVELS + 1)
        return level_rows if len(level_rows) <= MAX_INLINED_LEVELS else None

    @cached_property
    def _indicators(self) -> dict[str, list[Row]]:
        level_rows = self.levels.collect() if self._inlined is None else self._inlined
        indicator_rows = sorted(
            (row for row in level_rows if row.position), key=lambda row: row.position
        )
        return {
            name: [row for row in indicator_rows if row.column_name == name]
            for name in CATEGORY_COLUMNS
        }

    def _with_codes(self, rows: DataFrame) -> DataFrame:
        """Add a code column per category: the one-based index of its active indicator, or 0."""
        if self._inlined is None:
            for name in CATEGORY_COLUMNS:
                lookup_df = self.levels.filter(col(COLUMN_NAME) == name).select(
                    "level", "position"
                )
                rows = lookup_join(
                    rows, lookup_df.toDF(name, _code_column_name(name)), [name], "left"
                )
            codes = {name: col(_code_column_name(name)) for name in CATEGORY_COLUMNS}
        else:
            codes = {
                name: array_position(
                    constant_array(row.level for row in indicator_rows), column(name)
                )
                for name, indicator_rows in self._indicators.items()
            }
        return rows.withColumns(
            {_code_column_name(name): zeroifnull(code) for name, code in codes.items()}
        )

    def _coded(self, rows: DataFrame) -> DataFrame:
        codes = (
            code_column(
                col(_code_column_name(name)),
                name,
                [row.indicator for row in indicator_rows],
            )
            for name, indicator_rows in self._indicators.items()
            if indicator_rows
        )
        return self._with_codes(rows).select(*_non_category_columns(rows), *codes)

    def _numbers(self, prepared: DataFrame) -> DataFrame:
        imputed_df = fill_missing(
            impute(prepared, self.medians), dict.fromkeys(ZERO_FILLED_COLUMNS, 0)
        )
        return encode_ordinal(drop_nonpredictive(imputed_df))

    def one_hot(self, prepared: DataFrame) -> DataFrame:
        """One-hot encode categories as ``<column>_<level>`` booleans, dropping the first level."""
        return to_wide_layout(self._coded(prepared))

    def encode_coded(self, prepared: DataFrame) -> DataFrame:
        """Encode prepared rows with one integer code per category, the layout that models use."""
        return self._coded(self._numbers(prepared))

    def encode(self, prepared: DataFrame) -> DataFrame:
        """Encode prepared rows with one boolean column per indicator."""
        return to_wide_layout(self.encode_coded(prepared))

    def encode_listed(self, prepared: DataFrame) -> DataFrame:
        """Encode prepared rows with a sorted ``indicators`` array of active indicator names.

        Unlike the other layouts, this one has a fixed schema regardless of the levels in the data.
        """
        numeric_df = self._numbers(prepared)
        indicator_names = (
            when(
                col(_code_column_name(name)) > 0, concat(lit(f"{name}_"), name)
            ).otherwise("")
            for name in CATEGORY_COLUMNS
        )
        active_indicators = sort_array(array_remove(array(*indicator_names), "")).alias(
            "indicators"
        )
        return self._with_codes(numeric_df).select(
            *_non_category_columns(numeric_df), active_indicators
        )

    def transform(self, raw_df: DataFrame) -> DataFrame:
        """:meth:`encode` raw loans or applications. No status is required and no rows are dropped."""
        return self.encode(prepare(raw_df))

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return the fitted state: one row per level, and one with an empty ``level`` per median."""
        median_rows = [
            (name, "", median.count, median.value)
            for name, median in self.medians.items()
        ]
        return self.levels.unionByName(
            create_small_dataframe(spark, median_rows, _MEDIANS_SCHEMA),
            allowMissingColumns=True,
        )

    def save(self, spark: SparkSession, directory: str) -> None:
        """Write the ``encoder_levels`` table and the medians (``encoder.json``) to a directory."""
        write_table(self.levels, directory, _LEVEL_TABLE)
        medians = {name: asdict(median) for name, median in self.medians.items()}
        write_json(spark, join_path(directory, _FILE_NAME), {"medians": medians})

    @staticmethod
    def is_saved(spark: SparkSession, directory: str) -> bool:
        """Return whether a directory contains a saved encoder."""
        return exists(spark, join_path(directory, _FILE_NAME))

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> "FeatureEncoder":
        """Load an encoder from a directory. It stays usable if the files are later overwritten."""
        medians = read_json(spark, join_path(directory, _FILE_NAME))["medians"]
        levels_df = materialize(
            spark.read.schema(_LEVELS_SCHEMA).parquet(
                join_path(directory, _LEVEL_TABLE)
            )
        )
        return cls(
            levels_df, {name: Median(**median) for name, median in medians.items()}
        )


def build_features(loans: DataFrame) -> tuple[DataFrame, FeatureEncoder]:
    """Return the labelled, wide feature table of resolved loans and the encoder fitted on them."""
    cohort_df = prepare_cohort(loans)
    encoder = FeatureEncoder.fit(cohort_df)
    return encoder.encode(cohort_df), encoder
