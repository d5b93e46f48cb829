"""Shared training utilities: sampling with row and byte limits, and an Adam optimiser."""

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from creditloom.llm.arrays import SparseRows, from_lists, to_lists, to_numpy
from creditloom.llm.batches import with_kernel_columns
from creditloom.llm.documents import sanitized_text
from creditloom.sources.tables import create_small_dataframe
from creditloom.sources.workspace import materialize

Parameters = dict[str, np.ndarray]

MAX_LABELLED_BYTES = 128 * 2**20

_SAMPLE_KEY_RANGE = 2**40


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(values / 2)


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) with linear learning rate decay to 0 over ``steps``."""

    def __init__(self, parameters: Parameters, rate: float, steps: int):
        self.parameters = parameters
        self.rate = rate
        self.steps = steps
        self.taken = 0
        self.means = {name: np.zeros_like(value) for name, value in parameters.items()}
        self.squares = {
            name: np.zeros_like(value) for name, value in parameters.items()
        }

    def step(self, gradients: Mapping[str, np.ndarray]) -> None:
        """Apply one gradient update to the parameters in place."""
        rate = self.rate * (1 - self.taken / self.steps)
        self.taken += 1
        rate *= (1 - 0.99**self.taken) ** 0.5 / (1 - 0.9**self.taken)
        for name, gradient in gradients.items():
            first_moment = self.means[name]
            second_moment = self.squares[name]
            # Both moments are stored as decayed sums, since the factors 0.1 and sqrt(0.01) cancel.
            first_moment *= 0.9
            first_moment += gradient
            second_moment *= 0.99
            second_moment += gradient * gradient
            self.parameters[name] -= (
                rate * first_moment / (np.sqrt(second_moment) + 1e-7)
            )


def sample_texts(
    docs: DataFrame, total_rows: int, max_rows: int, max_bytes: int
) -> pa.Array:
    """Return a deterministic sample of distinct, untruncated texts from ``docs``.

    ``total_rows`` is the row count of ``docs``. The sample is limited to ``max_rows`` texts and
    ``max_bytes`` bytes. Null texts are treated as empty.
    """
    candidates = _presample_by_hash(
        docs.select(sanitized_text().alias("text")), "text", max_rows, total_rows
    )
    sample = _bottom_k_sample(
        candidates.distinct(), "text", max_rows, max_bytes
    ).toArrow()
    sorted_sample = sample.sort_by([("draw", "ascending"), ("text", "ascending")])
    return sorted_sample["text"][:max_rows].combine_chunks()


def collect_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    featurise: Callable[..., SparseRows],
    inputs: list[Column],
    max_rows: int,
    max_bytes: int = MAX_LABELLED_BYTES,
) -> tuple[SparseRows, np.ndarray]:
    """Collect features and labels for up to ``max_rows`` documents, in a deterministic order.

    The first column in ``inputs`` is the text, whose total size is limited to ``max_bytes``.
    ``labels`` has ``doc_id`` and ``label`` columns; rows with a null in either are ignored.
    Duplicate ids keep their highest label, and identical examples are deduplicated. Features are
    computed on the executors.
    """
    valid_labels = labels.select("doc_id", "label").dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    candidates = _presample_by_hash(
        valid_labels, "doc_id", max_rows, valid_labels.count()
    )
    sampled_labels = materialize(candidates.orderBy("draw", "doc_id").limit(max_rows))

    input_names = [f"input_{i}" for i in range(len(inputs))]
    input_struct = struct(
        *(value.alias(name) for value, name in zip(inputs, input_names))
    )
    examples = (
        docs.select("doc_id", input_struct.alias("inputs"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("inputs").alias("inputs"))
        .select("label", xxhash64("inputs", "label").alias("draw"), "inputs.*")
    )
    examples = _bottom_k_sample(examples, input_names[0], max_rows, max_bytes)

    def kernel(*arrays: pa.Array) -> list[pa.Array]:
        sizes, columns, values = featurise(*arrays)
        return [to_lists(columns, sizes), to_lists(values.astype(np.float32), sizes)]

    schema = "columns array<int>, values array<float>"
    table = (
        with_kernel_columns(examples, kernel, schema, *map(col, input_names))
        .drop(*input_names)
        .toArrow()
    )
    table = table.take(np.unique(table["draw"].to_numpy(), return_index=True)[1])
    columns, sizes = from_lists(table["columns"].combine_chunks())
    values, _ = from_lists(table["values"].combine_chunks())
    return (
        SparseRows(sizes, to_numpy(columns), to_numpy(values)),
        table["label"].to_numpy(),
    )


def _presample_by_hash(
    df: DataFrame, key_col: str, limit: int, total_rows: int
) -> DataFrame:
    """Hash ``key_col`` into ``draw`` and keep roughly the ``2 * limit`` lowest-hash rows.

    The filter runs within each partition, so only the retained rows are shuffled or sorted.
    """
    sample_key = pmod(xxhash64(key_col, lit("sample")), lit(_SAMPLE_KEY_RANGE))
    fraction = min(1.0, (2 * limit + 50) / max(total_rows, 1))
    return df.withColumn("draw", sample_key).filter(
        col("draw") < fraction * _SAMPLE_KEY_RANGE
    )


def _bottom_k_sample(
    df: DataFrame, text_col: str, limit: int, max_bytes: int
) -> DataFrame:
    """Keep rows with the ``limit`` lowest ``draw`` values, skipping any over the byte budget.

    Selection uses only the byte sizes of ``text_col``, so excluded texts are never collected.
    """
    materialized = materialize(df)
    sizes = materialized.groupBy("draw").agg(F.sum(octet_length(text_col)))
    selected_keys, remaining_bytes = [], max_bytes
    for sample_key, size in sizes.orderBy("draw").take(limit):
        if size <= remaining_bytes:
            selected_keys.append((sample_key,))
            remaining_bytes -= size
    keys_df = create_small_dataframe(df.sparkSession, selected_keys, "draw long")
    return materialized.join(broadcast(keys_df), "draw", "left_semi")
