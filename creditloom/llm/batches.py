"""Apply a NumPy kernel to a DataFrame in chunks of a few megabytes of text."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from creditloom.llm.arrays import chunk_slices, to_numpy
from creditloom.llm.documents import unique_column_name

# Spark sizes Arrow batches by row count, but a kernel's memory usage scales with input bytes.
CHUNK_BYTES = 2 * 2**20

Kernel = Callable[..., Sequence[np.ndarray | pa.Array]]


def value_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the element count of each list; 0 for nulls."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return to_numpy(length_fn(values).fill_null(0))


def with_kernel_columns(
    df: DataFrame,
    kernel: Kernel,
    schema: str,
    *inputs: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``, computed by ``kernel`` from Arrow arrays of ``inputs``.

    Each kernel call receives at most ``chunk_bytes`` of the first input, or a single oversized
    row. Columns not passed in ``inputs`` stay in the JVM.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(output_schema)

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in chunk_slices(value_lengths(batch.field(0)), chunk_bytes):
                columns = kernel(*batch[chunk].flatten())
                yield pa.StructArray.from_arrays(columns, output_schema.names).cast(
                    arrow_type
                )

    # Kernels are deterministic; the flag stops Catalyst from re-evaluating the UDF in a filter.
    kernel_udf = arrow_udf(apply_kernel, output_schema).asNondeterministic()
    result_col = unique_column_name(df, "annotation")
    input_struct = struct(
        *(value.alias(f"input_{i}") for i, value in enumerate(inputs))
    )
    return (
        df.withColumn(result_col, kernel_udf(input_struct))
        .withColumns({name: col(result_col)[name] for name in output_schema.names})
        .drop(result_col)
    )
