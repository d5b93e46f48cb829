"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import zlib
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
        ("n_chars", pa.int64()),
    ]
)

# The operators' intermediate column names, plus two names that need quoting.
COLLIDING_COLUMNS = (
    "key",
    "Lines",
    "position",
    "positions",
    "host",
    "words",
    "size",
    "spans",
    "root",
    "first",
    "_own",
    "_key",
    "_found",
    "_copy",
    "_annotation",
    "_measures",
    "others",
    "a.b",
    "c`d",
)

_SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu an el ir os ur".split()


def generate_text(seed: int, num_words: int = 60) -> str:
    """Generate a line of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    parts = (
        rng.choices(_SYLLABLES, k=rng.choice([1, 2, 2, 3, 4])) for _ in range(num_words)
    )
    return " ".join(map("".join, parts))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def in_fold_zero(doc_id: int | None, num_folds: int) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % num_folds == 0


def make_edge_case_rows() -> list[tuple]:
    """Return (doc_id, text, source) rows that cover edge cases.

    These include nulls, blanks, special characters, a long text and duplicates.
    """
    return [
        (1, None, "a"),
        (2, "", "a"),
        (3, " \t\r\n\x0b\x0c\n", None),
        (4, "One", "b"),
        (5, "Two  WORDS\n", "b"),
        (6, "İstanbul ÉCOLE straße no break  em\u0085next \x1c\x00 😀😀 日本語", None),
        (7, "\n".join(generate_text(line, 500) for line in range(100, 220)), "c"),
        (8, generate_text(1), "a"),
        (8, generate_text(1), "a"),
        (9, generate_text(1), "b"),
        (10, generate_text(2), ""),
        (10, generate_text(3), ""),
        (None, generate_text(4), "a"),
        (None, None, None),
        (-(2**63), generate_text(5) + "\r\n\r\n" + generate_text(6), "é"),
        (2**63 - 1, "x" * 5000, "b"),
    ]


def to_arrow_table(rows: Iterable[tuple]) -> pa.Table:
    """Convert (doc_id, text) or (doc_id, text, source) rows to a table with the corpus schema."""
    records = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": text and "xx",
            "source": source[0] if source else "web",
            "n_chars": None if text is None else len(text),
        }
        for doc_id, text, *source in rows
    ]
    return pa.Table.from_pylist(records, SCHEMA)


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows)).repartition(num_partitions)


def with_colliding_columns(docs: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns whose names collide with intermediate columns and with ``output_columns``."""
    return docs.withColumns(
        {name: lit("mine") for name in (*COLLIDING_COLUMNS, *output_columns)}
    )


def colliding_columns_preserved(rows: list) -> bool:
    return all(row[name] == "mine" for row in rows for name in COLLIDING_COLUMNS)


def write_corpus(data_dir, rows: Iterable[tuple], labels: Iterable[tuple] = ()) -> str:
    """Write documents and (doc_id, quality, toxic) labels as Parquet and return the directory."""
    pq.write_table(to_arrow_table(rows), data_dir / "documents.parquet")
    schema = pa.schema(
        [("doc_id", pa.int64()), ("quality", pa.int32()), ("toxic", pa.int32())]
    )
    records = [dict(zip(schema.names, label)) for label in labels]
    pq.write_table(pa.Table.from_pylist(records, schema), data_dir / "labels.parquet")
    return str(data_dir)


def read_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def numeric_gradient(loss_fn, values, index, step: float = 1e-5) -> float:
    """Estimate the derivative of ``loss_fn()`` in ``values[index]`` by central differences."""
    original = values[index]
    values[index] = original + step
    loss_plus = loss_fn()
    values[index] = original - step
    loss_minus = loss_fn()
    values[index] = original
    return (loss_plus - loss_minus) / (2 * step)
