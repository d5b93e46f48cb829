"""Helpers for small metadata files on any file system Spark supports (local, HDFS, S3...)."""

import json
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, concat_ws, count, xxhash64


def join_path(folder: str, *parts: str) -> str:
    """Join path segments onto a folder, which may be a URI."""
    return "/".join([folder.rstrip("/"), *parts])


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files in a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def claim_output_path(spark: SparkSession, folder: str, name: str) -> str:
    """Reserve and return an output path that is safe to write or overwrite.

    A hidden marker file next to the output records that this library owns it. An existing path
    without a marker, such as a user's input, raises ``FileExistsError`` and is never overwritten.
    """
    path = join_path(folder, name)
    parent, _, basename = path.rpartition("/")
    marker_path = join_path(parent, f".{basename}.creditloom")
    if not exists(spark, marker_path):
        if exists(spark, path):
            raise FileExistsError(
                f"{path} was not written by this library; choose another folder"
            )
        write_json(spark, marker_path, {"output": basename})
    return path


def fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the metadata of the files at a path to detect changes without reading their contents."""
    files_df = spark.read.format("binaryFile").load(path)
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return files_df.agg(concat_ws("-", count("*"), F.hex(digest))).first()[0]


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write one JSON document, creating its parent folder if needed."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content, indent=2).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read one JSON document."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()
