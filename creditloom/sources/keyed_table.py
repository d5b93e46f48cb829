"""Upserts on plain Parquet, for tables that must stay readable during writes."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, max_by, struct

from creditloom.functions.columns import quoted
from creditloom.sources.files import join_path, exists, list_names, get_size_bytes
from creditloom.sources.key_ranges import sorted_writer
from creditloom.sources.tables import create_small_dataframe

# Tombstone flag: a change row with this column set to true deletes its key from the table.
DELETED = "_deleted"

_SNAPSHOT = "snapshot"
_CHANGES = "changes"


class KeyedTable:
    """A merge-on-read table with unique, non-null keys, stored as a snapshot plus later changes.

    Each write goes to a new version folder and is committed only once Spark has marked it
    ``_SUCCESS``, so an interrupted write leaves the table unchanged. An upsert writes only the
    changed rows. After ``max_changes`` upserts, the next one also compacts the latest folders of
    similar size, so a large snapshot is rewritten only once a comparable amount of data has
    changed. Files are sorted by key, so a key filter reads only the pages in its range. No files
    are deleted: compacted folders are no longer read, and can be expired. Concurrent writers are
    not supported.

    A stream passes its batch id as ``version``, which makes batch replays idempotent.
    """

    def __init__(
        self, spark: SparkSession, folder: str, keys: list[str], max_changes: int = 16
    ):
        self.spark = spark
        self.folder = folder
        self.keys = keys
        self.max_changes = max_changes

    def _live_versions(self) -> dict[int, str]:
        """Return the active committed folders, keyed by the first version that each covers."""
        versions = {}
        for name in reversed(list_names(self.spark, self.folder)):
            *version_bounds, kind = name.split("-")
            path = join_path(self.folder, name)
            if kind not in (_SNAPSHOT, _CHANGES) or (
                versions and int(version_bounds[0]) >= min(versions)
            ):
                continue
            if exists(self.spark, join_path(path, "_SUCCESS")):
                versions[int(version_bounds[-1])] = path
                if kind == _SNAPSHOT:
                    break
        return dict(sorted(versions.items()))

    def _next_version(self) -> int:
        folder_names = (
            path.rpartition("/")[2] for path in self._live_versions().values()
        )
        return (
            max((int(name.partition("-")[0]) for name in folder_names), default=-1) + 1
        )

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._live_versions())

    def read(self, schema: str | None = None) -> DataFrame:
        """Read the current rows. If ``schema`` is given, a missing table reads as empty."""
        versions = self._live_versions()
        if not versions:
            if schema is None:
                raise FileNotFoundError(f"No finished version in {self.folder}")
            return create_small_dataframe(self.spark, [], schema)
        snapshot_path, *change_paths = versions.values()
        snapshot_df = (
            self.spark.read.schema(schema) if schema else self.spark.read
        ).parquet(snapshot_path)
        reader = self.spark.read.schema(
            snapshot_df.withColumn(DELETED, lit(False)).schema
        )
        return self._apply(snapshot_df, [reader.parquet(path) for path in change_paths])

    def _newest(self, changes: list[DataFrame]) -> DataFrame:
        if len(changes) == 1:
            return changes[0]
        numbered_batches = (
            batch.withColumn("_order", lit(i)) for i, batch in enumerate(changes)
        )
        all_changes = reduce(DataFrame.unionByName, numbered_batches)
        values = struct(*map(quoted, all_changes.drop(*self.keys, "_order").columns))
        latest_values = max_by(values, "_order").alias("_last")
        return (
            all_changes.groupBy(*self.keys)
            .agg(latest_values)
            .select(*self.keys, "_last.*")
        )

    def _apply(self, df: DataFrame, changes: list[DataFrame]) -> DataFrame:
        if not changes:
            return df
        columns = [quoted(name) for name in df.columns]
        unchanged_df = df.join(
            reduce(DataFrame.unionByName, changes), self.keys, "left_anti"
        )
        upserted_df = self._newest(changes).filter(~col(DELETED))
        return unchanged_df.select(*columns).union(upserted_df.select(*columns))

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Replace the table's contents with ``df`` by writing a new snapshot."""
        self._write(df, _SNAPSHOT, version)

    def reconcile(self, df: DataFrame) -> None:
        """Update the table to match ``df``, writing only inserted, updated and deleted rows."""
        if not self.exists():
            return self.replace(df)
        value_columns = [quoted(name) for name in df.drop(*self.keys).columns]
        source_df = df.select(*self.keys, struct(*value_columns).alias("_wanted"))
        target_df = self.read().select(
            *self.keys, struct(*value_columns).alias("_stored")
        )
        diff_df = source_df.join(target_df, self.keys, "full").filter(
            "NOT _wanted <=> _stored"
        )
        self.upsert(
            diff_df.select(*self.keys, "_wanted.*", isnull("_wanted").alias(DELETED))
        )

    def upsert(self, changes: DataFrame, version: int | None = None) -> None:
        """Insert, update or delete rows by key. Keys must be unique in ``changes``."""
        if DELETED not in changes.columns:
            changes = changes.withColumn(DELETED, lit(False))
        live_versions = self._live_versions()
        to_compact = self._to_take_in(live_versions)
        if not live_versions:
            self.replace(changes.filter(~col(DELETED)).drop(DELETED), version)
        elif not to_compact:
            self._write(changes, _CHANGES, version)
        elif len(to_compact) < len(live_versions):
            previous_changes = [
                self.spark.read.parquet(live_versions[v]) for v in to_compact
            ]
            self._write(
                self._newest([*previous_changes, changes]),
                f"{to_compact[0]}-{_CHANGES}",
                version,
            )
        else:
            changes.persist()
            self.replace(self._apply(self.read(), [changes]), version)
            changes.unpersist()

    def _to_take_in(self, versions: dict[int, str]) -> list[int]:
        """Select the latest versions to compact.

        Stops before the first folder that is over twice the total size of all newer folders.
        """
        selected, total_size = [], 0
        for version, path in (
            reversed(versions.items()) if len(versions) > self.max_changes else ()
        ):
            size = get_size_bytes(self.spark, path)
            if selected and size > 2 * total_size:
                break
            selected = [version, *selected]
            total_size = total_size + size
        return selected

    def _write(self, df: DataFrame, suffix: str, version: int | None) -> None:
        next_version = self._next_version()
        if version is not None and version < next_version:
            # A replayed batch must still be evaluated, or the stream's state is not committed.
            df.write.format("noop").mode("append").save()
            return
        writer = sorted_writer(df, self.keys)
        writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.parquet(
            join_path(self.folder, f"{version or next_version:012d}-{suffix}")
        )
