"""Upserts and deletes by key on plain Parquet."""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterable, Iterator, Sequence

import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from galewatch.functions.numeric import all_of
from galewatch.storage import files
from galewatch.storage.workspace import (
    build_arrow_table,
    as_schema,
    create_local_dataframe,
)

_DELETED_COLUMN = "is_deleted"
# Each change set slows down reads, so the table is compacted once it has this many.
_MAX_CHANGE_SETS = 200


class KeyedTable:
    """A merge-on-read table stored as a snapshot followed by change sets, one folder per commit.

    A merge writes only the changed rows, so its cost does not grow with the table. A commit becomes
    visible once its ``_SUCCESS`` marker exists, so an interrupted write leaves the table unchanged.
    A commit's rows for a key replace all earlier rows with that key, which makes merges idempotent.
    Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
    ):
        self.spark = spark
        self.path = path
        self.schema = as_schema(schema)
        self.key = list(key)

    def exists(self) -> bool:
        return any(self._commits())

    def read(self) -> DataFrame:
        """Return the current rows. Filters on key columns are pushed down to the Parquet scan."""
        snapshot_commits, change_commits = self._live_commits()
        snapshot_df = self._scan(snapshot_commits)
        if not change_commits:
            return snapshot_df.select(self.schema.names)
        changes_df = self._scan(change_commits)
        commit_rank = F.rank().over(
            Window.partitionBy(self.key).orderBy(F.desc("commit"))
        )
        current_df = changes_df.withColumn("_recency", commit_rank).where(
            f"_recency = 1 AND {_DELETED_COLUMN} IS NOT TRUE"
        )
        if snapshot_commits:
            join_condition = all_of(
                snapshot_df[name].eqNullSafe(changes_df[name]) for name in self.key
            )
            current_df = snapshot_df.join(
                changes_df, join_condition, "left_anti"
            ).unionByName(current_df.drop("_recency"))
        return current_df.select(self.schema.names)

    def merge(self, changes_df: DataFrame, deleted: Column | None = None) -> None:
        """Upsert ``changes_df`` by key, deleting the keys for which ``deleted`` is true."""
        is_deleted = F.lit(False) if deleted is None else deleted
        self._write(
            changes_df.select(*self.schema.names, is_deleted.alias(_DELETED_COLUMN)),
            "changes",
        )
        self.compact(_MAX_CHANGE_SETS)

    def merge_rows(self, rows: Iterable[Sequence]) -> None:
        """Upsert a small number of tuples from the driver, avoiding the overhead of a Spark job."""
        folder = self._next_folder("changes")
        buffer = io.BytesIO()
        pq.write_table(build_arrow_table(rows, self.schema), buffer)
        files.create(self.spark, f"{folder}/part-00000.parquet", buffer.getvalue())
        files.create(self.spark, f"{folder}/_SUCCESS")
        self.compact(_MAX_CHANGE_SETS)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table by writing ``df`` as a new snapshot."""
        self._write(df.select(self.schema.names), "snapshot")

    def compact(self, min_change_sets: int = 1) -> None:
        """Merge the change sets into a new snapshot. Older folders are then unused and may be archived."""
        if len(self._live_commits()[1]) >= min_change_sets:
            self.replace(self.read())

    def compact_if_outgrown(self) -> None:
        """Compact once the change sets are at least as large as the snapshot, which bounds write amplification."""
        snapshot_bytes, change_bytes = (
            sum(
                files.get_size_bytes(self.spark, f"{self.path}/commit={commit}")
                for commit in commits
            )
            for commits in self._live_commits()
        )
        if change_bytes >= snapshot_bytes:
            self.compact()

    def _commits(self) -> Iterator[str]:
        """Yield the completed commits, newest first, checking each ``_SUCCESS`` marker lazily."""
        for name in files.iter_names_descending(self.spark, f"{self.path}/commit=*"):
            if files.exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                yield name.removeprefix("commit=")

    def _live_commits(self) -> tuple[list[str], list[str]]:
        """Return the latest snapshot commit, if any, and the change commits after it."""
        change_commits = []
        for commit in self._commits():
            if "-snapshot-" in commit:
                return [commit], change_commits
            change_commits.append(commit)
        return [], change_commits

    def _next_folder(self, commit_type: str) -> str:
        commit_number = int(next(self._commits(), "0").partition("-")[0]) + 1
        return f"{self.path}/commit={commit_number:09d}-{commit_type}-{uuid.uuid4().hex[:12]}"

    def _write(self, df: DataFrame, commit_type: str) -> None:
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(self._next_folder(commit_type))

    def _scan(self, commits: list[str]) -> DataFrame:
        schema = (
            StructType(list(self.schema))
            .add(_DELETED_COLUMN, "boolean")
            .add("commit", "string")
        )
        if not commits:
            return create_local_dataframe(self.spark, [], schema)
        folders = [f"{self.path}/commit={commit}" for commit in commits]
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )
