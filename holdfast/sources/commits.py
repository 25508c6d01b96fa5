"""Parquet tables written as numbered commits, so an interrupted job never exposes a partial write.

Each commit is one directory. It becomes visible to readers only after Spark writes its `_SUCCESS`
marker. Rewriting a commit number overwrites that commit, which makes micro-batch replays
idempotent. A table supports one writer at a time. Superseded commits are retained as history.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from holdfast.errors import MissingInput
from holdfast.operators.grouping import get_latest_records
from holdfast.sources import files

COMMITS_BETWEEN_COMPACTIONS = 32


class AppendTable:
    """An append-only table whose content is the union of its commits."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def numbers(self) -> list[int]:
        """Return the completed commit numbers in ascending order."""
        markers = files.matching(self.spark, f"{self.path}/commit-*/_SUCCESS")
        return [
            int(marker.split("/")[-2].removeprefix("commit-")) for marker in markers
        ]

    def next_number(self) -> int:
        """Return the number that follows the last completed commit."""
        return max(self.numbers(), default=-1) + 1

    def commit(self, rows: DataFrame, number: int | None = None) -> DataFrame:
        """Write rows as commit `number` (the next one by default) and return the stored rows."""
        commit_dir = self.folder(self.next_number() if number is None else number)
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(commit_dir, mode="overwrite")
        return self.spark.read.schema(rows.schema).parquet(commit_dir)

    def add_new(self, rows: DataFrame, keys: list[str]) -> None:
        """Append the rows whose key is not already in the table.

        The scan of existing rows is limited to the incoming min/max range of the first key column.
        """
        if self.numbers():
            min_key, max_key = rows.agg(F.min(keys[0]), F.max(keys[0])).first()
            existing_df = self.read().filter(col(keys[0]).between(min_key, max_key))
            rows = rows.join(existing_df, keys, "left_anti")
        self.commit(rows)

    def read(self, numbers: list[int] | None = None) -> DataFrame:
        """Read the given commits, or all completed commits by default."""
        numbers = self.numbers() if numbers is None else numbers
        if not numbers:
            raise MissingInput(f"nothing has been written to {self.path}")
        return self.spark.read.parquet(*map(self.folder, numbers))

    def folder(self, number: int) -> str:
        """Return the directory of commit `number`."""
        return f"{self.path}/commit-{number:012d}"


class UpsertTable:
    """A merge-on-read table with one row per key, where an upsert writes only the changed rows.

    By default, the row from the latest commit is kept for each key. `merge` overrides that rule;
    it must return one row per key and accept its own output as input. The table is compacted
    periodically to limit the number of commits that a read has to merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: list[str],
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        self._changes = AppendTable(spark, f"{path}/changes")
        self._compacted = AppendTable(spark, f"{path}/compacted")
        self._merge = merge or (
            lambda rows: get_latest_records(rows, keys, ["commit_no"])
        )

    def exists(self) -> bool:
        """Return whether the table has any completed commits."""
        return bool(self._changes.numbers())

    def upsert(self, rows: DataFrame, number: int | None = None) -> DataFrame:
        """Upsert rows, one per key, as commit `number` (the next by default) and return them."""
        number = self._changes.next_number() if number is None else number
        committed_df = self._changes.commit(
            rows.selectExpr("*", f"{number}L AS commit_no"), number
        )
        if number and number % COMMITS_BETWEEN_COMPACTIONS == 0:
            self.compact()
        return committed_df

    def compact(self) -> None:
        """Write a snapshot of the merged rows for later reads to start from."""
        last_commit = self._changes.numbers()[-1]
        if last_commit not in self._compacted.numbers():
            self._compacted.commit(self._merged(), last_commit)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._merged().drop("commit_no")

    def _merged(self) -> DataFrame:
        snapshot = self._compacted.numbers()[-1:]
        commits = self._changes.numbers()
        if not snapshot:
            rows = self._changes.read(commits)
            return self._merge(rows) if len(commits) > 1 else rows
        rows = self._compacted.read(snapshot)
        pending = [number for number in commits if number > snapshot[0]]
        return (
            self._merge(rows.unionByName(self._changes.read(pending)))
            if pending
            else rows
        )
