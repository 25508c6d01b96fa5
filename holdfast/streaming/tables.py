"""Partitioned streaming tables that let a micro-batch access only the partitions it needs."""

from __future__ import annotations

from collections.abc import Callable, Collection
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from holdfast.errors import MissingInput
from holdfast.functions.literals import is_in
from holdfast.sources import files
from holdfast.sources.commits import AppendTable

# This many same-level commits of a partition are compacted into one commit at the next level.
COMMITS_PER_COMPACTION = 16

# Maps each partition to the commits holding its rows, as [commit number, compaction level] pairs.
PartitionManifest = dict[int, list[list[int]]]


def day_partition(time_expr: str) -> str:
    """Return a SQL expression that maps a date or timestamp to its daily partition ID."""
    return f"coalesce(unix_date(date({time_expr})), 0)"


class StreamTable:
    """A table of micro-batch output, partitioned by the integer SQL expression `part`.

    `merge` combines rows with the same key, which must share a partition, and must accept its own
    output as input. Each commit has a manifest mapping partitions to commits, so reading a few days
    opens only a few directories regardless of the stream's age, and compaction rewrites a row only
    a logarithmic number of times.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        part: str,
        merge: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        self._commits = AppendTable(spark, path)
        self._part = expr(part)
        self._merge = merge

    def add(self, rows: DataFrame, number: int) -> None:
        """Commit a micro-batch idempotently, skipping it if it was committed before a restart."""
        if self._contents(number) is not None:
            return
        manifest = self._contents(number - 1) or {}
        threshold = COMMITS_PER_COMPACTION
        to_compact = {
            part: entries[-threshold:]
            for part, entries in manifest.items()
            if len(entries) >= threshold and entries[-threshold][1] == entries[-1][1]
        }
        metadata_columns = {"part": self._part, "commit_no": lit(number).cast("bigint")}
        rows = rows.withColumns(metadata_columns)
        if to_compact:
            rows = self._merge(
                rows.unionByName(self._rows(to_compact, number - 1))
            ).withColumns(metadata_columns)
            rows = rows.hint("rebalance", "part")
        committed_df = self._commits.commit(rows.sortWithinPartitions("part"), number)
        for (part,) in committed_df.select("part").distinct().collect():
            entries = manifest.get(part, [])
            retained, level = (
                (entries[:-threshold], entries[-1][1] + 1)
                if part in to_compact
                else (entries, 0)
            )
            manifest[part] = [*retained, [number, level]]
        files.write_json(self._commits.spark, self._listing(number), manifest)

    def read_parts(self, parts: Collection[int], number: int) -> DataFrame:
        """Read the given partitions as of micro-batch `number`."""
        manifest = self._contents(number)
        return self._merged({part: manifest.get(part, []) for part in parts}, number)

    def read(self) -> DataFrame:
        """Read the whole table as of the latest completed micro-batch."""
        for number in reversed(self._commits.numbers()):
            if (manifest := self._contents(number)) is not None:
                return self._merged(manifest, number)
        raise MissingInput(f"nothing has been written to {self._commits.path}")

    def _merged(self, manifest: PartitionManifest, number: int) -> DataFrame:
        rows = self._rows(manifest, number)
        needs_merge = any(len(entries) > 1 for entries in manifest.values())
        return (self._merge(rows) if needs_merge else rows).drop("part", "commit_no")

    def _rows(self, manifest: PartitionManifest, number: int) -> DataFrame:
        commit_parts = [
            (commit, part)
            for part, entries in manifest.items()
            for commit, _ in entries
        ]
        rows = self._commits.read(
            sorted({commit for commit, _ in commit_parts}) or [number]
        )
        filter_keys = (f"{commit}:{part}" for commit, part in commit_parts)
        return rows.filter(is_in("part", manifest)).filter(
            is_in("commit_no || ':' || part", filter_keys)
        )

    def _listing(self, number: int) -> str:
        return f"{self._commits.folder(number)}/_contents.json"

    def _contents(self, number: int) -> PartitionManifest | None:
        with suppress(MissingInput):
            raw_manifest = files.read_json(self._commits.spark, self._listing(number))
            return {int(part): entries for part, entries in raw_manifest.items()}
        return None
