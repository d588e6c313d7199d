"""Partitioned Parquet result tables that support partition overwrites and row-level upserts.

Upserts are merge-on-read: they write change sets under ``_changes``, and ``read`` returns the
latest version of each key. ``compact`` merges the changes into the base partitions, the only data
that other Parquet readers see. Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import secrets
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.functions.nulls import all_not_null
from tickloom.functions.times import Day, epoch_hour_sql
from tickloom.sources import storage
from tickloom.sources.parquet import create_empty_dataframe
from tickloom.sources.tables import column_names

# Number of pending change sets at which an upsert triggers compaction, to keep reads cheap.
MOST_CHANGES = 32


class StoredTable:
    """A Parquet table with the columns in ``schema`` plus ``derived`` columns.

    ``derived`` maps "name type" definitions to SQL expressions. The first is the partition column,
    and the rest set the sort order within files. Without a ``key``, upserts are append-only.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        derived: Mapping[str, str],
        key: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.columns = column_names(schema)
        self._full_schema = ", ".join([*derived, schema])
        self._derived = dict(zip(column_names(", ".join(derived)), derived.values()))
        self._partition = next(iter(self._derived))

    def read(
        self,
        partitions: Iterable[object] | None = None,
        where: str = "true",
        narrow: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the current rows of all or selected partitions, with the partition column first.

        ``narrow`` is a filter applied before the shuffle that merges in pending changes. It must
        keep or drop all rows of a key together.
        """
        partition_values = None if partitions is None else set(map(str, partitions))
        df = narrow(self._open(self.path, [self.path], partition_values).filter(where))
        if pending := self._history()[1]:
            changes = self._open(
                f"{self.path}/_changes", pending, partition_values
            ).filter(where)
            if self.key:
                latest_versions = changes.groupBy(*self.key).agg(
                    F.max("version").alias("version")
                )
                df = df.join(latest_versions, self.key, "left_anti")
                changes = changes.filter(all_not_null(*self.key))
                if len(pending) > 1:
                    changes = changes.join(
                        latest_versions, latest_versions.columns, "left_semi"
                    )
            df = df.unionByName(narrow(changes))
        return df.selectExpr(self._partition, *self.columns)

    def read_versions(self, partitions: Iterable[object]) -> DataFrame:
        """Read current and superseded rows of the given partitions, avoiding the join in ``read``.

        A key's current rows have its highest ``version``. Null is lowest and marks compacted rows.
        """
        partition_values = set(map(str, partitions))
        changes = self._open(
            f"{self.path}/_changes", self._history()[1], partition_values
        )
        return self._open(self.path, [self.path], partition_values).unionByName(changes)

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read the stored partitions that the rows of ``df`` belong to."""
        partitions = df.selectExpr(
            f"string({self._derived[self._partition]})"
        ).distinct()
        return self.read(value for (value,) in partitions.collect())

    def is_empty(self) -> bool:
        """Return True if nothing has been written to the table yet."""
        return not (
            self._partitions(self.path) or self._history()[1] or self._note("staged")
        )

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``."""
        self.compact()
        self._overwrite(self._clustered(df))

    def append(self, df: DataFrame) -> None:
        """Append rows directly to the base partitions, leaving existing rows unchanged."""
        # Use a random attempt ID: Hadoop commits all task output under the same ID, including
        # output left by a killed job.
        options = {"mapreduce.job.application.attempt.id": 1 + secrets.randbelow(2**30)}
        writer = self._clustered(df).write.options(**options)
        writer.parquet(self.path, mode="append", partitionBy=self._partition)

    def upsert(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame] | None = None,
        update_id: str = "",
    ) -> None:
        """Atomically upsert ``df``, replacing stored rows that have the same non-null key.

        If given, ``merge_fn`` is applied to the union of matched and incoming rows and its result
        is stored instead; ``df`` is then read three times. An ``update_id`` equal to the previous
        one indicates a replay, which is skipped.
        """
        self.finish_compaction()
        generation, pending, last_id = self._history()
        if update_id and update_id == last_id:
            return
        incoming = df.selectExpr(*self.columns)
        if merge_fn is not None:
            matched = self.read_near(incoming).join(incoming, self.key, "left_semi")
            incoming = merge_fn(matched.drop(self._partition).unionByName(incoming))
        folder = self._change_folder(len(pending))
        writer = self._clustered(incoming).write.option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(folder, mode="overwrite", partitionBy=self._partition)
        storage.write_marker(self.spark, f"{folder}/_done", f"{generation} {update_id}")
        if len(pending) + 1 >= MOST_CHANGES:
            self.compact()

    def compact(self) -> None:
        """Merge pending changes into their partitions, staging all before overwriting any."""
        self.finish_compaction()
        _, pending, last_id = self._history()
        if pending:
            current = self._clustered(
                self.read(set().union(*map(self._partitions, pending)))
            )
            current.write.parquet(f"{self.path}/_compaction/rows", mode="overwrite")
            staged_marker = f"{uuid.uuid4().hex} {last_id}"
            storage.write_marker(
                self.spark, f"{self.path}/_compaction/staged", staged_marker
            )
            self.finish_compaction()

    def finish_compaction(self) -> None:
        """Publish the partitions staged by a compaction, unless already published."""
        if (staged_marker := self._note("staged")) and staged_marker != self._note(
            "published"
        ):
            reader = self.spark.read.schema(self._full_schema)
            staged_df = reader.parquet(f"{self.path}/_compaction/rows")
            self._overwrite(staged_df.sortWithinPartitions(*self._derived))
            storage.write_marker(
                self.spark, f"{self.path}/_compaction/published", staged_marker
            )

    def _history(self) -> tuple[str, list[str], str]:
        """Return the last compaction ID, change folders committed since, and the last update ID."""
        generation, _, last_id = self._note("published").partition(" ")
        pending: list[str] = []
        while True:
            folder = self._change_folder(len(pending))
            commit_marker = storage.read_first_line(self.spark, f"{folder}/_done") or ""
            if not commit_marker.startswith(f"{generation} "):
                return generation, pending, last_id
            pending.append(folder)
            last_id = commit_marker.partition(" ")[2]

    def _open(
        self, base: str, folders: Sequence[str], values: set[str] | None
    ) -> DataFrame:
        paths = [
            f"{folder}/{self._partition}={value}"
            for folder in folders
            for value in self._partitions(folder)
            if values is None or value in values
        ]
        schema = StructType.fromDDL(f"{self._full_schema}, version int")
        reader = self.spark.read.schema(schema).option("basePath", base)
        return (
            reader.parquet(*paths)
            if paths
            else create_empty_dataframe(self.spark, schema)
        )

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition and sort for well-sized files; Spark splits large partitions."""
        derived = (f"{sql} AS {name}" for name, sql in self._derived.items())
        with_derived = df.selectExpr(*self.columns, *derived)
        rebalanced = with_derived.hint("rebalance", F.col(self._partition))
        return rebalanced.sortWithinPartitions(*self._derived)

    def _overwrite(self, df: DataFrame) -> None:
        writer = df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, mode="overwrite", partitionBy=self._partition)

    def _partitions(self, folder: str) -> list[str]:
        names = (name.partition("=") for name in storage.list_names(self.spark, folder))
        return [value for column, _, value in names if column == self._partition]

    def _change_folder(self, version: int) -> str:
        return f"{self.path}/_changes/version={version}"

    def _note(self, name: str) -> str:
        return (
            storage.read_first_line(self.spark, f"{self.path}/_compaction/{name}") or ""
        )


class DayTable(StoredTable):
    """A table partitioned by ``day``, the date of its ``time`` column."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        time: str,
        day: str,
        key: Sequence = (),
    ) -> None:
        super().__init__(spark, path, schema, {f"{day} date": f"date({time})"}, key)

    def finished_days(self) -> set[Day]:
        """Return the days whose latest ``fill_days`` run succeeded and marked them complete."""
        finished: set[Day] = set()
        for run in storage.list_names(self.spark, f"{self.path}/_runs"):
            marker = (
                storage.read_first_line(self.spark, f"{self.path}/_runs/{run}") or ""
            )
            days = set(map(Day.parse, marker.split(";")[:-1]))
            finished = finished | days if run.endswith(".done") else finished - days
        return finished

    def fill_days(
        self, days: Sequence[Day], df: DataFrame, complete_days: Collection[Day]
    ) -> None:
        """Overwrite ``days`` with ``df``, then mark those in ``complete_days`` as finished."""
        runs_dir = f"{self.path}/_runs"
        run_path = f"{runs_dir}/{len(storage.list_names(self.spark, runs_dir)):09d}"
        storage.write_marker(self.spark, run_path, "".join(f"{day};" for day in days))
        old_files = {day: files for day in days if (files := self._files_of(day))}
        self.replace_partitions(df)
        for day, files in old_files.items():
            if (
                self._files_of(day) == files
            ):  # Dynamic overwrite skips days with no new rows.
                empty_df = self.read([]).drop(self._partition)
                empty_df.write.parquet(
                    f"{self.path}/{self._partition}={day}", mode="overwrite"
                )
        finished = "".join(f"{day};" for day in days if day in complete_days)
        storage.write_marker(self.spark, f"{run_path}.done", finished)

    def _files_of(self, day: Day) -> list[str]:
        return storage.list_names(self.spark, f"{self.path}/{self._partition}={day}")


class HourTable(StoredTable):
    """A table partitioned by ``day`` and sorted by ``epoch_hour`` for hourly data skipping.

    The hour is stored as an integer because Spark cannot skip Parquet pages on ``timestamp_ntz``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        time: str,
        day: str,
        key: Sequence = (),
    ) -> None:
        self.hour_sql = epoch_hour_sql(time)
        derived = {f"{day} date": f"date({time})", "epoch_hour bigint": self.hour_sql}
        super().__init__(spark, path, schema, derived, key)

    def read_near(self, df: DataFrame, margin: int = 0) -> DataFrame:
        """Read the stored rows for the hours in ``df``, plus ``margin`` hours on either side."""
        input_hours = df.selectExpr(self.hour_sql).distinct().collect()
        hours = {
            hour + offset
            for (hour,) in input_hours
            for offset in range(-margin, margin + 1)
        }
        hour_literals = ", ".join(f"{hour}L" for hour in sorted(hours)) or "NULL"
        return self.read(
            {Day(hour // 24) for hour in hours}, f"epoch_hour IN ({hour_literals})"
        )


class KeyedTable(StoredTable):
    """A table of per-key state, hash-partitioned by ``key``."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: str, buckets: int = 4
    ) -> None:
        derived = {"bucket int": f"pmod(hash({key}), {buckets})"}
        super().__init__(spark, path, schema, derived, [key])
