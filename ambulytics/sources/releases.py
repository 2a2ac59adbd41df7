"""Publish several Parquet tables atomically, so that readers see all of them or none.

A job writes to a new folder, ``<folder>/<number>-<id>``, and commits by claiming that number under
``<folder>/published``. Readers only follow committed numbers, so output from a failed or conflicting
job is invisible, and a rerun starts from the last committed release.

A release's manifest lists the folders of all its tables, including those inherited from the previous
release, so only changes are written. Data is never overwritten or moved, and by default never deleted.
"""

import json
import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from pathlib import PurePosixPath
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ambulytics.sources.filesystem import (
    claim,
    exists,
    list_names,
    locate,
    read_bytes,
    write_bytes,
)
from ambulytics.sources.scratch import create_scratch_folder

RETAINED_RELEASES_SETTING = "spark.ambulytics.keptReleases"
# Name of the single partition of an unpartitioned table.
DEFAULT_PARTITION = "all"

_MANIFEST_FILE = "contents.json"


class NotPublishedError(LookupError):
    """Raised when no published release contains the table."""


class ReleaseConflictError(RuntimeError):
    """Raised when a concurrent writer published first, so this release is based on stale tables."""


@dataclass(frozen=True)
class Release:
    """A numbered snapshot of a set of tables, with small job-specific metadata in ``notes``.

    A table may be partitioned by an expression, such as the month. Partitions can then be read,
    overwritten and appended to individually; ``collect_partition_names`` returns their names. Each file
    in a partition can be sorted by the ``order`` columns, so that key lookups skip most Parquet pages.
    """

    spark: SparkSession
    root: str
    number: int = 0
    name: str = ""
    schemas: dict[str, dict] = field(default_factory=dict)
    parts: dict[str, dict[str, list[str]]] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    def holds(self, table: str) -> bool:
        """Return whether this release contains the table."""
        return table in self.parts

    def folders(
        self, table: str, parts: Iterable[str] | None = None, after: int = 0
    ) -> list[str]:
        """Return the Parquet folders that ``read`` scans, oldest first within each partition."""
        if not self.holds(table):
            raise NotPublishedError(f"no {table} has been published in {self.root}")
        partitions = self.parts[table]
        selected = sorted(
            partitions if parts is None else partitions.keys() & set(parts)
        )
        folders = [folder for partition in selected for folder in partitions[partition]]
        return [
            f"{self.root}/{folder}"
            for folder in folders
            if int(folder.partition("-")[0]) > after
        ]

    def read(
        self, table: str, parts: Iterable[str] | None = None, after: int = 0
    ) -> DataFrame:
        """Read the table, optionally only some partitions or data written since release ``after``."""
        return self._read_folders(table, self.folders(table, parts, after))

    def write(
        self,
        table: str,
        df: DataFrame,
        partition_by: Column | None = None,
        overwrite_parts: Iterable[str] | None = None,
        order: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite the table, or only the partitions in ``overwrite_parts``, and return the written rows."""
        partitions = self.parts.get(table, {})
        for partition in list(
            partitions if overwrite_parts is None else overwrite_parts
        ):
            partitions.pop(partition, None)
        return self.append(table, df, partition_by, order)

    def append(
        self,
        table: str,
        df: DataFrame,
        partition_by: Column | None = None,
        order: Sequence[str] = (),
    ) -> DataFrame:
        """Append rows to the table and read them back from storage to avoid recomputation."""
        self.schemas[table] = df.schema.jsonValue()
        partitions = self.parts.setdefault(table, {})
        new_folders = self._store(table, df, partition_by, order)
        for partition, folder in new_folders.items():
            partitions.setdefault(partition, []).append(folder)
        return self._read_folders(
            table, [f"{self.root}/{folder}" for folder in new_folders.values()]
        )

    def paths(self) -> set[str]:
        """Return the manifest and data paths that this release references, relative to the root."""
        folders = [
            path
            for parts in self.parts.values()
            for part in parts.values()
            for path in part
        ]
        return {f"{self.name}/{_MANIFEST_FILE}", *folders}

    def _read_folders(self, table: str, folders: Iterable[str]) -> DataFrame:
        return self.spark.read.schema(StructType.fromJson(self.schemas[table])).parquet(
            *folders
        )

    def _store(
        self,
        table: str,
        df: DataFrame,
        partition_by: Column | None,
        order: Sequence[str],
    ) -> dict[str, str]:
        folder = f"{self.name}/{table}"
        path = f"{self.root}/{folder}"
        if partition_by is None:
            df.write.parquet(path)
            return {DEFAULT_PARTITION: folder}
        sorted_df = df.withColumn(
            "part", partition_name_expr(partition_by)
        ).sortWithinPartitions("part", *order)
        sorted_df.write.parquet(path, partitionBy="part")
        partition_dirs = list_names(self.spark, path)
        return {
            dir_name.removeprefix("part="): f"{folder}/{dir_name}"
            for dir_name in partition_dirs
        }


@dataclass(frozen=True)
class Releases:
    """Access to the releases in one folder, scoped to a single job run.

    If the session sets a retention count, a run that publishes many releases, such as a stream or a
    backfill, deletes its own output once no retained release references it. Output from other runs
    is never deleted; ``unused_paths`` lists it for the storage owner to clean up.
    """

    spark: SparkSession
    folder: str
    _written: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    @classmethod
    def open(cls, spark: SparkSession, output: str | None, name: str) -> "Releases":
        """Open the releases in ``<output>/<name>``, using a scratch folder if no output is given."""
        return cls(spark, f"{output or create_scratch_folder(spark)}/{name}")

    def last_number(self) -> int:
        """Return the latest release number, or 0.

        Numbers are contiguous, so an exponential search avoids listing the folder.
        """
        number, step = 0, 1
        while exists(self.spark, self._marker(number + step)):
            number, step = number + step, 2 * step
        while step := step // 2:
            if exists(self.spark, self._marker(number + step)):
                number += step
        return number

    def current(self) -> Release:
        """Return the latest release, or an empty release numbered 0 if none has been published."""
        number = self.last_number()
        return self._numbered(number) if number else Release(self.spark, self.folder)

    def latest(self, table: str) -> DataFrame:
        """Read a table from the latest release."""
        return self.current().read(table)

    @contextmanager
    def draft(self, after: Release | None = None) -> Iterator[Release]:
        """Open a draft release that inherits all tables from ``after`` (default: the latest release).

        It is published if the block exits without an error and no concurrent writer has published first.
        """
        after = after or self.current()
        keep = self.spark.conf.get(RETAINED_RELEASES_SETTING, None)
        name = f"{after.number + 1:010d}-{uuid4().hex}"
        release = replace(
            after,
            number=after.number + 1,
            name=name,
            **json.loads(_serialize_manifest(after)),
        )
        yield release
        write_bytes(
            self.spark, self._contents(name), _serialize_manifest(release).encode()
        )
        if not claim(self.spark, self._marker(release.number), name):
            raise ReleaseConflictError(
                f"{self._marker(release.number)} is already published"
            )
        if keep is not None:
            self._written.update(release.paths() - after.paths())
            self._expire(int(keep))

    def unused_paths(self, keep: int = 1) -> Iterator[str]:
        """Yield the paths not referenced by the latest ``keep`` releases, without deleting them.

        This includes orphaned output from failed jobs, but not drafts that can still be published.
        """
        last_number = self.last_number()
        used_paths = self._used(keep)
        parent_folders = {
            str(folder) for path in used_paths for folder in PurePosixPath(path).parents
        }

        def find_unused(path: str) -> Iterator[str]:
            if path in parent_folders:
                for name in list_names(self.spark, f"{self.folder}/{path}"):
                    yield from find_unused(f"{path}/{name}")
            elif path not in used_paths:
                yield f"{self.folder}/{path}"

        for name in list_names(self.spark, self.folder):
            if (match := re.fullmatch(r"(\d{10})-[0-9a-f]{32}", name)) and int(
                match[1]
            ) <= last_number:
                yield from find_unused(name)

    def _expire(self, keep: int) -> None:
        """Delete the paths written by this run that no retained release references.

        Future releases inherit folders only from the latest one, so an interruption cannot lose data.
        """
        for path in sorted(self._written - self._used(keep)):
            filesystem, hadoop_path = locate(self.spark, f"{self.folder}/{path}")
            filesystem.delete(hadoop_path, True)
            self._written.remove(path)

    def _used(self, keep: int) -> set[str]:
        if keep < 1:
            raise ValueError("the newest release is always kept")
        numbers = range(self.last_number(), 0, -1)[:keep]
        return {path for number in numbers for path in self._numbered(number).paths()}

    def _numbered(self, number: int) -> Release:
        (name,) = list_names(self.spark, self._marker(number))
        manifest = json.loads(read_bytes(self.spark, self._contents(name)))
        return Release(self.spark, self.folder, number, name, **manifest)

    def _marker(self, number: int) -> str:
        return f"{self.folder}/published/{number:010d}"

    def _contents(self, name: str) -> str:
        return f"{self.folder}/{name}/{_MANIFEST_FILE}"


def partition_name_expr(partition_by: Column) -> Column:
    """Return an expression for each row's partition name."""
    return F.coalesce(partition_by.cast("string"), F.lit("none"))


def collect_partition_names(df: DataFrame, partition_by: Column) -> set[str]:
    """Collect the distinct partition names of the rows in ``df``."""
    return {
        name
        for (name,) in df.select(partition_name_expr(partition_by)).distinct().collect()
    }


def rebalance_by_partition(df: DataFrame, partition_by: Column) -> DataFrame:
    """Rebalance rows by partition value to avoid small files. Large partitions are split."""
    return df.withColumn("_part", partition_by).hint("rebalance", "_part").drop("_part")


def publish_table(table: str, df: DataFrame, output: str | None = None) -> DataFrame:
    """Publish one table to ``<output>/<table>``, or to a scratch folder, and return the written rows."""
    with Releases.open(df.sparkSession, output, table).draft() as release:
        return release.write(table, df)


def _serialize_manifest(release: Release) -> str:
    return json.dumps(
        {"schemas": release.schemas, "parts": release.parts, "notes": release.notes}
    )
