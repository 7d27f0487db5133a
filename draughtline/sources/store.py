"""Atomic commits across multiple Parquet tables.

Data is staged in new folders under ``data/``, where it is not yet visible to readers. A small manifest under
``versions/`` then lists the folders of every table, and readers use the highest-numbered manifest. A writer that fails
before committing therefore has no visible effect, and readers never see a mix of tables from different runs.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection
from dataclasses import dataclass, field
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from draughtline.sources.files import HadoopFolder

FOLDERS_PER_MERGE = 8
# Compression codec for large tables that are fully rewritten on every run.
COMPACT_CODEC = "zstd"

_PART = "part"
_WHOLE = "whole"


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer has committed a version since this write started."""


@dataclass(frozen=True)
class Version:
    """A committed snapshot of the tables at a location. Version 0 represents an empty location."""

    spark: SparkSession
    location: str
    number: int = 0
    tables: dict[str, dict[str, Any]] = field(default_factory=dict)
    properties: dict[str, Any] = field(default_factory=dict)

    def parts(self, table: str) -> list[str]:
        """Return a table's partition names, or an empty list if it hasn't been written yet."""
        return sorted(self.tables[table]["parts"]) if table in self.tables else []

    def folders(self, table: str, part: str) -> list[str]:
        """Return the folder paths of a table partition, oldest first."""
        return [
            f"{self.location}/{folder}" for folder in self.tables[table]["parts"][part]
        ]

    def create_views(self, prefix: str = "") -> None:
        """Register each table as a temporary view in this session."""
        for table in self.tables:
            self.read(table).createOrReplaceTempView(prefix + table)

    def unused_folders(self) -> list[str]:
        """List the data folders that this version doesn't reference, for use in cleanup.

        They belong to other versions, or to aborted or in-progress writes. A run never deletes another run's output,
        because a reader may still be using it.
        """
        referenced = {
            folder.split("/")[1]
            for entry in self.tables.values()
            for folders in entry["parts"].values()
            for folder in folders
        }
        data_dir = f"{self.location}/data"
        return [
            f"{data_dir}/{name}"
            for name in HadoopFolder(self.spark, data_dir).names()
            if name not in referenced
        ]

    def read(self, table: str, parts: Collection[str] | None = None) -> DataFrame:
        """Read a table, optionally limited to the given partitions."""
        if table not in self.tables:
            raise LookupError(f"no table {table!r} is published at {self.location}")
        schema = StructType.fromJson(self.tables[table]["schema"])
        selected_parts = [
            part for part in self.parts(table) if parts is None or part in parts
        ]
        paths = [path for part in selected_parts for path in self.folders(table, part)]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else _empty_dataframe(self.spark, schema)
        )


class Draft:
    """Staged changes for the next version. Unmodified tables carry over from the base version.

    ``appended`` lists the folder paths created by ``append``. ``compression`` overrides the session's Parquet codec
    for tables written by ``replace``.
    """

    def __init__(self, base: Version, compression: str | None = None) -> None:
        self.base = base
        self.compression = compression
        self.appended: list[str] = []
        self._tables = dict(base.tables)

    def replace(
        self, table: str, rows: DataFrame, part: str | None = None
    ) -> DataFrame:
        """Overwrite a table or a single partition with ``rows``, and return them read back from storage."""
        folder = _new_data_folder(table)
        path = f"{self.base.location}/{folder}"
        rows.write.parquet(path, compression=self.compression)
        existing_parts = (
            self._tables[table]["parts"] if part and table in self._tables else {}
        )
        self._tables[table] = {
            "schema": rows.schema.jsonValue(),
            "parts": {**existing_parts, part or _WHOLE: [folder]},
        }
        return self.base.spark.read.schema(rows.schema).parquet(path)

    def append(
        self,
        table: str,
        rows: DataFrame,
        part: Column,
        merge: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Append ``rows``, partitioned by the ``part`` expression, and return them read back from storage.

        Partitions use tiered compaction: every eighth append is combined with the previous seven using ``merge``,
        every eighth compacted folder is combined in the same way, and so on. This keeps the folder count low, while
        write amplification grows only logarithmically with the number of appends.
        """
        entry = self._tables.get(table, {})
        parts = dict(entry.get("parts", {}))
        additions = dict(entry.get("additions", {}))
        part_names, written_df = self._add_to_parts(table, rows, part, parts)
        to_compact = []
        for name in part_names:
            additions[name] = additions.get(name, 0) + 1
            if (count := _count_folders_to_compact(additions[name])) > 1:
                to_compact += [
                    f"{self.base.location}/{folder}" for folder in parts[name][-count:]
                ]
                parts[name] = parts[name][:-count]
        if to_compact:
            self._add_to_parts(
                table,
                merge(self.base.spark.read.schema(rows.schema).parquet(*to_compact)),
                part,
                parts,
            )
        self._tables[table] = {
            "schema": rows.schema.jsonValue(),
            "parts": parts,
            "additions": additions,
        }
        return written_df

    def publish(self, **properties: Any) -> Version:
        """Atomically commit all staged changes as a new version."""
        base = self.base
        version = Version(
            base.spark,
            base.location,
            base.number + 1,
            dict(self._tables),
            base.properties | properties,
        )
        manifest = json.dumps(
            {"tables": version.tables, "properties": version.properties}
        )
        try:
            _versions(version.spark, version.location).create_file(
                _manifest_file_name(version.number), manifest.encode()
            )
        except FileExistsError as exc:
            raise ConcurrentWriteError(
                f"version {version.number} of {version.location} already exists"
            ) from exc
        return version

    def _add_to_parts(
        self, table: str, rows: DataFrame, part: Column, parts: dict[str, list[str]]
    ) -> tuple[list[str], DataFrame]:
        folder = _new_data_folder(table)
        path = f"{self.base.location}/{folder}"
        rows.withColumn(_PART, part).hint("rebalance", _PART).write.partitionBy(
            _PART
        ).parquet(path)
        part_names = [
            subdir.partition("=")[2]
            for subdir in HadoopFolder(self.base.spark, path).names(f"{_PART}=*")
        ]
        for name in part_names:
            parts[name] = [*parts.get(name, []), f"{folder}/{_PART}={name}"]
            self.appended.append(f"{path}/{_PART}={name}")
        return part_names, self.base.spark.read.schema(rows.schema).parquet(
            path, recursiveFileLookup=True
        )


def open_version(
    spark: SparkSession, location: str, number: int | None = None
) -> Version:
    """Load the given version from a location, defaulting to the latest committed version."""
    folder = _versions(spark, location)
    name = (
        folder.last_name("[0-9]*.json")
        if number is None
        else _manifest_file_name(number)
    )
    if name is None:
        return Version(spark, location)
    return Version(
        spark,
        location,
        int(name.removesuffix(".json")),
        **json.loads(folder.read_text(name)),
    )


def _count_folders_to_compact(additions: int) -> int:
    count = 1
    while additions % FOLDERS_PER_MERGE == 0:
        additions = additions // FOLDERS_PER_MERGE
        count = count + FOLDERS_PER_MERGE - 1
    return count


def _versions(spark: SparkSession, location: str) -> HadoopFolder:
    return HadoopFolder(spark, f"{location}/versions")


def _manifest_file_name(number: int) -> str:
    return f"{number:012d}.json"


def _new_data_folder(table: str) -> str:
    return f"data/{table}-{uuid4().hex}"


def _empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    return (
        spark.range(1)
        .select(
            *(F.lit(None).cast(column.dataType).alias(column.name) for column in schema)
        )
        .limit(0)
    )
