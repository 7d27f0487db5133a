"""Loading and validation of a run's input tables."""

from __future__ import annotations

from datetime import datetime
from functools import partial, reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draughtline.functions.times import moment
from draughtline.session import run_concurrently
from draughtline.sources.files import escape_glob_path
from draughtline.sources.footers import validate_file_schemas
from draughtline.sources.schemas import (
    SCHEMAS,
    UNIQUE_KEYS,
    InvalidInput,
    validate_schema,
)

BATCH_BYTES_SETTING = "spark.draughtline.streamBatchBytes"
DEFAULT_BATCH_BYTES = 64 << 30
FILE = "file"

_FILE_FINGERPRINT_EXPR = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"


class Tables:
    """The input tables, exposed as attributes such as ``tables.port_calls``.

    Each table is loaded lazily from ``<folder>/<name>.parquet`` (a file or a folder) and rejected if any of its files
    doesn't match the declared schema. To use a table from another source, such as a catalogue, override it by passing
    a DataFrame as a keyword argument named after the table.
    """

    agent_reports: DataFrame
    port_calls: DataFrame
    voyage_overrides: DataFrame
    vessels: DataFrame
    vessel_tonnage: DataFrame
    places: DataFrame
    place_cargo: DataFrame
    countries: DataFrame
    port_aliases: DataFrame
    products: DataFrame
    crude_grades: DataFrame
    commodities: DataFrame

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **overrides: DataFrame
    ) -> None:
        if unknown := sorted(overrides.keys() - SCHEMAS.keys()):
            raise InvalidInput(f"not input tables: {unknown}")
        for name, df in overrides.items():
            validate_schema(name, df.schema)
        self.spark = spark
        self._folder = folder
        self._given = overrides
        self._opened: dict[str, DataFrame] = {}
        self._checked_stream_files: dict[str, set[str]] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        if name in self._given:
            return self._given[name]
        if name not in self._opened:
            df = self._read(name)
            validate_file_schemas(self.spark, name, df.inputFiles())
            # The file listing is fixed at load time, so all stages of a run must share the first DataFrame loaded.
            self._opened.setdefault(name, df)
        return self._opened[name]

    def replace(self, **overrides: DataFrame) -> Tables:
        """Return a copy with the given tables overridden."""
        updated = Tables(self.spark, self._folder, **{**self._given, **overrides})
        updated._opened, updated._checked_stream_files = (
            self._opened,
            self._checked_stream_files,
        )
        return updated

    def known_before(self, cutoff: datetime) -> Tables:
        """Return a point-in-time view with only the reports ingested and the calls started before ``cutoff``."""
        return self.replace(
            agent_reports=self.agent_reports.where(
                F.col("archive_time") < moment(cutoff)
            ),
            port_calls=self.port_calls.where(F.col("date_arrive") < moment(cutoff)),
        )

    def stream(self, name: str, **options: str) -> DataFrame:
        """Return the table's override if there is one; otherwise validate its existing files and open a file stream.

        ``options`` are passed to Spark's file source. If they don't limit the batch size, ``BATCH_BYTES_SETTING`` does,
        so a backlog is processed incrementally and an interruption loses only the current batch's progress.
        """
        if name in self._given:
            return self._given[name]
        self._checked_stream_files.setdefault(
            name, set(getattr(self, name).inputFiles())
        )
        if not options.keys() & {"maxFilesPerTrigger", "maxBytesPerTrigger"}:
            options["maxBytesPerTrigger"] = self.spark.conf.get(
                BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES)
            )
        # The file source treats a plain path as a folder, whereas a glob pattern can also match a single file.
        pattern = self._path("{" + name + "}")
        return (
            self.spark.readStream.schema(SCHEMAS[name])
            .options(**options)
            .parquet(pattern)
        )

    def require_valid_deliveries(self) -> None:
        """Validate the schemas of files added to streamed tables since the last check."""
        for name, validated_files in list(self._checked_stream_files.items()):
            current_files = set(self._read(name).inputFiles())
            validate_file_schemas(
                self.spark, name, sorted(current_files - validated_files)
            )
            self._checked_stream_files[name] = current_files

    def require_valid(self, *names: str) -> None:
        """Validate the named tables (all by default), raising on a schema mismatch or a duplicate lookup key."""
        names = names or tuple(SCHEMAS)
        run_concurrently(self.spark, *(partial(getattr, self, name) for name in names))
        key_dfs = [
            getattr(self, name).select(
                F.lit(name).alias("table"), F.col(key).cast("string").alias("key")
            )
            for name, key in UNIQUE_KEYS.items()
            if name in names
        ]
        if key_dfs:
            key_counts = (
                reduce(DataFrame.union, key_dfs)
                .dropna()
                .groupBy("table", "key")
                .count()
            )
            if duplicate := key_counts.where(F.col("count") > 1).first():
                raise InvalidInput(
                    f"{duplicate.table} holds {UNIQUE_KEYS[duplicate.table]} {duplicate.key!r} more than once"
                )

    def fingerprints(self) -> dict[str, str]:
        """Return a fingerprint of each table's file paths, sizes and modification times, without reading any rows.

        Changes to a DataFrame override can't be detected, so it gets a new fingerprint on every call.
        """
        hashes = run_concurrently(
            self.spark, *(partial(self._fingerprint, name) for name in SCHEMAS)
        )
        return dict(zip(SCHEMAS, hashes, strict=True))

    def stamped(self, name: str) -> DataFrame:
        """Return a table with a ``file`` column that hashes the source file's path, size and modification time.

        The column is 0 for a DataFrame override. Filtering on it lets Spark skip non-matching files.
        """
        return getattr(self, name).withColumn(
            FILE, F.expr("0L" if name in self._given else _FILE_FINGERPRINT_EXPR)
        )

    def file_stamps(self, name: str) -> set[int] | None:
        """Return the file hashes used by ``stamped`` without reading any rows, or None for a DataFrame override."""
        return (
            None
            if name in self._given
            else {
                row[0]
                for row in self._files(name)
                .selectExpr(_FILE_FINGERPRINT_EXPR)
                .collect()
            }
        )

    def _fingerprint(self, name: str) -> str:
        if name in self._given:
            return uuid4().hex
        return str(
            self._files(name)
            .agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
            .first()[0]
        )

    def _files(self, name: str) -> DataFrame:
        return self.spark.read.load(
            [escape_glob_path(file) for file in getattr(self, name).inputFiles()],
            "binaryFile",
        )

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def _path(self, name: str) -> str:
        if self._folder is None:
            raise InvalidInput(
                f"{name} was not given, and there is no folder to read it from"
            )
        return f"{self._folder}/{name}.parquet"
