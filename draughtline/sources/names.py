"""Register the tables published at a location under stable names in the Spark catalog.

For a table such as ``voyages``, a namespace contains:

- ``voyages_versions``, an external table with one partition for each version ever registered,
- ``publication``, a single-row view that points to the current version,
- ``voyages``, a view of that version's partition.

No data is copied. All views switch atomically when ``publication`` is altered, and Spark resolves views on every
query, so readers in other sessions don't need to refresh. The entries last as long as the catalog does: they outlive
the application if Spark has a metastore.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import SparkSession

from draughtline.sources.store import Version

PUBLICATION = "publication"

_HISTORY_SUFFIX = "_versions"
_SOURCE_PROPERTY = "draughtline.source"


class NamespaceTaken(ValueError):
    """Raised when a publication conflicts with existing catalog entries."""


@dataclass(frozen=True)
class Namespace:
    """A session catalog namespace that exposes the tables published at one location."""

    spark: SparkSession
    name: str

    def __post_init__(self) -> None:
        if not re.fullmatch(r"\w+", self.name, re.ASCII):
            raise ValueError(
                f"a namespace is named by letters, digits and underscores, not {self.name!r}"
            )

    def require_free(self, location: str, tables: Iterable[str]) -> None:
        """Raise if the namespace points to another location or contains unrelated tables with these names."""
        if self._exists(PUBLICATION):
            current_location = (
                self.spark.table(self._qualified(PUBLICATION)).first().location
            )
            if current_location != location:
                raise NamespaceTaken(
                    f"{self.name} shows the tables at {current_location}, not those at {location}"
                )
        elif conflicts := [
            name
            for table in tables
            for name in (table, table + _HISTORY_SUFFIX)
            if self._exists(name)
        ]:
            raise NamespaceTaken(f"{self.name} already holds {', '.join(conflicts)}")

    def show(self, version: Version) -> None:
        """Atomically point the views at the tables of a published version, which may be an earlier one.

        This is idempotent, so it can be rerun after an interruption or against a new catalog. The views keep
        returning the previous version until ``publication`` is switched.
        """
        if not version.tables:
            raise LookupError(f"nothing is published at {version.location}")
        self.require_free(version.location, version.tables)
        self._create(version.location)
        publication = self._qualified(PUBLICATION)
        empty_version = Version(self.spark, version.location)
        self.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {publication} AS {_version_metadata_sql(empty_version)}"
        )
        for table in version.tables:
            self._add_partition(version, table)

        # CREATE OR REPLACE would drop the view first, and readers could find it missing.
        self.spark.sql(f"ALTER VIEW {publication} AS {_version_metadata_sql(version)}")
        for table in version.tables:
            self.spark.sql(
                f"CREATE VIEW IF NOT EXISTS {self._qualified(table)} AS SELECT * EXCEPT (version) "
                f"FROM {self._qualified(table + _HISTORY_SUFFIX)} WHERE version = (SELECT version FROM {publication})"
            )

    def show_query(self, name: str, query: str, location: str) -> None:
        """Create or update a view over the data stored at ``location``, which may differ from the namespace's location.

        The update is atomic. Raises ``NamespaceTaken`` if the name belongs to an object from another source.
        """
        self._create(location)
        # Store a hash because Spark would redact a location containing a word such as "secret".
        view = self._qualified(name)
        source_hash = sha256(location.encode()).hexdigest()
        if not self._exists(name):
            self.spark.sql(
                f"CREATE VIEW {view} TBLPROPERTIES ('{_SOURCE_PROPERTY}' = '{source_hash}') AS {query}"
            )
        elif (
            dict(self.spark.sql(f"SHOW TBLPROPERTIES {view}").collect()).get(
                _SOURCE_PROPERTY
            )
            == source_hash
        ):
            self.spark.sql(f"ALTER VIEW {view} AS {query}")
        else:
            raise NamespaceTaken(
                f"{self.name}.{name} doesn't stand for what is stored at {location}"
            )

    def _create(self, location: str) -> None:
        namespace_location = sql_string_literal(f"{location}/catalogue/{self.name}")
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS `{self.name}` LOCATION {namespace_location}"
        )

    def _add_partition(self, version: Version, table: str) -> None:
        paths = [
            path
            for part in version.parts(table)
            for path in version.folders(table, part)
        ]
        if len(paths) != 1:
            raise ValueError(
                f"{table} wasn't written as a whole, so only its own reader can put it together"
            )
        schema = version.read(table).schema
        history_table = self._qualified(table + _HISTORY_SUFFIX)
        table_location = sql_string_literal(
            f"{version.location}/catalogue/{self.name}/{table}"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {history_table} ({schema.toDDL()}, version BIGINT) USING parquet "
            f"PARTITIONED BY (version) LOCATION {table_location}"
        )
        if (
            self.spark.table(history_table).drop("version").schema.simpleString()
            != schema.simpleString()
        ):
            raise NamespaceTaken(
                f"{self.name}.{table} has other columns than version {version.number}"
            )
        partition_spec = f"PARTITION (version = {version.number})"
        location_clause = f"LOCATION {sql_string_literal(paths[0])}"
        self.spark.sql(
            f"ALTER TABLE {history_table} ADD IF NOT EXISTS {partition_spec} {location_clause}"
        )
        # A location that was cleared and republished reuses version numbers, so the partition may have a stale path.
        self.spark.sql(
            f"ALTER TABLE {history_table} {partition_spec} SET {location_clause}"
        )

    def _exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self._qualified(table))

    def _qualified(self, table: str) -> str:
        return f"`{self.name}`.`{table}`"


def _version_metadata_sql(version: Version) -> str:
    """Build a query of literals, which Spark constant-folds into the partition filter of every view that reads it."""
    run_time = (
        sql_string_literal(version.properties["run_time"])
        if "run_time" in version.properties
        else "NULL"
    )
    return (
        f"SELECT {version.number}L AS version, CAST({run_time} AS TIMESTAMP_NTZ) AS run_time, "
        f"{sql_string_literal(version.location)} AS location"
    )


def sql_string_literal(text: str) -> str:
    """Quote and escape a string as a SQL literal, since view and partition definitions can't take parameters."""
    return "'" + re.sub(r"(['\\])", r"\\\1", text) + "'"
