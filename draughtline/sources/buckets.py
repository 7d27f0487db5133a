"""Tables bucketed by one column, so that joins and aggregations on that column avoid a shuffle.

Spark only gets bucketing metadata from the catalog, so each table is registered there until it has been loaded.
"""

from __future__ import annotations

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# Parquet v2 delta-encodes sorted IDs and timestamps.
_COMPACT_WRITE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


@dataclass(frozen=True)
class Buckets:
    """A layout of ``count`` buckets on ``column``, each sorted by ``column`` and then any ``order`` columns present."""

    column: str
    count: int
    order: tuple[str, ...] = ()

    def dealt(self, df: DataFrame) -> DataFrame:
        """Repartition to one partition per bucket. No shuffle occurs if the data is already partitioned this way."""
        return df.repartition(self.count, self.column)

    def write(self, df: DataFrame, path: str) -> DataFrame:
        """Write ``df`` as a bucketed table to an unused path and return a DataFrame backed by the written files."""
        table = f"buckets_{uuid4().hex}"
        sort_columns = (name for name in self.order if name in df.columns)
        writer = self.dealt(df).write.bucketBy(self.count, self.column)
        writer.sortBy(self.column, *sort_columns).saveAsTable(
            table, "parquet", path=path, **_COMPACT_WRITE_OPTIONS
        )
        return _opened(df.sparkSession, table)

    def read(self, spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
        """Read a bucketed table that ``write`` created at ``path``, using the given DDL schema."""
        table = f"buckets_{uuid4().hex}"
        bucket_clause = f"CLUSTERED BY ({self.column}) INTO {self.count} BUCKETS"
        spark.sql(
            f"CREATE TABLE {table} ({schema_ddl}) USING parquet {bucket_clause} LOCATION :path",
            {"path": path},
        )
        return _opened(spark, table)


def _opened(spark: SparkSession, table: str) -> DataFrame:
    try:
        df = spark.table(table)
        # Spark preserves bucketing through a union only if the table qualifier is stripped from the columns.
        return df.toDF(*df.columns)
    finally:
        # The table is external, so dropping it doesn't delete its files.
        spark.sql(f"DROP TABLE {table}")
