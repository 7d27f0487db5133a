"""Per-file schema validation for Parquet tables.

Spark reads a column that is missing from a file as null, and schema merging doesn't reveal the problem either, so each
file's footer must be read individually.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from draughtline.sources.files import escape_glob_path
from draughtline.sources.schemas import SCHEMAS, InvalidInput, validate_schema

MAX_FILES_CHECKED_ON_DRIVER = 8

_FOOTERS_PER_TASK = 200


def validate_file_schemas(spark: SparkSession, table: str, files: list[str]) -> None:
    """Refuse a table if any of these files has other columns or types than the declared ones.

    A column may also stand in the names of the file's folders, as in a partitioned table.
    """
    for file in (
        files
        if len(files) <= MAX_FILES_CHECKED_ON_DRIVER
        else _pick_file_per_schema(spark, files)
    ):
        partition_fields = [
            field for field in SCHEMAS[table] if f"/{field.name}=" in file
        ]
        try:
            validate_schema(
                table,
                StructType(
                    [
                        *spark.read.parquet(escape_glob_path(file)).schema,
                        *partition_fields,
                    ]
                ),
            )
        except InvalidInput as error:
            raise InvalidInput(f"{error}, in {file}") from None


def _pick_file_per_schema(spark: SparkSession, files: list[str]) -> Iterable[str]:
    """Return one file per distinct schema, reading the footers on the executors.

    A file that Arrow can't open is treated as having a unique schema, so that Spark reads it instead.
    """

    def read_schema_key(file: str) -> str:
        try:
            schema = pq.read_schema(file.replace("s3a://", "s3://", 1))
        except (OSError, pa.ArrowException):
            return file
        return repr([(field.name, str(field.type)) for field in schema])

    def add_schema_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "layout",
                pa.array(map(read_schema_key, batch["file"].to_pylist()), pa.string()),
            )

    files_df = spark.createDataFrame(pa.table({"file": files})).repartition(
        1 + len(files) // _FOOTERS_PER_TASK
    )
    samples = (
        files_df.mapInArrow(add_schema_keys, "file string, layout string")
        .groupBy("layout")
        .agg(F.min("file"))
    )
    return (file for _, file in samples.toLocalIterator())
