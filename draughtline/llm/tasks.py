"""Run vectorized kernels on executors over size-bounded slices of Arrow batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager
from pathlib import Path
from threading import Lock
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from draughtline.session import configured
from draughtline.sources.files import HadoopFolder
from draughtline.sources.scratch import application_folder

SLICE_BYTES = 1 << 20
SLICE_ROWS = 4096
BATCH_BYTES = 8 << 20

# Takes one Arrow array per input column and returns one array or list per output column, in schema order.
Kernel = Callable[..., Sequence[Any]]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_apps: set[str] = set()
_shipping_lock = Lock()


def apply_kernel(
    spark: SparkSession,
    kernel: Kernel,
    schema: str,
    *inputs: Column,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Return a struct column computed by ``kernel`` on slices of about ``slice_bytes`` of the first input."""
    prepare_workers(spark)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute(*arrays: pa.Array) -> pa.Array:
        batches = [
            _to_record_batch(kernel(*chunk), arrow_schema)
            for chunk in iter_slices(arrays, slice_bytes)
        ]
        return (
            pa.Table.from_batches(batches, arrow_schema)
            .to_struct_array()
            .combine_chunks()
        )

    # Mark the UDF nondeterministic so Spark doesn't evaluate it a second time for a filter on its result.
    return F.arrow_udf(compute, spark_schema).asNondeterministic()(*inputs)


def flat_map_kernel(
    df: DataFrame, kernel: Kernel, schema: str, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Run ``kernel`` on slices of about ``slice_bytes`` of the first column, emitting any number of rows per slice."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_slices(batch.columns, slice_bytes):
                yield _to_record_batch(kernel(*chunk), arrow_schema)

    return df.toDF(*(f"input_{i}" for i in range(len(df.columns)))).mapInArrow(
        map_batches, schema
    )


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers, and cap the Arrow batch size unless the session already sets it.

    The package is staged in the shared folder, so executors that start later can also fetch it.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)
    with _shipping_lock:
        if (
            spark.sparkContext.applicationId in _shipped_apps
            or not _PACKAGE_DIR.is_dir()
        ):
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    source.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    source.read_bytes(),
                )
        folder = application_folder(spark)
        zip_name = f"{_PACKAGE_DIR.name}-sources.zip"
        HadoopFolder(spark, folder).create_file(zip_name, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder}/{zip_name}")
        _shipped_apps.add(spark.sparkContext.applicationId)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files right away instead of at the next garbage collection. Use for materialized steps."""
    return configured(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def iter_slices(
    arrays: Sequence[pa.Array], slice_bytes: int
) -> Iterator[list[pa.Array]]:
    """Yield row-aligned slices of ``arrays``, each with about ``slice_bytes`` of the first array (texts or vectors)."""
    if pa.types.is_list(arrays[0].type):
        byte_ends = 8 * np.cumsum(
            pc.list_value_length(arrays[0]).to_numpy(), dtype=np.int64
        )
    else:
        byte_ends = np.cumsum(pc.binary_length(arrays[0]).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(byte_ends):
        stop_by_size = np.searchsorted(
            byte_ends, (byte_ends[start - 1] if start else 0) + slice_bytes, "right"
        )
        stop = min(max(int(stop_by_size), start + 1), start + SLICE_ROWS)
        yield [array[start:stop] for array in arrays]
        start = stop


def _to_record_batch(columns: Sequence[Any], schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)
