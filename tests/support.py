"""Test helpers for building small input tables and comparing results."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from draughtline.plain_sql import expand_sql, plain_sql
from draughtline.session import configured
from draughtline.sources.schemas import SCHEMAS


def day(offset: float) -> datetime:
    """Return the timestamp `offset` days after 2024-01-01. Day 366 is the default run time."""
    return datetime(2024, 1, 1) + timedelta(days=offset)


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write an input table's rows to a Parquet file. Missing columns are filled with nulls."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name])), path
    )


def write_tables(folder: Path, **rows: list[dict]) -> str:
    """Write all input tables to a folder. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        write_rows(
            folder / f"{table_name}.parquet", table_name, rows.get(table_name, [])
        )
    return str(folder)


def create_df(spark: SparkSession, schema_ddl: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and a list of tuples."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_tuples(rows: DataFrame | pa.Table) -> list[tuple]:
    """Collect a DataFrame or Arrow table into a list of tuples."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def count_scanned_rows(rows: DataFrame) -> int:
    """Run a query and return the total number of rows output by its file scans. The query must have no shuffle."""
    rows.collect()
    scans = rows._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(index).metrics().apply("numOutputRows").value()
        for index in range(scans.size())
    )


def count_downstream_shuffles(rows: DataFrame, source: str) -> int:
    """Return the maximum number of shuffles in the physical plan between any scan of `source` and the result."""

    def count_shuffles(node: JavaObject) -> list[int]:
        children = [
            node.children().apply(index) for index in range(node.children().size())
        ]
        if not children:
            return [0] if source in node.simpleString(1000) else []
        return [
            count + (node.nodeName() == "Exchange")
            for child in children
            for count in count_shuffles(child)
        ]

    with configured(rows.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = rows.select("*")._jdf.queryExecution().executedPlan()
        return max(
            count_shuffles(
                plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
            )
        )


@cache
def database(folder: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with the folder's input tables registered as views."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table_name} AS SELECT * FROM '{folder}/{table_name}.parquet'"
        )
    return connection


def stated(folder: str, name: str, **parameters: str) -> pa.Table:
    """Run one of the library's reference SQL statements in DuckDB and return the result."""
    return database(folder).sql(plain_sql(name, **parameters)).to_arrow_table()


def sql(folder: str, sql_text: str, **result_tables: pa.Table) -> list[tuple]:
    """Run a query that can use the input tables, the library's reference SQL statements and `result_tables`."""
    for name, table in result_tables.items():
        database(folder).register(name, table)
    return database(folder).sql(expand_sql(sql_text)).fetchall()


def assert_same_rows(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, counting duplicates and ignoring row order. Floats use a tolerance."""
    actual = actual_df.toArrow()
    assert [(column.name, column.type) for column in actual.schema] == [
        (c.name, c.type) for c in expected.schema
    ]
    float_cols = [
        column.name for column in actual.schema if pa.types.is_floating(column.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    actual_rows = Counter(collect_tuples(actual.select(exact_cols)))
    expected_rows = Counter(collect_tuples(expected.select(exact_cols)))
    assert {
        "extra": list(actual_rows - expected_rows)[:3],
        "missing": list(expected_rows - actual_rows)[:3],
    } == {"extra": [], "missing": []}
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    for name in float_cols:
        actual_col, expected_col = (
            table.sort_by(sort_keys)[name] for table in (actual, expected)
        )
        assert actual_col.is_null().to_pylist() == expected_col.is_null().to_pylist()
        assert actual_col.drop_null().to_pylist() == pytest.approx(
            expected_col.drop_null().to_pylist(), rel=1e-9, abs=1e-9
        )
