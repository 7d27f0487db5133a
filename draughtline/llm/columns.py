"""Column expressions and join helpers whose temporary columns never collide with the caller's columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draughtline.operators.joins import lookup


def sanitize_utf8(col_name: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing nulls with empty strings and invalid bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name).cast("string"), F.lit("")))


def text_bytes() -> Column:
    """Return the raw bytes of the ``text`` column, treating null as empty."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def digest(content: Column) -> Column:
    """Return a 128-bit hash (truncated SHA-256) for use as a join or grouping key."""
    return F.unhex(F.substring(F.sha2(content, 256), 1, 32))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it per element in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def unique_column_name(*dfs: DataFrame) -> str:
    """Return a temporary column name that is not a substring of any existing column name."""
    name = "_spare"
    while any(name in col_name.lower() for df in dfs for col_name in df.columns):
        name += "_"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing any columns with the same names."""
    temp_col = unique_column_name(df)
    with_struct_df = df.withColumn(temp_col, struct)
    field_names = with_struct_df.schema[temp_col].dataType.names
    return with_struct_df.drop(*field_names).select("*", f"{temp_col}.*").drop(temp_col)


def left_join_lookup(
    df: DataFrame, join_key: Column, lookup_df: DataFrame
) -> DataFrame:
    """Add the other columns of ``table`` from its row whose ``key`` is the given one; nulls if there is none."""
    key_col = unique_column_name(df, lookup_df)
    value_cols = [col_name for col_name in lookup_df.columns if col_name != "key"]
    return lookup(
        df.withColumn(key_col, join_key).drop(*value_cols),
        lookup_df.withColumnRenamed("key", key_col),
        [key_col],
    ).drop(key_col)
