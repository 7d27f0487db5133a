"""Helpers for reading corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from draughtline.sources.files import HadoopFolder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be a file or a directory.

    The queries use ``documents`` (doc_id, text, lang), ``labels`` (doc_id, toxic), ``benchmark`` (item_id, text),
    ``pages`` (page_id, url) and ``embeddings`` (vec_id, embedding, label), plus ``url_labels`` (url, blocked) if it
    exists.
    """
    return spark.read.parquet(f"{folder}/{name}.parquet")


def has_table(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether ``<folder>/<name>.parquet`` exists."""
    return f"{name}.parquet" in HadoopFolder(spark, folder).names(f"{name}*")
