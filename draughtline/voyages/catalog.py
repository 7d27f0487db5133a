"""Map cargo grades to commodities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draughtline.operators.joins import filter_not_null, lookup
from draughtline.settings import CRUDE
from draughtline.sources.tables import Tables

CRUDE_FAMILY = "CRUDE"


def build_catalog(tables: Tables) -> DataFrame:
    """Build a catalogue that maps each grade ``code`` to its family ``cd_report`` and commodity ``cmdty``."""
    products = tables.products.join(tables.commodities, "cd_report", "left")
    crudes = _get_non_product_crudes(tables).withColumns(
        {"cmdty": F.lit(CRUDE), "cd_report": F.lit(CRUDE_FAMILY)}
    )
    return (
        products.select("cmdty", "cd_report", F.col("product_code").alias("code"))
        .unionByName(crudes)
        .distinct()
    )


def filter_by_commodity(
    reports: DataFrame, tables: Tables, commodity: str
) -> DataFrame:
    """Keep the reports whose grade exactly matches a catalogue grade for the commodity."""
    families = tables.commodities.where(F.col("cmdty") == commodity)
    grades = tables.products.join(families, "cd_report", "left_semi").select(
        "product_code"
    )
    if commodity == CRUDE:
        grades = grades.union(_get_non_product_crudes(tables))
    return lookup(reports, grades.toDF("grade"), ["grade"], "left_semi")


def _get_non_product_crudes(tables: Tables) -> DataFrame:
    """Return crude grades that aren't products. As with SQL ``NOT IN``, any null product code yields no rows."""
    product_codes = tables.products.select(F.col("product_code").alias("code"))
    null_code_count = product_codes.agg(F.count_if(F.col("code").isNull())).scalar()
    crudes = filter_not_null(tables.crude_grades.toDF("code"), "code")
    return crudes.join(product_codes, "code", "left_anti").where(null_code_count == 0)
