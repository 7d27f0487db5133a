"""Links: the narrow intermediate representation of voyages passed between pipeline steps.

A link associates a report (``rec_id``) with one passage of its vessel, and ``note`` records the rule that matched.
Duplicate calls and overrides produce duplicate voyage rows. A link stores their count in ``copies`` instead, so heavy
duplication costs nothing until the output is written. The report's long text columns are also joined at the end.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draughtline.functions.text import LOAD
from draughtline.operators.numbering import repeat_rows

PASSAGE_COLUMNS = ("date_depart", "poi_depart", "date_arrive", "poi_arrive")
# Natural key that identifies a voyage across reports and runs.
MOVEMENT_KEY = ("imo", "grade", *PASSAGE_COLUMNS)
LINK_COLUMNS = ("rec_id", "imo", *PASSAGE_COLUMNS, "note", "copies")

# Note values for links not produced by a matching rule, and the suffix for reports checked for shuttle arrivals.
MANUAL_NOTE = "FIND LOAD/DISCH BY X_TABLE"
INTERMEDIATE_NOTE = "FIND DISCHARGE BY ARR BETWEEN DEP AND 1ST ARR"
OPEN_NOTE = "OPEN VOYAGE"
REVISED_SUFFIX = "--REVISED"


def counterpart_poi() -> Column:
    """Return the destination poi for a loading or the origin poi for a discharge. Requires a ``side`` column."""
    return F.when(F.col("side") == LOAD, F.col("poi_arrive")).otherwise(
        F.col("poi_depart")
    )


def union_links(*link_dfs: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Union the given DataFrames, keeping the link columns and any extra columns in ``also``."""
    return reduce(DataFrame.union, (df.select(*LINK_COLUMNS, *also) for df in link_dfs))


def explode_links(links: DataFrame, *also: str) -> DataFrame:
    """Explode each link into ``copies`` voyage rows."""
    return repeat_rows(
        links.select("rec_id", *PASSAGE_COLUMNS, "note", *also, "copies")
    )
