"""Parsing and normalization of free text entered by agents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Direction values of a report. X means the agent didn't specify one.
LOAD = "LOAD"
DISCHARGE = "DISCHARGE"
UNSTATED = "X"

# Placeholders that agents enter for an unknown next or previous port.
NEXT_PORT_PLACEHOLDERS = ("TBN", "N/A", "TBA", "TBC")
PREVIOUS_PORT_PLACEHOLDERS = ("TBN", "N/A")

# Output value for a class or country that can't be determined.
UNKNOWN = "UNKNOWN"


def normalize_name(text: Column | str) -> Column:
    """Uppercase a name and trim surrounding spaces for comparison. Tabs and accents are preserved."""
    return F.upper(F.trim(text))


def parse_side(direction: Column | str) -> Column:
    """Parse a direction as ``LOAD`` or ``DISCHARGE``, returning null for any other value."""
    normalized = normalize_name(direction)
    return F.when(normalized.isin(LOAD, DISCHARGE), normalized)
