"""Display labels of airports and routes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators of the display labels, as the dashboard shows them.
AIRPORT_LABEL_SEPARATOR = " - "
ROUTE_LABEL_SEPARATOR = " -> "


def airport_label(iata: Column, icao: Column, name: Column) -> Column:
    """IATA code (ICAO when IATA is NULL), ``' - '``, then the name; NULL only if the name is."""
    return F.concat(F.coalesce(iata, icao), F.lit(AIRPORT_LABEL_SEPARATOR), name)


def route_label(from_label: Column, to_label: Column) -> Column:
    return F.concat(from_label, F.lit(ROUTE_LABEL_SEPARATOR), to_label)


def band_label(start: Column, end: Column) -> Column:
    """``'100-124'`` for a price band, both ends written as integers."""
    return F.concat(start.cast("bigint").cast("string"), F.lit("-"), end.cast("bigint").cast("string"))
