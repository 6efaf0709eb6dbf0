"""Source tables: declared schemas, typed scans, window filters and validated landing."""

from flightmart.sources.scan import (
    SchemaMismatch,
    Sources,
    check_schema,
    date_in_window,
    flights_in_window,
    read_jdbc_source,
    read_source,
    source_scan,
    window_scan,
)
from flightmart.sources.schemas import SOURCE_KEYS, SOURCE_SCHEMAS, SOURCE_TABLES

__all__ = [
    "SOURCE_KEYS",
    "SOURCE_SCHEMAS",
    "SOURCE_TABLES",
    "SchemaMismatch",
    "Sources",
    "check_schema",
    "date_in_window",
    "flights_in_window",
    "read_jdbc_source",
    "read_source",
    "source_scan",
    "window_scan",
]
