"""Column expressions shared by builders and reports."""

from flightmart.functions.dates import add_months, as_date, as_timestamp, date_key, date_key_of, dim_date, key_to_date
from flightmart.functions.labels import airport_label, band_label, route_label
from flightmart.functions.numeric import half_up_pct, half_up_ratio, money_sum

__all__ = [
    "add_months",
    "airport_label",
    "as_date",
    "as_timestamp",
    "band_label",
    "date_key",
    "date_key_of",
    "dim_date",
    "half_up_pct",
    "half_up_ratio",
    "key_to_date",
    "money_sum",
    "route_label",
]
