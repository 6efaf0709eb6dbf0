"""Operators: dimension and fact builders, merges, surrogate keys and skew-safe joins."""

from flightmart.operators.dimensions import dim_airline, dim_airplane, dim_airport, dim_route, route_pairs, with_keys
from flightmart.operators.facts import (
    arrival_horizon,
    arrival_horizon_df,
    booking_measures,
    fact_booking_by_flight,
    fact_daily_airport_traffic,
    fact_flight,
    fact_weather,
    finish_measures,
)
from flightmart.operators.keys import assign_keys, dense_index
from flightmart.operators.merge import first_per_key, insert_missing, load_metrics, replace_range, upsert
from flightmart.operators.skew import hot_keys, split_hot_join

__all__ = [
    "arrival_horizon",
    "arrival_horizon_df",
    "assign_keys",
    "booking_measures",
    "dense_index",
    "dim_airline",
    "dim_airplane",
    "dim_airport",
    "dim_route",
    "fact_booking_by_flight",
    "fact_daily_airport_traffic",
    "fact_flight",
    "fact_weather",
    "finish_measures",
    "first_per_key",
    "hot_keys",
    "insert_missing",
    "load_metrics",
    "replace_range",
    "route_pairs",
    "split_hot_join",
    "upsert",
    "with_keys",
]
