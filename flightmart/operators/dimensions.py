"""Dimension builders: airports, airlines, airplanes and routes.

Each returns the dimension's attribute columns keyed by the natural key;
surrogate keys are added by :func:`with_keys` (fresh build) or by the jobs'
merges (stored dimension). The reference tables are small and of fixed size,
so Spark's planner broadcasts them in joins under its own size threshold.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.functions.labels import airport_label, route_label
from flightmart.operators.keys import assign_keys
from flightmart.operators.merge import upsert
from flightmart.sources.scan import date_in_window

DIM_KEYS = {
    "dim_airport": (["airport_id"], "airport_key"),
    "dim_airline": (["airline_id"], "airline_key"),
    "dim_airplane": (["airplane_id"], "airplane_key"),
    "dim_route": (["from_airport_id", "to_airport_id"], "route_key"),
}


def dim_airport(airport: DataFrame, airport_geo: DataFrame) -> DataFrame:
    """One row per airport, with city, country and coordinates where known and a display label.

    Geography rows of unknown airports fall away in the left join.
    """
    geo = airport_geo.select("airport_id", "city", "country", "latitude", "longitude")
    return airport.join(geo, "airport_id", "left").select(
        "airport_id",
        "iata",
        "icao",
        F.col("name").alias("airport_name"),
        "city",
        "country",
        "latitude",
        "longitude",
        airport_label(F.col("iata"), F.col("icao"), F.col("name")).alias("airport_label"),
    )


def dim_airline(airline: DataFrame, airports: DataFrame) -> DataFrame:
    """One row per airline with its base airport's label (NULL when that airport is unknown)."""
    base = airports.select(
        F.col("airport_id").alias("base_airport_id"), F.col("airport_label").alias("base_airport_label")
    )
    return airline.select(
        "airline_id",
        "iata",
        F.col("airlinename").alias("airline_name"),
        F.col("base_airport").alias("base_airport_id"),
    ).join(base, "base_airport_id", "left").select(
        "airline_id", "iata", "airline_name", "base_airport_id", "base_airport_label"
    )


def dim_airplane(airplane: DataFrame, airplane_type: DataFrame, airline: DataFrame) -> DataFrame:
    """One row per airplane with type identifier, description and owner's name, each NULL when unknown."""
    types = airplane_type.select(
        "type_id", F.col("identifier").alias("type_identifier"), F.col("description").alias("type_description")
    )
    owners = airline.select("airline_id", F.col("airlinename").alias("airline_name"))
    return (
        airplane.join(types, "type_id", "left")
        .join(owners, "airline_id", "left")
        .select(
            "airplane_id", "capacity", "type_id", "type_identifier", "type_description", "airline_id", "airline_name"
        )
    )


def route_pairs(flight: DataFrame, end: dt.date | None = None, start: dt.date | None = None) -> DataFrame:
    """Distinct directed (from, to) pairs of flights departing in the window (all flights without one)."""
    rows = flight if end is None else flight.where(date_in_window(F.col("departure"), start, end))
    return rows.select(
        F.col("from").alias("from_airport_id"), F.col("to").alias("to_airport_id")
    ).distinct()


def dim_route(flight: DataFrame, airports: DataFrame, end: dt.date | None = None, start: dt.date | None = None) -> DataFrame:
    """Directed airport pairs flown up to ``end`` whose two airports exist, labelled at both ends.

    ``(a, b)`` and ``(b, a)`` are separate routes; ``from = to`` is kept.
    """
    return label_routes(route_pairs(flight, end, start), airports)


def label_routes(pairs: DataFrame, airports: DataFrame) -> DataFrame:
    """Labels, cities and countries of both ends of (from_airport_id, to_airport_id) pairs.

    Pairs with an airport missing from ``airports`` drop out.
    """
    ends = airports.select("airport_id", "airport_label", "city", "country")
    origin = ends.select(
        F.col("airport_id").alias("from_airport_id"),
        F.col("airport_label").alias("from_airport_label"),
        F.col("city").alias("from_city"),
        F.col("country").alias("from_country"),
    )
    dest = ends.select(
        F.col("airport_id").alias("to_airport_id"),
        F.col("airport_label").alias("to_airport_label"),
        F.col("city").alias("to_city"),
        F.col("country").alias("to_country"),
    )
    return (
        pairs.join(origin, "from_airport_id")
        .join(dest, "to_airport_id")
        .select(
            "from_airport_id",
            "to_airport_id",
            "from_airport_label",
            "to_airport_label",
            "from_city",
            "from_country",
            "to_city",
            "to_country",
            route_label(F.col("from_airport_label"), F.col("to_airport_label")).alias("route_label"),
        )
    )


def with_keys(name: str, dim: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Add the surrogate key of dimension ``name``, keeping stored members' keys."""
    natural, key = DIM_KEYS[name]
    keyed = assign_keys(stored, dim, natural, key)
    return keyed.select(key, *dim.columns)


def upsert_dimension(name: str, stored: DataFrame | None, snapshot: DataFrame) -> DataFrame:
    """Merge a fresh snapshot of dimension ``name`` into its stored rows.

    New members get keys after the stored maximum in natural-key order;
    matched members keep their key and take the snapshot's values, NULLs
    included; members missing from the snapshot keep their stored values.
    Adds ``change_type`` (inserted, updated, unchanged or kept).
    """
    natural, key = DIM_KEYS[name]
    keyed = assign_keys(stored, snapshot, natural, key).select(key, *snapshot.columns)
    return upsert(stored, keyed, natural, [c for c in snapshot.columns if c not in natural])
