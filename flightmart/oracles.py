"""Reference SQL stating what the queries return, for DuckDB over the source tables.

Each ``sql/<query>.sql`` file is the SQL of one query, written from the
query's definition rather than from the Spark code. A file whose first line
is ``-- with: full_load`` is the final part of a statement that starts with
the shared ``sql/full_load.sql`` common table expressions: the dimensions and
facts of one load from the earliest to the latest departure date. Views
named after the eight source tables must exist in the DuckDB connection.
"""

from __future__ import annotations

from importlib import resources

_PREFIX = "-- with:"


def _text(name: str) -> str:
    return resources.files("flightmart").joinpath("sql", f"{name}.sql").read_text()


def oracle(name: str) -> str:
    """The complete DuckDB statement for query ``name``; for a shared prefix, the prefix itself."""
    body = _text(name)
    first, _, rest = body.partition("\n")
    if first.startswith(_PREFIX):
        base = first[len(_PREFIX):].strip()
        return _text(base).rstrip().rstrip(";") + "\n" + rest
    return body


def oracle_queries() -> dict[str, str]:
    """Every query with reference SQL, by name."""
    names = sorted(
        p.name[:-4]
        for p in resources.files("flightmart").joinpath("sql").iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("full_load") and not p.name.startswith("demo_state")
    )
    return {name: oracle(name) for name in names}
