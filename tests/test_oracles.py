"""Every query with reference SQL against DuckDB over the same tables, on the small and the odd tables."""

import pytest

from flightmart import catalog
from flightmart.oracle_check import compare_rows, duckdb_connection
from flightmart.oracles import oracle_queries
from flightmart.sources.schemas import TABLE_SCHEMAS

ORDERED = {"missing_flights_by_day", "monthly_revenue_trend"}
NAMES = sorted(oracle_queries())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    return folder, duckdb_connection(folder, list(TABLE_SCHEMAS))


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, tables, name):
    folder, con = tables
    cur = con.execute(oracle_queries()[name])
    columns = [d[0] for d in cur.description]
    expected = cur.fetchall()
    got = getattr(catalog, name)(spark, folder)
    assert compare_rows(got, expected, columns, places=6, ordered=name in ORDERED) == []
