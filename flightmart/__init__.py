"""flightmart: a flight-operations star schema built and kept current with Spark.

Raw operational tables (airports, airlines, fleet, flights, bookings, weather)
become five dimensions and four facts on Parquet. Loads run one closed business
day at a time, in batch or from a stream; reports and reconciliation checks are
DataFrame functions over the facts.

Layout:

* ``sources``    declared source schemas, scans, validation and landing
* ``functions``  column expressions: date keys, exact half-up ratios, labels
* ``operators``  dimension and fact builders, merges, surrogate keys, skew handling
* ``plans``      reports, analytics, network analysis and quality checks
* ``warehouse``  the on-disk warehouse and its load jobs
* ``streaming``  Structured Streaming variants of the loads
* ``catalog``    runnable queries, each a function of (spark, source_dir)
"""

__version__ = "0.1.0"
