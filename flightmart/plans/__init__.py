"""Query plans over the star schema: reports, analytics, network analysis and quality checks."""
