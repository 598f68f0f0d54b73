"""ledgerlens: sales analytics over a retail star schema, built on Spark's DataFrame API.

The package turns one fact table of order lines and two dimensions (customers and
products) into the reports a reporting team needs: data profiles and quality audits,
headline KPIs, growth and seasonality, customer segmentation and retention, rankings,
revenue shares and product margins.  Every report is a lazy function from DataFrames
to a DataFrame, so Catalyst plans each one end to end and the same code runs on a
laptop or a cluster.

Layout:

- ``sources``   -- declared schemas, validation and loading of the star tables
- ``functions`` -- column expressions with exact integer and rounding semantics
- ``operators`` -- reusable building blocks (joins, rollups, shares, rankings, ...)
- ``plans``     -- the named reports, report suites and the dashboard refresh
- ``streaming`` -- incremental versions of the monthly and daily revenue reports
"""

__version__ = "0.1.0"
