"""faregate: ingest and clean datasets published as monthly Parquet files, on Spark.

The package finds file links in index pages, plans and lands the monthly files that
are missing, and cleans trip tables: conform to a target schema, profile NULLs, drop
sparse columns, and check and repair totals against their parts.  Taxi trip records
are the worked example (see :mod:`faregate.presets`).
"""
