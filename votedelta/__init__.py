"""votedelta: compare election results across two periods on Spark.

The package turns differently shaped result feeds into one candidate table,
rolls precinct returns up to each party's leading candidates, computes each
party's vote ratio between two elections per state and district, attaches
covariates (legislator scores scraped from stored HTML pages, and a
House-versus-President ticket gap reached through a county crosswalk) and fits
per-party least-squares models with coefficient tables and confidence bands.

Every operator is a function from DataFrames to a DataFrame, built from
built-in Spark SQL expressions so that Catalyst can push filters and prune
columns down to the Parquet scans.  ``votedelta.catalog`` wires the operators
to a folder of Parquet tables, one function per named query.
"""

__all__ = ["catalog", "functions", "operators", "plans", "sources", "streaming"]
