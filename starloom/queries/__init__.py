"""Single-call entry points for running each job and analysis on a folder of Parquet extracts.

Each function takes a SparkSession and a folder containing ``<table>.parquet`` for the raw feeds,
and returns a DataFrame. Calls are independent and need no setup: analyses derive their inputs on
the fly, and jobs that write tables use their own scratch warehouse in the cluster's shared folder.
To run many queries against the same load, publish it once with :mod:`starloom.jobs` and run
:mod:`starloom.plans` on the published star schema instead.

The ``sql`` folder contains equivalent plain SQL queries; see :mod:`starloom.queries.specification`.
"""
