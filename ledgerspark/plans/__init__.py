"""Ready-made jobs: each reads a ledger folder and runs one operator with default parameters.

Every job is a function ``job(spark, location, **parameters) -> DataFrame``.
``location`` is the folder holding the ledger's Parquet tables, or a
configured ``Ledger`` (for example one marked ``unique_rows`` or reading a
year-partitioned line table). The defaults live in ``plans.defaults`` and
every one can be overridden by keyword.
"""
