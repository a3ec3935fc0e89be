"""ledgerspark: multi-company, multi-segment ledger analytics on Apache Spark.

Journal lines carry two independent segment tags, a branch and an operating
unit. The library reads a double-entry ledger stored as Parquet tables and
computes general and partner ledgers, trial balances, ageing, cash flow,
journal and tax summaries, budgets against actuals, inter-unit clearing,
row visibility and integrity checks, all as lazy Spark DataFrames built from
built-in SQL functions, so that Catalyst plans them and they scale with the
cluster.

Layout:

* ``sources``   reading the ledger tables with declared schemas, writing tables
* ``functions`` reusable Column expressions (money rounding, dates, currency)
* ``operators`` the report and posting operators, pure DataFrame -> DataFrame
* ``plans``     ready-made jobs over a ledger folder with default parameters
* ``streaming`` Structured Streaming forms of the posting and totals jobs
"""

from ledgerspark.session import get_session, checkpoint_dir
from ledgerspark.sources.ledger import Ledger

__all__ = ["Ledger", "get_session", "checkpoint_dir"]
