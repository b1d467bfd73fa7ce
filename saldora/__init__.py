"""saldora: ledger analytics and cash-flow forecasting as Spark jobs.

The package turns household bank ledgers of many owners into reports,
balance histories, recurring-payment suggestions and balance forecasts, and
imports bank feeds and statement files incrementally. Every job is a lazy
DataFrame plan; nothing loops over accounts on the driver.

Layout:

* ``sources``   declared schemas, table readers, bank file parsers and sinks
* ``functions`` column expressions shared by the operators (dates, money, labels)
* ``operators`` DataFrame -> DataFrame transforms (filters, reports, balances,
  schedules, forecasts, imports, table maintenance)
* ``plans``     named jobs that read a table folder and run one operator chain
* ``streaming`` incremental imports built on Structured Streaming
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
