"""spendcast: forecast what web-shop visitors will spend, as Spark jobs.

Subpackages:
  sources    readers and writers (raw exports, clean table, predictions, submissions)
  functions  column expressions (JSON cells, dates)
  operators  DataFrame -> DataFrame steps (cleaning, folds, features, encoding, ensembles, models)
  plans      jobs over a folder of tables, composed from the operators
  streaming  the cleaning and per-visitor activity jobs as Structured Streaming queries
"""
