"""Ready-to-run jobs over a folder of the delivered tables.

Each job takes ``(spark, root)``, where ``root`` holds one Parquet dataset
per table (``finance_hourly.parquet`` and so on), and returns a DataFrame.
Jobs bind the operators of :mod:`valuecast.operators` to the betting-site
column names of :mod:`valuecast.plans.presets`.
"""
