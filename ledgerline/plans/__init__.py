"""The banking jobs: extract, bronze, silver, gold, quality and history.

Functions taking ``(spark, folder)`` read the pipeline's source tables from
``folder`` (``<folder>/<table>.parquet``) and return a DataFrame; the others
transform DataFrames.
"""
