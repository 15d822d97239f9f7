"""Whole jobs over a folder of tables: each takes ``(spark, base)`` and returns a DataFrame.

``base`` is the folder holding one ``<table>.parquet`` per input table.
"""
