"""The reports. Each is a function of DataFrames and parameters returning a DataFrame.

Functions take the event log already read with :mod:`ecomlens.sources` (cut to a day
range there, so the range reaches the Parquet scan) and never collect rows.
"""
