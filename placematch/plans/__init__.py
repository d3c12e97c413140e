"""Batch jobs.

Each job takes a SparkSession and a data directory containing the input tables, accepts its settings
as keyword arguments, and returns a DataFrame. Jobs that write tables or files also take an output
``area``, and create a new one in the shared scratch directory if none is given.
"""
