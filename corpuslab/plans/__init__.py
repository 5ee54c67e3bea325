"""Batch jobs.

Each job takes a SparkSession and the input table directory and returns a DataFrame. Jobs that
write data also take an ``output`` location and finish writing before they return.
"""
