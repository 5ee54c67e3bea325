"""Structured Streaming jobs.

Each job streams the files of an input table, updates the tables at its ``output`` location, and
returns its result once all available data is processed. When rerun with the same location, it
resumes from its checkpoint and reads only new files.
"""
