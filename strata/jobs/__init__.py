"""Runnable jobs over an environment root.

Each job takes a Spark session and the root holding the layer tables
(``{root}/{name}.parquet``) and returns a DataFrame.  Jobs that publish a
table write it under the session's shared folder and return what they
wrote.
"""
