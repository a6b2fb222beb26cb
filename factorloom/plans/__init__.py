"""Runnable jobs over the standard tables, grouped by topic.

A job is a public function in a topic's ``jobs`` module. It takes a SparkSession and the directory of
input tables, followed by keyword options, and returns a DataFrame. Jobs that write output accept
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

If a job's result can be expressed in plain SQL, a ``<job>.sql`` file next to it holds the equivalent
DuckDB query, and the tests compare the two results.
"""
