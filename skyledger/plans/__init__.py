"""Predefined reports. Each takes a SparkSession and a raw data folder and returns one DataFrame.

A report combines cleaning, analytics and jobs with default parameters. Intermediate datasets are
written under ``work_dir``, which defaults to a new folder in the session's shared folder. The
``sql`` folder contains independent implementations of the same reports for cross-checking.
"""
