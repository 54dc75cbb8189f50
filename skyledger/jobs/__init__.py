"""Batch jobs that move data from the source through the raw and processed folders to the outputs.

Every job is idempotent and can be rerun safely, including after an interruption.
"""
