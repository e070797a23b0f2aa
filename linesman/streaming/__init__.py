"""Structured Streaming versions of the cleaning and reporting jobs.

Sources are file streams (new Parquet or workbook files in a folder), so
each file is read once and progress lives in the checkpoint.  Outputs are
written per micro-batch into a ``batch=<id>`` partition with dynamic
partition overwrite: a batch replayed after a restart replaces its own
output instead of adding to it.
"""
