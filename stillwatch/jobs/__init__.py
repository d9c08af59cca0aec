"""Batch jobs that take DataFrames and write their results to tables under an output folder."""
