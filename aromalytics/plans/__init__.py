"""Runnable jobs: each reads its input tables from a data folder, runs its operators and
writes what it publishes. Every job takes ``(spark, data_dir)`` plus optional
parameters and returns the result as a DataFrame."""
