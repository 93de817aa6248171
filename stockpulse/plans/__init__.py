"""Named jobs: each reads the source tables under a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir)`` plus keyword parameters whose defaults
are the standard report settings, so the same function serves a scheduler,
a notebook and the tests.
"""
