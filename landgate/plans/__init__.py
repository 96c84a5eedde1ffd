"""Whole jobs over a folder of landing-zone tables.

Every job takes ``(spark, tables_dir)`` plus keyword parameters and returns a
lazy DataFrame (jobs with side effects say so and run them before returning).
"""
