"""Structured Streaming jobs: incremental file ingestion, upserts and monitors.

Every job runs with a checkpoint and a run-until-caught-up trigger, so a
scheduled run reads only what landed since the last one, and a restart after
a failure resumes without duplicates.
"""
