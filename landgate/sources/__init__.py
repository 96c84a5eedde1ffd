"""Readers and writers: landing-zone tables, file listings, Parquet/CSV scans, sinks."""
