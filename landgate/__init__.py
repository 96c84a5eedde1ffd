"""landgate: get landed files safely into tables, on Spark.

Files, schemas, verdicts, table histories and run records are DataFrames;
every check is one Spark job over all files at once. The subpackages are:

* ``functions``  - column expressions (cleaning, dates, metric parsing, CSV fields)
* ``sources``    - readers and writers: landing-zone tables, Parquet/CSV scans,
                   storage listing, footer probes, Parquet sink
* ``operators``  - DataFrame-to-DataFrame operators (manifest, validation,
                   quarantine, history metrics, run reports, message analytics, merges)
* ``plans``      - whole jobs over a folder of landing-zone tables
* ``streaming``  - Structured Streaming ingestion and monitors
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so executors need not install it."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
