"""wattlake: smart-plug energy analytics on Spark.

Readings from smart plugs (cumulative work counters and instantaneous loads)
are ingested from CSV exports and JSON message topics, validated, deduplicated
and stored in a sharded Parquet store.  On top of the store the library
computes per-plug and per-house energy figures and storage statistics, and it
summarises the timings of benchmark runs.

Every transformation is a lazy ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so Catalyst can push filters and projections into the
scans and plan the shuffles.

Sub-packages:

* ``functions``  column expressions (number parsing, hashing, JSON, formatting)
* ``operators``  DataFrame transformations (energy, layout, ingest, run statistics)
* ``sources``    readers and writers (tables, CSV lines, JDBC, topics, documents)
* ``plans``      end-to-end jobs that read a folder of tables and return a result
* ``streaming``  the Structured Streaming ingest job and its live reports
"""

__version__ = "0.1.0"
