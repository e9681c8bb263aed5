"""reefcat: catalogue and curate large underwater image archives on Spark.

The library is a set of functions from DataFrames to DataFrames:

* ``sources``   - typed catalogue tables, raw file listings, annotation exports, blobs.
* ``functions`` - Column expressions shared by the operators (paths, URLs, pixels, status codes).
* ``operators`` - the catalogue work: folder fingerprints and canonical copies, lookups,
  processing backlogs, label queues and imports, job state and reports.
* ``plans``     - multi-step jobs that read a catalogue, run several operators and write results.
* ``streaming`` - Structured Streaming forms of ingest, job state, activity totals and label queues.
* ``runs``      - one function per named job, taking ``(spark, catalog_location)``.
"""

__version__ = "0.1.0"
