"""worklens: time-tracking warehouse and log analytics as Spark DataFrame jobs.

The package turns exported allocation and time-entry sheets into cleaned landing
tables, a dimensional warehouse guarded by data-quality checks and an hours
report, and turns folders of raw log files into counts by component and hour.

Layout:

- ``functions``  Column expressions (text, numbers, dates, flags, keys, log fields).
- ``sources``    Readers and writers: CSV sheets, text logs, tables, JDBC.
- ``operators``  DataFrame-to-DataFrame transformations: cleaning, warehouse,
                 quality checks, reports, log parsing and analytics.
- ``plans``      Whole jobs over a landing folder of raw tables, one per query.
- ``streaming``  Incremental ingestion and running counts with Structured Streaming.
"""

__version__ = "0.1.0"
