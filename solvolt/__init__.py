"""solvolt: Spark jobs for solar generation and battery-charging telemetry.

The package is organised by what each module holds:

* ``functions``  - Column -> Column expressions (text cleanup, calendar, solar
  geometry, battery limits).
* ``sources``    - table schemas, readers for delivered files and merge writers.
* ``operators``  - DataFrame -> DataFrame building blocks.
* ``plans``      - end-to-end jobs that read the stored tables and return a
  result DataFrame; each takes ``(spark, data_dir)``.
* ``streaming``  - Structured Streaming versions of the telemetry and ingest jobs.
"""

__version__ = "0.1.0"
